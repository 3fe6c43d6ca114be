"""Per-sensor time-series repairs: gaps, forward fill, interpolation, median imputation,
and numbering runs of flagged readings.

A window over a whole sensor's history would put the busiest sensor in one task. These
operators instead cut histories into segments of at most ``SEGMENT_ROWS`` consecutive rows
and carry values across them through a small summary table with one row per sensor and
segment: a segmented scan. Segments hold rows, not hours, so a sensor that sends a million
readings within a minute still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sequence import number_rows

_SEGMENT = "_segment"
#: Most rows of a sensor's history that one task has to hold in order.
SEGMENT_ROWS = 100_000


def _with_segments(df: DataFrame, key: str, ts: str, rows: int) -> DataFrame:
    """The rows with a key, and each one's segment: all rows are numbered by key and time, and cut
    every ``rows`` of them. The numbered rows are checkpointed, so callers can read them twice."""
    numbered = number_rows(df.where(F.col(key).isNotNull()), [key, ts], _SEGMENT)
    return numbered.withColumn(_SEGMENT, F.floor(F.col(_SEGMENT) / F.lit(rows)))


def _micros(col) -> F.Column:
    return F.unix_micros(col).cast("double")


def fill_forward(df: DataFrame, cols: Sequence[str], key: str = "room_id",
                 ts: str = "timestamp", segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Replace a null by the most recent earlier non-null value of the same key and
    column. Rows with a null key are returned unchanged."""
    keyed = _with_segments(df, key, ts, segment_rows)
    inner = Window.partitionBy(key, _SEGMENT).orderBy(ts).rowsBetween(
        Window.unboundedPreceding, 0)
    local = keyed.withColumns({f"_loc_{c}": F.last(c, ignorenulls=True).over(inner)
                               for c in cols})
    summary = keyed.groupBy(key, _SEGMENT).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ts))).alias(f"_end_{c}")
          for c in cols])
    before = Window.partitionBy(key).orderBy(_SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, _SEGMENT, *[
        F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_in_{c}") for c in cols])
    filled = local.join(carry, [key, _SEGMENT], "left").withColumns(
        {c: F.coalesce(F.col(f"_loc_{c}"), F.col(f"_in_{c}")).cast(df.schema[c].dataType)
         for c in cols})
    filled = filled.select(*df.columns)
    return filled.unionByName(df.where(F.col(key).isNull()))


def interpolate_gaps(df: DataFrame, cols: Sequence[str], max_gap_minutes: float = 30.0,
                     key: str = "room_id", ts: str = "timestamp",
                     segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Fill a null by linear interpolation in time between the nearest earlier and later
    non-null values of the same key and column, when those lie at most
    ``max_gap_minutes`` apart; otherwise the value stays null. Null keys pass through."""
    keyed = _with_segments(df, key, ts, segment_rows)
    w = Window.partitionBy(key, _SEGMENT).orderBy(ts)
    prev_w = w.rowsBetween(Window.unboundedPreceding, -1)
    # "Next" is "previous" in descending order, whose frame grows row by row instead of being
    # computed anew for each.
    next_w = (Window.partitionBy(key, _SEGMENT).orderBy(F.desc(ts))
              .rowsBetween(Window.unboundedPreceding, -1))
    point = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(c).alias("v")))
             for c in cols}
    local = keyed.withColumns({
        **{f"_p_{c}": F.last(point[c], ignorenulls=True).over(prev_w) for c in cols},
        **{f"_n_{c}": F.last(point[c], ignorenulls=True).over(next_w) for c in cols},
    })
    summary = keyed.groupBy(key, _SEGMENT).agg(
        *[F.max_by(point[c], F.when(F.col(c).isNotNull(), F.col(ts))).alias(f"_last_{c}")
          for c in cols],
        *[F.min_by(point[c], F.when(F.col(c).isNotNull(), F.col(ts))).alias(f"_first_{c}")
          for c in cols])
    order = Window.partitionBy(key).orderBy(_SEGMENT)
    carry = summary.select(
        key, _SEGMENT,
        *[F.last(f"_last_{c}", ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_pin_{c}") for c in cols],
        *[F.last(f"_first_{c}", ignorenulls=True).over(
            Window.partitionBy(key).orderBy(F.desc(_SEGMENT)).rowsBetween(Window.unboundedPreceding, -1)
        ).alias(f"_nin_{c}") for c in cols])
    joined = local.join(carry, [key, _SEGMENT], "left")
    max_gap = F.lit(max_gap_minutes * 60_000_000.0)
    out = {}
    for c in cols:
        p = F.coalesce(F.col(f"_p_{c}"), F.col(f"_pin_{c}"))
        n = F.coalesce(F.col(f"_n_{c}"), F.col(f"_nin_{c}"))
        span = _micros(n["t"]) - _micros(p["t"])
        frac = (_micros(F.col(ts)) - _micros(p["t"])) / span
        guess = p["v"] + (n["v"] - p["v"]) * frac
        ok = p.isNotNull() & n.isNotNull() & (span <= max_gap)
        out[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(ok, guess)
    filled = joined.withColumns(out).select(*df.columns)
    return filled.unionByName(df.where(F.col(key).isNull()))


def detect_gaps(df: DataFrame, minutes: float = 5.0, key: str = "sensor_id",
                ts: str = "timestamp", segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per pair of consecutive readings of a key at least ``minutes`` apart:
    ``gap_start``, ``gap_end`` and ``gap_minutes`` (unrounded). Null keys are ignored."""
    keyed = _with_segments(df.select(key, ts), key, ts, segment_rows)
    local = keyed.withColumn("_prev", F.lag(ts).over(Window.partitionBy(key, _SEGMENT).orderBy(ts)))
    summary = keyed.groupBy(key, _SEGMENT).agg(F.max(ts).alias("_end"))
    carry = summary.select(key, _SEGMENT, F.lag("_end").over(
        Window.partitionBy(key).orderBy(_SEGMENT)).alias("_in"))
    joined = local.join(carry, [key, _SEGMENT], "left")
    start = F.coalesce(F.col("_prev"), F.col("_in"))
    gap = (_micros(F.col(ts)) - _micros(start)) / F.lit(60_000_000.0)
    return (joined.select(F.col(key), start.alias("gap_start"), F.col(ts).alias("gap_end"),
                          gap.alias("gap_minutes"))
            .where(F.col("gap_start").isNotNull() & (F.col("gap_minutes") >= F.lit(float(minutes)))))


def medians(df: DataFrame, cols: Sequence[str], key: str = "room_id") -> DataFrame:
    """Per key, the median of each column. The exact median aggregate keeps one count per distinct
    value, so its state is bounded by the value domain, not by the number of rows."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.median(c).alias(f"_med_{c}") for c in cols])


def impute_median(df: DataFrame, cols: Sequence[str], key: str = "room_id",
                  known: DataFrame | None = None) -> DataFrame:
    """Replace a null by the median of the key's non-null values of that column and add
    ``<col>_imputed`` flags. ``known`` may hold the ``medians``, read from a stored table: Spark then
    knows their size, and joins a small table without shuffling the rows on their key."""
    medians_ = known if known is not None else medians(df, cols, key)
    joined = df.join(medians_, key, "left")
    out = {}
    for c in cols:
        fill = F.col(c).isNull() & F.col(f"_med_{c}").isNotNull() & F.col(key).isNotNull()
        out[c] = F.when(fill, F.col(f"_med_{c}")).otherwise(F.col(c))
        out[f"{c}_imputed"] = fill
    return joined.withColumns(out).drop(*[f"_med_{c}" for c in cols])


def number_runs(df: DataFrame, flag: str, key: str = "sensor_id", ts: str = "timestamp",
                name: str = "run_id", segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Number the maximal runs of consecutive rows (per key, in ``ts`` order) where
    ``flag`` is true: ``name`` is 1, 2, … per key on flagged rows and null elsewhere.
    Rows with a null key are dropped.

    Runs may cross segments. A segment's first row continues a run when it and
    the last row of the key's previous segment are both flagged; the one-row-per-segment
    summary carries that fact and the number of runs begun in earlier segments, so run
    numbers equal those of a scan over the key's whole history.
    """
    keyed = _with_segments(df, key, ts, segment_rows)
    w = Window.partitionBy(key, _SEGMENT).orderBy(ts)
    local = (keyed.withColumn("_on", F.coalesce(F.col(flag), F.lit(False)))
             .withColumn("_begin", F.col("_on") & ~F.coalesce(F.lag("_on").over(w), F.lit(False))))
    summary = local.groupBy(key, _SEGMENT).agg(
        F.max_by("_on", F.col(ts)).alias("_last_on"),
        F.min_by("_on", F.col(ts)).alias("_first_on"),
        F.count_if("_begin").alias("_begins"))
    order = Window.partitionBy(key).orderBy(_SEGMENT)
    continued = summary.withColumn(
        "_continued", F.col("_first_on") & F.coalesce(F.lag("_last_on").over(order), F.lit(False)))
    carry = continued.select(
        key, _SEGMENT, "_continued",
        F.coalesce(F.sum(F.col("_begins") - F.col("_continued").cast("long")).over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_runs_before"))
    joined = local.join(carry, [key, _SEGMENT], "left")
    begun = F.sum(F.col("_begin").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    run = F.col("_runs_before") + begun - F.col("_continued").cast("long")
    return (joined.withColumn(name, F.when(F.col("_on"), run.cast("long")))
            .drop("_on", "_begin", "_continued", "_runs_before", _SEGMENT))
