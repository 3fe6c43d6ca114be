"""Reports over stored daily results, the cooling schedule of rooms, and the agreement of sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import functions as R
from sensorlake.functions.numeric import exact_mean, mean_of_sums, partial_sums, std_of_sums

REPORT_MEASURES = ["temperature", "humidity", "co2_ppm", "occupancy_count"]
#: Size of a quantile sketch. Ranks are then off by about 0.3 % of the values.
SKETCH_SIZE = 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_SUMS = ["value_count", "units", "squares_high", "squares_low"]


def daily_results(silver: DataFrame) -> DataFrame:
    """Per date, building and measure: count, sums, extremes and a quantile sketch of the values. All of
    them can be combined, so that longer periods never need the readings. Rows without a building don't
    count."""
    def results(measure: str):
        value = F.col(measure).cast("double")
        sums = [F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in zip(_SUMS, partial_sums(measure), strict=True)]
        return F.struct(F.lit(measure).alias("measure"), *sums, F.min(value).alias("min"), F.max(value).alias("max"),
                        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")).alias(measure)

    return (silver.where(F.col("building").isNotNull()).groupBy("date", "building").agg(*map(results, REPORT_MEASURES))
            .select("date", "building", F.inline(F.array(*REPORT_MEASURES))).where(F.col("value_count") > 0))


def building_reports(daily: DataFrame) -> DataFrame:
    """From ``daily_results``: level, spread and quartiles per building and measure of each day, each week
    (from Monday) and the whole span, named by its first date. Quartiles are values that occur, with a rank
    off by less than one in a hundred; all else is exact."""
    day = F.col("date")
    first = daily.select(F.min("date")).scalar()
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("period_start"))
    periods = F.array(period("day", day), period("week", F.to_date(F.date_trunc("week", day))), period("all", first))
    merged = (daily.select("*", F.inline(periods)).groupBy("period", "period_start", "building", "measure")
              .agg(*(F.sum(x).alias(x) for x in _SUMS), F.min("min").alias("min"), F.max("max").alias("max"),
                   F.kll_merge_agg_double("sketch").alias("sketch")))
    quartile = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in QUARTILES.items()}
    return merged.select("period", "period_start", "building", "measure", "value_count",
                         mean_of_sums(F.col("value_count"), F.col("units")).alias("mean"),
                         std_of_sums(*map(F.col, _SUMS)).alias("std"), "min",
                         *(q.alias(name) for name, q in quartile.items()), "max")


def cooling_schedule(silver: DataFrame) -> DataFrame:
    """The hours of each weekday in which a room has usually been cooled: at least half of the hour's
    readings, over all dates, had the air conditioner on. Neighbouring hours of a weekday make one row, with
    their readings, the share of them with the air conditioner on, and mean occupancy and efficiency."""
    parts = {name: partial_sums(column)[:2] for name, column in (("occupancy", "occupancy_pct"), ("efficiency", "energy_efficiency"))}
    cells = (silver.where(F.col("room_id").isNotNull())
             .groupBy("room_id", F.weekday("timestamp").alias("weekday"), F.hour("timestamp").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("ac_status") == "ON").alias("on"),
                  F.min(R.weekday_name("timestamp")).alias("day_of_week"),
                  *(F.sum(x).alias(f"{name}_{what}") for name, sums in parts.items() for what, x in zip(("n", "units"), sums, strict=True)))
             .where(2 * F.col("on") >= F.col("n")))
    # Hours in a row keep the same distance to their numbers; a weekday has 24 at most.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("room_id", "weekday").orderBy("hour"))
    mean = lambda name: mean_of_sums(F.sum(f"{name}_n"), F.sum(f"{name}_units"))
    return (cells.withColumn("run", run).groupBy("room_id", "day_of_week", "run")
            .agg(F.min("hour").cast("long").alias("start_hour"), (F.max("hour") + 1).cast("long").alias("end_hour"),
                 F.sum("n").alias("reading_count"), (F.lit(100.0) * F.sum("on") / F.sum("n")).alias("on_pct"),
                 mean("occupancy").alias("avg_occupancy_pct"), mean("efficiency").alias("avg_efficiency_score"))
            .drop("run"))


def nearest_in_time(rows: DataFrame, others: DataFrame, minutes: int, values: list[str], name: str = "nearest") -> DataFrame:
    """Add to each of ``rows`` the ``values`` of the row of ``others`` in the same room that is nearest in
    time, at most ``minutes`` away; of two equally near ones, the earlier. Rows without one are dropped.

    Rooms are cut into slices of time. Others near a slice's border are also put into the next one, so that
    every slice is searched alone and a busy room spreads over many tasks."""
    length, reach = 6 * minutes * 60_000_000, minutes * 60_000_000
    at = F.unix_micros("timestamp")
    slice_of = lambda micros: F.floor(micros / F.lit(length)).cast("long")
    own = rows.select("room_id", at.alias("_at"), slice_of(at).alias("_slice"), F.struct("*").alias("_row"))
    near = others.select("room_id", at.alias("_at"), F.explode(F.array_distinct(F.array(slice_of(at - reach), slice_of(at + reach)))
                                                               ).alias("_slice"),
                         F.struct(at.alias("at"), *values).alias("_other"))
    both = own.unionByName(near, allowMissingColumns=True)
    in_slice = Window.partitionBy("room_id", "_slice")
    # At equal times the other row comes first in either direction, so it is seen.
    is_row = F.col("_row").isNotNull()
    last = lambda order: F.last("_other", ignorenulls=True).over(
        in_slice.orderBy(order, is_row).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumns({"_before": last(F.asc("_at")), "_after": last(F.desc("_at"))}).where(is_row)
    gap_before, gap_after = F.col("_at") - F.col("_before.at"), F.col("_after.at") - F.col("_at")
    before = F.col("_after").isNull() | (gap_before <= gap_after)
    return (found.withColumn(name, F.when(F.coalesce(before, F.lit(False)) & F.col("_before").isNotNull(), F.col("_before"))
                             .otherwise(F.col("_after")))
            .where(F.abs(F.col("_at") - F.col(f"{name}.at")) <= reach).select("_row.*", name))


def sensor_agreement(readings: DataFrame, events: DataFrame, minutes: int = 5) -> DataFrame:
    """Per room, how far live events are from the logged readings nearest in time, on average: signed
    (positive where the live sensor reads higher) and absolute. Both sides should hold each reading and
    event once, within the sensors' valid ranges."""
    measures = ["temperature", "humidity", "co2_ppm"]
    pairs = nearest_in_time(events.select("room_id", "timestamp", *measures).where(F.col("room_id").isNotNull()),
                            readings.where(F.col("room_id").isNotNull()), minutes, measures)
    out = [F.count(F.lit(1)).alias("pair_count")]
    for m in measures:
        # whole hundredths, so that differences are exact
        unit = lambda c: F.rint(F.col(c).cast("double") * 100).cast("long")
        diff = (unit(m) - unit(f"nearest.{m}")) / F.lit(100.0)
        out += [exact_mean(diff).alias(f"{m}_diff"), exact_mean(F.abs(diff)).alias(f"{m}_abs_diff")]
    return pairs.groupBy("room_id").agg(*out)
