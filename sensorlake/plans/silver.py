"""Silver: first copy per sensor and minute, valid ranges only, silver labels.

The order matters and is kept: deduplicate first, then validate, so an invalid first
copy also removes its later valid copies (the first delivery is the record of truth).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import functions as R
from sensorlake.operators.dedup import first_per_key
from sensorlake.schemas import SILVER_COLUMNS
from sensorlake.sources.sinks import write_partitioned

# Valid sensor ranges, inclusive: (low, high) per measure.
VALID_RANGES = {"temperature": (15.0, 40.0), "humidity": (30.0, 90.0), "co2_ppm": (350, 3000)}

DATA_QUALITY_SCORE = 95.0
DEDUP_KEYS = ["sensor_id", "timestamp"]


def in_valid_ranges(ranges: dict | None = None) -> Column:
    """True when every measure lies in its range; false (never null) when a measure is
    null, NaN or outside."""
    return F.coalesce(valid_range_predicate(ranges), F.lit(False))


def valid_range_predicate(ranges: dict | None = None) -> Column:
    """The range test as plain comparisons (null for a null measure), which Spark pushes
    into the Parquet scan. NaN compares above every number in Spark, so it is excluded
    explicitly."""
    cond = None
    for col, (lo, hi) in (ranges or VALID_RANGES).items():
        c = F.col(col)
        part = (c >= lo) & (c <= hi) & ~F.isnan(c.cast("double"))
        cond = part if cond is None else cond & part
    return cond


def cast_temporal(df: DataFrame, ts: str = "timestamp", date: str = "date") -> DataFrame:
    """Parse timestamp and date text into typed columns; malformed text fails the job."""
    return df.withColumns({ts: R.parse_timestamp_text(ts), date: R.parse_date_text(date)})


def filter_valid_ranges(df: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Keep rows whose measures all lie in the valid ranges."""
    return df.where(valid_range_predicate(ranges))


def dedup_first(df: DataFrame, keys=DEDUP_KEYS, order: str = "ingest_seq") -> DataFrame:
    """Keep the row with the smallest ``order`` per key; null keys form one group."""
    return first_per_key(df, keys, [order])


def silver_labels(df: DataFrame) -> DataFrame:
    """Replace comfort and efficiency by the silver rules and add air quality."""
    return df.withColumns({
        "thermal_comfort": R.comfort_silver(),
        "air_quality": R.air_quality_silver(),
        "energy_efficiency": R.efficiency_ac(),
    })


def first_copies(df: DataFrame, keys=DEDUP_KEYS) -> DataFrame:
    """``dedup_first``, with the rows dealt to tasks by the hour: they can be landed by date as
    they are."""
    return first_per_key(df, keys, ["ingest_seq"], dealt_by=F.date_trunc("hour", "timestamp"))


def build_silver(bronze: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver rows from bronze. ``processed_at`` is one value for the run; without one,
    the time the query runs is used."""
    return clean_first_copies(first_copies(bronze), processed_at)


def clean_first_copies(first: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver rows from the bronze rows of first copies: valid ranges, labels, run metadata."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return (silver_labels(filter_valid_ranges(first))
            .withColumns({"date": F.to_date("date"), "processed_at": stamp,
                          "data_quality_score": F.lit(DATA_QUALITY_SCORE)})
            .select(*SILVER_COLUMNS))


def land_silver(silver: DataFrame, path: str) -> str:
    """Write silver as Snappy Parquet partitioned by ``date``."""
    return write_partitioned(silver, path, "date", dealt=True)
