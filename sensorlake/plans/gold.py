"""Gold: the star schema over silver — room, time and alert dimensions, the reading
fact table and per-room summaries (hourly, daily, weekly)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import functions as R
from sensorlake.functions.numeric import exact_mean, exact_std
from sensorlake.operators.dedup import null_safe_join
from sensorlake.operators.sequence import number_rows
from sensorlake.sources.readers import read_parquet
from sensorlake.sources.sinks import write_parquet, write_partitioned

DIM_ROOM_ATTRS = ["room_id", "building", "floor", "room_type", "room_capacity"]

# Alert dimension rows: key, status and description.
ALERT_LEVELS = [
    (1, "NORMAL", "All parameters within normal range"),
    (2, "WARNING", "One or more parameters exceed threshold"),
    (3, "CRITICAL", "Critical condition requiring immediate action"),
]

FACT_COLUMNS = [
    "sensor_id", "timestamp", "time_key", "room_key", "alert_key", "temperature", "humidity",
    "co2_ppm", "light_lux", "occupancy_count", "occupancy_pct", "ac_status", "thermal_comfort",
    "air_quality", "energy_efficiency", "partition_date",
]


def room_tuples(silver: DataFrame) -> DataFrame:
    """Distinct room attribute tuples with the smallest ingest_seq carrying each."""
    return silver.groupBy(*DIM_ROOM_ATTRS).agg(F.min("ingest_seq").alias("_first_seq"))


def build_dim_room(silver: DataFrame) -> DataFrame:
    """One row per distinct (room_id, building, floor, room_type, room_capacity), nulls
    equal; ``room_key`` 1, 2, … in order of first appearance (smallest ingest_seq)."""
    keyed = number_rows(room_tuples(silver), ["_first_seq"], "room_key", start=1)
    return keyed.select(*DIM_ROOM_ATTRS, "room_key")


def unseen_rooms(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """Tuples of ``silver`` not yet stored (nulls equal)."""
    return null_safe_join(room_tuples(silver), stored.select(*DIM_ROOM_ATTRS), DIM_ROOM_ATTRS, "left_anti")


def new_rooms(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """``unseen_rooms`` with keys after the largest stored key in order of first appearance."""
    fresh = unseen_rooms(stored, silver)
    top = F.coalesce(stored.select(F.max("room_key")).scalar(), F.lit(0))
    numbered = number_rows(fresh, ["_first_seq"], "_n", start=1)
    return numbered.select(*DIM_ROOM_ATTRS, (top + F.col("_n")).cast("long").alias("room_key"))


def merge_dim_room(path: str, silver: DataFrame) -> DataFrame:
    """Append the rooms of ``silver`` that the dimension stored at ``path`` lacks, and return
    the stored table. Its rows are never rewritten, so they keep their keys, rooms no longer
    seen stay, and a rerun adds nothing."""
    spark = silver.sparkSession
    added = new_rooms(read_parquet(spark, path), silver)
    added.write.mode("append").option("compression", "snappy").parquet(path)
    return read_parquet(spark, path)


def build_dim_time(silver: DataFrame) -> DataFrame:
    """One row per UTC hour holding at least one silver reading; gaps are not filled."""
    hours = silver.select(F.date_trunc("hour", "timestamp").alias("_h")).distinct()
    return hours.select(
        R.time_key("_h").alias("time_key"), F.to_date("_h").alias("date"),
        F.hour("_h").cast("long").alias("hour"), R.weekday_name("_h").alias("day_of_week"),
        (F.weekday("_h") >= 5).alias("is_weekend"))


def build_dim_alert(spark: SparkSession) -> DataFrame:
    """The three alert levels."""
    return spark.createDataFrame(ALERT_LEVELS,
                                 "alert_key bigint, alert_status string, alert_description string")


def alert_key(status: Column | str = "alert_status") -> Column:
    """1, 2, 3 for NORMAL, WARNING, CRITICAL; null otherwise."""
    s = F.col(status) if isinstance(status, str) else status
    expr = None
    for key, name, _ in ALERT_LEVELS:
        expr = (F.when(s == name, F.lit(key)) if expr is None
                else expr.when(s == name, F.lit(key)))
    return expr.cast("long")


def keyed_silver(silver: DataFrame, dim_room: DataFrame) -> DataFrame:
    """Silver left-joined to dim_room on room_id alone: a room with several dimension
    rows repeats its readings once per row (the fact table's grain)."""
    dim = dim_room.select(F.col("room_id").alias("_dim_room_id"), "room_key")
    return silver.join(dim, silver["room_id"] == dim["_dim_room_id"], "left").drop("_dim_room_id")


def build_fact_readings(silver: DataFrame, dim_room: DataFrame) -> DataFrame:
    """The reading fact table with room, time and alert keys and ``partition_date``."""
    return keyed_silver(silver, dim_room).select(
        "sensor_id", "timestamp", R.time_key("timestamp").alias("time_key"), "room_key",
        alert_key().alias("alert_key"), "temperature", "humidity", "co2_ppm", "light_lux",
        "occupancy_count", "occupancy_pct", "ac_status", "thermal_comfort", "air_quality",
        "energy_efficiency", F.to_date("timestamp").alias("partition_date"))


def _summary_aggs():
    return [
        exact_mean("temperature").alias("temperature_mean"),
        F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"),
        exact_std("temperature").alias("temperature_std"),
        exact_mean("humidity").alias("humidity_mean"),
        F.min("humidity").alias("humidity_min"),
        F.max("humidity").alias("humidity_max"),
        exact_mean("co2_ppm").alias("co2_ppm_mean"),
        F.max("co2_ppm").alias("co2_ppm_max"),
        exact_mean("occupancy_count").alias("occupancy_count_mean"),
        F.max("occupancy_count").alias("occupancy_count_max"),
        exact_mean("energy_efficiency").alias("energy_efficiency_mean"),
    ]


def summarise(keyed: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Per room and period: means (2 dp, half to even), extremes and the sample standard
    deviation of temperature. Rows without a room are dropped."""
    return (keyed.where(F.col("room_id").isNotNull())
            .groupBy(F.col("room_id"), period.alias(period_name))
            .agg(*_summary_aggs()))


def build_summary_hourly(keyed: DataFrame) -> DataFrame:
    """Summary per room and ``time_key`` hour."""
    return summarise(keyed, R.time_key("timestamp"), "time_key")


def daily_summary(keyed: DataFrame) -> DataFrame:
    """Summary per room and UTC date."""
    return summarise(keyed, F.to_date("timestamp"), "date")


def weekly_summary(keyed: DataFrame) -> DataFrame:
    """Summary per room and week, keyed by the week's Monday."""
    return summarise(keyed, F.to_date(F.date_trunc("week", "timestamp")), "week_start")


def land_dimension(df: DataFrame, path: str) -> str:
    """Write a dimension or summary table as Parquet."""
    return write_parquet(df, path)


def land_fact(fact: DataFrame, path: str) -> str:
    """Write the fact table partitioned by ``partition_date``, replacing only the
    partitions written. Its rows stay in the tasks that silver's hours or files were dealt to."""
    return write_partitioned(fact, path, "partition_date", dealt=True)
