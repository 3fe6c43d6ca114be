"""Idempotent reprocessing of the dates that late-arriving readings touched.

A measurement date's silver rows depend only on that date's readings (deduplication is
per sensor and timestamp), so a date can be rebuilt on its own. The rebuild reads only
the affected dates' readings, appends their new rooms to the stored dimension (stored
rooms keep their keys) and replaces only the affected partitions of silver, the fact
table and the hourly summary. Running it again with the same input writes the same
partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import gold as G
from sensorlake.plans import silver as S
from sensorlake.plans.layers import Layers
from sensorlake.plans.maintenance import dates_received_after
from sensorlake.sources import readers, sinks

REPROCESSED_FACT_COLUMNS = ["sensor_id", "timestamp", "time_key", "room_key", "alert_key",
                            "temperature", "humidity", "co2_ppm", "energy_efficiency",
                            "partition_date"]
STATE = ("silver", "dim_room", "fact", "summary_hourly")


def _summary_by_date(summary: DataFrame) -> DataFrame:
    key = F.col("time_key").cast("string")
    return summary.withColumn("summary_date", F.to_date(F.substring(key, 1, 8), "yyyyMMdd"))


def _land_gold(layers: Layers, paths: dict[str, str]) -> None:
    """Write the fact table (by partition_date) and the hourly summary (by date)."""
    G.land_fact(layers.fact, paths["fact"])
    sinks.write_partitioned(_summary_by_date(layers.summary_hourly), paths["summary_hourly"],
                            "summary_date")


def land_state(layers: Layers, paths: dict[str, str]) -> None:
    """Write silver (by date), dim_room, the fact table and the hourly summary."""
    S.land_silver(layers.silver, paths["silver"])
    layers.__dict__["silver"] = (readers.read_parquet(layers.spark, paths["silver"])
                                 .select(*schemas.SILVER_COLUMNS))
    sinks.write_parquet(layers.dim_room, paths["dim_room"])
    layers.__dict__["dim_room"] = readers.read_parquet(layers.spark, paths["dim_room"])
    _land_gold(layers, paths)


def rebuild_dates(readings: DataFrame, rooms: DataFrame, dates: DataFrame,
                  paths: dict[str, str]) -> DataFrame:
    """Rebuild silver, fact and summary partitions of ``dates`` (column partition_date)
    from ``readings``, and add their new rooms to the stored dimension."""
    spark = readings.sparkSession
    touched = readings.join(dates, F.to_date(readings["timestamp"]) == dates["partition_date"],
                            "left_semi")
    part = Layers(touched, rooms)
    S.land_silver(part.silver, paths["silver"])
    silver = readers.read_parquet(spark, paths["silver"]).select(*schemas.SILVER_COLUMNS)
    part.__dict__["silver"] = silver.join(dates, silver["date"] == dates["partition_date"], "left_semi")
    part.__dict__["dim_room"] = G.merge_dim_room(paths["dim_room"], part.silver)
    _land_gold(part, paths)
    fact = readers.read_parquet(spark, paths["fact"])
    return fact.join(dates, "partition_date", "left_semi").select(*REPROCESSED_FACT_COLUMNS)


def reprocess_late_dates(readings: DataFrame, rooms: DataFrame, cutoff: dt.datetime,
                         root: str) -> DataFrame:
    """Rebuild the dates that rows received after ``cutoff`` touched in the layers stored below
    ``root``; return those dates' fact rows. Where ``root`` holds no complete layers yet, they
    are first landed from the rows received by then."""
    spark = readings.sparkSession
    paths = {name: os.path.join(root, "state", name) for name in STATE}
    if not readers.exists(spark, os.path.join(paths["summary_hourly"], "_SUCCESS")):
        land_state(Layers(readings.where(F.col("received_at") <= F.lit(cutoff)), rooms), paths)
    dates_path = sinks.write_parquet(dates_received_after(readings, cutoff),
                                     os.path.join(root, "affected_dates"))
    return rebuild_dates(readings, rooms, readers.read_parquet(spark, dates_path), paths)
