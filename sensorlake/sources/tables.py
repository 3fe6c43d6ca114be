"""The three source tables, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` below a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def load_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Room catalogue: one row per room version (room_id, valid_from)."""
    return spark.read.schema(schemas.ROOMS).parquet(table_path(root, "rooms"))


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed sensor readings, one row per delivered record."""
    return spark.read.schema(schemas.READINGS).parquet(table_path(root, "readings"))


def load_room_events(spark: SparkSession, root: str) -> DataFrame:
    """Live event log, one row per delivered event."""
    return spark.read.schema(schemas.ROOM_EVENTS).parquet(table_path(root, "room_events"))
