"""Bronze: landed readings with room attributes, sensor id, calendar fields and the
device-side labels. Nothing is dropped; repeated deliveries stay as they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import functions as R
from sensorlake.operators.asof import attach_versions
from sensorlake.schemas import BRONZE_COLUMNS
from sensorlake.sources.sinks import write_partitioned

#: The columns that a device measured; all others of bronze follow from them and the catalogue.
MEASURED = ["ingest_seq", "timestamp", "room_id", "temperature", "humidity", "co2_ppm", "light_lux",
            "occupancy_count"]
ROOM_ATTRS = ["room_name", "building", "floor", "room_type", "room_capacity"]


def attach_rooms_asof(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each reading with the catalogue version of its room in effect at its timestamp;
    room columns and ``valid_from`` are null when none is."""
    return attach_versions(readings, rooms, ROOM_ATTRS, key="room_id", at="timestamp",
                           start="valid_from")


def calendar_columns(df: DataFrame) -> DataFrame:
    """Sensor id, weekday, weekend flag, date text, hour, ``time_key`` and hour start."""
    return df.withColumns({
        "sensor_id": R.sensor_id("room_id"),
        **R.calendar_features("timestamp"),
        "time_key": R.time_key("timestamp"),
        "hour_start": F.date_trunc("hour", F.col("timestamp")),
    })


def device_labels(df: DataFrame) -> DataFrame:
    """Occupancy percent, AC state, alert status and details, clinical comfort and the
    set-point efficiency score, from the columns as they are."""
    return df.withColumns({
        "occupancy_pct": R.occupancy_pct(),
        "ac_status": R.ac_status(),
        "alert_status": R.alert_status(),
        "alert_details": R.alert_details(),
        "thermal_comfort": R.comfort_clinical(),
        "energy_efficiency": R.efficiency_setpoint(),
    })


def clean_measures(readings: DataFrame) -> DataFrame:
    """NaN in temperature and humidity becomes null; nothing else changes."""
    return readings.withColumns({"temperature": R.nan_to_null("temperature"),
                                 "humidity": R.nan_to_null("humidity")})


def clamp(df: DataFrame) -> DataFrame:
    """Clip the measures into the simulator's ranges (opt-in)."""
    return df.withColumns(R.clamp_measures())


def build_bronze(readings: DataFrame, rooms: DataFrame, clamped: bool = False,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows, one per readings row, in bronze column order.

    With ``clamped`` the measures are first clipped and every label reads the clipped
    values. ``extra`` keeps further input columns (for example ``received_at``).
    """
    df = attach_rooms_asof(clean_measures(readings), rooms)
    if clamped:
        df = clamp(df)
    df = device_labels(calendar_columns(df)).withColumn("date_str", F.col("date"))
    return df.select(*BRONZE_COLUMNS, *extra)


def land_bronze(readings: DataFrame, rooms: DataFrame, path: str, extra: tuple[str, ...] = ()) -> str:
    """Write the readings' bronze rows as Snappy Parquet in ``date_str=`` folders, replacing
    only the dates written. Readings are dealt to tasks by date before the room attributes and
    labels are added, so that only the landed columns are shuffled."""
    dealt = readings.withColumn("_date", F.to_date("timestamp")).hint("rebalance", "_date")
    return write_partitioned(build_bronze(dealt, rooms, extra=extra), path, "date_str", dealt=True)
