"""Declared schemas. Text sources are never type-inferred; Parquet reads are checked."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


ROOMS = _schema(
    ("room_id", StringType()), ("room_name", StringType()), ("building", StringType()),
    ("floor", LongType()), ("room_type", StringType()), ("room_capacity", LongType()),
    ("valid_from", TimestampType()),
)

READINGS = _schema(
    ("ingest_seq", LongType()), ("received_at", TimestampType()), ("timestamp", TimestampType()),
    ("room_id", StringType()), ("temperature", DoubleType()), ("humidity", DoubleType()),
    ("co2_ppm", LongType()), ("light_lux", LongType()), ("occupancy_count", LongType()),
)

ROOM_EVENTS = _schema(
    ("event_id", StringType()), ("producer_run", LongType()), ("timestamp", TimestampType()),
    ("received_at", TimestampType()), ("room_id", StringType()), ("building", StringType()),
    ("temperature", DoubleType()), ("humidity", DoubleType()), ("co2_ppm", LongType()),
    ("occupancy_count", LongType()), ("occupancy_pct", DoubleType()),
)

BRONZE = _schema(
    ("ingest_seq", LongType()), ("sensor_id", StringType()), ("timestamp", TimestampType()),
    ("room_id", StringType()), ("room_name", StringType()), ("building", StringType()),
    ("floor", LongType()), ("room_type", StringType()), ("temperature", DoubleType()),
    ("humidity", DoubleType()), ("co2_ppm", LongType()), ("light_lux", LongType()),
    ("occupancy_count", LongType()), ("room_capacity", LongType()),
    ("occupancy_pct", DoubleType()), ("ac_status", StringType()),
    ("alert_status", StringType()), ("alert_details", StringType()),
    ("thermal_comfort", StringType()), ("energy_efficiency", DoubleType()),
    ("day_of_week", StringType()), ("is_weekend", StringType()), ("date", StringType()),
    ("hour", LongType()), ("date_str", StringType()),
)

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

SILVER_COLUMNS = [
    "ingest_seq", "sensor_id", "timestamp", "room_id", "room_name", "building", "floor",
    "room_type", "temperature", "humidity", "co2_ppm", "light_lux", "occupancy_count",
    "room_capacity", "occupancy_pct", "ac_status", "alert_status", "alert_details",
    "thermal_comfort", "energy_efficiency", "day_of_week", "is_weekend", "date", "hour",
    "date_str", "air_quality", "processed_at", "data_quality_score",
]

ENRICHED_EVENTS = StructType(ROOM_EVENTS.fields + [
    StructField("alert_status", StringType(), True),
    StructField("alert_details", StringType(), True),
    StructField("thermal_comfort", StringType(), True),
    StructField("air_quality", StringType(), True),
    StructField("processed_at", TimestampType(), True),
])

DIM_TIME = _schema(
    ("time_key", LongType()), ("date", DateType()), ("hour", LongType()),
    ("day_of_week", StringType()), ("is_weekend", BooleanType()),
)

# Timestamp text with microseconds, so text round trips keep every value.
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ISO_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text as it is: outer spaces kept, quotes doubled, empty text quoted and null left empty.
CSV_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
