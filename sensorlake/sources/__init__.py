"""Readers and writers for the landed formats: Parquet, CSV, JSON arrays and JSON Lines."""

from sensorlake.sources.tables import load_readings, load_room_events, load_rooms, table_path
from sensorlake.sources.readers import (read_csv, read_json_array, read_jsonl, read_parquet,
                                        read_partitioned, read_columns, read_first_available)
from sensorlake.sources.sinks import (write_csv, write_json_array, write_jsonl, write_parquet,
                                      write_partitioned)

__all__ = [
    "load_readings", "load_room_events", "load_rooms", "table_path", "read_csv",
    "read_json_array", "read_jsonl", "read_parquet", "read_partitioned", "read_columns",
    "read_first_available", "write_csv", "write_json_array", "write_jsonl", "write_parquet",
    "write_partitioned",
]
