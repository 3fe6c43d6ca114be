"""Land readings continuously as bronze.

Readings stream in; the room catalogue is a static table attached as of each reading's
time (a stream-static join). Bronze rows are appended to ``date_str`` partitions; the
checkpoint makes a restart write no row twice and lose none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.plans.bronze import build_bronze
from sensorlake.streaming.common import read_stream


def start_bronze_landing(spark: SparkSession, source: str, rooms: DataFrame, bronze_path: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing readings from Parquet files at ``source`` into partitioned bronze."""
    readings = read_stream(spark, source, schemas.READINGS,
                           max_files_per_trigger=max_files_per_trigger)
    bronze = build_bronze(readings, rooms)
    writer = (bronze.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("date_str")
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(bronze_path)
