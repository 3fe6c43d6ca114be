"""Enrich the live event log as it arrives and append it to a JSON Lines log.

Stateless: every delivered row gets its alert, comfort and air-quality labels and the
time it was handled. The file sink and the checkpoint together make each input row
appear in the log exactly once, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.plans.events import enrich_events
from sensorlake.sources.readers import read_jsonl
from sensorlake.streaming.common import read_stream

LOG_COLUMNS = [f.name for f in schemas.ENRICHED_EVENTS.fields]


def start_enrichment(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the enrichment stream from Parquet files at ``source`` into ``log_path``."""
    events = read_stream(spark, source, schemas.ROOM_EVENTS,
                         max_files_per_trigger=max_files_per_trigger)
    enriched = enrich_events(events).select(*LOG_COLUMNS)
    writer = (enriched.writeStream.format("json")
              .option("ignoreNullFields", False)
              .option("timestampFormat", schemas.ISO_TS_FORMAT)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(log_path)


def read_event_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The enriched log as a table."""
    return read_jsonl(spark, log_path, schemas.ENRICHED_EVENTS)
