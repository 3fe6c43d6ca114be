"""Alert notifications from the live event log: one when a room goes into alert, one when it
recovers.

Events reach the log late and out of order, so an event speaks for its room only if it is newer than
all events of the room that came before it. That also drops repeated deliveries. Every micro-batch
is handled as a batch job that knows each room's status so far; rooms are followed hour by hour, and
one row per room and hour carries the newest event on, so that a busy room spreads over many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import functions as R
from sensorlake.streaming.state import StateTables

ARRIVAL_ORDER = ["received_at", "timestamp", "producer_run", "event_id"]
NOTIFICATION_COLUMNS = ["producer_run", "event_id", "room_id", "timestamp", "received_at", "temperature", "co2_ppm",
                        "alert_status", "alert_details"]
_STATES = "room_id string, newest struct<timestamp: timestamp, alert_status: string>"


def _greatest_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the greatest ``value`` among a room's rows that arrived earlier."""
    rows = rows.withColumns({"_value": value, "_hour": F.date_trunc("hour", "received_at")})
    earlier = Window.partitionBy("room_id", "_hour").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("room_id", "_hour").agg(F.max("_value").alias("_end"))
    before = Window.partitionBy("room_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("room_id", "_hour", F.max("_end").over(before).alias("_carried"))
    return (rows.withColumn("_inside", F.max("_value").over(earlier)).join(hours, ["room_id", "_hour"])
            .withColumn(name, F.greatest("_inside", "_carried"))
            .drop("_value", "_hour", "_inside", "_carried"))


def newest_events(events: DataFrame, states: DataFrame) -> DataFrame:
    """The events that set their room's status, with the status ``before`` them. ``states`` holds
    each room's ``newest`` event so far (``timestamp`` and ``alert_status``)."""
    details = R.stream_alert_details()
    rows = (events.where(F.col("room_id").isNotNull())
            .withColumns({"alert_details": details,
                          "alert_status": F.when(details.isNotNull(), "WARNING").otherwise("NORMAL")})
            .join(states, "room_id", "left"))
    rows = rows.where(F.col("newest").isNull() | (F.col("timestamp") > F.col("newest.timestamp")))
    rows = _greatest_before(rows, F.col("timestamp"), "_last")
    rows = rows.where(F.col("_last").isNull() | (F.col("timestamp") > F.col("_last"))).drop("_last")
    rows = _greatest_before(rows, F.struct("timestamp", "alert_status"), "_last")
    return rows.withColumn("before", F.coalesce("_last.alert_status", "newest.alert_status", F.lit("NORMAL")))


class AlertNotifier:
    """``foreachBatch`` handler that writes the notifications of each micro-batch to its own folder
    and keeps each room's newest event. A replayed batch starts from the same state and replaces its
    own notifications."""

    def __init__(self, spark: SparkSession, state_dir: str, out_dir: str):
        self.spark = spark
        self.state = StateTables(spark, state_dir)
        self.out_dir = out_dir

    def process(self, batch: DataFrame, batch_id: int) -> None:
        states = self.state.before("rooms", batch_id)
        if states is None:
            states = self.spark.createDataFrame([], _STATES)
        newest = newest_events(batch, states).persist()
        try:
            (newest.where(F.col("alert_status") != F.col("before")).select(*NOTIFICATION_COLUMNS)
             .write.mode("overwrite").parquet(os.path.join(self.out_dir, f"batch={batch_id}")))
            now = newest.select("room_id", F.struct("timestamp", "alert_status").alias("newest")).unionByName(states)
            self.state.write("rooms", batch_id, now.groupBy("room_id").agg(F.max("newest").alias("newest")))
        finally:
            newest.unpersist()

    def read(self) -> DataFrame:
        """All notifications so far."""
        return self.spark.read.parquet(self.out_dir).select(*NOTIFICATION_COLUMNS)


def start_alerts(events: DataFrame, notifier: AlertNotifier, checkpoint: str, available_now: bool = True):
    """Start notifying over a streaming DataFrame of events."""
    query = events.writeStream.foreachBatch(notifier.process).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()
