"""Ten-minute event-time windows per room, with late events dropped by arrival time.

An event counts when it arrived (``received_at``) before its window's end plus the
allowed lateness. That rule is stateless and exact, so it is applied as a filter. The
windows are then aggregated with a watermark on the time a window closes
(``window_end + lateness``): Spark emits a window once the watermark passes its close,
when no counted event can still arrive, and drops its state. Each event is counted once,
as its earliest delivery, by a per-event aggregate that the same watermark closes.

The watermark delay must cover how far an event's own timestamp may run ahead of its
arrival plus one window and the lateness; readings are never stamped after they arrive,
so the default leaves ten minutes to spare. At the end of input the windows the
watermark has not yet passed are final too; ``remaining_windows`` computes them from
the same rules in one batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numeric import exact_mean
from sensorlake.operators.dedup import first_per_key
from sensorlake.plans.events import EVENT_KEYS

WINDOW = "10 minutes"
LATENESS = "10 minutes"
WATERMARK_DELAY = "30 minutes"
_VALUES = ["room_id", "temperature", "humidity", "co2_ppm", "occupancy_count"]
SUMMARY_COLUMNS = ["window_start", "window_end", "room_id", "temperature", "humidity",
                   "co2_ppm", "occupancy_count", "event_count"]


def counted_events(events: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Events with their window and close time, keeping those that arrived in time."""
    w = F.window("timestamp", window)
    framed = events.withColumns({"window_start": w.start, "window_end": w.end})
    framed = framed.withColumn("close_at", F.col("window_end") + F.expr(f"INTERVAL {lateness}"))
    return framed.where(F.col("received_at") < F.col("close_at"))


def _aggregate(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "window_end", "close_at", "room_id").agg(
        exact_mean("temperature").alias("temperature"), exact_mean("humidity").alias("humidity"),
        exact_mean("co2_ppm").alias("co2_ppm"),
        exact_mean("occupancy_count").alias("occupancy_count"),
        F.count(F.lit(1)).alias("event_count"))


def time_windows(events: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """The window summary over a whole table of events, in one batch job."""
    rows = first_per_key(counted_events(events, window, lateness), EVENT_KEYS, ["received_at"])
    return _aggregate(rows).select(*SUMMARY_COLUMNS)


def streaming_time_windows(events: DataFrame, window: str = WINDOW, lateness: str = LATENESS,
                           delay: str = WATERMARK_DELAY) -> DataFrame:
    """The same summary on a stream, emitted window by window in append mode."""
    rows = counted_events(events, window, lateness).withWatermark("close_at", delay)
    # Copies of an event may differ; its earliest delivery decides. A first aggregate per
    # event keeps that copy and is emitted when the window closes, feeding the window
    # aggregate in the same micro-batch.
    values = F.struct(*[F.col(c) for c in _VALUES])
    per_event = (rows.groupBy("window_start", "window_end", "close_at", *EVENT_KEYS)
                 .agg(F.min_by(values, F.col("received_at")).alias("_e"))
                 .select("window_start", "window_end", "close_at",
                         *[F.col(f"_e.{c}").alias(c) for c in _VALUES]))
    return _aggregate(per_event).select(*SUMMARY_COLUMNS, "close_at")


def remaining_windows(events: DataFrame, closed, window: str = WINDOW,
                      lateness: str = LATENESS) -> DataFrame:
    """Windows that close after ``closed``, the latest close among the emitted ones (null for
    none): those a stream still holds when its input ends."""
    if closed is not None:  # also stated for the event's own time, so that it reaches the scan
        newer = F.lit(closed) - F.expr(f"INTERVAL {window}") - F.expr(f"INTERVAL {lateness}")
        events = events.where(F.col("timestamp") > newer)
    rows = counted_events(events, window, lateness)
    if closed is not None:
        rows = rows.where(F.col("close_at") > F.lit(closed))
    return _aggregate(first_per_key(rows, EVENT_KEYS, ["received_at"])).select(*SUMMARY_COLUMNS)
