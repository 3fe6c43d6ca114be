"""Operations on stored layers: retention, late-data detection and reprocessing, and
partition fill monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Retention per layer in days.
RETENTION_DAYS = {"raw": 30, "bronze": 90, "silver": 365, "gold": 1095}
LATENESS_HOURS = 1


def retention_report(layers: dict[str, tuple[DataFrame, Column]], as_of: dt.date,
                     retention: dict[str, int] | None = None) -> DataFrame:
    """Per layer, rows kept and rows falling out of retention as of ``as_of``.

    ``layers`` maps a layer name to its rows and the date column that ages them. A row
    is kept if its date is on or after ``as_of`` minus the layer's period. Nothing is
    deleted: this is the report a cleanup job acts on.
    """
    days = retention or RETENTION_DAYS
    parts = []
    for name, (df, date_col) in layers.items():
        cutoff = F.date_sub(F.lit(as_of).cast("date"), days[name])
        kept = F.coalesce(date_col >= cutoff, F.lit(False))
        parts.append(df.agg(F.lit(name).alias("layer"),
                            F.lit(days[name]).cast("long").alias("retention_days"),
                            F.count_if(kept).alias("rows_kept"),
                            F.count_if(~kept).alias("rows_removed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("timestamp")


def late_rows(readings: DataFrame, lateness_hours: float = LATENESS_HOURS) -> DataFrame:
    """Readings that landed more than ``lateness_hours`` after they were measured."""
    return readings.where(_delay_micros() > F.lit(int(lateness_hours * 3_600_000_000)))


def late_data_dates(readings: DataFrame, lateness_hours: float = LATENESS_HOURS) -> DataFrame:
    """Per measurement date touched by late rows: how many, the longest delay in hours
    and the first late arrival."""
    return (late_rows(readings, lateness_hours)
            .groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 (F.max(_delay_micros()) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
                 F.min("received_at").alias("first_received_late")))


def dates_received_after(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Measurement dates of rows that landed after ``cutoff``: the dates to rebuild."""
    return (readings.where(F.col("received_at") > F.lit(cutoff))
            .select(F.to_date("timestamp").alias("partition_date")).distinct())


def partition_skew(fact: DataFrame, column: str = "partition_date") -> DataFrame:
    """Rows per partition value and the ratio to the mean over all values."""
    counts = fact.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per date: the mean runs over the small aggregated table.
    mean = F.avg("row_count").over(Window.partitionBy())
    return counts.withColumn("ratio_to_mean", F.col("row_count") / mean)
