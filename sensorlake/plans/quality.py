"""Data quality: the quarantine of rows that must not reach silver, and the quality
report over bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numeric import nan_to_null
from sensorlake.operators.dedup import flag_first_per_key
from sensorlake.plans.silver import DEDUP_KEYS, in_valid_ranges

MISSING_LIMIT_PCT = 1.0


def quarantine(bronze: DataFrame, uid: str = "_uid") -> DataFrame:
    """Rows that fail: 'missing_key' (no timestamp or sensor), 'duplicate' (not the first
    by ingest_seq per sensor and timestamp) and 'out_of_range' (a measure outside the
    valid ranges, or missing). ``reasons`` joins them with ','; clean rows are left out.

    ``uid`` tells copies apart; it is added here from the scan order when absent.
    """
    df = bronze if uid in bronze.columns else bronze.withColumn(uid, F.monotonically_increasing_id())
    flagged = flag_first_per_key(df, DEDUP_KEYS, "ingest_seq", uid, "_first")
    reasons = F.concat_ws(
        ",",
        F.when(F.col("timestamp").isNull() | F.col("sensor_id").isNull(), F.lit("missing_key")),
        F.when(~F.col("_first"), F.lit("duplicate")),
        F.when(~in_valid_ranges(), F.lit("out_of_range")))
    return (flagged.withColumn("reasons", F.nullif(reasons, F.lit("")))
            .where(F.col("reasons").isNotNull())
            .select("ingest_seq", "sensor_id", "timestamp", "temperature", "humidity", "co2_ppm",
                    "reasons"))


def clean_rows(bronze: DataFrame, uid: str = "_uid") -> DataFrame:
    """The complement of ``quarantine``: rows with no reason, bronze columns only."""
    df = bronze if uid in bronze.columns else bronze.withColumn(uid, F.monotonically_increasing_id())
    flagged = flag_first_per_key(df, DEDUP_KEYS, "ingest_seq", uid, "_first")
    keep = (F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
            & F.col("_first") & in_valid_ranges())
    return flagged.where(keep).select(*bronze.columns)


def _outside(col: str, lo, hi) -> F.Column:
    v = nan_to_null(F.col(col).cast("double"))
    return F.coalesce(~v.between(lo, hi), F.lit(False))


def quality_report(bronze: DataFrame) -> DataFrame:
    """One row per check with failed rows, their percent of all rows, the 1 % limit for
    missing values, and the overall quality score on the 'all_checks' row.

    Duplicates need no per-row flag: per key, every row but the first is a duplicate, so
    rows failing any check = rows − keys whose first row passes the value checks. One
    combining aggregate per key (reduced in each task before the shuffle) carries the
    value-check counts too, and a second, one-row aggregate totals them.
    """
    temp = nan_to_null("temperature")
    hum = nan_to_null("humidity")
    checks = {
        "temperature_outside_20_30": _outside("temperature", 20, 30),
        "humidity_outside_40_75": _outside("humidity", 40, 75),
        "co2_outside_400_1800": _outside("co2_ppm", 400, 1800),
        "co2_above_1500": F.coalesce(F.col("co2_ppm") > 1500, F.lit(False)),
        "missing_temperature": temp.isNull(),
        "missing_humidity": hum.isNull(),
        "missing_co2_ppm": F.col("co2_ppm").isNull(),
    }
    value_fail = None
    for cond in checks.values():
        value_fail = cond if value_fail is None else value_fail | cond
    per_key = bronze.groupBy(*DEDUP_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min_by(value_fail, F.col("ingest_seq")).alias("_first_fails"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()])
    totals = per_key.agg(
        F.sum("_rows").alias("_n"),
        F.sum(F.col("_rows") - 1).alias("duplicate_rows"),
        (F.sum("_rows") - F.count_if(~F.col("_first_fails"))).alias("all_checks"),
        *[F.sum(name).alias(name) for name in checks])
    names = ["temperature_outside_20_30", "humidity_outside_40_75", "co2_outside_400_1800",
             "co2_above_1500", "duplicate_rows", "missing_temperature", "missing_humidity",
             "missing_co2_ppm", "all_checks"]
    rows = totals.select(F.col("_n"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failed_rows"))
        for name in names])))
    pct = F.lit(100.0) * F.col("failed_rows") / F.col("_n")
    missing = F.col("check_name").startswith("missing_")
    return rows.select(
        "check_name", "failed_rows", pct.alias("failed_pct"),
        F.when(missing, pct <= MISSING_LIMIT_PCT).alias("within_limit"),
        F.when(F.col("check_name") == "all_checks", F.lit(100.0) - pct).alias("quality_score"))


def alert_episodes(silver: DataFrame) -> DataFrame:
    """Stretches of consecutive non-NORMAL readings per sensor: start and end time, how
    many readings, the worst level reached and the peak temperature and CO2. A stretch
    ends at the sensor's next NORMAL reading; it spans days when the readings do."""
    from sensorlake.operators.series import number_runs
    flagged = silver.select("sensor_id", "room_id", "timestamp", "alert_status", "temperature",
                            "co2_ppm").withColumn("_alert", F.col("alert_status") != "NORMAL")
    runs = number_runs(flagged, "_alert").where(F.col("run_id").isNotNull())
    level = (F.when(F.col("alert_status") == "CRITICAL", 2)
             .when(F.col("alert_status") == "WARNING", 1).otherwise(0))
    return (runs.groupBy("sensor_id", "run_id")
            .agg(F.first("room_id", ignorenulls=True).alias("room_id"),
                 F.min("timestamp").alias("episode_start"),
                 F.max("timestamp").alias("episode_end"),
                 F.count(F.lit(1)).alias("reading_count"),
                 F.max(level).alias("_worst"),
                 F.max("temperature").alias("peak_temperature"),
                 F.max("co2_ppm").alias("peak_co2_ppm"))
            .select("sensor_id", "room_id", F.col("run_id").alias("episode_id"),
                    "episode_start", "episode_end",
                    ((F.unix_micros("episode_end") - F.unix_micros("episode_start"))
                     / F.lit(60_000_000.0)).alias("duration_minutes"),
                    "reading_count",
                    F.when(F.col("_worst") == 2, "CRITICAL").otherwise("WARNING")
                    .alias("worst_status"),
                    "peak_temperature", "peak_co2_ppm"))
