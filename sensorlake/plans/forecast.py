"""Predictive alerts: where each room's climate is heading.

For every room, a straight line is fitted by least squares to each measure over the
room's most recent readings (a look-back ending at its newest reading), and the line is
extended by a horizon. The projected values are classified with the device-side alert
rule, so a room drifting towards a limit is flagged before it passes it.

The fit needs only sums (n, Σx, Σy, Σxy, Σx²) per room, so it is one combining
aggregate however many readings a room has; time is measured in hours before the room's
newest reading to keep the sums well conditioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import functions as R

LOOKBACK_HOURS = 6.0
HORIZON_HOURS = 1.0
FORECAST_MEASURES = ["temperature", "humidity", "co2_ppm"]


def _hours_before(ts: Column, anchor: Column) -> Column:
    return (F.unix_micros(ts) - F.unix_micros(anchor)).cast("double") / F.lit(3_600_000_000.0)


def room_trends(readings: DataFrame, lookback_hours: float = LOOKBACK_HOURS,
                measures=FORECAST_MEASURES) -> DataFrame:
    """Per room: newest reading's time and measures, room type, and for each measure the number of
    points, slope per hour and value at the newest reading of the fitted line."""
    rooms = readings.where(F.col("room_id").isNotNull())
    newest = rooms.groupBy("room_id").agg(F.max("timestamp").alias("last_reading_at"),
                                          F.max_by("room_type", "timestamp").alias("room_type"))
    recent = (rooms.select("room_id", "timestamp", *measures)
              .join(newest, "room_id")
              .withColumn("_x", _hours_before(F.col("timestamp"), F.col("last_reading_at")))
              .where(F.col("_x") >= F.lit(-float(lookback_hours))))
    aggs = [F.max_by(F.struct(*measures), "timestamp").alias("newest")]
    for m in measures:
        y = F.col(m).cast("double")
        x = F.when(y.isNotNull(), F.col("_x"))
        aggs += [F.count(y).alias(f"_n_{m}"), F.sum(x).alias(f"_sx_{m}"),
                 F.sum(y).alias(f"_sy_{m}"), F.sum(x * y).alias(f"_sxy_{m}"),
                 F.sum(x * x).alias(f"_sxx_{m}")]
    sums = recent.groupBy("room_id", "last_reading_at", "room_type").agg(*aggs)
    out = [F.col("room_id"), F.col("last_reading_at"), F.col("room_type"), F.col("newest")]
    for m in measures:
        n, sx, sy = F.col(f"_n_{m}"), F.col(f"_sx_{m}"), F.col(f"_sy_{m}")
        sxy, sxx = F.col(f"_sxy_{m}"), F.col(f"_sxx_{m}")
        denom = n * sxx - sx * sx
        slope = F.when((n >= 2) & (F.abs(denom) > F.lit(1e-12)), (n * sxy - sx * sy) / denom) \
            .when(n >= 1, F.lit(0.0))
        level = F.when(n >= 1, (sy - slope * sx) / n)
        out += [n.alias(f"{m}_points"), slope.alias(f"{m}_slope_per_hour"),
                level.alias(f"{m}_level")]
    return sums.select(*out)


def predictive_alerts(readings: DataFrame, lookback_hours: float = LOOKBACK_HOURS,
                      horizon_hours: float = HORIZON_HOURS) -> DataFrame:
    """Per room: the projected temperature, humidity and CO2 ``horizon_hours`` after its
    newest reading, the alert status and warning details those values would raise, and
    whether that is worse than the status of the newest reading."""
    trends = room_trends(readings, lookback_hours)
    h = F.lit(float(horizon_hours))
    ahead = F.make_dt_interval(secs=F.lit(float(horizon_hours) * 3600.0))
    now = R.alert_status("room_type", "newest.temperature", "newest.humidity", "newest.co2_ppm")
    projected = trends.select(
        "room_id", "room_type", "last_reading_at",
        (F.col("last_reading_at") + ahead).alias("predicted_for"),
        *[R.round_half_even(F.col(f"{m}_level") + F.col(f"{m}_slope_per_hour") * h, 2)
          .alias(f"predicted_{m}") for m in ("temperature", "humidity")],
        F.rint(F.col("co2_ppm_level") + F.col("co2_ppm_slope_per_hour") * h).cast("long")
        .alias("predicted_co2_ppm"),
        *[F.col(f"{m}_slope_per_hour") for m in FORECAST_MEASURES],
        F.least(*[F.col(f"{m}_points") for m in FORECAST_MEASURES]).alias("points"),
        now.alias("_now"))

    def level(c):
        return F.when(c == "CRITICAL", 2).when(c == "WARNING", 1).otherwise(0)

    predicted = R.alert_status("room_type", "predicted_temperature", "predicted_humidity",
                               "predicted_co2_ppm")
    details = R.alert_details("room_type", "predicted_temperature", "predicted_humidity",
                              "predicted_co2_ppm")
    return (projected.withColumn("predicted_alert_status", predicted)
            .withColumn("predicted_alert_details", details)
            .withColumn("escalating", level(F.col("predicted_alert_status")) > level(F.col("_now")))
            .drop("_now"))
