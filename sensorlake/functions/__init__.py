"""Column expressions: rounding, domain rules and calendar fields. All run JVM-side."""

from sensorlake.functions.numeric import (exact_mean, exact_std, nan_to_null,
                                          ratio_half_even, round_half_even)
from sensorlake.functions.rules import (ac_status, air_quality_silver, alert_details,
                                        alert_status, clamp_measures, comfort_clinical,
                                        comfort_silver, efficiency_ac, efficiency_setpoint,
                                        is_storage, occupancy_pct, sensor_id, stream_air_quality,
                                        stream_alert_details, stream_comfort)
from sensorlake.functions.calendar import (calendar_features, event_id_text, iso_timestamp_text,
                                           parse_date_text, parse_timestamp_text, time_key,
                                           weekday_name)

__all__ = [
    "exact_mean", "exact_std", "nan_to_null", "ratio_half_even", "round_half_even", "ac_status",
    "air_quality_silver", "alert_details", "alert_status", "clamp_measures", "comfort_clinical",
    "comfort_silver", "efficiency_ac", "efficiency_setpoint", "is_storage", "occupancy_pct",
    "sensor_id", "stream_air_quality", "stream_alert_details", "stream_comfort",
    "calendar_features", "event_id_text", "iso_timestamp_text", "parse_date_text",
    "parse_timestamp_text", "time_key", "weekday_name",
]
