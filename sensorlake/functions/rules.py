"""Domain rules for room readings, as Spark column expressions.

Two rule families exist and are kept apart on purpose: the device-side (bronze) rules
that a sensor gateway applies to every reading, and the cleaned-layer (silver) and
live-stream rules, which use different thresholds for the same label names.
Comparisons with null are false, so a missing measure falls through to the default
label instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.numeric import ratio_half_even, round_half_even

# Thresholds, as the rules state them.
STORAGE_TYPE = "Storage"
SENSOR_MODEL = "DHT22"

CRITICAL_TEMP_HIGH = 29.0
CRITICAL_TEMP_LOW = 18.0
CRITICAL_CO2 = 1500

# Warning limits: (temperature, humidity, co2) for storage rooms and for other rooms.
STORAGE_WARNING = (23.0, 50.0, 600)
ROOM_WARNING = (27.0, 70.0, 1200)

# Warning messages, in temperature, humidity, CO2 order.
STORAGE_MESSAGES = ("Storage temp high: {}°C", "Humidity risk: {}%", "Ventilation needed: {}ppm")
ROOM_MESSAGES = ("Temperature comfort: {}°C", "High humidity: {}%", "CO2 elevated: {}ppm")


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def _true(cond: Column) -> Column:
    """A condition that is false, not null, when an operand is null."""
    return F.coalesce(cond, F.lit(False))


def is_storage(room_type="room_type") -> Column:
    """True only for the exact type name 'Storage'."""
    return _true(_c(room_type) == F.lit(STORAGE_TYPE))


def sensor_id(room_id="room_id", model: str = SENSOR_MODEL) -> Column:
    """'SENS_<room_id>_<model>'; null when the room is unknown."""
    return F.concat(F.lit("SENS_"), _c(room_id), F.lit(f"_{model}"))


def occupancy_pct(occ="occupancy_count", cap="room_capacity") -> Column:
    """Head count as percent of capacity, 1 dp; 0.0 when capacity is 0 or unknown."""
    occ, cap = _c(occ), _c(cap)
    tenths = ratio_half_even(occ.cast("long") * 1000, cap.cast("long"))
    return F.when(_true(cap > 0), tenths / F.lit(10.0)).otherwise(F.lit(0.0))


def ac_status(room_type="room_type", t="temperature", occ="occupancy_count",
              cap="room_capacity") -> Column:
    """Expected air-conditioner state: storage cools above 22 °C, other rooms above
    25 °C when more than a fifth occupied."""
    t, occ, cap = _c(t), _c(occ), _c(cap)
    storage_on = _true(t > 22)
    room_on = _true((t > 25) & (occ > F.lit(0.2) * cap))
    on = F.when(is_storage(room_type), storage_on).otherwise(room_on)
    return F.when(on, F.lit("ON")).otherwise(F.lit("OFF"))


def _warning_flags(room_type, t, h, co2):
    storage = is_storage(room_type)
    st, sh, sc = STORAGE_WARNING
    rt, rh, rc = ROOM_WARNING
    t_hi = _true(F.when(storage, _c(t) > st).otherwise(_c(t) > rt))
    h_hi = _true(F.when(storage, _c(h) > sh).otherwise(_c(h) > rh))
    c_hi = _true(F.when(storage, _c(co2) > sc).otherwise(_c(co2) > rc))
    return storage, t_hi, h_hi, c_hi


def alert_status(room_type="room_type", t="temperature", h="humidity", co2="co2_ppm") -> Column:
    """CRITICAL on hard limits in any room, else WARNING on the room's limits, else NORMAL."""
    _, t_hi, h_hi, c_hi = _warning_flags(room_type, t, h, co2)
    critical = _true((_c(t) > CRITICAL_TEMP_HIGH) | (_c(t) < CRITICAL_TEMP_LOW)
                     | (_c(co2) > CRITICAL_CO2))
    return (F.when(critical, F.lit("CRITICAL"))
            .when(t_hi | h_hi | c_hi, F.lit("WARNING"))
            .otherwise(F.lit("NORMAL")))


def _message(template: str, value: Column) -> Column:
    before, after = template.split("{}")
    return F.concat(F.lit(before), value.cast("string"), F.lit(after))


def alert_details(room_type="room_type", t="temperature", h="humidity", co2="co2_ppm") -> Column:
    """One message per passed warning limit, joined by '; '; null when none passed."""
    storage, t_hi, h_hi, c_hi = _warning_flags(room_type, t, h, co2)
    parts = []
    for flag, value, s_msg, r_msg in zip((t_hi, h_hi, c_hi), (_c(t), _c(h), _c(co2)),
                                         STORAGE_MESSAGES, ROOM_MESSAGES):
        text = F.when(storage, _message(s_msg, value)).otherwise(_message(r_msg, value))
        parts.append(F.when(flag, text))
    return F.nullif(F.concat_ws("; ", *parts), F.lit(""))


def comfort_clinical(room_type="room_type", t="temperature", h="humidity") -> Column:
    """Device-side comfort label; storage rooms have their own rule."""
    t, h = _c(t), _c(h)
    storage_ok = _true(t.between(18, 22) & (h < 50))
    comfortable = _true(t.between(22, 25) & h.between(45, 65))
    acceptable = _true(t.between(20, 27) & h.between(40, 70))
    other = (F.when(comfortable, F.lit("Comfortable"))
             .when(acceptable, F.lit("Acceptable"))
             .otherwise(F.lit("Uncomfortable")))
    storage = F.when(storage_ok, F.lit("Optimal Storage")).otherwise(F.lit("Suboptimal"))
    return F.when(is_storage(room_type), storage).otherwise(other)


def efficiency_setpoint(t="temperature", h="humidity", co2="co2_ppm") -> Column:
    """Mean closeness to 23 °C, 55 % and CO2 below 800 ppm, 1 dp, clipped to [0, 100]."""
    t, h, co2 = _c(t), _c(h), _c(co2)
    t_part = F.lit(100.0) - F.abs(t - F.lit(23.0)) * F.lit(10.0)
    h_part = F.lit(100.0) - F.abs(h - F.lit(55.0)) * F.lit(2.0)
    c_part = F.when(co2 < 800, F.lit(100.0)).otherwise(
        F.lit(100.0) - (co2 - F.lit(800)).cast("double") / F.lit(10.0))
    score = round_half_even((t_part + h_part + c_part) / F.lit(3.0), 1)
    clipped = F.greatest(F.lit(0.0), F.least(F.lit(100.0), score))
    return F.when(t.isNotNull() & h.isNotNull() & co2.isNotNull(), clipped)


def _clip(c: Column, lo, hi) -> Column:
    return F.when(c.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def clamp_measures(t="temperature", h="humidity", co2="co2_ppm", occ="occupancy_count",
                   cap="room_capacity") -> dict:
    """Clip measures into the simulator's ranges; null stays null.

    Returns a mapping of column name to clipped expression, for ``withColumns``.
    """
    occ_c, cap_c = _c(occ), _c(cap)
    occ_clip = F.when(occ_c.isNull(), F.lit(None).cast("long")).when(
        cap_c.isNull(), F.greatest(F.lit(0).cast("long"), occ_c)).otherwise(
        F.greatest(F.lit(0).cast("long"), F.least(cap_c, occ_c)))
    return {
        "temperature": round_half_even(_clip(_c(t), 20.0, 30.0), 2),
        "humidity": round_half_even(_clip(_c(h), 40.0, 75.0), 2),
        "co2_ppm": _clip(_c(co2), 400, 1800).cast("long"),
        "occupancy_count": occ_clip.cast("long"),
    }


def comfort_silver(t="temperature", h="humidity") -> Column:
    """Cleaned-layer comfort label."""
    t, h = _c(t), _c(h)
    return (F.when(_true(t.between(22, 26) & h.between(40, 60)), F.lit("Comfortable"))
            .when(_true(t > 26), F.lit("Too Hot"))
            .when(_true(t < 22), F.lit("Too Cold"))
            .when(_true(h > 60), F.lit("Too Humid"))
            .otherwise(F.lit("Too Dry")))


def air_quality_silver(co2="co2_ppm") -> Column:
    """Right-closed CO2 bins; null outside (0, 5000] or when unknown."""
    c = _c(co2)
    return (F.when(_true((c > 0) & (c <= 800)), F.lit("Excellent"))
            .when(_true((c > 800) & (c <= 1200)), F.lit("Good"))
            .when(_true((c > 1200) & (c <= 2000)), F.lit("Moderate"))
            .when(_true((c > 2000) & (c <= 5000)), F.lit("Poor")))


def efficiency_ac(ac="ac_status", pct="occupancy_pct") -> Column:
    """Air-conditioning efficiency: 70 when cooling a room under 30 % full, else 100."""
    low = _true(_c(pct) < 30)
    off = _true(_c(ac) == F.lit("OFF"))
    return F.when(off, F.lit(100)).when(low, F.lit(70)).otherwise(F.lit(100)).cast("long")


def stream_alert_details(t="temperature", co2="co2_ppm") -> Column:
    """Live-stream alert reasons, joined by ','; null when none."""
    parts = [F.when(_true(_c(t) > 29), F.lit("HIGH_TEMP")),
             F.when(_true(_c(co2) > 1200), F.lit("HIGH_CO2"))]
    return F.nullif(F.concat_ws(",", *parts), F.lit(""))


def stream_comfort(t="temperature", h="humidity") -> Column:
    """Live-stream comfort label."""
    t, h = _c(t), _c(h)
    return (F.when(_true(t.between(22, 26) & h.between(40, 60)), F.lit("Comfortable"))
            .when(_true(t > 28), F.lit("Too Hot"))
            .otherwise(F.lit("Acceptable")))


def stream_air_quality(co2="co2_ppm") -> Column:
    """Live-stream air quality; an unknown CO2 value is 'Moderate'."""
    c = _c(co2)
    return (F.when(_true(c < 800), F.lit("Excellent"))
            .when(_true(c < 1200), F.lit("Good"))
            .otherwise(F.lit("Moderate")))
