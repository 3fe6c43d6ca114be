"""Boundary vectors for the domain rules, on rows built here (made-up readings)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake import functions as R
from sensorlake.plans.bronze import device_labels

BRONZE_VECTORS = [
    # room_type, t, h, co2, occ, cap, ac, alert, details, comfort, efficiency
    ("Lab", 25.0, 65.0, 800, 10, 20, "OFF", "NORMAL", None, "Comfortable", 86.7),
    ("Lab", 27.0, 70.0, 1200, 4, 20, "OFF", "NORMAL", None, "Acceptable", 63.3),
    ("Lab", 29.0, 55.0, 1500, 5, 20, "ON", "WARNING",
     "Temperature comfort: 29.0°C; CO2 elevated: 1500ppm", "Uncomfortable", 56.7),
    ("Lab", 23.0, 71.0, 1501, 0, 20, "OFF", "CRITICAL",
     "High humidity: 71.0%; CO2 elevated: 1501ppm", "Uncomfortable", 66.0),
    ("Lab", 17.0, 55.0, 500, 0, 20, "OFF", "CRITICAL", None, "Uncomfortable", 80.0),
    ("Lab", 40.0, 55.0, 3000, 20, 20, "ON", "CRITICAL",
     "Temperature comfort: 40.0°C; CO2 elevated: 3000ppm", "Uncomfortable", 0.0),
    ("Storage", 22.0, 49.0, 600, 0, 5, "OFF", "NORMAL", None, "Optimal Storage", 92.7),
    ("Storage", 22.0, 50.0, 600, 0, 5, "OFF", "NORMAL", None, "Suboptimal", 93.3),
    ("Storage", 23.5, 51.0, 601, 0, 5, "ON", "WARNING",
     "Storage temp high: 23.5°C; Humidity risk: 51.0%; Ventilation needed: 601ppm",
     "Suboptimal", 95.7),
    (None, None, 50.0, 700, None, 0, "OFF", "NORMAL", None, "Uncomfortable", None),
    (" Storage", 23.0, 45.0, 650, 1, 0, "OFF", "NORMAL", None, "Comfortable", 93.3),
]


def test_bronze_rule_vectors(spark):
    rows = [(i, v[0], v[1], v[2], v[3], v[4], v[5]) for i, v in enumerate(BRONZE_VECTORS)]
    df = spark.createDataFrame(rows, "i int, room_type string, temperature double, "
                                     "humidity double, co2_ppm bigint, occupancy_count bigint, "
                                     "room_capacity bigint")
    got = {r["i"]: r for r in device_labels(df).collect()}
    for i, v in enumerate(BRONZE_VECTORS):
        r = got[i]
        assert (r["ac_status"], r["alert_status"], r["alert_details"], r["thermal_comfort"],
                r["energy_efficiency"]) == v[6:], f"row {i}"


def test_occupancy_pct(spark):
    df = spark.createDataFrame([(1, 3, 0), (2, None, 10), (3, 1, 3), (4, 5, None), (5, 1, 8)],
                               "i int, occupancy_count bigint, room_capacity bigint")
    got = {r[0]: r[1] for r in df.select("i", R.occupancy_pct()).collect()}
    assert got == {1: 0.0, 2: None, 3: 33.3, 4: 0.0, 5: 12.5}


@pytest.mark.parametrize("t,h,comfort", [
    (26.0, 60.0, "Comfortable"), (28.0, 80.0, "Too Hot"), (28.01, 50.0, "Too Hot"),
    (21.99, 80.0, "Too Cold"), (22.0, 60.01, "Too Humid"), (22.0, 39.99, "Too Dry"),
    (None, 50.0, "Too Dry")])
def test_silver_comfort(spark, t, h, comfort):
    df = spark.createDataFrame([(t, h)], "temperature double, humidity double")
    assert df.select(R.comfort_silver()).first()[0] == comfort


@pytest.mark.parametrize("co2,silver,stream", [
    (0, None, "Excellent"), (800, "Excellent", "Good"), (1200, "Good", "Moderate"),
    (2000, "Moderate", "Moderate"), (2001, "Poor", "Moderate"), (5001, None, "Moderate"),
    (None, None, "Moderate")])
def test_air_quality(spark, co2, silver, stream):
    df = spark.createDataFrame([(co2,)], "co2_ppm bigint")
    row = df.select(R.air_quality_silver(), R.stream_air_quality()).first()
    assert (row[0], row[1]) == (silver, stream)


def test_ac_efficiency(spark):
    df = spark.createDataFrame([("OFF", 0.0), ("ON", 29.9), ("ON", 30.0), ("ON", None)],
                               "ac_status string, occupancy_pct double")
    assert [r[0] for r in df.select(R.efficiency_ac()).collect()] == [100, 70, 100, 100]


def test_clamp(spark):
    df = spark.createDataFrame([(45.0, 10.0, 5000, 30, 25), (None, None, None, -1, None),
                                (19.999, 75.004, 300, 3, 10)],
                               "temperature double, humidity double, co2_ppm bigint, "
                               "occupancy_count bigint, room_capacity bigint")
    rows = [tuple(r) for r in df.select(*[v.alias(k) for k, v in R.clamp_measures().items()]).collect()]
    assert rows == [(30.0, 40.0, 1800, 25), (None, None, None, 0), (20.0, 75.0, 400, 3)]


def test_event_id_and_iso_text(spark):
    import datetime as dt
    df = spark.createDataFrame([(42, dt.datetime(2026, 3, 2, 14, 5, 0)),
                                (1234567, dt.datetime(2026, 3, 2, 14, 5, 0, 120))],
                               "n bigint, ts timestamp")
    rows = df.select(R.event_id_text(F.col("n")), R.iso_timestamp_text("ts")).collect()
    assert [tuple(r) for r in rows] == [("EVT_000042", "2026-03-02T14:05:00"),
                                        ("EVT_1234567", "2026-03-02T14:05:00.000120")]


def test_calendar(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2026, 3, 7, 23, 59),), (dt.datetime(2026, 3, 9, 0, 0),)],
                               "timestamp timestamp")
    rows = df.select(*[v.alias(k) for k, v in R.calendar_features().items()],
                     R.time_key().alias("k")).collect()
    assert [tuple(r) for r in rows] == [("Saturday", "Yes", "2026-03-07", 23, 2026030723),
                                        ("Monday", "No", "2026-03-09", 0, 2026030900)]
