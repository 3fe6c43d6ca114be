"""Behaviour the jobs promise beyond their rows: reruns, failures, round trips and the
split between quarantine and clean rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake import jobs, schemas
from sensorlake.plans import dashboard as D
from sensorlake.plans.dashboard import comfort_distribution, filter_buildings
from sensorlake.plans.layers import Layers
from sensorlake.plans.reprocess import rebuild_dates, reprocess_late_dates
from sensorlake.sources import readers
from sensorlake.sources.tables import load_readings, load_rooms
from tests.conftest import normalise


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="sensorlake-job-")


def test_batch_layer_run_rerun_is_identical(spark, tiny):
    out = _fresh()
    first = sorted(tuple(r) for r in jobs.batch_layer_run(spark, tiny, out).collect())
    tables = ("bronze", "silver", "dim_room", "dim_time", "fact_sensor_readings", "summary_hourly")
    before = {t: normalise(spark.read.parquet(os.path.join(out, t)).collect()) for t in tables}
    second = sorted(tuple(r) for r in jobs.batch_layer_run(spark, tiny, out).collect())
    after = {t: normalise(spark.read.parquet(os.path.join(out, t)).collect()) for t in tables}
    assert first == second
    for t in tables:
        assert before[t] == after[t], t
    counts = dict(first)
    assert counts["dim_alert"] == 3 and counts["bronze"] == load_readings(spark, tiny).count()


def test_bronze_rerun_replaces_partitions(spark, tiny):
    out = _fresh()
    once = jobs.build_bronze(spark, tiny, out).count()
    twice = jobs.build_bronze(spark, tiny, out).count()
    assert once == twice == load_readings(spark, tiny).count()


def test_upsert_dim_room_keeps_keys_and_rerun_adds_nothing(spark, tiny):
    readings, rooms = load_readings(spark, tiny), load_rooms(spark, tiny)
    stored = Layers(readings.where(F.col("received_at") <= F.lit(jobs.LATE_CUTOFF)), rooms).dim_room
    stored_rows = {tuple(r) for r in stored.collect()}
    out = _fresh()
    merged = jobs.upsert_dim_room(spark, tiny, out=out)
    merged_rows = {tuple(r) for r in merged.collect()}
    assert stored_rows <= merged_rows
    keys = [r["room_key"] for r in merged.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    again = {tuple(r) for r in jobs.upsert_dim_room(spark, tiny, out=out).collect()}
    assert again == merged_rows and len(keys) == len(again)


def test_reprocess_late_dates_is_idempotent(spark, tiny):
    out = _fresh()
    first = normalise(jobs.reprocess_late_dates(spark, tiny, out=out).collect())
    assert first
    state_fact = os.path.join(out, "state", "fact")
    before = normalise(spark.read.parquet(state_fact).collect())
    paths = {n: os.path.join(out, "state", n) for n in ("silver", "dim_room", "fact", "summary_hourly")}
    dates = spark.read.parquet(os.path.join(out, "affected_dates"))
    second = normalise(rebuild_dates(load_readings(spark, tiny), load_rooms(spark, tiny), dates,
                                     paths).collect())
    assert first == second
    assert normalise(jobs.reprocess_late_dates(spark, tiny, out=out).collect()) == first
    assert normalise(spark.read.parquet(state_fact).collect()) == before


def test_late_batches_share_one_stored_room_dimension(spark, tiny):
    out = _fresh()
    readings, rooms = load_readings(spark, tiny), load_rooms(spark, tiny)
    cuts = [jobs.LATE_CUTOFF, jobs.LATE_CUTOFF + dt.timedelta(days=4), dt.datetime(2027, 1, 1)]
    stored: dict[int, tuple] = {}
    for cutoff, until in zip(cuts, cuts[1:]):
        arrived = readings.where(F.col("received_at") <= F.lit(until))
        assert reprocess_late_dates(arrived, rooms, cutoff, out).count()
        now = {r["room_key"]: tuple(r) for r in spark.read.parquet(os.path.join(out, "state", "dim_room")).collect()}
        assert stored.items() <= now.items()
        stored = now
        fact = spark.read.parquet(os.path.join(out, "state", "fact")).where("room_key is not null")
        assert {r[0] for r in fact.select("room_key").distinct().collect()} <= set(stored)


def test_data_dictionary_rejects_wrong_description_count(spark, tiny):
    bronze = jobs.layers(spark, tiny).bronze
    with pytest.raises(ValueError):
        D.data_dictionary(bronze, D.BRONZE_DESCRIPTIONS[:-1])
    rows = jobs.data_dictionary(spark, tiny, out=_fresh()).collect()
    assert [r["column_order"] for r in rows] == list(range(1, 25))
    first = bronze.orderBy("ingest_seq").first()
    assert rows[0]["sample_value"] == first["sensor_id"]


def test_export_round_trips(spark, tiny):
    got = jobs.export_filtered_readings(spark, tiny, out=_fresh())
    want = jobs.building_readings(spark, tiny)
    assert got.count() == want.count() > 0
    cols = ["ingest_seq", "building", "room_id", "timestamp", "temperature", "humidity",
            "co2_ppm", "alert_status"]
    assert normalise(got.select(*cols).collect()) == normalise(want.select(*cols).collect())


def test_quarantine_and_clean_split_bronze(spark, tiny):
    out = _fresh()
    bad = jobs.quarantine_readings(spark, tiny, out=out).count()
    clean = spark.read.parquet(os.path.join(out, "clean")).count()
    assert bad + clean == load_readings(spark, tiny).count()
    # Silver also keeps first copies without a sensor; quarantine sets those aside.
    assert clean == jobs.layers(spark, tiny).silver.where(F.col("sensor_id").isNotNull()).count()


def test_land_multi_format_and_footprint(spark, tiny):
    out = _fresh()
    report = {r["output"]: r for r in jobs.land_multi_format(spark, tiny, out).collect()}
    n = load_readings(spark, tiny).count()
    assert set(report) == {"csv", "json", "parquet", "parquet_partitioned"}
    assert all(r["written"] and r["row_count"] == n for r in report.values())
    sizes = {r["output"]: r for r in jobs.storage_footprint(spark, tiny, out).collect()}
    assert sizes["csv"]["ratio_to_csv"] == 1.0 and sizes["csv"]["pct_saved"] == 0.0
    assert sizes["parquet"]["size_mb"] < sizes["csv"]["size_mb"]
    for r in sizes.values():
        assert r["mb_saved"] == pytest.approx(sizes["csv"]["size_mb"] - r["size_mb"])


def test_parse_fails_on_malformed_text(spark):
    from sensorlake.plans.silver import cast_temporal
    # Made-up landed text, one row deliberately impossible.
    ok = spark.createDataFrame([("2026-03-02 10:00:00.000120", "2026-03-02"), (None, None)],
                               "timestamp string, date string")
    rows = cast_temporal(ok).collect()
    assert rows[0]["timestamp"].microsecond == 120 and rows[1]["date"] is None
    for ts, d in (("2026-02-30 10:00:00", "2026-02-28"), ("", "2026-03-02"),
                  ("2026-03-02 10:00:00", "2026-02-30")):
        bad = spark.createDataFrame([(ts, d)], "timestamp string, date string")
        with pytest.raises(Exception):
            cast_temporal(bad).collect()


def test_first_available_fails_clearly(spark):
    base = _fresh()
    with pytest.raises(FileNotFoundError, match="tried"):
        readers.read_first_available(spark, [("parquet", os.path.join(base, "a")),
                                             ("csv", os.path.join(base, "b"))], schemas.READINGS)


def test_partitioned_bronze_prunes_on_date_str(spark, tiny):
    df = jobs.scan_bronze_partitioned(spark, tiny, out=_fresh())
    plan = df.where(F.col("date_str") == "2026-03-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_str" in plan


def test_reprocessed_fact_equals_full_rebuild_with_merged_keys(spark, tiny):
    out = _fresh()
    got = jobs.reprocess_late_dates(spark, tiny, out=out)
    readings, rooms = load_readings(spark, tiny), load_rooms(spark, tiny)
    merged_dim = spark.read.parquet(os.path.join(out, "state", "dim_room"))
    full = Layers(readings, rooms)
    full.__dict__["dim_room"] = merged_dim
    dates = spark.read.parquet(os.path.join(out, "affected_dates"))
    want = (full.fact.join(dates, "partition_date", "left_semi")
            .select(*got.columns))
    assert normalise(got.collect()) == normalise(want.collect())


def test_build_silver_reports_duplicates(spark, tiny):
    out = _fresh()
    silver = jobs.build_silver(spark, tiny, out)
    report = spark.read.parquet(os.path.join(out, "dedup_report")).first()
    bronze = jobs.layers(spark, tiny).bronze
    keys = bronze.select("sensor_id", "timestamp").distinct().count()
    assert report["bronze_rows"] == bronze.count()
    assert report["duplicates_removed"] == report["bronze_rows"] - keys
    assert silver.count() <= keys


def test_merge_stream_rerun_adds_nothing_twice(spark, tiny):
    out = _fresh()
    first = normalise(jobs.merge_stream_into_bronze(spark, tiny, out).collect())
    second = normalise(jobs.merge_stream_into_bronze(spark, tiny, out).collect())
    assert first == second
    path = os.path.join(out, "bronze")
    table = spark.read.option("mergeSchema", True).parquet(path)
    assert "source" in table.columns and "producer_run" in table.columns
    appended = table.where(F.col("source") == "stream")
    assert appended.count() == appended.select("sensor_id", "timestamp").distinct().count()


def test_query_suite_reports_match_the_queries(spark, tiny):
    got = {r["report"]: r for r in jobs.query_suite_run(spark, tiny, out=_fresh()).collect()}
    assert set(got) == {"building_climate", "hot_rooms", "hourly_trend", "efficiency_by_room_type"}
    for name, row in got.items():
        assert row["row_count"] == getattr(jobs, name)(spark, tiny).count(), name
        saved = spark.read.option("header", True).csv(row["path"])
        assert saved.count() == row["row_count"]


def test_dashboard_refresh_datasets(spark, tiny):
    got = {r["dataset"]: r for r in jobs.dashboard_refresh(spark, tiny, out=_fresh()).collect()}
    assert got["kpis"]["row_count"] == 1
    assert got["export"]["row_count"] == jobs.building_readings(spark, tiny).count()
    assert got["temperature_series"]["row_count"] == got["export"]["row_count"]
    # Only the selected buildings count, in every dataset.
    selected = filter_buildings(jobs.layers(spark, tiny).bronze, jobs.DEFAULT_BUILDINGS).persist()
    assert got["room_hour_heatmap"]["row_count"] == selected.select("room_id").distinct().count()
    assert normalise(spark.read.parquet(got["comfort_distribution"]["path"]).collect()) == \
        normalise(comfort_distribution(selected).collect())
    selected.unpersist()
