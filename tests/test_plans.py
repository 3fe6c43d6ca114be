"""Physical plans: no Python in any job, pruned scans, broadcast dimensions on stored
tables, partition pruning for the trailing-day query, and combining aggregates."""

from __future__ import annotations

import re
import tempfile

import pytest

from sensorlake import jobs
from sensorlake.plans import bronze, gold, reprocess
from sensorlake.sources.tables import load_readings, load_rooms

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tiny):
    ly = jobs.layers(spark, tiny)
    ly.land(tempfile.mkdtemp(prefix="sensorlake-plan-"))
    return ly


def test_queries_read_a_stored_warehouse(spark, tiny):
    folder = tempfile.mkdtemp(prefix="sensorlake-plan-")
    jobs.batch_layer_run(spark, tiny, folder)
    assert "Window" not in _plan(jobs.efficiency_by_room_type(spark, tiny, warehouse=folder))
    for job in (jobs.building_climate, jobs.hourly_trend, jobs.top_hot_rooms):
        assert job(spark, tiny, warehouse=folder).collect() == job(spark, tiny).collect()


@pytest.mark.parametrize("name", ["build_bronze_clamped", "attach_rooms_asof", "dashboard_kpis",
                                  "quality_report", "fill_forward", "interpolate_gaps",
                                  "impute_median", "room_hour_heatmap", "merge_stream_into_bronze",
                                  "predictive_alerts", "describe_measures", "dedup_event_log"])
def test_no_python_in_jobs(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_prunes_columns_and_pushes_filters(spark, tiny):
    plan = _plan(jobs.hot_readings(spark, tiny).select("ingest_seq", "temperature"))
    assert "ReadSchema: struct<ingest_seq:bigint,temperature:double>" in plan
    assert "PushedFilters: [IsNotNull(temperature), GreaterThan(temperature,28.0)]" in plan


def test_dedup_reduces_before_shuffle(spark, tiny):
    plan = _plan(jobs.dedup_first_readings(spark, tiny))
    # A per-key limit of one row runs below the exchange on the key (copies are reduced
    # in each task) and again above it.
    above, below = plan.split("Exchange hashpartitioning(room_id", 1)
    assert "WindowGroupLimit" in below and "Partial" in below.split("\n")[1]
    assert "Final" in above


def test_landing_bronze_shuffles_only_the_landed_columns(spark, tiny, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(bronze, "write_partitioned", lambda df, path, *columns, **how: written.append((df, how)) or path)
    bronze.land_bronze(load_readings(spark, tiny), load_rooms(spark, tiny), str(tmp_path))
    (df, how), = written
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert how == {"dealt": True}
    assert plan.index("Join") < plan.index("RebalancePartitions")  # the join comes after the shuffle


def test_silver_shuffles_only_the_measured_columns(spark, tiny):
    plan = jobs.layers(spark, tiny).silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("RepartitionByExpression")  # rooms and labels come after the shuffle


def test_fact_is_landed_without_a_shuffle_of_its_own(spark, monkeypatch):
    written = []
    monkeypatch.setattr(gold, "write_partitioned", lambda df, path, *columns, **how: written.append(how) or path)
    gold.land_fact(spark.range(1), "fact")
    assert written == [{"dealt": True}]


def test_reprocessing_deals_only_summaries_by_date(spark, tiny, tmp_path, monkeypatch):
    write, dealt = reprocess.sinks.write_partitioned, []
    monkeypatch.setattr(reprocess.sinks, "write_partitioned",
                        lambda df, path, *columns, **how: dealt.append(columns) or write(df, path, *columns, **how))
    jobs.reprocess_late_dates(spark, tiny, out=str(tmp_path))
    assert dealt == [("summary_date",)] * 2  # the first landing and the rebuild


def test_tasks_keep_the_files_of_several_dates_open(spark):
    rows = spark.range(1000, numPartitions=1).selectExpr("id", "date_add(date'2026-03-01', int(id % 20)) AS day")
    spark.sql("DROP TABLE IF EXISTS open_files")
    rows.createOrReplaceTempView("open_rows")
    spark.sql("CREATE TABLE open_files (id LONG, day DATE) USING parquet PARTITIONED BY (day)")
    plan = spark.sql("EXPLAIN INSERT INTO open_files SELECT id, day FROM open_rows").first()[0]
    spark.sql("DROP TABLE open_files")
    assert "Execute InsertInto" in plan and "Sort [" not in plan
