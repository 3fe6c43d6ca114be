"""Text, sums and stream results that must survive storage, size and restarts."""

from __future__ import annotations

import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sensorlake import jobs
from sensorlake.functions.numeric import exact_std, ratio_half_even
from sensorlake.functions.rules import occupancy_pct
from sensorlake.operators.series import interpolate_gaps
from sensorlake.plans import dashboard
from sensorlake.sources import readers, sinks


def test_csv_keeps_text_as_it_is(spark):
    texts = ["laboratorium ", " x", "", None, 'say "hi"', "a,b", "line\nbreak", "back\\slash", '"', "ends\\", "NaN"]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    path = sinks.write_csv(df, tempfile.mkdtemp())
    assert sorted(readers.read_csv(spark, path, df.schema, multi_line=True).collect()) == sorted(df.collect())


def test_ratios_of_large_sums_are_exact(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(10**17, 9 * 10**17), rng.randrange(1, 10**6)) for _ in range(500)]
    df = spark.createDataFrame(rows, "n long, d long")
    for r in df.withColumn("q", ratio_half_even(F.col("n"), F.col("d"))).collect():
        assert r.q == round(Fraction(r.n, r.d))


def test_deviation_past_a_bigint_of_squares(spark):
    df = spark.range(20).select((F.col("id") % 2 * 20_000_000.0).alias("x"))
    assert df.agg(exact_std("x").alias("s")).first().s == 10259783.52


def test_occupancy_ties_round_to_even(spark):
    df = spark.createDataFrame([(23, 80), (1, 80), (5, 0), (None, 8)], "occ long, cap long")
    assert [r[0] for r in df.select(occupancy_pct("occ", "cap")).collect()] == [28.8, 1.2, 0.0, None]


def test_interpolation_between_nearest_values(spark):
    rows = [("a", m, v) for m, v in enumerate([None, 1.0, None, None, 4.0, None])]
    df = spark.createDataFrame(rows, "room_id string, m long, v double").select(
        "room_id", F.timestamp_seconds(F.col("m") * 60 + 3480).alias("timestamp"), "v")
    assert [r.v for r in interpolate_gaps(df, ["v"]).orderBy("timestamp").collect()] == [None, 1.0, 2.0, 3.0, 4.0, None]


def test_time_windows_once_after_a_restart(spark, tiny):
    out = tempfile.mkdtemp()
    first = sorted(jobs.stream_time_windows(spark, tiny, out).collect(), key=str)
    assert len({r[:3] for r in first}) == len(first)
    assert sorted(jobs.stream_time_windows(spark, tiny, out).collect(), key=str) == first


def test_refresh_follows_the_selection(spark, tiny):
    out = tempfile.mkdtemp()
    bronze = jobs.layers(spark, tiny).bronze
    building = bronze.where("building is not null").groupBy("building").count().orderBy("count").first().building
    paths = {r.dataset: r.path for r in jobs.dashboard_refresh(spark, tiny, [building], out).collect()}
    own = dashboard.filter_buildings(bronze, [building])
    rooms = {r.room_id for r in own.select("room_id").distinct().collect()}
    assert {r.room_id for r in spark.read.parquet(paths["room_means"]).collect()} == rooms
    assert {r.room_id for r in spark.read.parquet(paths["room_hour_heatmap"]).collect()} == rooms
    assert spark.read.parquet(paths["kpis"]).first() == dashboard.dashboard_kpis(own).first()
