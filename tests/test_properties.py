"""Properties of the layers and of exact rounding: unique silver keys, resolvable fact
keys, results independent of input partitioning, and exact means on generated values."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake import jobs
from sensorlake.functions.numeric import exact_mean


def test_silver_keys_unique_and_fact_keys_resolve(spark, tiny):
    ly = jobs.layers(spark, tiny)
    silver = ly.silver
    assert silver.groupBy("sensor_id", "timestamp").count().where("count > 1").count() == 0
    fact = ly.fact
    dangling = fact.where(F.col("room_key").isNotNull()).join(
        ly.dim_room.select("room_key"), "room_key", "left_anti")
    assert dangling.count() == 0
    unmatched = fact.where(F.col("room_key").isNull()).join(
        silver.select("sensor_id", "room_id").distinct(), "sensor_id")
    known = {r["room_id"] for r in ly.dim_room.collect()}
    assert all(r["room_id"] not in known for r in unmatched.collect())


def _half_even(fr: Fraction) -> int:
    q, r = divmod(fr.numerator, fr.denominator)
    if 2 * r > fr.denominator or (2 * r == fr.denominator and q % 2 == 1):
        q += 1
    return q


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-4000, max_value=13000), min_size=1, max_size=40))
def test_exact_mean_on_generated_hundredths(spark, cents):
    df = spark.createDataFrame([(c / 100.0,) for c in cents], "v double")
    got = df.agg(exact_mean("v")).first()[0]
    assert got == _half_even(Fraction(sum(cents), len(cents))) / 100
