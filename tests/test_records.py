"""Records of changing form. The records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from sensorlake.plans.records import Form, land_records, read_form, read_records
from sensorlake.schemas import _schema

UTC = dt.timezone.utc
OLD = [("received_at", TimestampType()), ("room_id", StringType()), ("temperature", DoubleType()), ("co2_ppm", LongType())]
FORMS = [Form(1, _schema(*OLD)),
         Form(2, _schema(*OLD, ("light_lux", LongType())), dt.datetime(2026, 3, 10, tzinfo=UTC)),
         Form(3, _schema(*OLD, ("light_lux", LongType())), dt.datetime(2026, 3, 20, tzinfo=UTC), ("temperature",))]


def _record(day: int, **fields) -> str:
    return json.dumps({"received_at": f"2026-03-{day:02}T00:00:00.000001Z", **fields})


def _land(spark, texts, forms, base, name):
    table = land_records(spark, spark.createDataFrame([(t,) for t in texts], "value string"), forms, base, name)
    return sorted((tuple(r)[1:] for r in table.collect()), key=str)


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="sensorlake-records-")


def test_forms_end_in_one_table(spark, base):
    first = [_record(9, room_id="A", temperature=21.123456789012345, co2_ppm=400), _record(9, room_id="A", temperature="error")]
    assert _land(spark, first, FORMS[:1], base, "a") == [
        ("A", 21.123456789012345, 400, 1, None), ("A", None, None, 1, "temperature")]
    second = [_record(9, room_id="late"), _record(10, room_id="B", temperature=1e-7, light_lux=7),
              _record(20, room_id="C", temperature="-23,45"), _record(21, room_id="C", temperature="error", co2_ppm="many")]
    want = sorted([
        ("A", 21.123456789012345, 400, None, 1, None), ("A", None, None, None, 1, "temperature"),
        ("late", None, None, None, 1, None), ("B", 1e-7, None, 7, 2, None), ("C", -23.45, None, None, 3, None),
        ("C", None, None, None, 3, "temperature,co2_ppm")], key=str)
    assert _land(spark, second, FORMS, base, "b") == want
    assert _land(spark, second, FORMS, base, "b") == want  # a repeated landing replaces itself
    assert read_records(spark, FORMS, base, "quarantine").count() == 2
    assert sorted(r.value for r in spark.read.parquet(f"{base}/sent").collect()) == sorted(first + second)


def test_odd_records(spark, base):
    texts = [None, "", "no json", "[1]", "{}", '{"temperature": NaN}', _record(21, temperature=None), _record(21, temperature="NaN"),
             _record(21, temperature="1,2,3"), _record(21, temperature="9" * 400), _record(21, extra={"a": [1]}, room_id="")]
    got = _land(spark, texts, FORMS, base, "a")
    assert len(got) == len(texts) and all(r[1] is None and r[-2] == 3 for r in got)
    assert sorted(r[-1] or "" for r in got) == [""] * 3 + ["record"] * 5 + ["temperature"] * 3
    assert _land(spark, [], FORMS, base, "b") == got


def test_texts_are_searched_again_for_missing_values_only(spark):
    plan = read_form(spark.createDataFrame([("{}",)], "value string"), FORMS[0])._jdf.queryExecution().analyzed().toString()
    assert "AND isnotnull(get_json_object" in plan and "(isnotnull(get_json_object" not in plan
