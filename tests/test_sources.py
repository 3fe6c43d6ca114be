"""Round trips through every landed format, on rows built here with nulls, NaN,
microseconds and non-ASCII text (made-up readings)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

from pyspark.sql.types import StringType, StructField, StructType

from sensorlake import schemas
from sensorlake.plans.bronze import build_bronze
from sensorlake.plans.dashboard import export_filtered_readings
from sensorlake.sources import readers, sinks
from tests.conftest import normalise

ROWS = [
    (1, dt.datetime(2026, 3, 2, 8, 0, 0, 123456), dt.datetime(2026, 3, 2, 8, 0), "LAB-000001",
     21.5, 55.25, 600, 120, 3),
    (2, dt.datetime(2026, 3, 2, 9, 0, 1), dt.datetime(2026, 3, 2, 8, 59), None,
     float("nan"), None, None, 0, None),
    (2, dt.datetime(2026, 3, 2, 9, 0, 1), dt.datetime(2026, 3, 2, 8, 59), None,
     float("nan"), None, None, 0, None),
    (3, dt.datetime(2026, 3, 3, 0, 0), dt.datetime(2026, 3, 2, 23, 59, 59, 999999),
     "DEP-Ébano – «1»", -40.0, 100.0, 65535, None, -1),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, schemas.READINGS)


def _no_nan(rows):
    return [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="sensorlake-io-"), name)


def test_csv_round_trip_keeps_nan_nulls_and_microseconds(spark):
    path = sinks.write_csv(_frame(spark), _fresh("csv"))
    got = readers.read_csv(spark, path, schemas.READINGS).collect()
    assert normalise(got) == normalise(ROWS)


def test_json_array_round_trip_turns_nan_into_null(spark):
    for indent in (True, False):
        path = sinks.write_json_array(_frame(spark), _fresh("json"), rows_per_file=2, indent=indent)
        files = [f for f in os.listdir(path) if f.startswith("part-")]
        assert len(files) >= 2
        for f in files:
            text = open(os.path.join(path, f), encoding="utf-8").read().strip()
            assert text.startswith("[") and text.endswith("]")
        got = readers.read_json_array(spark, path, schemas.READINGS).collect()
        assert normalise(got) == normalise(_no_nan(ROWS))


def test_json_arrays_are_written_without_a_shuffle(spark):
    sc, path = spark.sparkContext, _fresh("json")
    sc.setJobGroup(path, "arrays")
    sinks.write_json_array(_frame(spark).coalesce(1), path, rows_per_file=3)
    sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [sc.statusTracker().getJobInfo(i) for i in sc.statusTracker().getJobIdsForGroup(path)]
    assert [len(job.stageIds) for job in jobs] == [1]
    sizes = [len(json.load(open(os.path.join(path, f), encoding="utf-8")))
             for f in os.listdir(path) if f.startswith("part-")]
    assert sorted(sizes) == [1, 3]


def test_jsonl_round_trip_ignores_extra_fields(spark):
    from pyspark.sql import functions as F
    path = sinks.write_jsonl(_frame(spark).withColumn("firmware", F.lit("x")), _fresh("jsonl"))
    got = readers.read_jsonl(spark, path, schemas.READINGS).collect()
    assert normalise(got) == normalise(_no_nan(ROWS))


def test_compressed_text_round_trips(spark):
    for write, read, rows in ((sinks.write_csv, readers.read_csv, ROWS),
                              (sinks.write_json_array, readers.read_json_array, _no_nan(ROWS)),
                              (sinks.write_jsonl, readers.read_jsonl, _no_nan(ROWS))):
        path = write(_frame(spark), _fresh("text"), compression="gzip")
        assert all(f.endswith(".gz") for f in os.listdir(path) if f.startswith("part-"))
        assert normalise(read(spark, path, schemas.READINGS).collect()) == normalise(rows)


def test_parquet_and_partitioned_round_trips(spark):
    from pyspark.sql import functions as F
    df = _frame(spark)
    flat = sinks.write_parquet(df, _fresh("parquet"))
    assert normalise(readers.read_parquet(spark, flat, schemas.READINGS).collect()) == normalise(ROWS)
    with_day = df.withColumn("day", F.date_format("timestamp", "yyyy-MM-dd"))
    parted = sinks.write_partitioned(with_day, _fresh("parted"), "day")
    schema = StructType(schemas.READINGS.fields + [StructField("day", StringType(), True)])
    back = readers.read_partitioned(spark, parted, schema)
    assert dict(back.dtypes)["day"] == "string"
    assert normalise(back.drop("day").collect()) == normalise(ROWS)
    assert [d for d in os.listdir(parted) if d.startswith("day=")] == ["day=2026-03-02"]


def test_read_columns_per_format(spark):
    df = _frame(spark)
    base = _fresh("formats")
    sinks.write_csv(df, os.path.join(base, "csv"))
    sinks.write_jsonl(df, os.path.join(base, "json"))
    sinks.write_parquet(df, os.path.join(base, "parquet"))
    for fmt in ("csv", "json", "parquet"):
        got = readers.read_columns(spark, os.path.join(base, fmt), fmt, schemas.READINGS,
                                   ["ingest_seq", "room_id"]).collect()
        assert sorted((r[0], r[1] or "") for r in got) == sorted((r[0], r[3] or "") for r in ROWS)
