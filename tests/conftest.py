"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB
comparison of job results against plain-SQL statements of the same results."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from sensorlake.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="sensorlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ckpt = tempfile.mkdtemp(prefix="sensorlake-test-ckpt-")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", ckpt)
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values (UTC times, rounded floats)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    """Run ``sql`` in DuckDB over the Parquet tables below ``root``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("rooms", "readings", "room_events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    assert got == columns, f"column mismatch: {got} != {columns}"
    return rel.fetchall()


def assert_same(spark_df, root: str, sql: str, ordered: bool = False):
    """The job's rows equal DuckDB's rows for ``sql`` (as multisets unless ``ordered``)."""
    left = [tuple(r) for r in spark_df.collect()]
    right = duckdb_rows(root, sql, spark_df.columns)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in left] == \
               [tuple(_norm(x) for x in r) for r in right]
    else:
        a, b = normalise(left), normalise(right)
        for x, y in zip(a, b):
            assert x == y, f"first difference: {x} != {y}"
