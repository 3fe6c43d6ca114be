"""Jobs whose results carry a run-time stamp or an estimate: the stamped columns are left
out and the rest compared with DuckDB; estimates are checked against their error bounds."""

from __future__ import annotations

import os

import duckdb

from sensorlake import jobs


def test_approx_describe_within_rank_bound(spark, sf001):
    got = {r["measure"]: r for r in jobs.approx_describe_measures(spark, sf001).collect()}
    exact = {r["measure"]: r for r in jobs.describe_measures(spark, sf001).collect()}
    con = duckdb.connect()
    path = f"{sf001}/readings.parquet"
    for measure, row in got.items():
        for key in ("value_count", "min", "max"):
            assert row[key] == exact[measure][key]
        values = sorted(v for (v,) in con.execute(
            f"SELECT {measure}::DOUBLE FROM read_parquet('{path}') "
            f"WHERE {measure} IS NOT NULL AND NOT isnan({measure}::DOUBLE)").fetchall())
        n = len(values)
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = q * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == row[key]]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n, (measure, key)


def test_approx_daily_rooms_within_five_percent(spark, sf001):
    got = jobs.approx_daily_event_rooms(spark, sf001).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.execute(
        f"SELECT CAST(timestamp AS DATE), count(DISTINCT room_id) "
        f"FROM read_parquet('{sf001}/room_events.parquet') GROUP BY 1").fetchall())
    assert len(got) == len(exact)
    for r in got:
        want = exact[r["event_date"]]
        assert abs(r["approx_rooms"] - want) <= 0.05 * want
