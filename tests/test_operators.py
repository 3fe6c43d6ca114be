"""Operators against brute-force versions on small rows built here, including repeated
keys, nulls and ties."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlake.functions.numeric import exact_mean, exact_std
from sensorlake.operators.asof import attach_versions
from sensorlake.operators.dedup import first_per_key, flag_first_per_key
from sensorlake.operators.sequence import number_rows
from sensorlake.operators.series import _with_segments, detect_gaps, fill_forward, interpolate_gaps

T0 = dt.datetime(2026, 3, 2)


def _half_even(fr: Fraction) -> int:
    q, r = divmod(fr.numerator, fr.denominator)
    twice = 2 * r
    if twice > fr.denominator or (twice == fr.denominator and q % 2 == 1):
        q += 1
    return q


def test_exact_mean_and_std_decide_ties_exactly(spark):
    groups = {
        "tie_even": [0.125, 0.125],  # mean 0.125: hundredths tie, rounds to 0.12
        "tie_odd": [0.135, 0.135],
        "neg": [-40.0, 20.01, 20.02],
        "one": [21.5],
        "mixed": [19.6, 19.1, 19.94, 19.81, 19.9, 23.45],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: (r[1], r[2]) for r in df.groupBy("g").agg(
        exact_mean("v", unit_dp=3, dp=2), exact_std("v")).collect()}
    for g, vs in groups.items():
        units = [round(v * 1000) for v in vs]
        mean = Fraction(sum(units), len(units) * 10)
        assert got[g][0] == _half_even(mean) / 100, g
        cents = [round(v * 100) for v in vs]
        n = len(cents)
        if n < 2:
            assert got[g][1] is None
            continue
        var = Fraction(n * sum(c * c for c in cents) - sum(cents) ** 2, n * (n - 1))
        k = int(var ** 0.5)
        while (k + 1) ** 2 <= var:
            k += 1
        while k * k > var:
            k -= 1
        lower, upper = abs(var - k * k), abs((k + 1) ** 2 - var)
        want = k + 1 if 4 * var > (2 * k + 1) ** 2 or (4 * var == (2 * k + 1) ** 2 and k % 2) else k
        assert got[g][1] == want / 100, (g, lower, upper)


def test_number_rows_is_dense_and_ordered(spark):
    rng = random.Random(7)
    # A heavily repeated order value (a third of the rows) next to unique ones.
    values = [5] * 300 + [rng.randrange(1000) for _ in range(600)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v bigint, uid bigint")
    out = number_rows(df, ["v", "uid"], "n", start=1, partitions=7).collect()
    got = sorted((r["n"], r["v"], r["uid"]) for r in out)
    want = sorted(((v, uid) for uid, v in enumerate(values)))
    assert [g[0] for g in got] == list(range(1, len(values) + 1))
    assert [(g[1], g[2]) for g in got] == want


def test_first_per_key_keeps_smallest_order(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "z"), (None, 5, "p"), (None, 4, "q"),
            ("b", 1, "s"), ("b", 1, "s")]
    df = spark.createDataFrame(rows, "k string, o bigint, v string")
    got = sorted((r["k"] or "", r["o"], r["v"]) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [("", 4, "q"), ("a", 1, "y"), ("b", 1, "s")]


def test_flag_first_marks_exactly_one_copy(spark):
    rows = [("a", 1, i) for i in range(5)] + [("a", 2, 9), (None, 1, 10), (None, 1, 11)]
    df = spark.createDataFrame(rows, "k string, o bigint, uid bigint")
    flagged = flag_first_per_key(df, ["k"], "o", "uid").collect()
    firsts = sorted(r["uid"] for r in flagged if r["is_first"])
    assert firsts == [0, 10] and len(flagged) == len(rows)


def test_attach_versions_matches_brute_force(spark):
    rng = random.Random(3)
    rooms = []
    for r in range(6):
        for v in range(rng.randrange(1, 4)):
            rooms.append((f"R{r}", T0 + dt.timedelta(hours=rng.randrange(-48, 48)), f"cap{r}{v}"))
    rooms = list({(a, b): (a, b, c) for a, b, c in rooms}.values())
    readings = [(i, T0 + dt.timedelta(minutes=rng.randrange(-3000, 3000)),
                 rng.choice([f"R{r}" for r in range(7)] + [None])) for i in range(400)]
    vdf = spark.createDataFrame(rooms, "room_id string, valid_from timestamp, attr string")
    rdf = spark.createDataFrame(readings, "i bigint, timestamp timestamp, room_id string")
    got = {r["i"]: (r["attr"], r["valid_from"]) for r in
           attach_versions(rdf, vdf, ["attr"]).collect()}
    assert len(got) == len(readings)
    for i, ts, room in readings:
        cands = [(vf, a) for rid, vf, a in rooms if rid == room and vf <= ts]
        want = max(cands)[::-1] if cands else (None, None)
        assert got[i] == want, i


def _series_rows():
    rng = random.Random(11)
    rows = []
    for room in ("A", "B", None):
        t = T0
        for _ in range(120):
            t += dt.timedelta(minutes=rng.choice([1, 1, 2, 4, 7, 40, 600]))
            temp = None if rng.random() < 0.25 else round(rng.uniform(18, 30), 2)
            rows.append((room, t, temp))
    return rows


def test_fill_forward_matches_pandas(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "room_id string, timestamp timestamp, temperature double")
    got = sorted((r[0] or "", r[1], r[2]) for r in fill_forward(df, ["temperature"], segment_rows=17).collect())
    pdf = pd.DataFrame(rows, columns=["room_id", "timestamp", "temperature"])
    keyed = pdf[pdf.room_id.notna()].sort_values(["room_id", "timestamp"]).copy()
    keyed["temperature"] = keyed.groupby("room_id")["temperature"].ffill()
    want = [(r.room_id, r.timestamp.to_pydatetime(), None if pd.isna(r.temperature) else r.temperature)
            for r in keyed.itertuples()] + [("", t, v) for k, t, v in rows if k is None]
    assert got == sorted(want)


def test_interpolate_gaps_matches_brute_force(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "room_id string, timestamp timestamp, temperature double")
    got = {(r[0], r[1]): r[2] for r in
           interpolate_gaps(df, ["temperature"], 30.0, segment_rows=17).collect()}
    for room in ("A", "B"):
        series = sorted((t, v) for k, t, v in rows if k == room)
        for i, (t, v) in enumerate(series):
            if v is not None:
                assert got[(room, t)] == v
                continue
            prev = next(((pt, pv) for pt, pv in reversed(series[:i]) if pv is not None), None)
            nxt = next(((nt, nv) for nt, nv in series[i + 1:] if nv is not None), None)
            want = None
            if prev and nxt and (nxt[0] - prev[0]) <= dt.timedelta(minutes=30):
                frac = (t - prev[0]) / (nxt[0] - prev[0])
                want = prev[1] + (nxt[1] - prev[1]) * frac
            assert got[(room, t)] == pytest.approx(want) if want is not None else got[(room, t)] is None


def test_detect_gaps_matches_brute_force(spark):
    rows = [(k, t) for k, t, _ in _series_rows()]
    df = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp")
    got = sorted(tuple(r) for r in detect_gaps(df, 5.0, segment_rows=17).collect())
    want = []
    for key in ("A", "B"):
        ts = sorted(t for k, t in rows if k == key)
        for a, b in zip(ts, ts[1:]):
            minutes = (b - a).total_seconds() / 60
            if minutes >= 5:
                want.append((key, a, b, minutes))
    assert got == sorted(want)


def test_predictive_alerts_matches_numpy(spark):
    from sensorlake.plans.forecast import room_trends
    rng = np.random.default_rng(5)
    rows = []
    for room, slope in (("A", 0.8), ("B", -0.3)):
        for i in range(50):
            ts = T0 + dt.timedelta(minutes=15 * i)
            rows.append((room, "Lab", ts, 22 + slope * i / 4 + float(rng.normal(0, 0.1)),
                         55.0, 600))
    df = spark.createDataFrame(rows, "room_id string, room_type string, timestamp timestamp, "
                                     "temperature double, humidity double, co2_ppm bigint")
    got = {r["room_id"]: r for r in room_trends(df, lookback_hours=6).collect()}
    for room in ("A", "B"):
        pts = [(ts, t) for k, _, ts, t, _, _ in rows if k == room]
        last = max(ts for ts, _ in pts)
        xs = np.array([(ts - last).total_seconds() / 3600 for ts, _ in pts])
        ys = np.array([t for _, t in pts])
        keep = xs >= -6
        slope, level = np.polyfit(xs[keep], ys[keep], 1)
        assert got[room]["temperature_slope_per_hour"] == pytest.approx(slope, rel=1e-9)
        assert got[room]["temperature_level"] == pytest.approx(level, rel=1e-9)


def test_number_runs_matches_brute_force(spark):
    rng = random.Random(19)
    rows = []
    for key in ("A", "B", None):
        t = T0
        for _ in range(300):
            t += dt.timedelta(minutes=rng.choice([1, 3, 20, 90, 700]))
            rows.append((key, t, rng.random() < 0.45))
    df = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, flag boolean")
    from sensorlake.operators.series import number_runs
    got = {(r[0], r[1]): r[3] for r in number_runs(df, "flag", segment_rows=17).collect()}
    for key in ("A", "B"):
        run, prev = 0, False
        for t, f in sorted((t, f) for k, t, f in rows if k == key):
            if f and not prev:
                run += 1
            assert got[(key, t)] == (run if f else None), (key, t)
            prev = f
    assert all(k is not None for k, _ in got)


def test_busy_minute_spreads_over_tasks(spark):
    """A sensor's readings within one minute are cut by their number, with the same result."""
    df = spark.range(60_000).select(
        F.lit("A").alias("room_id"), F.timestamp_micros(F.col("id") * 1000).alias("timestamp"),
        F.when(F.col("id") % 30_000 == 0, F.col("id").cast("double")).alias("v"))
    filled = fill_forward(df, ["v"], segment_rows=5000)
    assert filled.groupBy("v").count().orderBy("v").collect() == [(0.0, 30_000), (30_000.0, 30_000)]
    groups = _with_segments(df, "room_id", "timestamp", 5000).groupBy("room_id", "_segment").count().collect()
    assert [g["count"] for g in groups] == [5000] * 12
