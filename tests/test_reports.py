"""Reports, cooling schedules and sensor agreement against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest

from sensorlake import jobs
from sensorlake.plans import silver as S


def mean(values) -> float | None:
    """Exact mean of values with two decimals at most, rounded half to even."""
    exact = [Fraction(str(v)) for v in values if v is not None]
    if not exact:
        return None
    m = sum(exact) / len(exact)
    return float((Decimal(m.numerator) / Decimal(m.denominator)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


@pytest.fixture(scope="module")
def silver(spark, tiny):
    return jobs.layers(spark, tiny).silver.select(
        "room_id", "building", "timestamp", "date", "ac_status", "occupancy_pct", "energy_efficiency", "temperature", "humidity",
        "co2_ppm", "occupancy_count").collect()


def test_building_reports(spark, tiny, silver):
    values = defaultdict(list)
    first = min(r.date for r in silver if r.building)
    for r in silver:
        for m in ("temperature", "humidity", "co2_ppm", "occupancy_count"):
            if r.building is not None and r[m] is not None:
                for period in (("day", r.date), ("week", r.date - dt.timedelta(r.date.weekday())), ("all", first)):
                    values[(*period, r.building, m)].append(r[m])
    rows = jobs.building_reports(spark, tiny).collect()
    assert {tuple(r)[:4] for r in rows} == set(values) and len(rows) == len(values)
    for r in rows:
        own = sorted(values[tuple(r)[:4]])
        assert (r.value_count, r.min, r.max, r["mean"]) == (len(own), own[0], own[-1], mean(own))
        assert r.std == (pytest.approx(statistics.stdev(own), abs=0.00501) if len(own) > 1 else None)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = [i for i, v in enumerate(own) if v == r[name]]
            assert min(abs(i - q * (len(own) - 1)) for i in ranks) <= max(1, 0.01 * len(own))


def test_cooling_schedule(spark, tiny, silver):
    cells = defaultdict(list)
    for r in silver:
        if r.room_id is not None:
            cells[r.room_id, r.timestamp.strftime("%A"), r.timestamp.hour].append(r)
    on = {key for key, own in cells.items() if 2 * sum(r.ac_status == "ON" for r in own) >= len(own)}
    want = {}
    for room, day, hour in on:
        if (room, day, hour - 1) not in on:
            end = hour
            while (room, day, end) in on:
                end += 1
            own = [r for h in range(hour, end) for r in cells[room, day, h]]
            want[room, day, hour] = (end, len(own), pytest.approx(100 * sum(r.ac_status == "ON" for r in own) / len(own)),
                                     mean(r.occupancy_pct for r in own), mean(r.energy_efficiency for r in own))
    rows = jobs.ac_schedule_plan(spark, tiny).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want and len(rows) == len(want) > 20
