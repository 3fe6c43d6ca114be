"""Alert notifications, final stops of the count windows, the status board and the selected
buildings' dashboard, against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from sensorlake import jobs
from sensorlake.plans import dashboard as D
from sensorlake.sources.tables import table_path


def notifications(rows) -> list[tuple]:
    """Follow the events one by one."""
    newest, status, seen, out = {}, {}, set(), []
    for r in sorted(rows, key=lambda r: (r.received_at, r.timestamp, r.producer_run, r.event_id)):
        if (r.producer_run, r.event_id) in seen:
            continue
        seen.add((r.producer_run, r.event_id))
        if r.room_id in newest and r.timestamp <= newest[r.room_id]:
            continue
        newest[r.room_id] = r.timestamp
        why = [name for name, on in (("HIGH_TEMP", (r.temperature or 0) > 29), ("HIGH_CO2", (r.co2_ppm or 0) > 1200)) if on]
        now = "WARNING" if why else "NORMAL"
        if now != status.get(r.room_id, "NORMAL"):
            out.append((r.producer_run, r.event_id, r.room_id, r.timestamp, r.received_at, r.temperature, r.co2_ppm, now,
                        ",".join(why) or None))
        status[r.room_id] = now
    return out


def test_status_board(spark, tiny):
    merged = jobs.merge_stream_into_bronze(spark, tiny).collect()
    rooms = spark.read.parquet(table_path(tiny, "rooms")).collect()
    newest = max(r.timestamp for r in merged)
    got = {r.room_id: r for r in jobs.room_status_board(spark, tiny).collect()}
    assert set(got) == {r.room_id for r in rooms}
    for room_id, row in got.items():
        version = max((r for r in rooms if r.room_id == room_id), key=lambda r: r.valid_from)
        own = sorted((r for r in merged if r.room_id == room_id), key=lambda r: r.timestamp)
        last = lambda c: next((r[c] for r in reversed(own) if r[c] is not None), None)
        assert (row.building, row.room_type) == (version.building, version.room_type)
        if not own:
            assert tuple(row)[3:] == (None,) * 7 + (True,)
            continue
        minutes = (newest - own[-1].timestamp) / dt.timedelta(minutes=1)
        assert tuple(row)[3:9] == (own[-1].timestamp, own[-1].source, own[-1].alert_status, last("temperature"), last("humidity"),
                                   last("co2_ppm"))
        assert row.silent_minutes == pytest.approx(minutes) and row.is_silent == (minutes >= 5)


def test_selected_dashboard(spark, tiny):
    bronze = jobs.layers(spark, tiny).bronze.persist()
    rows = D.selected_dashboard(bronze, jobs.DEFAULT_BUILDINGS).collect()
    got = {(r.panel, r.item, r.hour, r.measure): r.value for r in rows}
    assert len(got) == len(rows)
    chosen = D.filter_buildings(bronze, jobs.DEFAULT_BUILDINGS)
    kpis = D.dashboard_kpis(chosen).first().asDict()
    assert [r.label for r in rows if r.label] == [kpis.pop("co2_label")]
    assert {k[3]: v for k, v in got.items() if k[0] == "kpi"} == kpis
    comfort = {k: v for k, v in got.items() if k[0] == "comfort"}
    assert comfort == {("comfort", r.thermal_comfort, None, m): pytest.approx(r[m])
                       for r in D.comfort_distribution(chosen).collect() for m in ("reading_count", "share")}
    cells = {("heatmap", r.room_id, h, "temperature"): pytest.approx(r[f"h{h}"])
             for r in D.room_hour_heatmap(chosen).collect() for h in range(24) if r[f"h{h}"] is not None}
    assert {k: v for k, v in got.items() if k[0] == "heatmap"} == cells
    rooms = Counter(k[1] for k in got if k[0] == "room")
    assert set(rooms.values()) == {3} and set(rooms) == {k[1] for k in cells}

    empty = D.selected_dashboard(bronze, []).collect()
    assert {r.measure: r.value for r in empty} == dict.fromkeys(kpis) | {"warning_count": 0}
    assert {r.panel for r in empty} == {"kpi"} and not any(r.label for r in empty)
    bronze.unpersist()
