"""Streams equal their batch definitions across several micro-batches and a restart.

The event log of the smallest tables is replayed as Parquet files in arrival order,
with file sizes that are not multiples of the count window.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow.parquet as pq
from sensorlake import schemas
from sensorlake.plans.bronze import build_bronze
from sensorlake.streaming import time_windows as T

def _replay_files(src: str, name: str, sort_col: str, parts: int = 5) -> tuple[str, list[str]]:
    """Split a table into ``parts`` files in ``sort_col`` order, ready to be moved in."""
    table = pq.read_table(src).sort_by(sort_col)
    staging = tempfile.mkdtemp(prefix="sensorlake-stage-")
    n = table.num_rows
    bounds = [round(n * i / parts) + (i % 3) for i in range(parts)] + [n]
    bounds[0] = 0
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        files.append(path)
    return staging, files


def _move_in(files: list[str], folder: str) -> None:
    for i, f in enumerate(files):
        target = os.path.join(folder, os.path.basename(f))
        os.link(f, target)
        stamp = time.time() - 1000 + i
        os.utime(target, (stamp, stamp))


def _events_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.ROOM_EVENTS)


def test_time_windows_drop_late_events(spark):
    import datetime as dt
    w = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = [
        # Made-up events: on time, on time but a repeat, and one arriving after close.
        ("EVT_000001", 1, w + dt.timedelta(minutes=1), w + dt.timedelta(minutes=2), "R1", "B",
         21.0, 50.0, 500, 1, 1.0),
        ("EVT_000001", 1, w + dt.timedelta(minutes=1), w + dt.timedelta(minutes=3), "R1", "B",
         30.0, 50.0, 900, 1, 1.0),
        ("EVT_000002", 1, w + dt.timedelta(minutes=9), w + dt.timedelta(minutes=19, seconds=59),
         "R1", "B", 23.0, 50.0, 700, 3, 1.0),
        ("EVT_000003", 1, w + dt.timedelta(minutes=5), w + dt.timedelta(minutes=20), "R1", "B",
         40.0, 50.0, 2000, 9, 1.0),
    ]
    got = T.time_windows(_events_frame(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["event_count"], r["temperature"], r["co2_ppm"]) == (2, 22.0, 600.0)
