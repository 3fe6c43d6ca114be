"""Plain-SQL statements of what the jobs compute, for DuckDB over the source tables
registered as views ``rooms``, ``readings`` and ``room_events``.

They state each result independently of Spark (row-number windows and whole-table
scans where the jobs use combining aggregates and segmented scans), so comparing the
two checks the jobs. The shared layers live in their own files and are put in front of
a statement as named subqueries.
"""

from __future__ import annotations

from importlib import resources

# Shared layers, in dependency order.
LAYERS = ["versions", "landed", "bronze", "first_copies", "silver", "dim_room", "keyed", "fact",
          "fact_rooms", "first_readings", "unique_events", "enriched_events"]


def _text(name: str) -> str:
    return resources.files("sensorlake.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def available() -> list[str]:
    """Names of the statements that exist."""
    folder = resources.files("sensorlake.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in LAYERS]


def statement(name: str) -> str:
    """The full statement for ``name``, with every shared layer defined in front."""
    layers = ",\n".join(f"{layer} AS (\n{_text(layer).strip()}\n)" for layer in LAYERS)
    return f"WITH {layers}\nSELECT * FROM (\n{_text(name).strip()}\n)"


def layer_statement(layer: str) -> str:
    """All rows of one shared layer (for results whose run-time stamp is open)."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    layers = ",\n".join(f"{name} AS (\n{_text(name).strip()}\n)" for name in LAYERS)
    return f"WITH {layers}\nSELECT * FROM {layer}"
