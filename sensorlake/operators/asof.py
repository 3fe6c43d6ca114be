"""As-of attachment of slowly changing attributes.

Each version of a keyed record holds from its ``valid_from`` until the next version's.
Turning versions into disjoint ``[valid_from, valid_to)`` intervals makes the as-of
lookup an ordinary equi-join on the key with a range condition: at most one version
matches a row, so nothing has to be ranked or reduced afterwards, and the join emits
exactly one output row per input row. Spark broadcasts the version table when its
measured size is under the broadcast threshold and otherwise shuffles both sides on the
key, with adaptive execution splitting a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(versions: DataFrame, key: str = "room_id",
                      start: str = "valid_from", end: str = "_valid_to") -> DataFrame:
    """Add the end of each version's validity: the next version's start, or null."""
    w = Window.partitionBy(key).orderBy(start)
    return versions.withColumn(end, F.lead(start).over(w))


def attach_versions(rows: DataFrame, versions: DataFrame, attrs: Sequence[str],
                    key: str = "room_id", at: str = "timestamp",
                    start: str = "valid_from", keep_start: bool = True) -> DataFrame:
    """Left-attach to each row the attributes of the version in effect at ``rows[at]``:
    the version with the same key (exact match) and the latest start not after ``at``.
    Rows with no such version, or a null key, get nulls."""
    cols = [key, start, *attrs]
    iv = version_intervals(versions.select(*cols), key, start, "_valid_to")
    iv = iv.select(*[F.col(c).alias(f"_v_{c}") for c in [*cols, "_valid_to"]])
    cond = ((F.col(key) == F.col(f"_v_{key}"))
            & (F.col(f"_v_{start}") <= F.col(at))
            & (F.col("_v__valid_to").isNull() | (F.col(at) < F.col("_v__valid_to"))))
    joined = rows.join(iv, cond, "left")
    out = [F.col(c) for c in rows.columns]
    out += [F.col(f"_v_{a}").alias(a) for a in attrs]
    if keep_start:
        out.append(F.col(f"_v_{start}").alias(start))
    return joined.select(*out)
