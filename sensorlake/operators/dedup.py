"""Keep-first deduplication and first-row flags.

``dropDuplicates`` keeps an arbitrary row. Keeping the first by an order column is a
``row_number() == 1`` filter over the key: Spark turns it into a per-key limit of one
row that runs in every task before the shuffle and again after it, so a key with a huge
number of copies costs one row per task, never one task holding every copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  dealt_by: Column | None = None) -> DataFrame:
    """One row per ``keys`` (nulls form one group): the row with the smallest ``order``.

    ``order`` is a list of columns compared left to right; rows tied on all of them must
    be interchangeable (copies), since any one of them may be kept.

    ``dealt_by`` is a value that the keys determine, such as the hour of a key's time. Rows are
    then dealt to tasks by it alone, before anything is sorted, so wide rows are sorted in small
    shares, and the result can be written in folders of that value without another shuffle. All
    rows of one value go to one task.
    """
    if dealt_by is not None:
        dealt = df.withColumn("_dealt", dealt_by).repartition("_dealt")
        return first_per_key(dealt, ["_dealt", *keys], order).drop("_dealt")
    order_cols = [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order]
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_first_rank", first).where(F.col("_first_rank") == 1).drop("_first_rank")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; the right side's key columns are
    dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def flag_first_per_key(df: DataFrame, keys: Sequence[str], order: str, uid: str,
                       flag: str = "is_first") -> DataFrame:
    """Mark, per ``keys`` (nulls equal), the one row that is first by (``order``, ``uid``).

    ``uid`` must tell copies apart (a row id taken at the scan). The first row per key is
    found with a combining aggregate and joined back on the key, so rows are flagged in
    place without gathering a key's rows into one window partition.
    """
    firsts = df.groupBy(*keys).agg(F.min(F.struct(F.col(order), F.col(uid))).alias("_min_row"))
    joined = null_safe_join(df, firsts, keys, "left")
    is_first = ((F.col("_min_row")[order].eqNullSafe(F.col(order)))
                & (F.col("_min_row")[uid] == F.col(uid)))
    return joined.withColumn(flag, F.coalesce(is_first, F.lit(False))).drop("_min_row")
