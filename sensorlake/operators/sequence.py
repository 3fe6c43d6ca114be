"""Global sequential numbering without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task. Instead the
rows are range-partitioned on the order (with a tie-breaker, so a heavily repeated value
can still be split), sorted within each partition, and numbered by position. A tiny
per-partition count table, one row per partition, gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

_POS_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start``, ``start`` + 1, … in ascending ``order``.

    ``order`` must be a total order (end it with a unique column) so that a rerun after a
    lost executor numbers every row the same way. The range-partitioned, positioned rows
    are checkpointed once; the per-partition counts and the numbering both read them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    tagged = (ranged.withColumn("_mid", mid)
              .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))))
    # Range bounds come from a sample, so two separate shuffles could split rows
    # differently. The counts and the numbering must see the same split: the numbered
    # partitions are checkpointed (written to the checkpoint folder) and both read that.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven, small bound, so broadcasting it is safe.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long")) \
        .drop("_mid", "_pid", "_pos", "_off")
