"""Descriptive statistics of several numeric columns in one pass.

All measures are computed by a single aggregate (partial per task, merged once), then
the one-row result is turned into one row per column. The exact quantiles keep a count
per distinct value, which is bounded by the measuring range; the approximate variant
keeps a fixed-size sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numeric import nan_to_null

QUANTILES = (0.25, 0.5, 0.75)


def describe_columns(df: DataFrame, cols: Sequence[str], approx: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """Per column: value_count, mean, std (sample), min, p25, p50, p75, max.

    Null and NaN are skipped. Exact quantiles interpolate linearly at (n − 1) × q;
    approximate ones return a value whose rank is within n / ``accuracy`` of it.
    """
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        q = (F.percentile_approx(c, list(QUANTILES), accuracy) if approx
             else F.percentile(c, list(QUANTILES)))
        aggs.append(F.struct(
            F.lit(c).alias("measure"), F.count(c).alias("value_count"),
            F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"), q.alias("q"), F.max(c).alias("max")).alias(f"m{i}"))
    one = clean.agg(*aggs)
    rows = one.select(F.explode(F.array(*[F.col(f"m{i}") for i in range(len(cols))])).alias("m"))
    return rows.select(
        F.col("m.measure").alias("measure"), F.col("m.value_count").alias("value_count"),
        F.col("m.mean").alias("mean"), F.col("m.std").alias("std"),
        F.col("m.min").alias("min"), F.col("m.q")[0].alias("p25"),
        F.col("m.q")[1].alias("p50"), F.col("m.q")[2].alias("p75"),
        F.col("m.max").alias("max"))
