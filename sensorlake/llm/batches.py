"""How much text travels to a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Texts differ in length by orders of magnitude, so the batches of rows that Python workers
    get are bounded by their bytes. Spark alone bounds them by rows. A longer text still travels
    whole."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
