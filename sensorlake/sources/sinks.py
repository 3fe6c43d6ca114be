"""Writers. Every writer replaces its target: whole folders for flat tables, only the
written partitions for partitioned ones (dynamic partition overwrite)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import CSV_TEXT, ISO_TS_FORMAT, TS_TEXT_FORMAT

# Rows per landed JSON array file: bounds the memory a reader or writer task needs.
JSON_ARRAY_ROWS = 10_000
# Rows per CSV or JSON Lines file. A file whose text holds line breaks, or that is compressed, is read
# by one task.
CSV_ROWS = 500_000


def write_csv(df: DataFrame, path: str, timestamp_format: str = TS_TEXT_FORMAT,
              rows_per_file: int = CSV_ROWS, compression: str = "none") -> str:
    """CSV with a header; nulls as empty fields, empty text as ``""``, timestamps to the
    microsecond."""
    (df.write.mode("overwrite")
     .option("header", True)
     .option("timestampFormat", timestamp_format)
     .option("nanValue", "NaN")
     .option("maxRecordsPerFile", rows_per_file)
     .option("compression", compression)
     .options(**CSV_TEXT)
     .csv(path))
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Snappy Parquet, replacing any earlier table at ``path``."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def write_marker(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``, in whatever store Spark writes to."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path, True).close()


def write_partitioned(df: DataFrame, path: str, *columns: str, dealt: bool = False) -> str:
    """Snappy Parquet in ``column=value`` folders; a rerun replaces only the partitions it
    writes.

    Rows are rebalanced on ``columns`` first: adaptive execution hashes them to tasks by
    partition value, splits a value that is too large for one task and merges small
    ones, so each folder gets a few well-sized files and a busy value is still written by
    several tasks. Rows that are ``dealt`` to tasks that way already stay where they are.
    """
    ((df if dealt else df.hint("rebalance", *columns)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy")
     .partitionBy(*columns).parquet(path))
    return path


def _nan_as_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def write_jsonl(df: DataFrame, path: str, timestamp_format: str = ISO_TS_FORMAT,
                compression: str = "none") -> str:
    """JSON Lines with null fields written out; NaN, which JSON cannot hold, as null."""
    (_nan_as_null(df).write.mode("overwrite")
     .option("ignoreNullFields", False)
     .option("timestampFormat", timestamp_format)
     .option("maxRecordsPerFile", CSV_ROWS)
     .option("compression", compression)
     .json(path))
    return path


def write_json_array(df: DataFrame, path: str, rows_per_file: int = JSON_ARRAY_ROWS,
                     indent: bool = False, timestamp_format: str = ISO_TS_FORMAT,
                     compression: str = "none") -> str:
    """Files that each hold one JSON array of records; NaN, which JSON cannot hold, is
    written as null and timestamps as ISO text.

    Each task cuts its rows into chunks of at most ``rows_per_file`` as they come; each
    chunk is one array in its own file, so no file grows with the table, nothing is
    shuffled and a task holds one chunk.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                       {"ignoreNullFields": "false", "timestampFormat": timestamp_format})
    sep = ",\n  " if indent else ","
    head, tail = ("[\n  ", "\n]") if indent else ("[", "]")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.column(0).to_pylist())
        chunk = list(islice(records, rows_per_file))
        if not chunk and TaskContext.get().partitionId() == 0:  # Spark always writes a file for this task
            yield pa.RecordBatch.from_pydict({"value": ["[]"]})
        while chunk:
            yield pa.RecordBatch.from_pydict({"value": [head + sep.join(chunk) + tail]})
            chunk = list(islice(records, rows_per_file))

    arrays = _nan_as_null(df).select(record.alias("record")).mapInArrow(joined, "value string")
    # One array per file: a file must hold a single JSON document.
    arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).option("compression", compression).text(path)
    return path
