"""Scans. Every text reader takes a declared schema, so Spark infers nothing and needs no
extra pass over the files; column lists and filters reach the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.schemas import CSV_TEXT, ISO_TS_FORMAT, TS_TEXT_FORMAT


# Stands for quoted empty text while a CSV is parsed, to tell it from null.
_EMPTY = "\x00empty"


def read_csv(spark: SparkSession, path: str, schema: StructType,
             timestamp_format: str = TS_TEXT_FORMAT, multi_line: bool = False) -> DataFrame:
    """CSV with a header line; an empty field is null, ``""`` is empty text and 'NaN' is NaN.
    ``multi_line`` also reads text with line breaks, one task per file."""
    rows = (spark.read.schema(schema)
            .option("multiLine", multi_line)
            .option("emptyValue", _EMPTY)
            .options(**CSV_TEXT)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("timestampFormat", timestamp_format)
            .option("nanValue", "NaN")
            .csv(path))
    texts = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_json_array(spark: SparkSession, path: str, schema: StructType,
                    timestamp_format: str = ISO_TS_FORMAT) -> DataFrame:
    """Files that each hold one JSON array of records, indented or compact.

    A whole file is one JSON document, so files are the unit of parallelism: land many
    bounded files rather than one large one (``write_json_array`` does).
    """
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("timestampFormat", timestamp_format)
            .json(path))


def read_jsonl(spark: SparkSession, path: str, schema: StructType,
               timestamp_format: str = ISO_TS_FORMAT) -> DataFrame:
    """JSON Lines; fields the schema lacks are ignored, missing ones are null."""
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("timestampFormat", timestamp_format)
            .json(path))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table; with a schema, columns are checked against it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A ``key=value`` folder tree. The declared schema fixes the partition column's type
    (text stays text), and a filter on it reads only the matching folders."""
    return spark.read.schema(schema).parquet(path)


def read_columns(spark: SparkSession, path: str, fmt: str, schema: StructType,
                 columns: Sequence[str]) -> DataFrame:
    """Only the named columns of a CSV, JSON Lines or Parquet copy."""
    if fmt == "csv":
        df = read_csv(spark, path, schema)
    elif fmt == "json":
        df = read_jsonl(spark, path, schema)
    elif fmt == "parquet":
        df = read_parquet(spark, path, schema)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return df.select(*columns)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store Spark reads it from."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_first_available(spark: SparkSession, candidates: Sequence[tuple[str, str]],
                         schema: StructType) -> tuple[str, DataFrame]:
    """Load the first existing candidate ``(format, path)``; 'parquet' or 'csv'.

    A missing path moves on to the next candidate. A path that exists but cannot be
    read is an error, never a reason to fall through. Returns the path used and its rows.
    """
    for fmt, path in candidates:
        if not exists(spark, path):
            continue
        try:
            if fmt == "parquet":
                df = read_parquet(spark, path, schema)
            elif fmt == "csv":
                df = read_csv(spark, path, schema)
            else:
                raise ValueError(f"unknown format {fmt!r}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                continue
            raise
        return path, df
    tried = ", ".join(path for _, path in candidates)
    raise FileNotFoundError(f"no readings source exists; tried: {tried}")
