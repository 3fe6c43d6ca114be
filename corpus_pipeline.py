"""From raw documents to packed training sequences.

Each stage takes and returns documents with all their columns; the last returns the pieces of
the training sequences. ``n_chars``, where there is such a column, follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import near_duplicates, packing, quality, repeats, secrets
from sensorlake.session import work_dir


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids. Rows that share an id, or have none, stay or go together."""
    ids = ids.select(F.col("doc_id").alias("wanted")).distinct().hint("shuffle_hash")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["wanted"]), "left_semi")


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules. Each row is judged by itself, so repeated rows stay
    or go together; a null text goes."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    return quality.judge(rows, id_col="row").where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _only(docs, near_duplicates.near_duplicates(docs).where("kept"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and what a cut leaves of a character."""
    out = repeats.remove_repeats(docs)
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.size("removed") > 0, whole).otherwise(F.col("row.text"))
    return _with_text(out.select("row.*", text.alias("_kept")), F.col("_kept")).drop("_kept")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by their kind."""
    docs = secrets.redact_secrets(docs)
    return _with_text(docs, F.col("text"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", good_quality), ("near duplicates", one_of_each), ("repeated passages", without_repeats),
          ("secrets", without_secrets), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table, each on what the one before has written."""
    docs, base = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
