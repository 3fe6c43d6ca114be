"""The corpus jobs over a folder of tables, with digests of texts and ids instead of the data.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names
on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (hard_negatives, html_text, likelihood, near_duplicates, nearest, packing, periodic_runs,
                            pieces, pii, quality, repeats, secrets, sharding)
from sensorlake.llm.spans import of_kinds, written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    out = pieces.encode_and_decode(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *(F.size(of_kinds(F.col("known"), k)).cast("long").alias(f"n_{k}") for k in pii.KINDS),
                        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    out = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("row.doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    return quality.judge(table(spark, folder, "documents")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text."""
    return html_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a subword model learned from six sevenths of them."""
    return likelihood.score_texts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def secret_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials or random strings."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    spans = F.col("spans")
    return found.select("doc_id", *(F.size(of_kinds(spans, k)).cast("long").alias(f"n_{k}") for k in secrets.KNOWN),
                        F.sha2(written(of_kinds(spans, *secrets.KNOWN)), 256).alias("base_sha256"),
                        written(spans).alias("spans"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of periodic words, the longest of them, and the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    line = lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"),
                                                                 r.period.alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal bytes."""
    return sharding.shard(table(spark, folder, "documents"), 40).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"))


def negatives_of_anchors(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
