"""Text quality rules whose limits follow the corpus instead of fixed cutoffs.

A text's measures are compared with those of its own language and source. Quantile sketches,
which merge across tasks, give each group's quartiles; a text is rejected where a measure lies
far outside them. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import work_dir

BLANKS = " \t\n\x0b\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: A text fails outright with fewer words, or with a larger percentage of repeated ones.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Interquartile ranges that a measure may lie outside the quartiles.
REACH = 4.0
#: Per measure, the smallest range taken for a group whose texts hardly differ. Most texts repeat
#: nothing, but good ones may repeat a third of their lines, or over a quarter of their words.
LEAST_RANGE = {"symbol_share": 0.01, "word_length": 0.25, "dup_line_share": 0.1, "repeat_share": 0.075}


def _next(values: Column) -> Column:
    """The array without its first element."""
    return F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))


def _covered(windows: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more. ``windows`` holds
    each window's hash. Sorted by hash and place, equal windows are neighbours."""
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("place"))))
    # bound as a one-element array, so that what is sorted is sorted once
    repeated = F.transform(F.array(placed), lambda p: F.filter(F.zip_with(
        p, _next(p), lambda a, b: F.when(a.hash == b.hash, F.array(a.place, b.place))), lambda x: x.isNotNull()))
    starts = F.transform(repeated, lambda r: F.sort_array(F.array_distinct(F.flatten(r))))
    return F.aggregate(starts[0], F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last")),
                       lambda sofar, x: F.struct((sofar.words + F.least(F.lit(3), x - sofar.last)).alias("words"),
                                                 x.alias("last")), lambda sofar: sofar.words)


def measure(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the named columns, counts of words, characters in words, symbols,
    repeated lines, repeated words and lines, and whether the text fails outright. A null text has no
    words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    solid = reduce(lambda x, blank: F.replace(x, F.lit(blank), F.lit("")), BLANKS, text)
    kept = [F.col(c) for c in columns]
    return (
        docs.select(*kept, F.btrim(text, F.lit(BLANKS)).alias("trimmed"), lines.alias("lines"),
                    F.length(solid).alias("word_chars"),
                    (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).alias("n_symbols"))
        .select(*kept, "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
                .otherwise(F.split("trimmed", "[ \\t-\\r]+")).alias("words"))
        .withColumns({"n_words": F.size("words"), "words": F.transform("words", lambda w: F.xxhash64(w))})
        .withColumn("pairs", F.zip_with("words", _next(F.col("words")), lambda a, b: F.xxhash64(a, b)))
        .withColumn("windows", F.slice(F.zip_with("pairs", _next(F.col("pairs")), lambda a, b: F.xxhash64(a, b)),
                                       F.lit(1), F.greatest(F.col("n_words") - 2, F.lit(0))))
        .withColumn("n_repeat_words", _covered(F.col("windows")))
        .select(*kept, *(F.col(x).cast("long").alias(x) for x in COUNTS), "n_lines")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "word_length": F.col("word_chars") / words,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / words}


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``measure`` with the id column, plus ``kept``: false for a text that fails outright or is
    an outlier of its group (rows with the same ``group_cols``; nulls form a group of their own).

    Limits are learned from the texts that don't fail outright. There is one small row per
    group, and Spark chooses the join by the written table's size. Rows are judged one by one,
    so repeated rows get the same verdict. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "quality")
    groups = [f"group_{i}" for i in range(len(group_cols))]
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        *(F.col(c).alias(g) for c, g in zip(group_cols, groups, strict=True)))
    measure(named, ["id", *groups]).write.parquet(f"{base}/measures")
    measured = spark.read.parquet(f"{base}/measures")
    quartiles = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.75)), 10_000).alias(name)
                 for name, x in _shares().items()]
    measured.where("not base_failed").groupBy(*groups).agg(*quartiles).write.parquet(f"{base}/limits")
    limits = spark.read.parquet(f"{base}/limits")

    fits = F.lit(True)
    for name, x in _shares().items():
        low, high = F.col(name)[0], F.col(name)[1]
        reach = REACH * F.greatest(high - low, F.lit(LEAST_RANGE[name]))
        fits &= (x >= low - reach) & (x <= high + reach)
    same = reduce(Column.__and__, [measured[g].eqNullSafe(limits[g]) for g in groups], F.lit(True))
    return (measured.join(limits, same, "left")
            .select(F.col("id").alias(id_col), *COUNTS, "base_failed",
                    (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept")))
