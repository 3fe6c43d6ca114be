"""Hard negatives for contrastive training, found by angles to reference directions.

For an anchor and one of its nearest rows of the same label (a positive), hard negatives are the
nearest rows of other labels whose scores lie in a window below the positive's. Scores are inner
products of vectors rounded down to whole numbers.

1. Each row's angles to a set of orthogonal reference directions are stored with its length. By the
   triangle inequality for angles, two rows' angles to one direction bound the cosine between them:
   cos a cos b - sin a sin b <= cosine <= cos a cos b + sin a sin b. With several directions, the
   products of cosines add up, and the sines shrink to what the directions together leave over.
2. Lengths turn the cosine's interval into bounds of the score, widened by more than all rounding.
3. Only pairs whose bounds overlap a window that can still take a result are scored in whole numbers.
   Results found so far raise a window's lower end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import work_dir

#: Reference directions, as a share of the dimensions, and the rows that they are fitted to.
DIRECTIONS, SAMPLE_ROWS = 0.75, 2000
#: Anchors and other rows that a task compares, on average, and rows that it bounds at a time.
ANCHORS, OTHERS, TILE = 1000, 20_000, 1024
#: Pairs scored at a time.
PAIRS = 50_000
#: More than the rounding of stored angles can change a cosine.
SAFE = 1e-4


def directions(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns along which the sampled vectors vary most. Any would do; these leave the
    least over."""
    values, vectors = np.linalg.eigh(sample.T @ sample)
    return vectors[:, np.argsort(-values)[: max(1, round(DIRECTIONS * len(values)))]]


def measured(vectors: np.ndarray, frame: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and angles to the directions (right angles for a zero vector)."""
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    cosines = vectors @ frame / np.where(length, length, 1)[:, None]
    return length, np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


class Rows:
    """Ids, labels, whole-number vectors, lengths, and cosines to the directions."""

    def __init__(self, table: pa.Table) -> None:
        self.id, self.label = (table[x].to_numpy() for x in ("id", "label"))
        self.length = table["length"].to_numpy()
        self.vector, angles = (table[x].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
                               for x in ("vector", "angles"))
        self.cosine = np.cos(angles.astype(np.float64))
        self.rest = np.sqrt(np.maximum(0, 1 - (self.cosine ** 2).sum(1)) + SAFE ** 2)


def nearest_in_windows(anchors: Rows, others: Rows, low: np.ndarray, high: np.ndarray, k: int,
                       same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """For each anchor and each of its windows (``low`` to ``high``, a column per window), the ``k``
    best-scored other rows of the same label or of different ones; ties go to smaller ids.

    Returns the anchors' and windows' numbers, ids and scores, and how many pairs were scored."""
    low = low.astype(np.float64)
    held = np.empty((0, 4), np.int64)  # anchor, window, score, id
    scored = 0
    for at in range(0, len(others.id), TILE):
        own = slice(at, at + TILE)
        middle = anchors.cosine @ others.cosine[own].T
        spread = anchors.rest[:, None] * others.rest[own] + SAFE
        length = anchors.length[:, None] * others.length[own]
        least, most = (middle - spread) * length - 1, (middle + spread) * length + 1
        wanted = np.zeros(middle.shape, bool)
        for a, b in zip(low.T, high.T, strict=True):
            wanted |= (most >= a[:, None]) & (least <= b[:, None])
        wanted &= (anchors.label[:, None] == others.label[own]) == same_label
        wanted &= anchors.id[:, None] != others.id[own]
        pairs = np.argwhere(wanted) + [0, at]
        scored += len(pairs)
        new = [held]
        for i in range(0, len(pairs), PAIRS):
            a, b = pairs[i : i + PAIRS].T
            score = np.einsum("ij,ij->i", anchors.vector[a], others.vector[b])
            for w in range(low.shape[1]):
                fits = (score >= low[a, w]) & (score <= high[a, w])
                new.append(np.stack([a[fits], np.full(fits.sum(), w), score[fits], others.id[b[fits]]], axis=1))
        held = np.concatenate(new)
        held = held[np.lexsort((held[:, 3], -held[:, 2], held[:, 1], held[:, 0]))]
        group = held[:, 0] * low.shape[1] + held[:, 1]
        rank = np.arange(len(held)) - np.searchsorted(group, group)
        held, last = held[rank < k], held[rank == k - 1]
        low[last[:, 0], last[:, 1]] = last[:, 2]
    return held[:, 0], held[:, 1], held[:, 3], held[:, 2], scored


def _store_index(rows: DataFrame, scale: int, path: str) -> None:
    """Write rows with their vectors in whole numbers, lengths and angles."""
    whole = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("long")))
    sample = whole.select("v").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).collect()
    frame = directions(np.array([r.v for r in sample], np.float64)) if sample else np.empty((0, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["v"].flatten().to_numpy().reshape(len(batch), -1)
            length, angles = measured(vectors, frame) if len(batch) else (np.empty(0), np.empty((0, 1), np.float32))
            ends = np.arange(0, angles.size + 1, angles.shape[1], dtype=np.int32)
            yield pa.record_batch([batch["id"], batch["label"], batch["asked"], batch["v"], pa.array(length),
                                   pa.ListArray.from_arrays(ends, angles.ravel())],
                                  ["id", "label", "asked", "vector", "length", "angles"])

    (whole.select("id", "label", "asked", "v")
     .mapInArrow(run, "id long, label long, asked boolean, vector array<long>, length double, angles array<float>")
     .write.parquet(path))


def _search(index: DataFrame, anchors: DataFrame, n: int, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """``nearest_in_windows`` over blocks of anchors and of other rows: (anchor, window, id, score)."""
    def run(asking: pa.Table, others: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64)] * 4
        if len(asking) and len(others):
            own = Rows(asking)
            low, high = (asking[x].combine_chunks().flatten().to_numpy().reshape(len(asking), -1) for x in ("low", "high"))
            anchor, *out, _ = nearest_in_windows(own, Rows(others), low, high, k, same_label)
            out = [own.id[anchor], *out]
        return pa.table([pa.array(x, pa.int64()) for x in out], ["anchor", "window", "id", "score"])

    blocks, parts = 1 + n_anchors // ANCHORS, 1 + n // OTHERS
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    found = (anchors.withColumns({"block": F.pmod(F.hash("id"), F.lit(blocks)), "part": every(parts)}).groupBy("block", "part")
             .cogroup(index.drop("asked").withColumns({"part": F.pmod(F.hash("id"), F.lit(parts)), "block": every(blocks)})
                      .groupBy("block", "part"))
             .applyInArrow(run, "anchor long, window long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each row where ``is_anchor`` holds, its nearest ``positives`` rows of the same label, and for
    each of these the nearest ``negatives`` rows of other labels that score from ``low_percent`` to
    ``high_percent`` of the positive's score. Nearness is the inner product of the vectors with each
    component multiplied by ``scale`` and rounded down; ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows take no part if the id, label or vector is null, if the vector has null or
    non-finite components, or if its length isn't the table's most common one. Rows that share an id
    count as one, with the smallest label and vector. An anchor without a positive or without negatives
    in a window has no row for it, and an empty table gives an empty result. Scores must stay below
    2**53.
    """
    v = F.col("v")
    usable = (v.isNotNull() & (F.size(v) > 0) & F.col("id").isNotNull() & F.col("label").isNotNull()
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"), is_anchor.alias("asked")).where(usable)
            .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"), F.max("asked").alias("asked"))
            .select("id", "row.*", "asked"))
    sizes = rows.groupBy(F.size(v).alias("size")).agg(F.count("*").alias("n"), F.count_if("asked").alias("asked")
                                                      ).orderBy(F.desc("n"), "size").first()
    size, n, n_anchors = sizes or (0, 0, 0)
    spark = vectors.sparkSession
    base = work_dir(spark, "hard-negatives")
    _store_index(rows.where(F.size(v) == size), scale, f"{base}/index")
    index = spark.read.parquet(f"{base}/index")
    anchors = index.where("asked").drop("asked")

    # Positives may have any score: one window without ends.
    ends = [F.array(F.lit(x).cast("long")).alias(name) for x, name in ((-(1 << 62), "low"), (1 << 62, "high"))]
    near = _search(index, anchors.select("*", *ends), n, n_anchors, positives, True)
    near.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive"),
                F.col("score").alias("positive_score")).write.parquet(f"{base}/positives")
    near = spark.read.parquet(f"{base}/positives")

    # A window per positive, by rank; anchors with fewer positives get empty ones.
    score = F.col("positive_score")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("window", F.struct(
        F.ceil(score * low_percent / 100).alias("low"), F.floor(score * high_percent / 100).alias("high"))))).alias("w"))
    of = lambda name, none: F.array(*(F.coalesce(F.try_element_at("w", F.lit(i).cast("long"))[name], F.lit(none).cast("long"))
                                      for i in range(positives))).alias(name)
    asking = anchors.join(windows, "id").select(*anchors.columns, of("low", 1), of("high", 0))
    found = _search(spark.read.parquet(f"{base}/index"), asking, n, n_anchors, negatives, False)
    return found.join(near, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
