"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sensorlake.llm import hard_negatives


def plainly(ids, labels, vectors, anchors) -> list[tuple[int, ...]]:
    out = []
    for a in anchors:
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out += [(ids[a], ids[p], i + 1, ids[j], score[p], score[j]) for i, j in enumerate(fits[:10])]
    return sorted(tuple(map(int, row)) for row in out)


def test_equal_to_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 16)).astype(np.float32)
    x[50:90] = x[50]  # ties
    x[7] = 0
    labels = rng.integers(0, 4, 400)
    labels[399] = 99  # no positive
    rows = [(i, [float(v) for v in x[i]], int(labels[i]), "clash") for i in range(400)]
    odd = [(400, None, 1, ""), (401, [float("nan")] * 16, 1, ""), (402, [None] * 16, 1, ""), (403, [1.0] * 16, None, ""),
           (404, [1.0] * 3, 1, ""), (None, [1.0] * 16, 1, ""), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, length string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 9 == 0)
    vectors = np.floor(x.astype(np.float64) * 256).astype(np.int64)
    assert sorted(map(tuple, found.collect())) == plainly(np.arange(400), labels, vectors, range(0, 400, 9))
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_angles_spare_most_scores():
    """Vectors near a few directions, as embeddings are: most pairs are settled by their angles."""
    rng = np.random.default_rng(6)
    x = rng.standard_normal((4000, 8)) @ rng.standard_normal((8, 64)) + 0.1 * rng.standard_normal((4000, 64))
    vectors = np.floor(256 * x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.int64)
    length, angles = hard_negatives.measured(vectors, hard_negatives.directions(vectors[:500].astype(float)))
    rows = hard_negatives.Rows(pa.table({"id": np.arange(4000), "label": np.arange(4000) % 3, "length": length,
                                         "vector": list(vectors), "angles": list(angles)}))
    asking = hard_negatives.Rows(pa.table({"id": np.arange(40), "label": np.arange(40) % 3, "length": length[:40],
                                           "vector": list(vectors[:40]), "angles": list(angles[:40])}))
    low, high = np.full((40, 1), 15_000), np.full((40, 1), 45_000)
    anchor, _, other, score, scored = hard_negatives.nearest_in_windows(asking, rows, low, high, 10, False)
    assert scored < 0.15 * 40 * 4000
    for a in range(40):
        own = vectors @ vectors[a]
        fits = [j for j in np.lexsort((np.arange(4000), -own)) if j % 3 != a % 3 and 15_000 <= own[j] <= 45_000]
        assert other[anchor == a].tolist() == fits[:10]
        assert score[anchor == a].tolist() == own[fits[:10]].tolist()
