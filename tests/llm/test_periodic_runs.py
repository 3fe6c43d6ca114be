"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Row

from sensorlake.llm import periodic_runs


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start and period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(12, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_whole_texts(spark, docs, texts):
    """Made-up texts, with one stretch that repeats and odd ones."""
    more = ["x " + "one two three " * 9 + "end", "a b " * 6, "a b " * 5 + "a", None]
    own = docs.select("doc_id", "text", "kept").union(
        spark.createDataFrame([(1000 + i, t, "x") for i, t in enumerate(more)], "doc_id long, text string, kept string"))
    texts = dict(enumerate(texts)) | {1000 + i: t for i, t in enumerate(more)}
    rows = periodic_runs.periodic_runs(own).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        if len(words) > 1000:  # one word only
            assert row.runs == [Row(start=0, length=len(words), period=1)] and row.collapsed == "word"
            continue
        runs = every_run(words)
        assert [tuple(r) for r in row.runs] == runs
        assert (row.n_words, row.collapsed) == (len(words), collapse(words, runs))
    assert periodic_runs.periodic_runs(own.limit(0)).count() == 0


def test_texts_of_few_different_words():
    rng = random.Random(3)
    for _ in range(200):
        texts = []
        for _ in range(3):
            words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.choice([0, 11, 12, 40, 150]))]
            if len(words) > 12:
                start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 2)
                for i in range(start, rng.randint(start, len(words))):
                    words[i] = words[start + (i - start) % period]
            texts.append(words)
        for words, (runs, _) in zip(texts, periodic_runs._search(texts), strict=True):
            assert [(s, e - s, p) for s, e, p in runs.tolist()] == every_run(words)


def test_transforms_multiply_exactly():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, periodic_runs.PRIME, (2, 3, 16), dtype=np.uint64)
    product = periodic_runs.inverse_transform(
        periodic_runs.transform(a) * periodic_runs.transform(b) % np.uint64(periodic_runs.PRIME))
    for x, y, z in zip(a.tolist(), b.tolist(), product.tolist(), strict=True):
        assert z == [sum(x[i] * y[k - i] for i in range(16)) % periodic_runs.PRIME for k in range(16)]
