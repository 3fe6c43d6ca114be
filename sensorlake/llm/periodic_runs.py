"""Runs of repeated words in texts: stretches that repeat with a fixed period.

1. At each scale a text is cut into blocks of 2, 4, 8, … words. A run with a matching period
   compares at least one whole block with words of the same run, one period further on.
2. A block's distances to all places of the window that follows it come from one convolution:
   the sum of squared differences is zero only where no word differs. Number-theoretic transforms
   keep the sums exact modulo a prime, and words that match by the modulus alone are dropped by
   comparing them.
3. Neighbouring blocks with a zero at the same distance make one seed. It is extended word by
   word to both sides, and the distance is the run's period.

Two things keep this near linear. Blocks with a word that the window can't contain are left out,
which are nearly all blocks of ordinary prose, and so are blocks that lie with their window inside
a run already found at a smaller scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bound_batches

#: Least number of words in a run.
LEAST_WORDS = 12
#: Words that are searched together, and numbers in one transform, unless a text alone has more.
GROUP_WORDS, TRANSFORM_CELLS = 100_000, 1 << 18
#: A prime with roots of unity for windows of up to 2**23 words.
PRIME, GENERATOR = 998_244_353, 3
_P = np.uint64(PRIME)


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        total = a + b
        rows = np.stack([np.minimum(total, total - _P), (a + _P - b) * _roots(half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` made these of."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % _P
        total, rest = a + b, a + _P - b
        rows = np.stack([np.minimum(total, total - _P), np.minimum(rest, rest - _P)], axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, PRIME)) % _P


def matches(words: np.ndarray, squares: np.ndarray, at: np.ndarray, block: int, low: int,
            high: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks (by their places ``at``) and the distances ``low`` to ``high`` at which they occur
    again. ``squares`` are running sums of the squared words. Both end in enough padding."""
    size = 4 * block
    own = np.zeros((len(at), size), np.uint64)
    own[:, -np.arange(block)] = words[at[:, None] + np.arange(block)]  # backwards, as sums need
    following = words[at[:, None] + low + np.arange(size)]
    products = inverse_transform(transform(own) * transform(following) % _P)[:, : high - low + 1]
    lags = at[:, None] + np.arange(low, high + 1)
    both = (squares[at + block] - squares[at])[:, None] + squares[lags + block] - squares[lags]
    which, lag = np.nonzero(both % _P == 2 * products % _P)
    return at[which], lag + low


def _equal(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, up to ``most``. The first and last words
    are unlike all others, so that every comparison ends."""
    length, active, width = np.zeros(len(a), np.int64), np.arange(len(a)), 8
    while len(active):
        ahead = (length[active, None] + np.arange(width)) * step
        places = [np.clip(x[active, None] + ahead, 0, len(words) - 1) for x in (a, b)]
        same = words[places[0]] == words[places[1]]
        more = np.where(same.all(1), width, same.argmin(1))
        length[active] += more
        active = active[(more == width) & (length[active] < most)]
        width = min(2 * width, 1024)
    return np.minimum(length, most)


def _extend(words: np.ndarray, at: np.ndarray, lag: np.ndarray, block: int) -> np.ndarray:
    """Runs (start, end, period) around matching blocks."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    new = np.ones(len(at), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + block)
    first, lag = at[new], lag[new]
    last = at[np.append(new[1:], True)] + block
    left = _equal(words, first - 1, first - 1 + lag, -1, block)
    right = _equal(words, last, last + lag, 1, block)
    start, end = first - left, last + right + lag
    # A whole further block can only match if it was left out, inside a run that is known.
    real = (left < block) & (right < block) & (end - start >= np.maximum(LEAST_WORDS, 2 * lag))
    return np.stack([start, end, lag], axis=1)[real]


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Of runs over the same stretch, the one with the smallest period; the others' are multiples."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period), in order, of texts given as one array of numbers for words.

    Words of different texts must have different numbers above zero. ``longest`` is the number of
    words of the longest text."""
    n = len(codes)
    runs = np.empty((0, 3), np.int64)
    if longest < LEAST_WORDS:
        return runs
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    ahead = np.full(n, n)  # distance to the word's next occurrence
    ahead[order[:-1][again]] = np.diff(order)[again]

    top = int(codes.max()) + 1
    block, low, high = 2, 1, 6
    while 2 * low <= longest:
        words = np.concatenate([codes, np.full(high + 5 * block, top)]).astype(np.uint64)
        squares = np.concatenate([[0], np.cumsum(words * words % _P)]).astype(np.uint64)
        bounded = np.concatenate([[top + 1], codes, [top + 2]])
        # where the run ends that holds a block and has room for two periods in it
        known = runs[2 * runs[:, 2] <= block]
        first, count = -(-known[:, 0] // block), known[:, 1] // block - -(-known[:, 0] // block)
        known, first, count = (x[count > 0] for x in (known, first, count))
        reach = np.zeros(n // block + 1, np.int64)
        reach[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())] = np.repeat(known[:, 1], count)

        usable = (ahead[: n // block * block] <= high).reshape(-1, block).all(1)
        at = np.flatnonzero(usable) * block
        at = at[at + high + block > reach[at // block]]
        some = max(1, TRANSFORM_CELLS // (4 * block))
        for i in range(0, len(at), some):
            place, lag = matches(words, squares, at[i : i + some], block, low, high)
            fresh = place + lag + block > reach[place // block]
            place, lag = place[fresh], lag[fresh]
            real = _equal(bounded, place + 1, place + 1 + lag, 1, block) == block
            at_lag = np.stack([place[real], lag[real]])
            seeds = at_lag if not i else np.concatenate([seeds, at_lag], axis=1)
        if len(at) and seeds.size:
            more = _extend(bounded, seeds[0] + 1, seeds[1], block) - [1, 1, 0]
            runs = _smallest(np.concatenate([runs, more]))
        block *= 2
        low, high = 2 * block - 1, 4 * block - 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that a run repeats."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode()


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each of some texts."""
    codes, bounds, top = [], [0], 1
    for words in texts:
        number = {w: i for i, w in enumerate(dict.fromkeys(words), top)}
        codes.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        top += len(number)
        bounds.append(bounds[-1] + len(words))
    runs = find_runs(np.concatenate(codes), max(map(len, texts)))
    own = np.searchsorted(runs[:, 0], bounds)
    for i, words in enumerate(texts):
        mine = runs[own[i] : own[i + 1]] - [bounds[i], bounds[i], 0]
        yield mine, _collapsed(words, mine)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def out(ids: list, texts: list[list[bytes]], id_type: pa.DataType) -> pa.RecordBatch:
        found = list(_search(texts))
        runs = [[{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()] for own, _ in found]
        return pa.record_batch([pa.array(ids, id_type), pa.array(map(len, texts), pa.int64()), pa.array(runs, kind),
                                pa.array([text for _, text in found], pa.string())],
                               ["id", "n_words", "runs", "collapsed"])

    for batch in batches:
        ids, texts, size = [], [], 0
        for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            words = (text.as_py() or "").encode().split()
            if texts and size + len(words) > GROUP_WORDS:
                yield out(ids, texts, batch["id"].type)
                ids, texts, size = [], [], 0
            ids.append(i)
            texts.append(words)
            size += len(words)
        if texts:
            yield out(ids, texts, batch["id"].type)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of each whole text: a stretch of at least twelve words and two periods, in
    which words one period apart are equal, and which no neighbouring word extends.

    Returns per row: the id column, ``n_words``, ``runs`` (start, length and smallest period, in
    words, by start and period) and ``collapsed``, the text's words joined by single spaces without
    those that repeat the first period of a run. Words are what ASCII white space separates. A null
    text has none. Rows are searched one by one, so repeated rows and null ids simply appear again.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_find, f"id {kind}, n_words long, "
                               "runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", id_col))
