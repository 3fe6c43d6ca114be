"""Probability of texts under a subword model that sums over all segmentations.

The pieces of an existing vocabulary get unigram weights from the corpus: how often they are
expected in its distinct words, each counted once, as subwords are there for new words. A word's probability
is the sum over all ways to write it in pieces, found by one forward pass over its lattice. A
word seen in training is also an arc of its own, weighted by its count; the subword paths share
the mass that Good and Turing's rule leaves to unseen words.

No task holds the vocabulary of the corpus, which grows with it. Documents are grouped in
chunks. A chunk sends each of its distinct words once to the word's bucket; the bucket adds up
counts, runs the lattice once per word, and answers every chunk.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_root

#: Text that a chunk of documents holds, on average.
CHUNK_BYTES = 20 << 20
#: Ends a text; no word contains it.
END = b"\n"
SPACE = "▁"
#: Keys of corpus-wide sums beside the pieces' expected counts.
TOKENS, DISTINCT, ONCE = -1, -2, -3
#: Texts whose id has this remainder are scored but not learned from.
FOLDS, HELD_OUT = 7, 2


class Lattice:
    """Pieces with probabilities, and the sum over a word's segmentations."""

    def __init__(self, pieces: dict[str, int], weights: np.ndarray) -> None:
        self.unknown = float(weights.min())  # per byte of a character without a piece
        self.automaton = ahocorasick.Automaton()
        for piece, i in pieces.items():
            self.automaton.add_word(piece, (len(piece), float(weights[i]), i))
        self.automaton.make_automaton()

    def forward(self, word: str) -> tuple[list[float], float]:
        """Each prefix's probability, and the power of ten taken out of it.

        Values are rescaled where a long word would leave the range of floating point."""
        a, scale, done = [1.0] + [0.0] * len(word), 0.0, 0
        for end, (length, p, _) in self.automaton.iter(word):
            while done < end:
                done += 1
                if a[done] < 1e-200:
                    scale += self._mend(word, a, done)
            a[end + 1] += a[end + 1 - length] * p
        while done < len(word):
            done += 1
            if a[done] < 1e-200:
                scale += self._mend(word, a, done)
        return a, scale

    def _mend(self, word: str, a: list[float], at: int) -> float:
        """Write a character without a piece in bytes, then lift tiny values."""
        if not a[at]:
            a[at] = a[at - 1] * self.unknown ** len(word[at - 1].encode())
        if a[at] >= 1e-200:
            return 0.0
        for i in range(max(0, at - 64), len(a)):
            a[i] *= 1e150
        return -150.0

    def log10(self, word: str) -> float:
        a, scale = self.forward(SPACE + word)
        return math.log10(a[-1]) + scale

    def expect(self, word: str, into: dict[int, float]) -> None:
        """Add how often each piece is expected in a word, over all its segmentations."""
        word = SPACE + word
        arcs = [(end + 1, *arc) for end, arc in self.automaton.iter(word)]
        if len(word) > 30:  # its probabilities may leave the range of floating point
            return self._expect_logs(word, arcs, into)
        a, b = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
        for end, length, p, _ in arcs:
            a[end] += a[end - length] * p
        if not a[-1]:  # a character without a piece
            return self._expect_logs(word, arcs, into)
        for end, length, p, _ in reversed(arcs):
            b[end - length] += b[end] * p
        for end, length, p, i in arcs:
            into[i] += a[end - length] * p * b[end] / a[-1]

    def _expect_logs(self, word: str, arcs: list[tuple[int, int, float, int]], into: dict[int, float]) -> None:
        """``expect`` with logarithms, and bytes for characters that no piece reaches."""
        a, b = [0.0] + [-math.inf] * len(word), [-math.inf] * len(word) + [0.0]
        steps, at = [], 0  # end, length, logarithm, piece
        for end in range(1, len(word) + 1):
            while at < len(arcs) and arcs[at][0] == end:
                _, length, p, i = arcs[at]
                if a[end - length] > -math.inf:
                    steps.append((end, length, math.log(p), i))
                    a[end] = _log_sum(a[end], a[end - length] + steps[-1][2])
                at += 1
            if a[end] == -math.inf:
                steps.append((end, 1, len(word[end - 1].encode()) * math.log(self.unknown), None))
                a[end] = a[end - 1] + steps[-1][2]
        for end, length, p, i in reversed(steps):
            if i is not None:
                into[i] += math.exp(a[end - length] + p + b[end] - a[-1])
            b[end - length] = _log_sum(b[end - length], b[end] + p)


def _log_sum(x: float, y: float) -> float:
    """The logarithm of the sum of two numbers given by theirs."""
    low, high = (x, y) if x < y else (y, x)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def _chunk_words(buckets: int):
    """Each distinct word of a chunk with its count in training texts, by bucket."""
    def run(key: tuple, docs: pa.Table) -> pa.Table:
        learned, words = Counter(), set()
        for text, held_out in zip(docs["text"].to_pylist(), docs["held_out"].to_pylist(), strict=True):
            if held_out:
                words.update(words_of(text))
            else:
                learned.update(words_of(text))
        parts: dict[int, list[bytes]] = defaultdict(list)
        for word in words | learned.keys():
            parts[zlib.crc32(word) % buckets].append(word)
        return pa.table({
            "chunk": pa.array([key[0].as_py()] * len(parts), pa.int32()),
            "bucket": pa.array(parts.keys(), pa.int32()),
            "words": pa.array([pa.compress(b" ".join(own), "zstd", asbytes=True) for own in parts.values()], pa.binary()),
            "size": pa.array([sum(map(len, own)) + len(own) - 1 for own in parts.values()], pa.int64()),
            "counts": pa.array([[learned[w] for w in own] for own in parts.values()], pa.list_(pa.int64()))})
    return run


def _unpacked(table: pa.Table) -> list[list[bytes]]:
    return [pa.decompress(words, size, "zstd", asbytes=True).split(b" ")
            for words, size in zip(table["words"].to_pylist(), table["size"].to_pylist(), strict=True)]


def _totals(table: pa.Table) -> tuple[list[list[bytes]], dict[bytes, int]]:
    chunks, total = _unpacked(table), defaultdict(int)
    for words, counts in zip(chunks, table["counts"].to_pylist(), strict=True):
        for word, n in zip(words, counts, strict=True):
            total[word] += n
    return chunks, total


def _expected(lattice_of):
    """A bucket's sums, and its pieces' expected counts."""
    def run(table: pa.Table) -> pa.Table:
        lattice, into = lattice_of(), defaultdict(float)
        for word, n in _totals(table)[1].items():
            if n:
                into[TOKENS] += n
                into[DISTINCT] += 1
                into[ONCE] += n == 1
                if word != END:
                    lattice.expect(word.decode(errors="replace"), into)
        return pa.table({"key": pa.array(into.keys(), pa.int32()), "n": pa.array(into.values(), pa.float64())})
    return run


def _answers(lattice_of, tokens: float, unseen: float):
    """To each chunk, its words' counts and log10 probabilities."""
    def run(table: pa.Table) -> pa.Table:
        lattice = lattice_of()
        chunks, total = _totals(table)
        score = {}
        for word, n in total.items():
            seen = (1 - unseen) * n / tokens if tokens else 0.0
            spelled = lattice.log10(word.decode(errors="replace")) + math.log10(unseen) if word != END else -math.inf
            score[word] = (spelled if not seen else math.log10(seen + 10**spelled)) if seen or word != END else math.log10(unseen)
        return pa.table({
            "chunk": table["chunk"], "words": table["words"], "size": table["size"],
            "counts": pa.array([[total[w] for w in own] for own in chunks], pa.list_(pa.int64())),
            "scores": pa.array([[score[w] for w in own] for own in chunks], pa.list_(pa.float64()))})
    return run


def _score(tokens: float, distinct: float):
    """Add up a chunk's documents from its words' answers."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        place: dict[bytes, int] = {}
        for words in _unpacked(answers):
            place.update(zip(words, range(len(place), len(place) + len(words)), strict=True))
        counts = answers["counts"].combine_chunks().flatten().to_numpy()
        scores = answers["scores"].combine_chunks().flatten().to_numpy()
        base = np.log10((counts + 1) / (tokens + distinct + 1))
        rows = []
        for text in docs["text"]:
            words = words_of(text.as_py())
            at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            rows.append((len(at), int((counts[at] > 0).sum()), int(tokens), base[at].sum(), scores[at].sum()))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        return pa.table([docs["id"], docs["held_out"], *(pa.array(x, pa.int64()) for x in columns[:3]),
                         *(pa.array(x, pa.float64()) for x in columns[3:])],
                        ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, learning from those outside the held-out fold.

    Returns per row: the id column, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (log10 probability by add-one word
    counts) and ``score`` (by the lattice). ``model_file`` names the pieces and must exist on
    every worker. A null text has only its end. Rows without an id are held out. Repeated rows
    are learned from and scored as often as they appear.
    """
    checkpoint_root(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    fold = F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(FOLDS)) == HELD_OUT
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(fold, F.lit(True)).alias("held_out"),
                       F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"))

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {library.id_to_piece(i): i for i in range(library.get_piece_size())
              if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}

    def lattice_of(weights: np.ndarray):
        kept: list[Lattice] = []
        return lambda: kept[0] if kept else kept.append(Lattice(pieces, weights)) or kept[0]

    # Vocabularies list pieces by frequency; Zipf's law gives the weights to start from.
    weights = 1 / np.arange(10.0, 10 + library.get_piece_size())
    sent = (rows.groupBy("chunk").applyInArrow(
        _chunk_words(chunks), "chunk int, bucket int, words binary, size long, counts array<long>").checkpoint())
    sums = {r.key: r.n for r in sent.groupBy("bucket").applyInArrow(_expected(lattice_of(weights / weights.sum())),
                                                                     "key int, n double")
            .groupBy("key").agg(F.sum("n").alias("n")).collect()}  # a row per piece at most
    tokens, distinct, once = (sums.pop(x, 0.0) for x in (TOKENS, DISTINCT, ONCE))
    weights = np.full(len(weights), 0.01)
    weights[list(sums)] += list(sums.values())
    unseen = (once + 1) / (tokens + 2)
    answers = sent.groupBy("bucket").applyInArrow(
        _answers(lattice_of(weights / weights.sum()), tokens, unseen),
        "chunk int, words binary, size long, counts array<long>, scores array<double>")
    return (rows.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(_score(tokens, distinct), f"id {kind}, held_out boolean, n_tokens long, n_known long, "
                          "train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))
