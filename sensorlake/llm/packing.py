"""Packing of tokenised documents into training sequences by harmonic classes.

A piece that fits ``k`` times but not ``k + 1`` times into a sequence is of class ``k``, and
``k`` pieces of a class fill one sequence. So a task needs no view of the other tasks' lengths:
it packs its own documents with one open sequence per class. Where a class would leave more
than ``SLACK`` of a sequence empty, the document is cut at the next smaller reciprocal of the
capacity, which fits exactly, and the rest is classed anew.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bound_batches

#: Share of a sequence that may stay empty before a document is cut instead.
SLACK = 1 / 64
#: Words that a task remembers at most; then it starts afresh.
REMEMBERED = 500_000
ROWS = 256
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character by which byte-level vocabulary files write each byte: itself if
    it is printable Latin-1, else the next free one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary file. Where a text spells out one of the file's added tokens,
    that token's own id stands for it."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        special = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in spec.get("added_tokens", ())}
        self._special = special
        self._apart = re.compile("|".join(re.escape(x) for x in sorted(special, key=len, reverse=True)) or "(?!)")
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in piece): i
                 for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self._encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        ids: list[bytes] = []
        at = 0
        for token in self._apart.finditer(text):
            ids += [*self._ordinary(text[at : token.start()]), self._special[token[0]]]
            at = token.end()
        return np.frombuffer(b"".join([*ids, *self._ordinary(text[at:])]), "<u4")

    def _ordinary(self, text: str) -> list[bytes]:
        """No token reaches from a word into the white space behind it, so words with the
        white space before them are encoded one by one and remembered."""
        known, ids = self._known, []
        for word in WORDS(text):
            own = known.get(word)
            if own is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                own = known[word] = np.array(self._encode(word), "<u4").tobytes()
            ids.append(own)
        return ids


_tokenizers: dict[str, ByteTokenizer] = {}


def tokenizer(tokenizer_file: str) -> ByteTokenizer:
    """The tokenizer of a file, built once per Python worker."""
    if tokenizer_file not in _tokenizers:
        _tokenizers[tokenizer_file] = ByteTokenizer(tokenizer_file)
    return _tokenizers[tokenizer_file]


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Cut a document of ``length`` tokens into (piece length, class)."""
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if capacity - k * rest <= capacity * SLACK:
            pieces.append((rest, k))
            break
        pieces.append((capacity // (k + 1), k + 1))
        rest -= capacity // (k + 1)
    return pieces


class Packer:
    """One task's open sequences. A piece is (document, start, ids, tokens of the document)."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, tokens in pieces:
            yield doc, start, len(ids), zlib.crc32(ids), tokens, self.sequence, offset, ids
            offset += len(ids)
        self.sequence += 1

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for length, k in cut(len(ids), self.capacity):
            pieces = self.open.setdefault(k, [])
            pieces.append((doc, start, ids[start : start + length], len(ids)))
            start += length
            if len(pieces) == k:
                yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Empty the open sequences into full ones and, at the end, ones whose lengths are
        powers of two, which need no padding."""
        room, total = [], sum(len(p[2]) for pieces in self.open.values() for p in pieces)
        while total:
            room.append(min(self.capacity, 1 << (total.bit_length() - 1)))
            total -= room[-1]
        pieces: list[tuple] = []
        for k in sorted(self.open):
            for doc, start, ids, tokens in self.open[k]:
                while len(ids):
                    part, ids = ids[: room[0]], ids[room[0] :]
                    pieces.append((doc, start, part, tokens))
                    start += len(part)
                    room[0] -= len(part)
                    if not room[0]:
                        yield from self._close(pieces)
                        pieces = []
                        room.pop(0)
        self.open = {}


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
         with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and pack them into sequences.

    Returns a row per piece: the id column, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, and ``ids`` unless ``with_ids`` is false.
    A sequence is to be padded to ``capacity`` unless its length is a power of two. A null
    text is empty: only its end token is packed. Repeated rows are packed as often as they
    appear. ``tokenizer_file`` must exist on every worker.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_file).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4")
        id_type = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            *columns, ids = zip(*pieces, strict=True)
            arrays = [pa.array(columns[0], id_type), *(pa.array(x, pa.int64()) for x in columns[1:])]
            if with_ids:
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(bounds, np.concatenate(ids).astype(np.int32)))
            return pa.record_batch(arrays, names + ["ids"] * with_ids)

        for whole in batches:
            id_type = whole["id"].type
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                pieces = [piece for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(),
                                                     strict=True)
                          for piece in packer.add(doc, np.concatenate([encode(text or ""), end]))]
                if pieces:
                    yield rows(pieces)
        if packer.open:
            yield rows(list(packer.finish()))

    schema = f"id {kind}, " + ", ".join(f"{x} long" for x in names[1:]) + ", ids array<int>" * with_ids
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))
