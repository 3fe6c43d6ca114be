"""SentencePiece (merge-type) encoding by a table of each prefix's last token, and decoding.

A merge-type tokenizer gives every prefix of a text exactly one last token. The encoder walks
the text once: an automaton names all pieces that end at a position, and the last token is the
one piece that its predecessor, the last token of the prefix before it, stays apart from when
the two are merged alone. Ids are then read off the table from the end backwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words and piece pairs that a task remembers at most; then it starts afresh.
REMEMBERED = 500_000
ROWS = 256


class PieceEncoder:
    """Encodes text as the model's own library does, without begin or end ids."""

    def __init__(self, model_file: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib = self.library
        self._ids, self._scores = {}, {}
        for i in range(lib.get_piece_size()):
            if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)):
                self._ids[lib.id_to_piece(i)] = i
                self._scores[lib.id_to_piece(i)] = lib.get_score(i)
        self._bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merge(piece) == [piece]:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        # Where no piece has a space mark after another character, nothing merges across the
        # start of a word, and words can be encoded (and remembered) one by one.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)").findall
        self._known: dict[str, bytes] = {}  # a word's ids as 32-bit integers
        self._apart: dict[str, bool] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge a short text: the best-scored neighbours first, the leftmost on a tie."""
        score = self._scores.get
        parts = list(text)
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        pair = f"{left} {right}"
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            known = self._apart[pair] = self._merge(left + right) == [left, right]
        return known

    def _encode_word(self, word: str) -> bytes:
        last, apart = [""], self._apart
        for end, piece in self._automaton.iter(word):
            if end + 1 < len(last):  # this prefix has its token
                continue
            while len(last) <= end:  # characters that no piece ends with are tokens all the same
                last.append(word[len(last) - 1])
            before = last[end + 1 - len(piece)]
            if not before or apart.get(f"{before} {piece}") or self._stay_apart(before, piece):
                last.append(piece)
        while len(last) <= len(word):
            last.append(word[len(last) - 1])
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._bytes[b] for b in reversed(piece.encode()))
            end -= len(piece)
        return array("i", reversed(ids)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if not text:
            return np.empty(0, np.int32)
        known, ids = self._known, []
        for word in self._words(SPACE + text.replace(" ", SPACE)):
            own = known.get(word)
            if own is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                own = known[word] = self._encode_word(word)
            ids.append(own)
        return np.frombuffer(b"".join(ids), np.int32)


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model file, built once per Python worker."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row: the id column, ``ids`` (the whole text's tokens) and ``decoded`` (their text).

    ``model_file`` must exist on every worker. A null text is empty and has no tokens. Rows are
    handled one by one, so repeated rows and null ids simply appear again in the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model_file)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                ids = [own.encode(text or "") for text in batch["text"].to_pylist()]
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids)
                decoded = own.library.decode([x.tolist() for x in ids], num_threads=1)
                yield pa.record_batch([batch["id"], pa.ListArray.from_arrays(bounds, flat),
                                       pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
           .mapInArrow(run, f"id {kind}, ids array<int>, decoded string"))
    return out.withColumnRenamed("id", id_col)
