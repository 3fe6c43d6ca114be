"""Removal of passages that an earlier document already has, found by sorting suffixes.

A suffix matters only through its first ``min_bytes`` bytes: suffixes that agree that far
start a repeated window. They are sorted by most-significant-digit passes, and what is alone
in its group after a pass leaves the sort:

1. The first digit is a block of three fifths of a window. Each window picks one block inside
   itself by content alone, so equal windows pick equal blocks, and only about one suffix in
   fourteen has to be sorted. Neighbouring windows with the same block travel as one stretch.
2. The second digit is the rest of the stretch. Where a stretch is equal to one of an earlier
   document, all of its windows are repeated.
3. Stretches that share a block but not the rest are resolved window by window.

Digits are compared by 72-bit fingerprints, windows by 64 bits. Each task first settles the copies within its own
rows, so a passage that fills a third of the corpus reaches a group once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bound_batches
from sensorlake.llm.fingerprints import Buffer, mix, text_blocks
from sensorlake.session import checkpoint_root

#: Text that a task gathers before it settles and sends its stretches.
TASK_BYTES = 4 << 20
#: Text whose stretches make up one group of a pass, on average.
GROUP_BYTES = 8 << 20
LAST = np.iinfo(np.int64).max

_SENT = "part int, settled boolean, stretches binary"
_SENT_ARROW = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("stretches", pa.binary())])
_FOUND = "doc long, crc long, open boolean, starts array<int>, ends array<int>"
_FOUND_ARROW = pa.schema([("doc", pa.int64()), ("crc", pa.int64()), ("open", pa.bool_()),
                          ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])


def _planes(*columns: tuple[np.ndarray, int]) -> bytes:
    """The lowest bytes of all numbers together, then the second ones, and so on up to each column's width."""
    own = [x.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width] for x, width in columns]
    return np.ascontiguousarray(np.hstack(own).T).tobytes()


class Stretches:
    """Columns of stretches: two digits, the document (id and checksum), start and end."""

    NAMES = ("first", "second", "doc", "crc", "start", "end")

    def __init__(self, *columns: np.ndarray) -> None:
        self.first, self.second, self.doc, self.crc, self.start, self.end = columns

    def __len__(self) -> int:
        return len(self.first)

    def take(self, which: np.ndarray) -> Stretches:
        return Stretches(*(getattr(self, name)[which] for name in self.NAMES))

    @staticmethod
    def join(parts: list[Stretches]) -> Stretches:
        return Stretches(*(np.concatenate([getattr(p, name) for p in parts])
                           for name in Stretches.NAMES))

    def pack(self) -> bytes:
        """Compressed. Stretches lie in order of document and start, so each document is named once,
        and starts are counted from the one before. A stretch takes 32 bits of its first digit, 40 of
        its second, and few more."""
        heads = np.flatnonzero(np.append(True, (np.diff(self.doc) != 0) | (np.diff(self.crc) != 0)))
        step = np.diff(self.start, prepend=0)
        step[heads] = self.start[heads]
        documents = _planes((np.diff(self.doc[heads], prepend=0), 8), (self.crc[heads], 4),
                            (np.diff(np.append(heads, len(self))), 4))
        stretches = _planes((self.first, 4), (self.second, 5), (step, 4), (self.end - self.start, 4))
        return (len(heads).to_bytes(4, "little") + len(self).to_bytes(4, "little")
                + pa.compress(documents + stretches, "zstd", asbytes=True))

    @staticmethod
    def unpack(data: bytes) -> Stretches:
        docs, n = (int.from_bytes(data[at : at + 4], "little") for at in (0, 4))
        planes = np.frombuffer(pa.decompress(data[8:], 16 * docs + 17 * n, "zstd"), np.uint8)
        columns = []
        for rows, width in ((docs, 8), (docs, 4), (docs, 4), (n, 4), (n, 5), (n, 4), (n, 4)):
            own = np.zeros((rows, 4 if width == 4 else 8), np.uint8)
            own[:, :width] = planes[: width * rows].reshape(width, rows).T
            columns.append(own.view("<u4" if width == 4 else "<u8").ravel())
            planes = planes[width * rows :]
        doc, crc, count, first, second, step, length = columns
        start = np.cumsum(step, dtype=np.int64)
        heads = np.cumsum(count, dtype=np.int64) - count
        start = (start - np.repeat(start[heads] - step[heads], count)).astype(np.int32)
        return Stretches(first, second, np.repeat(np.cumsum(doc.view(np.int64)), count), np.repeat(crc, count),
                         start, start + length.astype(np.int32))

    def found(self, still_open: bool) -> pa.RecordBatch:
        """One row per document with the stretches found in it."""
        own = self.take(np.lexsort((self.start, self.crc, self.doc)))
        new = np.ones(len(own), bool)
        new[1:] = (own.doc[1:] != own.doc[:-1]) | (own.crc[1:] != own.crc[:-1])
        heads = np.flatnonzero(new)
        bounds = np.append(heads, len(own)).astype(np.int32)
        spans = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32)))
                 for x in (own.start, own.end)]
        return pa.record_batch([pa.array(own.doc[heads]), pa.array(own.crc[heads], pa.int64()),
                                pa.array(np.full(len(heads), still_open)), *spans],
                               schema=_FOUND_ARROW)


def block_stretches(data: np.ndarray, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """First digit, second digit, start and end of the stretches of all windows in a buffer.

    A window's block is chosen by the place of its smallest fingerprint among short strings
    (taken modulo the number of places that a block can have), the leftmost on a tie.
    """
    block = depth * 3 // 5
    places = depth - block + 1
    short = (block - 4) % places + 4
    n = len(data)
    if n < depth:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    buffer = Buffer(data)
    low = np.uint64((1 << n.bit_length()) - 1)
    least = (mix(buffer.every(short)) & ~low) | np.arange(n - short + 1, dtype=np.uint64)
    span, have = depth - short + 1, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = np.arange(len(least))
    chosen = at + ((least & low).astype(np.int64) - at) % places
    inside = np.zeros(len(least) + 2, bool)  # windows that end in the document they start in
    inside[1:-1] = True
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        inside[max(start, end - depth + 1) + 1 : end + 1] = False
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = chosen[1:] != chosen[:-1]
    first = np.flatnonzero(inside[1:-1] & (change[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (change[1:] | ~inside[2:]))
    chosen = chosen[first]
    shape = (chosen - first) * places + (last - first)
    return (mix(buffer.of(chosen, chosen + block)),
            mix(buffer.of(first, last + depth) + mix(shape.astype(np.uint64))),
            first, last + depth)


def _settle(own: Stretches) -> tuple[Stretches, Stretches]:
    """Split into each equal stretch's smallest document and the rest, which repeat it."""
    own = own.take(np.lexsort((own.doc, own.second, own.first)))
    new = np.ones(len(own), bool)
    new[1:] = (own.first[1:] != own.first[:-1]) | (own.second[1:] != own.second[:-1])
    earliest = own.doc[new][np.cumsum(new) - 1] if len(own) else own.doc
    return own.take(own.doc == earliest), own.take(own.doc != earliest)


def _rows(own: Stretches, settled: bool, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches as one packed row per part."""
    order = np.lexsort((own.start, own.crc, own.doc, part))
    own, part = own.take(order), part[order].astype(np.int32)
    for piece in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        if len(piece):
            yield pa.record_batch([pa.array([part[piece[0]]], pa.int32()), pa.array([settled]),
                                   pa.array([own.take(piece).pack()], pa.binary())], _SENT_ARROW)


def _by_document(own: Stretches, settled: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """Findings on their way to their documents, which need no digits."""
    none = np.zeros(len(own), np.uint64)
    own = Stretches(none, none, own.doc, own.crc, own.start, own.end)
    return _rows(own, settled, own.doc % parts)


def _send(own: Stretches, parts: int) -> Iterator[pa.RecordBatch]:
    """The stretches that still need other tasks, by digit, and what this task has settled."""
    left, repeated = _settle(own)
    yield from _rows(left, False, (left.first >> np.uint64(40)) % np.uint64(parts))
    yield from _by_document(repeated, True, parts)


def _first_pass(depth: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            docs, crcs = batch["doc"].to_numpy(), batch["crc"].to_numpy()
            for row, data, bounds in text_blocks(batch["text"]):
                first, second, start, end = block_stretches(data, bounds, depth)
                of = np.searchsorted(bounds, start, "right") - 1
                held.append(Stretches(first, second, docs[row + of], crcs[row + of],
                                      start - bounds[of], end - bounds[of]))
                size += len(data)
                if size >= TASK_BYTES:
                    yield from _send(Stretches.join(held), parts)
                    held, size = [], 0
        if held:
            yield from _send(Stretches.join(held), parts)
    return run


def _window_pass(text_col: str, depth: int, parts: int):
    """Send every window of the open stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            docs, crcs = batch["doc"].to_numpy(), batch["crc"].to_numpy()
            starts, ends = batch["starts"].to_pylist(), batch["ends"].to_pylist()
            for row, data, bounds in text_blocks(pc.struct_field(batch["row"], text_col)):
                buffer = Buffer(data)
                for i, base in enumerate(bounds[:-1], row):
                    lo = np.fromiter((x for some in starts[i] for x in some), np.int64)
                    count = np.fromiter((x for some in ends[i] for x in some), np.int64) - lo - depth + 1
                    at = np.repeat(lo - np.cumsum(count) + count, count) + np.arange(count.sum())
                    key = mix(buffer.of(base + at, base + at + depth))
                    held.append(Stretches(key, key >> np.uint64(32), np.full(len(at), docs[i]),
                                          np.full(len(at), crcs[i]), at, at + depth))
                    size += 16 * len(at)
                if size >= TASK_BYTES:
                    yield from _send(Stretches.join(held), parts)
                    held, size = [], 0
        if held:
            yield from _send(Stretches.join(held), parts)
    return run


def _group(parts: int):
    """Settle one group of a pass. Stretches stay open where their block is also in another
    document but the rest differs."""
    def run(table: pa.Table) -> pa.Table:
        out, unsettled = [], []
        for settled, data in zip(table["settled"].to_pylist(), table["stretches"].to_pylist(), strict=True):
            if settled:
                out.append(pa.record_batch([table["part"].combine_chunks()[:1], pa.array([True]), pa.array([data])],
                                           _SENT_ARROW))
            else:
                unsettled.append(Stretches.unpack(data))
        if unsettled:
            unsettled = [Stretches.join(unsettled)]
            left, repeated = _settle(unsettled.pop())  # which lets go of the unsorted ones
            out += _by_document(repeated, True, parts)
            heads = np.flatnonzero(np.append(True, left.first[1:] != left.first[:-1]))
            several = np.minimum.reduceat(left.doc, heads) != np.maximum.reduceat(left.doc, heads)
            several = np.repeat(several, np.diff(np.append(heads, len(left))))
            out += _by_document(left.take(several), False, parts)
        return pa.Table.from_batches(out, _SENT_ARROW)
    return run


def _gather(table: pa.Table) -> pa.Table:
    """One row per document with its settled stretches, and one with its open ones."""
    out = []
    for settled in (True, False):
        own = table.filter(pc.equal(table["settled"], settled))["stretches"].to_pylist()
        if own:
            out.append(Stretches.join([Stretches.unpack(x) for x in own]).found(not settled))
    return pa.Table.from_batches(out, _FOUND_ARROW)


def _sorted(sent: DataFrame, parts: int) -> DataFrame:
    """Settle what a pass has sent, and bring the findings to their documents."""
    return (sent.groupBy("part").applyInArrow(_group(parts), _SENT)
            .groupBy("part").applyInArrow(_gather, _FOUND))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        spans, kept = [], []
        for text, starts, ends in zip(texts, batch["starts"].to_pylist(), batch["ends"].to_pylist(),
                                      strict=True):
            text = text or b""
            if not starts:
                spans.append([])
                kept.append(text)
                continue
            depth = np.zeros(len(text) + 2, np.int64)
            np.add.at(depth, [x + 1 for some in starts for x in some], 1)
            np.add.at(depth, [x + 1 for some in ends for x in some], -1)
            covered = np.cumsum(depth) > 0
            edges = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
            kept.append(np.frombuffer(text, np.uint8)[~covered[1:-1]].tobytes())
        yield pa.record_batch(
            [batch["row"], pa.array([len(x or b"") for x in texts], pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["row", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_bytes: int = 50) -> DataFrame:
    """Take out every byte covered by a ``min_bytes``-byte string that also starts in a
    document with a smaller id.

    Returns per row of ``docs``: ``row`` (all its columns), ``n_bytes``, ``removed`` (maximal
    runs taken out, as byte offsets) and ``kept`` (the remaining bytes). Strings are judged on
    the texts as given and never cross documents. A null text is empty. Rows that share an id
    repeat nothing of each other; a null id counts as larger than all others.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    doc: Column = F.coalesce(F.col(f"row.{id_col}").cast("long"), F.lit(LAST))
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"))
    keyed = rows.withColumns({"doc": doc, "crc": F.crc32(text)})
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    parts = 1 + size // GROUP_BYTES

    found = _sorted(keyed.select("doc", "crc", text.alias("text")).mapInArrow(_first_pass(min_bytes, parts), _SENT),
                    parts).checkpoint()
    gathered = [F.collect_list(x).alias(x) for x in ("starts", "ends")]
    asked = found.where("open").groupBy("doc", "crc").agg(*gathered)
    # Both joins take the same columns, so the texts are shuffled once for the two.
    windows = _sorted(keyed.join(asked.hint("shuffle_hash"), ["doc", "crc"])
                      .mapInArrow(_window_pass(text_col, min_bytes, parts), _SENT), parts)
    cuts = (found.where("not open").unionByName(windows.where("not open"))
            .groupBy("doc", "crc").agg(*gathered))
    return (keyed.join(cuts.hint("shuffle_hash"), ["doc", "crc"], "left")
            .select("row", text.alias("text"), "starts", "ends")
            .mapInArrow(_cut, "row {}, n_bytes long, removed array<struct<start: long, end: long>>, "
                              "kept binary".format(rows.schema["row"].dataType.simpleString())))
