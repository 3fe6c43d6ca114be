"""Groups of near-duplicate documents by SuperMinHash signatures.

1. A document is its set of distinct five-word shingles. In a SuperMinHash signature every
   shingle offers each register a value from a random permutation, the small ones first, and
   stops once none of its values can be a minimum any more.
2. Documents with equal sets are one from here on, so copies cost nothing.
3. Signatures are cut into bands. In each band bucket, everyone is compared on full sets with
   the bucket's smallest id and with a member drawn by hash, another one in each band. Links make
   components (union-find), and large groups of near copies mostly become one here.
4. Documents of a bucket that are still in different components are then searched for links in
   blocks of bounded size, unless they have too many shingles of their own to be similar to any.

With 32 bands of 4 registers, a pair at the least similarity shares no bucket once in 200,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bound_batches
from sensorlake.llm.components import components
from sensorlake.llm.fingerprints import Buffer, mix, text_blocks
from sensorlake.session import checkpoint_root

BANDS, BAND_ROWS = 32, 4
REGISTERS = BANDS * BAND_ROWS
WORDS = 5
#: Members of a bucket that are searched for links at a time, on average.
BLOCK_MEMBERS = 2000
#: Least similarity (intersection to union) of linked documents, in percent.
LEAST_PERCENT = 75

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of each distinct shingle in a buffer of documents, in order.

    A document with fewer than five words has its whole sequence as its only shingle."""
    solid = np.ones(len(data) + 2, bool)
    solid[0] = solid[-1] = False
    solid[1:-1] = ~_BLANK[data]
    start = np.flatnonzero(solid[1:] & ~solid[:-1])
    end = np.flatnonzero(~solid[1:] & solid[:-1])
    inner = bounds[1:-1]
    cut = np.unique(inner[(inner > 0) & (inner < len(data))])
    cut = cut[solid[cut] & solid[cut + 1]]  # words that touch across documents
    start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    word = mix(Buffer(_LOWER[data]).of(start, end) + (end - start).astype(np.uint64))
    doc = np.searchsorted(bounds, start, "right") - 1
    n = len(word)
    length = np.bincount(doc, minlength=len(bounds) - 1)
    first = np.cumsum(length) - length
    place = np.arange(n) - first[doc] if n else doc
    whole = np.minimum(length, WORDS)[doc]  # words in the shingles of each word's document
    total = np.zeros(n, np.uint64)
    for i in range(WORDS):
        use = np.flatnonzero((i < whole) & (place + i < length[doc]))
        total[use] = mix(total[use] + word[use + i])
    real = place + whole <= length[doc]
    doc, total = doc[real], total[real]
    order = np.lexsort((total, doc))
    doc, total = doc[order], total[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (total[1:] != total[:-1])
    return doc[new], total[new]


def signatures(doc: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash signatures of ``n`` documents. All shingles take their steps together; a
    document's shingles stop when every register is below the next step's values."""
    registers = np.full((n, REGISTERS), np.inf)
    order = np.broadcast_to(np.arange(REGISTERS, dtype=np.uint8), (len(doc), REGISTERS)).copy()
    active = np.arange(len(doc))
    for step in range(REGISTERS):
        drawn = mix(shingle[active] + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        other = step + (drawn & np.uint64(0xFFFFFF)).astype(np.int64) % (REGISTERS - step)
        register = order[active, other]
        order[active, other] = order[active, step]
        value = step + (drawn >> np.uint64(24)) / 2.0**40
        np.minimum.at(registers.reshape(-1), doc[active] * REGISTERS + register, value)
        active = active[registers.max(1)[doc[active]] >= step + 1]
        if not len(active):
            break
    return registers


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_blocks(batch["text"]):
            n = len(bounds) - 1
            doc, shingle = shingles(data, bounds)
            size = np.bincount(doc, minlength=n)
            own = signatures(doc, shingle, n).view(np.uint64).reshape(n, BANDS, BAND_ROWS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
            for i in range(BAND_ROWS):
                band = mix(band + own[:, :, i])
            sums = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
            np.add.at(sums[0], doc, mix(shingle))
            np.add.at(sums[1], doc, mix(~shingle))
            bands = pa.ListArray.from_arrays(np.arange(0, BANDS * n + 1, BANDS, dtype=np.int32), band.reshape(-1).view(np.int64))
            yield pa.record_batch([batch["id"].slice(row, n), pa.array(size, pa.int64()),
                                   *(pa.array(x.view(np.int64)) for x in sums), bands],
                                  ["id", "size", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_blocks(batch["text"]):
            n = len(bounds) - 1
            doc, shingle = shingles(data, bounds)
            ends = np.searchsorted(doc, np.arange(n + 1))
            yield pa.record_batch([batch["id"].slice(row, n), pa.array(
                [shingle[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], ["id", "own"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that are similar enough on full sets."""
    for batch in batches:
        linked = []
        for a, b in zip(batch["own_a"].to_pylist(), batch["own_b"].to_pylist(), strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= LEAST_PERCENT * (len(both) - common))
        yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _links(own: DataFrame, pairs: DataFrame) -> DataFrame:
    """Confirm candidate pairs (a, b) on their full sets."""
    return (pairs.join(own.select(F.col("id").alias("a"), F.col("own").alias("own_a")), "a")
            .join(own.select(F.col("id").alias("b"), F.col("own").alias("own_b")), "b")
            .mapInArrow(_similar, "a long, b long"))


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each shingle of each set."""
    for batch in batches:
        for i in range(0, len(batch), 64):
            own = [np.frombuffer(x, np.int64) for x in batch["own"].slice(i, 64).to_pylist()]
            ids = np.repeat(batch["id"].slice(i, 64).to_numpy(), [len(x) for x in own])
            yield pa.record_batch([pa.array(ids), pa.array(np.concatenate(own))], ["id", "shingle"])


def _search_block(table: pa.Table) -> pa.Table:
    """Links between components in two blocks of a bucket, or in one: at least one for each two
    components that have any. An index from shingles to members gives all intersections."""
    ids, block = table["id"].to_numpy(), table["block"].to_numpy()
    component = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
    sets = [np.frombuffer(x, np.uint64) for x in table["own"].to_pylist()]
    size = np.array([len(x) for x in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owner, every = np.repeat(np.arange(len(ids)), size)[order], every[order]
    two = block.min() != block.max()
    out = []
    for i in np.flatnonzero(block == block.min()):
        start, end = np.searchsorted(every, sets[i], "left"), np.searchsorted(every, sets[i], "right")
        count = end - start
        at = np.repeat(end - np.cumsum(count), count) + np.arange(count.sum())
        common = np.bincount(owner[at], minlength=len(ids))
        linked = (100 * common >= LEAST_PERCENT * (size + size[i] - common)) & (component != component[i])
        if two:
            linked &= block != block[i]
        for j in np.flatnonzero(linked):
            if component[j] != component[i]:
                out.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                component[component == component[j]] = component[i]
    return pa.table([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have at least ``LEAST_PERCENT`` of their union in common.

    Returns per row: the id column, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (whether that is the row's own). Words are lower-cased (A-Z). A
    text without words is linked with nothing. Rows that share an id count as linked. A row
    without an id is linked with nothing, has no component and is kept.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(_sketch, "id long, size long, set_a long, set_b long, bands array<long>").checkpoint()
    real = sketches.where("size > 0 and id is not null")
    sets = (real.groupBy("set_a", "set_b").agg(F.min(F.struct("id", "size", "bands")).alias("least"))
            .select("set_a", "set_b", "least.*").checkpoint())

    member = sets.select("id", "size", F.explode("bands").alias("band"))
    leaders = (member.groupBy("band").agg(
        F.min("id").alias("leader"), F.min(F.struct(F.xxhash64("id", "band").alias("draw"), "id")).alias("drawn"),
        F.count("*").alias("n")).where("n > 1").select("band", F.array("leader", "drawn.id").alias("leaders")))
    member = member.join(leaders, "band").checkpoint()
    near = (member.select(F.col("id").alias("a"), F.explode("leaders").alias("b")).where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    own = (texts.join(member.select("id").distinct().hint("shuffle_hash"), "id", "left_semi")
           .mapInArrow(_sets, "id long, own binary").checkpoint())
    links = _links(own, near).checkpoint()
    found = components(links)

    # Where a bucket still spans components, its members may be linked past the leaders.
    member = (member.drop("leaders").join(found, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    spanning = member.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    member = member.join(spanning.select("band"), "band").checkpoint()
    alone = (own.join(member.select("id").distinct(), "id", "left_semi").mapInArrow(_single, "id long, shingle long")
             .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
             .groupBy("id").agg(F.count("*").alias("alone")))
    member = (member.join(alone, "id", "left")
              .withColumn("common", F.col("size") - F.coalesce("alone", F.lit(0))).drop("alone"))
    member = member.where(100 * F.col("common") >= LEAST_PERCENT * F.col("size"))
    blocks = (member.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
              .where("x < y").select("band", (1 + F.col("n") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    block = F.pmod(F.hash("id"), F.col("blocks"))
    member = (member.join(blocks, "band").select("id", "component", "band", block.alias("block"),
                                                 F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other"))
    more = (member.join(own, "id").groupBy("band", "low", "high").applyInArrow(_search_block, "a long, b long"))
    found = components(links.union(more))

    named = sets.join(found, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return (sketches.drop("bands").join(named, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
