"""Sharding by fixed virtual slots.

A record's hash puts it into one of thousands of slots, for good. Which shard a slot belongs to
stands in a small map, so that records move only when the map is edited. Each edit is stored as a
new version: the slots' bytes tell which shards are too full, and just enough slots change hands.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import work_dir
from sensorlake.sources.readers import exists

#: Virtual slots. Their number never changes, and bounds the map.
SLOTS = 16_384
#: Bytes that a record takes beside its text.
RECORD_BYTES = 16
#: Share of a shard's fair part by which shards may differ before slots are moved.
TOLERANCE = 0.005


def balanced(sizes: dict[int, int], shards: int, owner: dict[int, int] | None = None,
             tolerance: float = TOLERANCE) -> dict[int, int]:
    """The shard of every slot, given the slots' bytes.

    Slots stay with their ``owner`` as far as they can. Those without one, or whose shard is gone,
    go to the emptiest shard, largest first. Then the fullest shard hands slots to the emptiest one
    until no move brings the two closer or they differ by ``tolerance`` of a fair part at most.
    """
    owner = {slot: shard for slot, shard in (owner or {}).items() if shard < shards}
    full = [0] * shards
    own: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for slot, shard in owner.items():
        full[shard] += sizes.get(slot, 0)
    heap = [(size, shard) for shard, size in enumerate(full)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - owner.keys(), key=lambda s: (-sizes[s], s)):
        size, owner[slot] = heap[0]
        heapq.heapreplace(heap, (size + sizes[slot], owner[slot]))
        full[owner[slot]] += sizes[slot]
    for slot, shard in owner.items():
        if sizes.get(slot):
            own[shard].append((sizes[slot], slot))
    fair = sum(full) / shards
    while True:
        most, least = full.index(max(full)), full.index(min(full))
        gap = full[most] - full[least]
        # Moving x bytes leaves a difference of |gap - 2x|.
        x, slot = min(own[most], key=lambda s: (abs(gap - 2 * s[0]), s[1]), default=(0, -1))
        if gap <= tolerance * fair or abs(gap - 2 * x) >= gap:
            return owner
        own[most].remove((x, slot))
        own[least].append((x, slot))
        full[most] -= x
        full[least] += x
        owner[slot] = least


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """A version of the slot map stored at ``path``, by default the latest: ``slot`` and ``shard``.
    None where there is no map yet."""
    if not exists(spark, path):
        return None
    maps = spark.read.schema("slot int, shard int, version int").parquet(path)
    wanted = F.lit(version) if version is not None else maps.select(F.max("version")).scalar()
    return maps.where(F.col("version") == wanted)


def rebalance(slot_bytes: DataFrame, shards: int, path: str) -> DataFrame:
    """Edit the map stored at ``path`` for these ``slot_bytes`` (``slot``, ``bytes``) and number of
    shards, and return it. An edit that moves no slot stores no new version. Earlier versions stay,
    so readers of an older layout still find their shards."""
    spark = slot_bytes.sparkSession
    sizes = dict.fromkeys(range(SLOTS), 0) | {r.slot: r.bytes for r in slot_bytes.collect()}  # a row per slot
    stored = read_map(spark, path)
    rows = [] if stored is None else stored.collect()
    before = {r.slot: r.shard for r in rows}
    after = balanced(sizes, shards, before)
    if after != before:
        version = rows[0].version + 1 if rows else 1
        (spark.createDataFrame(sorted(after.items()), "slot int, shard int").coalesce(1)
         .write.parquet(os.path.join(path, f"version={version}")))
    return read_map(spark, path)


def shard(docs: DataFrame, shards: int, map_path: str | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Assign every record to one of ``shards`` shards of nearly equal bytes.

    Returns per row: the id column, ``bytes`` (of the text in UTF-8 and the record), ``text_crc32``,
    ``slot``, ``shard`` and ``place``, which counts a shard's records from 0 by slot and id. The slot
    map is edited at ``map_path``, by default in a new folder.

    A null text has no bytes of its own. The slot follows from id and text, so repeated rows share
    one, each with its own place; rows without an id are spread by their texts. A record larger than
    a shard's fair part fills a shard alone. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    crc = F.crc32(text)
    docs.select(F.col(id_col), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("bytes"),
                crc.alias("text_crc32"), F.pmod(F.xxhash64(id_col, crc), F.lit(SLOTS)).cast("int").alias("slot")
                ).write.parquet(f"{base}/records")
    records = spark.read.parquet(f"{base}/records")

    slots = records.groupBy("slot").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    owner = rebalance(slots, shards, map_path or f"{base}/map")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slots.join(owner, "slot").select("slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("slot").orderBy(id_col, "text_crc32")) - 1
    return (records.withColumn("place", place).join(F.broadcast(first), "slot")  # a row per slot
            .withColumn("place", F.col("place") + F.col("first")).select(id_col, "bytes", "text_crc32", "slot", "shard", "place"))
