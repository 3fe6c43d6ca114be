"""Shards: equal bytes, whole places, and maps that change no more than they must."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from sensorlake.llm import sharding


def test_every_record_has_a_place(docs, texts):
    repeated = docs.unionByName(docs.where("doc_id = 3"))
    rows = sharding.shard(repeated, 5).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 3])
    places, full = defaultdict(list), Counter()
    for row in rows:
        text = (texts[row.doc_id] or "").encode()
        assert (row.bytes, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        places[row.shard].append(row.place)
        full[row.shard] += row.bytes
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
    largest = max(r.bytes for r in rows)
    assert len(full) == 5
    rest = [size for size in full.values() if size < largest]
    assert max(rest) - min(rest) < 0.02 * max(rest)
    assert sharding.shard(docs.limit(0), 5).count() == 0


def test_the_map_is_versioned(spark, tmp_path):
    path = str(tmp_path / "map")
    sizes = lambda n: spark.createDataFrame([(i, n * (1 + i % 50)) for i in range(3000)], "slot int, bytes long")
    assert sharding.read_map(spark, path) is None
    first = {r.slot: r.shard for r in sharding.rebalance(sizes(1000), 8, path).collect()}
    assert len(first) == sharding.SLOTS
    # Data that grow evenly change nothing, so no version is stored.
    again = sharding.rebalance(sizes(2000), 8, path).collect()
    assert {r.version for r in again} == {1} and {r.slot: r.shard for r in again} == first
    more = sharding.rebalance(sizes(2000), 9, path).collect()
    assert {r.version for r in more} == {2}
    moved = [r for r in more if r.shard != first[r.slot]]
    into = Counter(r.shard for r in moved)
    assert into[8] > 0.95 * len(moved) and len(moved) < 0.12 * 3000  # the rest evens out the others
    assert {r.slot: r.shard for r in sharding.read_map(spark, path, 1).collect()} == first


def test_balance_moves_few_slots():
    rng = random.Random(2)
    sizes = {i: rng.randint(0, 1000) for i in range(2000)}
    owner = sharding.balanced(sizes, 10)
    spread = lambda own, s: [sum(s[i] for i in s if own[i] == shard) for shard in range(10)]
    assert max(spread(owner, sizes)) - min(spread(owner, sizes)) <= 0.005 * sum(sizes.values()) / 10
    grown = sizes | {i: 3 * n for i, n in sizes.items() if owner[i] == 4}
    after = sharding.balanced(grown, 10, owner)
    assert max(spread(after, grown)) - min(spread(after, grown)) <= 0.01 * sum(grown.values()) / 10
    excess = spread(owner, grown)[4] - sum(grown.values()) / 10
    assert sum(grown[i] for i in owner if after[i] != owner[i]) < 1.05 * excess  # hardly more than has to move
    fewer = sharding.balanced(sizes, 9, owner)
    assert set(fewer.values()) == set(range(9))
