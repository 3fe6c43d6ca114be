"""Quality rules, repeats and near duplicates against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import near_duplicates, quality, repeats
from sensorlake.llm.components import components

BLANK = "[\x20\x09-\x0d]+"


def words(text: str | None) -> list[str]:
    return [w for w in re.split(BLANK, text or "") if w]


def test_quality_counts_equal_brute_force(docs, texts):
    for row in quality.judge(docs).collect():
        text = texts[row.doc_id] or ""
        own = words(text)
        windows = list(zip(own, own[1:], own[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert tuple(row)[1:6] == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(own) < 50 or 2 * len(covered) > len(own))
        assert not (row.base_failed and row.kept)


def test_only_equal_windows_are_repeats(spark):
    windows = spark.createDataFrame([([1 << 40, (1 << 40) + 1, 7, (1 << 40) + 2],), ([5, 6, 7, 8, 5],)], "windows array<long>")
    assert [r[0] for r in windows.select(quality._covered(windows["windows"])).collect()] == [0, 6]


def test_quality_rejects_outliers_of_their_group(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"{plain} {i}", "en", "a") for i in range(50)]
    rows += [(50, plain.replace(" ", "*** "), "en", "a"), (51, plain.replace("word", "w" * 30), "en", "a")]
    out = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in out.where("not kept").collect()} == {50, 51}


def test_quality_rejects_repeats_where_the_group_has_none(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    lines = [" ".join(f"word{10 * i + k}" for k in range(8)) for i in range(1, 11)]
    rows = [(i, f"{plain} {i}", "en", "a") for i in range(50)]
    rows += [(50, "\n".join(lines + lines[:2]), "en", "a"),  # a third of its words in repeated lines
             (51, plain + "\nword1" * 20, "en", "a"),  # nearly all lines repeated, but few words
             (52, "\n".join(["word1", plain, "word1"]), "en", "a")]  # a third of its lines
    out = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in out.where("not kept").collect()} == {50, 51}
    assert out.where("base_failed").count() == 0


def test_repeats_equal_brute_force(docs, texts):
    first: dict[bytes, int] = {}
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    for row in repeats.remove_repeats(docs).collect():
        text = data[row.row.doc_id]
        covered = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < row.row.doc_id:
                covered[at:at + 50] = b"\1" * 50
        assert bytes(row.kept) == bytes(x for x, gone in zip(text, covered) if not gone)
        assert [(s.start, s.end) for s in row.removed] == [m.span() for m in re.finditer(b"\1+", bytes(covered))]


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = []
    for text in texts:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i:i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(40)] + [(101, 100), (102, 101)]
    found = components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


@pytest.mark.parametrize("job", [quality.judge, repeats.remove_repeats, near_duplicates.near_duplicates])
def test_empty_tables_and_null_ids(docs, job):
    assert job(docs.where("false")).count() == 0
    assert job(docs.selectExpr("cast(null as long) doc_id", "text", "lang", "source")).count() == docs.count()


def test_stretches_travel_in_few_bytes():
    random, n = np.random.default_rng(3), 20_000
    doc = np.sort(random.integers(-50, 5000, n)) * 10**12
    doc[-9:] = repeats.LAST
    start = random.integers(0, 1 << 12, n)
    own = repeats.Stretches(*random.integers(0, 1 << 63, (2, n), np.uint64), doc, doc % 4_294_967_291, start,
                            start + random.integers(50, 90, n))
    own = own.take(np.lexsort((own.start, own.crc, own.doc)))
    packed = own.pack()
    assert len(packed) < 14 * n  # nine of them are digits
    back = repeats.Stretches.unpack(packed)
    assert np.array_equal(back.first, own.first % 2**32) and np.array_equal(back.second, own.second % 2**40)
    assert all(np.array_equal(getattr(back, x), getattr(own, x)) for x in ("doc", "crc", "start", "end"))
