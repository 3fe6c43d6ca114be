"""Expected pieces of words against all of their segmentations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorlake.llm.likelihood import SPACE, Lattice

PIECES = {SPACE: 0, "a": 1, "b": 2, "ab": 3, "ba": 4, "aba": 5, SPACE + "a": 6}
WEIGHTS = np.array([0.2, 0.1, 0.15, 0.2, 0.05, 0.1, 0.2])


def segmentations(word: str):
    """Every way to write the word in pieces; a character without a piece stands for itself."""
    if not word:
        yield 1.0, []
    for n in range(1, len(word) + 1):
        i = PIECES.get(word[:n])
        if i is not None or n == 1 and word[0] not in PIECES:
            p = WEIGHTS[i] if i is not None else WEIGHTS.min() ** len(word[0].encode())
            for rest, pieces in segmentations(word[n:]):
                yield p * rest, [i, *pieces]


@pytest.mark.parametrize("word", ["a", "abab", "babaab", "aébab", "é", "aaébéb"])
def test_expected_pieces_and_probability(word):
    lattice, got = Lattice(PIECES, WEIGHTS), defaultdict(float)
    lattice.expect(word, got)
    ways = list(segmentations(SPACE + word))
    total, want = sum(p for p, _ in ways), Counter()
    for p, pieces in ways:
        for i in pieces:
            if i is not None:
                want[i] += p / total
    assert {i: n for i, n in got.items() if n} == pytest.approx(dict(want))
    assert lattice.log10(word) == pytest.approx(math.log10(total))


def test_long_words_are_taken_whole():
    got = defaultdict(float)
    Lattice(PIECES, WEIGHTS).expect("ab" * 20_000, got)
    length = {i: len(piece) for piece, i in PIECES.items()}
    assert sum(length[i] * n for i, n in got.items()) == pytest.approx(40_001)
    assert got[0] + got[6] == pytest.approx(1)
