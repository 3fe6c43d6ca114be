"""Encoding, packing and scoring of tokens against the tokenizers' own libraries and plain sums."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers as hf

from sensorlake.llm import likelihood, packing, pieces


def test_piece_ids_and_text_equal_the_library(docs, texts, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.encode_and_decode(docs, model).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids
        assert row.decoded == library.decode(ids)


def test_every_token_is_packed_once(docs, texts, tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = hf.Tokenizer.from_file(file)
    parts, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs, file, capacity=256).collect():
        assert row.length == len(row.ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4"))
        parts[row.doc_id].append((row.start, row.ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = [x for _, own, _ in sorted(parts[i]) for x in own]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert {n for _, _, n in parts[i]} == {len(ids)}
    total = padding = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
        total += end
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.02 * total


def test_cut_pieces_fill_their_class():
    for length in range(1, 5000, 7):
        own = packing.cut(length, 2048)
        assert sum(n for n, _ in own) == length
        assert all(k * n <= 2048 < (k + 1) * n + 2048 * packing.SLACK + k + 1 for n, k in own)


def test_base_scores_equal_plain_counts(docs, texts, tokenizers):
    words = {i: (t or "").encode().lower().split() + [b"end"] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, own in words.items() if not held[i] for w in own)
    total, distinct = sum(counts.values()), len(counts)
    rows = likelihood.score_texts(docs, os.path.join(tokenizers, "piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(own), total)
        assert row.n_known == sum(w in counts for w in own)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert -math.inf < row.score < 0


def test_lattice_sums_all_segmentations():
    names = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4, "aba": 5}
    weights = np.array([0.2, 0.1, 0.15, 0.25, 0.1, 0.2])

    def total(word: str) -> float:
        return 1.0 if not word else sum(weights[i] * total(word[len(p):]) for p, i in names.items() if word.startswith(p))

    lattice = likelihood.Lattice(names, weights)
    for word in ("a", "abab", "babaab"):
        assert math.isclose(lattice.log10(word), math.log10(total("▁" + word)))
    assert lattice.log10("ab" * 5000 + "é") > -20_000  # far below floating point's range
