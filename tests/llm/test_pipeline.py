"""The whole way from documents to packed sequences, on made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline


def test_clean_documents_arrive_once(spark, tokenizers, tmp_path, monkeypatch):
    rng = random.Random(12)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = {i: prose(120) for i in range(40)}
    texts |= {100: texts[3], 101: texts[4] + " more", 102: "too short", 103: None, 104: "", 105: "same words " * 100}
    texts[106] = f"{prose(80)} token=abcdef123456 {prose(60)}"  # made up, opens nothing
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    pieces = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces[row.doc_id].append((row.start, row.length, row.doc_tokens))
    assert set(pieces) == {*range(40), 106}
    for own in pieces.values():
        end = 0
        for start, length, tokens in sorted(own):
            assert start == end
            end += length
        assert end == tokens
