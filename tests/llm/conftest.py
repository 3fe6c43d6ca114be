"""Texts for the corpus tests. Personal data, credentials and broken texts are made up."""

from __future__ import annotations

import os
import random

import pytest

ODD = [None, "", " ", "\n\n", "a", "a b", "A  b\tc", "é" * 70, "x" * 400, "日本 語 😀", "a\x00b", "<s> </s> <|endoftext|>",
       "word " * 3000, "▁▁ a▁b", "� \x1c\x0b"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up prose with copies, shared passages and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(25) for _ in range(5)]
    out = [f"{prose(rng.randint(0, 80))}\n{rng.choice(passages) if rng.random() < 0.4 else ''} {prose(20)}" for _ in range(60)]
    for text in out[:15]:  # near copies: one to six words changed
        own = text.split(" ")
        for _ in range(rng.randint(1, 6)):
            own[rng.randrange(len(own))] = rng.choice(words)
        out.append(" ".join(own))
    return out + out[:5] + ODD


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, and columns whose names clash with those of results."""
    rows = [(i, t, "en" if i % 3 else None, "web", len(t or ""), "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "kept string, id long").repartition(3)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    root = os.environ.get("TOKENIZER_DIR")
    if not root:
        pytest.skip("TOKENIZER_DIR is not set")
    return root
