"""Documents made up for tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, found_0 string, toxicity string"


def documents(spark, texts, sources=("a", "b", None)):
    """One document per text. Three extra columns have names that the operators use inside."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, n_words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" + "\n" * (rng.random() < 0.05) for _ in range(n_words))


ODD_TEXTS = [None, "", " ", "\n\n", "\t \x0b", "é", "A", "a" * 200_000, "word " * 30_000, "Ünïcode ÀÉ 東京 😀 done", "1", "+", "@", "\n".join("x" * 5000)]
