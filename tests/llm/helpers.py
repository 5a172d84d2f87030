"""Small document tables for the corpus operator tests."""

from __future__ import annotations

import random

SYLLABLES = ["ba", "ko", "ri", "ten", "mu", "sol", "ver", "da", "pli", "gon", "es", "tar"]


def prose(seed: int, words: int) -> str:
    """Invented text of distinct-looking words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts at the edges: null, empty, blank, one word, other scripts, very long, repeated."""
    return [None, "", "  \n\t ", "word", "word", "日本語 テキスト 🤷🏽", "x" * 20_000, prose(1, 20_000),
            "a b\n\na b\n", "É É É", prose(2, 30), prose(2, 30), "tab\tand\x0bfeed\x0c end\r\n"]


def documents(spark, texts, **extra):
    """A table of doc_id and text, with further constant columns whose names may clash."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return df.withColumns({name: F.lit(value) for name, value in extra.items()})
