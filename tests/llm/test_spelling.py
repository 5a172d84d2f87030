"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerostar.llm import spelling


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute(lists):
    count = {w: n for w, n in Counter(w for words in lists for w in words or [] if w).items() if n >= 3 and len(w) >= 5}
    near = {w: [o for o in count if one_letter_apart(w, o)] for w in count}
    best = {w: min(others, key=lambda o: (-count[o], o)) for w, others in near.items() if others}
    form = {w: best[w] if w in best and count[best[w]] >= 2 * count[w] else None for w in count}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


def misspelt_lists(seed):
    """Made-up words with edits of their own edits, some of them far more frequent than others."""
    rng, letters = random.Random(seed), "abeéß𝒳"
    words = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(25)] + ["aaaaa", "aaaaaa", "ababab", "bababa"]
    for _ in range(120):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:])
    return [[word] * rng.choice([2, 3, 3, 5, 6, 12, 24, 50]) for word in words]


@pytest.mark.parametrize("seed", [1, 2])
def test_forms_equal_brute_force(spark, seed):
    chain = [["abcdefghijk"[:length]] * (3 << length - 5) for length in range(5, 12)]
    lists = misspelt_lists(seed) + chain + [None, [], [None, ""], ["single"]]
    table = spark.createDataFrame([(words, 1) for words in lists], "words array<string>, n int")
    rows = spelling.spelling_forms(table).collect()
    want = brute(lists)
    assert len(rows) == len(want) and set(map(tuple, rows)) == want
    assert any(row.root not in (row.word, row.form) for row in rows)


def test_letter_runs(spark):
    texts = [(0, "Ärger ÉTÉ naïve-Straße 2x"), (1, None), (2, ""), (3, "日本 ok")]
    rows = spark.createDataFrame(texts, "id int, text string").select(spelling.letter_runs(F.col("text"))).collect()
    assert [row[0] for row in rows] == [["Ärger", "ÉtÉ", "naïve", "straße", "x"], [], [], ["ok"]]


def test_empty_table_and_short_words(spark):
    table = spark.createDataFrame([], "words array<string>")
    assert spelling.spelling_forms(table).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_forms(table, least_letters=3)
