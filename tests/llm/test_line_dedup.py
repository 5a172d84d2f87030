"""The line join against a brute-force comparison of all lines."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from aerostar.llm import line_dedup
from aerostar.session import shared_root
from tests.llm.helpers import documents, odd_texts, prose


def brute(texts, similarity):
    """Per line the matches by the rules of the operator, from all pairs of lines."""
    known, found = [], {}
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = line.encode().lower().split()
            if not words:
                continue
            runs = frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))
            equal = [place for place, other in known if other == runs]
            if equal:
                found[doc, number] = (1, equal[0])
                continue
            near = [place for place, other in known
                    if len(runs & other) >= similarity * len(runs | other) - 1e-9]
            if near:
                found[doc, number] = (len(near), near[0])
            known.append(((doc, number), runs))
    return found


def edited_lines(seed):
    rng = random.Random(seed)
    bases = [prose(500 + i, rng.choice([5, 6, 12, 30, 60, 90])).split() for i in range(14)]
    texts = []
    for _ in range(45):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(["new", "other", "words"])
            lines.append(" ".join(words[:rng.choice([len(words), len(words) - 2])]))
        texts.append("\n".join(lines))
    return texts


@pytest.mark.parametrize("piece, similarity", [(256, 0.8), (3, 0.8), (7, 0.6)])
def test_matches_equal_brute_force(spark, monkeypatch, piece, similarity):
    monkeypatch.setattr(line_dedup, "PIECE", piece)
    texts = edited_lines(piece) + odd_texts() + ["A b  c D e", "a B c d e\nA b c d e"]
    rows = line_dedup.repeated_lines(documents(spark, texts, line=9, token="clash"), similarity).collect()
    got = {(row.doc_id, row.line): (row.n_matches, tuple(row.first_match)) for row in rows}
    assert len(got) == len(rows) and got == brute(texts, similarity)


def test_lines_are_removed_and_other_columns_stay(spark):
    first, second = prose(1, 20), prose(2, 20)
    docs = documents(spark, [f"{first}\nshort\n{second}", f"short\n{first}\nend", first, None, ""], n_chars=-1, lang="x")
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs.union(docs))).orderBy("doc_id").collect()
    assert [tuple(row) for row in left] == [
        (0, f"{first}\nshort\n{second}", -1, "x"), (1, "end", 3, "x"), (3, None, -1, "x"), (4, "", -1, "x")]
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_equal_short_lines_match(spark):
    footer, unspaced = "All rights reserved", "版权所有" * 20
    texts = [f"{footer}\n{unspaced}\nrights reserved", f"all  rights RESERVED\n\n \nAll rights\n{unspaced}", f"{footer} now"]
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert {(row.doc_id, row.line, row.n_matches, tuple(row.first_match)) for row in rows} == {
        (1, 0, 1, (0, 0)), (1, 4, 1, (0, 1))}


def test_short_lines_go_only_where_they_recur(spark):
    # Made-up texts: wrapped prose, code and a page footer.
    footer, bodies = "All rights reserved", [f"{prose(100 + i, 30)}\nles.\n}}\nby to." for i in range(25)]
    docs = documents(spark, [f"{body}\n{footer}" for body in bodies] + ["twice at most\nles.", "twice at most"], gone=1)
    repeated = line_dedup.repeated_lines(docs)
    assert repeated.count() == 24 * 4 + 2
    left = line_dedup.without_lines(docs, line_dedup.without_chance_matches(repeated)).orderBy("doc_id").collect()
    assert [row.text for row in left] == [f"{bodies[0]}\n{footer}", *bodies[1:], "twice at most\nles.", "twice at most"]


def test_removing_half_of_very_many_lines(spark):
    number = 200_000
    docs = documents(spark, ["\n".join(map(str, range(number)))])
    odd = spark.range(1, number, 2).selectExpr("0L as doc_id", "cast(id as int) as line")
    assert line_dedup.without_lines(docs, odd).first().text == "\n".join(map(str, range(0, number, 2)))


def test_only_the_result_is_left_on_disk(spark):
    shared = Path(shared_root(spark).removeprefix("file:"), "aerostar")
    before = set(shared.glob("*"))
    repeated = line_dedup.repeated_lines(documents(spark, [prose(3, 30), prose(3, 30), prose(3, 29), "a b", "a b"]))
    assert {folder.name.rpartition("-")[0] for folder in set(shared.glob("*")) - before} == {"repeated_lines"}
    assert repeated.count() == 3


def test_tokens_are_shuffled_in_halves(spark, monkeypatch):
    grouped, stored = [], line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda rows, name: grouped.append(name) or stored(rows, name))
    words = prose(4, 40).split()
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(words[1:])]
    assert line_dedup.repeated_lines(documents(spark, texts)).count() == 2
    assert grouped.count("shared_tokens") == 2
