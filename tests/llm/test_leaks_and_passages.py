"""Benchmark leaks and passages that several documents share."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from aerostar.llm import decontamination, passages
from tests.llm.helpers import documents, odd_texts, prose


def test_one_mask_always_fits_between_three_changed_words():
    region, masks = decontamination.REGION, decontamination.MASKS
    places = [{at + i for i, c in enumerate(mask) if c == "1"} for mask in masks for at in range(region - len(mask) + 1)]
    assert all(any(not place & set(changed) for place in places) for changed in combinations(range(region), 3))


def test_a_mask_fits_whatever_words_of_a_short_item_may_be_changed():
    for size in range(1, decontamination.REGION + 1):
        may_change = max(n for n in range(size) if (size - n) * decontamination.REGION / size >= decontamination.AGREEING)
        places = [{at + i for i, c in enumerate(mask) if c == "1"}
                  for mask in decontamination.masks_for(size) for at in range(size - len(mask) + 1)]
        assert all(any(not place & set(changed) for place in places) for changed in combinations(range(size), may_change))


def test_short_items_are_found(spark):
    items = [prose(800 + size, size) for size in range(1, 15)]
    texts = []
    for item in items:
        words = item.split()
        if len(words) > 5:
            words[len(words) // 2] = "changed"
        texts.append(f"{prose(900 + len(words), 30)} {' '.join(words)} {prose(950 + len(words), 30)}")
    found = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame(
        list(enumerate(items)), "item_id bigint, text string")).collect()
    assert {(i, i, 30) for i in range(14)} <= {(row.doc_id, row.item_id, row.first_word) for row in found}
    assert all(row.doc_id == row.item_id for row in found if row.item_id > 1)


def changed(text: str, every: int) -> str:
    """The text with every ``every``-th word replaced, made up to imitate an edited copy."""
    return " ".join("changed" if i % every == every - 1 else word for i, word in enumerate(text.split()))


def test_leaks_survive_changed_words_and_clean_documents_stay(spark):
    items = [prose(100, 40), prose(101, 16), prose(102, 12), "too short", None, ""]
    around = [prose(200 + i, 60) for i in range(8)]
    texts = [
        f"{around[0]} {items[0]} {around[1]}",
        f"{around[2]} {changed(items[0], 6).upper()}. {around[3]}",
        f"{' '.join(items[0].split()[10:30])} {around[4]}",
        items[1], changed(items[1], 6), items[2] + ", " + around[5],
        # Clean: half of the words changed, a few words in common, none in common.
        changed(items[0], 2), " ".join(items[0].split()[:7]) + " " + around[6], around[7], "too short",
    ]
    found = decontamination.find_leaks(
        documents(spark, texts + texts[:1] * 40 + odd_texts(), words="clash", seed=1),
        spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").withColumn("at", F.lit(1)))
    got = {(row.doc_id, row.item_id) for row in found.collect()}
    want = {(0, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (9, 3)} | {(len(texts) + i, 0) for i in range(40)}
    assert got == want
    assert {row.doc_id: row.first_word for row in found.where("doc_id < 3").collect()} == {0: 60, 1: 60, 2: -10}


def test_empty_tables_have_no_leaks(spark):
    docs = documents(spark, [prose(1, 50)])
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs, items).count() == 1


def test_gear_hash_equals_its_recurrence():
    import numpy as np

    data = np.frombuffer(prose(5, 50).encode(), np.uint8)
    value, want = 0, []
    for byte in data.tolist():
        value = (2 * value + int(passages.GEAR[byte])) % 2**16
        want.append(value)
    assert passages.gear_hashes(data).tolist() == want


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    shared = [prose(300 + i, 55) for i in range(20)]
    texts, holders = [], {}
    for i in range(60):
        words = prose(400 + i, rng.randint(20, 90)).split()
        at = rng.randrange(len(words))
        number = i % 20
        if i < 40:
            words[at:at] = shared[number].split()
            holders.setdefault(number, []).append(i)
        texts.append("é " * (i % 3) + " ".join(words))
    found = passages.repeated_passages(documents(spark, texts + [texts[-1] + " " + texts[-1]] + odd_texts()[:6],
                                                 digest="clash", run=1)).collect()
    got = {row.doc_id: row for row in found}
    assert set(got) == {later for _, later in holders.values()} | {60}
    for number, (first, later) in holders.items():
        row = got[later]
        assert row.earlier_doc_id == first and row.n_words >= 20
        assert texts[later][row.start:row.end] in shared[number] or row.n_words > 50


def test_repeated_rows_and_copies_of_documents(spark):
    text = prose(7, 80)
    docs = documents(spark, [text, text, text, prose(8, 80)])
    rows = passages.repeated_passages(docs.union(docs)).collect()
    assert {(row.doc_id, row.earlier_doc_id, row.n_words) for row in rows} == {(1, 0, 80), (2, 0, 80)}
    assert {(row.start, row.end) for row in rows} == {(0, len(text))}
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_an_insertion_changes_only_the_chunks_around_it():
    import pyarrow as pa

    words = prose(12, 400).split()
    edited = words[:200] + ["inserted", "words"] + words[200:]
    before, after = ([c["digest"] for c in row] for row in
                     passages.cut_block(pa.array([" ".join(words), " ".join(edited)])).to_pylist())
    assert len(before) > 40 and len(set(before) - set(after)) <= 3


def test_a_text_is_cut_alike_whatever_stands_before_it():
    import pyarrow as pa

    copies = [" ".join("".join(word) for word in zip(*[iter(prose(600 + i, 40).replace(" ", ""))] * 2)) for i in range(50)]
    alone = [passages.cut_block(pa.array([text])).to_pylist()[0] for text in copies]
    assert passages.cut_block(pa.array(copies)).to_pylist() == alone


def test_a_passage_repeated_inside_one_document_is_found(spark):
    passage = prose(700, 50)
    text = f"{prose(701, 30)} {passage} {prose(702, 30)} {passage} {prose(703, 30)}"
    docs = documents(spark, [prose(704, 60), text, prose(705, 60)])
    row, = passages.repeated_passages(docs.union(docs)).collect()
    assert (row.doc_id, row.earlier_doc_id) == (1, 1) and row.n_words >= 30
    assert row.start >= text.rindex(passage) and text[row.start:row.end] in passage


@pytest.mark.parametrize("first, last", [(0x4E00, 0x9F00), (0x3041, 0x3096), (0x0E01, 0x0E2E)])
def test_passages_in_text_without_spaces(spark, first, last):
    rng = random.Random(first)

    def written(length):
        return "".join(chr(rng.randint(first, last)) for _ in range(length))

    shared = written(300)
    texts = [written(90) + shared + written(70), written(41) + shared + written(55), written(400), f"word {shared[:20]} word"]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id for row in found if row.end - row.start > 200} == {1} and all(row.doc_id in (1, 3) for row in found)
    longest = max(found, key=lambda row: row.end - row.start)
    assert texts[1][longest.start:longest.end] in shared
    item = spark.createDataFrame([(5, shared[100:160])], "item_id int, text string")
    assert {row.doc_id for row in decontamination.find_leaks(documents(spark, texts), item).collect()} == {0, 1}
