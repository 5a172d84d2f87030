"""Near-duplicate groups and connected components against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aerostar.llm import simhash
from aerostar.llm.components import connected_components
from tests.llm.helpers import documents, odd_texts, prose


def brute_roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_single_nodes(spark):
    order = list(range(40))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:])) + [(100, n) for n in range(101, 120)]
    nodes = order + list(range(100, 125))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges, "a bigint, b bigint"))
    want = brute_roots(nodes, lambda a, b: (a, b) in set(edges))
    assert {row.node: row.root for row in got.collect()} == want


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_exactly_what_lies_within_the_distance(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, -1}
    for _ in range(12):
        value = rng.getrandbits(63)
        for _ in range(5):
            values.add(value)
            value ^= 1 << rng.randrange(63)
            value ^= 1 << rng.randrange(63)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = simhash.fingerprint_links(prints, max_bits)
    got = connected_components(prints.toDF("node"), links).collect()
    want = brute_roots(sorted(values), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits)
    assert {row.node: row.root for row in got} == want


def test_groups_of_documents(spark):
    base = prose(9, 400)
    texts = odd_texts() + [base, base.upper(), base + " end", prose(10, 400)] + ["same words here now"] * 50
    rows = simhash.near_duplicates(documents(spark, texts, fingerprint="clash", root=1)).collect()
    prints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(texts) and prints[0] == prints[1] == prints[2] == 0
    want = brute_roots(range(len(texts)), lambda a, b: ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2)
    assert {row.doc_id: row.component_id for row in rows} == want
    assert simhash.near_duplicates(documents(spark, texts).where(F.lit(False))).count() == 0
