"""Hard negatives against a full ranking of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostar.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score int"


def brute(rows, is_anchor):
    """anchor_id, positive_id, rank, negative_id and both scores, from all scores in whole numbers."""
    rows = {r[0]: r for r in sorted(rows, reverse=True, key=str) if r[1] is not None and r[2] is not None
            and all(x is not None and math.isfinite(x) for x in r[2])}
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in row[2]] for i, row in rows.items()}
    found = set()
    for anchor in filter(is_anchor, rows):
        score = {i: sum(a * b for a, b in zip(whole[anchor], one)) for i, one in whole.items()}
        ranked = sorted(rows, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if i != anchor and rows[i][1] == rows[anchor][1]][:5]:
            hard = [i for i in ranked if rows[i][1] != rows[anchor][1]
                    and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            found |= {(anchor, positive, rank + 1, i, score[positive], score[i]) for rank, i in enumerate(hard[:5])}
    return found


def vectors(seed, count, size=6):
    """Clustered vectors with many equal ones, and rows that take no part or have odd lengths."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.round(centres[i % 4] + rng.integers(0, 3) * 0.1, 2)], 0) for i in range(count)]
    return rows + [(None, 1, [1.0], 0), (1000, None, [1.0], 0), (1001, 1, None, 0), (1002, 1, [1.0, None], 0), (1003, 1, [math.nan], 0),
                   (1004, 1, [math.inf], 0), (1010, 1, [], 0), (1020, 2, [2.0], 0), (1030, 0, [900.0, -900.0], 0)]


@pytest.mark.parametrize("candidates, anchors", [(8192, 4096), (13, 3)])
def test_negatives_equal_a_full_ranking(spark, monkeypatch, candidates, anchors):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rows = vectors(1, 90)
    table = spark.createDataFrame(rows + rows[:20], SCHEMA)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = brute([row for row in rows if row[0] is not None], lambda i: i % 10 == 0)
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def test_no_rows_or_no_anchors(spark):
    table = spark.createDataFrame(vectors(2, 20), SCHEMA)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0


@pytest.mark.parametrize("largest", [3, 2_000, hard_negatives.LARGEST])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    block, anchors = (rng.integers(-largest, largest + 1, (count, 64)) for count in (50, 8))
    packed = hard_negatives.PackedBlock(block, int(np.abs(anchors).sum(axis=1).max()))
    for anchor in anchors:
        assert packed.scores(anchor.tolist()).tolist() == [sum(a * b for a, b in zip(anchor.tolist(), row)) for row in block.tolist()]
