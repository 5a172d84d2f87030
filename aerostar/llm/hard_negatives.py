"""Hard negatives for embedding training, by exact integer scores from packed products.

A block of candidates is packed by component: the block's first components lie
in separate fields of one wide integer, its second ones in another, and so on.
One multiplication by an anchor's component then serves the whole block, and the
sum over the components holds every candidate's inner product in its field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.session import stored

# Candidates and anchors that one piece of work compares.
CANDIDATES, ANCHORS = 8192, 4096
# Largest size of a scaled component; inner products of up to 4,096 of them fit 64 bits.
LARGEST = 1 << 25


class PackedBlock:
    """Candidates whose components are packed into one wide integer for each dimension."""

    def __init__(self, components: np.ndarray, reach: int):
        """``components`` has a row for each candidate; ``reach`` is the largest sum of an anchor's absolute components."""
        self.bias = int(np.abs(components).max(initial=0))
        self.field = np.dtype("<u4" if 2 * self.bias * reach < 1 << 32 else "<u8")
        fields = (components + self.bias).astype(self.field)
        self.packed = [int.from_bytes(column.tobytes(), "little") for column in fields.T]
        self.ones = int.from_bytes(np.ones(len(components), self.field).tobytes(), "little")
        self.bytes = fields.shape[0] * self.field.itemsize

    def scores(self, anchor: list[int]) -> np.ndarray:
        """Inner product of each candidate with ``anchor``.

        Biased components aren't negative. Negative ones of the anchor take at most
        ``raised`` from a field, which is put there first, so no field borrows from the next.
        """
        raised = -2 * self.bias * sum(one for one in anchor if one < 0)
        total = raised * self.ones
        for one, packed in zip(anchor, self.packed):
            total += one * packed
        return np.frombuffer(total.to_bytes(self.bytes, "little"), self.field).astype(np.int64) - (raised + self.bias * sum(anchor))


def first_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the highest first and equal ones in order of place."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.argsort(-scores[places], kind="stable")][:count]


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Component lists as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(lists), width), np.int64)
    for row, one in zip(rows, lists):
        row[:len(one)] = one.values.to_numpy()
    return rows


def compared(anchors: pa.Table, block: pa.Table) -> Iterator[tuple[dict, np.ndarray, pa.Table]]:
    """Each anchor row with its scores over ``block``, whose rows come in order of vec_id."""
    if anchors.num_rows and block.num_rows:
        block = block.sort_by("vec_id")
        width = max(max(map(len, table["components"])) for table in (anchors, block))
        rows = matrix(anchors["components"], width)
        packed = PackedBlock(matrix(block["components"], width), int(np.abs(rows).sum(axis=1).max(initial=0)))
        for anchor, components in zip(anchors.drop_columns(["components"]).to_pylist(), rows.tolist()):
            yield anchor, packed.scores(components), block


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows (vec_id, label, components) that can take part, one for each vec_id, with whole-number components."""
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.select("vec_id", "label", "embedding").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("components"))).alias("row")).select("vec_id", "row.*"))


def pieces_for(rows: DataFrame, size: int) -> int:
    """How many pieces of about ``size`` rows there are, at least one."""
    return max(1, -(-rows.count() // size))


def in_pieces(key: str, pieces: int) -> Column:
    """Which of the pieces a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(pieces)).cast("int")


def first_of(rows: DataFrame, keys: list[str], score: str, candidate: str, count: int) -> DataFrame:
    """``rank`` and the first ``count`` rows of each key by score, then by candidate id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), candidate)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   scale: int = 256, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; the rows for which ``is_anchor`` holds are
    the anchors. A component counts as the floor of ``scale`` times it, and a score is the
    inner product of two rows. An anchor's positives are the ``positives`` other rows of its label
    with the highest scores. Its negatives for a positive are the ``negatives`` rows
    of other labels with the highest scores from ``least_percent`` of the positive's score
    up to all of it. Equal scores come in order of vec_id.

    Rows with a null vec_id, label or vector, or a component that is null or not finite,
    take no part. Of repeated vec_ids the row with the smallest label and components counts.
    A shorter vector is filled up with zeros, and a scaled component beyond LARGEST counts
    as LARGEST. Other columns are ignored.

    The anchors, as queries, are compared with all rows in blocks of bounded size, so
    equal vectors or a label of any number of rows spread over tasks.
    """
    rows = stored(scaled(vectors, scale), "scaled_vectors")
    anchors = stored(rows.join(vectors.where(is_anchor).select("vec_id"), "vec_id", "left_semi"), "anchors")
    groups, blocks = pieces_for(anchors, ANCHORS), pieces_for(rows, CANDIDATES)

    def every(pieces: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))

    candidates = rows.withColumn("block", in_pieces("vec_id", blocks)).withColumn("part", every(groups))

    def work(anchors: DataFrame) -> DataFrame:
        return anchors.withColumn("part", in_pieces("vec_id", groups)).withColumn("block", every(blocks))

    def nearest(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, block in compared(anchors, block):
            ids = block["vec_id"].to_numpy()
            other = np.flatnonzero(ids != anchor["vec_id"])
            best = other[first_places(scores[other], positives)]
            found += [(anchor["vec_id"], *pair) for pair in zip(ids[best].tolist(), scores[best].tolist())]
        return table_of(found, ["anchor_id", "positive_id", "positive_score"])

    # Rows of one label meet only the anchors of that label.
    same_label = ["label", "part", "block"]
    near = stored(first_of(
        work(anchors).groupBy(*same_label).cogroup(candidates.groupBy(*same_label))
        .applyInArrow(nearest, "anchor_id bigint, positive_id bigint, positive_score bigint"),
        ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    def below(anchors: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        for anchor, scores, block in compared(anchors, block):
            ids = block["vec_id"].to_numpy()
            other = np.flatnonzero(block["label"].to_numpy() != anchor["label"])
            for positive in anchor["positives"]:
                score = positive["positive_score"]
                # Whole numbers: from the percentage, rounded up, to the positive's own score.
                hard = other[(scores[other] >= -(-least_percent * score // 100)) & (scores[other] <= score)]
                best = hard[first_places(scores[hard], negatives)]
                found += [(anchor["vec_id"], positive["positive_id"], score, *pair)
                          for pair in zip(ids[best].tolist(), scores[best].tolist())]
        return table_of(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ranked = first_of(
        work(anchors.join(listed, "vec_id")).groupBy("part", "block").cogroup(candidates.groupBy("part", "block"))
        .applyInArrow(below, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"),
        ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def table_of(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of whole numbers as a table."""
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(column, pa.int64()) for column in columns], names=names)
