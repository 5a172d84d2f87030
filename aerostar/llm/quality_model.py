"""Quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.blocks import joined_bytes, mixed, span_hashes, text_blocks, word_spans

# Characters counted per document, by class.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>@^~=+{}[]\\/_`",
    "stop": b".,;:",
    "mark": b"!?",
    "line": b"\n",
    "other": bytes(range(0x80, 0x100)),
}
STATISTICS = ("log_bytes", "log_words", "word_length", *[f"{c}_share" for c in CLASSES],
              "new_word_share", "repeated_run_share", "repeated_line_share", "words_per_line")
BINS = 32
# Text handled at a time; its working arrays are about a hundred times as large.
BLOCK = 1 << 18


def per_owner(owner: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(owner, minlength=count).astype(float)


def repeats(owner: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Per owner, how many of its hashes are equal to another one counted before."""
    keys = hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]]) + 1
    return per_owner(owner[order[again]], count)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each non-null text of a block."""
    count = len(texts)
    data, edges = joined_bytes(texts)
    lengths = np.maximum(np.diff(edges) - 1, 0).astype(float)
    size = np.maximum(lengths, 1)
    kinds = np.zeros(256, np.int64)
    for number, members in enumerate(CLASSES.values(), 1):
        kinds[list(members)] = number
    owner = np.repeat(np.arange(count), np.diff(edges))
    shares = np.bincount(owner * (len(CLASSES) + 1) + kinds[data],
                         minlength=count * (len(CLASSES) + 1)).reshape(count, -1)[:, 1:] / size[:, None]

    starts, ends = word_spans(data)
    word_owner = np.searchsorted(edges, starts, side="right") - 1
    hashes = span_hashes(data, starts, ends)
    words = per_owner(word_owner, count)
    runs = mixed(hashes[:-2] + mixed(hashes[1:-1] + mixed(hashes[2:]))) if len(hashes) > 2 else hashes[:0]
    run_owner = word_owner[2:][word_owner[2:] == word_owner[:-2]]
    runs = runs[word_owner[2:] == word_owner[:-2]]
    line_ends = np.flatnonzero(data == 0x0A)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    line_owner = np.searchsorted(edges, line_starts, side="right") - 1
    lines = per_owner(line_owner, count)
    at_least_one = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(lengths), np.log1p(words), lengths / at_least_one, shares,
        1 - repeats(word_owner, hashes, count) / at_least_one,
        repeats(run_owner, runs, count) / at_least_one,
        repeats(line_owner, span_hashes(data, line_starts, line_ends), count) / np.maximum(lines, 1),
        words / np.maximum(lines, 1),
    ])


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth, flattened level by level into arrays.

    Node n of a tree has the children 2n + 1 and 2n + 2; row t of ``feature`` and
    ``threshold`` holds the inner nodes of tree t, row t of ``leaf`` its leaves.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows descend a tree together."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        smoothing: float = 1.0) -> BoostedTrees:
    """Boosted trees for the logistic loss, split on histograms of BINS quantile bins.

    Without rows the score is 0.5, with one class only it is near that class.
    """
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(positive / (1 - positive))), 2**depth - 1
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.column_stack([np.searchsorted(cuts[:, j], rows[:, j]) for j in range(rows.shape[1])])
    columns = np.arange(rows.shape[1]) * BINS
    total, built = np.full(len(rows), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        features, thresholds = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * rows.shape[1] * BINS + columns + bins).ravel()
            shape = (width, rows.shape[1], BINS)
            sums = [np.bincount(cell, np.repeat(v, rows.shape[1]), width * rows.shape[1] * BINS)
                    .reshape(shape).cumsum(axis=2) for v in (slope, bend)]
            (left, left_bend), (all_, all_bend) = sums, [s[:, :, -1:] for s in sums]
            gain = (left**2 / (left_bend + smoothing) + (all_ - left)**2 / (all_bend - left_bend + smoothing)
                    - all_**2 / (all_bend + smoothing))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(width), best] > 1e-9
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            here = slice(first, first + width)
            features[here], thresholds[here] = feature, np.where(split, cuts[cut, feature], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
        slot = node - inner
        leaf = rate * np.bincount(slot, slope, inner + 1) / (np.bincount(slot, bend, inner + 1) + smoothing)
        total += leaf[slot]
        built.append((features, thresholds, leaf))
    return BoostedTrees(base, *[np.array(part) for part in zip(*built)])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fixed third of all ids."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def statistics(text: Column) -> Column:
    """The STATISTICS of each text as array<double>."""
    def measured(texts: pa.Array) -> pa.Array:
        blocks = [document_statistics(block) for block in text_blocks(texts, BLOCK)]
        return pa.array([row for block in blocks for row in block], pa.list_(pa.float64()))

    return F.arrow_udf(measured, "array<double>")(text)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Fit the classifier to ``labels.quality`` of documents that aren't held out.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their
    id, so the sample that the driver fits on has a fixed size at any scale.
    Null labels and labels without a document are left out.
    """
    sample = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select(statistics(F.col("text")).alias("row"), "quality").toArrow())
    table = np.array(rows["row"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return fit(table, rows["quality"].to_numpy().astype(float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Score from 0 to 1 of each whole text; null counts as the empty text."""
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.score(document_statistics(block)) for block in text_blocks(texts, BLOCK)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(scored, "double")(text)


def classify(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Train on ``labels`` and score every document: doc_id, held_out, score, predicted.

    ``predicted`` is 1 from a score of 0.5. Scores depend on the text alone.
    Each input row gives one row, repeated ids included; other columns are
    ignored.
    """
    model = train(docs, labels, max_rows)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
