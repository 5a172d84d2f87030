"""From raw documents to token ids: each stage keeps what the next one works on.

``STAGES`` lists the stages as (name, function). A function takes (spark, docs,
folder) and returns documents with the same columns; the last one returns their
token ids. ``run`` applies all of them to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import bpe, decontamination, line_dedup, quality_model, simhash
from aerostar.llm.queries import byte_bpe, table
from aerostar.session import stored


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model.train(docs, table(spark, folder, "labels"))
    return docs.where(quality_model.quality_score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one; documents made of nothing else go.

    Short lines that may be equal by chance stay.
    """
    return line_dedup.without_lines(docs, line_dedup.without_chance_matches(line_dedup.repeated_lines(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, as one row.

    Rows of one doc_id count as copies. Those without a doc_id are told apart by text.
    """
    groups = simhash.near_duplicates(docs, words=3, max_bits=2)
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    same = line_dedup.free_name(docs, "same_text")
    return (kept.withColumn(same, F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
            .dropDuplicates(["doc_id", same]).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode(F.col("text"), byte_bpe()).alias("ids"))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          (bpe.decode(F.col("ids"), byte_bpe()) == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to shared storage and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
