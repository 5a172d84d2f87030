"""Named corpus jobs: each takes (spark, folder) and works on that folder's tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import (
    bpe, chat, decontamination, line_dedup, passages, pieces, quality_model, quality_rules, secrets, simhash, token_counts,
)
from aerostar.session import new_workspace

TOKEN_LIMIT = 512
# Texts are long: Spark's usual 10,000 rows of them take much of a worker's memory.
BATCH_ROWS = 1000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. The session then hands texts to Python in batches of BATCH_ROWS."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_bpe() -> str:
    """The SentencePiece BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ids_digest(ids: Column) -> Column:
    """SHA-256 (hex) of token ids written as little-endian unsigned 32-bit integers."""
    def hashed(lists: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(one.values.to_numpy().astype("<u4").tobytes()).hexdigest()
                         for one in lists], pa.string())

    return F.arrow_udf(hashed, "string")(ids)


def round_trip(texts: DataFrame, codec, tokenizer: str) -> DataFrame:
    """Encode every document with ``codec`` and decode the ids again; digests of both show the round trip."""
    encoded = texts.select("doc_id", codec.encode(F.col("text"), tokenizer).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          ids_digest(F.col("ids")).alias("ids_sha256"),
                          F.sha2(codec.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE: token count and digests of every document's ids and decoded text."""
    return round_trip(table(spark, folder, "documents"), bpe, byte_bpe())


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece BPE: token count and digests of every document's ids and decoded text."""
    return round_trip(table(spark, folder, "documents"), pieces, piece_bpe())


def spans_text(findings: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def findings_of(kind: str) -> Column:
    """How many findings are of one kind."""
    return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("bigint")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind and all spans.

    The run has a ledger of its own, so its result and its cost don't depend on
    earlier runs.
    """
    found = secrets.scan_secrets(table(spark, folder, "documents"), new_workspace(spark, "secret_ledger"))
    spans = spans_text(F.col("findings"))
    return found.select(
        "doc_id",
        *[findings_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a classifier trained on the labelled ones."""
    return quality_model.classify(table(spark, folder, "documents"), table(spark, folder, "labels"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, up to two differing bits."""
    return (simhash.near_duplicates(table(spark, folder, "documents"), words=3, max_bits=2)
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds TOKEN_LIMIT.

    The run has a cache of its own, so its result and its cost don't depend on
    earlier runs.
    """
    return (token_counts.count_tokens(table(spark, folder, "documents"), byte_bpe(),
                                      new_workspace(spark, "token_cache"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality-rule verdict of every document."""
    return quality_rules.apply_rules(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of links to earlier lines and the lines to remove."""
    documents = table(spark, folder, "documents")
    repeated = line_dedup.repeated_lines(documents).groupBy("doc_id").agg(
        F.sum("n_matches").alias("n_links"),
        F.sort_array(F.collect_list(F.struct("line", "first_match"))).alias("removed_lines"))
    return (documents.select("doc_id").join(repeated, "doc_id", "left")
            .withColumn("n_links", F.coalesce("n_links", F.lit(0))))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records; read turns back by their markers and trained text by the lengths of the loss mask."""
    turns = F.col("turns")
    trained = F.col("trained")
    told = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (chat.format_chats(records)
            .select("conv_id", "formatted", chat.read_turns(F.col("formatted"), F.col("loss_runs")).alias("turns"),
                    F.array_join(chat.trained_texts(F.col("formatted"), F.col("loss_runs")), "").alias("trained"))
            .select("conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                    F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
