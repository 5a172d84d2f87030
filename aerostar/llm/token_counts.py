"""Token counts per document through a cache keyed by content and tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.blocks import text_blocks
from aerostar.llm.bpe import WORDS, BytePairTokenizer
from aerostar.llm.ledger import content_digest, distinct_contents, open_ledger

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: another file never reuses its counts."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


@lru_cache(maxsize=2)
def token_counter(path: str):
    """A function from a list of texts to their token counts, for a tokenizer file.

    ``.model`` files are counted by sentencepiece and ``.json`` files as the
    tokenizers library does. Plain byte-level BPE files, whose ids follow the
    merge order, go through tiktoken, which gives the same tokens several
    times faster.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    try:
        model = BytePairTokenizer(path)
    except ValueError:
        model = None
    if model is not None and (model.merged[1:] > model.merged[:-1]).all():
        import tiktoken

        ranks = {model.spelling(i): i for i in range(model.size) if i not in model.added.values()}
        engine = tiktoken.Encoding(path, pat_str=WORDS.pattern, mergeable_ranks=ranks,
                                   special_tokens=model.added)

        def length(text: str) -> int:
            try:
                return len(engine.encode(text, allowed_special="all"))
            except ValueError:  # It gives up on white space of about a million characters.
                return len(model.encode(pa.array([text])).values)

        return lambda texts: list(map(length, texts))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encoded_length(text: Column, tokenizer: str) -> Column:
    """Tokens of each text, encoded afresh."""
    def lengths(texts: pa.Array) -> pa.Array:
        count = token_counter(tokenizer)
        return pa.array([n for block in text_blocks(texts, 1 << 20) for n in count(block.to_pylist())],
                        pa.int64())

    return F.arrow_udf(lengths, "bigint")(text)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens.

    Contents are compared by digest with the counts stored under ``cache`` for
    this tokenizer version. Only distinct contents without a stored count are
    encoded, and their counts are appended before the result is joined, so the
    next run finds them. Null and empty texts count 0; each input row gives one
    row, repeated ids included; other columns are ignored. Normalising goes no
    further than null to '': any other change to a text could change its count.
    """
    spark = docs.sparkSession
    folder = f"{cache}/tokenizer={tokenizer_version(tokenizer)}"
    stored = open_ledger(spark, folder, CACHE_SCHEMA)
    misses = distinct_contents(docs.select("text")).join(stored, "digest", "left_anti")
    (misses.select("digest", encoded_length(F.col("content"), tokenizer).alias("n_tokens"))
        .write.mode("append").parquet(folder))
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
                        content_digest(text).alias("digest"))
            .join(open_ledger(spark, folder, CACHE_SCHEMA), "digest", "left")
            .select("doc_id", "n_bytes", "n_tokens"))
