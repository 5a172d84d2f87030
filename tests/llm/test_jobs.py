"""The named corpus jobs over a table folder: one row per document and right digests."""

from __future__ import annotations

import hashlib
from struct import pack

import pytest

from aerostar.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_round_trip_digests(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.byte_bpe())
    rows = queries.bpe_round_trip(spark, folder).collect()
    assert {row.doc_id for row in rows} == set(texts) and len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert tuple(row)[1:] == (len(ids), sha(pack(f"<{len(ids)}I", *ids)), sha(texts[row.doc_id]))


def test_token_counts_and_simhash_cover_every_document(spark, folder, texts):
    rows = queries.document_tokens(spark, folder).collect()
    assert len(rows) == len(texts) and all(row.over_limit == (row.n_tokens > 512) for row in rows)
    groups = queries.simhash_groups(spark, folder).collect()
    assert len(groups) == len(texts) and all(len(row.fingerprint) == 16 for row in groups)
