"""SentencePiece encoding and decoding against the library, on odd, long and random texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerostar.llm import pieces, queries
from tests.llm.helpers import documents, odd_texts


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=queries.piece_bpe())


@pytest.fixture(scope="module")
def ours():
    return pieces.load(queries.piece_bpe())


def ids_of(ours, text):
    return np.frombuffer(ours.encode(text), "<i4").tolist()


def test_columns_equal_the_library(spark, library):
    texts = odd_texts() + [" \t two  spaces ", "▁", "<s> </s> <0x0A>", "\x00", "ﷺ ǆ １２"]
    model = queries.piece_bpe()
    rows = (documents(spark, texts, ids=1).select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
            .select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("decoded")).collect())
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.ids == want and row.decoded == library.decode(want)
    assert len(rows) == len(texts)


def test_random_mixtures_of_pieces(library, ours):
    rng = random.Random(4)
    parts = [" ", "▁", "\n", "a", "é", "日", "ก", "🤷🏽", "1"] + [library.id_to_piece(rng.randrange(259, 32_000)) for _ in range(2_000)]
    for _ in range(4_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert ids_of(ours, text) == library.encode(text)


def test_any_ids_decode_as_in_the_library(library, ours):
    rng = random.Random(5)
    for _ in range(4_000):
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(260)]) for _ in range(rng.randint(0, 9))]
        assert ours.decode(np.array(ids, np.int64)) == library.decode(ids)


@pytest.mark.parametrize("unit", [" ", "a", "日", "\n", "ab3Z"])
def test_long_runs(library, ours, unit):
    text = unit * 200_000
    assert ids_of(ours, text) == library.encode(text)
