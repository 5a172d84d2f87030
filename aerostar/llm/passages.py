"""Repeated passages by content-defined chunking with a gear rolling hash.

A chunk ends at the word whose rolling hash is the least among its neighbours,
so the same passage is cut alike wherever it stands and an insertion changes
only the chunks that it touches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.blocks import WHITESPACE, joined_bytes, run_hashes, span_hashes, text_blocks
from aerostar.llm.prefilter import maybe_in
from aerostar.session import stored

# Words on either side whose hashes the last word of a chunk undercuts. Chunks
# have more words than that, and twice as many and one on average.
REACH = 3
# A run of repeated chunks is reported from this many words. A passage of 50
# words keeps about 35 in whole chunks.
LEAST_WORDS = 20

GEAR = np.random.default_rng(64).integers(0, 2**16, 256, dtype=np.uint16)
CHUNKS = pa.list_(pa.struct([("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                             ("words", pa.int32()), ("again", pa.bool_())]))


def gear_hashes(data: np.ndarray, starts: np.ndarray = np.zeros(1, np.int64)) -> np.ndarray:
    """The 16-bit gear hash after each byte: h = 2 * h + GEAR[byte], from 0 at each of ``starts``.

    A byte is shifted out after 16 steps. Sums over 2, 4, 8 and 16 bytes are
    each built from two halves, for all places at once.
    """
    hashes = GEAR[data]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    for width in (1, 2, 4, 8):
        earlier = (hashes[:-width] << np.uint16(width)) * (place[width:] >= width)
        hashes[width:] = hashes[width:] + earlier
    return hashes


def closing_words(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each word ends a chunk: the least hash within REACH, or the last of its text."""
    closes = np.ones(len(hashes), bool)
    for step in range(1, REACH + 1):
        apart = owner[step:] != owner[:-step]
        closes[step:] &= apart | (hashes[step:] < hashes[:-step])
        closes[:-step] &= apart | (hashes[:-step] <= hashes[step:])
    return closes | (np.diff(owner, append=-1) != 0)


def held_before(digests: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether an earlier chunk of the same text has the same digest."""
    order = np.lexsort((digests, owner))
    same = (np.diff(digests[order]) == 0) & (np.diff(owner[order]) == 0)
    again = np.zeros(len(digests), bool)
    again[order[1:][same]] = True
    return again


def unit_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of UTF-8 bytes; a Chinese, Japanese, Thai or Lao character is a word of its own."""
    inside = ~WHITESPACE[data]
    # Their first bytes: U+3000 to U+9FFF, and U+0E00 to U+0EFF by the second byte too.
    alone = (data >= 0xE3) & (data <= 0xE9)
    alone[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    opens = inside & (alone | ~np.concatenate([[False], inside[:-1]]))
    opens[3:] |= inside[3:] & alone[:-3]
    closes = inside & np.concatenate([opens[1:] | ~inside[1:], [True]])
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def cut_block(texts: pa.Array) -> pa.Array:
    """Chunks of each text of a block, with places in code points."""
    data, edges = joined_bytes(texts)
    starts, ends = unit_spans(data)
    owner = np.searchsorted(edges, starts, side="right") - 1
    closes = closing_words(gear_hashes(data, edges[:-1])[ends - 1], owner)
    last = np.flatnonzero(closes)
    first = np.concatenate([[0], last[:-1] + 1]) if len(last) else last
    # Words alone decide a digest, not the white space between them.
    digests = run_hashes(span_hashes(data, starts, ends), first, last + 1)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    origin = letters[edges[owner[first]]]
    fields = [pa.array(digests.view(np.int64)), pa.array((letters[starts[first]] - origin).astype(np.int32)),
              pa.array((letters[ends[last]] - origin).astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
              pa.array(held_before(digests, owner[first]))]
    offsets = np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(CHUNKS.value_type)))


def chunks(text: Column) -> Column:
    """Chunks of each text: array<struct<digest, start, end, words, again>>, in order."""
    def cut(texts: pa.Array) -> pa.Array:
        parts = [cut_block(block) for block in text_blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], CHUNKS)

    return F.arrow_udf(cut, "array<struct<digest:bigint,start:int,end:int,words:int,again:boolean>>")(text)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that stand earlier in the same or another document: doc_id, start, end, n_words, earlier_doc_id.

    A chunk is repeated if a document with a smaller doc_id holds it, or its own
    document does further up; adjacent repeated chunks form a passage, reported
    from ``least_words`` words on.
    Each character of a script without spaces counts as a word.
    ``start`` and ``end`` are code points of the whole text, end exclusive;
    ``earlier_doc_id`` is the smallest document that holds the passage's longest
    chunk, which may be ``doc_id`` itself. The first occurrence of a chunk is never
    reported, so it stays when all reported passages are removed. Null and empty
    texts give no rows; repeated rows of a doc_id count as one document; other
    columns are ignored.
    """
    cut = stored(docs.select("doc_id", F.posexplode(chunks(F.col("text"))).alias("place", "chunk"))
                 .select("doc_id", "place", "chunk.*"), "chunks")
    shared = stored(cut.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                                F.max("again").alias("again"))
                    .where("first_id < last_id or again").select("digest", "first_id"), "shared")
    again = (maybe_in(cut, "digest", shared).join(shared, "digest")
             .where("first_id < doc_id or first_id = doc_id and again").distinct())
    run = F.col("place") - F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    return (again.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("words").alias("n_words"), F.max_by("first_id", F.struct("words", "place")).alias("earlier_doc_id"))
            .where(F.col("n_words") >= least_words).drop("run"))
