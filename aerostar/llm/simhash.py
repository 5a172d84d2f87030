"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within d bits of each other have a common variant within
half of d from both. Every distinct fingerprint therefore sends out all its
variants within that half radius, and equal variants meet in a shuffle.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.blocks import offsets_of, text_blocks
from aerostar.llm.components import connected_components
from aerostar.session import stored

# Shingles whose 64 bits are spread out at a time.
BIT_ROWS = 1 << 16


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``words`` words, repeats included.

    A-Z count as lower case and words end at ASCII whitespace. A text of fewer
    words has one shingle, the whole sequence; a text without words has none.
    """
    tokens = text.encode().lower().split()
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(tokens), 42)] if tokens else []
    line, ends, at = b" ".join(tokens), [], -1
    for token in tokens:
        at += len(token) + 1
        ends.append(at)
    starts = [0, *[end + 1 for end in ends]]
    digest = xxhash.xxh64_intdigest
    return [digest(line[start:end], 42) for start, end in zip(starts, ends[words - 1:])]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per run of hashes, the 64-bit value whose bits are set in over half of them."""
    ends = offsets_of(lengths)
    sums = np.zeros((len(lengths), 64), np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    for first in range(0, len(hashes), BIT_ROWS):
        part = hashes[first:first + BIT_ROWS]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        owners = owner[first:first + BIT_ROWS]
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        sums[owners[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    set_bits = 2 * sums > np.diff(ends)[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(text: Column, words: int) -> Column:
    """64-bit SimHash of each text as a bigint; 0 for null texts and texts without words."""
    def hashed(texts: pa.Array) -> pa.Array:
        prints = []
        for block in text_blocks(texts):
            hashes, lengths = [], []
            for one in block.to_pylist():
                found = shingle_hashes(one, words)
                hashes += found
                lengths.append(len(found))
            prints.append(majority_bits(np.array(hashes, np.uint64), np.array(lengths, np.int64)))
        return pa.array(np.concatenate(prints).view(np.int64) if prints else [], pa.int64())

    return F.arrow_udf(hashed, "bigint")(text)


def ball(value: Column, radius: int) -> Column:
    """All values that differ from ``value`` in at most ``radius`` of 64 bits."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.transform(F.lit(signed), lambda mask: value.bitwiseXOR(mask))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``max_bits``.

    For an even distance, all values around one variant are within reach of
    each other, so linking each to the smallest of them loses no connection,
    and a variant has no more of them than its ball has members. An odd
    distance rounds the radius up, and all pairs of that bounded set are tried.
    """
    radius = (max_bits + 1) // 2
    met = (prints.select("fingerprint", F.explode(ball(F.col("fingerprint"), radius)).alias("variant")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    if max_bits % 2 == 0:
        pairs = met.select(F.min("fingerprint").over(Window.partitionBy("variant")).alias("a"),
                           F.col("fingerprint").alias("b"))
    else:
        pairs = (met.toDF("a", "variant").join(met.toDF("b", "variant"), "variant").select("a", "b"))
    return pairs.where((F.col("a") < F.col("b")) & near).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links. Copies share a
    fingerprint and are grouped before any comparison, so a large group of
    copies costs one fingerprint. Null texts and texts without words all have
    fingerprint 0, which links like any other. Each input row gives one row,
    repeated ids included; other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(distinct.select(F.col("fingerprint").alias("node")),
                                 fingerprint_links(distinct, max_bits))
    grouped = roots.toDF("fingerprint", "root").join(distinct, "fingerprint")
    first = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(grouped.join(first, "root").select("fingerprint", "component_id"), "components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
