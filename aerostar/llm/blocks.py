"""Arrow text columns cut into blocks whose working arrays fit a task's memory."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time by one task. A longer single text is a block of its own.
BLOCK_BYTES = 1 << 20


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``block_bytes`` each, nulls as ''."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i], ..., starts[i] + lengths[i] - 1 for every i, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets 0, l0, l0 + l1, ... of consecutive runs with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20250101)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by a line end, and where each starts.

    The last entry of the starts is the total length.
    """
    ended = pc.binary_join_element_wise(texts, "\n", "").cast(pa.large_string())
    starts = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not ASCII whitespace."""
    inside = ~WHITESPACE[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run of ``values``; equal runs hash alike anywhere.

    A polynomial hash from one running sum: the sum over a run, divided by the
    power of the base at its start, doesn't depend on where it lies.
    """
    size = max(BLOCK_BYTES // 2, 1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, size)[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, size)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of the bytes ``data``."""
    return run_hashes(_BYTE_CODES[data], starts, ends)
