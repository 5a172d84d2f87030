"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round finds, for every
word at once, its lowest-ranked adjacent pair by binary search over the sorted
pair keys and merges it. Words without a known pair leave the array.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostar.llm.blocks import offsets_of, ragged_positions, text_blocks

# How byte-level vocabularies split a text before merging.
WORDS = regex.compile(
    r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int64).max
# Merged words that a Python process remembers before it starts afresh.
KNOWN_WORDS = 250_000


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the code points from 256.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class BytePairTokenizer:
    """Encoder and decoder for a ``tokenizers`` JSON file of a byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or spec["normalizer"]
                or split["add_prefix_space"] or not split.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab, letters = model["vocab"], byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")"
        ) if self.added else None

        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.size = max([*vocab.values(), *self.added.values()]) + 1
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        made_at = {int(token): rank for rank, token in reversed(list(enumerate(merged)))}
        if any(made_at.get(int(part), -1) >= rank
               for rank, key in enumerate(keys) for part in divmod(int(key), self.size)):
            raise ValueError(f"{path} merges a token before the rank that makes it")
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order, merged

        spelled = [b""] * self.size
        for token, number in vocab.items():
            spelled[number] = bytes(letters[c] for c in token)
        for token, number in self.added.items():
            spelled[number] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_lengths = np.array([len(s) for s in spelled], np.int64)
        self.token_starts = offsets_of(self.token_lengths)[:-1]
        self.forget()

    def forget(self) -> None:
        """Empty the store of merged words."""
        self.numbers = WordNumbers()
        self.known_ids, self.known_counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def spelling(self, token: int) -> bytes:
        """The bytes that a token id stands for."""
        start = self.token_starts[token]
        return self.token_bytes[start:start + self.token_lengths[token]].tobytes()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, NO_PAIR where none is known."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in one array, and the count of each word."""
        spelled = [w.encode() for w in words]
        lengths = np.array([len(s) for s in spelled], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbols), NO_PAIR)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        done_words, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            live = lowest != NO_PAIR
            if not live.all():
                done_words.append(word[~live])
                done_symbols.append(symbols[~live])
                symbols, word, rank, lowest = symbols[live], word[live], rank[live], lowest[live]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == lowest)
            # In a run such as "aaaa" every second pair merges, from the left.
            order = np.arange(len(hits))
            run_start = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, order, 0))
            hits = hits[(order - run_start) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            hits = hits - np.arange(len(hits))
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            rank[changed] = NO_PAIR
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        if not done_words:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(words))

    def words(self, text: str) -> list[str]:
        """The words of one text; an added token in it stays whole."""
        if self.added_pattern is None or not any(token in text for token in self.added):
            return WORDS.findall(text)
        return [word for part in self.added_pattern.split(text)
                for word in ([part] if part in self.added else WORDS.findall(part))]

    def learn(self, words: list[str]) -> None:
        """Merge ``words`` and append their ids to the store of merged words."""
        ids, counts = self.encode_words([w if w not in self.added else "" for w in words])
        for at, word in enumerate(words if self.added else []):
            if word in self.added:
                ids = np.insert(ids, counts[:at].sum(), self.added[word])
                counts[at] = 1
        self.known_ids = np.concatenate([self.known_ids, ids])
        self.known_counts = np.concatenate([self.known_counts, counts])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text of one block; each distinct word is merged once."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        known, codes, lengths = len(self.numbers), [], []
        for text in texts.to_pylist():
            words = self.words(text)
            codes += map(self.numbers.__getitem__, words)
            lengths.append(len(words))
        self.learn(list(islice(self.numbers, known, None)))
        codes = np.array(codes, np.int64)
        counts = self.known_counts[codes]
        flat = self.known_ids[ragged_positions(offsets_of(self.known_counts)[codes], counts)]
        ends = offsets_of(counts)[offsets_of(np.array(lengths, np.int64))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell; broken UTF-8 becomes U+FFFD."""
        at = ragged_positions(self.token_starts[ids], self.token_lengths[ids])
        return self.token_bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> BytePairTokenizer:
    """The tokenizer of a file, read once in each Python process."""
    return BytePairTokenizer(path)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (array<int>) of a text column under the tokenizer file ``tokenizer``.

    Whole texts are encoded, without truncation, padding or begin and end
    tokens; an added token spelled out in a text gets its own id. A null or
    empty text has no tokens.
    """
    def token_ids(texts: pa.Array) -> pa.Array:
        parts = [load(tokenizer).encode(block) for block in text_blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Spark repeats a deterministic function for each column that uses its result.
    return F.arrow_udf(token_ids, "array<int>").asNondeterministic()(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of a token-id column, added tokens spelled out; null ids give ''."""
    def spelled(lists: pa.Array) -> pa.Array:
        model = load(tokenizer)
        return pa.array([model.decode(ids.values.to_numpy()) if ids.is_valid else ""
                         for ids in lists], pa.string())

    return F.arrow_udf(spelled, "string")(ids)
