"""SentencePiece BPE encoding and decoding by a table of last pieces.

Each prefix of a text has exactly one last piece in its encoding: the one that
ends there and whose predecessor, the last piece of what comes before it, stays
apart from it. An automaton lists the pieces that end at each place; testing
them against the table fills it from left to right, and the pieces are then read
off backwards. The time grows with the length of the text, however long its words.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerostar.llm.blocks import offsets_of, ragged_positions, text_blocks

SPACE = "▁"
# Results that a Python process remembers, and the longest run of letters among them.
KNOWN_RUNS, KNOWN_PAIRS, SHORT_RUN = 1 << 18, 1 << 20, 64


class PieceTokenizer:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        if model.piece_to_id("<0x00>") == model.unk_id() or any(map(model.is_unused, numbers)):
            raise ValueError(f"{path} has no byte pieces, or has unused ones")
        pieces = [model.id_to_piece(i) for i in numbers]
        plain = [i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.order = {pieces[i]: -model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.normalize = model.normalize
        self.begin, self.end = model.bos_id(), model.eos_id()

        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.runs = self.run_pattern()
        self.stay_apart = lru_cache(KNOWN_PAIRS)(lambda left, right: self.merged(left + right) == [left, right])
        self.known_run = lru_cache(KNOWN_RUNS)(self.encode_run)

        spelled = [b""] * len(pieces)
        for piece, number in self.ids.items():
            spelled[number] = piece.replace(SPACE, " ").encode()
        for byte, number in enumerate(self.byte_ids):
            spelled[number] = bytes([byte])
        spelled[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self.silent = np.array([model.is_control(i) for i in numbers])
        self.opens_with_space = np.array([pieces[i].startswith(SPACE) for i in numbers]) & (self.normalize("a") == SPACE + "a")
        self.piece_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.piece_lengths = np.array([len(s) for s in spelled], np.int64)
        self.piece_starts = offsets_of(self.piece_lengths)[:-1]

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text pair by pair, the best-scored and then leftmost first."""
        parts = list(text)
        while True:
            pairs = [(self.order[a + b], at) for at, (a, b) in enumerate(pairwise(parts)) if a + b in self.order]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def run_pattern(self) -> re.Pattern:
        """Matches the stretches of a text across whose borders no piece reaches."""
        longer = [piece for piece in self.ids if len(piece) > 1]
        letters = "".join(sorted(set("".join(longer)) - {SPACE}))
        joined = f"[{re.escape(letters)}]" if letters else "(?!)"
        if any(SPACE in piece.lstrip(SPACE) for piece in longer):
            return re.compile(f"(?:{SPACE}|{joined})+|.", re.DOTALL)
        return re.compile(f"{SPACE}+{joined}*|{joined}+|.", re.DOTALL)

    def encode_run(self, run: str) -> bytes:
        """Ids of one stretch of text, as little-endian 32-bit integers."""
        last = [None] * (len(run) + 1)
        for end, piece in self.automaton.iter(run):
            start = end + 1 - len(piece)
            if last[end + 1] is None and (start == 0 or self.stay_apart(last[start] or run[start - 1], piece)):
                last[end + 1] = piece
        ids, end = [], len(run)
        while end:
            piece = last[end] or run[end - 1]
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[byte] for byte in reversed(piece.encode())]
            end -= len(piece)
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text without begin and end ids, as little-endian 32-bit integers."""
        known, afresh = self.known_run, self.encode_run
        return b"".join([known(run) if len(run) <= SHORT_RUN else afresh(run)
                         for run in self.runs.findall(self.normalize(text))])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell; each byte that is no part of a valid character becomes U+FFFD."""
        silent = self.silent[ids]
        text = "".join(map(self.spelled, np.split(ids, np.flatnonzero(silent))))
        first = ids[~silent][:1]
        return text[1:] if self.opens_with_space[first].any() else text

    def spelled(self, ids: np.ndarray) -> str:
        """Text of ids between two begin or end ids; bytes make up characters only within it."""
        data = self.piece_bytes[ragged_positions(self.piece_starts[ids], self.piece_lengths[ids])]
        return data.tobytes().decode(errors="each byte")


codecs.register_error("each byte", lambda error: ("\ufffd", error.start + 1))


@lru_cache(maxsize=2)
def load(path: str) -> PieceTokenizer:
    """The tokenizer of a file, read once in each Python process."""
    return PieceTokenizer(path)


def encode(text: Column, tokenizer: str, ends: bool = True) -> Column:
    """Piece ids (array<int>) of a text column under the model file ``tokenizer``.

    Whole texts are encoded, between the begin and end ids if ``ends``. A null text
    counts as empty, which has no pieces. Characters without a piece become bytes.
    """
    def piece_ids(texts: pa.Array) -> pa.Array:
        model, parts = load(tokenizer), []
        begin, end = (np.array([one] if ends else [], "<i4").tobytes() for one in (model.begin, model.end))
        for block in text_blocks(texts):
            lists = [begin + model.encode(one) + end for one in block.to_pylist()]
            counts = np.array([len(one) // 4 for one in lists], np.int64)
            parts.append(pa.ListArray.from_arrays(pa.array(offsets_of(counts), pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(lists), "<i4"), pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Spark repeats a deterministic function for each column that uses its result.
    return F.arrow_udf(piece_ids, "array<int>").asNondeterministic()(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of a column of piece ids, without begin and end ids; null ids give ''."""
    def spelled(lists: pa.Array) -> pa.Array:
        model = load(tokenizer)
        return pa.array([model.decode(one.values.to_numpy()) if one.is_valid else "" for one in lists], pa.string())

    return F.arrow_udf(spelled, "string")(ids)
