"""A join filter whose broadcast side has a fixed largest size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits that key hashes set, broadcast as at most 2 ** 20 words of 64 of them.
BITS = 1 << 26


def place(key: Column, turn: int) -> tuple[Column, Column]:
    """Word and bit of a key; each ``turn`` deals the keys out anew."""
    at = F.pmod(F.xxhash64(F.lit(turn), key), F.lit(BITS))
    return F.shiftright(at, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(at, F.lit(64)).cast("int"))


def maybe_in(rows: DataFrame, key: str, wanted: DataFrame, turns: int = 1) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in the column ``key`` of ``wanted``.

    No wanted row is ever lost; an exact join on ``key`` follows. Of the other rows about
    as large a share passes each turn as the wanted keys are of BITS. The broadcast side keeps its
    largest size however many keys are wanted; with very many the filter merely lets more
    rows through to the shuffle.
    """
    columns = rows.columns
    for turn in range(turns):
        word, bit = place(F.col(key), turn)
        occupied = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
        here, bit = place(rows[key], turn)
        rows = (rows.join(F.broadcast(occupied), (here == occupied["_word"]) & (occupied["_bits"].bitwiseAND(bit) != 0))
                .select(*columns))
    return rows
