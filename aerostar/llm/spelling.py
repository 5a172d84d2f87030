"""Groups of spelling variants: words one letter apart, found by pivotal grams.

A word's grams, its pairs of adjacent letters, are ordered by rarity. One edit
spoils at most one of two disjoint grams. So of two near words, the one whose
first grams are rarer overall has a pivot, one of two disjoint rare grams, that
also stands among the first grams of the other. The edit lies on one side of it,
in one half of that side, and leaves the rest as it was. Each gram is therefore
indexed with that rest, which fixes its position from the ends of the word.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.session import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Gram counts are kept for this many buckets of grams, whatever the alphabet.
GRAM_BUCKETS = 1 << 16
# Of so many grams, at least two are disjoint; one edit spoils no more than two.
FIRST_GRAMS = 3


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters of a text (A-Z, a-z, U+00C0 to U+00FF), A-Z as lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit("([a-zÀ-ÿ]+)"))


def word_counts(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """Rows (word, n) of the words in the arrays ``words`` that are long and frequent enough."""
    return (words.select(F.explode("words").alias("word")).where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def gram_counts(vocabulary: DataFrame) -> np.ndarray:
    """How many grams of all words fall into each bucket."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring("word", at, F.lit(2)))
    rows = (vocabulary.select(F.explode(grams).alias("gram"))
            .groupBy((F.crc32("gram") % GRAM_BUCKETS).alias("bucket")).agg(F.count("*").alias("n")).toArrow())
    counts = np.zeros(GRAM_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def pivots_of(places: list[int], order: list[int]) -> tuple[int, int]:
    """The two disjoint grams among ``places`` that are rarest together, from left to right.

    One pass extends the rarest gram so far by each later one that doesn't overlap it.
    """
    best, rarest, waiting = None, None, iter(places)
    left = next(waiting)
    for right in places:
        while left <= right - 2:
            rarest = left if rarest is None or order[left] < order[rarest] else rarest
            left = next(waiting)
        if rarest is not None and (best is None or order[rarest] + order[right] < order[best[0]] + order[best[1]]):
            best = rarest, right
    return best


def surroundings(word: str, at: int, length: int) -> tuple[str, str]:
    """What an edit to the right of the gram at ``at`` leaves in place, if it lies in the far or in the near half.

    The halves are those of a word of ``length`` letters, which ``word`` may be one edit away from.
    """
    far = (length - at - 2) // 2
    return word[:length - far] + "-", word[:at + 2] + "-" + word[len(word) - far:]


def word_grams(word: str, counts: np.ndarray) -> tuple[int, list[str], list[str]]:
    """Of one word: the order of its last first gram, its pivots and its first grams with their surroundings.

    An edit is to the right of the left pivot or to the left of the right one. The latter
    is the same case in the reversed word.
    """
    marks = [crc32(word[at:at + 2].encode()) for at in range(len(word) - 1)]
    order = [int(counts[mark % GRAM_BUCKETS]) << 32 | mark for mark in marks]
    last = sorted(order)[FIRST_GRAMS - 1]
    first = [at for at, one in enumerate(order) if one <= last]
    left, right = pivots_of(first, order)
    size, back, end = len(word), word[::-1], len(word) - 2
    pivots = [">" + one for one in surroundings(word, left, size)] + ["<" + one for one in surroundings(back, end - right, size)]
    grams = {mark + one for at in first for length in (size - 1, size, size + 1)
             for mark, side, start in ((">", word, at), ("<", back, end - at)) if start + 2 <= length
             for one in surroundings(side, start, length)}
    return last, pivots, list(grams)


def indexed(vocabulary: DataFrame, counts: np.ndarray) -> DataFrame:
    """The vocabulary with ``last``, ``pivots`` and ``first`` grams of each word."""
    kind = pa.struct([("last", pa.int64()), ("pivots", pa.list_(pa.string())), ("first", pa.list_(pa.string()))])

    def grams(words: pa.Array) -> pa.Array:
        found = [word_grams(word, counts) for word in words.to_pylist()]
        return pa.array([dict(zip(("last", "pivots", "first"), one)) for one in found], kind)

    of_word = F.arrow_udf(grams, "struct<last:bigint,pivots:array<string>,first:array<string>>")
    return vocabulary.select("word", "n", of_word("word").alias("grams")).select("word", "n", "grams.*")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (word, n, other, other_n) of words that differ by one letter, in both directions."""
    index = stored(indexed(vocabulary, gram_counts(vocabulary)), "gram_index")
    pivots = index.select(F.explode("pivots").alias("gram"), "word", "n", "last")
    first = index.select(F.explode("first").alias("gram"), F.col("word").alias("other"), F.col("n").alias("other_n"),
                         F.col("last").alias("other_last"))
    near = ((F.col("last") <= F.col("other_last")) & (F.abs(F.length("word") - F.length("other")) <= 1)
            & (F.levenshtein("word", "other", 1) == 1))
    pairs = pivots.join(first, "gram").where(near)
    one, other = F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))
    return (pairs.select(F.inline(F.array(F.struct(one.alias("a"), other.alias("b")), F.struct(other.alias("a"), one.alias("b")))))
            .distinct().select("a.*", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for rows (word, form): where following forms from ``word`` ends.

    Counts at least double from word to form, so chains are short; each round
    doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        further = roots.toDF("root", "further")
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_forms(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The usual form of every frequent word: word, form, root, n, n_near, form_n.

    ``words`` has a column ``words`` with the words of each document, such as
    ``letter_runs`` gives. Words of at least ``least_letters`` (four or more) that
    occur ``least_count`` times or more in all documents take part. ``n_near`` of them
    differ from the word by one letter inserted, deleted or replaced; ``form`` is the
    most frequent of these, the first in code-point order on ties, if it occurs twice as often
    as the word or more. ``root`` ends the chain of forms. Repeated rows count again; null
    and empty arrays and null words add nothing; other columns are ignored.
    """
    if least_letters <= FIRST_GRAMS:
        raise ValueError(f"words need more than {FIRST_GRAMS} letters")
    vocabulary = stored(word_counts(words, least_letters, least_count), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= 2 * F.col("n")
    forms = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n")), "usual_forms")
    return (forms.join(last_forms(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
