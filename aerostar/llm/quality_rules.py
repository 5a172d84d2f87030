"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "with", "as", "be",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "ein", "nicht", "auf", "für", "sich",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "en", "du", "dans", "pour", "qui", "est",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "no", "su", "al", "lo",
)

# A document is kept if every measure lies between its bounds (None: no bound).
THRESHOLDS = (
    # measure, least, most
    ("mean_word_length", 2.5, 15.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.3),
)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the array."""
    def covered(places: Column) -> Column:
        # Each place covers its three words, less those that the next one covers.
        return F.aggregate(F.transform(places, lambda at, k: F.least(
            F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    def repeated(runs: Column) -> Column:
        again = F.filter(runs, lambda run, k: (F.get(runs, k + 1)["hash"] == run["hash"])
                         | (F.coalesce(F.get(runs, k - 1)["hash"] == run["hash"], F.lit(False))))
        return let(F.sort_array(F.transform(again, lambda run: run["at"])), covered)

    def hashed(all_words: Column) -> Column:
        runs = F.transform(all_words, lambda word, k: F.struct(
            F.xxhash64(word, F.get(all_words, k + 1), F.get(all_words, k + 2)).alias("hash"), k.alias("at")))
        return let(F.sort_array(F.slice(runs, 1, F.greatest(F.size(all_words) - 2, F.lit(0)))), repeated)

    return let(words, hashed)


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use, from one whole text."""
    def counted(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))).alias("n_stop_words"))

    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != "")
    return let(words, lambda w: let(lines, lambda kept: counted(w, kept)))


def verdict(values: dict[str, Column], thresholds=THRESHOLDS) -> Column:
    """Whether every value lies between its bounds; the table becomes one expression."""
    passed = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            passed = passed & (values[name] >= least)
        if most is not None:
            passed = passed & (values[name] <= most)
    return passed


def apply_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Counts and verdict of every document, without user functions.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them in repeated runs of three)
    and kept (not base_failed and within ``thresholds``). A null text has no
    words and fails. Each input row gives one row, repeated ids included; other
    columns are ignored.
    """
    m = F.col("m")
    n = F.greatest(m["n_words"], F.lit(1))
    ratios = {
        "mean_word_length": m["word_chars"] / n,
        "symbol_ratio": m["n_symbols"] / n,
        "stop_word_ratio": m["n_stop_words"] / n,
        "dup_line_ratio": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return (docs.select("doc_id", measures(F.coalesce("text", F.lit(""))).alias("m"))
            .select("doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
                    m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
                    m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                    (~failed & verdict(ratios, thresholds)).alias("kept")))
