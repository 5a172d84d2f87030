"""Benchmark decontamination by spaced-seed hashing, in DataFrame functions only.

A mask picks some of the words in a window and ignores the others, so a
changed word between the picked ones doesn't hide a copied passage. The
windows of documents and benchmark items meet on their hashes; around each
hit the words are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.prefilter import maybe_in
from aerostar.session import stored

# Picked words of each window. Whatever three words of a 16-word passage are
# changed, one of these masks still fits somewhere between them.
MASKS = ("1111011", "11011101", "10101111")
# Items of fewer words than this have masks of their own.
LONG_ITEM = 15
# Whichever of six adjacent words is changed, one of these masks fits around it.
# An item of 6 to 10 words may have one changed word. One of 11 to 14 may have
# two, and always has six adjacent words with at most one of them.
SHORT_MASKS = ("11111", "101111", "110111", "111011", "111101")
# Scripts that are written without spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# Words compared around a hit, and how many of them must agree.
REGION, AGREEING = 16, 13


def word_hashes(text: Column) -> Column:
    """Hash of each lower-cased word: a run of letters and digits, or one character of a script without spaces."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(f"([{UNSPACED}]|[\\p{{L}}\\p{{N}}&&[^{UNSPACED}]]+)"))
    return F.transform(words, lambda word: F.xxhash64(word))


def masks_for(words: int) -> tuple[str, ...]:
    """Masks for an item of so many words; under six words, none may be changed."""
    if words < 6:
        return ("1" * words,)
    return SHORT_MASKS if words < LONG_ITEM else MASKS


def seeds(texts: DataFrame, key: str, masks: dict[str, Column]) -> DataFrame:
    """Rows (key, at, seed): every window of each mask in the ``words`` of the texts that it is for."""
    at = F.col("at")
    masked = [F.when(wanted & (at + len(mask) <= F.size("words")),
                     F.xxhash64(F.lit(int(mask, 2)), *[F.get("words", at + i) for i, c in enumerate(mask) if c == "1"]))
              for mask, wanted in masks.items()]
    shortest = min(map(len, masks))
    places = F.when(F.size("words") >= shortest, F.sequence(F.lit(0), F.size("words") - shortest))
    return (texts.select(key, "words", F.explode(places).alias("at"))
            .select(key, "at", F.explode(F.array(*masked)).alias("seed"))
            .where("seed is not null"))


def agreement(document: Column, item: Column) -> Column:
    """Most agreeing words in any REGION of an item laid over a document's words.

    An item shorter than REGION counts as one region, its missing words as
    agreeing in the same proportion.
    """
    same = F.zip_with(document, item, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    width = F.least(F.lit(REGION), F.size(item))
    sums = F.transform(F.sequence(F.lit(1), F.size(item) - width + 1), lambda start: F.aggregate(
        F.slice(same, start, width), F.lit(0), lambda total, one: total + one))
    return F.array_max(sums) * REGION / width


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, first_word, agreeing.

    One row per document and item of which a passage of at least REGION words
    (or all of a shorter item) stands in the document with at least AGREEING of
    16 words unchanged. ``first_word`` is the place in the document where the
    item's first word lies or would lie. Case and punctuation don't matter.
    An item under six words must stand there unchanged; a single common word as an
    item therefore matches many documents. Null and empty texts match nothing.
    Documents with an equal doc_id count as one; repeated rows add nothing;
    other columns are ignored.
    """
    items = stored(benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
                   .where("item_id is not null").distinct(), "items")
    length = F.least(F.size("words"), F.lit(LONG_ITEM))
    lengths = [row.length for row in items.where(length > 0).select(length.alias("length")).distinct().collect()]
    masks = sorted({mask for words in lengths or [LONG_ITEM] for mask in masks_for(words)})
    own = {mask: length.isin([words for words in range(1, LONG_ITEM + 1) if mask in masks_for(words)]) for mask in masks}
    item_seeds = stored(seeds(items, "item_id", own).withColumnRenamed("at", "item_at"), "item_seeds")
    doc_seeds = seeds(docs.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id",
                      dict.fromkeys(masks, F.lit(True)))
    hits = stored(maybe_in(doc_seeds, "seed", item_seeds, turns=2).join(item_seeds, "seed")
                  .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
                  .distinct(), "hits")

    places = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "first_word")).alias("places"))
    laid = (maybe_in(docs.select("doc_id", "text"), "doc_id", hits).join(places, "doc_id")
            .select("doc_id", "places", word_hashes(F.col("text")).alias("words"))
            .select("doc_id", "words", F.explode("places").alias("place"))
            .select("doc_id", "place.*", "words")
            .join(items.select("item_id", F.col("words").alias("item")), "item_id"))
    before = F.greatest(-F.col("first_word"), F.lit(0))
    over = F.concat(F.array_repeat(F.lit(None).cast("bigint"), before),
                    F.slice("words", F.greatest(F.col("first_word"), F.lit(0)) + 1, F.size("item") - before))
    return (laid.select("doc_id", "item_id", "first_word", agreement(over, F.col("item")).alias("agreeing"))
            .where(F.col("agreeing") >= AGREEING)
            .groupBy("doc_id", "item_id")
            .agg(F.max_by("first_word", F.struct("agreeing", -F.col("first_word"))).alias("first_word"),
                 F.max("agreeing").alias("agreeing")))
