"""Line de-duplication by an exact set-similarity join.

A line's tokens are its runs of five words, ordered by rarity; a shorter line
is one token as a whole. Two lines that are similar enough must share one of
their first few tokens, so only lines that meet on such a token are compared,
after their lengths and the places of the shared token have ruled out most of
the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.blocks import joined_bytes, mixed, offsets_of, run_hashes, span_hashes, text_blocks, word_spans
from aerostar.llm.prefilter import maybe_in
from aerostar.session import passing_tables, stored

WORDS = 5
# Word counts are kept for this many buckets of words, whatever the vocabulary.
WORD_BUCKETS = 1 << 16
# Text handled at a time; its working arrays are about a hundred times as large.
BLOCK = 1 << 18
# Lines of one token that are compared in one piece of work.
PIECE = 256
# Lines of more tokens are compared as arrays: sets of them take ten times the room.
LONG = 1000
# Room for rounding in comparisons of similarities.
SLACK = 1e-9
PAIR_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int32())


def lowered_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined texts of a block with A-Z as lower case, and where each text starts."""
    data, edges = joined_bytes(texts)
    return data + ((data >= 0x41) & (data <= 0x5A)).view(np.uint8) * np.uint8(0x20), edges


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)


def word_levels(docs: DataFrame) -> np.ndarray:
    """For each bucket of words, the bit length of its count over all documents (at most 25)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_BUCKETS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK):
                data = lowered_bytes(block)[0]
                counts += np.bincount(bucket_of(span_hashes(data, *word_spans(data))), minlength=WORD_BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = (docs.select("text").mapInArrow(counted, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    levels = np.zeros(WORD_BUCKETS, np.uint8)
    levels[rows["bucket"].to_numpy()] = np.minimum(np.log2(rows["n"].to_numpy()) + 1, 25)
    return levels


class LineSets:
    """The token sets of all lines of a block that have a word.

    The tokens of a line are its runs of WORDS words, or all its words if it has
    fewer. A token is a 63-bit number: seven bits for how frequent its words are, the
    rest from its hash. Sorted tokens are therefore ordered by rarity. ``tokens``
    holds the distinct tokens of line i from ``starts[i]`` to ``starts[i + 1]``.
    ``letters`` counts the bytes of letters of a line under WORDS words; longer ones have -1.
    """

    def __init__(self, texts: pa.Array, levels: np.ndarray):
        data, edges = lowered_bytes(texts)
        starts, ends = word_spans(data)
        hashes, owner = span_hashes(data, starts, ends), np.searchsorted(edges, starts, side="right") - 1
        lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
        line, first_line = lines[starts], lines[edges[:-1]]
        letters = np.concatenate([[0], np.cumsum((data >= 0x80) | (data >= 0x61) & (data <= 0x7A))])
        bounds = np.flatnonzero(np.diff(line, prepend=-1, append=-1))
        of_line = np.where(np.diff(bounds) < WORDS, letters[ends[bounds[1:] - 1]] - letters[starts[bounds[:-1]]], -1)
        ends = np.minimum(np.arange(len(line)) + WORDS, np.repeat(bounds[1:], np.diff(bounds)))
        whole = ends - np.arange(len(line)) == WORDS
        whole[bounds[:-1]] = True
        at = np.flatnonzero(whole)
        ends = ends[at]
        level = np.concatenate([[0], np.cumsum(levels[bucket_of(hashes)], dtype=np.int64)])
        tokens = ((run_hashes(hashes, at, ends) >> np.uint64(8)).astype(np.int64)
                  | (level[ends] - level[at]) << 56)
        order = np.argsort(tokens)
        # The smallest type that holds the line numbers: 16 bits are sorted in linear time.
        small = line[at].astype(np.min_scalar_type(int(line.max(initial=0))))
        order = order[np.argsort(small[order], kind="stable")]
        tokens, at = tokens[order], at[order]
        new_line = np.diff(line[at], prepend=-1) != 0
        fresh = new_line | (np.diff(tokens, prepend=-1) != 0)
        self.tokens, at, new_line = tokens[fresh], at[fresh], new_line[fresh]
        self.starts = np.append(np.flatnonzero(new_line), len(at))
        self.sizes = np.diff(self.starts)
        self.owner = owner[at[self.starts[:-1]]]
        self.line = line[at[self.starts[:-1]]] - first_line[self.owner]
        self.letters = of_line
        spread = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.tokens.astype(np.uint64)))])
        self.digest = mixed(spread[self.starts[1:]] - spread[self.starts[:-1]]).view(np.int64)


def prefix_length(size, similarity: float):
    """How many of a line's first tokens must be looked at to miss no similar line."""
    return size - np.ceil(similarity * size - SLACK).astype(np.int64) + 1


def first_tokens(text: Column, levels: np.ndarray, similarity: float) -> Column:
    """array<struct<line, digest, size, letters, tokens>>: the first tokens of every line of each text.

    ``size`` is the size of the line's whole token set. Lines with equal token sets agree in digest and in their first token.
    """
    kind = pa.list_(pa.struct([("line", pa.int32()), ("digest", pa.int64()), ("size", pa.int32()),
                              ("letters", pa.int32()), ("tokens", pa.list_(pa.int64()))]))

    def listed(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts, BLOCK):
            sets = LineSets(block, levels)
            lengths = prefix_length(sets.sizes, similarity)
            first = np.arange(len(sets.tokens)) - np.repeat(sets.starts[:-1], sets.sizes) < np.repeat(lengths, sets.sizes)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            rows = pa.StructArray.from_arrays(
                [pa.array(sets.line.astype(np.int32)), pa.array(sets.digest), pa.array(sets.sizes.astype(np.int32)),
                 pa.array(sets.letters.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(sets.tokens[first]))],
                fields=list(kind.value_type))
            ends = np.searchsorted(sets.owner, np.arange(len(block) + 1)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), rows))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(listed, "array<struct<line:int,digest:bigint,size:int,letters:int,tokens:array<bigint>>>")(text)


def shared_tokens(first: DataFrame) -> DataFrame:
    """The tokens that at least two different sets have among their first ones.

    Half of the tokens are grouped at a time, as their shuffle takes more disk than anything else here.
    """
    halves = [stored(first.where(F.col("token").bitwiseAND(1) == half).groupBy("token")
                     .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
                     .where("low < high").select("token"), "shared_tokens") for half in (0, 1)]
    return halves[0].union(halves[1])


def wanted_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, line and text of the lines that ``wanted`` lists by doc_id and line."""
    at = F.struct("doc_id", "line").alias("at")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).select(at, "text")
    wanted = stored(wanted.select(at).distinct(), "wanted")
    return maybe_in(lines, "at", wanted).join(wanted, "at").dropDuplicates(["at"]).select("at.*", "text")


def pairs_to_compare(pieces: np.ndarray, sizes: np.ndarray, rests: np.ndarray, within: bool,
                     similarity: float) -> Iterator[tuple[int, int]]:
    """(later, earlier) places of lines whose sizes, and what follows the shared token, allow a match.

    Lines are paired within one piece, or else across the two.
    """
    possible = np.minimum.outer(sizes, sizes) >= similarity * np.maximum.outer(sizes, sizes) - SLACK
    possible &= np.minimum.outer(rests, rests) >= least_overlap(np.add.outer(sizes, sizes), similarity)
    if not within:
        possible &= np.not_equal.outer(pieces, pieces)
    return zip(*[places.tolist() for places in np.nonzero(np.tril(possible, -1))])


def least_overlap(sizes, similarity: float):
    """Common tokens that two similar sets need, from the sum of their sizes."""
    return similarity / (1 + similarity) * sizes - SLACK


def matches_on(token: int, rows: list[tuple], within: bool, similarity: float) -> Iterator[tuple]:
    """Similar pairs (later doc_id, line, earlier doc_id, line) that first meet on ``token``.

    ``rows`` are (piece, doc_id, line, tokens) in order of doc_id and line. A
    pair that meets on several tokens is left to the rarest, the least of them.
    """
    pieces, docs, lines, tokens = zip(*rows)
    sizes = np.array([len(one) for one in tokens])
    before = np.array([one.searchsorted(token) for one in tokens])

    @cache
    def rarer(place: int) -> frozenset:
        return frozenset(tokens[place][:before[place]].tolist())

    @cache
    def all_tokens(place: int) -> frozenset:
        return frozenset(tokens[place].tolist())

    def common(one: int, other: int) -> int:
        if max(sizes[one], sizes[other]) > LONG:
            return len(np.intersect1d(tokens[one], tokens[other], assume_unique=True))
        return len(all_tokens(one) & all_tokens(other))

    for later, earlier in pairs_to_compare(np.array(pieces), sizes, sizes - before, within, similarity):
        if (rarer(later).isdisjoint(rarer(earlier))
                and common(later, earlier) >= least_overlap(sizes[later] + sizes[earlier], similarity)):
            yield docs[later], lines[later], docs[earlier], lines[earlier]


def with_partners(members: DataFrame, similarity: float) -> DataFrame:
    """``members`` without lines that can't match any line of the token by length and place.

    If the token is the rarest that two similar lines share, what follows it in
    either line is at least the overlap that they need. The shortest line of
    the token needs the least.
    """
    shortest = stored(members.groupBy("token").agg(F.min("size").alias("shortest")), "shortest")
    least = least_overlap(F.col("size") + F.col("shortest"), similarity)
    return members.join(shortest, "token").where(F.col("size") - F.col("place") >= least).drop("shortest")


def work_on_tokens(members: DataFrame) -> DataFrame:
    """Rows (token, low, high, piece, doc_id, line): which lines are compared in which piece of work.

    Tokens that the very same lines share would repeat the same comparisons;
    the rarest of them stands for all. The lines of a token are dealt into
    pieces of about PIECE. Every two pieces, and each with itself, are one piece
    of work, so a token that very many lines share is spread over tasks and none
    holds more than two pieces at a time.
    """
    same_lines = ["n", "mark", "other_mark"]
    tokens = stored(members.groupBy("token").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("digest")).alias("mark"),
        F.bit_xor(F.xxhash64(F.lit(1), "digest")).alias("other_mark"))
        .where("n > 1").groupBy(same_lines).agg(F.min("token").alias("token"))
        .select("token", F.ceil(F.col("n") / PIECE).alias("pieces")), "tokens")
    piece, other = F.col("piece"), F.col("other")
    return (members.join(tokens, "token")
            .withColumn("piece", F.pmod(F.xxhash64("doc_id", "line"), F.col("pieces")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)))
            .select("token", F.least(piece, other).alias("low"), F.greatest(piece, other).alias("high"),
                    "piece", "doc_id", "line"))


def compare(work: DataFrame, levels: np.ndarray, similarity: float) -> DataFrame:
    """Similar pairs (doc_id, line, first_id, first_line) from pieces of work with each line's ``text``.

    Lines travel as text, which takes less room than their tokens.
    """
    def with_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns[:-1]])
            for block in text_blocks(batch.column("text"), BLOCK):
                sets = LineSets(block, levels)
                yield from ((*next(rows), sets.tokens[start:end]) for start, end in zip(sets.starts, sets.starts[1:]))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (token, low, high), group in groupby(with_tokens(batches), key=lambda row: row[:3]):
            found = list(matches_on(token, [row[3:] for row in group], low == high, similarity))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), PAIR_TYPES)],
                    ["doc_id", "line", "first_id", "first_line"])

    return (work.select("token", "low", "high", "piece", "doc_id", "line", "text")
            .repartition("token", "low", "high")
            .sortWithinPartitions("token", "low", "high", "doc_id", "line")
            .mapInArrow(compared, "doc_id bigint, line int, first_id bigint, first_line int"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Lines that repeat an earlier one: doc_id, line, n_matches, first_match struct<doc_id, line>, letters.

    Lines are numbered from 0 and come in order of doc_id, then number. Two
    lines match if the Jaccard similarity of their token sets is at least
    ``similarity``. Of lines with equal sets, the later ones have one match, the
    first of them; that first line alone is compared with other sets and counts
    all earlier ones that match. So copies aren't expanded and no link between
    different lines is lost. Letter case of A-Z and white space don't matter.
    A line under five words, as is any without spaces, matches only equal ones;
    ``letters`` has its number of letters in bytes, and -1 for longer lines.
    Blank lines and null texts match nothing; repeated rows of a doc_id count as
    one document; other columns are ignored.
    """
    docs, text = docs.select("doc_id", "text"), F.col("text")
    levels, place = word_levels(docs), F.struct("doc_id", "line")

    # Tables go as soon as the next result is stored: those of all tokens are larger than the documents.
    with passing_tables(docs.sparkSession) as result:
        with passing_tables(docs.sparkSession) as of_tokens:
            first = stored(docs.select("doc_id", F.inline(first_tokens(text, levels, similarity))), "first_tokens")
            lines = first.select("digest", F.get("tokens", F.lit(0)).alias("rarest"), "doc_id", "line", "letters")
            equal = stored(lines.groupBy("digest", "rarest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                           .where("first < last").select("digest", "rarest", "first"), "equal_lines")
            copies = of_tokens(maybe_in(lines, "digest", equal).join(equal, ["digest", "rarest"]).where(place > F.col("first"))
                               .select("doc_id", "line", F.col("first").alias("match"), "letters").distinct(), "copies")

            # Sets that can match a different one: at best that one has a single token more.
            first = (first.where(F.col("size") >= similarity * (F.col("size") + 1) - SLACK)
                     .select("doc_id", "line", "digest", "size", F.posexplode("tokens").alias("place", "token")))
            shared = shared_tokens(first)
            members = stored(maybe_in(first, "token", shared).join(shared, "token")
                             .groupBy("token", "digest").agg(F.min(place).alias("at"), F.first("size").alias("size"), F.first("place").alias("place"))
                             .select("token", "digest", "size", "place", "at.*"), "members")
            work = of_tokens(work_on_tokens(with_partners(members, similarity)), "work")
        lines = stored(wanted_lines(docs, work), "lines")
        similar = compare(work.join(lines, ["doc_id", "line"]), levels, similarity).select(
            "doc_id", "line", F.struct(F.col("first_id").alias("doc_id"), F.col("first_line").alias("line")).alias("match"),
            F.lit(-1).alias("letters"))
        return result(copies.union(similar).groupBy("doc_id", "line")
                      .agg(F.count("*").alias("n_matches"), F.min("match").alias("first_match"), F.max("letters").alias("letters")), "repeated_lines")


def without_chance_matches(repeated: DataFrame, least_letters: int = 12, least_documents: int = 20) -> DataFrame:
    """``repeated`` without short lines that may well be equal by chance, to be used before lines are removed.

    The last words of a wrapped paragraph or a closing bracket recur without being
    copies. A line under five words stays listed only if it has ``least_letters`` bytes of
    letters and stands in ``least_documents`` documents or more, as page footers do.
    """
    short = repeated.where(F.col("letters") >= least_letters)
    common = (short.groupBy("first_match").agg(F.count_distinct("doc_id").alias("n"))
              .where(F.col("n") >= least_documents - 1).select("first_match"))
    return repeated.where("letters < 0").unionByName(short.join(common, "first_match", "left_semi").select(*repeated.columns))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines listed in ``repeated`` (doc_id, line); all columns stay.

    A document that loses its every line with a word goes; ``n_chars``, if there
    is such a column, follows the new text.
    """
    def kept(texts: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array([None if lines is None else "\n".join(
            [line for number, line in enumerate(text.split("\n")) if number not in lines])
            for text, lines in ((text, lines and set(lines)) for text, lines in zip(texts.to_pylist(), gone.to_pylist()))], pa.string())

    gone = free_name(docs, "gone")
    removed = F.col(gone).isNotNull()
    lines = repeated.groupBy("doc_id").agg(F.collect_set("line").alias(gone))
    # Only texts that change travel to Python.
    left = F.arrow_udf(kept, "string")(F.when(removed, F.col("text")), F.col(gone))
    joined = docs.join(lines, "doc_id", "left").withColumn("text", F.when(removed, left).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(removed, F.length("text")).otherwise(F.col("n_chars")))
    return joined.where(~removed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
