"""Chat formatting: records of many layouts become canonical turns and training text.

A record is JSON. The hash of its nested field paths picks the declared
mapping that turns it into (role, text) pairs, in DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TurnList:
    """Records that hold a list of turns under one field."""

    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()  # (name in the record, canonical name)

    @property
    def paths(self) -> list[str]:
        """Field paths of such a record, with turns and without any."""
        return [f"OBJECT<{self.field}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>",
                f"OBJECT<{self.field}: ARRAY<>>"]

    def turns(self, record: Column) -> Column:
        parsed = F.from_json(record, f"`{self.field}` array<struct<`{self.role}` string, `{self.text}` string>>")

        def canonical(turn: Column) -> Column:
            role = turn[self.role]
            for name, known_as in self.roles:
                role = F.when(turn[self.role] == name, known_as).otherwise(role)
            return as_turn(role, turn[self.text])

        return F.transform(parsed[self.field], canonical)


@dataclass(frozen=True)
class TurnFields:
    """Records with a field, or several joined by an empty line, for each turn."""

    fields: tuple[tuple[str, tuple[str, ...]], ...]  # (role, fields of its text)

    @property
    def names(self) -> list[str]:
        return [name for _, names in self.fields for name in names]

    @property
    def paths(self) -> list[str]:
        return [f"OBJECT<{', '.join(sorted(self.names))}>"]

    def turns(self, record: Column) -> Column:
        parsed = F.from_json(record, ", ".join(f"`{name}` string" for name in self.names))
        return F.array(*[as_turn(F.lit(role), F.concat_ws("\n\n", parsed[names[0]], *[
            F.when(parsed[name] != "", parsed[name]) for name in names[1:]])) for role, names in self.fields])


LAYOUTS = (
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    TurnFields((("user", ("prompt",)), ("assistant", ("response",)))),
    TurnFields((("user", ("instruction", "input")), ("assistant", ("output",)))),
)

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What chat templates, this one and other common ones, use as control strings:
# "<|" begins all of ours; others use <s>, </s>, [INST] and [/INST].
CONTROL = r"(\||/?s>|/?INST\])"


def as_turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    """Put a backslash after the bracket of anything that reads like a control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly, also for texts that held such backslashes before."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field names, whatever the types of the values."""
    paths = F.regexp_replace(F.schema_of_variant(F.try_parse_json(record)), r": [A-Z]+(\([0-9,]+\))?(?=[,>])", "")
    return F.xxhash64(F.regexp_replace(paths, r"ARRAY<[A-Z]+>", "ARRAY<>"))


def format_chats(records: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Training text of every record: conv_id, fingerprint, formatted, loss_runs.

    ``records`` has conv_id and record (JSON). ``formatted`` marks each turn's
    start, role and end; control strings inside roles and texts are escaped.
    ``loss_runs`` array<struct<length, trained>> gives the lengths, in code
    points, of the stretches of ``formatted``: three a turn, of which the middle
    one is its text, trained on if the role is assistant. Null roles and texts
    are empty. A record that is null, no JSON, over the size of a variant or of
    no declared layout has a null ``formatted``; its fingerprint tells which
    mapping to declare. Each row gives one row; other columns are ignored.
    """
    turns = F.lit(None)
    for layout in layouts:
        known = F.col("fingerprint").isin(*[F.xxhash64(F.lit(paths)) for paths in layout.paths])
        turns = F.when(known, layout.turns(F.col("record"))).otherwise(turns)

    def marked(turn: Column) -> Column:
        return F.struct(F.concat(F.lit(START), escape(turn.role), F.lit(MIDDLE)).alias("head"),
                        escape(turn.text).alias("text"), (turn.role == "assistant").alias("trained"))

    def run(text: Column, trained: Column) -> Column:
        return F.struct(F.length(text).alias("length"), trained.alias("trained"))

    no = F.lit(False)
    return (records.select("conv_id", "record", fingerprint(F.col("record")).alias("fingerprint"))
            .select("conv_id", "fingerprint", F.transform(turns, marked).alias("turns"))
            .select("conv_id", "fingerprint",
                    F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.text, F.lit(END))), "").alias("formatted"),
                    F.flatten(F.transform("turns", lambda t: F.array(
                        run(t.head, no), run(t.text, t.trained), run(F.lit(END), no)))).alias("loss_runs")))


def read_turns(formatted: Column, loss_runs: Column) -> Column:
    """The turns in formatted text: array<struct<role, text, trained>>, unescaped."""
    pieces = F.split(formatted, START.replace("|", r"\|"))

    def turn(piece: Column, number: Column) -> Column:
        text = F.substring_index(F.substring_index(piece, MIDDLE, -1), END, 1)
        return F.struct(unescape(F.substring_index(piece, MIDDLE, 1)).alias("role"), unescape(text).alias("text"),
                        F.get(loss_runs, 3 * number + 1)["trained"].alias("trained"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def trained_texts(formatted: Column, loss_runs: Column) -> Column:
    """The unescaped stretches of ``formatted`` that are trained on, found by the lengths in ``loss_runs`` alone."""
    def cut(done: Column, run: Column) -> Column:
        text = F.substring(formatted, done["at"], run["length"])
        return F.struct((done["at"] + run["length"]).alias("at"),
                        F.when(run["trained"], F.concat(done["texts"], F.array(text))).otherwise(done["texts"]).alias("texts"))

    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))
    return F.transform(F.aggregate(loss_runs, start, cut, lambda done: done["texts"]), unescape)
