"""Secret scans over every version of a text, each distinct text scanned once per rule."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.blocks import text_blocks
from aerostar.llm.ledger import content_digest, distinct_contents, open_ledger
from aerostar.session import stored


@dataclass(frozen=True)
class Rule:
    """One kind of secret.

    Matches of ``pattern`` are taken from the left without overlap; those whose
    ``group`` is shorter than ``least`` are then dropped. Texts that hold none
    of the lower-case ``hints`` in any letter case can't match and are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """Changes whenever anything that decides a finding changes."""
        told = repr((self.kind, self.pattern, self.group, self.least)).encode()
        return f"{self.kind}-{hashlib.sha256(told).hexdigest()[:16]}"


RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8, ("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16, ("akia",)),
    # Runs shorter than 32 would be dropped anyway.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
LEDGER_SCHEMA = "digest binary, rules array<string>, findings array<struct<rule:string,start:int,end:int>>"
FINDINGS = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan(text: str, rules: list[Rule]) -> list[tuple[str, int, int]]:
    """Findings (rule version, start, end) in one whole text, in code points."""
    lower = text.lower()
    return [(rule.version, *found.span())
            for rule in rules
            if not rule.hints or any(hint in lower for hint in rule.hints)
            for found in re.finditer(rule.pattern, text)
            if len(found[rule.group]) >= rule.least]


def findings(text: Column, missing: Column, rules: tuple[Rule, ...]) -> Column:
    """Findings of those ``rules`` whose version is in the array ``missing``."""
    by_version = {rule.version: rule for rule in rules}

    def scanned(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        versions = iter(wanted.to_pylist())
        return pa.array([[dict(zip(("rule", "start", "end"), f)) for f in
                          scan(text, [by_version[v] for v in next(versions)])]
                         for block in text_blocks(texts) for text in block.to_pylist()], FINDINGS)

    return F.arrow_udf(scanned, "array<struct<rule:string,start:int,end:int>>")(text, missing)


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: doc_id, findings array<struct<kind, start, end>>.

    Texts are addressed by content. The ledger holds which rule versions have
    seen which content; only unseen pairs of the two are scanned and appended,
    then the findings go back to every document that holds the content.
    Findings are ordered by start, then in the order of ``rules``; offsets are
    code points, end exclusive. Null and empty texts have none; each input row
    gives one row, repeated ids included; other columns are ignored.
    """
    spark = docs.sparkSession
    versions = F.array(*[F.lit(rule.version) for rule in rules])
    seen = (open_ledger(spark, ledger, LEDGER_SCHEMA).groupBy("digest")
            .agg(F.flatten(F.collect_list("rules")).alias("seen")))
    todo = (distinct_contents(docs.select("text")).join(seen, "digest", "left")
            .withColumn("rules", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("rules") > 0))
    (todo.select("digest", "rules", findings(F.col("content"), F.col("rules"), rules).alias("findings"))
        .write.mode("append").parquet(ledger))

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.version), F.lit(i))])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    found = stored(
        open_ledger(spark, ledger, LEDGER_SCHEMA).where(F.size("findings") > 0)
        .groupBy("digest").agg(F.flatten(F.collect_list("findings")).alias("all"))
        .select("digest", F.array_sort(F.transform(
            F.filter("all", lambda f: F.array_contains(versions, f.rule)),
            lambda f: F.struct(f.start.alias("start"), order[f.rule].alias("rule"), f.end.alias("end"))
        )).alias("sorted"))
        .select("digest", F.transform("sorted", lambda f: F.struct(
            F.get(kinds, f.rule).alias("kind"), f.start.alias("start"), f.end.alias("end"))).alias("findings")),
        "findings")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return (docs.select("doc_id", content_digest(F.col("text")).alias("digest"))
            .join(found, "digest", "left")
            .select("doc_id", F.coalesce("findings", none).alias("findings")))
