"""Ledgers of work done per distinct content, so equal texts are handled once.

A ledger is a Parquet folder with one row per content digest and piece of work.
Runs append to it; one run at a time may write to a ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def content_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes (binary); null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def open_ledger(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The ledger's rows as of now; an absent ledger is created empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in StructType.fromDDL(schema)]
    spark.range(0, 0, 1, 1).select(columns).write.mode("ignore").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def distinct_contents(texts: DataFrame) -> DataFrame:
    """One row (digest, content) per distinct value of the only column of ``texts``.

    Copies within a task fall together before the shuffle, so a text that
    makes up much of the corpus travels once per task, not once per row.
    """
    content = F.coalesce(texts[0], F.lit(""))
    return (texts.select(content_digest(content).alias("digest"), content.alias("content"))
            .dropDuplicates(["digest"]))
