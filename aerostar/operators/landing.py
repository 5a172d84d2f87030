"""Resolving landed files and decoding their payloads.

A path written twice within its hour replaces the earlier file. In the
landing tables every write is a row, so the current file of a path is its row
with the greatest ``landed_at``, then the greatest ``doc_id``; exact copies of
a landing share a ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.functions.paths import path_hour, station_id_from_path

FEEDS = {"openaq": "reading", "weather": "weather"}


def current_files(docs: DataFrame) -> DataFrame:
    """Keep the current landing of every ``source_path``.

    Planned as a per-path top-1: Spark inserts a partial group limit before
    the shuffle, so a path landed many times (a station polled every few
    minutes) contributes one row per map task, not all its landings.
    """
    w = Window.partitionBy("source_path").orderBy(F.col("landed_at").desc(),
                                                  F.col("doc_id").desc())
    return docs.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def current_documents(reading_docs: DataFrame, weather_docs: DataFrame) -> DataFrame:
    """One row per feed and path: its current landing, landings, station and hour."""

    def one(docs: DataFrame, feed: str) -> DataFrame:
        latest = F.max(F.struct("landed_at", "doc_id"))
        return (docs.groupBy("source_path")
                .agg(latest.alias("cur"), F.count_distinct("doc_id").alias("landings"))
                .select(F.lit(feed).alias("feed"), "source_path",
                        F.col("cur.doc_id").alias("doc_id"),
                        F.col("cur.landed_at").alias("landed_at"),
                        F.col("landings").cast("bigint").alias("landings"),
                        station_id_from_path("source_path").alias("station_id"),
                        path_hour("source_path", feed).alias("path_hour")))

    return one(reading_docs, "openaq").unionByName(one(weather_docs, "weather"))


def decode_weather_body(body) -> Column:
    """Decode weather JSON text: struct<is_object, has_current, current>.

    ``is_object`` tells whether the text is exactly one JSON object and
    ``has_current`` whether that has an object member ``current``. A measure of a
    wrong type is NULL and leaves the others.
    """
    text = F.col(body) if isinstance(body, str) else body
    wanted = f"struct<current: {schemas.CURRENT.simpleString()}>"

    def read(document: Column) -> Column:
        return F.struct(F.try_variant_get(document, "$[0]", wanted).alias("first"),
                        F.try_variant_get(document, "$[1]", "variant").isNull().alias("alone"))

    def shaped(parts: Column) -> Column:
        is_object = parts["alone"] & parts["first"].isNotNull()
        return F.struct(is_object.alias("is_object"),
                        (is_object & parts["first"]["current"].isNotNull()).alias("has_current"),
                        F.struct(*[parts["first"]["current"][name].alias(name) for name in schemas.columns(schemas.CURRENT)]).alias("current"))

    # As the only element of an array, text with anything after the object isn't valid.
    document = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.transform(F.transform(F.array(document), read), shaped)[0]
