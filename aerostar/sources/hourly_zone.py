"""Landed documents kept by the hour in their path, many to a file.

A landing zone receives one small file per station, feed and hour, in landing
order. Here the documents of both feeds are merged into folders by path hour,
so a run that needs one hour reads that hour's files and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerostar import schemas
from aerostar.functions.paths import PARTS, path_parts
from aerostar.session import foldered

SCHEMAS = {"openaq": schemas.READING_DOCS, "weather": schemas.WEATHER_DOCS}


def hour_folder(parts: list) -> Column:
    """Folder name of four calendar parts, such as 2025-10-01-09; an undated path has '---'."""
    return F.concat_ws("-", *parts)


class HourlyZone:
    """Documents of both feeds under ``root``, foldered by feed, batch and path hour."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def add(self, docs: DataFrame, feed: str, batch: str) -> None:
        """Store landed documents. Adding the same batch again replaces its files, so a retry leaves no copies."""
        hour = hour_folder(path_parts("source_path", feed)).alias("path_hour")
        with foldered(docs.select(*schemas.columns(SCHEMAS[feed]), hour), ["path_hour"]) as rows:
            rows.write.mode("overwrite").partitionBy("path_hour").parquet(f"{self.root}/{feed}/batch={batch}")

    def read(self, spark: SparkSession, feed: str, hours: DataFrame | None = None) -> DataFrame:
        """All landings of a feed, or those of the given hours (rows of the four path parts).

        The hours, one short text each, become a filter on folders, so other hours' files stay unread.
        """
        folders = [StructField(name, StringType()) for name in ("batch", "path_hour")]
        docs = spark.read.schema(StructType(SCHEMAS[feed].fields + folders)).parquet(f"{self.root}/{feed}")
        if hours is not None:
            names = [row[0] for row in hours.select(hour_folder(PARTS)).distinct().collect()]
            docs = docs.where(F.col("path_hour").isin(names))
        return docs.select(*schemas.columns(SCHEMAS[feed]))
