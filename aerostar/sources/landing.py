"""Readers of landed feed documents, the station catalog and the staging table.

Two physical forms of the landing zone are supported and give the same
DataFrame shape, so every downstream operator is shared:

* landing tables (Parquet) with one row per landing:
  ``doc_id, source_path, landed_at`` plus the payload (``results`` for
  readings, ``body`` text for weather);
* raw JSON files under ``<root>/<feed>/YYYY/MM/DD/HH/<station>.json``, where
  the path is captured from the scan's file metadata and the file's
  modification time stands in for the landing time.

Every reader declares its schema, so there is no inference pass over the
landing zone and absent fields are NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.functions.times import hour_folders


def read_reading_docs(spark: SparkSession, path: str) -> DataFrame:
    """Landed reading documents: doc_id, source_path, landed_at, results."""
    return spark.read.schema(schemas.READING_DOCS).parquet(path)


def read_weather_docs(spark: SparkSession, path: str) -> DataFrame:
    """Landed weather documents: doc_id, source_path, landed_at, body (JSON text)."""
    return spark.read.schema(schemas.WEATHER_DOCS).parquet(path)


def read_station_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Landed catalog pages: one row per station listing (id, page, ...)."""
    return spark.read.schema(schemas.STATION_CATALOG).parquet(path)


def read_staging_table(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse staging table stored as Parquet."""
    return spark.read.schema(schemas.STAGING_TABLE).parquet(path)


def _hour_glob(root: str, feed: str, run_hour: _dt.datetime | None) -> str:
    if run_hour is None:
        return f"{root.rstrip('/')}/{feed}/"
    y, m, d, h = hour_folders(run_hour)
    return f"{root.rstrip('/')}/{feed}/{y}/{m}/{d}/{h}/"


def _with_file_columns(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    mtime = F.col("_metadata.file_modification_time")
    return df.select(
        F.xxhash64(path, mtime).alias("doc_id"),
        path.alias("source_path"),
        mtime.alias("landed_at"),
        *[c for c in df.columns],
    )


def read_reading_files(spark: SparkSession, root: str,
                       run_hour: _dt.datetime | None = None) -> DataFrame:
    """Scan raw reading JSON files, one row per file, scoped to one hour if given.

    The hour is applied as a folder prefix, because the landing folders are
    not ``key=value`` partitions that Spark could prune by itself.
    """
    raw = (spark.read.schema(schemas.READING_DOCUMENT)
           .options(multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.json")
           .json(_hour_glob(root, "openaq", run_hour)))
    return _with_file_columns(raw).select("doc_id", "source_path", "landed_at", "results")


def read_weather_files(spark: SparkSession, root: str,
                       run_hour: _dt.datetime | None = None) -> DataFrame:
    """Scan raw weather JSON files as whole texts; decoding happens downstream."""
    raw = (spark.read.options(wholetext=True, recursiveFileLookup=True,
                              pathGlobFilter="*.json")
           .text(_hour_glob(root, "weather", run_hour)))
    return _with_file_columns(raw).select("doc_id", "source_path", "landed_at",
                                          F.col("value").alias("body"))


def read_stations(spark: SparkSession, path: str, json_array: bool = True) -> DataFrame:
    """Read a stored station list: one JSON array document, or JSON Lines."""
    return (spark.read.schema(schemas.STATION)
            .option("multiLine", json_array).json(path))
