"""Polling the air-quality and weather services, and landing the payloads.

Polling runs on executors: the pollable stations are spread over a chosen
number of partitions (which caps concurrent calls) and each task calls the
injected transport for its stations. Any transport error fails the task, so
Spark retries it; the landing write replaces a path's file, so a retried or
repeated poll of an hour leaves one file per feed and station.
"""

from __future__ import annotations

import datetime as _dt
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.functions.times import hour_folders

PAYLOADS = ("feed string, station_id string, year string, month string, day string, "
            "hour string, body string")
LANDING_LAYOUT = ["feed", "year", "month", "day", "hour", "station_id"]


class Transport(Protocol):
    """Client of both services; must be picklable so tasks can use it.

    ``station`` is the station's row as a dictionary: id, latitude, longitude
    and any other column. A service that has no answer gives None.
    """

    def latest_readings(self, station: dict) -> str | None:
        """JSON text of the station's latest reading of every sensor."""

    def current_weather(self, station: dict) -> str | None:
        """JSON text of current conditions at the station's position (no forecasts)."""


def poll(stations: DataFrame, transport: Transport, run_hour: _dt.datetime,
         concurrency: int | None = None) -> DataFrame:
    """The payloads of every station for ``run_hour``, one row per answer."""
    folders = hour_folders(run_hour)

    def fetch(batches):
        for pdf in batches:
            rows = []
            for station in pdf.to_dict("records"):
                answers = {"openaq": transport.latest_readings(station), "weather": transport.current_weather(station)}
                rows += [(feed, str(station["id"]), *folders, body) for feed, body in answers.items() if body is not None]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PAYLOADS.split(", ")])

    if concurrency:
        stations = stations.repartition(int(concurrency))
    return stations.mapInPandas(fetch, PAYLOADS)


def land_payloads(payloads: DataFrame, root: str) -> None:
    """Store payloads unchanged under feed, hour and station.

    Writing a (feed, hour, station) folder again replaces its file and
    leaves every other folder as it was.
    """
    (payloads.select("body", *LANDING_LAYOUT)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LANDING_LAYOUT).text(root))


def read_landed_payloads(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Landed payloads of one feed as landing rows (doc_id, source_path, landed_at, ...).

    The path is rewritten to the canonical ``<feed>/YYYY/MM/DD/HH/<id>.json``
    form, so every landing-zone operator reads these files unchanged.
    """
    schema = ("body string, feed string, year string, month string, day string, "
              "hour string, station_id string")
    raw = (spark.read.schema(schema).option("wholetext", True).text(root)
           .where(F.col("feed") == feed))
    path = F.concat_ws("/", F.lit(root.rstrip("/")), "feed", "year", "month", "day", "hour",
                       F.concat("station_id", F.lit(".json")))
    mtime = F.col("_metadata.file_modification_time")
    docs = raw.select(F.xxhash64(F.col("_metadata.file_path"), mtime).alias("doc_id"),
                      path.alias("source_path"), mtime.alias("landed_at"), "body")
    if feed == "openaq":
        return docs.select("doc_id", "source_path", "landed_at",
                           F.from_json("body", schemas.READING_DOCUMENT)["results"].alias("results"))
    return docs
