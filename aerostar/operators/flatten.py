"""Unnesting the feeds: readings per sensor, weather per file, catalog per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.functions.paths import PARTS, path_parts, station_digits
from aerostar.operators.landing import current_files, decode_weather_body


def flatten_readings(reading_docs: DataFrame, resolve: bool = True) -> DataFrame:
    """One row per ``results`` element of each current reading file.

    ``explode`` (not ``explode_outer``): a NULL or empty array gives no row.
    Element values are copied unchanged; the ingestion hour comes from the
    path as zero-padded text, '' when a folder level is missing.
    """
    docs = current_files(reading_docs) if resolve else reading_docs
    return (docs
            # Parts are columns before the readings are listed, so a path is parsed once and not for every reading.
            .select("doc_id", "source_path", "results", *path_parts("source_path", "openaq"))
            .select("doc_id", "source_path", *PARTS, F.explode("results").alias("r"))
            .select("doc_id", "source_path",
                    F.col("r.locationsId").alias("station_id"),
                    F.col("r.sensorsId").alias("sensor_id"),
                    F.col("r.value").alias("value"),
                    F.col("r.datetime.utc").alias("measurement_time"),
                    F.col("r.coordinates.latitude").alias("latitude"),
                    F.col("r.coordinates.longitude").alias("longitude"), *PARTS))


def flatten_weather(weather_docs: DataFrame, resolve: bool = True) -> DataFrame:
    """One row per current weather file with the ten measures and ``dt``.

    Truncated text, error objects and empty text yield NULL measures and
    ``body_ok = false`` instead of failing the job.
    """
    docs = current_files(weather_docs) if resolve else weather_docs
    decoded = docs.select("doc_id", "source_path",
                          decode_weather_body("body").alias("j"))
    ok = F.col("j.has_current")
    return decoded.select(
        "doc_id", "source_path",
        station_digits("source_path").alias("station_id"),
        *path_parts("source_path", "weather"),
        ok.alias("body_ok"),
        *[F.when(ok, F.col(f"j.current.{src}")).alias(name)
          for name, src in schemas.WEATHER_MEASURES],
        F.when(ok, F.col("j.current.dt")).alias("weather_timestamp"),
    )


def flatten_catalog_sensors(catalog: DataFrame) -> DataFrame:
    """One row per listed sensor of every catalog row; repeats are kept."""
    return (catalog
            .select(F.col("id").alias("station_id"), F.col("name").alias("station_name"),
                    "page", F.explode("sensors").alias("s"))
            .select("station_id", "station_name", "page",
                    F.col("s.id").alias("sensor_id"),
                    F.col("s.parameter.name").alias("parameter_name"),
                    F.col("s.parameter.units").alias("units"),
                    F.col("s.parameter.displayName").alias("display_name")))
