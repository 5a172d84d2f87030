"""Station catalog jobs: country lists, pollable stations, the sample, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions.cleaning import KNOWN_PARAMETERS
from aerostar.functions.paths import path_hour
from aerostar.operators.flatten import flatten_catalog_sensors, flatten_readings
from aerostar.operators.joins import sized_side

DEFAULT_COUNTRY = 79


def _first_listing(catalog: DataFrame) -> DataFrame:
    """Each station once: its listing on the smallest page."""
    first = F.min_by(F.struct("name", "coordinates", "sensors", "page"), F.col("page"))
    return (catalog.groupBy("id").agg(first.alias("f"))
            .select("id", "f.name", "f.coordinates", "f.sensors", "f.page"))


def country_catalog(catalog: DataFrame, country_id: int | None = DEFAULT_COUNTRY) -> DataFrame:
    """A country's pages concatenated into one row per station."""
    rows = catalog if country_id is None else catalog.where(F.col("country_id") == country_id)
    first = F.min_by(F.struct("name", "coordinates", "sensors"), F.col("page"))
    ids = F.filter(F.transform("f.sensors", lambda s: s["id"]), lambda x: x.isNotNull())
    return (rows.groupBy("id")
            .agg(first.alias("f"), F.array_sort(F.collect_set("page")).alias("pages"),
                 F.count(F.lit(1)).cast("bigint").alias("listings"))
            .select("id", "f.name", "f.coordinates", "f.sensors", "pages", "listings",
                    F.coalesce(F.size(F.array_distinct(ids)), F.lit(0)).cast("bigint")
                    .alias("sensor_count")))


def pollable_stations(catalog: DataFrame, country_id: int | None = DEFAULT_COUNTRY,
                      allow_zero: bool = False) -> DataFrame:
    """Stations with both coordinates present (and non-zero unless allowed)."""
    rows = catalog if country_id is None else catalog.where(F.col("country_id") == country_id)
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    ok = F.col("coordinates").isNotNull() & lat.isNotNull() & lon.isNotNull()
    if not allow_zero:
        ok = ok & (lat != 0) & (lon != 0)
    return (_first_listing(rows.where(ok))
            .select("id", "name", F.col("coordinates.latitude").alias("latitude"),
                    F.col("coordinates.longitude").alias("longitude")))


def sample_stations(catalog: DataFrame, n: int = 20, seed: int = 0,
                    country_id: int | None = DEFAULT_COUNTRY) -> DataFrame:
    """A repeatable uniform sample of ``min(n, candidates)`` stations.

    Each candidate is ranked by the MD5 digest of ``"<seed>:<id>"``, which is
    uniform and independent of row order and partitioning; the smallest n are
    kept (planned as a distributed top-n).
    """
    rows = catalog if country_id is None else catalog.where(F.col("country_id") == country_id)
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("id").cast("string")))
    return (_first_listing(rows).withColumn("_digest", digest)
            .orderBy("_digest", "id").limit(int(n))
            .select("id", "name", "coordinates", "sensors"))


def parameter_name_variants(catalog: DataFrame) -> DataFrame:
    """Catalog parameter names that match a known name only after trim and lower-case."""
    names = flatten_catalog_sensors(catalog).select("station_id", "parameter_name")
    canonical = F.lower(F.trim(F.col("parameter_name")))
    return (names.where(~F.col("parameter_name").isin(*KNOWN_PARAMETERS)
                        & canonical.isin(*KNOWN_PARAMETERS))
            .groupBy(F.col("parameter_name").alias("raw_name"))
            .agg(F.first(canonical).alias("canonical_name"),
                 F.count(F.lit(1)).cast("bigint").alias("listings"),
                 F.count_distinct("station_id").cast("bigint").alias("stations")))


def duplicate_catalog_sensors(catalog: DataFrame) -> DataFrame:
    """Listings (id, page) that name one sensor id more than once."""
    return (catalog.select(F.col("id").alias("station_id"), "page",
                           F.explode("sensors").alias("s"))
            .where(F.col("s.id").isNotNull())
            .groupBy("station_id", "page", F.col("s.id").alias("sensor_id"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("times"))
            .where(F.col("times") >= 2))


def unknown_sensors(reading_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reporting (station, sensor) pairs that no catalog listing names."""
    readings = (flatten_readings(reading_docs)
                .where(F.col("station_id").isNotNull() & F.col("sensor_id").isNotNull())
                .select("station_id", "sensor_id",
                        path_hour("source_path", "openaq").alias("h")))
    pairs = sized_side(
        flatten_catalog_sensors(catalog).select("station_id", "sensor_id").dropna().distinct())
    listed = sized_side(
        catalog.select(F.col("id").alias("station_id")).dropna().distinct()
        .withColumn("station_listed", F.lit(True)))
    unknown = (readings.join(pairs, ["station_id", "sensor_id"], "left_anti")
               .groupBy("station_id", "sensor_id")
               .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                    F.min("h").alias("first_hour"), F.max("h").alias("last_hour")))
    return (unknown.join(listed, "station_id", "left")
            .select("station_id", "sensor_id", "readings", "first_hour", "last_hour",
                    F.coalesce("station_listed", F.lit(False)).alias("station_listed")))
