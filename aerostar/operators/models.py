"""The star schema: base, fact and both dimensions, plus conformed attributes.

The dimensions are distinct attribute tuples, so a station seen with a NULL
name or another position appears once per variant. Reports join the fact to
*conformed* attributes instead: one row per key, preferring named rows, so
joins never fan out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.functions.cleaning import (
    kelvin_to_celsius,
    parameter_category,
    round_coordinate,
    sensor_status,
)
from aerostar.functions.times import ingestion_time


def build_base(staging: DataFrame) -> DataFrame:
    """The cleaned 27-column base projection; nothing is filtered."""
    s = F.col
    return staging.select(
        "station_id", "sensor_id",
        s("value").alias("parameter_value"),
        s("measurement_time").alias("parameter_measurement_time"),
        sensor_status("measurement_time", "weather_timestamp").alias("sensor_status"),
        round_coordinate("latitude").alias("latitude"),
        round_coordinate("longitude").alias("longitude"),
        "station_name", "parameter_name", "display_name", "units",
        parameter_category("parameter_name").alias("parameter_category"),
        kelvin_to_celsius("temperature").alias("temperature"),
        kelvin_to_celsius("feels_like").alias("apparent_temperature"),
        *schemas.MEASURE_COLUMNS,
        "weather_timestamp",
        *[s(p).try_cast("int").alias(p) for p in ("year", "month", "day", "hour")],
    )


def build_fact(base: DataFrame) -> DataFrame:
    """The 17-column fact: one row per base row, with the ingestion hour."""
    return base.select(
        *[c for c in schemas.columns(schemas.FACT) if c != "ingestion_time"],
        ingestion_time("year", "month", "day", "hour").alias("ingestion_time"),
    )


def build_dim_station(base: DataFrame) -> DataFrame:
    """Distinct (station_id, station_name, latitude, longitude) with a station id."""
    return (base.where(F.col("station_id").isNotNull())
            .select(*schemas.columns(schemas.DIM_STATION)).distinct())


def build_dim_sensor(base: DataFrame) -> DataFrame:
    """Distinct sensor attribute tuples of sensors that have reported."""
    return (base.where(F.col("sensor_id").isNotNull())
            .select(*schemas.columns(schemas.DIM_SENSOR)).distinct())


def conformed_stations(dim_station: DataFrame) -> DataFrame:
    """One row per station: a named row if any, the greatest attributes on ties.

    The per-key choice is a max over a struct whose first field ranks named
    rows first; NULLs sort lowest inside the struct.
    """
    best = F.max(F.struct(F.col("station_name").isNotNull().alias("named"),
                          "station_name", "latitude", "longitude"))
    return (dim_station.where(F.col("station_id").isNotNull())
            .groupBy("station_id")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("variants"))
            .select("station_id", "b.station_name", "b.latitude", "b.longitude",
                    F.col("variants").cast("bigint").alias("variants")))


def conformed_sensors(dim_sensor: DataFrame) -> DataFrame:
    """One row per sensor: a row with a parameter name if any, greatest on ties."""
    best = F.max(F.struct(F.col("parameter_name").isNotNull().alias("named"),
                          "parameter_name", "units", "display_name", "parameter_category"))
    return (dim_sensor.where(F.col("sensor_id").isNotNull())
            .groupBy("sensor_id")
            .agg(best.alias("b"))
            .select("sensor_id", "b.parameter_name", "b.units", "b.display_name",
                    "b.parameter_category"))


@dataclass
class Star:
    """The modelled tables, as DataFrames (lazy or read from storage)."""

    fact: DataFrame
    dim_station: DataFrame
    dim_sensor: DataFrame

    def stations(self) -> DataFrame:
        return conformed_stations(self.dim_station)

    def sensors(self) -> DataFrame:
        return conformed_sensors(self.dim_sensor)


def build_star(staging: DataFrame) -> tuple[DataFrame, Star]:
    """Base, then fact and both dimensions from the staging table."""
    base = build_base(staging)
    return base, Star(build_fact(base), build_dim_station(base), build_dim_sensor(base))
