"""Loading the lake's input tables from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerostar.session import ensure_utc
from aerostar.sources.landing import (
    read_reading_docs,
    read_staging_table,
    read_station_catalog,
    read_weather_docs,
)


@dataclass
class LakeTables:
    """The input tables: catalog pages, both landing tables with what was sent again, staging."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @property
    def reading_docs(self) -> DataFrame:
        return read_reading_docs(self.spark, self.path("reading_docs"))

    @property
    def weather_docs(self) -> DataFrame:
        return read_weather_docs(self.spark, self.path("weather_docs"))

    @property
    def reading_resends(self) -> DataFrame:
        return read_reading_docs(self.spark, self.path("reading_resends"))

    @property
    def weather_resends(self) -> DataFrame:
        return read_weather_docs(self.spark, self.path("weather_resends"))

    @property
    def station_catalog(self) -> DataFrame:
        return read_station_catalog(self.spark, self.path("station_catalog"))

    @property
    def staging(self) -> DataFrame:
        return read_staging_table(self.spark, self.path("stg_air_quality"))


def open_tables(spark: SparkSession, folder: str) -> LakeTables:
    ensure_utc(spark)
    return LakeTables(spark, folder)
