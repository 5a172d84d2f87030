"""Readers of the landing zone and lake, and writers of lake and warehouse tables."""

from aerostar.sources.landing import (
    read_reading_docs,
    read_reading_files,
    read_staging_table,
    read_station_catalog,
    read_stations,
    read_weather_docs,
    read_weather_files,
)
from aerostar.sources.warehouse import Warehouse

__all__ = [
    "read_reading_docs", "read_reading_files", "read_staging_table", "read_station_catalog",
    "read_stations", "read_weather_docs", "read_weather_files",
    "Warehouse",
]
