"""The staging transform: landed documents to the 25-column staged rows,
and the load step that parses the staged rows' two time columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.functions.paths import PARTS
from aerostar.functions.times import epoch_seconds_to_ntz, hour_folders, iso_instant_to_ntz
from aerostar.operators.enrich import attach_sensors, attach_weather
from aerostar.operators.flatten import flatten_catalog_sensors, flatten_readings, flatten_weather


def scope_to_hour(docs: DataFrame, feed: str, run_hour: _dt.datetime | None) -> DataFrame:
    """Keep only landings whose path folders name ``run_hour``; all when None."""
    if run_hour is None:
        return docs
    y, m, d, h = hour_folders(run_hour)
    return docs.where(F.col("source_path").contains(f"/{feed}/{y}/{m}/{d}/{h}/"))


def _in_hour(df: DataFrame, run_hour: _dt.datetime | None) -> DataFrame:
    if run_hour is None:
        return df
    y, m, d, h = hour_folders(run_hour)
    return df.where((F.col("year") == y) & (F.col("month") == m)
                    & (F.col("day") == d) & (F.col("hour") == h))


def stage(reading_docs: DataFrame, weather_docs: DataFrame, catalog: DataFrame,
          run_hour: _dt.datetime | None = None) -> DataFrame:
    """Flatten current reading files, attach catalog metadata and the hour's weather.

    With ``run_hour`` only that hour's folders are read (a late file counts
    for the hour in its path). The result has the staged table's 25 columns,
    ids as text and ``weather_timestamp`` as the raw epoch seconds.
    """
    readings = _in_hour(flatten_readings(scope_to_hour(reading_docs, "openaq", run_hour)),
                        run_hour)
    weather = _in_hour(flatten_weather(scope_to_hour(weather_docs, "weather", run_hour)),
                       run_hour)
    with_sensors = attach_sensors(readings, flatten_catalog_sensors(catalog))
    joined = attach_weather(with_sensors, weather)
    return joined.select(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("sensor_id").cast("string").alias("sensor_id"),
        *[c for c in schemas.columns(schemas.STAGED)
          if c not in ("station_id", "sensor_id")],
    )


def load_rows(staged: DataFrame) -> DataFrame:
    """Staged rows as warehouse staging rows: the two time columns parsed.

    ``measurement_time`` ISO text (Z or an offset) becomes UTC wall-clock
    time, anything else NULL; ``weather_timestamp`` epoch seconds become UTC
    wall-clock time, NULL beyond the supported range.
    """
    return staged.select(*[
        iso_instant_to_ntz("measurement_time").alias(c) if c == "measurement_time"
        else epoch_seconds_to_ntz("weather_timestamp").alias(c) if c == "weather_timestamp"
        else F.col(c)
        for c in schemas.columns(schemas.STAGING_TABLE)
    ])


def staged_hours(df: DataFrame) -> DataFrame:
    """Distinct (year, month, day, hour) folders present in staged rows."""
    return df.select(*PARTS).distinct()
