"""Left joins that attach catalog metadata and same-hour weather to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import schemas

WEATHER_KEYS = ["station_id", "year", "month", "day", "hour"]
WEATHER_VALUES = [name for name, _ in schemas.WEATHER_MEASURES] + ["weather_timestamp"]
SENSOR_METADATA = ["station_name", "parameter_name", "units", "display_name"]


def attach_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Left equi-join on (station_id, sensor_id) with the flattened catalog.

    A reading whose sensor is not listed keeps its row with NULL metadata,
    station name included; a sensor listed k times gives k rows. The catalog
    side is left to adaptive execution, which broadcasts it once its measured
    size is under the broadcast threshold and shuffles it otherwise.
    """
    right = sensors.select("station_id", "sensor_id", *SENSOR_METADATA)
    return readings.join(right, ["station_id", "sensor_id"], "left")


def attach_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Left equi-join on station text and the four ingestion-path parts.

    Measurement time plays no part (this is not an as-of join). Both sides
    grow with the data, so neither is forced to broadcast.
    """
    left = readings.withColumn("station_id", F.col("station_id").cast("string"))
    right = weather.select(*WEATHER_KEYS, *WEATHER_VALUES)
    return left.join(right, WEATHER_KEYS, "left")
