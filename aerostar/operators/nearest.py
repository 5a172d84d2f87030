"""Joins on nearness: weather nearest in time, stations nearest in space."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.functions.times import epoch_seconds_to_ntz, iso_instant_to_ntz
from aerostar.operators.enrich import WEATHER_VALUES
from aerostar.operators.flatten import flatten_weather
from aerostar.operators.landing import current_files

EARTH_RADIUS_KM = 6371.0


def measurements(reading_docs: DataFrame) -> DataFrame:
    """Every sensor measurement once, as last reported, with the number of reports."""
    return (current_files(reading_docs)
            .select("landed_at", "doc_id", F.explode("results").alias("r"))
            .select("landed_at", "doc_id", F.col("r.locationsId").alias("station_id"), F.col("r.sensorsId").alias("sensor_id"),
                    iso_instant_to_ntz("r.datetime.utc").alias("measured_at"), F.col("r.value").alias("value"))
            .dropna(subset=["station_id", "sensor_id", "measured_at"])
            .groupBy("station_id", "sensor_id", "measured_at")
            .agg(F.max(F.struct("landed_at", "doc_id", "value"))["value"].alias("value"),
                 F.count("*").alias("times_reported")))


def measurement_weather(reading_docs: DataFrame, weather_docs: DataFrame,
                        max_gap: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Measurements with their station's weather observed nearest in time, at most ``max_gap`` away.

    Time is cut into slots of ``max_gap``. An observation within reach lies in a
    measurement's own slot or one beside it, so both sides meet on station and
    slot, and a station with a long history is spread over many keys.
    """
    gap = max_gap // _dt.timedelta(microseconds=1)

    def micros(time: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col(time))

    def slot(time: str) -> Column:
        return F.floor(micros(time) / gap)

    observed = (flatten_weather(weather_docs).where("body_ok")
                .withColumn("station_id", F.col("station_id").try_cast("bigint"))
                .withColumn("weather_timestamp", epoch_seconds_to_ntz("weather_timestamp"))
                .dropna(subset=["station_id", "weather_timestamp"])
                .select("station_id", "doc_id", *WEATHER_VALUES, micros("weather_timestamp").alias("seen"),
                        F.explode(F.array(*[slot("weather_timestamp") + i for i in (-1, 0, 1)])).alias("slot")))
    away = F.abs(F.col("m.at") - F.col("o.seen"))
    series = measurements(reading_docs).select("*", micros("measured_at").alias("at"), slot("measured_at").alias("slot"))
    nearest = F.min(F.when(F.col("o.seen").isNotNull(), F.struct(
        away.alias("away"), "o.seen", (-F.col("o.doc_id")).alias("newest"), *[f"o.{name}" for name in WEATHER_VALUES])))
    return (series.alias("m").join(observed.alias("o"), (F.col("m.station_id") == F.col("o.station_id"))
                                   & (F.col("m.slot") == F.col("o.slot")) & (away <= gap), "left")
            .groupBy("m.station_id", "m.sensor_id", "m.measured_at")
            .agg(F.first("m.value").alias("value"), F.first("m.times_reported").alias("times_reported"), nearest.alias("w"))
            .select("station_id", "sensor_id", "measured_at", "value", "times_reported", "w.weather_timestamp",
                    *[f"w.{name}" for name in WEATHER_VALUES if name != "weather_timestamp"]))


def stations_within(stations: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (station_id, other_id) of different stations at most ``radius_km`` apart on the globe.

    Positions are put into cubes as wide as the radius's straight line, so only
    stations of the same or touching cubes are compared, at the poles and at the date line too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    placed = stations.dropna(subset=["latitude", "longitude"]).select(
        "station_id", lat.alias("lat"), lon.alias("lon"),
        F.floor(F.cos(lat) * F.cos(lon) / width).alias("x"), F.floor(F.cos(lat) * F.sin(lon) / width).alias("y"),
        F.floor(F.sin(lat) / width).alias("z"))
    around = placed.select(F.col("station_id").alias("other_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
                           "x", "y", "z")
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    half = (F.pow(F.sin((F.col("lat") - F.col("other_lat")) / 2), 2)
            + F.cos("lat") * F.cos("other_lat") * F.pow(F.sin((F.col("lon") - F.col("other_lon")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))
    return (placed.join(around, ["x", "y", "z"]).where((F.col("station_id") != F.col("other_id")) & (distance <= radius_km))
            .select("station_id", "other_id"))


def neighbour_comparison(daily: DataFrame, stations: DataFrame, radius_km: float = 50) -> DataFrame:
    """Each station's daily pollutant mean against the median of stations at most ``radius_km`` away.

    ``daily`` has one row per day, station, pollutant and unit with its
    ``mean_value``; ``stations`` has one position per station. Stations without
    a position are left out, those without neighbours stay.
    """
    group = ["day", "parameter_name", "units"]
    placed = stations.dropna(subset=["latitude", "longitude"]).select("station_id")
    own = daily.select(*group, "station_id", "mean_value").join(placed, "station_id")
    around = (own.withColumnRenamed("station_id", "other_id").join(stations_within(stations, radius_km), "other_id")
              .groupBy("station_id", *group)
              .agg(F.count("*").alias("neighbours"), F.median("mean_value").alias("neighbour_median")))
    same = F.lit(True)
    for name in ["station_id", *group]:
        same = same & F.col(f"own.{name}").eqNullSafe(F.col(f"around.{name}"))
    middle = F.col("neighbour_median")
    return (own.alias("own").join(around.alias("around"), same, "left")
            .select("own.day", "own.station_id", "own.parameter_name", "own.units", "mean_value",
                    F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_median",
                    F.when(middle != 0, F.col("mean_value") / middle).alias("ratio")))
