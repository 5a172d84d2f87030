"""Declared schemas of the feeds and of every table the jobs write.

Declaring schemas avoids an inference pass over the landing zone and keeps a
field that is absent from every document of an hour as a NULL column instead
of an analysis error.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COORDINATES = _struct(("latitude", D), ("longitude", D))
PARAMETER = _struct(("name", S), ("units", S), ("displayName", S))
CATALOG_SENSOR = _struct(("id", L), ("parameter", PARAMETER))
SENSORS = T.ArrayType(CATALOG_SENSOR, True)

# One element of a reading document's ``results`` array.
READING_ELEMENT = _struct(
    ("locationsId", L),
    ("sensorsId", L),
    ("value", D),
    ("datetime", _struct(("utc", S), ("local", S))),
    ("coordinates", COORDINATES),
)
READING_DOCUMENT = _struct(("results", T.ArrayType(READING_ELEMENT, True)))

# Landed documents as stored in the landing tables.
READING_DOCS = _struct(
    ("doc_id", L), ("source_path", S), ("landed_at", TS),
    ("results", T.ArrayType(READING_ELEMENT, True)),
)
WEATHER_DOCS = _struct(("doc_id", L), ("source_path", S), ("landed_at", TS), ("body", S))

# The ten weather measures lifted out of ``current``, in staged order.
WEATHER_MEASURES = [
    ("temperature", "temp"),
    ("feels_like", "feels_like"),
    ("humidity", "humidity"),
    ("pressure", "pressure"),
    ("dew_point", "dew_point"),
    ("uvi", "uvi"),
    ("clouds", "clouds"),
    ("wind_speed", "wind_speed"),
    ("wind_deg", "wind_deg"),
    ("wind_gust", "wind_gust"),
]
CURRENT = _struct(*[(src, D) for _, src in WEATHER_MEASURES], ("dt", L))

STATION_CATALOG = _struct(
    ("id", L), ("name", S), ("country_id", I), ("page", I),
    ("coordinates", COORDINATES), ("sensors", SENSORS), ("fetched_at", TS),
)
STATION = _struct(("id", L), ("name", S), ("coordinates", COORDINATES), ("sensors", SENSORS))

MEASURE_COLUMNS = ["humidity", "pressure", "dew_point", "uvi", "clouds",
                   "wind_speed", "wind_deg", "wind_gust"]

_STAGED_HEAD = [
    ("station_id", S), ("sensor_id", S), ("value", D), ("measurement_time", S),
    ("latitude", D), ("longitude", D),
    ("year", S), ("month", S), ("day", S), ("hour", S),
    ("station_name", S), ("parameter_name", S), ("units", S), ("display_name", S),
    ("temperature", D), ("feels_like", D),
] + [(m, D) for m in MEASURE_COLUMNS]

STAGED = _struct(*_STAGED_HEAD, ("weather_timestamp", L))
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

STAGING_TABLE = _struct(
    *[(n, NTZ if n == "measurement_time" else t) for n, t in _STAGED_HEAD],
    ("weather_timestamp", NTZ),
)

BASE = _struct(
    ("station_id", S), ("sensor_id", S), ("parameter_value", D),
    ("parameter_measurement_time", NTZ), ("sensor_status", S),
    ("latitude", D), ("longitude", D), ("station_name", S), ("parameter_name", S),
    ("display_name", S), ("units", S), ("parameter_category", S),
    ("temperature", D), ("apparent_temperature", D),
    *[(m, D) for m in MEASURE_COLUMNS],
    ("weather_timestamp", NTZ), ("year", I), ("month", I), ("day", I), ("hour", I),
)

FACT = _struct(
    ("station_id", S), ("sensor_id", S), ("parameter_value", D),
    ("parameter_measurement_time", NTZ), ("sensor_status", S),
    ("temperature", D), ("apparent_temperature", D),
    *[(m, D) for m in MEASURE_COLUMNS],
    ("weather_timestamp", NTZ), ("ingestion_time", NTZ),
)

DIM_STATION = _struct(("station_id", S), ("station_name", S), ("latitude", D), ("longitude", D))
DIM_SENSOR = _struct(("sensor_id", S), ("parameter_name", S), ("display_name", S),
                     ("units", S), ("parameter_category", S))

FACT_KEY = ["station_id", "sensor_id", "weather_timestamp"]


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
