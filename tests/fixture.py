"""A small hand-made landing zone for two hours (made up for the tests).

Four catalog stations: 101 and 102 are polled, 103 sits on the zero meridian
and 104 has no coordinates. Station 102 has no weather file at hour 10, one
of its readings has an unparsable time, one sensor is `co` and one sensor
is not in the catalog.
"""

from __future__ import annotations

import datetime as dt
import json

from aerostar import schemas

LANDED = dt.datetime(2025, 10, 1, 9, 5, tzinfo=dt.timezone.utc)


def _sensor(i, name, units="µg/m³"):
    return {"id": i, "parameter": {"name": name, "units": units, "displayName": name.upper()}}


CATALOG = [
    (101, "Alpha Road", 79, 1, {"latitude": 51.50005, "longitude": -0.12345},
     [_sensor(1, "pm25"), _sensor(2, "temperature", "c"), _sensor(3, "um003", "particles/cm³")],
     LANDED),
    (102, "Beta Park", 79, 1, {"latitude": 53.4808, "longitude": -2.2426},
     [_sensor(4, "no2"), _sensor(5, "co", "ppm")], LANDED),
    (103, "Meridian", 79, 1, {"latitude": 51.4779, "longitude": 0.0}, [_sensor(6, "o3")], LANDED),
    (104, "Nowhere", 79, 2, None, [_sensor(7, "so2")], LANDED),
]

COORDS = {101: (51.50005, -0.12345), 102: (53.4808, -2.2426)}


def _reading(station, sensor, value, utc):
    lat, lon = COORDS[station]
    return {"locationsId": station, "sensorsId": sensor, "value": value,
            "datetime": {"utc": utc, "local": None},
            "coordinates": {"latitude": lat, "longitude": lon}}


def _path(feed, hour, station):
    return f"s3a://lake/raw/{feed}/2025/10/01/{hour:02d}/{station}.json"


READINGS = [
    (1, _path("openaq", 9, 101), LANDED, [
        _reading(101, 1, 12.5, "2025-10-01T09:00:00Z"),
        _reading(101, 2, 10.1, "2025-09-30T09:03:00Z"),
        _reading(101, 3, 850.0, "2025-09-30T09:02:59Z")]),
    (2, _path("openaq", 9, 102), LANDED, [
        _reading(102, 4, 30.0, "not-a-date"),
        _reading(102, 5, 0.3, "2025-10-01T09:00:00Z"),
        _reading(102, 9, 1.0, "2025-10-01T09:00:00Z")]),
    (3, _path("openaq", 10, 101), LANDED + dt.timedelta(hours=1), [
        _reading(101, 1, 14.0, "2025-10-01T10:00:00Z")]),
    (4, _path("openaq", 10, 102), LANDED + dt.timedelta(hours=1), [
        _reading(102, 4, 28.0, "2025-10-01T10:00:00Z")]),
]


def _body(dt_, temp, feels, dew):
    return json.dumps({"lat": 51.5, "lon": -0.1,
                       "current": {"dt": dt_, "temp": temp, "feels_like": feels,
                                   "dew_point": dew, "humidity": 80, "wind_deg": 200}})


WEATHER = [
    (11, _path("weather", 9, 101), LANDED, _body(1759309380, 283.155, 280.005, 279.0)),
    (12, _path("weather", 9, 102), LANDED, _body(1759309385, 273.145, 268.145, 270.0)),
    (13, _path("weather", 10, 101), LANDED + dt.timedelta(hours=1),
     _body(1759312980, 290.465, 283.155, 281.0)),
]


def tables(spark):
    """(reading_docs, weather_docs, station_catalog) DataFrames."""
    return (spark.createDataFrame(READINGS, schemas.READING_DOCS),
            spark.createDataFrame(WEATHER, schemas.WEATHER_DOCS),
            spark.createDataFrame(CATALOG, schemas.STATION_CATALOG))
