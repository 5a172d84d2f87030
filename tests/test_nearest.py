"""Nearest weather and neighbouring stations against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from aerostar.functions.times import epoch_seconds_to_ntz, iso_instant_to_ntz
from aerostar.operators import flatten, nearest
from aerostar.plans import queries
from aerostar.plans.tables import open_tables


def test_nearest_weather_equals_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    t, observed = open_tables(spark, folder), defaultdict(list)
    weather = flatten.flatten_weather(t.weather_docs).where("body_ok").withColumn("at", epoch_seconds_to_ntz("weather_timestamp"))
    for row in weather.where("at is not null and station_id <> ''").collect():
        observed[int(row.station_id)].append(row)
    readings = flatten.flatten_readings(t.reading_docs).withColumn("at", iso_instant_to_ntz("measurement_time"))
    reports = Counter((r.station_id, r.sensor_id, r["at"]) for r in readings.collect() if None not in (r.station_id, r.sensor_id, r["at"]))
    rows = queries.measurement_weather(spark, folder).collect()
    assert {(r.station_id, r.sensor_id, r.measured_at): r.times_reported for r in rows} == reports and len(rows) == len(reports)
    for row in rows:
        best = min(observed[row.station_id], key=lambda o: (abs(o["at"] - row.measured_at), o["at"], -o.doc_id), default=None)
        if best is None or abs(best["at"] - row.measured_at) > dt.timedelta(hours=1):
            assert row.weather_timestamp is None and row.temperature is None
        else:
            assert (row.weather_timestamp, row.temperature, row.wind_deg) == (best["at"], best.temperature, best.wind_deg)


def test_neighbours_equal_brute_force_at_the_date_line_and_a_pole(spark):
    rng, day = random.Random(3), dt.date(2025, 10, 1)
    centres = [(51.5, 0.0), (-17.0, 179.9), (-17.0, -179.9), (89.9, 10.0), (89.9, -170.0)]
    places = {str(i): (lat + rng.uniform(-0.4, 0.1), lon + rng.uniform(-0.4, 0.1)) for i, (lat, lon) in enumerate(centres * 12)}
    places["same"], places["alone"], places["nowhere"] = places["0"], (0.0, 0.0), (None, 5.0)
    means = {(s, units): rng.uniform(0, 9) for s in places for units in ("ppm", None) if rng.random() < 0.9 or s == "alone"}
    stations = spark.createDataFrame([(s, *place) for s, place in places.items()], "station_id string, latitude double, longitude double")
    daily = spark.createDataFrame([(day, s, "o3", units, mean) for (s, units), mean in means.items()],
                                  "day date, station_id string, parameter_name string, units string, mean_value double")

    def distance(a, b):
        (p, q), (r, s) = [map(math.radians, place) for place in (a, b)]
        return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    rows = nearest.neighbour_comparison(daily, stations).collect()
    assert {(r.station_id, r.units) for r in rows} == {key for key in means if key[0] != "nowhere"}
    for row in rows:
        near = [mean for (s, units), mean in means.items() if s not in (row.station_id, "nowhere") and units == row.units
                and distance(places[s], places[row.station_id]) <= 50]
        assert row.neighbours == len(near)
        assert row.neighbour_median == (pytest.approx(median(near)) if near else None)
        assert row.ratio == (pytest.approx(row.mean_value / median(near)) if near else None)
