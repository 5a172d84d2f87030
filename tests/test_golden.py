"""The hand-made two-hour landing zone through staging, the star and the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerostar.operators import catalog, models, quality, staging
from tests import fixture


def star_of(spark):
    readings, weather, cat = fixture.tables(spark)
    loaded = staging.load_rows(staging.stage(readings, weather, cat))
    return models.build_star(loaded)


def test_full_build(spark):
    base, star = star_of(spark)
    assert base.count() == 8
    assert star.dim_station.count() == 3
    assert star.dim_sensor.count() == 6
    rows = {(r.station_id, r.sensor_id, r.parameter_measurement_time is None): r
            for r in base.collect()}
    alpha = rows[("101", "1", False)]
    assert (alpha.latitude, alpha.longitude) == (51.5001, -0.1235)
    assert alpha.parameter_category == "pollutant"
    by_sensor = {r.sensor_id: r for r in base.where(F.col("hour") == 9).collect()}
    assert by_sensor["2"].sensor_status == "active"
    assert by_sensor["3"].sensor_status == "inactive"
    assert by_sensor["3"].parameter_category == "particle_count"
    assert by_sensor["5"].parameter_category == "other"
    assert by_sensor["9"].station_name is None
    assert (by_sensor["1"].temperature, by_sensor["1"].apparent_temperature,
            by_sensor["1"].dew_point) == (10.01, 6.86, 279.0)
    assert (by_sensor["4"].temperature, by_sensor["4"].apparent_temperature) == (-0.01, -5.01)
    assert by_sensor["4"].parameter_measurement_time is None
    assert by_sensor["4"].sensor_status == "active"


def test_exactly_two_checks_fail(spark):
    _, star = star_of(spark)
    failing = {(r.table_name, r.column_name, r.check_name): r.failures
               for r in quality.run_checks(star).collect() if not r.passed}
    assert failing == {("dim_station", "station_id", "unique"): 1,
                       ("fact_air_quality", "parameter_measurement_time", "not_null"): 1}


def _hour_batches(spark):
    _, star = star_of(spark)
    return star.fact


def test_pollable_stations_skip_zero_and_missing(spark):
    _, _, cat = fixture.tables(spark)
    assert sorted(r.id for r in catalog.pollable_stations(cat).collect()) == [101, 102]
    assert sorted(r.id for r in catalog.pollable_stations(cat, allow_zero=True).collect()) == \
        [101, 102, 103]
