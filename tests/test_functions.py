"""Column functions: time parsing, path parsing and the cleaning rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerostar.functions import cleaning, paths, times


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("2025-10-01T09:00:00Z", dt.datetime(2025, 10, 1, 9)),
    ("2025-10-01T10:00:00+01:00", dt.datetime(2025, 10, 1, 9)),
    ("2025-10-01T03:30:00-05:30", dt.datetime(2025, 10, 1, 9)),
    ("2025-10-01T09:00:00.250Z", dt.datetime(2025, 10, 1, 9, 0, 0, 250000)),
    ("not-a-date", None),
    ("", None),
    (None, None),
    ("2025-02-30T09:00:00Z", None),
    ("2025-10-01T24:00:00Z", None),
    ("2025-10-01T09:00:60Z", None),
    ("2025-10-01 09:00:00Z", None),
    ("2025-10-01T09:00:00", None),
    ("2025-10-01T09:00:00.1234567+19:30", dt.datetime(2025, 9, 30, 13, 30, 0, 123456)),
    ("2025-10-01T09:00:00+01:60", None),
    ("2025-10-01T09:00:00-01:00\n", dt.datetime(2025, 10, 1, 10)),
])
def test_iso_instant(spark, text, expected):
    assert one(spark, times.iso_instant_to_ntz, text) == expected


def test_iso_instant_matches_its_pattern_once(spark):
    times_read = spark.createDataFrame([("",)], "v string").select(times.iso_instant_to_ntz("v").alias("r"))
    plan = times_read._jdf.queryExecution().analyzed().toString()
    assert plan.count(r"(\d{4})-(\d{2})") == 1


@pytest.mark.parametrize("seconds, expected", [
    (1759309380, dt.datetime(2025, 10, 1, 9, 3)),
    (0, dt.datetime(1970, 1, 1)),
    (1759309380000, None),
    (None, None),
])
def test_epoch_seconds(spark, seconds, expected):
    assert one(spark, times.epoch_seconds_to_ntz, seconds, "bigint") == expected


def test_run_hour():
    assert times.parse_run_hour("20251001T093015") == dt.datetime(2025, 10, 1, 9)
    for bad in ["2025-10-01T09", "20251301T090000", "None", "", None]:
        with pytest.raises(ValueError):
            times.parse_run_hour(bad)


def test_path_parts(spark):
    df = spark.createDataFrame([
        ("s3a://b/raw/openaq/2025/10/01/09/123.json",),
        ("s3a://b/raw/openaq/123.json",),
        ("s3a://b/raw/openaq/2025/10/1/9/77.json",),
        ("s3a://b/raw/openaq/2025/13/01/09/abc.json",),
    ], "p string")
    rows = df.select(*paths.path_parts("p", "openaq"), paths.path_hour("p", "openaq").alias("h"),
                     paths.station_digits("p").alias("s")).collect()
    assert tuple(rows[0]) == ("2025", "10", "01", "09", dt.datetime(2025, 10, 1, 9), "123")
    assert tuple(rows[1]) == ("", "", "", "", None, "123")
    assert tuple(rows[2]) == ("2025", "10", "", "", None, "77")
    assert tuple(rows[3]) == ("2025", "13", "01", "09", None, "")


def test_sensor_status(spark):
    w = dt.datetime(2025, 10, 1, 9, 3)
    df = spark.createDataFrame([
        (dt.datetime(2025, 9, 30, 9, 3), w),
        (dt.datetime(2025, 9, 30, 9, 2, 59), w),
        (None, w),
        (dt.datetime(2020, 1, 1), None),
    ], "m timestamp_ntz, w timestamp_ntz")
    got = [r[0] for r in df.select(cleaning.sensor_status("m", "w")).collect()]
    assert got == ["active", "inactive", "active", "active"]


@pytest.mark.parametrize("kelvin, celsius", [
    (283.155, 10.01), (280.005, 6.86), (273.145, -0.01), (268.145, -5.01), (290.465, 17.32),
    (None, None),
])
def test_kelvin_to_celsius_rounds_in_decimal(spark, kelvin, celsius):
    assert one(spark, cleaning.kelvin_to_celsius, kelvin, "double") == celsius


@pytest.mark.parametrize("value, rounded", [
    (51.50005, 51.5001), (-0.12345, -0.1235), (53.4808, 53.4808), (None, None),
])
def test_round_coordinate(spark, value, rounded):
    assert one(spark, cleaning.round_coordinate, value, "double") == rounded


@pytest.mark.parametrize("name, category", [
    ("pm25", "pollutant"), ("no", "pollutant"), ("temperature", "weather"),
    ("um003", "particle_count"), ("co", "other"), ("PM25", "other"), (" o3", "other"),
    (None, "other"),
])
def test_parameter_category(spark, name, category):
    assert one(spark, cleaning.parameter_category, name) == category


def test_kelvin_offset_is_exact():
    assert cleaning.KELVIN_OFFSET == Decimal("273.15")
