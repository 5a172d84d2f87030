"""Files that land late, are rewritten or hold odd bodies, on a small made-up landing zone."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from aerostar import schemas
from aerostar.operators.joins import sized_side
from aerostar.streaming.sources import LandingSource
from tests import fixture


def _sources(run):
    return (LandingSource(f"{run}/r", schemas.READING_DOCS), LandingSource(f"{run}/w", schemas.WEATHER_DOCS))


def test_join_sides_follow_the_data(spark, tmp_path):
    path = str(tmp_path / "side")
    for rows in (3, 5):
        spark.range(rows).write.mode("overwrite").parquet(path)
        assert sized_side(spark.read.parquet(path)).count() == rows
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
