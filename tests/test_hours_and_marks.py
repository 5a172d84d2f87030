"""What an hourly run reads and rewrites: touched hours, stored marks and merged partitions."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.operators import staging
from aerostar.sources.hourly_zone import HourlyZone
from aerostar.sources.warehouse import Warehouse
from tests import fixture
from tests.compare import diff_rows

PARTS = schemas.PARTITION_COLUMNS


def files_of(wh, name):
    return set(wh.table(name).inputFiles())


def test_adding_a_batch_again_leaves_no_copies(spark, tmp_path):
    docs, bodies, _ = fixture.tables(spark)
    zone = HourlyZone(str(tmp_path))
    for _ in range(2):
        zone.add(docs, "openaq", "0")
        zone.add(bodies.limit(0), "weather", "0")
    assert not diff_rows(zone.read(spark, "openaq").collect(), docs.collect())
    assert zone.read(spark, "weather").count() == 0
    hour = spark.createDataFrame([("2025", "10", "01", "10")], PARTS)
    assert {row.doc_id for row in zone.read(spark, "openaq", hour).collect()} == {3, 4}


def test_marks_follow_the_rows(spark, tmp_path):
    wh = Warehouse(spark, "marks_test", str(tmp_path / "wh"))

    def rows(*hours):
        return spark.createDataFrame([(h, h and dt.datetime(2025, 10, 1, h)) for h in hours], "n int, at timestamp_ntz")

    assert wh.mark("t", "at") is None
    wh.append("t", rows(None), marked="at")
    assert wh._stored_mark(wh._current("t"), "at") == "" and wh.mark("t", "at") is None
    wh.append("t", rows(5, 3), marked="at")
    wh.append("t", rows(4), marked="at")
    assert wh._stored_mark(wh._current("t"), "at") == "2025-10-01T05:00:00"
    failing = rows(9).withColumn("n", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(PySparkException):
        wh.append("t", failing, marked="at")
    assert wh._stored_mark(wh._current("t"), "at") is None and wh.mark("t", "at") == dt.datetime(2025, 10, 1, 5)
    wh.append("t", rows(7))
    assert wh.mark("t", "at") == dt.datetime(2025, 10, 1, 7)
