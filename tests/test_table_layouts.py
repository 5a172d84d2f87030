"""Streams read a landing table stored as one file and one stored as a folder of files alike."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from aerostar import schemas
from aerostar.plans import queries as q
from tests import fixture
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same tables twice: each as one file, and each as a folder of two files."""
    readings, weather, catalog = fixture.tables(spark)
    # Made up for the test: a station that reports long after the others, and a broken weather text.
    late = [(5, "s3a://lake/raw/openaq/2025/10/01/20/101.json", fixture.LANDED + dt.timedelta(hours=11), [])]
    broken = [(14, "s3a://lake/raw/weather/2025/10/01/10/102.json", fixture.LANDED, "{")]
    tables = {"reading_docs": readings.union(spark.createDataFrame(late, schemas.READING_DOCS)),
              "weather_docs": weather.union(spark.createDataFrame(broken, schemas.WEATHER_DOCS)),
              "station_catalog": catalog}
    root = tmp_path_factory.mktemp("layouts")
    (root / "files").mkdir()
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), root / "files" / f"{name}.parquet")
        rows.repartition(2).write.parquet(f"{root}/folders/{name}.parquet")
    return f"{root}/files", f"{root}/folders"


@pytest.mark.parametrize("query", [q.stream_freshness_alerts, q.stream_hourly_counts, q.stream_latest_conditions, q.stream_quarantine])
def test_stream_reads_both_layouts(spark, layouts, query):
    from_file, from_folder = (query(spark, folder).collect() for folder in layouts)
    assert from_file and not diff_rows(from_folder, from_file)
