"""Station uptime and sensor drift against plain Python over the same rows."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import timedelta
from statistics import median

import pytest

from aerostar.operators import reliability
from aerostar.operators.landing import current_files
from aerostar.plans import queries
from aerostar.plans.tables import open_tables
from tests import fixture


def test_uptime_equals_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    t, hours = open_tables(spark, folder), defaultdict(set)
    for feed, docs in (("openaq", t.reading_docs), ("weather", t.weather_docs)):
        current = {}
        for row in docs.collect():
            if row.source_path not in current or (current[row.source_path].landed_at, current[row.source_path].doc_id) < (
                    row.landed_at, row.doc_id):
                current[row.source_path] = row
        for path, row in current.items():
            found = re.search(rf"/{feed}/(\d{{4}}/\d\d/\d\d)/(\d\d)/.*?(\d+)\.json$", path)
            if not found:
                continue
            up = True
            if feed == "weather":
                try:
                    up = isinstance(json.loads(row.body).get("current"), dict)
                except ValueError:
                    up = False
            hours[int(found[3]), found[1].replace("/", "-")].add((feed, found[2], up))
    up = {key: len({h for f, h, ok in found if f == "openaq"} & {h for f, h, ok in found if f == "weather" and ok})
          for key, found in hours.items()}
    days = sorted({day for _, day in up})
    want = {(s, day): up.get((s, day), 0) for s in {s for s, _ in up}
            for day in days if day >= min(d for other, d in up if other == s)}
    rows = queries.station_uptime(spark, folder).collect()
    assert {(row.station_id, str(row.day)): row.up_hours for row in rows} == want and len(rows) == len(want)
    overall = {row.station_id: row.station_uptime for row in rows}
    for row in rows:
        assert row.station_rank == 1 + sum(other < row.station_uptime for other in overall.values())
        own = [n for (s, _), n in want.items() if s == row.station_id]
        assert row.station_uptime == pytest.approx(sum(own) / 24 / len(own))


def test_uptime_compares_files_without_their_texts(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(reliability, "current_files", lambda docs: compared.append(docs.columns) or current_files(docs))
    readings, weather, _ = fixture.tables(spark)
    up = {row.station_id: row.up_hours for row in reliability.station_uptime(readings, weather).collect()}
    assert up == {101: 2, 102: 1}
    assert len(compared) == 2 and not {"body", "results"} & {name for columns in compared for name in columns}


def test_uptime_tasks_hold_few_files_however_many_there_are(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(reliability, "TASK_FILES", 2, raising=False)
    monkeypatch.setattr(reliability, "current_files", lambda docs: tasks.append(docs.rdd.getNumPartitions()) or current_files(docs))
    readings, weather, _ = fixture.tables(spark)
    up = {row.station_id: row.up_hours for row in reliability.station_uptime(readings, weather).collect()}
    assert up == {101: 2, 102: 1}
    assert tasks == [1 + docs.count() // 2 for docs in (readings, weather)] and min(tasks) > 1


def test_drift_equals_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    latest = {}
    for row in spark.read.parquet(f"{folder}/sensor_history.parquet").collect():
        if row.parameter_name is None or row.measured_at is None or row.value is None or not math.isfinite(row.value):
            continue
        key = row.station_id, row.sensor_id, row.measured_at
        if key not in latest or (latest[key].ingested_at, latest[key].reading_id) < (row.ingested_at, row.reading_id):
            latest[key] = row
    values = defaultdict(list)
    for row in latest.values():
        day = row.measured_at.date()
        values[row.station_id, row.parameter_name, row.units, day - timedelta(day.weekday()), row.sensor_id].append(row.value)
    medians, gaps, want = {key: median(v) for key, v in values.items()}, {}, {}
    for key in sorted(medians, key=lambda k: k[3]):
        others = [m for k, m in medians.items() if k[:4] == key[:4] and k[4] != key[4]]
        gap = medians[key] - median(others) if others else None
        sensor = key[:3] + key[4:]
        drift = gap - gaps[sensor] if gap is not None and sensor in gaps else None
        if gap is not None:
            gaps[sensor] = gap
        want[key] = (len(values[key]), medians[key], gap, drift)
    rows = queries.sensor_value_drift(spark, folder).collect()
    assert len(rows) == len(want)
    for row in rows:
        n, middle, gap, drift = want[row.station_id, row.parameter_name, row.units, row.week, row.sensor_id]
        assert row.readings == n and row.median_value == pytest.approx(middle)
        assert row.peer_gap == (None if gap is None else pytest.approx(gap, abs=2e-6))
        assert row.drift == (None if drift is None else pytest.approx(drift, abs=2e-6))
