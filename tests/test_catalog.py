"""The station sample is exact-size and independent of partitioning."""

from __future__ import annotations

import hashlib

from aerostar.operators import catalog
from aerostar.plans.tables import open_tables


def test_sample_is_repeatable_and_exact(spark, data_dir):
    cat = open_tables(spark, str(data_dir / "sf0.01")).station_catalog
    one = [r.id for r in catalog.sample_stations(cat, n=5, seed=7).collect()]
    two = [r.id for r in catalog.sample_stations(cat.repartition(7), n=5, seed=7).collect()]
    assert sorted(one) == sorted(two)
    candidates = {r.id for r in cat.where("country_id = 79").select("id").collect()}
    brute = sorted(candidates, key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))
    assert sorted(one) == sorted(brute[:5])
    everything = catalog.sample_stations(cat, n=10**6).count()
    assert everything == len(candidates)
