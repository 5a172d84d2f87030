"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.operators import staging
from aerostar.plans.tables import open_tables
from aerostar.streaming import monitors
from aerostar.streaming.sources import LandingSource


def _land_in_chunks(df, folder, chunks):
    """Write a landing table as numbered files in landing order."""
    ordered = df.withColumn("_n", F.row_number().over(Window.orderBy("landed_at", "doc_id")))
    total = ordered.count()
    size = -(-total // chunks)
    for i in range(chunks):
        part = ordered.where((F.col("_n") > i * size) & (F.col("_n") <= (i + 1) * size))
        part.drop("_n").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def test_latest_values_by_landing_time(spark, data_dir):
    from aerostar.sources.warehouse import Warehouse
    t = open_tables(spark, str(data_dir / "sf0.001"))
    run = tempfile.mkdtemp(prefix="stream-latest-")
    wh = Warehouse(spark, "stream_latest_test", f"{run}/wh")
    readings = LandingSource(str(data_dir / "sf0.001"), schemas.READING_DOCS,
                             "reading_docs.parquet")
    monitors.stream_latest_values(spark, readings, wh, "latest", f"{run}/checkpoint")
    got = {(r.station_id, r.sensor_id): r.value for r in wh.table("latest").collect()}
    elems = (t.reading_docs.select("doc_id", "landed_at", F.posexplode("results"))
             .where(F.col("col.locationsId").isNotNull() & F.col("col.sensorsId").isNotNull()))
    w = Window.partitionBy("col.locationsId", "col.sensorsId").orderBy(
        F.col("landed_at").desc(), F.col("doc_id").desc(), F.col("pos"))
    brute = {(r.col.locationsId, r.col.sensorsId): r.col.value
             for r in elems.withColumn("k", F.row_number().over(w)).where("k = 1").collect()}
    assert got == brute
