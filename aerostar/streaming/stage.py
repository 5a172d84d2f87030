"""Keep the staged lake table and the star current as files land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions.paths import PARTS, path_parts
from aerostar.functions.times import ingestion_time
from aerostar.operators import models, staging
from aerostar.operators.joins import sized_side
from aerostar.plans import refresh as jobs
from aerostar.plans.restage import replace_hours, restage
from aerostar.sources.hourly_zone import HourlyZone
from aerostar.sources.lake import read_staged
from aerostar.sources.warehouse import Warehouse
from aerostar.streaming.sources import LandingSource, run_until_caught_up


def landings(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Landed documents of both feeds in one table, told apart by ``feed``."""
    shared = ["doc_id", "source_path", "landed_at"]
    return (readings.select(F.lit("openaq").alias("feed"), *shared, "results")
            .unionByName(weather.select(F.lit("weather").alias("feed"), *shared, "body"), allowMissingColumns=True))


def _start(spark: SparkSession, readings: LandingSource, weather: LandingSource,
           checkpoint: str, per_batch: Callable[[DataFrame, DataFrame, DataFrame], None]) -> None:
    """Call ``per_batch`` with the hours that each batch of landings touches and with all landings of those hours.

    New documents first join those kept by hour beside the checkpoint. A batch
    therefore reads its own files and the touched hours, after a restart too.
    """
    zone = HourlyZone(f"{checkpoint.rstrip('/')}-landed")

    def add_and_call(batch: DataFrame, batch_id: int) -> None:
        touched = []
        for feed in ("openaq", "weather"):
            docs = batch.where(F.col("feed") == feed)
            zone.add(docs, feed, str(batch_id))
            touched.append(docs.select(*path_parts("source_path", feed)))
        hours = sized_side(touched[0].union(touched[1]).distinct())
        per_batch(zone.read(spark, "openaq", hours), zone.read(spark, "weather", hours), hours)

    query = (landings(readings.stream(spark), weather.stream(spark)).writeStream.foreachBatch(add_and_call)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def stream_stage(spark: SparkSession, readings: LandingSource, weather: LandingSource,
                 catalog: DataFrame, lake: str, checkpoint: str) -> None:
    """Stage newly landed files: each batch restages the hours it touched."""
    def per_batch(reading_docs: DataFrame, weather_docs: DataFrame, hours: DataFrame) -> None:
        replace_hours(restage(reading_docs, weather_docs, catalog, hours), hours, lake)

    _start(spark, readings, weather, checkpoint, per_batch)


def rebuild_hours(reading_docs: DataFrame, weather_docs: DataFrame, catalog: DataFrame,
                  hours: DataFrame, lake: str, wh: Warehouse) -> None:
    """Replace the given hour folders in the lake, staging, base and fact by what their current files give.

    No mark plays a part. Then both dimensions are rebuilt and the nine tests
    run. The fact is partitioned by ingestion hour; rows whose folders name no
    real hour share its NULL partition, which is rebuilt from the stored base
    whenever such a folder is among ``hours``.
    """
    spark = wh.spark
    emptied = replace_hours(restage(reading_docs, weather_docs, catalog, hours), hours, lake)
    staged = read_staged(spark, lake)
    loaded = staging.load_rows(staged.join(hours, PARTS, "left_semi").select(*staged.columns))
    jobs.load_hours(wh, loaded)
    whole = [F.col(part).try_cast("int").alias(part) for part in PARTS]
    for hour in emptied.collect():
        wh.clear_partition(jobs.STAGING, hour.asDict())
    for hour in emptied.select(*whole, ingestion_time(*whole).alias("at")).where("at is not null").collect():
        wh.clear_partition(jobs.BASE, {part: hour[part] for part in PARTS})
        wh.clear_partition(jobs.FACT, {"ingestion_time": hour["at"]})
    base_rows = models.build_base(loaded)
    wh.overwrite_partitions(jobs.BASE, base_rows, PARTS, dealt=True)
    fact_rows = models.build_fact(base_rows).where(F.col("ingestion_time").isNotNull())
    wh.overwrite_partitions(jobs.FACT, fact_rows, ["ingestion_time"], dealt=True)
    invalid = hours.where(ingestion_time(*[F.col(p).try_cast("int") for p in PARTS]).isNull())
    if not invalid.isEmpty():
        base = wh.table(jobs.BASE)
        undated = base.where(ingestion_time("year", "month", "day", "hour").isNull())
        wh.overwrite_partitions(jobs.FACT, models.build_fact(undated), ["ingestion_time"])
    jobs.rebuild_dimensions_and_check(wh)


def stream_refresh(spark: SparkSession, readings: LandingSource, weather: LandingSource,
                   catalog: DataFrame, lake: str, wh: Warehouse, checkpoint: str) -> None:
    """Keep the star current: each batch rebuilds the hours it touched."""
    def per_batch(reading_docs: DataFrame, weather_docs: DataFrame, hours: DataFrame) -> None:
        rebuild_hours(reading_docs, weather_docs, catalog, hours, lake, wh)

    _start(spark, readings, weather, checkpoint, per_batch)
