"""Live monitors of the reading feed and the per-landing quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions.paths import path_hour, station_id_from_path
from aerostar.operators.inventory import reading_failures, weather_failures
from aerostar.operators.joins import sized_side
from aerostar.operators.landing import current_files
from aerostar.session import stored
from aerostar.sources.warehouse import Warehouse
from aerostar.streaming.sources import LandingSource, run_until_caught_up

HOUR_KEY = "hour_key"


def _hour_key(c) -> F.Column:
    return F.coalesce(F.date_format(c, "yyyyMMddHH"), F.lit("none"))


def hourly_counts(docs: DataFrame) -> DataFrame:
    """Per path hour: current files, stations, readings and NULL values."""
    return _hourly(current_files(docs))


def _hourly(files: DataFrame) -> DataFrame:
    per_file = files.select(
        path_hour("source_path", "openaq").alias("path_hour"),
        F.size(F.coalesce("results", F.array())).alias("n"),
        F.aggregate(F.coalesce("results", F.array()), F.lit(0),
                    lambda acc, e: acc + F.when(e["value"].isNull(), 1).otherwise(0))
        .alias("nulls"),
        F.transform(F.coalesce("results", F.array()), lambda e: e["locationsId"]).alias("ids"))
    stations = (per_file.select("path_hour", F.explode("ids").alias("sid"))
                .groupBy(F.col("path_hour").alias("ph"))
                .agg(F.count_distinct("sid").cast("bigint").alias("stations")))
    counts = (per_file.groupBy("path_hour")
              .agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                   F.sum("n").cast("bigint").alias("readings"),
                   F.sum("nulls").cast("bigint").alias("null_values")))
    cond = counts["path_hour"].eqNullSafe(stations["ph"])
    return (counts.join(stations, cond, "left")
            .select("path_hour", "files",
                    F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
                    "readings", "null_values"))


def stream_hourly_counts(spark: SparkSession, readings: LandingSource, out: str,
                         checkpoint: str) -> None:
    """Maintain per-hour counters: each batch recounts the hours it touched."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        hours = sized_side(batch.select(HOUR_KEY).distinct())
        docs = readings.batch(spark)
        keyed = docs.withColumn(HOUR_KEY, _hour_key(path_hour("source_path", "openaq")))
        touched = keyed.join(hours, HOUR_KEY, "left_semi").select(*docs.columns)
        counts = _hourly(current_files(touched)).withColumn(HOUR_KEY, _hour_key("path_hour"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(HOUR_KEY).parquet(out))

    stream = readings.stream(spark).select(
        _hour_key(path_hour("source_path", "openaq")).alias(HOUR_KEY))
    query = (stream.writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop(HOUR_KEY)


def stream_latest_values(spark: SparkSession, readings: LandingSource, wh: Warehouse,
                         name: str, checkpoint: str) -> None:
    """Latest value of every (station, sensor) pair by landing time.

    A streaming aggregation keeps one state row per pair: the maximum of
    (landed_at, doc_id, first position in the document) with the element's
    value attached. Each trigger publishes the complete, small result.
    """
    elems = (readings.stream(spark)
             .select("doc_id", "source_path", "landed_at", F.posexplode("results").alias("pos", "r"))
             .where(F.col("r.locationsId").isNotNull() & F.col("r.sensorsId").isNotNull()))
    latest = (elems.groupBy(F.col("r.locationsId").alias("station_id"),
                            F.col("r.sensorsId").alias("sensor_id"))
              .agg(F.max(F.struct("landed_at", "doc_id", (-F.col("pos")).alias("order"),
                                  F.col("r.value").alias("value"),
                                  F.col("r.datetime.utc").alias("measurement_time"),
                                  "source_path")).alias("m"))
              .select("station_id", "sensor_id", "m.value", "m.measurement_time",
                      "m.landed_at", "m.source_path"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(name, batch)

    query = (latest.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)


def stream_freshness_alerts(spark: SparkSession, readings: LandingSource, wh: Warehouse,
                            name: str, checkpoint: str, silent_hours: float = 3) -> None:
    """Stations silent for more than ``silent_hours`` behind the feed's latest landing.

    The state is one row per station (its last landing); the feed's latest
    landing is the maximum over those rows, so the wall clock plays no part.
    """
    last = (readings.stream(spark)
            .select(station_id_from_path("source_path").alias("station_id"), "landed_at")
            .groupBy("station_id").agg(F.max("landed_at").alias("last_landed_at")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Files without a station still count for the feed's latest landing.
        feed_latest = batch.select(F.max("last_landed_at")).scalar()
        batch = batch.where(F.col("station_id").isNotNull())
        silent = F.floor((F.unix_micros(feed_latest) - F.unix_micros("last_landed_at")) / 1e6)
        alerts = (batch.where(F.col("last_landed_at")
                              < feed_latest - F.make_dt_interval(
                                  F.lit(0), F.lit(0), F.lit(0), F.lit(float(silent_hours) * 3600)))
                  .select("station_id", "last_landed_at", silent.cast("bigint").alias("silent_s")))
        wh.replace(name, alerts)

    query = (last.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_until_caught_up(query)


QUARANTINE = "feed string, doc_id bigint, source_path string, landed_at timestamp, reason string, landed_day date"


def stream_quarantine(spark: SparkSession, readings: LandingSource, weather: LandingSource,
                      sink: str, checkpoint: str) -> None:
    """Quarantine bad landings as they arrive, in any order, each failed rule once.

    Each landing is judged alone. Copies of a landing share its ``doc_id`` and
    landing time, so a batch is compared with the stored rows of its own landing
    days only. A batch that is run again after a restart adds nothing.
    """
    def failures(source: LandingSource, feed: str) -> DataFrame:
        judged = (reading_failures if feed == "openaq" else weather_failures)(source.stream(spark))
        return judged.select(F.lit(feed).alias("feed"), "doc_id", "source_path", "landed_at", "reason",
                             F.to_date("landed_at").alias("landed_day"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        key = ["landed_day", "feed", "doc_id", "reason"]
        fresh = stored(batch.dropDuplicates(key), "failures")
        fresh.limit(0).write.mode("ignore").partitionBy("landed_day").parquet(sink)
        days = fresh.select("landed_day").distinct()
        known = spark.read.schema(QUARANTINE).parquet(sink).join(F.broadcast(days), "landed_day", "left_semi")
        (fresh.join(known, key, "left_anti").select(*fresh.columns)
         .write.mode("append").partitionBy("landed_day").parquet(sink))

    both = failures(readings, "openaq").unionByName(failures(weather, "weather"))
    query = (both.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(sink).drop("landed_day")
