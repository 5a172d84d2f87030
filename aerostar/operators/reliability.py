"""Reliability of stations and sensors over days and weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions.paths import path_hour, station_id_from_path
from aerostar.operators.landing import current_files, decode_weather_body
from aerostar.session import stored

# Landed files that one task compares or counts, however many there are.
TASK_FILES = 1 << 17


def station_uptime(reading_docs: DataFrame, weather_docs: DataFrame) -> DataFrame:
    """Per station and day, the hours in which both feeds delivered, and the station's rank.

    An hour is up if the station has a current reading file and a current
    weather file whose body holds an object ``current``. Every day on which any
    station delivered counts from the station's own first day on. The station
    with the lowest uptime over all its days has rank 1.
    """
    # Paths take little room in a shuffle and much in memory, so tasks are sized by their files.
    reading_tasks, weather_tasks = (1 + docs.count() // TASK_FILES for docs in (reading_docs, weather_docs))

    def hours(docs: DataFrame, feed: str, up, tasks: int) -> DataFrame:
        # Texts are judged before files are compared, so none is sorted or shuffled.
        judged = docs.select("source_path", "landed_at", "doc_id", up.alias("up"))
        return current_files(judged.repartition(tasks, "source_path")).select(
            station_id_from_path("source_path").cast("bigint").alias("station_id"),
            path_hour("source_path", feed).alias("hour"), F.lit(feed).alias("feed"), "up")

    files = (hours(reading_docs, "openaq", F.lit(True), reading_tasks)
             .union(hours(weather_docs, "weather", decode_weather_body("body")["has_current"], weather_tasks))
             .where("station_id is not null and hour is not null")
             .repartition(reading_tasks + weather_tasks, "station_id"))
    per_day = stored(files.groupBy("station_id", "hour")
                     .agg((F.count_if(F.col("up") & (F.col("feed") == "openaq")) > 0).alias("read"),
                          (F.count_if(F.col("up") & (F.col("feed") == "weather")) > 0).alias("seen"))
                     .groupBy("station_id", F.to_date("hour").alias("day"))
                     .agg(F.count_if(F.col("read") & F.col("seen")).alias("up_hours")), "station_days")
    # One entry per calendar day, whatever the number of stations.
    days = [row.day for row in per_day.select("day").distinct().collect()]
    calendar = F.array(*map(F.lit, days)).cast("array<date>")
    all_days = per_day.groupBy("station_id").agg(F.min("day").alias("first"), F.sum("up_hours").alias("total")).select(
        "station_id", "total", F.filter(calendar, lambda day: day >= F.col("first")).alias("days"))
    stations = all_days.withColumn("station_uptime", F.col("total") / (24 * F.size("days")))
    # Ranks come from the number of stations at each distinct uptime.
    below = Window.orderBy("station_uptime").rowsBetween(Window.unboundedPreceding, -1)
    ranks = stations.groupBy("station_uptime").agg(F.count("*").alias("n")).select(
        "station_uptime", (1 + F.coalesce(F.sum("n").over(below), F.lit(0))).alias("station_rank"))
    return (stations.join(ranks, "station_uptime")
            .select("station_id", F.explode("days").alias("day"), "station_uptime", "station_rank")
            .join(per_day, ["station_id", "day"], "left")
            .select("station_id", "day", F.coalesce("up_hours", F.lit(0)).alias("up_hours"),
                    (F.coalesce("up_hours", F.lit(0)) / 24).alias("uptime"), "station_uptime", "station_rank"))


def sensor_value_drift(history: DataFrame) -> DataFrame:
    """Per sensor and week, how its median moved against the station's other sensors.

    A measurement reported several times counts by its latest report. The gap to
    the median of the other sensors' weekly medians cancels what all of them
    saw; ``drift`` is its change since the sensor's last week with a gap.
    """
    usable = history.where(
        "parameter_name is not null and measured_at is not null and value is not null "
        "and not isnan(value) and abs(value) < double('infinity')")
    latest = (usable.groupBy("station_id", "sensor_id", "measured_at")
              .agg(F.max_by(F.struct("parameter_name", "units", "value"),
                            F.struct("ingested_at", "reading_id")).alias("m"))
              .select("station_id", "sensor_id", "measured_at", "m.*"))
    group = ["station_id", "parameter_name", "units", "week"]
    weekly = (latest.withColumn("week", F.date_trunc("week", "measured_at").cast("date"))
              .groupBy(*group, "sensor_id")
              .agg(F.count("*").alias("readings"), F.median("value").alias("median_value")))
    peers = F.collect_list(F.struct("median_value", "sensor_id")).over(Window.partitionBy(*group))
    others = F.transform(F.filter(F.sort_array("peers"), lambda p: p.sensor_id != F.col("sensor_id")),
                         lambda p: p.median_value)
    n = F.size("others")
    middle = (F.get("others", F.floor((n - 1) / 2).cast("int")) + F.get("others", F.floor(n / 2).cast("int"))) / 2
    before = (Window.partitionBy("station_id", "sensor_id", "parameter_name", "units").orderBy("week")
              .rowsBetween(Window.unboundedPreceding, -1))
    gap = F.col("median_value") - F.col("peer_median")
    return (weekly.withColumn("peers", peers).withColumn("others", others)
            .withColumn("peer_median", F.when(n > 0, middle)).withColumn("gap", gap)
            .withColumn("drift", F.col("gap") - F.last("gap", ignorenulls=True).over(before))
            .select("station_id", "sensor_id", "parameter_name", "units", "week", "readings", "median_value",
                    "peer_median", F.round("gap", 6).alias("peer_gap"), F.round("drift", 6).alias("drift")))
