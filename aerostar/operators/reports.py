"""Report queries over the star schema.

Reports read the fact with *conformed* attributes: one station row and one
sensor row per key (see ``models.conformed_*``), so the joins never multiply
fact rows. Those attribute sides are bounded by the number of stations and
sensors, counted, and broadcast; the fact is never shuffled for a join.
Reference times (``as_of``) default to the newest ingestion hour in the data,
never the wall clock, and are evaluated once as scalar subqueries.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.functions.times import epoch_seconds, seconds_between
from aerostar.operators.joins import sized_side
from aerostar.operators.models import Star

WEATHER_FIELDS = ["temperature", "apparent_temperature", "humidity", "pressure", "dew_point",
                  "uvi", "clouds", "wind_speed", "wind_deg", "wind_gust"]

# Daily-mean limits in µg/m³ per parameter name.
DEFAULT_LIMITS = {"pm25": 15.0, "pm10": 45.0, "no2": 25.0, "o3": 100.0, "so2": 40.0}
LIMIT_UNITS = "µg/m³"

# Eight-point compass sectors of 45 degrees, starting with north.
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

# Tie-break of "newest row": each column descending, NULLs lowest.
NEWEST_ORDER = ["ingestion_time", "weather_timestamp", "parameter_measurement_time",
                "parameter_value"]


def _as_of(fact: DataFrame, as_of: _dt.datetime | None) -> Column:
    if as_of is not None:
        return F.lit(as_of).cast("timestamp_ntz")
    return fact.select(F.max("ingestion_time")).scalar()


def _sensors(star: Star) -> DataFrame:
    return sized_side(star.sensors())


def _stations(star: Star) -> DataFrame:
    return sized_side(star.stations())


def active_pollutant_rows(star: Star) -> DataFrame:
    """Active fact rows of pollutant sensors with ids, hour and value present.

    Adds the sensor's conformed ``parameter_name`` and ``units``.
    """
    sensors = (_sensors(star).where(F.col("parameter_category") == "pollutant")
               .select("sensor_id", "parameter_name", "units"))
    rows = star.fact.where((F.col("sensor_status") == "active")
                           & F.col("station_id").isNotNull() & F.col("sensor_id").isNotNull()
                           & F.col("ingestion_time").isNotNull()
                           & F.col("parameter_value").isNotNull())
    return rows.join(sensors, "sensor_id", "inner")


def newest_rows(fact: DataFrame) -> DataFrame:
    """The newest fact row of every (station_id, sensor_id) pair with both ids.

    Planned as a per-pair top-1 with a partial limit before the shuffle, so a
    pair with many rows sends one row per map task.
    """
    w = Window.partitionBy("station_id", "sensor_id").orderBy(
        *[F.col(c).desc_nulls_last() for c in NEWEST_ORDER])
    return (fact.where(F.col("station_id").isNotNull() & F.col("sensor_id").isNotNull())
            .withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n"))


def latest_conditions(star: Star) -> DataFrame:
    """Newest reading, status and weather per station and sensor, with names."""
    latest = newest_rows(star.fact)
    return (latest
            .join(_stations(star).select("station_id", "station_name", "latitude", "longitude"),
                  "station_id", "left")
            .join(_sensors(star).select("sensor_id", "parameter_name", "units"),
                  "sensor_id", "left")
            .select("station_id", "sensor_id", "station_name", "latitude", "longitude",
                    "parameter_name", "units", "parameter_value", "parameter_measurement_time",
                    "sensor_status", "temperature", "apparent_temperature", "humidity",
                    "wind_speed", "weather_timestamp", "ingestion_time"))


def pollutants_last_24h(star: Star, as_of: _dt.datetime | None = None) -> DataFrame:
    """Per station, pollutant and unit: active readings in (as_of - 24h, as_of]."""
    end = _as_of(star.fact, as_of)
    sensors = (_sensors(star).where(F.col("parameter_category") == "pollutant")
               .select("sensor_id", "parameter_name", "units"))
    rows = star.fact.where((F.col("sensor_status") == "active")
                           & F.col("station_id").isNotNull()
                           & F.col("parameter_value").isNotNull()
                           & (F.col("ingestion_time") > end - F.expr("INTERVAL 24 HOURS"))
                           & (F.col("ingestion_time") <= end))
    agg = (rows.join(sensors, "sensor_id", "inner")
           .groupBy("station_id", "parameter_name", "units")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.avg("parameter_value").alias("mean_value"),
                F.min("parameter_value").alias("min_value"),
                F.max("parameter_value").alias("max_value")))
    return (agg.join(_stations(star).select("station_id", "station_name"), "station_id", "left")
            .select("station_id", "station_name", "parameter_name", "units",
                    F.col("readings").cast("bigint").alias("readings"),
                    "mean_value", "min_value", "max_value"))


def pearson(x: str, y: str) -> Column:
    """Sample Pearson coefficient of rows with both values; NULL with under two such rows or zero variance."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    vx, vy = F.var_samp(F.when(both, F.col(x))), F.var_samp(F.when(both, F.col(y)))
    r = F.try_divide(F.covar_samp(x, y), F.sqrt(vx * vy))
    ok = (F.count_if(both) >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def weather_correlation(star: Star) -> DataFrame:
    """Pearson correlation of each pollutant with each weather measure.

    All measures are aggregated side by side in one pass over the fact; only the
    few result rows are turned into one row per measure.
    """
    rows = star.fact.where((F.col("sensor_status") == "active") & F.col("parameter_value").isNotNull()).join(
        _sensors(star).where(F.col("parameter_category") == "pollutant")
        .select("sensor_id", "parameter_name", "units"), "sensor_id", "inner")
    per_measure = [F.struct(F.lit(m).alias("measure"), F.count(m).alias("pairs"),
                            pearson("parameter_value", m).alias("correlation")) for m in WEATHER_FIELDS]
    return (rows.groupBy("parameter_name", "units").agg(F.array(*per_measure).alias("measures"))
            .select("parameter_name", "units", F.inline("measures")).where("pairs > 0"))


def ingestion_delay(star: Star) -> DataFrame:
    """Per station: mean and max whole seconds from measurement to weather time."""
    rows = star.fact.where(F.col("station_id").isNotNull()
                           & F.col("parameter_measurement_time").isNotNull()
                           & F.col("weather_timestamp").isNotNull())
    delay = seconds_between("parameter_measurement_time", "weather_timestamp")
    agg = (rows.select("station_id", delay.alias("d"))
           .groupBy("station_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                F.avg("d").alias("mean_delay_s"),
                F.max("d").cast("bigint").alias("max_delay_s"),
                F.count_if(F.col("d") > 86400).cast("bigint").alias("stale_readings")))
    return (agg.join(_stations(star).select("station_id", "station_name"), "station_id", "left")
            .select("station_id", "station_name", "readings", "mean_delay_s",
                    "max_delay_s", "stale_readings"))


def _status_counts(fact: DataFrame) -> DataFrame:
    return (newest_rows(fact).groupBy("station_id")
            .agg(F.count_if(F.col("sensor_status") == "active").cast("bigint")
                 .alias("active_sensors"),
                 F.count_if(F.col("sensor_status") == "inactive").cast("bigint")
                 .alias("inactive_sensors")))


def active_sensors(star: Star) -> DataFrame:
    """Per station: sensors whose newest row is active or inactive, and the total."""
    counts = _status_counts(star.fact)
    return (counts.join(_stations(star).select("station_id", "station_name"),
                        "station_id", "left")
            .select("station_id", "station_name", "active_sensors", "inactive_sensors",
                    (F.col("active_sensors") + F.col("inactive_sensors"))
                    .alias("total_sensors")))


def data_freshness(star: Star, as_of: _dt.datetime | None = None) -> DataFrame:
    """Per station: last ingestion, measurement and weather time, and their ages."""
    end = _as_of(star.fact, as_of)
    agg = (star.fact.where(F.col("station_id").isNotNull()).groupBy("station_id")
           .agg(F.max("ingestion_time").alias("last_ingestion_time"),
                F.max("parameter_measurement_time").alias("last_measurement_time"),
                F.max("weather_timestamp").alias("last_weather_time")))
    return (agg.join(_stations(star).select("station_id", "station_name"), "station_id", "left")
            .select("station_id", "station_name", "last_ingestion_time",
                    "last_measurement_time", "last_weather_time",
                    seconds_between("last_ingestion_time", end).alias("ingestion_age_s"),
                    seconds_between("last_measurement_time", end).alias("measurement_age_s")))


def station_health(star: Star) -> DataFrame:
    """Sensor status counts, mean delay and freshness in one row per station."""
    end = _as_of(star.fact, None)
    delay = F.when(F.col("parameter_measurement_time").isNotNull()
                   & F.col("weather_timestamp").isNotNull(),
                   seconds_between("parameter_measurement_time", "weather_timestamp"))
    per_station = (star.fact.where(F.col("station_id").isNotNull()).groupBy("station_id")
                   .agg(F.avg(delay).alias("mean_delay_s"),
                        F.max("ingestion_time").alias("last_ingestion_time")))
    return (per_station
            .join(_status_counts(star.fact), "station_id", "left")
            .join(_stations(star).select("station_id", "station_name"), "station_id", "left")
            .select("station_id", "station_name",
                    F.coalesce("active_sensors", F.lit(0)).cast("bigint").alias("active_sensors"),
                    F.coalesce("inactive_sensors", F.lit(0)).cast("bigint")
                    .alias("inactive_sensors"),
                    "mean_delay_s", "last_ingestion_time",
                    seconds_between("last_ingestion_time", end).alias("ingestion_age_s")))


def hourly_pollutant_summary(star: Star) -> DataFrame:
    """Per ingestion hour and pollutant: stations, sensors, readings, mean, max."""
    sensors = (_sensors(star).where(F.col("parameter_category") == "pollutant")
               .select("sensor_id", "parameter_name", "units"))
    rows = star.fact.where((F.col("sensor_status") == "active")
                           & F.col("parameter_value").isNotNull()
                           & F.col("ingestion_time").isNotNull()).join(sensors, "sensor_id")
    return (rows.groupBy("ingestion_time", "parameter_name", "units")
            .agg(F.count_distinct("station_id").cast("bigint").alias("stations"),
                 F.count_distinct("sensor_id").cast("bigint").alias("sensors"),
                 F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.avg("parameter_value").alias("mean_value"),
                 F.max("parameter_value").alias("max_value")))


def pollutant_summary(star: Star) -> DataFrame:
    """Per parameter: stations, sensors, readings, share active, mean, time span."""
    sensors = _sensors(star).select("sensor_id", "parameter_name", "units", "parameter_category")
    rows = star.fact.where(F.col("sensor_id").isNotNull()).join(sensors, "sensor_id", "left")
    named = F.col("parameter_name").isNotNull()
    grouped = rows.select(
        F.when(named, F.col("parameter_category")).otherwise(F.lit("other"))
        .alias("parameter_category"),
        F.when(named, F.col("parameter_name")).alias("parameter_name"),
        F.when(named, F.col("units")).alias("units"),
        "station_id", "sensor_id", "sensor_status", "parameter_value", "ingestion_time")
    active = F.col("sensor_status") == "active"
    return (grouped.groupBy("parameter_category", "parameter_name", "units")
            .agg(F.count_distinct("station_id").cast("bigint").alias("stations"),
                 F.count_distinct("sensor_id").cast("bigint").alias("sensors"),
                 F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.count_if(active).cast("bigint").alias("active_readings"),
                 F.avg(F.when(active, F.col("parameter_value"))).alias("mean_active_value"),
                 F.min("ingestion_time").alias("first_ingestion"),
                 F.max("ingestion_time").alias("last_ingestion")))


def area_summary(star: Star, cell_degrees: float = 1.0) -> DataFrame:
    """Active pollutant readings per latitude/longitude grid cell."""
    g = float(cell_degrees)
    stations = (_stations(star).where(F.col("latitude").isNotNull()
                                      & F.col("longitude").isNotNull())
                .select("station_id",
                        (F.floor(F.col("latitude") / g) * g).cast("double").alias("cell_lat"),
                        (F.floor(F.col("longitude") / g) * g).cast("double").alias("cell_lon")))
    sensors = (_sensors(star).where(F.col("parameter_category") == "pollutant")
               .select("sensor_id", "parameter_name", "units"))
    rows = (star.fact.where((F.col("sensor_status") == "active")
                            & F.col("parameter_value").isNotNull())
            .join(sensors, "sensor_id").join(stations, "station_id"))
    return (rows.groupBy("cell_lat", "cell_lon", "parameter_name", "units")
            .agg(F.count_distinct("station_id").cast("bigint").alias("stations"),
                 F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.avg("parameter_value").alias("mean_value"),
                 F.max("parameter_value").alias("max_value")))


def rolling_24h_mean(star: Star) -> DataFrame:
    """Trailing 24-hour mean per active pollutant sensor at each reported hour.

    Rows are first reduced to one row per sensor and hour (count and sum),
    so the window partitions hold at most one row per hour of history.
    """
    hourly = (active_pollutant_rows(star)
              .groupBy("station_id", "sensor_id", "ingestion_time")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("parameter_value").alias("s")))
    w = (Window.partitionBy("station_id", "sensor_id")
         .orderBy(epoch_seconds("ingestion_time")).rangeBetween(-(24 * 3600 - 1), 0))
    return hourly.select("station_id", "sensor_id", "ingestion_time",
                         F.sum("n").over(w).cast("bigint").alias("readings_24h"),
                         (F.sum("s").over(w) / F.sum("n").over(w)).alias("mean_24h"))


def top_polluted_stations(star: Star, parameter: str = "pm25", k: int = 10,
                          as_of: _dt.datetime | None = None) -> DataFrame:
    """The k (station, unit) groups with the highest mean of one pollutant in 24h."""
    end = _as_of(star.fact, as_of)
    rows = active_pollutant_rows(star).where(
        (F.col("parameter_name") == parameter)
        & (F.col("ingestion_time") > end - F.expr("INTERVAL 24 HOURS"))
        & (F.col("ingestion_time") <= end))
    order = [F.col("mean_value").desc(), F.col("station_id").asc(), F.col("units").asc_nulls_first()]
    top = (rows.groupBy("station_id", "units")
           .agg(F.avg("parameter_value").alias("mean_value"),
                F.count(F.lit(1)).cast("bigint").alias("readings"))
           .orderBy(*order).limit(int(k)))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(_stations(star).select("station_id", "station_name"),
                        "station_id", "left")
            .select("rank", "station_id", "station_name", "units", "mean_value", "readings"))


def wind_sector(deg) -> Column:
    """Eight-point compass sector of a direction in degrees (N covers 337.5-22.5)."""
    d = F.col(deg) if isinstance(deg, str) else deg
    idx = F.floor(F.pmod(d + F.lit(22.5), F.lit(360.0)) / 45).cast("int")
    return F.element_at(F.array(*[F.lit(s) for s in SECTORS]), idx + 1)


def pollution_by_wind_sector(star: Star) -> DataFrame:
    """Mean active pollutant reading per pollutant and wind sector."""
    rows = active_pollutant_rows(star).where(F.col("wind_deg").isNotNull())
    return (rows.withColumn("sector", wind_sector("wind_deg"))
            .groupBy("parameter_name", "units", "sector")
            .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.avg("parameter_value").alias("mean_value"),
                 F.avg("wind_speed").alias("mean_wind_speed")))


def inactive_episodes(star: Star) -> DataFrame:
    """Maximal runs of consecutive reported hours in which a sensor was inactive.

    Rows are reduced to one per sensor and hour; an hour is inactive when all
    its rows are. Consecutive inactive hours share ``hour_index - position``.
    """
    hours = (star.fact.where(F.col("station_id").isNotNull() & F.col("sensor_id").isNotNull()
                             & F.col("ingestion_time").isNotNull())
             .groupBy("station_id", "sensor_id", "ingestion_time")
             .agg(F.bool_and(F.col("sensor_status") == "inactive").alias("inactive"))
             .where("inactive"))
    w = Window.partitionBy("station_id", "sensor_id").orderBy("ingestion_time")
    islands = hours.select(
        "station_id", "sensor_id", "ingestion_time",
        (F.floor(epoch_seconds("ingestion_time") / 3600) - F.row_number().over(w)).alias("grp"))
    return (islands.groupBy("station_id", "sensor_id", "grp")
            .agg(F.min("ingestion_time").alias("start_hour"),
                 F.max("ingestion_time").alias("end_hour"),
                 F.count(F.lit(1)).cast("bigint").alias("hours"))
            .drop("grp"))


def daily_pollutant_summary(star: Star) -> DataFrame:
    """Per day, station and pollutant: readings, hours reporting, mean, min, max."""
    rows = active_pollutant_rows(star).withColumn("day", F.to_date("ingestion_time"))
    return (rows.groupBy("day", "station_id", "parameter_name", "units")
            .agg(F.count(F.lit(1)).cast("bigint").alias("readings"),
                 F.count_distinct("ingestion_time").cast("bigint").alias("hours_reporting"),
                 F.avg("parameter_value").alias("mean_value"),
                 F.min("parameter_value").alias("min_value"),
                 F.max("parameter_value").alias("max_value")))


def threshold_exceedances(star: Star, limits: dict[str, float] | None = None) -> DataFrame:
    """Station-days whose daily mean of a pollutant is strictly above its limit."""
    limits = DEFAULT_LIMITS if limits is None else limits
    limit_map = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
    rows = (active_pollutant_rows(star)
            .where(F.col("parameter_name").isin(*limits.keys())
                   & (F.col("units") == LIMIT_UNITS))
            .withColumn("day", F.to_date("ingestion_time")))
    daily = (rows.groupBy("day", "station_id", "parameter_name")
             .agg(F.avg("parameter_value").alias("daily_mean"),
                  F.count(F.lit(1)).cast("bigint").alias("readings"))
             .withColumn("limit_value", F.element_at(limit_map, F.col("parameter_name"))))
    return (daily.where(F.col("daily_mean") > F.col("limit_value"))
            .select("day", "station_id", "parameter_name", "daily_mean", "limit_value",
                    "readings"))


def weather_daily_summary(star: Star) -> DataFrame:
    """Daily weather per station from de-duplicated observations."""
    obs = (star.fact.where(F.col("station_id").isNotNull()
                           & F.col("weather_timestamp").isNotNull())
           .select("station_id", "weather_timestamp", "temperature", "apparent_temperature",
                   "humidity", "wind_speed").distinct())
    return (obs.withColumn("day", F.to_date("weather_timestamp"))
            .groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("observations"),
                 F.avg("temperature").alias("mean_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.avg("humidity").alias("mean_humidity"),
                 F.max("wind_speed").alias("max_wind_speed")))


def temperature_cross_check(star: Star) -> DataFrame:
    """Station temperature sensors against the weather feed's temperature."""
    sensors = (_sensors(star).where(F.col("parameter_name") == "temperature")
               .select("sensor_id"))
    rows = (star.fact.where((F.col("sensor_status") == "active")
                            & F.col("station_id").isNotNull()
                            & F.col("parameter_value").isNotNull()
                            & F.col("temperature").isNotNull())
            .join(sensors, "sensor_id")
            .withColumn("diff", F.col("parameter_value") - F.col("temperature")))
    return (rows.groupBy("station_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("pairs"),
                 F.avg("diff").alias("mean_diff"),
                 F.avg(F.abs("diff")).alias("mean_abs_diff"),
                 F.max(F.abs("diff")).alias("max_abs_diff")))


def stale_sensors(star: Star) -> DataFrame:
    """Pairs whose newest row is inactive, with how often the old time repeats."""
    newest = newest_rows(star.fact).where(F.col("sensor_status") == "inactive")
    repeats = (star.fact.where(F.col("station_id").isNotNull() & F.col("sensor_id").isNotNull())
               .groupBy("station_id", "sensor_id", "parameter_measurement_time")
               .agg(F.count(F.lit(1)).cast("bigint").alias("repeated_rows"))
               .withColumnRenamed("parameter_measurement_time", "pmt"))
    cond = ((newest["station_id"] == repeats["station_id"])
            & (newest["sensor_id"] == repeats["sensor_id"])
            & newest["parameter_measurement_time"].eqNullSafe(repeats["pmt"]))
    return (newest.join(repeats, cond, "left")
            .select(newest["station_id"], newest["sensor_id"],
                    F.col("parameter_measurement_time").alias("last_measurement_time"),
                    F.col("parameter_value").alias("last_value"),
                    F.col("ingestion_time").alias("last_ingestion_time"),
                    seconds_between("parameter_measurement_time", "weather_timestamp")
                    .alias("age_s"),
                    "repeated_rows"))


def approx_pollutant_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of active pollutant readings per station.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so no
    group is ever gathered whole; with ``accuracy`` 10000 the rank error is
    at most n/10000, and every returned value is one of the group's values.
    """
    q = F.percentile_approx("parameter_value", [0.5, 0.9, 0.99], accuracy)
    return (active_pollutant_rows(star)
            .groupBy("station_id", "parameter_name", "units")
            .agg(F.count(F.lit(1)).cast("bigint").alias("readings"), q.alias("q"))
            .select("station_id", "parameter_name", "units", "readings",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
