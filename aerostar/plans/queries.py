"""Named queries over a folder holding the lake's input tables.

Each function takes a session and the folder, runs one job of the lake over
the whole tables and returns its result as a DataFrame. Jobs whose output is
a stored table write it under the session's shared folder (a fresh,
run-specific location) and return the stored contents.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions.times import parse_run_hour
from aerostar.operators import flatten, landing, models, reports, staging
from aerostar.operators.enrich import WEATHER_VALUES
from aerostar.operators.enrich import attach_sensors as _attach_sensors
from aerostar.operators.enrich import attach_weather as _attach_weather
from aerostar.plans.tables import open_tables
from aerostar.session import ensure_utc, new_workspace, stored
from aerostar.schemas import PARTITION_COLUMNS
from aerostar.sources.warehouse import Warehouse

# Parameters of the example runs: the hour refreshed by a single-hour run and
# the ingestion-hour cutoff that splits staging into "already stored" rows and
# newer ones for the incremental jobs.
EXAMPLE_RUN_HOUR = "20251001T090000"
PRIOR_CUTOFF = _dt.datetime(2025, 9, 29)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    location = new_workspace(spark, name)
    namespace = "aq_" + location.rsplit("-", 1)[-1]
    return Warehouse(spark, namespace, location)


def _star(spark: SparkSession, sf_dir: str) -> models.Star:
    return models.build_star(open_tables(spark, sf_dir).staging)[1]


# Landing zone -------------------------------------------------------------

def current_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed and path: the landing that replaced the others, hour and station."""
    t = open_tables(spark, sf_dir)
    return landing.current_documents(t.reading_docs, t.weather_docs)


def flatten_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current reading files unnested to one row per sensor reading."""
    return flatten.flatten_readings(open_tables(spark, sf_dir).reading_docs)


def flatten_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current weather files decoded to the ten measures and observation time."""
    return flatten.flatten_weather(open_tables(spark, sf_dir).weather_docs)


def flatten_catalog_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The station catalog unnested to one row per listed sensor."""
    return flatten.flatten_catalog_sensors(open_tables(spark, sf_dir).station_catalog)


def attach_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flattened readings with catalog metadata; unlisted sensors keep NULLs."""
    t = open_tables(spark, sf_dir)
    joined = _attach_sensors(flatten.flatten_readings(t.reading_docs),
                             flatten.flatten_catalog_sensors(t.station_catalog))
    return joined.select("doc_id", "station_id", "sensor_id", "value", "measurement_time",
                         "year", "month", "day", "hour", "station_name", "parameter_name",
                         "units", "display_name")


def attach_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flattened readings with the same station-hour's weather file."""
    t = open_tables(spark, sf_dir)
    joined = _attach_weather(flatten.flatten_readings(t.reading_docs),
                             flatten.flatten_weather(t.weather_docs))
    return joined.select("doc_id", "station_id", "sensor_id", "value", "measurement_time",
                         "year", "month", "day", "hour", *WEATHER_VALUES)


# Staging -----------------------------------------------------------------


def load_staging(spark: SparkSession, sf_dir: str, run_hour: str | None = None) -> DataFrame:
    """Append staged rows (one hour, or all) to the warehouse staging table."""
    hour = parse_run_hour(run_hour) if run_hour else None
    t = open_tables(spark, sf_dir)
    wh = _warehouse(spark, "load")
    wh.append("stg_air_quality", t.staging)
    staged = staging.stage(t.reading_docs, t.weather_docs, t.station_catalog, hour)
    wh.append("stg_air_quality", staging.load_rows(staged))
    return wh.table("stg_air_quality")


# Star schema -------------------------------------------------------------

def base_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the cleaned base table from the whole staging table."""
    base = models.build_base(open_tables(spark, sf_dir).staging)
    return _warehouse(spark, "base").replace("base_air_quality", base)


def fact_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the fact table, one row per base row."""
    fact = models.build_fact(models.build_base(open_tables(spark, sf_dir).staging))
    return _warehouse(spark, "fact").replace("fact_air_quality", fact)


def dim_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the station dimension: distinct station attribute tuples."""
    base = models.build_base(open_tables(spark, sf_dir).staging)
    return _warehouse(spark, "dims").replace("dim_station", models.build_dim_station(base))


def dim_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the sensor dimension: distinct attribute tuples of reporting sensors."""
    base = models.build_base(open_tables(spark, sf_dir).staging)
    return _warehouse(spark, "dims").replace("dim_sensor", models.build_dim_sensor(base))


def conformed_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one station row per key, preferring named rows, for fan-out-free joins."""
    star = _star(spark, sf_dir)
    return _warehouse(spark, "dims").replace("conformed_station", star.stations())


# Reports -----------------------------------------------------------------

def latest_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest reading, status and weather per station and sensor."""
    return reports.latest_conditions(_star(spark, sf_dir))


def pollutants_last_24h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station and pollutant over the last 24 hours: count, mean, min, max."""
    return reports.pollutants_last_24h(_star(spark, sf_dir))


def weather_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of each pollutant with each weather measure."""
    return reports.weather_correlation(_star(spark, sf_dir))


def ingestion_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station: mean and maximum seconds from measurement to observation."""
    return reports.ingestion_delay(_star(spark, sf_dir))


def active_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station: sensors currently active and inactive."""
    return reports.active_sensors(_star(spark, sf_dir))


def data_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station: last arrival and measurement, and their age."""
    return reports.data_freshness(_star(spark, sf_dir))


def station_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station: status counts, mean delay and freshness in one row."""
    return reports.station_health(_star(spark, sf_dir))


def hourly_pollutant_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per ingestion hour and pollutant: stations, sensors, readings, mean, max."""
    return reports.hourly_pollutant_summary(_star(spark, sf_dir))


def pollutant_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per parameter: coverage, reading counts, share active and mean."""
    return reports.pollutant_summary(_star(spark, sf_dir))


def area_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active pollutant readings per one-degree grid cell."""
    return reports.area_summary(_star(spark, sf_dir))


def rolling_24h_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailing 24-hour mean per active pollutant sensor at each reported hour."""
    return reports.rolling_24h_mean(_star(spark, sf_dir))


def top_polluted_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten stations with the highest 24-hour mean PM2.5."""
    return reports.top_polluted_stations(_star(spark, sf_dir))


def pollution_by_wind_sector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean active pollutant reading per pollutant and wind sector."""
    return reports.pollution_by_wind_sector(_star(spark, sf_dir))


def inactive_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outage history: runs of consecutive inactive hours per sensor."""
    return reports.inactive_episodes(_star(spark, sf_dir))


def daily_pollutant_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily statistics per station and pollutant."""
    return reports.daily_pollutant_summary(_star(spark, sf_dir))


def neighbour_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily pollutant means against the median of stations within 50 km."""
    from aerostar.operators import nearest
    star = _star(spark, sf_dir)
    return nearest.neighbour_comparison(reports.daily_pollutant_summary(star), star.stations())


def measurement_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every measurement once, with the weather observed nearest to it in time."""
    from aerostar.operators import nearest
    t = open_tables(spark, sf_dir)
    return nearest.measurement_weather(t.reading_docs, t.weather_docs)


def threshold_exceedances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Station-days whose daily pollutant mean exceeds its limit."""
    return reports.threshold_exceedances(_star(spark, sf_dir))


def weather_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily weather per station from de-duplicated observations."""
    return reports.weather_daily_summary(_star(spark, sf_dir))


def temperature_cross_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature sensors against the weather feed's temperature, per station."""
    return reports.temperature_cross_check(_star(spark, sf_dir))


def stale_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sensors whose newest row is inactive: the feed repeats an old measurement."""
    return reports.stale_sensors(_star(spark, sf_dir))


def approx_pollutant_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of active pollutant readings per station."""
    return reports.approx_pollutant_quantiles(_star(spark, sf_dir))


# Star schema checks -------------------------------------------------------

def _before(staging_rows: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Staging rows whose ingestion hour (year, month, day, hour) is before ``cutoff``."""
    from aerostar.functions.times import ingestion_time as _ingestion_time
    hour = _ingestion_time(*[F.col(p).try_cast("int") for p in ("year", "month", "day", "hour")])
    return staging_rows.where(hour < F.lit(cutoff).cast("timestamp_ntz"))


def quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nine data tests on the stored star and report each result."""
    from aerostar.operators import quality
    star = _star(spark, sf_dir)
    wh = _warehouse(spark, "star")
    stored = models.Star(wh.replace("fact_air_quality", star.fact),
                         wh.replace("dim_station", star.dim_station),
                         wh.replace("dim_sensor", star.dim_sensor))
    return wh.replace("data_checks", quality.run_checks(stored))


def not_null_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows failing the not-null tests on dimension keys and fact columns."""
    from aerostar.operators import quality
    return quality.not_null_violations(_star(spark, sf_dir))


def unique_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dimension key values held by more than one dimension row."""
    from aerostar.operators import quality
    return quality.unique_violations(_star(spark, sf_dir))


def relationship_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows whose ids are missing from the previous run's dimensions."""
    from aerostar.operators import quality
    stg = open_tables(spark, sf_dir).staging
    prior_base = models.build_base(_before(stg, PRIOR_CUTOFF))
    fact = models.build_fact(models.build_base(stg))
    return quality.relationship_violations(fact, models.build_dim_station(prior_base),
                                           models.build_dim_sensor(prior_base))


def fact_key_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(station, sensor, weather time) keys held by more than one fact row."""
    from aerostar.operators import quality
    return quality.fact_key_duplicates(_star(spark, sf_dir).fact)


def station_attribute_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stations whose dimension rows disagree on name or position."""
    from aerostar.operators import quality
    return quality.station_attribute_conflicts(_star(spark, sf_dir).dim_station)


def dedupe_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the staging table with repeated rows collapsed and counted."""
    from aerostar.operators import quality
    rows = quality.dedupe_staging(open_tables(spark, sf_dir).staging)
    return _warehouse(spark, "dedupe").replace("stg_air_quality_dedup", rows)


# Incremental maintenance --------------------------------------------------

def high_water_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored base and fact marks and the stored fact row count."""
    stg = _before(open_tables(spark, sf_dir).staging, PRIOR_CUTOFF)
    base = models.build_base(stg)
    fact = models.build_fact(base)
    return spark.range(1).select(
        base.select(F.max("weather_timestamp")).scalar().alias("base_mark"),
        fact.select(F.max("weather_timestamp")).scalar().alias("fact_mark"),
        fact.select(F.count(F.lit(1))).scalar().cast("bigint").alias("stored_rows"))


UPSERT_BATCH_START = _dt.datetime(2025, 9, 28, 12)


# End-to-end refresh -------------------------------------------------------


def _staged_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = open_tables(spark, sf_dir)
    return stored(staging.stage(t.reading_docs, t.weather_docs, t.station_catalog), "staged")


# Landing zone audits ------------------------------------------------------


def station_uptime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of hours with both feeds per station and day, to rank unreliable stations."""
    from aerostar.operators import reliability
    ensure_utc(spark)
    t = open_tables(spark, sf_dir)
    return reliability.station_uptime(t.reading_docs, t.weather_docs)


def sensor_value_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly median of each sensor against its station's other sensors, and its change."""
    from aerostar.operators import reliability
    ensure_utc(spark)
    return reliability.sensor_value_drift(spark.read.parquet(f"{sf_dir}/sensor_history.parquet"))


# Station catalog ----------------------------------------------------------

def country_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per station of a country's catalog pages."""
    from aerostar.operators import catalog
    return catalog.country_catalog(open_tables(spark, sf_dir).station_catalog)


def pollable_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog stations with usable (present, non-zero) coordinates."""
    from aerostar.operators import catalog
    return catalog.pollable_stations(open_tables(spark, sf_dir).station_catalog)


def station_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a repeatable sample of 20 stations as one JSON array document."""
    from aerostar.operators import catalog
    from aerostar.sources.landing import read_stations
    from aerostar.sources.sample import write_station_sample
    sample = catalog.sample_stations(open_tables(spark, sf_dir).station_catalog)
    path = new_workspace(spark, "station_sample")
    write_station_sample(sample, path)
    return read_stations(spark, path)


def parameter_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog parameter names that differ from a known name only by case or spaces."""
    from aerostar.operators import catalog
    return catalog.parameter_name_variants(open_tables(spark, sf_dir).station_catalog)


def duplicate_catalog_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog listings that name one sensor more than once."""
    from aerostar.operators import catalog
    return catalog.duplicate_catalog_sensors(open_tables(spark, sf_dir).station_catalog)


def unknown_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reporting sensors missing from their station's catalog entry."""
    from aerostar.operators import catalog
    t = open_tables(spark, sf_dir)
    return catalog.unknown_sensors(t.reading_docs, t.station_catalog)


# Streaming ----------------------------------------------------------------

def _landing_sources(sf_dir: str):
    from aerostar import schemas
    from aerostar.streaming.sources import LandingSource
    return (LandingSource(f"{sf_dir}/reading_docs.parquet", schemas.READING_DOCS),
            LandingSource(f"{sf_dir}/weather_docs.parquet", schemas.WEATHER_DOCS))


def stream_hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live per-hour counters of the reading feed."""
    from aerostar.streaming import monitors
    readings, _ = _landing_sources(sf_dir)
    run = new_workspace(spark, "hourly_counts")
    monitors.stream_hourly_counts(spark, readings, f"{run}/counts", f"{run}/checkpoint")
    return monitors.read_hourly_counts(spark, f"{run}/counts")


def stream_latest_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest value of every sensor, maintained as reading files land."""
    from aerostar.streaming import monitors
    readings, _ = _landing_sources(sf_dir)
    wh = _warehouse(spark, "latest_values")
    monitors.stream_latest_values(spark, readings, wh, "latest_values",
                                  new_workspace(spark, "latest_values_checkpoint"))
    return wh.table("latest_values")


def stream_freshness_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stations silent for more than three hours behind the feed's latest landing."""
    from aerostar.streaming import monitors
    readings, _ = _landing_sources(sf_dir)
    wh = _warehouse(spark, "freshness")
    monitors.stream_freshness_alerts(spark, readings, wh, "freshness_alerts",
                                     new_workspace(spark, "freshness_checkpoint"))
    return wh.table("freshness_alerts")


def stream_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine bad landings of both feeds as they arrive."""
    from aerostar.streaming import monitors
    readings, weather = _landing_sources(sf_dir)
    run = new_workspace(spark, "quarantine_stream")
    monitors.stream_quarantine(spark, readings, weather, f"{run}/sink", f"{run}/checkpoint")
    return monitors.read_quarantine(spark, f"{run}/sink")
