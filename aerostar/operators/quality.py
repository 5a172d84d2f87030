"""Data tests on the star schema, their violating rows, and related audits.

Each test returns its violating rows and passes when there are none. The
nine declared tests are: not-null and unique on both dimension keys, not-null
and relationships on the fact's station and sensor ids, and not-null on the
fact's measurement time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar import schemas
from aerostar.operators.joins import sized_side
from aerostar.operators.models import Star

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "failures", "passed"]

NOT_NULL_TESTS = [
    ("dim_station", "station_id"),
    ("dim_sensor", "sensor_id"),
    ("fact_air_quality", "station_id"),
    ("fact_air_quality", "sensor_id"),
    ("fact_air_quality", "parameter_measurement_time"),
]
UNIQUE_TESTS = [("dim_station", "station_id"), ("dim_sensor", "sensor_id")]
RELATIONSHIP_TESTS = [("station_id", "dim_station"), ("sensor_id", "dim_sensor")]


def _tables(star: Star) -> dict[str, DataFrame]:
    return {"dim_station": star.dim_station, "dim_sensor": star.dim_sensor,
            "fact_air_quality": star.fact}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` held by more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
            .where(F.col("n_records") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent ``field`` value."""
    keys = sized_side(parent.select(F.col(field).alias(column)).distinct())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def _dimension_checks(dim: DataFrame, table: str, column: str) -> DataFrame:
    """not_null and unique failures of one dimension key in one pass."""
    per_key = dim.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    counts = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).alias("unique"))
    return counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         F.explode(F.array(
                             F.struct(F.lit("not_null").alias("check_name"),
                                      F.col("not_null").cast("bigint").alias("failures")),
                             F.struct(F.lit("unique").alias("check_name"),
                                      F.col("unique").cast("bigint").alias("failures")))).alias("c"))


def _fact_checks(star: Star) -> DataFrame:
    """The fact's five tests from one scan of the fact.

    Each dimension's distinct keys are joined to the fact with a marker
    column; a non-NULL fact key whose marker stays NULL has no parent.
    """
    fact = star.fact.select("station_id", "sensor_id", "parameter_measurement_time")
    for column, parent in (("station_id", star.dim_station), ("sensor_id", star.dim_sensor)):
        keys = sized_side(parent.select(column).where(F.col(column).isNotNull())
                                    .distinct().withColumn(f"has_{column}", F.lit(True)))
        fact = fact.join(keys, column, "left")
    orphan = {c: F.col(c).isNotNull() & F.col(f"has_{c}").isNull()
              for c in ("station_id", "sensor_id")}
    tests = [("station_id", "not_null", F.col("station_id").isNull()),
             ("station_id", "relationships", orphan["station_id"]),
             ("sensor_id", "not_null", F.col("sensor_id").isNull()),
             ("sensor_id", "relationships", orphan["sensor_id"]),
             ("parameter_measurement_time", "not_null",
              F.col("parameter_measurement_time").isNull())]
    counts = fact.agg(*[F.count_if(cond).cast("bigint").alias(f"{col}:{check}")
                        for col, check, cond in tests])
    return counts.select(F.lit("fact_air_quality").alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(check).alias("check_name"),
                 F.col(f"`{col}:{check}`").alias("failures"))
        for col, check, _ in tests])).alias("c")).select("table_name", "c.column_name",
                                                         "c.check_name", "c.failures")


def run_checks(star: Star) -> DataFrame:
    """The nine declared tests as (table, column, check, failures, passed).

    Each dimension is aggregated once and the fact is scanned once.
    """
    dims = (_dimension_checks(star.dim_station, "dim_station", "station_id")
            .unionByName(_dimension_checks(star.dim_sensor, "dim_sensor", "sensor_id"))
            .select("table_name", "column_name", "c.check_name", "c.failures"))
    return (dims.unionByName(_fact_checks(star))
            .withColumn("passed", F.col("failures") == 0)
            .select(*CHECK_COLUMNS))


def not_null_violations(star: Star) -> DataFrame:
    """One row per row and not-null test it fails."""
    tables = _tables(star)
    parts = []
    for table, column in NOT_NULL_TESTS:
        df = check_not_null(tables[table], column)
        if table == "fact_air_quality":
            cols = [F.col(c) for c in ("station_id", "sensor_id", "weather_timestamp",
                                       "ingestion_time")]
        else:
            own = "station_id" if table == "dim_station" else "sensor_id"
            cols = [F.col(own) if c == own else F.lit(None).cast(t)
                    for c, t in (("station_id", "string"), ("sensor_id", "string"),
                                 ("weather_timestamp", "timestamp_ntz"),
                                 ("ingestion_time", "timestamp_ntz"))]
        names = ["station_id", "sensor_id", "weather_timestamp", "ingestion_time"]
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                               *[c.alias(n) for c, n in zip(cols, names)]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_violations(star: Star) -> DataFrame:
    """Dimension key values held by more than one dimension row."""
    tables = _tables(star)
    parts = [check_unique(tables[t], c).select(F.lit(t).alias("table_name"),
                                               F.lit(c).alias("column_name"),
                                               F.col(c).alias("key_value"), "n_records")
             for t, c in UNIQUE_TESTS]
    return parts[0].unionByName(parts[1])


def relationship_violations(fact: DataFrame, dim_station: DataFrame,
                            dim_sensor: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL station or sensor id has no dimension row."""
    out = None
    for column, parent in (("station_id", dim_station), ("sensor_id", dim_sensor)):
        part = check_relationship(fact, column, parent, column).select(
            F.lit(column).alias("column_name"), "station_id", "sensor_id",
            "weather_timestamp", "ingestion_time")
        out = part if out is None else out.unionByName(part)
    return out


def fact_key_duplicates(fact: DataFrame) -> DataFrame:
    """(station, sensor, weather time) keys held by more than one fact row.

    Rows are first collapsed to distinct full rows with their counts, so the
    second aggregation sees each distinct row once.
    """
    key = schemas.FACT_KEY
    full = (fact.where(F.col("station_id").isNotNull() & F.col("sensor_id").isNotNull()
                       & F.col("weather_timestamp").isNotNull())
            .groupBy(*schemas.columns(schemas.FACT)).agg(F.count(F.lit(1)).alias("n")))
    return (full.groupBy(*key)
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("rows") > 1))


def station_attribute_conflicts(dim_station: DataFrame) -> DataFrame:
    """Stations with more than one dimension row: names and positions seen."""
    return (dim_station.where(F.col("station_id").isNotNull()).groupBy("station_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("variants"),
                 F.array_sort(F.collect_set("station_name")).alias("names"),
                 F.bool_or(F.col("station_name").isNull()).alias("has_null_name"),
                 F.count_distinct(F.struct("latitude", "longitude")).cast("bigint")
                 .alias("positions"))
            .where(F.col("variants") > 1))


def dedupe_staging(staging: DataFrame) -> DataFrame:
    """One row per distinct staging row with the number of its copies."""
    cols = schemas.columns(schemas.STAGING_TABLE)
    return staging.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
