"""aerostar: an hourly air-quality lake expressed as Spark DataFrame jobs.

Landed reading and weather documents are flattened, joined and written as
hour-partitioned Parquet, loaded into a warehouse staging table, modelled into
a star schema (base, station and sensor dimensions, fact), checked with nine
data tests, and summarised by report queries. Every step is a function from
DataFrames to a DataFrame so that it runs unchanged in batch jobs and inside
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
