"""Streaming and batch readers of a landing folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass
class LandingSource:
    """Landed documents of one feed: a folder of Parquet files and a file glob.

    Files are found in all subfolders, since landing zones are foldered by
    hour; in a stream each new file is processed exactly once.
    """

    folder: str
    schema: StructType
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = (spark.readStream.schema(self.schema).option("pathGlobFilter", self.glob)
                  .option("recursiveFileLookup", True))
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)

    def batch(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(self.schema).option("pathGlobFilter", self.glob)
                .option("recursiveFileLookup", True).parquet(self.folder))


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
