"""Storing the station sample as one JSON array document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_station_sample(sample: DataFrame, path: str) -> None:
    """Replace the stored sample with ``sample`` as a single JSON array.

    The sample is bounded by its requested size, so gathering it into one
    document (one task) is safe; stations are ordered by id.
    """
    doc = (sample.select(F.struct("id", "name", "coordinates", "sensors").alias("s"))
           .agg(F.sort_array(F.collect_list("s")).alias("stations"))
           .select(F.to_json("stations").alias("value")))
    doc.coalesce(1).write.mode("overwrite").text(path)
