"""Join sides whose size Spark knows before it plans the join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerostar.session import stored


def sized_side(df: DataFrame) -> DataFrame:
    """``df`` as a small stored table, computed from the data as they are now.

    Spark broadcasts such a side if its bytes are under the session's limit and
    shuffles both sides otherwise. Nothing stays cached, so a later call sees
    later data.
    """
    return stored(df, "join_side")
