"""Session helpers: time zone and the shared folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

# Files of folders that one task writes side by side.
OPEN_FILES = 64
# Folders that ``stored`` made within the innermost ``passing_tables``.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All feed times are UTC; pin the session zone so dates and casts agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and stream checkpoints.

    This is the session's ``spark.checkpoint.dir``, which every executor can
    reach. Only a local session, whose executors run on this machine, may leave
    it unset and gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = _local_root()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


@lru_cache(maxsize=1)
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="aerostar-")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this run."""
    return f"{shared_root(spark)}/aerostar/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps start from the files, so a lost executor costs one read, and
    Spark knows the table's size in bytes when it picks a join.
    """
    spark = df.sparkSession
    folder = new_workspace(spark, name)
    if (passing := _passing.get()) is not None:
        passing.append(folder)
    path = f"{folder}/{name}"
    # The written table replaces the shuffles that led to it, so their files can go at once.
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that ``stored`` writes within the ``with`` when it ends.

    Gives a ``stored`` for results, whose tables stay. Nothing else may be read afterwards.
    """
    outer, made = _passing.get(), []

    def lasting(df: DataFrame, name: str) -> DataFrame:
        inner = _passing.set(outer)
        try:
            return stored(df, name)
        finally:
            _passing.reset(inner)

    before = _passing.set(made)
    try:
        yield lasting
    finally:
        _passing.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def foldered(df: DataFrame, columns: list[str], dealt: bool = False) -> Iterator[DataFrame]:
    """``df`` dealt out for a write that is partitioned by ``columns``, to be done within the ``with``.

    Each folder is written by one task, or by several if it is large. Small tasks
    aren't merged: opening the files of many folders takes longer than filling them.
    ``dealt`` says that the rows come from files that are foldered alike, so they
    stay in their tasks. A task has several folders' files open at once and sorts its
    rows only if it meets more than OPEN_FILES of them.
    """
    with (setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
          setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))):
        yield df if dealt else df.hint("rebalance", *columns)
