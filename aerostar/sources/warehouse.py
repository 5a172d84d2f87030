"""Warehouse tables in a catalog namespace.

Tables that are rebuilt or merged are written as a new physical version and
published by re-pointing a view, so readers switch to the new contents in one
catalog operation and a job may read the table it is replacing. Append-only
tables (staging) are plain tables.

A table's mark, the greatest value of a column, is kept as a property of the
version that holds the rows. Every write removes it first, and only an append that
succeeded puts the new one back, so a mark that is there is always right; one
that isn't is found again by a scan.
"""

from __future__ import annotations

import datetime as _dt
import re
from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostar.session import foldered, setting


class Warehouse:
    """A namespace of warehouse tables stored under ``location``."""

    def __init__(self, spark: SparkSession, namespace: str, location: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"bad namespace name {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.location = location
        self.ensure()

    def ensure(self) -> None:
        """Create the namespace if it is absent."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{where}")

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def _versions(self, name: str) -> list[int]:
        pat = re.compile(rf"{re.escape(name)}__v(\d+)$")
        out = []
        for t in self.spark.catalog.listTables(self.namespace):
            m = pat.match(t.name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def _current(self, name: str) -> str | None:
        """The physical table that ``name`` shows, None if there is none."""
        versions = self._versions(name)
        return self.qualified(f"{name}__v{versions[-1]}") if versions else None

    def _stored_mark(self, physical: str, column: str) -> str | None:
        """The mark's text, '' for a table without any value; None if it isn't stored."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {physical}").collect()
        return {row["key"]: row["value"] for row in rows}.get(f"mark.{column}")

    def _forget_marks(self, physical: str) -> None:
        for row in self.spark.sql(f"SHOW TBLPROPERTIES {physical}").collect():
            if row["key"].startswith("mark."):
                self.spark.sql(f"ALTER TABLE {physical} UNSET TBLPROPERTIES ('{row['key']}')")

    def _store_mark(self, physical: str, column: str, value: _dt.datetime | None) -> None:
        text = value.isoformat() if value else ""
        self.spark.sql(f"ALTER TABLE {physical} SET TBLPROPERTIES ('mark.{column}' = '{text}')")

    def mark(self, name: str, column: str) -> _dt.datetime | None:
        """Greatest value of a time column; None for an absent or empty table or one without values.

        Read from the table's properties; the rows are scanned only after a
        write that didn't keep the mark.
        """
        physical = self._current(name)
        if physical is None:
            return None
        text = self._stored_mark(physical, column)
        if text is not None:
            return _dt.datetime.fromisoformat(text) if text else None
        value = self.spark.table(physical).agg(F.max(column)).first()[0]
        self._store_mark(physical, column, value)
        return value

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None, dealt: bool = False) -> DataFrame:
        """Publish ``df`` as the new contents of ``name``.

        The rows are written to a fresh version table first; the view named
        ``name`` is re-pointed only after that write succeeded, so a failed
        run leaves the previous contents in place. Here and below, ``dealt`` rows
        come from files with the same partitions and aren't shuffled.
        """
        versions = self._versions(name)
        version = (versions[-1] + 1) if versions else 1
        physical = self.qualified(f"{name}__v{version}")
        if partition_by:
            with foldered(df, partition_by, dealt) as rows:
                rows.write.mode("errorifexists").format("parquet").partitionBy(*partition_by).saveAsTable(physical)
        else:
            df.write.mode("errorifexists").format("parquet").saveAsTable(physical)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {physical}")
        return self.table(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None, marked: str | None = None,
               dealt: bool = False) -> int:
        """Append rows without de-duplication and return how many were added.

        The row count and, if ``marked`` names a column, its greatest value are
        observed during the write itself, so no second pass over the input is
        needed and the table's mark moves on with its rows. A table that does not
        exist yet is created.
        """
        before = self.mark(name, marked) if marked else None
        if self._current(name) is None:
            self.replace(name, df.limit(0), partition_by)
        physical = self._current(name)
        self._forget_marks(physical)
        obs = Observation(f"append_{name}")
        greatest = F.max(marked) if marked else F.lit(None)
        rows = df.select(*self.spark.table(physical).columns)
        with foldered(rows, partition_by, dealt) if partition_by else nullcontext(rows) as rows:
            # Observed last: Spark drops what comes before a shuffle that turns out empty.
            rows.observe(obs, F.count(F.lit(1)).alias("rows"), greatest.alias("greatest")).write.insertInto(physical)
        if marked:
            values = [value for value in (before, obs.get.get("greatest")) if value is not None]
            self._store_mark(physical, marked, max(values, default=None))
        return int(obs.get.get("rows", 0))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str], dealt: bool = False) -> None:
        """Replace only the partitions present in ``df`` of the current version."""
        physical = self._current(name)
        if physical is None:
            self.replace(name, df, partition_by, dealt)
            return
        self._forget_marks(physical)
        cols = self.spark.table(physical).columns
        # The rows' own session decides: a streaming batch has another one than the warehouse.
        with (setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
              foldered(df.select(*cols), partition_by, dealt) as rows):
            rows.write.mode("overwrite").insertInto(physical)

    def clear_partition(self, name: str, values: dict) -> None:
        """Leave one partition of the current version without rows, if the table exists."""
        physical = self._current(name)
        if physical is None:
            return
        self._forget_marks(physical)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in self.spark.table(physical).schema if f.name not in values)
        # An empty value is stored as NULL, as partition folders can't be named ''.
        where = ", ".join(f"`{name}` = " + (f"'{value}'" if value not in ("", None) else "NULL")
                          for name, value in values.items())
        self.spark.sql(f"INSERT OVERWRITE TABLE {physical} PARTITION ({where}) SELECT {nothing} WHERE false")
