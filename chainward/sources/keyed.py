"""A keyed Parquet table with atomic, versioned upserts.

Parquet cannot update rows in place, so each merge writes a complete new
version ``v=<n>`` next to the old ones; the write job's commit marker makes it
current.  A stopped merge leaves an uncommitted folder that readers ignore, so
rerunning a load neither loses nor doubles rows.  Old versions are kept for
readers that are still using them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class KeyedTable:
    """Rows unique on ``key``; :meth:`upsert` replaces rows by key, :meth:`replace_groups` by group."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], schema: T.StructType | None):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.schema = schema

    def _versions(self) -> tuple[list[int], list[int]]:
        fs, p, jvm = _fs(self.spark, self.root)
        every, committed = [], []
        if fs.exists(p):
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if name.startswith("v="):
                    n = int(name[2:])
                    every.append(n)
                    if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{status.getPath().toString()}/_SUCCESS")):
                        committed.append(n)
        return sorted(every), sorted(committed)

    def version(self) -> int | None:
        committed = self._versions()[1]
        return committed[-1] if committed else None

    def current(self) -> DataFrame:
        v = self.version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reader.parquet(f"{self.root}/v={v}")

    def _write(self, rows: DataFrame) -> DataFrame:
        every = self._versions()[0]
        nxt = (every[-1] + 1) if every else 1
        cols = rows.columns if self.schema is None else [f.name for f in self.schema.fields]
        rows.select(cols).write.mode("errorifexists").parquet(f"{self.root}/v={nxt}")
        return self.current()

    def upsert(self, incoming: DataFrame) -> DataFrame:
        """Insert or replace rows by key; one incoming row per key must be given.

        When every incoming row is already present as it is, no new version is written.
        """
        if self.version() is None:
            return self._write(incoming)
        old = self.current()
        rows = incoming.select(*old.columns)
        if rows.subtract(old).limit(1).count() == 0:
            return old
        kept = old.join(incoming.select(*self.key), self.key, "left_anti")
        return self._write(kept.unionByName(rows))

    def replace_groups(self, incoming: DataFrame, groups: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Drop every row of the listed groups, then add ``incoming`` (the groups' new rows)."""
        if self.version() is None:
            return self._write(incoming)
        old = self.current()
        listed = groups.select(*group_cols).distinct()
        # Compared, then written: the new rows are computed once.
        rows = incoming.select(*old.columns).persist()
        try:
            before = old.join(listed, list(group_cols), "left_semi")
            if rows.subtract(before).limit(1).count() == 0 and before.subtract(rows).limit(1).count() == 0:
                return old
            kept = old.join(listed, list(group_cols), "left_anti")
            return self._write(kept.unionByName(rows))
        finally:
            rows.unpersist()
