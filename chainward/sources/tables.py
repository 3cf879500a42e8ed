"""Read catalog tables with their declared schemas.

Parquet files carry their own schema; we compare it with the declared one and
refuse to run on anything else, then read with the declared schema so Spark
never infers.  Column pruning and filter pushdown still reach the scan because
every later step is a plain DataFrame transformation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chainward.schemas import COPY_KEYS, TABLES


class SchemaMismatch(ValueError):
    """Input columns or types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, name: str = "input") -> DataFrame:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the declared columns and types."""
    got = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(c for c in want if c in got and got[c] != want[c])
    if missing or extra or wrong:
        detail = []
        if missing:
            detail.append(f"missing {missing}")
        if extra:
            detail.append(f"unexpected {extra}")
        if wrong:
            detail.append(
                "wrong types " + ", ".join(f"{c}: {got[c].simpleString()} != {want[c].simpleString()}" for c in wrong)
            )
        raise SchemaMismatch(f"{name}: " + "; ".join(detail))
    return df.select([f.name for f in expected.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema after checking the file's own."""
    expected = TABLES[name]
    path = table_path(base, name)
    found = spark.read.parquet(path)
    check_schema(found, expected, name)
    return spark.read.schema(expected).parquet(path)


def distinct_copies(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Collapse exact re-collected copies of a row, keeping ``columns`` (default: all).

    Rows that share the table's copy key are whole-row copies, so a distinct
    over the needed columns is exact.  It prunes the scan to those columns and
    runs as a hash aggregation, combined partially before the shuffle, so a row
    repeated many times costs one row per task.
    """
    if name not in COPY_KEYS:
        raise KeyError(name)
    return df.select(*(columns or df.columns)).distinct()
