"""Merging LSN spans that touch into unbroken ones, for histories of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.operators.ordered import slice_by_order, sliced_max_before


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``, one row for each unbroken stretch of closed spans that share an LSN.

    ``spans`` have ``from_lsn``, ``end`` (a struct that begins with ``lsn``, the
    span's last one) and ``base`` (a struct that begins with ``lsn``, or NULL).
    A stretch keeps its lowest ``from_lsn``, highest ``end`` and lowest
    ``base``, so merged spans can be merged again with others.
    """
    starts = spans.groupBy(*keys, "from_lsn").agg(F.max("end").alias("end"), F.min("base").alias("base"))
    sliced = slice_by_order(starts, keys, [F.col("from_lsn").asc()])
    reached = sliced_max_before(sliced, keys, ["from_lsn"], "end.lsn", "_reached")
    apart = F.col("_reached").isNull() | (F.col("_reached") < F.col("from_lsn"))
    opened = sliced_max_before(reached.withColumn("_opens", F.when(apart, F.col("from_lsn"))), keys, ["from_lsn"], "_opens", "_opened")
    stretch = opened.withColumn("_stretch", F.coalesce("_opens", "_opened"))
    merged = stretch.groupBy(*keys, "_stretch").agg(F.max("end").alias("end"), F.min("base").alias("base"))
    return merged.withColumnRenamed("_stretch", "from_lsn")
