"""Ordered scans inside groups of any size.

Numbering rows per database, or looking at the previous log of a database,
is a window in SQL.  A window partitioned by database puts each database in
one task, and one database may hold a large share of a fleet's history.  These
helpers range-partition the whole sort order instead, so a large group spans
many slices; each slice is scanned with ordinary windows, and a small summary
per (slice, group) carries counts, last rows or maxima from earlier slices.
Only groups that lie in several slices need one, and a slice shares at most
two groups with its neighbours, so the summaries are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainward.session import materialize, slice_count

SLICE = "_slice"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def slice_by_order(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column]) -> DataFrame:
    """Range-partition ``df`` on (group, order) and tag each row with its slice number.

    The result is written to the checkpoint folder so that the slice numbers
    stay fixed however often later steps read it.
    """
    order = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    n = slice_count(df.sparkSession)
    return materialize(df.repartitionByRange(n, *order).withColumn(SLICE, F.spark_partition_id()))


def carried(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of a (slice, group) summary whose group lies in several slices: the only ones that earlier slices add to.

    A slice shares at most two groups with its neighbours, so these are at most
    two rows per slice (times the values of further keys in those groups).
    """
    parts = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return summary.withColumn("_parts", parts).filter("_parts > 1").drop("_parts")


def attach_carried(sliced: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of a :func:`carried` summary to the rows of its slices and groups; NULL for all others."""
    by = [SLICE, *keys]
    s = F.broadcast(summary.withColumnsRenamed({c: f"_of_{c}" for c in by}))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by])
    return sliced.join(s, same, "left").drop(*[f"_of_{c}" for c in by])


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    outputs: dict[str, Sequence[str]],
) -> DataFrame:
    """Add 1-based row numbers (long) in one shared order.

    ``outputs`` maps each new column to extra key columns: the rows are
    numbered within ``group_cols`` plus those keys.  ``order_cols`` must be a
    total order within each group for the numbers to be deterministic.
    """
    sliced = slice_by_order(df, group_cols, order_cols)
    out = sliced
    for name, extra in outputs.items():
        keys = [*group_cols, *extra]
        local = f"_local_{name}"
        out = out.withColumn(local, F.row_number().over(Window.partitionBy(SLICE, *keys).orderBy(*order_cols)))
        counts = sliced.groupBy(SLICE, *keys).agg(F.count(F.lit(1)).alias("_rows"))
        before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(SLICE, *keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(f"_offset_{name}"))
        # Groups of further keys share slices only where their outer group does.
        out = attach_carried(out, carried(offsets, keys), keys)
        out = out.withColumn(name, F.col(local) + F.coalesce(F.col(f"_offset_{name}"), F.lit(0).cast("long"))).drop(local, f"_offset_{name}")
    return out.drop(SLICE)


def previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry_cols: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add, for each row, ``carry_cols`` of the row just before it in its group.

    Ordering is ascending on ``order_cols`` (NULLs first), which must be a
    total order in each group.  The first row of a group gets NULLs.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    sliced = slice_by_order(df, group_cols, order)
    w = Window.partitionBy(SLICE, *group_cols).orderBy(*order)
    out = sliced.withColumn("_pos", F.row_number().over(w))
    for c in carry_cols:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = F.max_by(F.struct(*_cols(carry_cols)), F.struct(*_cols(order_cols)))
    summary = sliced.groupBy(SLICE, *group_cols).agg(last.alias("_last"))
    earlier = Window.partitionBy(*group_cols).orderBy(SLICE)
    summary = summary.select(SLICE, *group_cols, F.lag("_last").over(earlier).alias("_carry"))
    out = attach_carried(out, carried(summary, group_cols), group_cols)
    for c in carry_cols:
        out = out.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
    return out.drop("_pos", "_carry", SLICE, *[f"_lag_{c}" for c in carry_cols])


def running_max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among the earlier rows of the group (NULL for none)."""
    sliced = slice_by_order(df, group_cols, [F.col(c).asc_nulls_first() for c in order_cols])
    return sliced_max_before(sliced, group_cols, order_cols, value_col, name).drop(SLICE)


def sliced_max_before(sliced: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str, name: str) -> DataFrame:
    """:func:`running_max_before` for rows that :func:`slice_by_order` has dealt in the same order; they keep their slices."""
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    w = Window.partitionBy(SLICE, *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = sliced.withColumn("_local_max", F.max(value_col).over(w))
    summary = sliced.groupBy(SLICE, *group_cols).agg(F.max(value_col).alias("_slice_max"))
    earlier = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(SLICE, *group_cols, F.max("_slice_max").over(earlier).alias("_carry_max"))
    out = attach_carried(out, carried(summary, group_cols), group_cols)
    return out.withColumn(name, F.greatest("_local_max", "_carry_max")).drop("_local_max", "_carry_max")
