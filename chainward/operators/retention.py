"""Guarded, key-ordered retention purges of time-series tables.

A purge call asks to delete rows older than a requested time.  A guard keeps
the last 16 days: a request that is missing, in the future or at most 16
calendar days back becomes "as_of minus 16 days".  The rows to delete are then
chosen by key, not by time: the id range runs from the smallest id to the
largest expired id, and the lowest ids of that range go first, in batches, up
to ``max_iterations * batch_size`` rows.  A recent row with a low id is
therefore deleted too; ``strict`` spares rows that are not expired themselves.

Parameters are turned into literal bounds, so filters on the id and time
columns reach the Parquet scan and skip row groups.  Only scalars (bounds and
counts) come back to the driver, never rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainward.functions import EPOCH_2000, encode_seconds_since_2000, local_time
from chainward.operators.ordered import number_rows

GUARD_DAYS = 16
# Slices of an id range counted in one pass; so many counts come to the driver at a time.
ID_SLICES = 4096


def effective_cutoff(end_date_time: dt.datetime | None, as_of: dt.datetime, guard_days: int = GUARD_DAYS) -> tuple[dt.datetime, bool]:
    """The cutoff a purge call really uses, and whether the guard replaced the request.

    Calendar dates are compared, so a request 16 days back at 01:00 moves to
    as_of's time of day that day, later than asked.
    """
    if end_date_time is None or (as_of.date() - end_date_time.date()).days <= guard_days:
        return as_of - dt.timedelta(days=guard_days), True
    return end_date_time, False


def cutoff_column(end_date_time: Column, as_of: Column, guard_days: int = GUARD_DAYS) -> tuple[Column, Column]:
    """Column form of :func:`effective_cutoff`: (cutoff, clamped)."""
    clamped = end_date_time.isNull() | (F.datediff(F.to_date(as_of), F.to_date(end_date_time)) <= guard_days)
    cutoff = F.when(clamped, as_of - F.make_dt_interval(F.lit(guard_days))).otherwise(end_date_time)
    return cutoff, clamped


def seconds_since_2000(ts: dt.datetime) -> int:
    """Whole seconds from 2000-01-01 00:00:00 to ``ts``, fraction dropped (the counter encoding)."""
    delta = ts - EPOCH_2000
    return delta.days * 86_400 + delta.seconds


def retention_cutoff(calls: DataFrame) -> DataFrame:
    """Per scheduled call: effective cutoff, its encoded form and whether the guard applied."""
    cutoff, clamped = cutoff_column(F.col("end_date_time"), F.col("as_of"))
    return calls.select(
        "call_id",
        cutoff.alias("effective_cutoff"),
        encode_seconds_since_2000(cutoff).alias("encoded_cutoff"),
        clamped.alias("clamped"),
    )


def nth_smallest(table: DataFrame, id_col: str, n: int, low: int, high: int) -> int:
    """The ``n``-th smallest id (from 1) of ``table``, known to lie between ``low`` and ``high``, its smallest id.

    Each pass counts the ids in equal slices of the range and goes on inside
    the slice that holds the n-th: a few scans of one column instead of a sort.
    """
    i = F.col(id_col).cast("long")
    while low < high:
        width = -(-(high - low + 1) // ID_SLICES)
        start = (i - (i - F.lit(low)) % F.lit(width)).alias("start")
        counts = table.filter(i.between(F.lit(low), F.lit(high))).groupBy(start).agg(F.count(F.lit(1)).alias("ids"))
        for r in counts.orderBy("start").collect():
            if n <= r["ids"]:
                low, high = r["start"], min(r["start"] + width - 1, high)
                break
            n -= r["ids"]
        else:
            raise ValueError("fewer ids than asked for")
    return low


@dataclass(frozen=True)
class PurgeCall:
    """Arguments of one purge call; by default one batch of 1,000 rows."""

    end_date_time: dt.datetime | None
    as_of: dt.datetime
    max_iterations: int = 1
    batch_size: int = 1000

    @property
    def budget(self) -> int:
        """Most rows one call may delete (Python ints do not overflow)."""
        return max(0, self.max_iterations) * max(0, self.batch_size)


class Purge:
    """One purge call on a table with a unique ordered key ``id_col`` and a time column.

    ``encode`` turns the cutoff into the time column's encoding (default: whole
    seconds since 2000-01-01, as stored by the counter tables); pass
    ``lambda t: t`` for a timestamp column.
    """

    def __init__(
        self,
        table: DataFrame,
        call: PurgeCall,
        id_col: str = "id",
        time_col: str = "timestamp",
        encode: Callable[[dt.datetime], object] = seconds_since_2000,
        strict: bool = False,
    ):
        self.table = table
        self.call = call
        self.id_col = id_col
        self.time_col = time_col
        self.strict = strict
        self.cutoff, self.clamped = effective_cutoff(call.end_date_time, call.as_of)
        self.encoded = encode(self.cutoff)
        self._bounds = None
        self._pool_size = None
        self._last_removed = None
        self._batches = None

    @property
    def _old(self) -> Column:
        """The comparison with the cutoff alone, in a form that scans can use to skip row groups; NULL for a NULL time."""
        bound = local_time(self.encoded) if isinstance(self.encoded, dt.datetime) else F.lit(self.encoded)
        return F.col(self.time_col) <= bound

    @property
    def expired(self) -> Column:
        """True for rows at or before the cutoff; a NULL time is never expired."""
        return F.coalesce(self._old, F.lit(False))

    def expired_rows(self) -> DataFrame:
        return self.table.filter(self._old)

    def bounds(self) -> tuple[int | None, int | None]:
        """(begin_id, end_id): smallest id, largest expired id; both None when nothing expired.

        Only row groups that can hold expired rows are read, then those with
        ids below the smallest expired one.  Where ids rise with time that is
        the part to purge, not the table.
        """
        if self._bounds is None:
            i = F.col(self.id_col)
            begin, end = self.expired_rows().agg(F.min(i), F.max(i)).first()
            if begin is not None:
                lower = self.table.filter(i < F.lit(begin)).agg(F.min(i)).first()[0]
                begin = begin if lower is None else lower
            self._bounds = (begin, end)
        return self._bounds

    def bounds_frame(self) -> DataFrame:
        begin, end = self.bounds()
        spark = self.table.sparkSession
        return spark.createDataFrame([(begin, end)], "begin_id bigint, end_id bigint")

    def has_range(self) -> bool:
        begin, end = self.bounds()
        return begin is not None and begin < end

    def in_range(self) -> Column:
        begin, end = self.bounds()
        return F.col(self.id_col).between(F.lit(begin), F.lit(end))

    def candidates(self) -> DataFrame:
        """Rows with an id inside the purge range, whatever their time."""
        if not self.has_range():
            return self.table.limit(0)
        return self.table.filter(self.in_range())

    def pool(self) -> DataFrame:
        """Rows the budget is spent on: candidates, or expired candidates when strict."""
        c = self.candidates()
        return c.filter(self.expired) if self.strict else c

    def pool_size(self) -> int:
        if self._pool_size is None:
            self._pool_size = self.pool().count() if self.has_range() and self.call.budget > 0 else 0
        return self._pool_size

    def records_deleted(self) -> int:
        return min(self.pool_size(), self.call.budget)

    def batches(self) -> DataFrame:
        """Removed rows with their 1-based ``batch_no``, lowest ids first.

        Only the removed rows are ranked, however large the pool is.
        """
        n = self.records_deleted()
        if n == 0:
            return self.table.limit(0).withColumn("batch_no", F.lit(None).cast("int"))
        if self._batches is None:
            i = F.col(self.id_col)
            ranked = number_rows(self.pool().filter(i <= F.lit(self.last_removed_id())), [], [i.asc()], {"_rank": []})
            size = self.call.batch_size
            batch_no = (F.floor((F.col("_rank") - 1) / F.lit(size)) + 1).cast("int")
            self._batches = ranked.filter(F.col("_rank") <= F.lit(n)).withColumn("batch_no", batch_no).drop("_rank")
        return self._batches

    def last_removed_id(self) -> int | None:
        """Largest removed id; every pool row up to it is removed.

        When the budget covers the whole pool that is the end id itself (the
        largest expired id is always in the pool), so no search is needed.
        """
        n = self.records_deleted()
        if n == 0:
            return None
        if self._last_removed is None:
            if n == self.pool_size():
                self._last_removed = self.bounds()[1]
            else:
                self._last_removed = nth_smallest(self.pool(), self.id_col, n, *self.bounds())
        return self._last_removed

    def removed_condition(self) -> Column:
        last = self.last_removed_id()
        if last is None:
            return F.lit(False)
        begin, _ = self.bounds()
        cond = F.col(self.id_col).between(F.lit(begin), F.lit(last))
        return cond & self.expired if self.strict else cond

    def survivors(self) -> DataFrame:
        """The table after the call: every row not removed, unchanged."""
        return self.table.filter(~self.removed_condition())

    def count_frame(self) -> DataFrame:
        return self.table.sparkSession.createDataFrame([(self.records_deleted(),)], "records_deleted bigint")
