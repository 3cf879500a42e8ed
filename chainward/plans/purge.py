"""Purge jobs over the counter table and the backup history.

Every job writes to a new location and never touches its input: Parquet has
no in-place delete, so "after the purge" is a new table of survivors next to
a table of removed rows tagged with their batch.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainward.functions import decode_seconds_since_2000
from chainward.operators.retention import Purge, PurgeCall, effective_cutoff, nth_smallest, seconds_since_2000

# The counter-table purge the reports describe: cutoff requested for mid-November,
# run on 2025-12-20, up to 1,000 batches of 10,000 rows.
COUNTER_CALL = PurgeCall(dt.datetime(2025, 11, 15), dt.datetime(2025, 12, 20), max_iterations=1000, batch_size=10000)
# Trimming the backup history: cutoff 2025-11-01, up to 100 batches of 1,000 sets.
HISTORY_CALL = PurgeCall(dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 20), max_iterations=100, batch_size=1000)


def purge_table(
    table: DataFrame,
    end_date_time: dt.datetime | None,
    as_of: dt.datetime,
    max_iterations: int = 1,
    batch_size: int = 1000,
    id_col: str = "id",
    time_col: str = "timestamp",
    encode: Callable[[dt.datetime], object] = seconds_since_2000,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """One guarded purge call on any table: survivors, removed rows (with batch_no) and the count.

    Defaults: one batch of 1,000 rows per call.
    """
    p = Purge(table, PurgeCall(end_date_time, as_of, max_iterations, batch_size), id_col, time_col, encode, strict)
    return {"survivors": p.survivors(), "removed": p.batches(), "records_deleted": p.count_frame()}


def counter_purge(table: DataFrame, call: PurgeCall = COUNTER_CALL, strict: bool = False) -> Purge:
    return Purge(table, call, "id", "timestamp", seconds_since_2000, strict)


def history_purge(sets: DataFrame, call: PurgeCall = HISTORY_CALL) -> Purge:
    from chainward.sources import distinct_copies

    return Purge(distinct_copies(sets, "backup_sets"), call, "backup_set_id", "backup_finish_date", lambda t: t)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def run_purge(purge: Purge, out_dir: str) -> DataFrame:
    """Write survivors and removed rows (with batch_no) under ``out_dir``; return records_deleted.

    ``out_dir`` must be new, so neither the input nor an earlier result is overwritten.
    """
    spark = purge.table.sparkSession
    if path_exists(spark, out_dir):
        raise FileExistsError(out_dir)
    purge.batches().write.mode("errorifexists").parquet(f"{out_dir}/removed")
    purge.survivors().write.mode("errorifexists").parquet(f"{out_dir}/survivors")
    return purge.count_frame()


#: Batches that one Spark job of a restartable purge writes.
BATCHES_PER_JOB = 250


class RestartablePurge:
    """A purge call committed batch by batch, resumable after a stop.

    The first run records the call's plan (bounds, budget and the id range of
    every batch) under ``out_dir/_plan``.  A Spark job then writes many batches
    to a folder of its own, from where each is moved to
    ``removed/batch_no=<n>``: the move commits the batch.  It must be atomic,
    as it is on local disks and HDFS.  A restart reads the recorded plan, never
    recomputes it, skips committed batches and goes on.  Survivors are written
    once every batch is committed.
    """

    def __init__(self, purge: Purge, out_dir: str):
        self.purge = purge
        self.out_dir = out_dir
        self.spark = purge.table.sparkSession

    def _plan(self) -> dict:
        plan_dir = f"{self.out_dir}/_plan"
        if path_exists(self.spark, f"{plan_dir}/_SUCCESS"):
            return json.loads(self.spark.read.text(plan_dir).first()[0])
        p = self.purge
        begin, _ = p.bounds()
        batches = []
        if p.records_deleted() > 0:
            ranges = p.batches().groupBy("batch_no").agg(
                F.min(p.id_col).alias("lo"), F.max(p.id_col).alias("hi"), F.count(F.lit(1)).alias("rows")
            )
            batches = [r.asDict() for r in ranges.orderBy("batch_no").collect()]
        plan = {"begin": begin, "last": batches[-1]["hi"] if batches else None, "batches": batches}
        self.spark.createDataFrame([(json.dumps(plan),)], "value string").coalesce(1).write.mode("errorifexists").text(plan_dir)
        return plan

    def _committed(self) -> set[int]:
        """Numbers of the batches that have been moved to their place."""
        fs, folder = _jvm_fs(self.spark, f"{self.out_dir}/removed")
        if not fs.exists(folder):
            return set()
        return {int(f.getPath().getName().removeprefix("batch_no=")) for f in fs.listStatus(folder)}

    def _rows(self, batches: list[dict]) -> DataFrame:
        """Removed rows of neighbouring ``batches`` with their ``batch_no``.

        Ids are matched to the recorded ranges by stretches as wide as the
        widest range, so that the join is one on equal values.
        """
        low, high = batches[0]["lo"], batches[-1]["hi"]
        width = max(b["hi"] - b["lo"] for b in batches) + 1
        stretches = [(at, b["lo"], b["hi"], b["batch_no"]) for b in batches for at in range((b["lo"] - low) // width, (b["hi"] - low) // width + 1)]
        # At most two rows for each batch of one job.
        ranges = F.broadcast(self.spark.createDataFrame(stretches, "_at long, _lo long, _hi long, batch_no int"))
        i = F.col(self.purge.id_col).cast("long")
        offset = i - F.lit(low)
        rows = self.purge.table.filter(F.col(self.purge.id_col).between(F.lit(low), F.lit(high)))
        if self.purge.strict:
            rows = rows.filter(self.purge.expired)
        held = ((offset - offset % F.lit(width)) == F.col("_at") * F.lit(width)) & i.between(F.col("_lo"), F.col("_hi"))
        return rows.join(ranges, held).drop("_at", "_lo", "_hi")

    def _commit(self, batches: list[dict]) -> None:
        """Write ``batches`` in one job, then move each to its place."""
        attempt = f"{self.out_dir}/_written/{uuid.uuid4().hex}"
        self._rows(batches).write.partitionBy("batch_no").parquet(attempt)
        fs, removed = _jvm_fs(self.spark, f"{self.out_dir}/removed")
        fs.mkdirs(removed)
        for b in batches:
            self._move(f"{attempt}/batch_no={b['batch_no']}", f"{self.out_dir}/removed/batch_no={b['batch_no']}")

    def _move(self, written: str, place: str) -> None:
        fs, source = _jvm_fs(self.spark, written)
        if not fs.rename(source, _jvm_fs(self.spark, place)[1]):
            raise RuntimeError(f"{written} could not be moved to {place}")

    def run(self, stop_after: int | None = None) -> int | None:
        """Commit the remaining batches (at most ``stop_after`` of them); the count once finished."""
        plan = self._plan()
        p = self.purge
        committed = self._committed()
        left = [b for b in plan["batches"] if b["batch_no"] not in committed]
        for some in batched(left[:stop_after], BATCHES_PER_JOB):
            self._commit(list(some))
        if stop_after is not None and stop_after < len(left):
            return None
        if not path_exists(self.spark, f"{self.out_dir}/survivors"):
            if plan["last"] is None:
                survivors = p.table
            else:
                cond = F.col(p.id_col).between(F.lit(plan["begin"]), F.lit(plan["last"]))
                survivors = p.table.filter(~(cond & p.expired) if p.strict else ~cond)
            attempt = f"{self.out_dir}/_written/{uuid.uuid4().hex}"
            survivors.write.parquet(attempt)
            self._move(attempt, f"{self.out_dir}/survivors")
        return sum(b["rows"] for b in plan["batches"])

    def removed(self) -> DataFrame:
        """Committed removed rows with batch_no."""
        schema = T.StructType([*self.purge.table.schema, T.StructField("batch_no", T.IntegerType())])
        if not self._committed():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.out_dir}/removed")


#: A sample; rows equal in all of these are one sample sent again.
SAMPLE = ["timestamp", "device_id", "counter_id", "instance_name", "value"]
ROLLUP_KEY = ["device_id", "counter_id", "instance_name", "sample_date"]


def daily_rollup(rows: DataFrame) -> DataFrame:
    """Counter rows summed up per device, counter, object and day; a sample sent again counts once."""
    samples = rows.select(*SAMPLE).distinct()
    value = F.when(~F.isnan("value"), F.col("value"))
    day = decode_seconds_since_2000("timestamp").cast("date").alias("sample_date")
    return samples.groupBy("device_id", "counter_id", "instance_name", day).agg(
        F.count(value).alias("samples"), F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.sum(value).alias("sum_value")
    )


class RollupHistory:
    """One daily summary of all rows that successive purges removed, each sample counted once.

    Every purge call adds a folder of its own under ``folder``, moved there in
    one step once complete: it is the record that the call is counted, so a
    rerun adds nothing.  A sample may have been sent again and its copy be
    removed by a later call only.  Each folder therefore also keeps the
    counted samples of which a copy is left in the table; there are few.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _calls(self) -> list[str]:
        """Folders of the counted calls, the first call first."""
        fs, folder = _jvm_fs(self.spark, self.folder)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if not n.startswith("_"))

    def add(self, purge: Purge, call: str) -> bool:
        """Count the rows that ``purge`` removes as those of ``call``; False if that call is counted already.

        Call it before any row is removed.
        """
        done = self._calls()
        if any(n.split("-", 1)[1] == call for n in done):
            return False
        attempt = f"{self.folder}/_written/{uuid.uuid4().hex}"
        samples = purge.table.filter(purge.removed_condition()).select(*SAMPLE).distinct()
        counted = self.spark.createDataFrame([], samples.schema)
        if done:
            counted = self.spark.read.schema(samples.schema).parquet(f"{self.folder}/{done[-1]}/again")
        new = _matching(samples, counted, "left_anti")
        new.transform(daily_rollup).write.parquet(f"{attempt}/summary")
        # Copies have equal times, so only survivors as old as removed rows are read.
        ends = samples.unionByName(counted).agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high")).first()
        old = F.col("timestamp").isNull() | F.col("timestamp").between(F.lit(ends["low"]), F.lit(ends["high"]))
        left = purge.survivors().filter(old).select(*SAMPLE)
        _matching(counted.unionByName(new), left, "left_semi").write.parquet(f"{attempt}/again")
        fs, source = _jvm_fs(self.spark, attempt)
        if not fs.rename(source, _jvm_fs(self.spark, f"{self.folder}/{len(done):08d}-{call}")[1]):
            raise RuntimeError(f"{attempt} could not be moved to {self.folder}")
        return True

    def summary(self) -> DataFrame:
        """The merged summary, in the layout of :func:`daily_rollup`."""
        parts = self.spark.read.parquet(*[f"{self.folder}/{n}/summary" for n in self._calls()])
        return parts.groupBy(*ROLLUP_KEY).agg(
            F.sum("samples").alias("samples"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("sum_value").alias("sum_value")
        )


def _matching(samples: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of a sample; NULLs are equal."""
    other = others.toDF(*[f"_{c}" for c in SAMPLE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SAMPLE]
    return samples.join(other, reduce(Column.__and__, same), how)


def purge_with_rollup(purge: Purge, out_dir: str) -> DataFrame:
    """Write a daily summary of the rows a call removes, then the survivors, and return the summary.

    ``out_dir`` must be new.  The input is never changed, so a call that was
    stopped is run again into another folder and counts every row once.
    """
    purge.table.filter(purge.removed_condition()).transform(daily_rollup).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    purge.survivors().write.mode("errorifexists").parquet(f"{out_dir}/survivors")
    return purge.table.sparkSession.read.parquet(f"{out_dir}/summary")


def scheduled_calls(calls: DataFrame) -> list[tuple[int, PurgeCall]]:
    """The schedule table as (call_id, call) in call_id order; a schedule is small, one row per planned call."""
    rows = calls.orderBy("call_id").toLocalIterator()
    return [(r["call_id"], PurgeCall(r["end_date_time"], r["as_of"], r["max_iterations"], r["batch_size"])) for r in rows]


def _per_interval(table: DataFrame, value: Column, id_col: str, bounds: list[int]) -> dict[int, tuple[int, int]]:
    """Rows and largest id by the number of the first of the sorted ``bounds`` that ``value`` does not exceed.

    Every task folds its rows into one small table, so the plan is the same
    for any number of bounds.  Rows above all bounds or without a value are left out.
    """
    if not bounds:
        return {}

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array(bounds, np.int64)
        rows, top = np.zeros(len(edges), np.int64), np.full(len(edges), np.iinfo(np.int64).min)
        for batch in batches:
            at = np.searchsorted(edges, batch.column("value").to_numpy())
            rows += np.bincount(at, minlength=len(edges))
            np.maximum.at(top, at, batch.column("id").to_numpy())
        hit = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(rows[hit]), pa.array(top[hit])], ["bound", "rows", "top"])

    known = table.filter((value <= F.lit(bounds[-1])) & F.col(id_col).isNotNull())
    folded = known.select(value.cast("long").alias("value"), F.col(id_col).cast("long").alias("id")).mapInArrow(fold, "bound bigint, rows bigint, top bigint")
    return {r["bound"]: (r["rows"], r["top"]) for r in folded.groupBy("bound").agg(F.sum("rows").alias("rows"), F.max("top").alias("top")).collect()}


def replay_schedule(
    table: DataFrame,
    calls: list[tuple[int, PurgeCall]],
    id_col: str = "id",
    time_col: str = "timestamp",
    encode: Callable[[dt.datetime], int] = seconds_since_2000,
) -> tuple[list[tuple[int, int, int]], DataFrame]:
    """Apply purge calls in order, each to what the previous left.

    Each call removes the lowest remaining ids, so what is left is always
    "every id above a threshold".  A call's end id is the largest expired id of
    the *original* table when that id is still above the threshold, and the
    number of candidates is a difference of ranks.  So two scans of the table
    answer every call, whatever their number; a search for one id then finds
    the final threshold.  Returns ((call_id, records_deleted, rows_left) per
    call, survivors).
    """
    i = F.col(id_col)
    total, lowest = table.agg(F.count(F.lit(1)), F.min(i)).first()
    cutoffs = [encode(effective_cutoff(c.end_date_time, c.as_of)[0]) for _, c in calls]
    steps = sorted(set(cutoffs))
    newest = _per_interval(table, F.col(time_col), id_col, steps)
    end_at, end = {}, None
    for k, step in enumerate(steps):
        if k in newest:
            end = newest[k][1] if end is None else max(end, newest[k][1])
        end_at[step] = end
    marks = sorted({e for e in end_at.values() if e is not None})
    counted = _per_interval(table, i, id_col, marks)
    ranks = dict(zip(marks, accumulate(counted[k][0] for k in range(len(marks))), strict=True))
    removed_rank = 0
    results = []
    for (call_id, call), cutoff in zip(calls, cutoffs, strict=True):
        deleted, end = 0, end_at[cutoff]
        if end is not None:
            end_rank = ranks[end]
            if end_rank > removed_rank + 1:
                deleted = min(end_rank - removed_rank, call.budget)
        removed_rank += deleted
        results.append((call_id, deleted, total - removed_rank))
    if removed_rank == 0:
        survivors = table
    else:
        survivors = table.filter(i > F.lit(nth_smallest(table, id_col, removed_rank, lowest, marks[-1])))
    return results, survivors


def purge_until_done(purge: Purge) -> DataFrame:
    """The table left after repeating one call until it removes nothing.

    Calls keep taking the lowest ``budget`` rows at or below the end id while
    at least two remain (otherwise the range is empty).  So every row below
    the end id goes, and the end row itself stays only when it is left alone:
    when ``(k - 1) mod budget = 0`` for the k rows up to it.
    """
    _, end = purge.bounds()
    budget = purge.call.budget
    i = F.col(purge.id_col)
    if end is None or budget == 0:
        return purge.table
    k = purge.table.filter(i <= F.lit(end)).count()
    if (k - 1) % budget == 0:
        return purge.table.filter(i >= F.lit(end))
    return purge.table.filter(i > F.lit(end))


def purge_collateral(purge: Purge) -> DataFrame:
    """Per device: removed rows that were not expired (NULL time or newer than the cutoff)."""
    removed = purge.batches()
    collateral = removed.filter(~purge.expired)
    return collateral.groupBy("device_id").agg(F.count(F.lit(1)).alias("collateral_rows"), F.max(purge.time_col).alias("newest"))


def expired_rows_by_day(purge: Purge) -> DataFrame:
    """Dry run: expired rows per device and sample day."""
    rows = purge.expired_rows()
    day = F.to_date(decode_seconds_since_2000(F.col(purge.time_col))).alias("sample_date")
    return rows.groupBy("device_id", day).agg(F.count(F.lit(1)).alias("rows"))


def purge_batch_summary(purge: Purge) -> DataFrame:
    """Per batch: rows, id range and how many rows are really expired."""
    b = purge.batches()
    return b.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(purge.id_col).alias("min_id"),
        F.max(purge.id_col).alias("max_id"),
        F.sum(F.when(purge.expired, 1).otherwise(0)).cast("long").alias("expired_rows"),
    )


def approx_expired_count(purge: Purge) -> DataFrame:
    """How many rows the cutoff expires, counted from the time column alone.

    The scan reads one column and Parquet skips row groups whose statistics
    lie above the cutoff, so the count is cheap and exact (well within 1%).
    """
    n = purge.table.select(purge.time_col).filter(purge.expired).agg(F.count(F.lit(1)).alias("expired_rows"))
    return n
