"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, base)`` where ``base`` holds the tables as
``<base>/<table>.parquet``.  Jobs that must write (purges, exports, catalog
loads, streams) write into a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster shares between executors, and
return a summary or the written table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.operators import retention as R
from chainward.operators.catalog import backup_files as _backup_files
from chainward.operators.catalog import eligible_backups as _eligible_backups
from chainward.plans import ingest as I
from chainward.plans import purge as P
from chainward.plans import reports as Rep
from chainward.plans import requests as Req
from chainward.plans import restore as Res
from chainward.plans import scripts as Scr
from chainward.plans import stops as Sto
from chainward.plans import storage as Stg
from chainward.plans import trends as Tr
from chainward.plans import windows as Win
from chainward.session import checkpoint_dir, scratch_scope
from chainward.sources import read_table, table_path
from chainward.streaming import fleet as Fl


def _sets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "backup_sets")


def _media(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "media_families")


def _counters(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "perf_counter_samples")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "restore_requests")


def _rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "path_rewrites")


def _calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purge_calls")


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job run, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stream_source(spark: SparkSession, base: str, name: str) -> str:
    """Path a file stream reads a table from: the table folder, or its single file by pattern."""
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(p):
        return path
    return os.path.join(base, f"{name}[.]parquet")


# Restore planning


def restore_chain(spark: SparkSession, base: str) -> DataFrame:
    """The fleet restore plan, written as a table clustered by server and database."""
    with scratch_scope(spark):
        plan = Res.restore_chain(_sets(spark, base), _media(spark, base))
        return Res.write_keyed(plan, output_folder(spark, "restore-plan"), ["server_name", "database_name"], ["file_no"])


def restore_chain_as_of(spark: SparkSession, base: str) -> DataFrame:
    return Res.restore_chain_as_of(_sets(spark, base), _media(spark, base))


def restore_chain_legacy(spark: SparkSession, base: str) -> DataFrame:
    return Res.restore_chain_legacy(_sets(spark, base), _media(spark, base))


def restore_chain_requested(spark: SparkSession, base: str) -> DataFrame:
    return Req.restore_chain_requested(_sets(spark, base), _media(spark, base), _requests(spark, base))


def restore_windows(spark: SparkSession, base: str) -> DataFrame:
    return Win.restore_windows(_sets(spark, base), _media(spark, base))


def backup_host_loss(spark: SparkSession, base: str) -> DataFrame:
    return Win.backup_host_loss(_sets(spark, base), _media(spark, base))


def backup_files(spark: SparkSession, base: str) -> DataFrame:
    return _backup_files(_sets(spark, base), _media(spark, base))


def eligible_backups(spark: SparkSession, base: str) -> DataFrame:
    return _eligible_backups(_sets(spark, base), _media(spark, base))


def latest_full(spark: SparkSession, base: str) -> DataFrame:
    return Res.latest_full(_sets(spark, base), _media(spark, base))


def latest_full_as_of(spark: SparkSession, base: str) -> DataFrame:
    return Res.latest_full_as_of(_sets(spark, base), _media(spark, base))


def latest_differential(spark: SparkSession, base: str) -> DataFrame:
    return Res.latest_differential(_sets(spark, base), _media(spark, base))


def base_lsn(spark: SparkSession, base: str) -> DataFrame:
    return Res.base_lsn(_sets(spark, base), _media(spark, base))


def first_log(spark: SparkSession, base: str) -> DataFrame:
    return Res.first_log(_sets(spark, base), _media(spark, base))


def log_seed(spark: SparkSession, base: str) -> DataFrame:
    return Res.log_seed(_sets(spark, base), _media(spark, base))


def nonempty_logs(spark: SparkSession, base: str) -> DataFrame:
    return Res.nonempty_logs(_sets(spark, base), _media(spark, base))


def log_chain(spark: SparkSession, base: str) -> DataFrame:
    return Res.log_chain(_sets(spark, base), _media(spark, base))


def assemble_chain(spark: SparkSession, base: str) -> DataFrame:
    return Res.assemble_chain(_sets(spark, base), _media(spark, base))


def restore_order(spark: SparkSession, base: str) -> DataFrame:
    return Res.restore_order(_sets(spark, base), _media(spark, base))


def classify_backups(spark: SparkSession, base: str) -> DataFrame:
    return Res.classify_backups(_sets(spark, base), _media(spark, base))


# Scripts and path rewrites


def rewrite_paths(spark: SparkSession, base: str) -> DataFrame:
    return Scr.restore_chain_rewritten(_sets(spark, base), _media(spark, base), _rules(spark, base))


def restore_chain_rewritten(spark: SparkSession, base: str) -> DataFrame:
    return Scr.restore_chain_rewritten(_sets(spark, base), _media(spark, base), _rules(spark, base))


def database_statements(spark: SparkSession, base: str) -> DataFrame:
    return Scr.database_statements(_sets(spark, base), _media(spark, base))


def log_statements(spark: SparkSession, base: str) -> DataFrame:
    return Scr.log_statements(_sets(spark, base), _media(spark, base))


def recovery_statement(spark: SparkSession, base: str) -> DataFrame:
    return Scr.recovery_statement(_sets(spark, base), _media(spark, base))


def restore_script(spark: SparkSession, base: str) -> DataFrame:
    """Every database's restore script, written as a table clustered by server and database."""
    with scratch_scope(spark):
        script = Scr.restore_script(_sets(spark, base), _media(spark, base))
        return Res.write_keyed(script, output_folder(spark, "restore-script"), ["server_name", "database_name"], ["line_no"])


def restore_chain_of(spark: SparkSession, base: str, *, server: str, database: str, before: dt.date | None = None) -> DataFrame:
    """The restore plan of one database, from its latest full backup (started on or before a date, if one is given)."""
    one = spark.createDataFrame([(server, database)], "server_name string, database_name string")
    return Scr.restore_report_for(_sets(spark, base), _media(spark, base), Scr.OUTPUT_PLAN, one, before)["plan"]


def restore_script_of(spark: SparkSession, base: str, *, server: str, database: str, before: dt.date | None = None) -> DataFrame:
    """The restore script of one database; see :func:`restore_chain_of`."""
    one = spark.createDataFrame([(server, database)], "server_name string, database_name string")
    return Scr.restore_report_for(_sets(spark, base), _media(spark, base), Scr.OUTPUT_SCRIPT, one, before)["script"]


def restore_script_rewritten(spark: SparkSession, base: str) -> DataFrame:
    return Scr.restore_script_rewritten(_sets(spark, base), _media(spark, base), _rules(spark, base))


def restore_script_files(spark: SparkSession, base: str) -> DataFrame:
    out = output_folder(spark, "restore-scripts")
    with scratch_scope(spark):
        files = Scr.restore_script_files(_sets(spark, base), _media(spark, base), out)
        summary = f"{out}-summary"
        files.write.mode("errorifexists").parquet(summary)
    return spark.read.parquet(summary)


def restore_report(spark: SparkSession, base: str) -> DataFrame:
    """Serve the restore requests; writes plan, script and rejections, returns the script lines."""
    out = output_folder(spark, "restore-report")
    with scratch_scope(spark):
        report = Req.restore_report(_sets(spark, base), _media(spark, base), _requests(spark, base))
        Req.write_restore_report(report, out)
    return spark.read.parquet(f"{out}/script")


def restore_point_in_time(spark: SparkSession, base: str) -> DataFrame:
    """Restore plans of all requests with a stop; writes plan, script and refused stops with their reason, returns the plan."""
    out = output_folder(spark, "restore-stops")
    stops = read_table(spark, base, "restore_stops")
    with scratch_scope(spark):
        report = Sto.restore_to_stops(_sets(spark, base), _media(spark, base), _requests(spark, base), stops)
        for name, table in report.items():
            table.write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/plan")


def restore_to(
    spark: SparkSession,
    base: str,
    *,
    server: str,
    database: str,
    mode: int = Scr.OUTPUT_PLAN,
    before: dt.date | None = None,
    stop_lsn: int | None = None,
    stop_time: dt.datetime | None = None,
) -> DataFrame:
    """One database restored to an LSN or a moment: its plan (mode 1) or script (2); fails with the reason if there is none."""
    if mode not in (Scr.OUTPUT_PLAN, Scr.OUTPUT_SCRIPT):
        raise ValueError(f"mode must be 1 (plan) or 2 (script), not {mode!r}")
    request = spark.createDataFrame([(0, server, database, before)], "request_id long, server_name string, database_name string, max_full_date date")
    stop = spark.createDataFrame([(0, None if stop_lsn is None else Decimal(stop_lsn), stop_time)], "request_id long, stop_lsn decimal(25,0), stop_time timestamp_ntz")
    report = Sto.restore_to_stops(_sets(spark, base), _media(spark, base), request, stop)
    refused = report["refused"].first()
    if refused:
        raise LookupError(f"{server}, {database}: {refused['reason']}")
    return report["plan" if mode == Scr.OUTPUT_PLAN else "script"].drop("request_id")


def request_validation(spark: SparkSession, base: str) -> DataFrame:
    return Req.request_validation(_sets(spark, base), _requests(spark, base))


# Reports


def recovery_point(spark: SparkSession, base: str) -> DataFrame:
    return Rep.recovery_point(_sets(spark, base), _media(spark, base))


def restore_chain_summary(spark: SparkSession, base: str) -> DataFrame:
    return Rep.restore_chain_summary(_sets(spark, base), _media(spark, base))


def chain_break_report(spark: SparkSession, base: str) -> DataFrame:
    return Rep.chain_break_report(_sets(spark, base), _media(spark, base))


def restore_readiness(spark: SparkSession, base: str) -> DataFrame:
    return Rep.restore_readiness(_sets(spark, base), _media(spark, base))


def log_backup_gaps_by_time(spark: SparkSession, base: str) -> DataFrame:
    return Rep.log_backup_gaps_by_time(_sets(spark, base), _media(spark, base))


def restore_points_per_full(spark: SparkSession, base: str) -> DataFrame:
    return Rep.restore_points_per_full(_sets(spark, base), _media(spark, base))


def databases_without_full(spark: SparkSession, base: str) -> DataFrame:
    return Rep.databases_without_full(_sets(spark, base), _media(spark, base))


def backup_freshness(spark: SparkSession, base: str) -> DataFrame:
    return Rep.backup_freshness(_sets(spark, base), _media(spark, base))


def ineligible_backups(spark: SparkSession, base: str) -> DataFrame:
    return Rep.ineligible_backups(_sets(spark, base), _media(spark, base))


def missing_stripes(spark: SparkSession, base: str) -> DataFrame:
    return Rep.missing_stripes(_sets(spark, base), _media(spark, base))


def orphan_media(spark: SparkSession, base: str) -> DataFrame:
    return Rep.orphan_media(_sets(spark, base), _media(spark, base))


def deletable_backup_files(spark: SparkSession, base: str, *, as_of: dt.datetime = Stg.FILES_AS_OF) -> DataFrame:
    """Backup files that can go while every restore to a point in the 16 days before ``as_of`` stays possible."""
    return Stg.deletable_backup_files(_sets(spark, base), _media(spark, base), as_of)


def log_chain_forks(spark: SparkSession, base: str) -> DataFrame:
    return Rep.log_chain_forks(_sets(spark, base), _media(spark, base))


def overlapping_log_databases(spark: SparkSession, base: str) -> DataFrame:
    return Rep.overlapping_log_databases(_sets(spark, base), _media(spark, base))


def log_sequence_breaks(spark: SparkSession, base: str) -> DataFrame:
    return Rep.log_sequence_breaks(_sets(spark, base), _media(spark, base))


def backup_calendar(spark: SparkSession, base: str) -> DataFrame:
    return Rep.backup_calendar(_sets(spark, base))


def backup_media_mix(spark: SparkSession, base: str) -> DataFrame:
    return Rep.backup_media_mix(_sets(spark, base), _media(spark, base))


def shared_media_sets(spark: SparkSession, base: str) -> DataFrame:
    return Rep.shared_media_sets(_sets(spark, base))


def approx_distinct_databases(spark: SparkSession, base: str) -> DataFrame:
    return Rep.approx_distinct_databases(_sets(spark, base))


def approx_backup_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return Rep.approx_backup_duration_quantiles(_sets(spark, base))


def backup_size_forecast(spark: SparkSession, base: str) -> DataFrame:
    return Tr.backup_size_forecast(_sets(spark, base))


def backup_duration_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return Tr.backup_duration_anomalies(_sets(spark, base))


# Retention


def retention_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return R.retention_cutoff(_calls(spark, base))


def expired_rows(spark: SparkSession, base: str) -> DataFrame:
    return P.counter_purge(_counters(spark, base)).expired_rows()


def purge_bounds(spark: SparkSession, base: str) -> DataFrame:
    return P.counter_purge(_counters(spark, base)).bounds_frame()


def purge_candidates(spark: SparkSession, base: str) -> DataFrame:
    return P.counter_purge(_counters(spark, base)).candidates()


def purge_batches(spark: SparkSession, base: str) -> DataFrame:
    return P.counter_purge(_counters(spark, base)).batches()


def purge_survivors(spark: SparkSession, base: str) -> DataFrame:
    return P.counter_purge(_counters(spark, base)).survivors()


def purge_count(spark: SparkSession, base: str) -> DataFrame:
    return P.counter_purge(_counters(spark, base)).count_frame()


def purge(spark: SparkSession, base: str) -> DataFrame:
    """The counter purge: writes survivors and removed rows to a new folder, returns the count."""
    with scratch_scope(spark):
        return P.run_purge(P.counter_purge(_counters(spark, base)), output_folder(spark, "purge"))


def purge_call(
    spark: SparkSession,
    base: str,
    *,
    into: str,
    end: dt.datetime | None = None,
    as_of: dt.datetime | None = None,
    iterations: int = 1,
    batch_size: int = 1000,
) -> DataFrame:
    """One counter purge with its own arguments: writes ``survivors`` and ``removed`` under the new folder ``into``, returns the count.

    Without ``as_of`` the call runs as of now; without ``end`` it removes all that the guard allows.
    """
    call = R.PurgeCall(end, as_of or dt.datetime.now(), iterations, batch_size)
    with scratch_scope(spark):
        return P.run_purge(P.counter_purge(_counters(spark, base), call), into)


def purge_with_rollup(
    spark: SparkSession,
    base: str,
    *,
    end: dt.datetime | None = P.COUNTER_CALL.end_date_time,
    as_of: dt.datetime = P.COUNTER_CALL.as_of,
    iterations: int = P.COUNTER_CALL.max_iterations,
    batch_size: int = P.COUNTER_CALL.batch_size,
    into: str | None = None,
    history: str | None = None,
) -> DataFrame:
    """The counter purge that keeps a daily summary of what it removes; returns the summary.

    ``into`` is the new folder for summary and survivors.  With ``history``, a
    folder that successive purges share, the call is also counted there, once
    for its arguments, and the summary of all calls so far is returned.
    """
    call = R.PurgeCall(end, as_of, iterations, batch_size)
    with scratch_scope(spark):
        purged = P.counter_purge(_counters(spark, base), call)
        if history is None:
            return P.purge_with_rollup(purged, into or output_folder(spark, "purge-rollup"))
        name = f"{end or 'all'} {as_of} {iterations} {batch_size}".replace(":", ".").replace(" ", "_")
        summary = P.RollupHistory(spark, history)
        summary.add(purged, name)
        if into is None or not P.path_exists(spark, into):
            P.purge_with_rollup(purged, into or output_folder(spark, "purge-rollup"))
        return summary.summary()


def purge_strict(spark: SparkSession, base: str) -> DataFrame:
    with scratch_scope(spark):
        return P.run_purge(P.counter_purge(_counters(spark, base), strict=True), output_folder(spark, "purge-strict"))


def purge_restart(spark: SparkSession, base: str, *, into: str | None = None) -> DataFrame:
    """The counter purge committed batch by batch; returns the count.

    With ``into``, a purge that stopped in that folder goes on where it was.
    Without, one is stopped after its first committed batch, then restarted.
    """
    out = into or output_folder(spark, "purge-restart")
    if into is None:
        P.RestartablePurge(P.counter_purge(_counters(spark, base)), out).run(stop_after=1)
    deleted = P.RestartablePurge(P.counter_purge(_counters(spark, base)), out).run()
    return spark.createDataFrame([(deleted,)], "records_deleted bigint")


def purge_schedule_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay the purge schedule in order; writes the final survivors, returns one row per call."""
    table = _counters(spark, base)
    with scratch_scope(spark):
        results, survivors = P.replay_schedule(table, P.scheduled_calls(_calls(spark, base)))
        survivors.write.mode("errorifexists").parquet(output_folder(spark, "purge-schedule-survivors"))
    return spark.createDataFrame(results, "call_id int, records_deleted bigint, rows_left bigint")


def purge_to_completion(spark: SparkSession, base: str) -> DataFrame:
    """Survivors of repeating the counter purge until it removes nothing (also written out)."""
    out = output_folder(spark, "purge-to-completion")
    P.purge_until_done(P.counter_purge(_counters(spark, base))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def purge_backup_history(spark: SparkSession, base: str) -> DataFrame:
    with scratch_scope(spark):
        return P.run_purge(P.history_purge(_sets(spark, base)), output_folder(spark, "purge-backup-history"))


def purge_collateral(spark: SparkSession, base: str) -> DataFrame:
    return P.purge_collateral(P.counter_purge(_counters(spark, base)))


def expired_rows_by_day(spark: SparkSession, base: str) -> DataFrame:
    return P.expired_rows_by_day(P.counter_purge(_counters(spark, base)))


def purge_batch_summary(spark: SparkSession, base: str) -> DataFrame:
    return P.purge_batch_summary(P.counter_purge(_counters(spark, base)))


def approx_expired_count(spark: SparkSession, base: str) -> DataFrame:
    return P.approx_expired_count(P.counter_purge(_counters(spark, base)))


# Catalog loads and streams


# Loads and streams go on with the catalog in the folder ``into``; without one they start a new catalog.


def catalog_ingest(spark: SparkSession, base: str, *, into: str | None = None) -> DataFrame:
    """Merge the backup sets into the catalog under ``into``; returns the whole catalog."""
    return I.load_backup_sets(_sets(spark, base), into or output_folder(spark, "catalog"))


def media_ingest(spark: SparkSession, base: str, *, into: str | None = None) -> DataFrame:
    """Merge the backup files into the catalog under ``into``; returns all files of the catalog."""
    return I.load_media_families(_media(spark, base), into or output_folder(spark, "catalog"))


def catalog_stream_ingest(spark: SparkSession, base: str, *, into: str | None = None) -> DataFrame:
    """As :func:`catalog_ingest`, as a stream that reads each file once, also across runs."""
    _sets(spark, base)
    root = into or output_folder(spark, "catalog-stream")
    return Fl.catalog_stream_ingest(spark, stream_source(spark, base, "backup_sets"), root, f"{root}/_progress", files_per_batch=None)


def _streamed(spark: SparkSession, base: str, name: str, derive: Fl.Derivation, into: str | None) -> DataFrame:
    _sets(spark, base)
    _media(spark, base)
    root = into or output_folder(spark, f"fleet-stream-{name}")
    return Fl.streamed_derivation(
        spark, name, derive, stream_source(spark, base, "backup_sets"), stream_source(spark, base, "media_families"), root, f"{root}/_progress"
    )


def restore_chain_stream(spark: SparkSession, base: str, *, into: str | None = None) -> DataFrame:
    return _streamed(spark, base, "plans", Fl.plan_derivation, into)


def log_break_alerts_stream(spark: SparkSession, base: str, *, into: str | None = None) -> DataFrame:
    return _streamed(spark, base, "log_breaks", Fl.breaks_derivation, into)


def backup_freshness_stream(spark: SparkSession, base: str, *, into: str | None = None) -> DataFrame:
    return _streamed(spark, base, "freshness", Fl.freshness_derivation, into)


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "SparkSession", "F", "dt", "os", "uuid")]
