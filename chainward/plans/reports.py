"""Fleet reports over the backup catalog and its restore plans.

All are aggregations keyed by database, set or media set; Spark combines them
partially before the shuffle, so a database with a large share of the history
costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.functions import device_class, is_null_device, local_time
from chainward.operators.catalog import SET_COLUMNS, set_files
from chainward.operators.chain import STAGE_DIFFERENTIAL, Chains, every_full, full_candidates
from chainward.operators.loggraph import CHAIN_KEY, DB
from chainward.operators.ordered import previous_row, running_max_before
from chainward.plans.restore import RestorePlanner
from chainward.sources import distinct_copies

# The recovery point objective that the gap report checks, and the end of its watch.
GAP_LIMIT = dt.timedelta(hours=1)
GAPS_AS_OF = dt.datetime(2026, 1, 1)


def _plan_facts(chains: Chains) -> DataFrame:
    """Per chain: last set (highest file position), its end LSN and time, and set/file counts.

    The set holding the highest file_no is the greatest (stage, log_level,
    backup_set_id), so no numbering is needed.
    """
    facts = (
        chains.files_of(chains.plan_sets())
        .groupBy(*CHAIN_KEY, "stage", "log_level", "backup_set_id", "type", "last_lsn", "backup_finish_date", "backup_size")
        .agg(F.count(F.lit(1)).alias("_files"))
    )
    last = F.max(F.struct("stage", "log_level", "backup_set_id", "last_lsn", "backup_finish_date"))
    return facts.groupBy(*CHAIN_KEY).agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("sets"),
        F.sum("_files").alias("files"),
        F.sum(F.when(F.col("type") == "L", 1).otherwise(0)).alias("log_sets"),
        F.max(F.col("type") == "I").alias("uses_differential"),
        F.sum("backup_size").alias("restore_bytes"),
    )


def recovery_point(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per database with a plan, the last LSN and time its restore reaches."""
    p = RestorePlanner(sets, media)
    f = _plan_facts(p.chains(p.fulls()))
    return f.select(
        *DB,
        F.col("_last.backup_set_id").alias("last_set_id"),
        F.col("_last.last_lsn").alias("restorable_lsn"),
        F.col("_last.backup_finish_date").alias("restorable_time"),
        F.col("log_sets").cast("long"),
        F.col("files").cast("long").alias("plan_files"),
    )


def restore_chain_summary(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per database: sets, files and log sets of its plan, whether a differential is used, bytes to read."""
    p = RestorePlanner(sets, media)
    f = _plan_facts(p.chains(p.fulls()))
    return f.select(
        *DB,
        F.col("sets").cast("long"),
        F.col("files").cast("long"),
        F.col("log_sets").cast("long"),
        F.col("uses_differential"),
        F.col("restore_bytes").cast("long"),
    )


def chain_break_report(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Databases whose plan stops short: later usable logs exist that the chain cannot reach."""
    p = RestorePlanner(sets, media)
    return _chain_breaks(p, p.chains(p.fulls()))


def _chain_breaks(p: RestorePlanner, chains: Chains) -> DataFrame:
    f = _plan_facts(chains).select(*DB, F.col("_last.last_lsn").alias("restorable_lsn")).alias("f")
    logs = p.esets.filter((F.col("type") == "L") & (F.col("first_lsn") < F.col("last_lsn"))).alias("l")
    later = logs.join(
        f,
        (F.col("l.server_name") == F.col("f.server_name"))
        & (F.col("l.database_name") == F.col("f.database_name"))
        & (F.col("l.first_lsn") >= F.col("f.restorable_lsn")),
    ).select(F.col("f.server_name"), F.col("f.database_name"), F.col("l.backup_set_id"))
    in_plan = chains.plan_sets().select(*DB, "backup_set_id")
    stranded = later.join(in_plan, [*DB, "backup_set_id"], "left_anti").groupBy(*DB).agg(F.count(F.lit(1)).alias("stranded"))
    out = f.join(stranded, DB, "left").select(*DB, "restorable_lsn", F.coalesce("stranded", F.lit(0)).cast("long").alias("stranded_logs"))
    return out.withColumn("broken", F.col("stranded_logs") > 0)


def restore_readiness(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Whether each named database can be restored from its plan, how far for certain, and what is in the way.

    A plan set is incomplete when a stripe has no usable file; the restore is
    sure up to the plan set before the first incomplete one.
    """
    p = RestorePlanner(sets, media)
    chains = p.chains(p.fulls())
    stripes = p.efiles.groupBy("backup_set_id").agg(F.count_distinct("family_sequence_number").alias("_stripes"))
    known = p.esets.join(stripes, "backup_set_id").select(
        "backup_set_id", "backup_finish_date", (F.col("_stripes") <= F.col("last_family_number") - F.col("first_family_number")).alias("_incomplete")
    )
    place = F.struct("stage", "log_level", "backup_set_id").alias("_place")
    plan = chains.plan_sets().join(known, "backup_set_id").select(*DB, place, "backup_finish_date", "_incomplete")
    bad = plan.groupBy(*DB).agg(F.min(F.when(F.col("_incomplete"), F.col("_place"))).alias("_bad"))
    before = F.col("_bad").isNull() | (F.col("_place") < F.col("_bad"))
    sure = plan.join(bad, DB).groupBy(*DB, "_bad").agg(F.max(F.when(before, F.struct("_place", "backup_finish_date"))).alias("_sure"))
    names = sets.select(*DB).filter("database_name IS NOT NULL").distinct().withColumn("_named", F.lit(True))
    status = (
        F.when(F.col("broken").isNull(), "no_plan")
        .when(F.col("_bad.stage") <= STAGE_DIFFERENTIAL, "incomplete_base")
        .when(F.col("_bad").isNotNull(), "incomplete_log")
        .when(F.col("broken"), "stranded_logs")
        .otherwise("ready")
    )
    return names.join(sure, DB, "left").join(_chain_breaks(p, chains).select(*DB, "broken"), DB, "left").select(
        *DB,
        status.alias("status"),
        F.col("_bad.backup_set_id").alias("bad_set_id"),
        F.col("_sure._place.backup_set_id").alias("sure_set_id"),
        F.col("_sure.backup_finish_date").alias("sure_until"),
    )


def log_backup_gaps_by_time(sets: DataFrame, media: DataFrame, as_of: dt.datetime = GAPS_AS_OF, limit: dt.timedelta = GAP_LIMIT) -> DataFrame:
    """Stretches longer than ``limit`` in which a database that should have log backups got none.

    Watched are databases in a logged recovery model, from their first usable
    full backup to ``as_of``.  An empty log ends a stretch: nothing was left to save.
    """
    logged = distinct_copies(sets, "backup_sets").filter(F.upper("recovery_model").isin("FULL", "BULK_LOGGED")).select("backup_set_id")
    end = local_time(as_of)
    p = RestorePlanner(sets, media)
    usable = p.esets.withColumnRenamed("backup_finish_date", "at").filter(F.col("at") <= end)
    begins = (
        usable.filter("type = 'D'").groupBy(*DB).agg(F.min("at").alias("begin"))
        .join(p.esets.join(logged, "backup_set_id", "left_semi").select(*DB).distinct(), DB, "left_semi")
    )
    marks = usable.filter("type = 'L' AND first_lsn <= last_lsn").select(*DB, "at").distinct().join(begins, DB).filter("at > begin")
    points = (
        marks.select(*DB, "at", F.lit(False).alias("still_open"))
        .unionByName(begins.select(*DB, F.col("begin").alias("at"), F.lit(False).alias("still_open")))
        .unionByName(begins.select(*DB, end.alias("at"), F.lit(True).alias("still_open")))
    )
    stretches = previous_row(points, DB, ["at", "still_open"], ["at"])
    return stretches.filter(F.col("at") > F.col("prev_at") + F.lit(limit)).select(
        *DB,
        F.col("prev_at").alias("gap_start"),
        F.col("at").alias("gap_end"),
        F.timestamp_diff("SECOND", F.col("prev_at"), F.col("at")).alias("gap_seconds"),
        "still_open",
    )


def restore_points_per_full(sets: DataFrame, media: DataFrame) -> DataFrame:
    """For every full a plan could start from: sets in its plan and the LSN and time it reaches."""
    p = RestorePlanner(sets, media)
    chains = p.chains(every_full(full_candidates(p.esets)), many_per_database=True)
    f = _plan_facts(chains)
    return f.select(
        *DB,
        F.col("chain").alias("full_set_id"),
        F.col("sets").cast("long"),
        F.col("_last.last_lsn").alias("end_lsn"),
        F.col("_last.backup_finish_date").alias("end_time"),
    )


def databases_without_full(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Named databases of the history that have no restore plan (no usable full)."""
    p = RestorePlanner(sets, media, reuse=False)
    with_plan = p.fulls().select(*DB)
    named = distinct_copies(sets, "backup_sets", ["backup_set_id", *DB, "backup_finish_date"]).filter(F.col("database_name").isNotNull())
    stats = named.groupBy(*DB).agg(F.count(F.lit(1)).alias("sets"), F.max("backup_finish_date").alias("last_finish"))
    return stats.join(with_plan, DB, "left_anti").select(*DB, F.col("sets").cast("long"), "last_finish")


def backup_freshness(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per database and type (D, I, L): latest finish of a usable backup and how many usable sets."""
    p = RestorePlanner(sets, media, reuse=False)
    return freshness_of(p.esets)


def freshness_of(esets: DataFrame) -> DataFrame:
    usable = esets.filter(F.col("type").isin("D", "I", "L"))
    return usable.groupBy(*DB, "type").agg(F.max("backup_finish_date").alias("last_finish"), F.count(F.lit(1)).alias("sets"))


def ineligible_backups(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Sets a restore can never use, with the first reason that excludes them."""
    s = distinct_copies(sets, "backup_sets", ["backup_set_id", *DB, "is_copy_only"])
    files = set_files(sets, media).groupBy("backup_set_id").agg(
        F.count(F.lit(1)).alias("_files"),
        F.sum(F.when(F.coalesce(is_null_device("physical_device_name"), F.lit(False)), 0).otherwise(1)).alias("_real"),
    )
    j = s.join(files, "backup_set_id", "left")
    reason = (
        F.when(F.col("database_name").isNull(), F.lit("no_database"))
        .when(F.col("is_copy_only") == F.lit(True), F.lit("copy_only"))
        .when(F.col("is_copy_only").isNull(), F.lit("copy_only_unknown"))
        .when(F.coalesce(F.col("_files"), F.lit(0)) == 0, F.lit("no_files"))
        .when(F.col("_real") == 0, F.lit("null_device"))
    )
    return j.select("backup_set_id", *DB, reason.alias("reason")).filter(F.col("reason").isNotNull())


def missing_stripes(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Sets that lack some of the stripe files their family range declares."""
    s = distinct_copies(sets, "backup_sets", ["backup_set_id", "media_set_id", "first_family_number", "last_family_number"]).alias("s")
    stripes = media.select("media_set_id", "family_sequence_number").distinct().alias("m")
    present = (
        s.join(
            stripes,
            (F.col("s.media_set_id") == F.col("m.media_set_id"))
            & F.col("m.family_sequence_number").between(F.col("s.first_family_number"), F.col("s.last_family_number")),
        )
        .groupBy(F.col("s.backup_set_id").alias("backup_set_id"))
        .agg(F.count(F.lit(1)).alias("present"))
    )
    expected = F.greatest(F.col("last_family_number") - F.col("first_family_number") + 1, F.lit(0)).cast("int")
    out = s.join(present, "backup_set_id", "left").select(
        "backup_set_id", expected.alias("expected"), F.coalesce("present", F.lit(0)).cast("int").alias("present")
    )
    return out.filter(F.col("present") < F.col("expected"))


def orphan_media(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Media sets with files but no backup set in the history."""
    m = distinct_copies(media, "media_families", ["media_set_id", "family_sequence_number", "mirror"])
    known = sets.select("media_set_id")
    return m.join(known, "media_set_id", "left_anti").groupBy("media_set_id").agg(F.count(F.lit(1)).alias("files"))


def _usable_log_sets(sets: DataFrame, media: DataFrame) -> DataFrame:
    p = RestorePlanner(sets, media, reuse=False)
    return p.esets.filter((F.col("type") == "L") & (F.col("first_lsn") < F.col("last_lsn")))


def log_chain_forks(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Points where two or more usable log sets start at the same LSN."""
    logs = _usable_log_sets(sets, media)
    forks = logs.groupBy(*DB, "first_lsn").agg(F.count(F.lit(1)).alias("sets"), F.sort_array(F.collect_list("backup_set_id")).alias("set_ids"))
    return forks.filter(F.col("sets") >= 2)


def overlapping_log_databases(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Databases whose usable logs overlap: a log starts below the end of an earlier one."""
    logs = _usable_log_sets(sets, media).select(*DB, "backup_set_id", "first_lsn", "last_lsn")
    scanned = running_max_before(logs, DB, ["first_lsn", "backup_set_id"], "last_lsn", "prior_max")
    over = scanned.filter(F.col("first_lsn") < F.col("prior_max"))
    return over.groupBy(*DB).agg(F.count(F.lit(1)).alias("overlapping_sets"))


def log_sequence_breaks(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Every place a database's usable log does not start where the previous one ended."""
    logs = _usable_log_sets(sets, media).select(*DB, "backup_set_id", "first_lsn", "last_lsn")
    return breaks_of(logs)


def breaks_of(logs: DataFrame) -> DataFrame:
    scanned = previous_row(logs, DB, ["first_lsn", "backup_set_id"], ["backup_set_id", "last_lsn"])
    brk = scanned.filter(F.col("prev_backup_set_id").isNotNull() & (F.col("first_lsn") != F.col("prev_last_lsn")))
    return brk.select(
        *DB,
        "backup_set_id",
        "prev_backup_set_id",
        F.col("prev_last_lsn").alias("gap_from"),
        F.col("first_lsn").alias("gap_to"),
    )


def backup_calendar(sets: DataFrame) -> DataFrame:
    """Per database, type and finish day: sets finished and bytes written."""
    s = distinct_copies(sets, "backup_sets", ["backup_set_id", *DB, "type", "backup_finish_date", "backup_size"]).filter(
        F.col("database_name").isNotNull() & F.col("backup_finish_date").isNotNull()
    )
    return s.groupBy(*DB, "type", F.to_date("backup_finish_date").alias("finish_date")).agg(
        F.count(F.lit(1)).alias("sets"), F.sum("backup_size").cast("long").alias("bytes")
    )


def backup_media_mix(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per server: usable backup files by device class, with the number of distinct sets."""
    p = RestorePlanner(sets, media, reuse=False)
    f = p.efiles.withColumn("device_class", device_class("device_type"))
    return f.groupBy("server_name", "device_class").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("backup_set_id").alias("sets")
    )


def shared_media_sets(sets: DataFrame) -> DataFrame:
    """Media sets holding two or more backups, with the number of databases among them."""
    s = distinct_copies(sets, "backup_sets", ["backup_set_id", "media_set_id", *DB])
    named = F.when(F.col("database_name").isNotNull(), F.struct(*DB))
    g = s.groupBy("media_set_id").agg(F.count(F.lit(1)).alias("sets"), F.countDistinct(named).alias("databases"))
    return g.filter(F.col("sets") >= 2)


def approx_distinct_databases(sets: DataFrame) -> DataFrame:
    """Per server, the number of its distinct database names.

    Names repeat so often that distinct pairs are few after the partial
    aggregation; counting them exactly costs no more than a sketch.
    """
    pairs = sets.select("server_name", "database_name").distinct()
    return pairs.groupBy("server_name").agg(F.count("database_name").alias("databases"))


def approx_backup_duration_quantiles(sets: DataFrame) -> DataFrame:
    """Per backup type: approximate median, 90th and 99th percentile duration in seconds."""
    s = distinct_copies(sets, "backup_sets", ["backup_set_id", "type", "backup_start_date", "backup_finish_date"]).filter(
        F.col("type").isin("D", "I", "L") & F.col("backup_start_date").isNotNull() & F.col("backup_finish_date").isNotNull()
    )
    dur = (F.timestamp_diff("MICROSECOND", F.col("backup_start_date"), F.col("backup_finish_date")) / F.lit(1_000_000.0)).alias("d")
    q = s.select("type", dur).groupBy("type").agg(F.percentile_approx("d", [0.5, 0.9, 0.99], 10_000).alias("q"))
    return q.select("type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("DataFrame", "F", "SET_COLUMNS")]
