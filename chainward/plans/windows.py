"""How far each database can be restored, and what the loss of a storage host would change.

A full backup, or a differential on top of one, makes the LSN where it ends
restorable.  A log backup that holds a restorable LSN carries a restore on to
its own end.  What can be restored is therefore the part of each unbroken
stretch of logs that lies at or after the first such backup in it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainward.operators.catalog import eligible_files
from chainward.operators.loggraph import DB
from chainward.operators.spans import merge_spans
from chainward.session import materialize

SET_FACTS = ["backup_set_id", *DB, "type", "first_lsn", "last_lsn", "database_backup_lsn", "checkpoint_lsn", "backup_start_date", "backup_finish_date"]


def storage_host() -> Column:
    """Machine that stores a file: named by its network path or URL, else the server that wrote it."""
    named = F.regexp_extract("physical_device_name", r"(?:^\\\\|://)([^\\/]*)", 1)
    own = F.substring_index("server_name", "\\", 1)
    host = F.when(named.isin("", ".", "?"), own).otherwise(F.coalesce(named, own))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def whole_sets(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Sets with a usable file for every stripe, and ``lost_with``: the hosts that each hold all copies of some stripe."""
    files = eligible_files(sets, media).withColumn("_host", storage_host())
    family = ["first_family_number", "last_family_number"]
    stripes = files.groupBy(*SET_FACTS, *family, "family_sequence_number").agg(F.min("_host").alias("_host"), F.max("_host").alias("_other"))
    only = F.when(F.col("_host") == F.col("_other"), F.col("_host"))
    found = stripes.groupBy(*SET_FACTS, *family).agg(F.count(F.lit(1)).alias("_stripes"), F.array_sort(F.collect_set(only)).alias("lost_with"))
    return found.filter("_stripes = last_family_number - first_family_number + 1").select(*SET_FACTS, "lost_with")


def restore_spans(whole: DataFrame) -> DataFrame:
    """Spans for :func:`merge_spans`: logs, and the ends of fulls and differentials as spans of one LSN with a ``base``.

    A differential is also lost with a host that holds all fulls it builds on.
    """
    fulls = whole.filter((F.col("type") == "D") & F.col("backup_start_date").isNotNull())
    # Fulls with one checkpoint differ in few ways only: one array for each set of hosts.
    under = fulls.groupBy(*DB, F.col("checkpoint_lsn").alias("database_backup_lsn")).agg(F.collect_set("lost_with").alias("_fulls"))
    common = F.aggregate("_fulls", F.col("_fulls")[0], F.array_intersect)
    diffs = whole.filter("type = 'I'").join(under, [*DB, "database_backup_lsn"]).withColumn("lost_with", F.array_sort(F.array_union("lost_with", common)))
    logs = whole.filter("type = 'L' AND first_lsn < last_lsn")
    finish = F.col("backup_finish_date")
    end = F.struct(F.col("last_lsn").alias("lsn"), finish.alias("time")).alias("end")
    base = F.struct(F.col("last_lsn").alias("lsn"), finish.isNull().alias("unknown"), finish.alias("time"))
    facts = [*DB, "lost_with", "last_lsn", "backup_finish_date"]
    bases = fulls.select(*facts).unionByName(diffs.select(*facts)).filter("last_lsn IS NOT NULL")
    return bases.select(*DB, "lost_with", F.col("last_lsn").alias("from_lsn"), end, base.alias("base")).unionByName(
        logs.select(*DB, "lost_with", F.col("first_lsn").alias("from_lsn"), end, F.when(F.lit(False), base).alias("base"))
    )


def restore_windows(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per database, the unbroken LSN ranges it can be restored to, from any of its fulls.

    The gaps between a database's rows are the holes in its history.
    """
    merged = merge_spans(restore_spans(whole_sets(sets, media)), DB).filter("base IS NOT NULL")
    return merged.select(
        *DB,
        F.col("base.lsn").alias("from_lsn"),
        F.col("end.lsn").alias("to_lsn"),
        F.col("base.time").alias("from_time"),
        F.col("end.time").alias("to_time"),
    )


def backup_host_loss(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Databases that could be restored less far, or not at all, if one storage host were lost; a row per host and database.

    Spans lost with the same hosts are merged first.  Only these few stretches
    are then looked at once for each host, not every backup.
    """
    stretches = materialize(merge_spans(restore_spans(whole_sets(sets, media)), [*DB, "lost_with"]))
    hosts = stretches.select(*DB, F.explode("lost_with").alias("host")).distinct()
    nothing = stretches.select(*DB, F.lit(None).cast("string").alias("host")).distinct()
    left = stretches.join(hosts.unionByName(nothing), DB).filter(F.col("host").isNull() | ~F.array_contains("lost_with", F.col("host")))
    ends = merge_spans(left, ["host", *DB]).filter("base IS NOT NULL").groupBy("host", *DB).agg(F.max("end").alias("end"))
    ends = materialize(ends)
    whole = ends.filter("host IS NULL").select(*DB, F.col("end.lsn").alias("end_lsn"), F.col("end.time").alias("end_time"))
    without = ends.filter("host IS NOT NULL").select("host", *DB, F.col("end.lsn").alias("left_lsn"), F.col("end.time").alias("left_time"))
    found = hosts.join(whole, DB).join(without, ["host", *DB], "left").filter("left_lsn IS NULL OR left_lsn < end_lsn")
    return found.select("host", *DB, "end_lsn", "end_time", "left_lsn", "left_time")
