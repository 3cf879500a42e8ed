"""Which backup files can go while every restore to a recent point stays possible.  Files are listed, never deleted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.functions import is_null_device, local_time
from chainward.operators.catalog import FILE_COLUMNS, eligible_sets, with_files
from chainward.operators.chain import choose_fulls, full_candidates
from chainward.operators.loggraph import DB
from chainward.sources import distinct_copies

#: How far back restores must stay possible.
KEEP = dt.timedelta(days=16)
FILES_AS_OF = dt.datetime(2026, 1, 1)
FILE_KEY = ["media_set_id", "family_sequence_number", "mirror"]


def anchors(sets: DataFrame, media: DataFrame, until: dt.datetime) -> DataFrame:
    """Per database, the latest full that finished by ``until`` and has a usable file for each of its stripes.

    Any later point can be restored from it, so nothing older is needed.
    """
    ended = full_candidates(eligible_sets(sets, media)).filter((F.col("backup_finish_date") <= local_time(until)) & F.col("last_lsn").isNotNull())
    stripes = with_files(ended, media).groupBy("backup_set_id").agg(F.count_distinct("family_sequence_number").alias("_stripes"))
    whole = ended.join(stripes, "backup_set_id").filter("_stripes = last_family_number - first_family_number + 1")
    picked = choose_fulls(whole).select(F.col("full_set_id").alias("backup_set_id"))
    return whole.join(picked, "backup_set_id", "left_semi").select(*DB, F.col("last_lsn").alias("anchor_lsn"), F.col("backup_finish_date").alias("anchor_finish"))


def deletable_backup_files(sets: DataFrame, media: DataFrame, as_of: dt.datetime = FILES_AS_OF, keep: dt.timedelta = KEEP) -> DataFrame:
    """Backup files that no restore to a point after ``as_of - keep`` can need.

    A backup is superseded when it ends before its database's anchor, by LSN
    and by time.  A file can go when all its backups are superseded and no file
    that must stay, on any server, has its path.
    """
    backups = distinct_copies(sets, "backup_sets", ["backup_set_id", "media_set_id", *DB, "first_family_number", "last_family_number", "last_lsn", "backup_finish_date"])
    older = (F.col("last_lsn") < F.col("anchor_lsn")) & (F.col("backup_finish_date") < F.col("anchor_finish"))
    rated = backups.join(anchors(sets, media, as_of - keep), DB, "left").withColumn("_superseded", F.coalesce(older, F.lit(False)))
    s = rated.select("backup_set_id", F.col("media_set_id").alias("_media"), "server_name", "first_family_number", "last_family_number", "_superseded")
    files = distinct_copies(media, "media_families", ["media_set_id", *FILE_COLUMNS])
    held = (F.col("media_set_id") == F.col("_media")) & F.col("family_sequence_number").between(F.col("first_family_number"), F.col("last_family_number"))
    known = files.join(s, held, "left").groupBy("media_set_id", *FILE_COLUMNS).agg(
        F.min(F.coalesce("_superseded", F.lit(False))).alias("_free"), F.max_by("server_name", "backup_set_id").alias("server_name")
    )
    path = F.lower("physical_device_name")
    needed = known.filter("NOT _free").select(path.alias("_path")).distinct()
    free = known.filter(F.col("_free") & ~is_null_device("physical_device_name"))
    return free.join(needed, path == F.col("_path"), "left_anti").select(*FILE_KEY, "server_name", "physical_device_name", "device_type")
