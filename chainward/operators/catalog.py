"""Backup sets paired with their files, and which of them a restore may use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.functions import is_null_device
from chainward.schemas import DATABASE_KEY
from chainward.sources import distinct_copies

# Columns of a backup set that travel with each of its files.
SET_COLUMNS = [
    "backup_set_id",
    "media_set_id",
    "server_name",
    "database_name",
    "type",
    "is_copy_only",
    "first_family_number",
    "last_family_number",
    "first_lsn",
    "last_lsn",
    "database_backup_lsn",
    "checkpoint_lsn",
    "backup_start_date",
    "backup_finish_date",
    "backup_size",
]
FILE_COLUMNS = ["family_sequence_number", "mirror", "physical_device_name", "device_type"]

# Public column order of backup_files and eligible_backups.
BACKUP_FILE_COLUMNS = [
    "backup_set_id",
    "server_name",
    "database_name",
    "type",
    "family_sequence_number",
    "mirror",
    "physical_device_name",
    "device_type",
    "first_lsn",
    "last_lsn",
    "database_backup_lsn",
    "checkpoint_lsn",
    "backup_start_date",
    "backup_finish_date",
]


def set_files(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Every set with each file written for it (wide form used inside the jobs).

    A file belongs to a set when it is on the set's media set and its stripe
    number lies in the set's family range.  The equality on ``media_set_id``
    keeps this a hash join; the range is a residual filter.
    """
    s = distinct_copies(sets, "backup_sets", SET_COLUMNS).alias("s")
    m = distinct_copies(media, "media_families", ["media_set_id", *FILE_COLUMNS]).alias("m")
    joined = s.join(
        m,
        (F.col("s.media_set_id") == F.col("m.media_set_id"))
        & F.col("m.family_sequence_number").between(F.col("s.first_family_number"), F.col("s.last_family_number")),
        "inner",
    )
    return joined.select(*[F.col(f"s.{c}") for c in SET_COLUMNS], *[F.col(f"m.{c}") for c in FILE_COLUMNS])


def backup_files(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Pair every backup set with the files (stripes and mirrors) it was written to."""
    return set_files(sets, media).select(*BACKUP_FILE_COLUMNS)


def usable_files(files: DataFrame, databases: DataFrame | None = None) -> DataFrame:
    """Files a restore may read: named database, not copy-only, not on the null device.

    ``databases`` optionally limits the result to (server_name, database_name)
    pairs, matched exactly.
    """
    out = files.filter(
        F.col("database_name").isNotNull()
        & (F.col("is_copy_only") == F.lit(False))
        & ~F.coalesce(is_null_device("physical_device_name"), F.lit(False))
    )
    if databases is not None:
        out = out.join(databases.select(*DATABASE_KEY).distinct(), DATABASE_KEY, "left_semi")
    return out


def eligible_files(sets: DataFrame, media: DataFrame, databases: DataFrame | None = None) -> DataFrame:
    """Wide eligible files: set columns plus file columns."""
    return usable_files(set_files(sets, media), databases)


def eligible_backups(sets: DataFrame, media: DataFrame, databases: DataFrame | None = None) -> DataFrame:
    """Backup files usable for a restore, one row per file, in the backup_files layout."""
    return eligible_files(sets, media, databases).select(*BACKUP_FILE_COLUMNS)


def eligible_sets(sets: DataFrame, media: DataFrame, databases: DataFrame | None = None) -> DataFrame:
    """One row per set (set columns only) that a restore may use and that has at least one usable file."""
    named = distinct_copies(sets, "backup_sets", SET_COLUMNS).filter(F.col("database_name").isNotNull() & (F.col("is_copy_only") == F.lit(False)))
    if databases is not None:
        named = named.join(databases.select(*DATABASE_KEY).distinct(), DATABASE_KEY, "left_semi")
    return with_files(named, media, "left_semi")


def with_files(sets: DataFrame, media: DataFrame, how: str = "inner") -> DataFrame:
    """Rows of ``sets`` joined to the usable files of their media set and family range (copies of a file repeat)."""
    s, m = sets.alias("s"), media.filter(~F.coalesce(is_null_device("physical_device_name"), F.lit(False))).alias("m")
    in_range = F.col("m.family_sequence_number").between(F.col("s.first_family_number"), F.col("s.last_family_number"))
    joined = s.join(m, (F.col("s.media_set_id") == F.col("m.media_set_id")) & in_range, how)
    return joined if how == "left_semi" else joined.select("s.*", *[F.col(f"m.{c}") for c in FILE_COLUMNS])
