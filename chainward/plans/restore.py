"""Restore planning over a whole fleet's backup history.

Each public function takes the two catalog tables as DataFrames (and
parameters) and returns one result DataFrame.  :class:`RestorePlanner` holds
the shared intermediate steps so several results can be produced from one
read of the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.operators.catalog import BACKUP_FILE_COLUMNS, eligible_files, eligible_sets
from chainward.operators.chain import (
    PICKED_COLUMNS,
    Chains,
    bases,
    choose_differentials,
    choose_first_logs,
    choose_fulls,
    files_of_sets,
    full_candidates,
    plan_columns,
    seeds,
)
from chainward.operators.loggraph import DB
from chainward.session import materialize

# Default bound of the as-of plans: fulls started on or before this date.
DEFAULT_MAX_FULL_DATE = dt.date(2025, 12, 1)


class RestorePlanner:
    """Eligible sets of a catalog, computed once and reused; their files are joined where a result needs them."""

    def __init__(self, sets: DataFrame, media: DataFrame, databases: DataFrame | None = None, reuse: bool = True):
        """``reuse`` writes the eligible sets once for the many steps of a plan;
        results that read them once or twice leave them as plain transformations."""
        self.sets = sets
        self.media = media
        self.databases = databases
        found = eligible_sets(sets, media, databases)
        self.esets = materialize(found) if reuse else found

    @property
    def efiles(self) -> DataFrame:
        """Eligible files with their set's columns."""
        return eligible_files(self.sets, self.media, self.databases)

    def fulls(self, max_full_date: dt.date | None = None, require_start: bool = True) -> DataFrame:
        return choose_fulls(full_candidates(self.esets, max_full_date, require_start))

    def chains(self, fulls: DataFrame, follow_empty: bool = False, many_per_database: bool = False) -> Chains:
        return Chains(self.esets, self.media, fulls, follow_empty, many_per_database)

    def files_of(self, picked: DataFrame, set_col: str) -> DataFrame:
        """Eligible files of the sets named in ``picked[set_col]``."""
        ids = picked.select(F.col(set_col).alias("backup_set_id")).distinct()
        return files_of_sets(ids, self.esets, self.media).select(*PICKED_COLUMNS)


def latest_full(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Files of each database's most recent eligible full backup (NULL start allowed)."""
    p = RestorePlanner(sets, media, reuse=False)
    return p.files_of(p.fulls(require_start=False), "full_set_id")


def latest_full_as_of(sets: DataFrame, media: DataFrame, max_full_date: dt.date | None = DEFAULT_MAX_FULL_DATE) -> DataFrame:
    """Files of each database's latest eligible full started on or before ``max_full_date``."""
    p = RestorePlanner(sets, media, reuse=False)
    return p.files_of(p.fulls(max_full_date), "full_set_id")


def latest_differential(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Files of each database's latest differential based on its chosen full."""
    p = RestorePlanner(sets, media)
    return p.files_of(choose_differentials(p.esets, p.fulls()), "diff_set_id")


def base_lsn(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per database with a full, the LSN the first log backup must cover."""
    p = RestorePlanner(sets, media)
    fulls = p.fulls()
    return bases(fulls, choose_differentials(p.esets, fulls)).select(*DB, "base_lsn", "from_differential")


def first_log(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Files of each database's first log backup: the earliest containing the base LSN."""
    p = RestorePlanner(sets, media)
    fulls = p.fulls()
    b = bases(fulls, choose_differentials(p.esets, fulls))
    return p.files_of(choose_first_logs(p.esets, b), "first_log_set_id")


def log_seed(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per database with a full, the LSN the rest of the log chain must start from."""
    p = RestorePlanner(sets, media)
    fulls = p.fulls()
    b = bases(fulls, choose_differentials(p.esets, fulls))
    return seeds(b, choose_first_logs(p.esets, b)).select(*DB, "seed_lsn")


def nonempty_logs(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Eligible log files with a non-empty LSN range: the only logs a chain may follow."""
    p = RestorePlanner(sets, media, reuse=False)
    return p.efiles.filter((F.col("type") == "L") & (F.col("first_lsn") < F.col("last_lsn"))).select(*BACKUP_FILE_COLUMNS)


def log_chain(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Per database, the log sets of the unbroken chain from its seed, each at its lowest level."""
    p = RestorePlanner(sets, media)
    return p.chains(p.fulls()).log_levels.select(*DB, "backup_set_id", "log_level")


def assemble_chain(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Full, differential, first log and chain logs of each database as one numbered file list."""
    p = RestorePlanner(sets, media)
    a = p.chains(p.fulls()).assembled()
    return a.select(
        *DB, "file_no", "stage", "log_level", "backup_set_id", "family_sequence_number", "mirror", "type", "device_type", "physical_device_name"
    )


def restore_order(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Position of each plan file among the plan files of the same stripe number."""
    p = RestorePlanner(sets, media)
    return p.chains(p.fulls()).assembled().select(*DB, "file_no", "restore_order")


def classify_backups(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Label each plan file as a database or log restore and as a disk or tape device."""
    return restore_chain(sets, media).select(*DB, "file_no", "restore_type", "device_type")


def restore_chain(sets: DataFrame, media: DataFrame, max_full_date: dt.date | None = None, databases: DataFrame | None = None) -> DataFrame:
    """The restore plan of every database: which files to restore, in which order.

    Columns: server_name, database_name, file_no, restore_order, restore_type,
    device_type, physical_file_name, backup_set_id.
    """
    p = RestorePlanner(sets, media, databases)
    return plan_columns(p.chains(p.fulls(max_full_date)).assembled())


def restore_chain_as_of(sets: DataFrame, media: DataFrame, max_full_date: dt.date | None = DEFAULT_MAX_FULL_DATE) -> DataFrame:
    """Restore plans that start from the latest full started on or before ``max_full_date``."""
    return restore_chain(sets, media, max_full_date)


def restore_chain_legacy(sets: DataFrame, media: DataFrame) -> DataFrame:
    """Restore plans under the older, looser rules: fulls without a start date compete, empty logs are followed."""
    p = RestorePlanner(sets, media)
    return plan_columns(p.chains(p.fulls(require_start=False), follow_empty=True).assembled())


def write_keyed(table: DataFrame, path: str, keys: list[str], order: list[str]) -> DataFrame:
    """Write a numbered result to a new folder, each key's rows together and in ``order``; returns the written table.

    Numbering has dealt the rows to slices by key and order already, so they
    are only sorted within their slice: a large database spans several files,
    and no task writes it alone.  The folder must not exist, so nothing is
    overwritten.
    """
    table.sortWithinPartitions(*keys, *order).write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
