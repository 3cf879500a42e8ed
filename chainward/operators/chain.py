"""Pick the full, differential and first log of each chain, and assemble the plan.

A *chain* is one restore being planned: normally one per database, but also
one per restore request or one per candidate full backup.  Every step is keyed
by (chain, server_name, database_name); ``chain`` is 0 when the database alone
identifies it.

"Latest"/"earliest" picks are aggregations of a struct whose field order is
the ranking, so Spark combines partially before the shuffle and a database
with a huge history never becomes one task.  In Spark's struct ordering a
NULL field sorts lowest, which is exactly "a NULL finish ranks below every
date" for ``max`` and "a NULL finish counts as earliest" for ``min``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainward.functions import device_label, restore_type
from chainward.operators.catalog import with_files
from chainward.operators.loggraph import CHAIN_KEY, DB
from chainward.operators.logruns import LogRuns
from chainward.operators.ordered import number_rows, running_max_before
from chainward.session import materialize

# Stages of a restore plan, in the order the files are restored.
STAGE_FULL, STAGE_DIFFERENTIAL, STAGE_FIRST_LOG, STAGE_LOG_CHAIN = 1, 2, 3, 4

# Columns of the chosen-set operators (latest_full, latest_differential, first_log).
PICKED_COLUMNS = [
    "server_name",
    "database_name",
    "backup_set_id",
    "family_sequence_number",
    "mirror",
    "physical_device_name",
    "device_type",
    "first_lsn",
    "last_lsn",
    "database_backup_lsn",
    "checkpoint_lsn",
    "backup_finish_date",
]


def _latest(candidates: DataFrame, keys: list[str], payload: list[str], prefix: str) -> DataFrame:
    """Per key, the candidate with the latest finish (NULL lowest), ties to the lowest id."""
    rank = F.struct(
        F.col("backup_finish_date").alias("finish"),
        (-F.col("backup_set_id")).alias("neg_id"),
        *[F.col(c) for c in payload],
    )
    picked = candidates.groupBy(*keys).agg(F.max(rank).alias("_pick"))
    return picked.select(
        *keys,
        (-F.col("_pick.neg_id")).alias(f"{prefix}_set_id"),
        *[F.col(f"_pick.{c}").alias(f"{prefix}_{c}") for c in payload],
    )


def _earliest(candidates: DataFrame, keys: list[str], payload: list[str], prefix: str) -> DataFrame:
    """Per key, the candidate with the earliest finish (NULL earliest), ties to the lowest id."""
    rank = F.struct(F.col("backup_finish_date").alias("finish"), F.col("backup_set_id").alias("id"), *[F.col(c) for c in payload])
    picked = candidates.groupBy(*keys).agg(F.min(rank).alias("_pick"))
    return picked.select(
        *keys,
        F.col("_pick.id").alias(f"{prefix}_set_id"),
        *[F.col(f"_pick.{c}").alias(f"{prefix}_{c}") for c in payload],
    )


def full_candidates(esets: DataFrame, max_full_date: dt.date | None = None, require_start: bool = True) -> DataFrame:
    """Eligible full backups that may start a chain.

    With ``require_start`` a set without a start date never competes, bound or
    not; the bound compares the start's calendar date.
    """
    out = esets.filter(F.col("type") == "D")
    if require_start:
        out = out.filter(F.col("backup_start_date").isNotNull())
    if max_full_date is not None:
        out = out.filter(F.to_date("backup_start_date") <= F.lit(max_full_date))
    return out


def choose_fulls(candidates: DataFrame, chain: Column | None = None) -> DataFrame:
    """Per chain, the latest full: (chain, server, database, full_set_id, full_last_lsn, full_checkpoint_lsn)."""
    return choose_latest_fulls(candidates.withColumn("chain", chain if chain is not None else F.lit(0).cast("long")))


def choose_latest_fulls(candidates: DataFrame) -> DataFrame:
    """As :func:`choose_fulls`, for candidates that name their ``chain``."""
    return _latest(candidates, CHAIN_KEY, ["last_lsn", "checkpoint_lsn"], "full")


def every_full(candidates: DataFrame) -> DataFrame:
    """Each candidate full as its own chain, keyed by its set id."""
    return candidates.select(
        F.col("backup_set_id").alias("chain"),
        *DB,
        F.col("backup_set_id").alias("full_set_id"),
        F.col("last_lsn").alias("full_last_lsn"),
        F.col("checkpoint_lsn").alias("full_checkpoint_lsn"),
    )


def choose_differentials(esets: DataFrame, fulls: DataFrame, allowed: Column | None = None) -> DataFrame:
    """Per chain, the latest eligible differential taken on top of the chosen full.

    ``allowed`` limits them by their set's columns and those of ``fulls``.
    """
    diffs = esets.filter(F.col("type") == "I").select(*DB, "backup_set_id", "backup_finish_date", "last_lsn", F.col("database_backup_lsn").alias("full_checkpoint_lsn"))
    joined = diffs.join(fulls, [*DB, "full_checkpoint_lsn"])
    return _latest(joined if allowed is None else joined.filter(allowed), CHAIN_KEY, ["last_lsn"], "diff")


def bases(fulls: DataFrame, diffs: DataFrame) -> DataFrame:
    """Per chain, the LSN the first log must contain: the differential's end, else the full's."""
    joined = fulls.join(diffs, CHAIN_KEY, "left")
    has_diff = F.col("diff_set_id").isNotNull()
    return joined.select(
        *CHAIN_KEY,
        "full_set_id",
        "diff_set_id",
        F.when(has_diff, F.col("diff_last_lsn")).otherwise(F.col("full_last_lsn")).alias("base_lsn"),
        has_diff.alias("from_differential"),
    )


def _first_logs_by_range(logs: DataFrame, base: DataFrame) -> DataFrame:
    l = logs.alias("l")
    b = base.alias("b")
    joined = l.join(
        b,
        (F.col("l.server_name") == F.col("b.server_name"))
        & (F.col("l.database_name") == F.col("b.database_name"))
        & (F.col("l.first_lsn") <= F.col("b.base_lsn"))
        & (F.col("b.base_lsn") <= F.col("l.last_lsn")),
    ).select(F.col("b.chain"), *[F.col(f"l.{c}") for c in ("server_name", "database_name", "backup_set_id", "backup_finish_date", "last_lsn")])
    return _earliest(joined, CHAIN_KEY, ["last_lsn"], "first_log")


def _first_logs_of_many(logs: DataFrame, base: DataFrame) -> DataFrame:
    """First logs when a database has many chains, without pairing chains with logs.

    The base points of a database are numbered, so each log holds a range of
    numbers.  A range is made of few aligned blocks whose lengths are powers of
    two; each block keeps its earliest log, and a point looks at the blocks it
    lies in, one of each length.  However many logs overlap, the work is that
    of logs plus points, times the number of lengths.
    """
    points = base.filter(F.col("base_lsn").isNotNull()).select(*DB, F.col("base_lsn").alias("lsn")).distinct()
    points = materialize(number_rows(points, DB, [F.col("lsn")], {"number": []}))
    lengths = F.sequence(F.lit(0), F.lit((points.agg(F.max("number")).first()[0] or 0).bit_length()))

    log = F.struct(F.col("backup_finish_date").alias("finish"), F.col("backup_set_id").alias("id"), F.col("last_lsn").alias("last_lsn"))
    held = logs.filter("first_lsn <= last_lsn").withColumn("log", log)
    ends = [held.select(*DB, F.col(lsn).alias("lsn"), F.lit(kind).alias("kind"), "log") for kind, lsn in ((0, "first_lsn"), (2, "last_lsn"))]
    scanned = ends[0].unionByName(ends[1]).unionByName(points.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    counted = running_max_before(scanned, DB, ["lsn", "kind", "log"], "number", "points").filter("kind != 1")
    before = F.coalesce("points", F.lit(0).cast("long"))
    # Points from number ``low`` (counted from 0) up to, not including, ``high`` lie in the log.
    ranges = counted.groupBy(*DB, "log").agg(F.min(before).alias("low"), F.max(before).alias("high")).filter("low < high")

    def blocks(length: Column) -> Column:
        low, high = (F.call_function("shiftright", x, length) for x in (F.col("low") + F.call_function("shiftleft", F.lit(1).cast("long"), length) - 1, F.col("high")))
        ends = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
        return F.when(low < high, F.transform(F.array_compact(ends), lambda n: F.struct(length.alias("length"), n.alias("block"))))

    at = [*DB, "length", "block"]
    made = ranges.select(*DB, "log", F.explode(F.flatten(F.array_compact(F.transform(lengths, blocks)))).alias("_at")).select(*DB, "log", "_at.*")
    earliest = made.groupBy(*at).agg(F.min("log").alias("log"))
    asked = points.select(*DB, "lsn", "number", F.explode(lengths).alias("length")).withColumn("block", F.expr("shiftright(number - 1, length)"))
    found = asked.join(earliest, at).groupBy(*DB, F.col("lsn").alias("base_lsn")).agg(F.min("log").alias("log"))
    return base.join(found, [*DB, "base_lsn"]).select(
        *CHAIN_KEY, F.col("log.id").alias("first_log_set_id"), F.col("log.last_lsn").alias("first_log_last_lsn")
    )


def choose_first_logs(esets: DataFrame, base: DataFrame, many_per_database: bool = False) -> DataFrame:
    """Per chain, the earliest log whose closed LSN interval contains the base LSN.

    With one chain per database a range join on the database is linear (each
    log meets one base).  With many chains per database a lookup by blocks of
    LSNs takes its place.
    """
    logs = esets.filter(F.col("type") == "L")
    if many_per_database:
        return _first_logs_of_many(logs, base)
    return _first_logs_by_range(logs, base)


def seeds(base: DataFrame, first_logs: DataFrame) -> DataFrame:
    """Per chain with a full, the LSN the chain logs start from (NULL without a first log)."""
    joined = base.join(first_logs, CHAIN_KEY, "left")
    return joined.select(*CHAIN_KEY, "first_log_set_id", F.col("first_log_last_lsn").alias("seed_lsn"))


def chain_log_sets(esets: DataFrame, follow_empty: bool = False) -> DataFrame:
    """Log sets a chain may follow: non-empty intervals (or, for the legacy rules, non-inverted ones)."""
    logs = esets.filter(F.col("type") == "L")
    if follow_empty:
        return logs.filter(F.col("first_lsn") <= F.col("last_lsn"))
    return logs.filter(F.col("first_lsn") < F.col("last_lsn"))


class Chains:
    """Every step of restore planning for a set of chains.

    ``esets`` are eligible sets, ``media`` the backup files, ``fulls`` the
    chosen fulls.  The per-chain picks (full, differential, base, first log,
    seed) are one small row per chain, written once and reused by every later
    step.  ``diffs`` are the chosen differentials, by default
    the latest of each full; ``carry`` names set columns that ``log_levels`` keeps.
    """

    def __init__(
        self,
        esets: DataFrame,
        media: DataFrame,
        fulls: DataFrame,
        follow_empty: bool = False,
        many_per_database: bool = False,
        diffs: DataFrame | None = None,
        carry: tuple[str, ...] = (),
    ):
        self.esets = esets
        self.media = media
        if diffs is None:
            diffs = choose_differentials(esets, fulls)
        base = materialize(bases(fulls, diffs)) if many_per_database else bases(fulls, diffs)
        firsts = choose_first_logs(esets, base, many_per_database)
        picks = base.join(fulls.select(*CHAIN_KEY, "full_last_lsn", "full_checkpoint_lsn"), CHAIN_KEY).join(firsts, CHAIN_KEY, "left")
        self.picks = materialize(picks)
        self.fulls = self.picks.select(*CHAIN_KEY, "full_set_id", "full_last_lsn", "full_checkpoint_lsn")
        self.diffs = self.picks.filter(F.col("diff_set_id").isNotNull()).select(*CHAIN_KEY, "diff_set_id")
        self.bases = self.picks.select(*CHAIN_KEY, "full_set_id", "diff_set_id", "base_lsn", "from_differential")
        self.first_logs = self.picks.filter(F.col("first_log_set_id").isNotNull()).select(
            *CHAIN_KEY, "first_log_set_id", "first_log_last_lsn"
        )
        self.seeds = self.picks.select(*CHAIN_KEY, "first_log_set_id", F.col("first_log_last_lsn").alias("seed_lsn"))
        # Links lead to higher LSNs only: logs before a database's first seed are in no chain.
        lowest = self.seeds.groupBy(*DB).agg(F.min("seed_lsn").alias("_lowest"))
        logs = chain_log_sets(esets, follow_empty).join(lowest, DB).filter("first_lsn >= _lowest").drop("_lowest")
        levels = LogRuns(logs, carry).levels(self.seeds.select(*CHAIN_KEY, "seed_lsn"))
        # An empty first log starts where it ends, so it would follow itself.
        followed = levels.join(self.first_logs.select(*CHAIN_KEY, "first_log_set_id"), CHAIN_KEY)
        self.log_levels = followed.filter("backup_set_id != first_log_set_id").drop("first_log_set_id")

    def plan_sets(self) -> DataFrame:
        """(chain, server, database, backup_set_id, stage, log_level) for every set in a plan."""
        zero = F.lit(0)
        staged = [
            self.fulls.select(*CHAIN_KEY, F.col("full_set_id").alias("backup_set_id"), F.lit(STAGE_FULL).alias("stage"), zero.alias("log_level")),
            self.diffs.select(*CHAIN_KEY, F.col("diff_set_id").alias("backup_set_id"), F.lit(STAGE_DIFFERENTIAL).alias("stage"), zero.alias("log_level")),
            self.first_logs.select(
                *CHAIN_KEY, F.col("first_log_set_id").alias("backup_set_id"), F.lit(STAGE_FIRST_LOG).alias("stage"), zero.alias("log_level")
            ),
            self.log_levels.select(*CHAIN_KEY, "backup_set_id", F.lit(STAGE_LOG_CHAIN).alias("stage"), "log_level"),
        ]
        out = staged[0]
        for part in staged[1:]:
            out = out.unionByName(part)
        return out

    def assembled(self) -> DataFrame:
        """Plan files with ``file_no`` (per chain) and ``restore_order`` (per chain and stripe)."""
        return number_files(self.files_of(self.plan_sets()))

    def files_of(self, plan_sets: DataFrame) -> DataFrame:
        """Usable files of the sets of a plan."""
        return files_of_sets(plan_sets, self.esets, self.media)


def files_of_sets(picked: DataFrame, esets: DataFrame, media: DataFrame) -> DataFrame:
    """Rows of ``picked`` (with a backup_set_id) with the set's other columns, once per usable file.

    Copies of file rows are removed after the join, when few rows are left.
    """
    known = [c for c in esets.columns if c == "backup_set_id" or c not in picked.columns]
    return with_files(picked.join(esets.select(*known), "backup_set_id"), media).distinct()


def number_files(files: DataFrame) -> DataFrame:
    """Number plan files per chain (``file_no``) and per chain and stripe (``restore_order``)."""
    order = [F.col(c).asc_nulls_first() for c in ("stage", "log_level", "backup_set_id", "family_sequence_number", "mirror", "physical_device_name")]
    numbered = number_rows(files, CHAIN_KEY, order, {"file_no": [], "restore_order": ["family_sequence_number"]})
    return numbered.withColumns({c: F.col(c).cast("int") for c in ("file_no", "restore_order")})


def plan_columns(assembled: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The restore plan layout from assembled chain files."""
    return assembled.select(
        *(extra or []),
        "server_name",
        "database_name",
        "file_no",
        "restore_order",
        restore_type("type").alias("restore_type"),
        device_label("device_type").alias("device_type"),
        F.col("physical_device_name").alias("physical_file_name"),
        "backup_set_id",
    )
