"""Follow log backups link by link, without a depth limit and without one task per database.

A log set continues another when it starts at the LSN where the other ends
and both share an epoch (``database_backup_lsn``).  The first links start at a
seed LSN in any epoch.  Each reached set gets its lowest level, so the job is a
shortest-path search over a graph whose links always move to a higher LSN.

1. Sets with the same (database, epoch, first_lsn, last_lsn) are one *class*:
   forked copies of an interval always share their level.
2. All classes are range-partitioned by (database, epoch, first_lsn), so a long
   history spans many slices.  Logs that start at one LSN share a slice.
3. Where a link leaves its slice, the slice is swept once per entry to find how
   many links lead from each LSN it is entered at to each LSN it is left at.
4. These few counts are joined up per chain: they tell at which level a chain
   enters each later slice.  Their number grows with the slices and the logs
   that run across a slice boundary, not with the length of the history.
5. Every slice is swept again from those entries, all slices at once.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainward.operators.ordered import SLICE, slice_by_order
from chainward.session import materialize

DB = ["server_name", "database_name"]
EPOCH_KEY = [*DB, "database_backup_lsn"]
CLASS_KEY = [*EPOCH_KEY, "first_lsn", "last_lsn"]
CHAIN_KEY = ["chain", *DB]
SLICE_KEY = [SLICE, *EPOCH_KEY]

LSN = "decimal(25,0)"
DB_SCHEMA = "server_name string, database_name string"


def _null_safe(left: DataFrame, right: DataFrame, names: list[str]):
    cond = F.lit(True)
    for c in names:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _semi(rows: DataFrame, keys: DataFrame, names: list[str]) -> DataFrame:
    """Rows whose ``names`` occur in ``keys``, as new columns, so that both can be cogrouped."""
    r, k = rows.alias("r"), keys.select(*names).distinct().alias("k")
    return r.join(k, _null_safe(r, k, names), "left_semi").toDF(*rows.columns)


class LogGraph:
    """Interval classes of a set of log backups, cut into LSN slices; independent of any seed."""

    def __init__(self, log_sets: DataFrame):
        classes = log_sets.groupBy(*CLASS_KEY).agg(F.min("backup_set_id").alias("cid"))
        sliced = slice_by_order(classes, EPOCH_KEY, [F.col("first_lsn").asc()])
        following = sliced.select(*EPOCH_KEY, F.col("first_lsn").alias("last_lsn"), F.col(SLICE).alias("next_slice")).distinct()
        self.classes = materialize(sliced.join(following, [*EPOCH_KEY, "last_lsn"], "left"))
        ls, c = log_sets.alias("ls"), self.classes.alias("c")
        self.members = ls.join(c, _null_safe(ls, c, CLASS_KEY)).select("ls.backup_set_id", "c.cid")

    def _starts(self, seeds: DataFrame) -> DataFrame:
        """Where each chain begins: (chain, database, epoch, slice, lsn), once per epoch."""
        at = self.classes.select(*EPOCH_KEY, SLICE, F.col("first_lsn").alias("lsn")).distinct()
        return seeds.select(*CHAIN_KEY, F.col("seed_lsn").alias("lsn")).join(at, [*DB, "lsn"]).distinct()

    def _spans(self, starts: DataFrame) -> DataFrame:
        """Links from each LSN a slice is entered at to each LSN it is left at."""
        leaving = self.classes.filter(F.col("next_slice") != F.col(SLICE))
        entered = leaving.select(F.col("next_slice").alias(SLICE), *EPOCH_KEY, F.col("last_lsn").alias("lsn"))
        entries = _semi(entered.unionByName(starts.select(*SLICE_KEY, "lsn")).distinct(), leaving, SLICE_KEY)
        classes = _semi(self.classes, leaving, SLICE_KEY)
        schema = f"{DB_SCHEMA}, database_backup_lsn {LSN}, entry_lsn {LSN}, exit_lsn {LSN}, exit_slice int, links long"
        return entries.groupBy(*SLICE_KEY).cogroup(classes.groupBy(*SLICE_KEY)).applyInPandas(_cross_slice, schema)

    def levels(self, seeds: DataFrame) -> DataFrame:
        """Levels reached from ``seeds`` (chain, server_name, database_name, seed_lsn).

        Returns (chain, server_name, database_name, backup_set_id, log_level),
        one row per reached set at its lowest level.  A NULL seed reaches nothing.
        """
        starts = materialize(self._starts(seeds))
        s, x = starts.alias("s"), self._spans(starts).alias("x")
        same = [F.col(f"s.{c}") == F.col(f"x.{c}") for c in EPOCH_KEY]
        ahead = s.join(x, [*same, F.col("x.entry_lsn") >= F.col("s.lsn")], "left").select(
            "s.*", "x.entry_lsn", "x.exit_lsn", "x.exit_slice", "x.links"
        )
        schema = f"chain long, {DB_SCHEMA}, database_backup_lsn {LSN}, {SLICE} int, lsn {LSN}, level long"
        entries = ahead.groupBy("chain", *EPOCH_KEY).applyInPandas(_enter_slices, schema)
        swept = (
            entries.groupBy(*SLICE_KEY)
            .cogroup(_semi(self.classes, starts, EPOCH_KEY).groupBy(*SLICE_KEY))
            .applyInPandas(_sweep_slice, f"chain long, {DB_SCHEMA}, cid long, level long")
        )
        return swept.join(self.members, "cid").select(*CHAIN_KEY, "backup_set_id", F.col("level").cast("int").alias("log_level"))


def _sweep(firsts: list, lasts: list, levels: dict, linked: bool = True) -> list[tuple[int, int]]:
    """Positions and levels of the logs reached from ``levels`` (LSN to level of the logs starting there).

    ``firsts`` is ascending.  As every link moves to a higher LSN, one pass
    meets each log after all that lead to it; ``levels`` grows on the way.
    """
    reached = []
    furthest = max(levels)
    for k in range(bisect_left(firsts, min(levels)), len(firsts)):
        if firsts[k] > furthest:
            break
        level = levels.get(firsts[k])
        if level is None:
            continue
        reached.append((k, level))
        if linked:
            levels[lasts[k]] = min(levels.get(lasts[k], level + 1), level + 1)
            furthest = max(furthest, lasts[k])
    return reached


def _cross_slice(entries: pd.DataFrame, classes: pd.DataFrame) -> pd.DataFrame:
    out = []
    if len(entries) and len(classes):
        classes = classes.sort_values("first_lsn")
        firsts, lasts = classes["first_lsn"].tolist(), classes["last_lsn"].tolist()
        left = classes[classes["next_slice"].notna() & (classes["next_slice"] != classes[SLICE])]
        exits = dict(zip(left["last_lsn"], left["next_slice"]))
        key = entries.iloc[0][EPOCH_KEY].tolist()
        for entry in entries["lsn"]:
            levels = {entry: 0}
            _sweep(firsts, lasts, levels)
            out += [(*key, entry, lsn, int(to), levels[lsn]) for lsn, to in exits.items() if lsn in levels]
    return pd.DataFrame(out, columns=[*EPOCH_KEY, "entry_lsn", "exit_lsn", "exit_slice", "links"])


def _enter_slices(ahead: pd.DataFrame) -> pd.DataFrame:
    """The level at which one chain enters each slice of an epoch, from its start onwards."""
    start = ahead.iloc[0]
    found = {start["lsn"]: (1, start[SLICE])}
    spans = ahead[ahead["entry_lsn"].notna()].sort_values("entry_lsn")
    for entry, lsn, to, links in zip(spans["entry_lsn"], spans["exit_lsn"], spans["exit_slice"], spans["links"]):
        if entry in found:
            level = found[entry][0] + int(links)
            if lsn not in found or level < found[lsn][0]:
                found[lsn] = (level, int(to))
    key = start[["chain", *EPOCH_KEY]].tolist()
    rows = [(*key, to, lsn, level) for lsn, (level, to) in found.items()]
    return pd.DataFrame(rows, columns=["chain", *EPOCH_KEY, SLICE, "lsn", "level"])


def _sweep_slice(entries: pd.DataFrame, classes: pd.DataFrame) -> pd.DataFrame:
    """Levels of one slice's classes for every chain that enters it; a NULL epoch has no links."""
    out = []
    if len(entries) and len(classes):
        classes = classes.sort_values("first_lsn")
        firsts, lasts, cids = (classes[c].tolist() for c in ("first_lsn", "last_lsn", "cid"))
        server, database, epoch = entries.iloc[0][EPOCH_KEY]
        for chain, at in entries.groupby("chain"):
            levels = dict(zip(at["lsn"], at["level"]))
            out += [(chain, server, database, cids[k], level) for k, level in _sweep(firsts, lasts, levels, not pd.isna(epoch))]
    return pd.DataFrame(out, columns=[*CHAIN_KEY, "cid", "level"])
