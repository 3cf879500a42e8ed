"""Follow log backups along unbroken runs.

Within one epoch of a database, log backups normally lie end to end.  Those
that another log continues are *stems*.  Numbered in LSN order, with a new run
after each gap, a chain is simply the rest of the run that holds its seed: its
levels are differences of places.  A log that none continues takes the place
after the stem it starts at the end of, so extra logs that lead nowhere disturb
nothing, and copies of one interval share a place.

Only runs whose stems overlap or fork, so that a chain has several ways to go
on, are searched link by link (:class:`~chainward.operators.loggraph.LogGraph`),
and only if a chain starts there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainward.operators.loggraph import CHAIN_KEY, DB, EPOCH_KEY, LogGraph
from chainward.operators.ordered import SLICE, attach_carried, carried
from chainward.session import materialize, slice_count

RUN_KEY = [*EPOCH_KEY, "run"]


class LogRuns:
    """Log backups (non-inverted LSN ranges) with their run and place; ``carry`` columns travel along.

    The logs are range-partitioned by epoch and LSN, so that a long history
    spans many slices, numbered within their slice and written once.
    """

    def __init__(self, log_sets: DataFrame, carry: tuple[str, ...] = ()):
        self.carry = carry
        columns = [*EPOCH_KEY, "first_lsn", "last_lsn", "backup_set_id"]
        logs = log_sets.select(*columns, *(c for c in carry if c not in columns))
        # Without an epoch, logs have no links: none of them is a stem.
        continued = logs.select(*EPOCH_KEY, F.col("first_lsn").alias("last_lsn"), F.lit(True).alias("_next")).distinct()
        marked = logs.join(continued, [*EPOCH_KEY, "last_lsn"], "left").withColumn("stem", F.col("_next").isNotNull()).drop("_next")
        ranged = marked.repartitionByRange(slice_count(log_sets.sparkSession), *EPOCH_KEY, "first_lsn").withColumn(SLICE, F.spark_partition_id())

        ordered = Window.partitionBy(SLICE, *EPOCH_KEY).orderBy("first_lsn", F.col("stem").desc(), "last_lsn")
        before, so_far = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(Window.unboundedPreceding, 0)
        first, last, stem = F.col("first_lsn"), F.col("last_lsn"), F.col("stem")
        interval = F.struct("first_lsn", "last_lsn")
        earlier = {
            "_copy": F.coalesce(F.lag(interval).over(ordered) == interval, F.lit(False)),
            "_reach": F.max(F.when(stem, last)).over(before),
            "_latest": F.max(F.when(stem, first)).over(before),
        }
        new = stem & ~F.col("_copy")
        steps = {
            "place": F.sum(new.cast("long")).over(so_far),
            "run": F.sum((new & F.coalesce(first > F.col("_reach"), F.lit(False))).cast("long")).over(so_far),
            "tangled": stem & ((first == last) | (new & F.coalesce((first < F.col("_reach")) | (first == F.col("_latest")), F.lit(False)))),
            # Places from the stem before to a log that none continues; NULL if it starts at no stem's end.
            "step": F.when(stem | (first == F.col("_latest")), 0).when(first == F.col("_reach"), 1),
            "alone": ~stem & F.col("_reach").isNull(),
        }
        written = materialize(ranged.withColumns(earlier).withColumns(steps).drop(*earlier))

        parts = written.groupBy(SLICE, *EPOCH_KEY).agg(
            F.min(F.when(stem, first)).alias("_from"), F.max(F.when(stem, last)).alias("_to"), F.max("place").alias("_places"), F.max("run").alias("_runs")
        )
        across = Window.partitionBy(*EPOCH_KEY).orderBy(SLICE)
        slices_before = across.rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumn("_reach", F.max("_to").over(slices_before))
        parts = parts.withColumn("_begins", F.coalesce(F.col("_from") > F.col("_reach"), F.lit(False)).cast("long"))
        shifts = {
            "_reach": F.col("_reach"),
            "_place_shift": F.coalesce(F.sum("_places").over(slices_before), F.lit(0)),
            "_run_shift": F.coalesce(F.sum("_runs").over(slices_before), F.lit(0))
            + F.sum("_begins").over(across),
            "_begins": F.col("_begins"),
            # A stem that reaches into a later slice joins runs there: the whole epoch is then one tangled run.
            "_merged": F.max(F.coalesce(F.col("_from") < F.col("_reach"), F.lit(False))).over(Window.partitionBy(*EPOCH_KEY)),
        }
        shifted = carried(parts.withColumns(shifts).select(SLICE, *EPOCH_KEY, *shifts), EPOCH_KEY)
        merged = F.coalesce("_merged", F.lit(False))
        step = F.when(F.col("alone"), F.when(first == F.col("_reach"), 1)).otherwise(F.col("step"))
        # Logs before the first stem of a slice still belong to the last run of the slice before.
        own = F.when(F.col("alone"), F.col("_begins")).otherwise(0)
        moves = {
            "place": F.col("place") + step + F.coalesce("_place_shift", F.lit(0)),
            "run": F.when(merged, -1).otherwise(F.col("run") + F.coalesce(F.col("_run_shift") - own, F.lit(0))),
            "tangled": F.col("tangled") | merged,
        }
        self.rows = attach_carried(written, shifted, EPOCH_KEY).withColumns(moves).drop(*shifts, SLICE, "step", "alone")

    def levels(self, seeds: DataFrame) -> DataFrame:
        """Levels reached from ``seeds`` (chain, server_name, database_name, seed_lsn).

        Returns (chain, server_name, database_name, backup_set_id, log_level)
        and the carried columns, one row per reached set at its lowest level.
        A NULL seed reaches nothing.
        """
        facts = [*DB, "backup_set_id"]
        at = seeds.select(*CHAIN_KEY, F.col("seed_lsn").alias("first_lsn"))
        odd = self.rows.filter("tangled").select(*RUN_KEY, F.lit(True).alias("_tangled")).distinct()
        found = materialize(self.rows.drop("tangled").join(at, [*DB, "first_lsn"]).join(odd, RUN_KEY, "left"))
        clear = found.filter("_tangled IS NULL")
        s = clear.filter("stem").select("chain", *RUN_KEY, F.col("place").alias("_start")).distinct()
        level = (F.col("place") - F.col("_start") + 1).cast("int").alias("log_level")
        later = self.rows.join(s, RUN_KEY).filter("place > _start").select("chain", *facts, level, *self.carry)
        reached = clear.select("chain", *facts, F.lit(1).alias("log_level"), *self.carry).unionByName(later)
        searched = found.filter("_tangled")
        if searched.isEmpty():
            return reached
        logs = self.rows.join(searched.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")
        walked = LogGraph(logs).levels(seeds.join(searched.select(*CHAIN_KEY).distinct(), CHAIN_KEY, "left_semi"))
        return reached.unionByName(walked.join(logs.select("backup_set_id", *self.carry), "backup_set_id") if self.carry else walked)
