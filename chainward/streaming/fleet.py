"""Keep the catalog and its derived tables current as collectors deliver rows.

Backup sets and backup files arrive as two Structured Streaming sources, in
any order and days late.  Each micro-batch is merged into the versioned
catalog (idempotently, so a replayed batch changes nothing), and every derived
table is recomputed for the databases the batch touched, from all rows seen
so far, replacing those databases' previous rows.  No watermark drops late
rows: a late row simply touches its database again.  Progress lives in the
stream checkpoints, so a stopped job resumes where it left off.

A micro-batch costs a pass over the catalog, however small it is.  So a job
that catches up takes all files that have arrived as one batch, unless it is
given a number of files per batch.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainward.plans.ingest import catalog_table, latest_per_key, media_table, split_valid
from chainward.schemas import BACKUP_SETS, COPY_KEYS, MEDIA_FAMILIES
from chainward.sources.keyed import KeyedTable

DB = ["server_name", "database_name"]

# A derived table: computed from (sets, media, touched databases), replaced per database.
Derivation = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def arriving(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    """A stream of the files in ``source``: so many per micro-batch, or with None all that are there."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


@contextlib.contextmanager
def merged(table: KeyedTable, rows: DataFrame) -> Iterator[DataFrame]:
    """Upsert ``rows`` and give them for further reads: a table's first rows as written, later ones from memory."""
    if table.version() is None:
        yield table.upsert(rows)
        return
    rows = rows.persist()
    try:
        table.upsert(rows)
        yield rows
    finally:
        rows.unpersist()


class FleetStream:
    """Stream backup history into a catalog under ``root`` and refresh derived tables."""

    def __init__(self, spark: SparkSession, root: str, derived: dict[str, Derivation] | None = None):
        self.spark = spark
        self.root = root
        self.derived = derived or {}
        self.sets = catalog_table(spark, root)
        self.media = media_table(spark, root)

    def derived_table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/derived/{name}", DB, None)

    def derived_rows(self, name: str) -> DataFrame:
        """The derived table as it is now; before any database has arrived, its columns without rows."""
        table = self.derived_table(name)
        if table.version() is not None:
            return table.current()
        nothing = self.spark.createDataFrame([], "server_name string, database_name string")
        return self.derived[name](self.sets.current(), self.media.current(), nothing)

    def _refresh(self, touched: DataFrame) -> None:
        touched = touched.filter(F.col("database_name").isNotNull()).distinct().persist()
        try:
            if touched.limit(1).count() == 0:
                return
            sets, media = self.sets.current(), self.media.current()
            for name, derive in self.derived.items():
                self.derived_table(name).replace_groups(derive(sets, media, touched), touched, DB)
        finally:
            touched.unpersist()

    def _on_sets(self, batch: DataFrame, epoch: int) -> None:
        valid, bad = split_valid(batch)
        # A replayed micro-batch writes a new attempt folder; readers take committed ones.
        bad.write.mode("errorifexists").parquet(f"{self.root}/quarantine/backup_sets/epoch={epoch}/attempt={uuid.uuid4().hex}")
        with merged(self.sets, latest_per_key(valid, COPY_KEYS["backup_sets"])) as rows:
            self._refresh(rows.select(*DB))

    def _on_media(self, batch: DataFrame, epoch: int) -> None:
        with merged(self.media, latest_per_key(batch, COPY_KEYS["media_families"])) as rows:
            # Before any set has arrived, files touch no database.
            if self.sets.version() is not None:
                self._refresh(self.sets.current().join(rows.select("media_set_id").distinct(), "media_set_id", "left_semi").select(*DB))

    def run(self, sets_source: str, media_source: str, progress: str, files_per_batch: int | None = 1) -> None:
        """Process everything available in both sources, then stop (resumable from ``progress``).

        Files come first: those of sets that are still to come touch no database yet, so new databases are derived once.
        """
        for source, schema, handler, name in (
            (media_source, MEDIA_FAMILIES, self._on_media, "media_families"),
            (sets_source, BACKUP_SETS, self._on_sets, "backup_sets"),
        ):
            stream = arriving(self.spark, source, schema, files_per_batch)
            query = (
                stream.writeStream.foreachBatch(handler)
                .option("checkpointLocation", f"{progress}/{name}")
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()


def plan_derivation(sets: DataFrame, media: DataFrame, touched: DataFrame) -> DataFrame:
    from chainward.plans.restore import restore_chain

    return restore_chain(sets, media, databases=touched)


def freshness_derivation(sets: DataFrame, media: DataFrame, touched: DataFrame) -> DataFrame:
    from chainward.operators.catalog import eligible_sets
    from chainward.plans.reports import freshness_of

    return freshness_of(eligible_sets(sets, media, touched))


def breaks_derivation(sets: DataFrame, media: DataFrame, touched: DataFrame) -> DataFrame:
    from chainward.operators.catalog import with_files
    from chainward.plans.reports import breaks_of

    # The catalog holds each set once, so only the columns that decide are read, and none are compared for copies.
    logs = sets.filter((F.col("type") == "L") & (F.col("first_lsn") < F.col("last_lsn")) & (F.col("is_copy_only") == F.lit(False)))
    logs = logs.select(*DB, "backup_set_id", "media_set_id", "first_family_number", "last_family_number", "first_lsn", "last_lsn")
    usable = with_files(logs.join(touched.select(*DB).distinct(), DB, "left_semi"), media, "left_semi")
    return breaks_of(usable.select(*DB, "backup_set_id", "first_lsn", "last_lsn"))


def catalog_stream_ingest(spark: SparkSession, sets_source: str, root: str, progress: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream backup-set rows into the catalog (validated, quarantined, upserted); returns the catalog."""
    fleet = FleetStream(spark, root)
    stream = arriving(spark, sets_source, BACKUP_SETS, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda b, e: _sets_only(fleet, b, e))
        .option("checkpointLocation", f"{progress}/backup_sets")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return fleet.sets.current()


def _sets_only(fleet: FleetStream, batch: DataFrame, epoch: int) -> None:
    saved = fleet.derived
    fleet.derived = {}
    try:
        fleet._on_sets(batch, epoch)
    finally:
        fleet.derived = saved


def streamed_derivation(spark: SparkSession, name: str, derive: Derivation, sets_source: str, media_source: str, root: str, progress: str, files_per_batch: int | None = None) -> DataFrame:
    """Run both streams to the end with one derived table and return that table."""
    fleet = FleetStream(spark, root, {name: derive})
    fleet.run(sets_source, media_source, progress, files_per_batch)
    return fleet.derived_rows(name)
