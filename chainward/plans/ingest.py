"""Load collected backup history into the fleet catalog.

Collectors deliver rows repeatedly and late.  A load validates the rows,
sets invalid ones aside with a reason, collapses exact repeats and upserts by
key into a versioned catalog table, so reloading any part of the input leaves
the catalog as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.schemas import BACKUP_SETS, COPY_KEYS, MEDIA_FAMILIES
from chainward.sources.keyed import KeyedTable


def set_problem(rows: DataFrame) -> Column:
    """Why a backup-set row cannot enter the catalog, or NULL when it can."""
    return (
        F.when(F.col("database_name").isNull(), F.lit("database_name is NULL"))
        .when(F.col("type").isNull(), F.lit("type is NULL"))
        .when(F.col("first_family_number") > F.col("last_family_number"), F.lit("first_family_number > last_family_number"))
    )


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per key; repeats of a key are copies, so any one is exact (the latest collected wins)."""
    if "collected_at" in rows.columns:
        ranked = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), F.col("collected_at")).alias("_row"))
        return ranked.select("_row.*")
    return rows.dropDuplicates(key)


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = rows.withColumn("_problem", set_problem(rows))
    valid = tagged.filter(F.col("_problem").isNull()).drop("_problem")
    bad = tagged.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    return valid, bad


def catalog_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/backup_sets", COPY_KEYS["backup_sets"], BACKUP_SETS)


def media_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/media_families", COPY_KEYS["media_families"], MEDIA_FAMILIES)


def load_backup_sets(rows: DataFrame, root: str, load_id: str | None = None) -> DataFrame:
    """Validate, quarantine and upsert backup-set rows into the catalog under ``root``; returns the catalog."""
    spark = rows.sparkSession
    valid, bad = split_valid(rows)
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine/backup_sets/load={load_id or uuid.uuid4().hex}")
    return catalog_table(spark, root).upsert(latest_per_key(valid, COPY_KEYS["backup_sets"]))


def load_media_families(rows: DataFrame, root: str) -> DataFrame:
    """Upsert backup-file rows by (media set, stripe, mirror); files without a set are kept."""
    return media_table(rows.sparkSession, root).upsert(latest_per_key(rows, COPY_KEYS["media_families"]))
