"""Weighted rendezvous hashing: rows find their shard by themselves, and few move when shards are added.

Every (key, shard) pair draws a score from a hash; the row goes to the shard
with the highest score.  A new shard only takes the rows for which it now
scores highest, so no row moves between old shards.  Everything is column
expressions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm.tables import number_rows, read

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (from 0) of each ``key``; a shard gets rows in proportion to its weight.

    The score of shard s is ``ln(u) / weight`` with u drawn from (0, 1) by a hash
    of the key and s.  A NULL key counts as a key of its own.  Equal keys always
    share a shard; ties go to the larger shard number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one per shard")

    def score(shard: int, weight: float) -> Column:
        # 52 bits of the hash, moved off 0 and 1.
        drawn = F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.coalesce(key.cast("string"), F.lit("\x00"))), 12)
        return F.struct((F.log((drawn + F.lit(0.5)) / F.lit(float(2**52))) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(score(s, w) for s, w in enumerate(weights))))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's shard and its slot there: 0, 1, 2, ... without gaps.

    Rows repeated with the same key stay in one shard and take slots of their
    own.  An empty table stays empty.
    """
    placed = df.withColumn(shard, rendezvous_shard(F.col(key), weights))
    others = [F.col(c) for c in df.columns if c != key]
    return number_rows(placed, shard, [F.col(key), *others], slot)


def write_shards(df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write the rows as one folder per shard under ``path``, which must not exist yet."""
    df.write.partitionBy(shard).parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, with its size, checksum and its shard if there were one more."""
    docs = read(spark, base, "documents")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(sized, "doc_id", [1.0] * SHARDS)
    grown = rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
