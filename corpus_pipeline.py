"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Each stage takes the documents that the one before it kept.  All but the last
return documents again; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm import bpe, jaccard, mixing, secrets, toxicity
from chainward.llm.tables import read
from chainward.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, does not call toxic."""
    model = toxicity.fit(toxicity.training_sample(docs, read(spark, sf_dir, "labels")))
    return toxicity.score(docs, model, name="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows without an id stay.  Of rows that repeat an id and its text, one stays;
    different texts under one id are documents of their own.
    """
    repeated = materialize(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(True).alias("_several")))
    # A key for each document: its id or, where that is repeated, a hash of id and text.
    key = F.when(F.col("_several"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    keyed = docs.join(repeated, "doc_id", "left").withColumn("_key", key)
    ids = materialize(keyed.filter("_several").select("_key", "doc_id").distinct())
    known = materialize(jaccard.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id"))
    # The smallest key of a group is its smallest id, unless a hash is among them.
    first = known.filter("_key IS NOT NULL").join(ids, "_key", "left").groupBy("component_id").agg(F.min(F.struct(F.coalesce("doc_id", "_key").alias("id"), "_key")).alias("first"))
    other = materialize(first.select("component_id", F.col("first._key").alias("_first")).filter("_first != component_id"))
    removed = materialize(known.join(other, "component_id", "left").filter("_key != coalesce(_first, component_id)").select("_key").distinct())
    kept = keyed.join(removed, "_key", "left_anti")
    once = kept.filter("_several").dropDuplicates(["doc_id", "text"])
    return kept.filter("_several IS NULL").unionByName(once).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret, and ``n_chars`` to match."""
    clean = secrets.without_secrets(docs, secrets.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``position`` in the mixture, in its order.

    Positions are unique.  Some stay free where a source's rows run out.
    """
    placed = mixing.mix(docs).withColumn("position", F.col("mix_block") * mixing.BLOCK_ROWS + F.col("mix_row"))
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(files, "position").sortWithinPartitions("position").select(*docs.columns, "position")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again; sort by ``position`` to read the mixture."""
    encoded = bpe.round_trip(docs.select("position", "doc_id", "source", "text"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("position", "doc_id", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
