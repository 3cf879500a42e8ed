"""Toxicity scores from a linear classifier over character n-grams.

The features are the n-grams that tell toxic from clean texts best, each scaled
by its naive Bayes log-count ratio, and a logistic regression weighs them.  The
model is small (one weight per feature), fitted from a bounded sample of the
labelled rows, and then applied to whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm.tables import add_columns, arrow_schema, map_batches, read
from chainward.session import materialize

#: Lengths of the n-grams, in characters.
SIZES = (5, 7)
#: N-grams are counted in 2**BITS buckets.
BITS = 20
#: Most labelled rows that the model is fitted from, chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
#: Features of the model.
FEATURES = 4000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def grams(texts: list[str], pieces: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of every n-gram in the lower-cased texts, in runs of about ``pieces`` characters.

    A text begins and ends with a blank, so that words at its edges look like others.
    """
    at = 0
    while at < len(texts):
        group, size = [], 0
        while at + len(group) < len(texts) and size < pieces:
            group.append(f" {texts[at + len(group)].lower()} ")
            size += len(group[-1])
        codes = np.frombuffer("".join(group).encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.array([len(t) for t in group])
        owner = np.repeat(np.arange(at, at + len(group)), lengths)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
        mixed = np.zeros(len(codes), np.uint64)
        for n in range(1, max(SIZES) + 1):
            if n > len(codes):
                break
            mixed = mixed[: len(codes) - n + 1] * _ODD + codes[n - 1 :]
            if n in SIZES:
                inside = left[: len(mixed)] >= n
                bucket = ((mixed ^ (mixed >> np.uint64(29))) * (_ODD + np.uint64(2 * n))) >> np.uint64(64 - BITS)
                yield owner[: len(mixed)][inside], bucket[inside].astype(np.int64)
        at += len(group)


#: Text number, bucket and count of n-grams.
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


def _counted_runs(texts: list[str], chosen: np.ndarray | None = None) -> Iterator[Counts]:
    """Counts of the n-grams in ``chosen`` buckets (default: all), run by run of texts, so that few are held at a time."""
    for owner, bucket in grams(texts):
        if chosen is not None:
            hit = chosen[bucket]
            owner, bucket = owner[hit], bucket[hit]
        pairs, counts = np.unique((owner << BITS) | bucket, return_counts=True)
        yield pairs >> BITS, pairs & ((1 << BITS) - 1), counts


def _counted(texts: list[str], chosen: np.ndarray) -> Counts:
    """Counts of the n-grams in the few ``chosen`` buckets, for all texts together."""
    parts = list(_counted_runs(texts, chosen))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


@dataclass(frozen=True)
class Model:
    """Weights of the chosen buckets, by logarithm of the count, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each text to be toxic; empty texts get that of the intercept."""
        table = np.zeros(1 << BITS)
        table[self.buckets] = self.weights
        owner, bucket, counts = _counted(texts, table != 0)
        total = np.bincount(owner, table[bucket] * np.log1p(counts), minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def training_sample(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(text, toxic) of up to ``most`` labelled documents, chosen by a hash of their id.

    Rows without a label or an id are left out; a document labelled twice counts as toxic if one label says so.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The bound above keeps this side small, whatever the number of labels.
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(sample: DataFrame, features: int = FEATURES, penalty: float = 2.0, steps: int = 300) -> Model:
    """Fit the classifier on a bounded table of (text, toxic); without both kinds of rows every score is 0."""
    kept = materialize(sample)
    totals = {r["toxic"]: r["count"] for r in kept.groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Model(np.zeros(0, np.int64), np.zeros(0), -500.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BITS))
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False)
            for owner, bucket, _ in _counted_runs(batch.column("text").to_pylist()):
                for y in (0, 1):
                    np.add.at(seen[y], bucket[label[owner] == y], 1)
        at = np.flatnonzero(seen.sum(0))
        yield pa.record_batch([pa.array(at), pa.array(seen[1][at]), pa.array(seen[0][at])], ["bucket", "toxic", "clean"])

    schema = arrow_schema(bucket=pa.int64(), toxic=pa.float64(), clean=pa.float64())
    counts = map_batches(kept, count, schema).groupBy("bucket").agg(F.sum("toxic").alias("p"), F.sum("clean").alias("q"))
    p, q = (F.col("p") + 1) / (toxic + 2), (F.col("q") + 1) / (clean + 2)
    spread = F.sqrt(p * (1 - p) / toxic + q * (1 - q) / clean)
    best = counts.select("bucket", F.log(p / q).alias("ratio"), (F.abs(p - q) / spread).alias("gain"))
    best = best.orderBy(F.desc("gain"), "bucket").limit(features).toPandas().sort_values("bucket")
    buckets, ratio = best["bucket"].to_numpy(), best["ratio"].to_numpy()

    def design(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = np.zeros(1 << BITS, bool)
        chosen[buckets] = True
        for batch in batches:
            owner, bucket, counts = _counted(batch.column("text").to_pylist(), chosen)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            at = np.searchsorted(buckets, bucket[order]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (at, np.log1p(counts[order]).astype(np.float32))]
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), *lists], ["toxic", "at", "value"])

    rows = map_batches(kept, design, arrow_schema(toxic=pa.int32(), at=pa.list_(pa.int32()), value=pa.list_(pa.float32()))).toArrow()
    y = rows["toxic"].to_numpy().astype(float)
    owner = np.repeat(np.arange(len(y)), [len(a) for a in rows["at"]])
    at = np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in rows["at"].chunks)])
    value = np.concatenate([np.zeros(0), *(c.flatten().to_numpy() for c in rows["value"].chunks)]) * ratio[at]
    return _regress(owner, at, value, y, buckets, ratio, penalty, steps)


def _regress(
    owner: np.ndarray, at: np.ndarray, value: np.ndarray, y: np.ndarray, buckets: np.ndarray, ratio: np.ndarray, penalty: float, steps: int
) -> Model:
    """Logistic regression with an L2 penalty on sparse rows, by accelerated gradient steps."""
    scale = np.bincount(at, value**2, minlength=len(ratio)) / len(y)
    speed = 1.0 / (np.sqrt(scale) * np.sqrt(scale).sum() + penalty / len(y) + 1e-9)
    weights, ahead, b, b_ahead = np.zeros(len(ratio)), np.zeros(len(ratio)), 0.0, 0.0
    for step in range(steps):
        odds = np.bincount(owner, value * ahead[at], minlength=len(y)) + b_ahead
        miss = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - y
        slope = np.bincount(at, value * miss[owner], minlength=len(ratio)) / len(y) + penalty / len(y) * ahead
        new, b_new = ahead - 4 * speed * slope, b_ahead - miss.mean()
        push = step / (step + 3)
        ahead, b_ahead = new + push * (new - weights), b_new + push * (b_new - b)
        weights, b = new, b_new
    return Model(buckets, weights * ratio, float(b))


def score(df: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``: the probability (0 to 1) that the whole ``text`` is toxic; a NULL text counts as empty."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(sent.value.scores([t or "" for t in texts.to_pylist()]))]

    return add_columns(df, [text], arrow_schema(**{name: pa.float64()}), make)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: the checksum of its id is divisible by five."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    documents = read(spark, base, "documents")
    labels = read(spark, base, "labels").filter(~held_out())
    scored = score(documents.select("doc_id", "text"), fit(training_sample(documents, labels)))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
