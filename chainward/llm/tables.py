"""Reading the corpus tables and small helpers that several operators share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def number_rows(df: DataFrame, key: str, order: list[Column], name: str, slices: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each of the few values of ``key``, whatever share of the rows it holds.

    The rows of a key are dealt over ``slices`` parts by a hash of ``order``,
    numbered inside each part, and moved up by the rows in the parts before.
    Only the counts per key and part (``slices`` per key at most) are summed in
    one place.  Rows equal in ``order`` get consecutive numbers in any order.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    counts = parted.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_key", "_of", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order))
    numbered = parted.withColumn("_local", local.cast("long"))
    # At most ``slices`` rows per key, and keys are few.
    joined = numbered.join(F.broadcast(offsets), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")))
    return joined.withColumn(name, F.col("_offset") + F.col("_local") - 1).select(*df.columns, name)


def arrow_schema(**columns: pa.DataType) -> pa.Schema:
    """An Arrow schema of named columns."""
    return pa.schema(list(columns.items()))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch."""
    columns = zip(*rows, strict=True) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, but what Arrow holds in reserve goes back to the system at the end: Spark keeps Python workers for later tasks."""

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return tidied


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: pa.Schema) -> DataFrame:
    """``df.mapInArrow`` with an Arrow schema for the result."""
    return df.mapInArrow(tidy(run), from_arrow_schema(schema))


def add_columns(df: DataFrame, sources: list[str], schema: pa.Schema, make: Callable[..., list[pa.Array]]) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``make`` gets from Arrow arrays of ``sources``, batch by batch.

    Columns of ``df`` with the names of new ones are replaced.
    """
    keep = [f for f in df.schema if f.name not in schema.names]
    names = [*(f.name for f in keep), *schema.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(*(batch.column(s) for s in sources))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), *made], names)

    return df.mapInArrow(tidy(run), T.StructType([*keep, *from_arrow_schema(schema)]))


#: Characters that :func:`joined_digests` joins before it shuffles them.
CHUNK = 1 << 18


def joined_digests(df: DataFrame, key: str, order: str, piece: str, separator: str, name: str) -> DataFrame:
    """Per ``key``: ``name``, the SHA-256 of its ``piece`` strings in ``order`` (long), with ``separator`` between them.

    Pieces of one key are first joined in many tasks, each a range of the
    order, so that a key with a large share of all rows reaches the task that
    hashes it as a few long strings.  They are hashed one by one, never held
    together.  ``df`` is read twice; write it first if it is costly.
    """
    of_key = to_arrow_type(df.schema[key].dataType)
    chunks, digests = arrow_schema(**{key: of_key, order: pa.int64(), piece: pa.string()}), arrow_schema(**{key: of_key, name: pa.string()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, first, parts, size = None, None, [], 0
        for of, place, text in rows(batches):
            if parts and (of != open_key or size > CHUNK):
                yield to_batch([(open_key, first, separator.join(parts))], chunks)
                parts, size = [], 0
            if not parts:
                open_key, first = of, place
            parts.append(text)
            size += len(text)
        if parts:
            yield to_batch([(open_key, first, separator.join(parts))], chunks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state, done = None, None, []
        for of, _, text in rows(batches):
            if state is None or of != open_key:
                if state is not None:
                    done.append((open_key, state.hexdigest()))
                open_key, state = of, hashlib.sha256()
            else:
                state.update(separator.encode())
            state.update(text.encode())
            if len(done) == 4096:
                yield to_batch(done, digests)
                done = []
        if state is not None:
            yield to_batch([*done, (open_key, state.hexdigest())], digests)

    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(key, order, piece).repartitionByRange(slices, key, order).sortWithinPartitions(key, order)
    joined = map_batches(ranged, join, chunks)
    return map_batches(joined.repartition(slices, key).sortWithinPartitions(key, order), digest, digests)
