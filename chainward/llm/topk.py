"""Exact top-k inner products by sequential reads of sorted lists.

Each component of the vectors is one list, sorted by value.  A query reads all
lists from its favourable end, a stretch at a time.  What it has read of a
vector gives a lower bound of its score (the rest at worst) and an upper bound
(the rest as good as the last value read of each list).  Vectors whose upper
bound is below the k-th best score known are out.  Reading stops once it rules
out few more; the final scores of those left are then resolved.

The vectors are dealt into blocks, each with lists of its own, and queries into
groups.  A task runs one group over a set of blocks in turn and carries the
k-th best scores from block to block, so nothing is broadcast and no task holds
all vectors or all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainward.llm.tables import arrow_schema, read

#: Vectors in a block, and queries in a group, on average.
BLOCK = 8192
GROUP = 4096
#: Queries that read the lists of a block together.
TOGETHER = 256
#: Stands for a score that is not known yet.
NONE = -(2**62)

FOUND = arrow_schema(query_id=pa.int64(), vec_id=pa.int64(), score=pa.int64())


#: Places of queries in their group, ids of vectors, and scores.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]


class SortedLists:
    """The vectors of a block with one sorted list per component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.lists = ids, vectors, np.sort(vectors, axis=0)

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best for one query, best first, without the id ``own``."""
        return best_of([self.hopeful(np.array([own]), query[None], k, np.array([NONE]))], k)[1:]

    def hopeful(self, asked: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> Found:
        """The vectors that may be among the ``k`` best of each query, without its own id.

        ``least`` holds the k-th best scores known from other blocks, or :data:`NONE`.
        """
        width, size = min(queries.shape[1], self.vectors.shape[1]), len(self.ids)
        queries, vectors, lists = queries[:, :width], self.vectors[:, :width], self.lists[:, :width]
        largest = np.abs(queries.astype(float)).max(initial=0) * np.abs(lists.astype(float)).max(initial=0) * width
        # Floating point is much faster, and exact for whole numbers of this size.
        kind = np.float64 if largest < 2**53 else np.int64
        queries, vectors, lists, bar = (x.astype(kind) for x in (queries, vectors, lists, least))
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        left = self.ids != asked[:, None]
        read, count = max(k, size // 8), left.sum()
        while read < size:
            best, worst = lists[size - read], lists[read - 1]
            if (bar == NONE).any():
                low = up @ np.where(vectors >= best, vectors, lists[0]).T + down @ np.where(vectors <= worst, vectors, lists[-1]).T
                bar = np.maximum(bar, kth_best(np.where(left, low, NONE), k))
            left &= up @ np.maximum(vectors, best).T + down @ np.minimum(vectors, worst).T >= bar[:, None]
            before, count, read = count, left.sum(), read * 2
            if count > before / 2:
                break
        rows, columns = np.flatnonzero(left.any(1)), np.flatnonzero(left.any(0))
        left = left[np.ix_(rows, columns)]
        scores = np.where(left, queries[rows] @ vectors[columns].T, NONE)
        many = np.flatnonzero((scores >= bar[rows, None]).sum(1) > 4 * k)
        bar[rows[many]] = np.maximum(bar[rows[many]], kth_best(scores[many], k))
        query, vector = np.nonzero(left & (scores >= bar[rows, None]))
        return rows[query], self.ids[columns[vector]], scores[query, vector].astype(np.int64)


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th highest score of each row, :data:`NONE` if it has fewer."""
    size = scores.shape[1]
    return np.partition(scores, size - k, axis=1)[:, size - k] if size >= k else np.full(len(scores), NONE, scores.dtype)


def best_of(parts: list[Found], k: int) -> Found:
    """The ``k`` best of each query, ties to smaller ids; by query, best first."""
    query, ids, scores = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return tuple(x[order] for x in (np.concatenate([p[0] for p in parts]), ids, scores))


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector`` (whole numbers; a shorter vector
    counts as if zeros followed, also an empty one).  A query does not find rows with its own id.  Rows with a repeated
    id are candidates of their own, equal queries are answered once each id.
    """
    rows = candidates.count()
    blocks, groups = max(1, round(rows / BLOCK)), max(1, round(queries.count() / GROUP))
    # A task takes several blocks of one group in turn, so that only its best rows leave it.
    sets = max(1, min(blocks, -(-candidates.sparkSession.sparkContext.defaultParallelism * 2 // groups), 64))
    hashed = F.xxhash64("vec_id")
    asked = queries.dropDuplicates(["vec_id"]).select("vec_id", "vector", F.pmod(hashed, F.lit(groups)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("set"), F.lit(-1).alias("block"))
    block = F.pmod(hashed, F.lit(blocks))
    held = candidates.select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), (block % sets).alias("set"), block.alias("block"))
    every = asked.select("group", "set", "block", "vec_id", "vector").unionByName(held.select("group", "set", "block", "vec_id", "vector"))
    dealt = every.repartition(groups * sets, "group", "set").sortWithinPartitions("group", "set", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, asked, best = None, None, None
        for (group, part, block), ids, vectors in runs(batches):
            if (group, part) != task:
                yield from answers(asked, best)
                task, asked, best = (group, part), None, None
            if block < 0:
                asked, least = (ids, vectors), np.full(len(ids), NONE)
            elif asked is not None:
                lists, parts = SortedLists(ids, vectors), [best] if best else []
                for at in range(0, len(least), TOGETHER):
                    some = slice(at, at + TOGETHER)
                    query, *found = lists.hopeful(asked[0][some], asked[1][some], k, least[some])
                    parts.append(best_of([(query + at, *found)], k))
                best = best_of(parts, k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield from answers(asked, best)

    found = dealt.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Keys, ids and vectors of all neighbouring rows that share (group, set, block)."""

    def joined() -> tuple[tuple, np.ndarray, np.ndarray]:
        width = max(v.shape[1] for v in vectors)
        return key, np.concatenate(ids), np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors])

    key, ids, vectors = None, [], []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("group", "set", "block")], 1)
        if not len(keys):
            continue
        rows = matrix(batch.column("vector"))
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            now = tuple(keys[a].tolist())
            if key is not None and now != key:
                yield joined()
                ids, vectors = [], []
            key = now
            ids.append(batch.column("vec_id").to_numpy()[a:b])
            vectors.append(rows[a:b])
    if key is not None:
        yield joined()


def answers(asked: tuple[np.ndarray, np.ndarray] | None, best: Found | None) -> Iterator[pa.RecordBatch]:
    """Best rows of all queries as one batch."""
    if best:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (asked[0][best[0]], *best[1:])], schema=FOUND)


def whole_numbers(embeddings: DataFrame, parts: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component in whole parts, rounded down; unusable vectors are left out.

    A vector is unusable if it, its id or a component is NULL, or a component is not finite.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", F.transform(wide, lambda x: F.floor(x * parts)).alias("vector"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches, among all vectors, of every vector whose id is divisible by 20."""
    vectors = whole_numbers(read(spark, base, "embeddings"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
