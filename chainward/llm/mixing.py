"""Mixing sources to target weights by Pfair scheduling.

Each source's rows form blocks.  In a frame of ``FRAME`` places a source with
``q`` places gets its i-th block between its release ``floor(i * FRAME / q)``
and its deadline ``ceil((i + 1) * FRAME / q)``; the released block with the
earliest deadline takes the next place.  At every place, each source is then
less than one block away from its share.  All frames are alike, so the place of
any block follows from one small table, whatever the number of rows.

Every row is used exactly once.  When a source has run out, the others go on in
the same proportions to each other (a new phase).
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm.tables import number_rows, read

#: Places in a frame; weights are rounded to this many parts.
FRAME = 1000
#: Rows in a block.
BLOCK_ROWS = 16
#: Default weights are row counts to this power: 1 keeps the corpus's own mix, 0 makes all sources equal.
EXPONENT = 0.7


def places(weights: Mapping[str, float], frame: int) -> dict[str, int]:
    """Whole places per source that add up to ``frame``: at least one each, then by largest remainder."""
    total = sum(weights.values())
    spare = frame - len(weights)
    exact = {s: w / total * spare for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in exact.items()}
    left = frame - sum(out.values())
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[:left]:
        out[s] += 1
    return out


def frame_order(quota: Mapping[str, int]) -> list[tuple[str, int]]:
    """(source, i) at each place of a frame: of the released blocks, the one with the earliest deadline."""
    frame = sum(quota.values())
    waiting = [(0, s, 0) for s in sorted(quota)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    order = []
    for place in range(frame):
        while waiting and waiting[0][0] <= place:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * frame // quota[s]), s, i))
        _, s, i = heapq.heappop(ready)
        order.append((s, i))
        if i + 1 < quota[s]:
            heapq.heappush(waiting, ((i + 1) * frame // quota[s], s, i + 1))
    return order


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float], frame: int = FRAME) -> list[tuple]:
    """Rows (source, i, quota, first, last, start): block ``first + r * quota + i`` (before ``last``) goes to ``start + r * frame``.

    Phases end when the first remaining source runs out, so there are at most
    as many phases as sources, of one frame's rows each.
    """
    frame = max(frame, 2 * len(blocks))
    left, done, at, out = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while left := {s: n for s, n in left.items() if n > 0}:
        quota = places({s: weights[s] for s in left}, frame)
        frames = min(-(-n // quota[s]) for s, n in left.items())
        for place, (s, i) in enumerate(frame_order(quota)):
            last = done[s] + min(left[s], frames * quota[s])
            out.append((s, i, quota[s], done[s], last, at + place))
        for s in left:
            left[s] -= frames * quota[s]
            done[s] += frames * quota[s]
        at += frames * frame
    return out


def mix(
    df: DataFrame,
    source: str = "source",
    order: tuple[str, ...] = ("doc_id",),
    weights: Mapping[str, float] | None = None,
    block_rows: int = BLOCK_ROWS,
    frame: int = FRAME,
) -> DataFrame:
    """Add ``mix_block`` (the block's place in the mixture) and ``mix_row`` (the row in its block).

    ``weights`` gives every source's target weight; by default it is the row
    count to the power :data:`EXPONENT`.  Sources are few (their counts come to
    the driver); each may hold any number of rows.  Rows without a source form
    one source of their own, named by an empty string in ``weights``.  Repeated
    rows each take a place.  Sort by both columns to read the mixture in order.
    """
    named = df.withColumn("_source", F.coalesce(F.col(source), F.lit("")))
    rows = {r["_source"]: r["count"] for r in named.groupBy("_source").count().collect()}
    wanted = dict(weights) if weights is not None else {s: n**EXPONENT for s, n in rows.items()}
    if missing := sorted(s for s in rows if wanted.get(s, 0) <= 0):
        raise ValueError(f"no positive weight for {missing[:5]}")
    table = schedule({s: -(-n // block_rows) for s, n in rows.items()}, wanted, frame)
    plan = df.sparkSession.createDataFrame(table, "_of string, _i long, _quota long, _first long, _last long, _start long")
    numbered = number_rows(named, "_source", [F.col(c) for c in order], "_n").withColumn("_block", F.floor(F.col("_n") / block_rows))
    # The phases of a source follow from the plan, so that the join has equal keys only.
    phases = plan.groupBy("_of").agg(F.array_sort(F.collect_set(F.struct("_first", "_last", "_quota"))).alias("_phases"))
    found = F.filter("_phases", lambda p: (p["_first"] <= F.col("_block")) & (F.col("_block") < p["_last"]))[0]
    # Both tables are bounded: a frame of rows for each phase, and no more phases than sources.
    placed = numbered.join(F.broadcast(phases), F.col("_source") == F.col("_of")).drop("_of").withColumn("_phase", found)
    into = F.col("_block") - F.col("_phase._first")
    placed = placed.select("*", F.col("_phase._first").alias("_from"), (into % F.col("_phase._quota")).alias("_in"), F.floor(into / F.col("_phase._quota")).alias("_frame"))
    same = (F.col("_source") == F.col("_of")) & (F.col("_from") == F.col("_first")) & (F.col("_in") == F.col("_i"))
    width = max(frame, 2 * len(rows))
    return placed.join(F.broadcast(plan), same).select(
        *(placed[c] for c in df.columns),
        (F.col("_start") + F.col("_frame") * width).alias("mix_block"),
        (F.col("_n") % block_rows).cast("int").alias("mix_row"),
    )


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document in the mixture of all sources."""
    return mix(read(spark, base, "documents").select("doc_id", "source"))
