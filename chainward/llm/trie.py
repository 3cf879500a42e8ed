"""A trie of conversation prefixes: what conversations begin alike, and how much text that shares.

Each distinct sequence of first turns is a node; the root stands for none.
The trie is built as a burst trie.  Conversations start in one container under
the root.  A container with more than a set number of distinct conversations
bursts: its prefix becomes a head of the trie, and the turn that follows deals
its conversations to smaller containers.  In the end, every container is
sorted and swept into nodes in one task, and the heads are summed up from their
children, the deepest first.  Equal conversations count as one with a weight,
so that copies never make a container burst.

Turns go by number (NULL first), equal ones by role and text.  A NULL role or
text counts as empty.  A conversation without turns belongs to the root.  The
digests of one conversation's turns (not their texts) are held in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainward.llm.tables import arrow_schema, joined_digests, map_batches, to_batch
from chainward.session import materialize

#: Distinct conversations that a container may hold.
CONTAINER = 1000
ROOT = "root"

NODES = arrow_schema(
    **dict.fromkeys(("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), pa.int64()),
    **dict.fromkeys(("ends", "head", "under"), pa.string()),
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: ``ids``, a digest of each turn in order, ``sizes`` of their texts in bytes, and ``ends``, a digest of all.

    ``conversations`` (conv_id) adds those without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.sha2(text, 256).alias("text"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ids = F.transform("turns", lambda t: F.sha2(F.concat(t["text"], t["role"]), 256))
    found = grouped.select("conv_id", ids.alias("ids"), F.col("turns.size").alias("sizes"))
    return found.withColumn("ends", F.sha2(F.array_join("ids", ""), 256))


class _Node:
    """An open node of the sweep; children wait for its smallest conversation."""

    def __init__(self, size: int):
        self.size, self.conv, self.convs, self.children, self.leaves, self.saved = size, None, 0, 0, 0, 0
        self.ends, self.waiting = None, []

    def add(self, conv: int, convs: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.convs - 1) * self.size


def sweep(rows: Iterator[dict]) -> Iterator[tuple]:
    """Nodes of containers, whose rows come sorted by container and path.

    The top node of a container names its prefix and the one above, as the
    parent lies outside of it.
    """
    open_nodes: list[_Node] = []
    last: dict | None = None

    def fold(to: int) -> Iterator[tuple]:
        while len(open_nodes) > to:
            node, depth = open_nodes.pop(), last["depth"] + len(open_nodes)
            node.close()
            for child in node.waiting:
                yield child[0], depth + 1, node.conv, *child[1:], None, None
            found = (node.conv, node.convs, node.children, node.leaves, node.saved, node.ends)
            if open_nodes:
                above = open_nodes[-1]
                above.add(node.conv, node.convs)
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                above.waiting.append(found)
            else:
                yield node.conv, depth, None, *found[1:], last["head"], last["under"]

    for row in rows:
        ids, depth, common = row["ids"], row["depth"], 0
        if last is not None and last["head"] == row["head"]:
            common = next((i for i, (a, b) in enumerate(zip(ids, last["ids"], strict=False)) if a != b), min(len(ids), len(last["ids"]))) - depth + 1
        yield from fold(common)
        for at in range(depth + common, len(ids) + 1):
            open_nodes.append(_Node(row["sizes"][at - 1] if at else 0))
        open_nodes[-1].ends = row["ends"]
        open_nodes[-1].add(row["conv_id"], row["n_convs"])
        last = row
    yield from fold(0)


def _swept(containers: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for node in sweep(row for batch in batches for row in batch.to_pylist()):
            found.append(node)
            if len(found) == 4096:
                yield to_batch(found, NODES)
                found = []
        yield to_batch(found, NODES)

    return map_batches(containers.repartition("head").sortWithinPartitions("head", "ids"), run, NODES)


def _parents(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """Fill in the parent of nodes that lie right under a head."""
    above = heads.select(F.col("head").alias("under"), F.col("conv_id").alias("_above"))
    return nodes.join(above, "under", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(nodes.columns)


def prefix_trie(paths: DataFrame, container: int = CONTAINER) -> DataFrame:
    """Nodes of the trie of :func:`conversation_paths`.

    Returns conv_id (the smallest of the node), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (bytes of text that repeat what an
    earlier conversation said, over the subtree) and ends (the path's digest if
    conversations end here).
    """
    distinct = paths.groupBy("ends", "ids", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    loose = materialize(distinct.withColumns({"head": F.lit(ROOT), "under": F.lit(None).cast("string")}))
    containers, bursts, depth = [], [], 0
    while True:
        last_size = F.max(F.get("sizes", F.lit(depth - 1))) if depth else F.lit(0).cast("long")
        counted = loose.groupBy("head", "under").agg(F.count(F.lit(1)).alias("_paths"), last_size.alias("_size"))
        heads = materialize(counted.filter(F.col("_paths") > container).drop("_paths"))
        containers.append(loose.join(heads.select("head"), "head", "left_anti").withColumn("depth", F.lit(depth)))
        if heads.isEmpty():
            break
        loose = materialize(loose.join(heads.select("head"), "head", "left_semi"))
        stop = loose.filter(F.size("ids") == depth)
        bursts.append((depth, heads, stop))
        following = F.sha2(F.concat("head", F.get("ids", F.lit(depth))), 256)
        loose = loose.filter(F.size("ids") > depth).withColumns({"under": F.col("head"), "head": following})
        depth += 1
    swept = materialize(_swept(reduce(DataFrame.unionByName, containers)))
    tops, summed = swept.filter("under IS NOT NULL"), []
    for depth, heads, stop in reversed(bursts):
        children = reduce(DataFrame.unionByName, [tops, *summed[-1:]]).filter(F.col("depth") == depth + 1)
        sums: dict[str, Column] = {c: F.col(c) for c in ("conv_id", "n_convs", "n_leaves", "saved_tokens")}
        parts = children.select(F.col("under").alias("_head"), *sums, F.lit(1).alias("n_children"), F.lit(None).cast("string").alias("ends"))
        none = {c: F.lit(0) for c in ("n_leaves", "saved_tokens", "n_children")}
        parts = parts.unionByName(stop.select(F.col("head").alias("_head"), "conv_id", "n_convs", "ends").withColumns(none))
        total = parts.groupBy("_head").agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends")
        )
        joined = heads.join(total, F.col("head") == F.col("_head"))
        saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("_size")
        summed.append(
            materialize(joined.withColumns({"saved_tokens": saved, "depth": F.lit(depth).cast("long"), "parent_conv_id": F.lit(None).cast("long")}).select(swept.columns))
        )
    inner = swept.filter("under IS NULL")
    if summed:
        heads = reduce(DataFrame.unionByName, summed)
        inner = inner.unionByName(_parents(tops.unionByName(heads), heads))
    return inner.drop("head", "under")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there."""
    paths = materialize(conversation_paths(turns, conversations))
    nodes = materialize(prefix_trie(paths, container))
    members = paths.select("ends", "conv_id", F.col("conv_id").cast("string").alias("_text"))
    digests = joined_digests(members, "ends", "conv_id", "_text", ",", "ends_sha256")
    ended = nodes.filter("ends IS NOT NULL").join(digests, "ends")
    return ended.unionByName(nodes.filter("ends IS NULL").withColumn("ends_sha256", F.sha2(F.lit(""), 256))).drop("ends")
