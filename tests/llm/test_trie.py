"""Prefix tries against nodes counted prefix by prefix.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from chainward.llm.trie import trie_digests


def counted(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        out.add((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("container", [1, 4, 1000])
def test_nodes_equal_a_count_of_all_prefixes(spark, container):
    draw = random.Random(3)
    conversations = {i: [(draw.choice("ua"), draw.choice(["é", "b", "", "cc"])) for _ in range(draw.choice([0, 1, 2, 3, 3, 4]))] for i in range(5, 90)}
    conversations |= {i: conversations[7] for i in range(100, 140)}
    rows = [(c, None if not i else i, role, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, head string")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie_digests(turns, every, container).collect()
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert len(found) == len({tuple(r[n] for n in names) for r in found}) and {tuple(r[n] for n in names) for r in found} == counted(conversations)


def test_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie_digests(turns).count() == 0
