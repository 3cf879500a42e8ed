"""Best inner products against a plain computation, over several blocks and groups."""

from __future__ import annotations

import numpy as np
import pytest

from chainward.llm import topk


@pytest.mark.parametrize("scale", [3, 60, 2**26])
def test_equal_to_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "BLOCK", 150)
    monkeypatch.setattr(topk, "GROUP", 40)
    draw = np.random.default_rng(scale)
    vectors = draw.integers(-scale, scale, (900, 6))
    vectors[300:600] = vectors[7]  # a third of all vectors are the same
    vectors[:200] *= draw.integers(0, 9, (200, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows[11], rows[12], rows[20] = (11, []), (12, vectors[12, :3].tolist()), (20, [])
    rows += [(5, rows[5][1]), (5, rows[6][1])]  # a repeated id
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    found: dict[int, list] = {}
    for r in topk.top_k(table.filter("vec_id % 9 = 2"), table, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    want = {}
    for i, q in rows:
        if i % 9 == 2:
            want[i] = sorted((-sum(a * b for a, b in zip(q, v, strict=False)), j) for j, v in rows if j != i)[:7]
    assert found == want
