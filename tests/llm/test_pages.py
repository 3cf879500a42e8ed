"""Pages of unusual shape.  The pages are made up for the tests."""

from __future__ import annotations

import random
import time

from chainward.llm import pages


def test_deep_and_long_pages_and_clashing_columns(spark):
    deep = "<div>" * 5000 + "deep text" + "</div>" * 5000
    long = "<ul>" + "".join(f"<li>item {i}" for i in range(20_000)) + "</ul>"
    rows = [(i, f"http://h.example/{i}", f"<div>Welcome</div><p>story {i}</p><p>more {i * 7}</p><p>end {i * 3}</p>", "w", "h") for i in range(12)]
    rows += [(20, "http://h.example/deep", deep, "w", "h"), (21, "http://deep.example/", deep, "w", "h"), (22, "http://long.example/", long, "w", "h")]
    began = time.monotonic()
    found = {r["page_id"]: r for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string, wrapper string, host string")).collect()}
    assert time.monotonic() - began < 60
    assert found[20]["text"] == found[21]["text"] == "deep text"
    assert found[22]["text"].split("\n\n") == [f"item {i}" for i in range(20_000)]
    assert found[3]["text"] == "story 3\n\nmore 21\n\nend 9"
    assert {(r["wrapper"], r["host"]) for r in found.values()} == {("w", "h")}


def test_alignment_is_the_largest_match():
    def size(a, b) -> int:
        """Plain recursive search over all ways to match."""
        if a.label != b.label:
            return 0

        def rest(i, j) -> int:
            if i == len(a.inner) or j == len(b.inner):
                return 0
            both = size(a.inner[i], b.inner[j])
            return max(rest(i + 1, j), rest(i, j + 1), both and both + rest(i + 1, j + 1))

        return 1 + (a.label == "#" and a.text == b.text) + rest(0, 0)

    draw = random.Random(2)

    def page(depth: int = 0) -> str:
        return "".join(f"<{t}>{page(depth + 1) if depth < 2 else draw.choice('xyz')}</{t}>" for t in draw.choices(["div", "p", "section"], k=draw.randint(1, 3)))

    for _ in range(60):
        one, other = pages.parse(page()), pages.parse(page())
        model = pages.grown(pages.outline(other))
        pairs = pages.align(one, model)
        texts = sum(n.label == "#" and pages.zlib.crc32(n.text.encode()) == m[1] for n, m in pairs)
        assert len(pairs) + texts == size(one, other)
