"""Operators on small tables with NULLs, repeated rows, ties and extra columns.  All rows are made up for the tests."""

from __future__ import annotations

import glob
import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainward.llm import chat, mixing, pages, secrets, shards, topk, toxicity
from chainward.llm.tables import tidy
from chainward.session import materialize

DOCS = "doc_id long, text string, source string, shard string, score string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 2}", "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(4)
    return [" ".join(f"w{draw.randint(0, 10**6)}" for _ in range(100)) for _ in range(20)]


def test_shards_have_gapless_slots_and_grow_alone(spark):
    rows = documents(spark, [(i, "t") for i in range(500)] + [(None, None), (7, "t"), (7, "t")]).drop("shard")
    placed = shards.assign_shards(rows, "doc_id", [1, 1, 2]).withColumn("grown", shards.rendezvous_shard(F.col("doc_id"), [1, 1, 2, 1])).toPandas()
    assert len(placed) == 503
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert set(placed[placed["shard"] != placed["grown"]]["grown"]) == {3}


def test_mixture_keeps_every_row(spark):
    rows = documents(spark, [(i, "t") for i in range(300)] + [(1, "t"), (None, None)])
    mixed = mixing.mix(rows, block_rows=4, frame=10).toPandas()
    assert len(mixed) == 302 and not mixed.duplicated(["mix_block", "mix_row"]).any()
    assert mixing.mix(documents(spark, [])).count() == 0


def test_conversations_with_nulls(spark):
    rows = spark.createDataFrame([(1, 1, "user", None, 0), (1, 0, None, "x", 0), (None, 0, "assistant", "y", 0)], "conv_id long, turn long, role string, text string, turns int")
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(rows).collect()}
    assert found == {1: (2, 0), None: (1, 1)}


def test_top_k_with_ties_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [-1.0, 0.0])]
    vectors = topk.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = topk.top_k(vectors.filter("vec_id = 0"), vectors, 2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 4096), (0, 2, 2, 4096)]


def test_toxicity_on_held_out_texts(spark, words):
    texts = [(i, f"{words[i % 20]} {'you utter fool' if i % 3 == 0 else ''} {i}") for i in range(240)]
    docs = documents(spark, [*texts, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(5, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(toxicity.training_sample(docs, labels))).toPandas().set_index("doc_id")["toxicity"]
    assert scored.between(0, 1).all()
    assert sum((scored[i] >= 0.5) == (i % 3 == 0) for i in range(160, 240)) >= 76


def test_secrets_in_odd_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "token=abcdef123")])
    field = secrets.fit(docs)
    assert [r["text"] for r in secrets.without_secrets(docs, field).orderBy("doc_id").collect()] == [None, "", "token=[secret]"]


def test_pages_lose_what_their_host_repeats(spark):
    rows = [(i, f"http://h.example/{i}", f"<body><div>Welcome to our site</div><div>story {i}</div><div>more {i * 7}</div><div>end {i * 3}</div>") for i in range(20)]
    found = pages.extract(spark.createDataFrame([*rows, (20, None, None)], "page_id long, url string, html string")).toPandas().set_index("page_id")["text"]
    assert found[4] == "story 4\n\nmore 28\n\nend 12" and found[20] == ""


def test_pages_keep_what_only_copies_of_a_long_page_repeat(spark):
    def page(i, size):
        return "<body><div>Welcome to our site</div><article>" + "".join(f"<p>story {i} part {k}" for k in range(size)) + "</article>"

    long = [(i, page(0, 12)) for i in range(6)]
    # Near copies: the same article with another counter below it.
    near = [(i, f"{page(0, 12)}<div>{i} readers</div>") for i in range(6, 12)]
    short = [(i, page(i, 3 + i % 6)) for i in range(12, 46)]
    rows = [(i, f"http://h.example/{i}", html) for i, html in long + near + short]
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = pages.extract(made).toPandas().set_index("page_id")["text"]
    assert all(found[i] == "\n\n".join(f"story 0 part {k}" for k in range(12)) for i in range(12))


def test_positions_of_tokens_follow_the_mixture(spark):
    sizes = {"a": 1600, "b": 400}
    rows = [(i + (s == "b") * 5000, f"text {i} " * (1 + i % 9), s) for s, n in sizes.items() for i in range(n)]
    mixed = materialize(corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), ""))
    tokens = corpus_pipeline.encode_texts(spark, mixed.repartition(5), "").toPandas().sort_values("position")
    assert len(tokens) == 2000 and tokens["position"].is_unique and tokens["round_trip"].all()
    share = sizes["b"] ** mixing.EXPONENT / sum(n**mixing.EXPONENT for n in sizes.values())
    # Up to there, no source has run out.
    b = (tokens["source"] == "b").to_numpy()[:1280]
    assert all(abs(b[i : i + 320].sum() - 320 * share) < 2 * mixing.BLOCK_ROWS for i in range(0, 960, 40))


def test_texts_under_a_repeated_id_are_kept_one_by_one(spark, words):
    a, b, c, d = words[:4]
    near = b.replace(" ", " new ", 1)
    texts = [(3, a), (5, a), (5, b), (5, b), (7, near), (8, c), (9, c), (9, d), (9, None), (None, a), (10, near)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(3, a), (5, b), (8, c), (9, d), (9, None), (None, a)], key=repr)


def test_spare_memory_goes_back_when_a_task_ends_or_stops(monkeypatch):
    released = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    assert list(tidy(lambda batches: batches)(iter([1, 2]))) == [1, 2] and len(released) == 1
    stopped = tidy(lambda batches: batches)(iter([1, 2]))
    next(stopped)
    stopped.close()
    assert len(released) == 2
