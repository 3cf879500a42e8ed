"""Personal data in texts against plain patterns, and data that no pattern finds.  All addresses and numbers are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time
import zlib

from chainward.llm import personal

PIECES = ["1", "25", "255", "256", "0007", ".", ".", "..", "@", "@", "a", "b.c", "-", " ", "+", "+1", "(", ")", "4111 1111-1111 1111", "4111111111111111", "_", "%", "é", "٣", "\n", " at "]


def plain(text: str) -> list[tuple[str, int, int]]:
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    def luhn(number: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(number[::-1])) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def test_strict_spans_equal_plain_patterns():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 14)))
        assert personal.strict_spans(text) == plain(text), text


def test_long_odd_texts_take_linear_time():
    start = time.perf_counter()
    for piece in ("1", "a", "1.", "+1", "a@", "1 ", "-"):
        text = "+1" + piece * 100_000
        personal.strict_spans(text)
        sum(1 for _ in personal.proposals(text))
    assert time.perf_counter() - start < 30


def corpus(draw: random.Random, size: int) -> list[str]:
    def number(k: int) -> str:
        return "".join(draw.choices("0123456789", k=k))

    made = []
    for i in range(size):
        text = [f"In {draw.randint(1900, 2030)} we met at the.corner", f"order {number(draw.randint(8, 12))} of {draw.randint(1, 9)},{number(3)},{number(3)} pieces"]
        if i % 3 == 0:
            text.append(f"call +{draw.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)} today")
        if i % 3 == 1:
            text.append(f"write to user{draw.randint(1, 99)}@mail{i}.example.com soon")
        draw.shuffle(text)
        made.append(", ".join(text))
    return made


def test_trees_find_what_no_pattern_finds(spark):
    draw = random.Random(11)
    texts = spark.createDataFrame([(t,) for t in [None, "", *corpus(draw, 600)]], "text string")
    trees = personal.fit(texts)
    right = wrong = 0
    unseen = [t for t in corpus(draw, 600) if "call" in t]
    for text in unseen:
        # Without its plus sign, no pattern finds the number.
        loose = text.replace("call +", "call ")
        assert not personal.strict_spans(loose)
        for kind, a, b in personal.find(loose, trees):
            hit = kind == "phone_like" and "(" in loose[a:b]
            right, wrong = right + hit, wrong + (not hit)
    assert right >= 0.8 * len(unseen) and right >= 0.95 * (right + wrong)


def test_all_examples_count(spark):
    draw = random.Random(5)
    orders = [" ".join(f"item{draw.randrange(999)} {draw.randrange(10**7, 10**12)}" for _ in range(50)) for _ in range(800)]
    texts = corpus(draw, 400) + orders
    known = {(y, bytes(x)) for t in texts for y, x in personal.examples(t)}
    labels = [y for y, x in known if zlib.crc32(x) % 5]
    right, wrong = sum(labels), len(labels) - sum(labels)
    assert wrong > 10_000
    trees = personal.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert abs(trees.start - math.log(right / wrong)) < 0.001


def test_redaction_and_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (2, "to a@b.example or +1 (555) 010-9999.", 5), (None, "no data", 5)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, personal int")
    trees = personal.fit(texts.limit(0))
    clean = personal.without_personal_data(texts, trees)
    assert clean.columns == texts.columns
    assert sorted(str(r["text"]) for r in clean.collect()) == ["", "None", "no data", "to [email] or [phone]."]
    found = personal.personal_spans(texts, trees).collect()
    assert sorted(len(r["personal"]) for r in found) == [0, 0, 0, 2]
    assert personal.personal_spans(texts.limit(0), trees).count() == 0
