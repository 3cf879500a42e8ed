"""Finding personal data in text: mail and network addresses, payment cards and phone numbers.

Strict patterns find the data that is written in full.  For what people write
more loosely (``ann at example dot com``, a phone number without its plus
sign), generous generators propose overlapping spans, boosted trees score each
one by its format and the words around it, and a threshold per kind, set on
texts that the trees have not seen, selects those to add.

The trees learn from the corpus itself: the strict spans are examples of
personal data, also rewritten in the looser ways of :data:`DISGUISES`; all
other proposals and the :data:`DECOYS` are counterexamples.

NULL and empty texts hold nothing.  Texts of any length are searched as a
whole, in time that grows with their length.  Equal texts get equal spans.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm.tables import add_columns, arrow_schema, map_batches, read, to_batch
from chainward.session import materialize, scratch_scope

KINDS = ("email", "ip", "card", "phone")
#: Names of the spans that the trees add.
LOOSE = tuple(f"{k}_like" for k in KINDS)
#: Least share of right spans among those selected from unseen examples, were right and wrong proposals equally common.
PRECISION = 0.995
#: Characters around a span that its features may look at.
AROUND = 40
ROUNDS, DEPTH, LEVELS, RATE = 40, 3, 32, 0.3
#: Slopes of the loss are added up as whole multiples of this: the sums, and so the trees, are the same however rows are dealt.
UNIT = 2.0**-20
#: Leaf values are whole multiples of this, so that scores are exact, and few enough to be counted.
STEP = 2.0**-10

#: Kind, start and end (exclusive) in characters.
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_AT = re.compile(r"@|\x20?[\[(]at[\])]\x20?|\x20at\x20")
_LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++")
_GROUPS = re.compile(r"\b[0-9]++\b(?:[\x20().,/\[\]-]{1,3}+[0-9]++\b)*+")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"\w+")

#: Looser ways to write each kind: what to replace, and by what.
DISGUISES = {
    "email": [("@", " at "), ("@", "(at)"), ("@", " [at] ")],
    "ip": [(".", "[.]"), (".", " . "), (".", ",")],
    "card": [(" ", ""), ("-", "."), ("-", "/")],
    "phone": [("+", ""), ("+", "00"), (" ", "."), ("-", " ")],
}

#: Harmless text in similar formats: dates, amounts, ranges, sentences that run together.
DECOYS = {
    "email": ["look at the.end", "stay at home.Then"],
    "ip": ["1,250,000,000", "31/12/20/24"],
    "card": ["2024-01-31 18.30.05", "1,250,000,000,000"],
    "phone": ["2024-01-31 12", "2024-12-05", "31.12.2019", "05/11/2021", "12,500,000", "1998-2004", "20240131", "10.000.000"],
}


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _byte(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _mails(text: str, at: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of a local part, ``at`` and a domain; each character is looked at a few times only."""
    free = 0
    for sign in at.finditer(text):
        local = _LOCAL.match(text[free : sign.start()][::-1])
        host = domain.match(text, sign.end()) if local else None
        if host:
            yield sign.start() - local.end(), host.end()
        free = host.end() if host else sign.end()


def strict_spans(text: str) -> list[Span]:
    """Personal data that is written in full, by kind, then start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", a, b) for a, b in _mails(text, re.compile("@"), _DOMAIN)]
    if not _DIGITS.search(text):
        return found
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            parts = [m.span() for m in _DIGITS.finditer(text, *run.span())]
            for four in batched(parts, 4):
                if len(four) == 4 and all(_byte(text[a:b]) for a, b in four):
                    found.append(("ip", four[0][0], four[3][1]))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def proposals(text: str) -> Iterator[Span]:
    """Spans that may be personal data of a kind; they overlap, and most are not."""
    yield from (("email", a, b) for a, b in _mails(text, _AT, _LOOSE_DOMAIN))
    for run in _GROUPS.finditer(text):
        groups = [m.span() for m in _DIGITS.finditer(text, *run.span())]
        for i, (first, _) in enumerate(groups):
            start = first - (first > 0 and text[first - 1] in "+(")
            count = 0
            for j in range(i, len(groups)):
                count += groups[j][1] - groups[j][0]
                if count > 19:
                    break
                if j == i + 3 and all(b - a <= 3 for a, b in groups[i : j + 1]):
                    yield "ip", first, groups[j][1]
                if count >= 13:
                    yield "card", first, groups[j][1]
                if 8 <= count <= 15:
                    yield "phone", start, groups[j][1]


def _side(char: str) -> int:
    return 0 if not char else 1 if char.isspace() else 2 if char.isdigit() else 3 if char.isalpha() else 4


def features(kind: str, text: str, start: int, end: int) -> list[int]:
    """What the trees know of a span: its format and the nearest words; each value is under :data:`LEVELS`."""
    span, before, after = text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]
    groups = _DIGITS.findall(span) or [""]
    sizes, digits = [len(g) for g in groups], "".join(groups)
    marks = [c for c in span if not c.isalnum()]
    last, then = _WORD.findall(before)[-1:], _WORD.search(after)
    ending = re.split(r"[^A-Za-z0-9]", span)[-1]
    values = [
        KINDS.index(kind),
        len(span),
        len(digits),
        len(groups),
        sizes[0],
        sizes[-1],
        max(sizes),
        min(sizes),
        int(digits[:1] or 10),
        len(digits) > 12 and _luhn(digits),
        all(map(_byte, groups)),
        span.startswith("+"),
        "@" in span,
        "(" in span,
        len(set(marks)),
        ".,-/ ()[]".find(marks[0]) + 1 if marks else 0,
        len(ending),
        ending.isalpha(),
        _side(before[-1:]),
        _side(after[:1]),
        zlib.crc32(last[0].lower().encode()) % LEVELS if last else 0,
        zlib.crc32(then[0].lower().encode()) % LEVELS if then else 0,
    ]
    return [min(int(v), LEVELS - 1) for v in values]


WIDTH = len(features("email", "", 0, 0))


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth: feature and cut of each inner node, value of each leaf, and a threshold per kind."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float
    threshold: tuple[float, ...] = (np.inf,) * len(KINDS)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that each row of features is personal data."""
        total = np.full(len(x), self.start)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            total += leaf[_reached(x, feature, cut, DEPTH)]
        return total


def _reached(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """Which node of level ``depth``, from the left, each row of features comes to."""
    if not depth:
        return np.zeros(len(x), np.int8)
    nodes = list(np.arange(2**depth, dtype=np.int8))
    for level in range(depth - 1, -1, -1):
        first = 2**level - 1
        nodes = [np.where(x[:, feature[first + i]] > cut[first + i], nodes[2 * i + 1], nodes[2 * i]) for i in range(2**level)]
    return nodes[0]


def _added(blocks: DataFrame, make: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of what ``make`` counts in each block, from its feature rows and labels; a task sends its sum only."""
    schema, nothing = arrow_schema(counts=pa.binary()), np.zeros(1, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum((make(x, y).astype(np.int64) for batch in batches for x, y in _unpacked(batch)), nothing)
        yield to_batch([(counts.tobytes(),)], schema)

    return sum((np.frombuffer(r["counts"], np.int64) for r in map_batches(blocks, run, schema).collect()), nothing)


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
        yield np.frombuffer(x.as_buffer(), np.uint8).reshape(WIDTH, -1).T, np.frombuffer(y.as_buffer(), np.uint8)


def _slopes(trees: Trees, feature: np.ndarray, cut: np.ndarray, depth: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Counts, for :func:`_added`, the loss's slope and bend by feature, node of level ``depth`` and value."""

    def make(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-trees.score(x)))
        at, size = _reached(x, feature, cut, depth).astype(np.int64) * LEVELS, LEVELS * 2**depth
        weights = np.rint((y - p) / UNIT), np.rint(p * (1 - p) / UNIT)
        return np.array([np.bincount(at + x[:, f], w, size) for w in weights for f in range(WIDTH)]).ravel()

    return make


def _grow(blocks: DataFrame, trees: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One more tree, level by level, each node split where the loss falls most."""
    inner = 2**DEPTH - 1
    feature, cut, leaf = np.zeros(inner, int), np.full(inner, LEVELS, np.uint8), np.zeros(0)
    for depth in range(DEPTH):
        first, nodes = 2**depth - 1, 2**depth
        sums = _added(blocks, _slopes(trees, feature, cut, depth)).reshape(2, WIDTH, nodes, LEVELS) * UNIT
        g, h = sums.swapaxes(1, 2).cumsum(3)
        whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
        gain = (g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)).reshape(nodes, -1)
        best = gain.argmax(1)
        feature[first : first + nodes], cut[first : first + nodes] = best // LEVELS, best % LEVELS
        # What the rows on either side of each cut add up to.
        (left_g, left_h), (all_g, all_h) = ([v.reshape(nodes, -1)[range(nodes), at] for v in (g, h)] for at in (best, best // LEVELS * LEVELS + LEVELS - 1))
        leaf = np.stack([left_g / (left_h + 1), (all_g - left_g) / (all_h - left_h + 1)], 1).ravel()
    return feature, cut, np.rint(RATE * leaf / STEP) * STEP


def learn(blocks: DataFrame) -> Trees:
    """Boost trees on all examples in ``blocks``; each level of a tree is one pass over them."""
    # Without any block, both are 0.
    right, rows = np.resize(_added(blocks, lambda x, y: np.array([y.sum(), len(y)])), 2)
    share = np.clip(right / max(rows, 1), 1e-6, 1 - 1e-6)
    inner = 2**DEPTH - 1
    start = float(np.rint(np.log(share / (1 - share)) / STEP) * STEP)
    trees = Trees(np.zeros((0, inner), int), np.zeros((0, inner), np.uint8), np.zeros((0, inner + 1)), start)
    for _ in range(ROUNDS if 0 < right < rows else 0):
        grown = _grow(blocks, trees)
        trees = Trees(*(np.vstack([old, new]) for old, new in zip((trees.feature, trees.cut, trees.leaf), grown, strict=True)), trees.start)
    return trees


def calibrate(trees: Trees, blocks: DataFrame, precision: float = PRECISION) -> Trees:
    """Set each kind's threshold to the lowest right score from which on ``precision`` of the unseen rows are right, or
    halfway from there to the next wrong one.

    Both labels weigh the same in this.  A kind without right rows gets no
    spans beyond the strict ones.
    """
    schema = arrow_schema(kind=pa.int64(), label=pa.int64(), steps=pa.int64(), rows=pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in _unpacked(batch):
                found, rows = np.unique(np.stack([x[:, 0], y, np.rint(trees.score(x) / STEP)]).astype(np.int64), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*found, rows)], schema=schema)

    counted = map_batches(blocks, run, schema).groupBy("kind", "label", "steps").agg(F.sum("rows").alias("rows")).orderBy("steps").collect()
    limits = []
    for k in range(len(KINDS)):
        mine = [r for r in counted if r["kind"] == k]
        score = np.array([r["steps"] for r in mine], float) * STEP
        rows = np.array([[r["rows"] * (r["label"] == label) for r in mine] for label in (1, 0)], float).reshape(2, -1)
        # Of each label, the share of rows from a score on; equal scores count together.
        upto = np.hstack([np.zeros((2, 1)), rows.cumsum(1)])[:, np.searchsorted(score, score)]
        found, false = (rows.sum(1, keepdims=True) - upto) / np.maximum(rows.sum(1, keepdims=True), 1)
        good = score[(rows[0] > 0) & (found >= precision * (found + false))]
        below = score[(rows[1] > 0) & (score < good.min())] if len(good) else good
        limits.append(float(good.min() + below.max()) / 2 if len(below) else float(min(good, default=np.inf)))
    return Trees(trees.feature, trees.cut, trees.leaf, trees.start, tuple(limits))


def examples(text: str) -> Iterator[tuple[int, list[int]]]:
    """Label and features of every strict span, of disguises and decoys in its place, and of all proposals that touch none."""
    strict = strict_spans(text)
    taken = np.array(sorted((a, b) for _, a, b in strict) or [(0, 0)])
    ends = np.maximum.accumulate(taken[:, 1])
    for kind, a, b in strict:
        yield 1, features(kind, text, a, b)
        before, after = text[max(0, a - AROUND) : a], text[b : b + AROUND]
        placed = [(1, text[a:b].replace(old, new)) for old, new in DISGUISES[kind] if old in text[a:b]]
        for label, other in placed + [(0, decoy) for decoy in DECOYS[kind]]:
            yield label, features(kind, before + other + after, len(before), len(before) + len(other))
    for kind, a, b in proposals(text):
        earlier = np.searchsorted(taken[:, 0], b)
        if not earlier or ends[earlier - 1] <= a:
            yield 0, features(kind, text, a, b)


def _packed(df: DataFrame, text: str) -> DataFrame:
    """All different examples in the texts of ``df``, in blocks of many: features column by column, and labels."""
    schema = arrow_schema(label=pa.int32(), x=pa.binary())
    packed = arrow_schema(unseen=pa.bool_(), x=pa.binary(), y=pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batched(batch.column(0).to_pylist(), 256):
                rows = {(y, bytes(x)) for t in texts if t for y, x in examples(t)}
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], schema[i].type) for i in (0, 1)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("x").to_pylist()
            x, y = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WIDTH), batch.column("label").to_numpy().astype(np.uint8)
            kept = np.array([zlib.crc32(r) % 5 == 0 for r in rows], bool)
            blocks = [(part, x[kept == part].T.tobytes(), y[kept == part].tobytes()) for part in (False, True) if (kept == part).any()]
            yield to_batch(blocks, packed)

    return map_batches(map_batches(df.select(text), run, schema).distinct(), pack, packed)


def fit(df: DataFrame, text: str = "text") -> Trees:
    """Learn from all examples in all texts of ``df``.

    Equal examples count once, however often a text is copied.  A fifth of the
    examples is kept from the trees and sets the thresholds.
    """
    with scratch_scope(df.sparkSession):
        # As many tasks as run at once: each adds up its blocks.
        blocks = materialize(_packed(df, text)).coalesce(df.sparkSession.sparkContext.defaultParallelism)
        return calibrate(learn(blocks.filter("NOT unseen")), blocks.filter("unseen"))


def find(text: str, trees: Trees) -> list[Span]:
    """All spans of a text: the strict ones, then those that the trees add.

    Added spans touch neither strict ones nor each other; where proposals
    overlap, the likeliest stays, then the longest, then the first.
    """
    strict = strict_spans(text)
    chosen = []
    for some in batched(proposals(text), 4096):
        x = np.array([features(k, text, a, b) for k, a, b in some])
        over = trees.score(x) - np.array(trees.threshold)[x[:, 0]]
        chosen += [(-float(o), s[1] - s[2], s) for o, s in zip(over, some, strict=True) if o >= 0]
    taken = bytearray(len(text) if chosen else 0)
    for _, a, b in strict if chosen else []:
        taken[a:b] = b"\1" * (b - a)
    added = []
    for _, _, (kind, a, b) in sorted(chosen):
        if not any(taken[a:b]):
            taken[a:b] = b"\1" * (b - a)
            added.append((f"{kind}_like", a, b))
    return strict + sorted(added, key=lambda s: (LOOSE.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one mark."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"[{kind.removesuffix('_like')}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_personal_data(df: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``df`` with all personal data in ``text`` replaced by marks; NULL texts stay NULL."""
    sent = df.sparkSession.sparkContext.broadcast(trees)

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array((None if t is None else redact(t, find(t, sent.value)) for t in texts.to_pylist()), pa.string())]

    return add_columns(df, [text], arrow_schema(**{text: pa.string()}), make).select(df.columns)


def personal_spans(df: DataFrame, trees: Trees, text: str = "text", name: str = "personal") -> DataFrame:
    """Add ``name`` (replacing a column of that name): kind, start and end of all personal data in ``text``."""
    sent = df.sparkSession.sparkContext.broadcast(trees)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def make(texts: pa.Array) -> list[pa.Array]:
        found = ([{"kind": k, "start": a, "end": b} for k, a, b in find(t or "", sent.value)] for t in texts.to_pylist())
        return [pa.array(found, kind)]

    return add_columns(df, [text], arrow_schema(**{name: kind}), make)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the strict spans, and all spans."""
    documents = read(spark, base, "documents").select("doc_id", "text")
    found = personal_spans(documents, fit(documents)).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("personal", lambda s: s["kind"].isin(*KINDS))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed("personal").alias("spans"))
