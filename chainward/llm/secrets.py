"""Finding secrets in text: fixed patterns, and a linear-chain conditional random field that adds what they miss.

The field tags the pieces of a word as begin of a secret, inside of one, or
outside, from their shape, the words around and features of the whole text.
Only words of :data:`LEAST` characters or more with a digit may hold a secret
for it, so each such word is a chain of its own and all others are skipped.  It
learns from the words that the patterns mark, in a bounded sample of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm.tables import add_columns, arrow_schema, map_batches, read

#: Words that the field learns from, chosen by a hash over the whole corpus.
TRAINING_WORDS = 4000
#: Longest chain (in pieces) to learn from; longer ones are still tagged.
TRAINING_PIECES = 48
#: Shortest word that the field may find a secret in.
LEAST = 8
BUCKETS = 1 << 13
OUTSIDE, BEGIN, INSIDE = range(3)
KINDS = ("assign", "access", "hex", "tagged")

_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")
_PIECE = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
_BEFORE = re.compile(r"(\w+)\W*\Z")
_AFTER = re.compile(r"\W*(\w+)")

#: A span: start and end (exclusive) in characters, kind, and where the secret itself starts.
Span = tuple[int, int, str, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind."""
    found = [(m.start(), m.end(), "hex", m.start()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    lowered = text.lower()
    if any(n in lowered for n in _NAMES):
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _features(pieces: list[str], before: str, after: str, whole: tuple[str, ...]) -> list[list[int]]:
    """Feature buckets of each piece: its shape, its neighbours and the features of the whole text."""
    shapes = []
    for p in pieces:
        shape = re.sub(r"([Aa9])\1+", r"\1", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", p))))[:6]
        kind = "hex" if re.fullmatch("[0-9a-f]+", p) and re.search("[a-f]", p) else "digits" if p.isdigit() else "mixed"
        shapes.append((shape, min(len(p).bit_length(), 7), kind))
    out = []
    for i, (shape, size, kind) in enumerate(shapes):
        last = pieces[i - 1].lower() if i else before
        then = shapes[i + 1][0] if i + 1 < len(shapes) else ""
        named = (f"s{shape}", f"n{size}", f"k{kind}{size}", f"4{pieces[i][:4]}", f"t{then}", f"p{last[:12]}", f"b{before[:12]}", f"a{after[:12]}", *whole)
        out.append([zlib.crc32(f.encode()) % (BUCKETS - 1) + 1 for f in named])
    return out


#: Features of each piece, as made by :func:`_features`; bucket 0 stands for a missing one.
WIDTH = 10
#: Places of the features about the words around.
NEARBY = (5, 6, 7)


def _whole(text: str) -> tuple[str, ...]:
    """Features of a whole text: whether it has links, and how many equals signs."""
    return f"x{'://' in text}", f"q{min(text.count('=') * 1000 // len(text), 9)}"


def chains(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Piece spans and feature buckets of every word that may hold a secret."""
    if not _DIGIT.search(text):
        return
    whole = _whole(text)
    for word in _WORD.finditer(text):
        if len(word[0]) < LEAST:
            continue
        pieces = [m.span() for m in _PIECE.finditer(text, *word.span())]
        before = _BEFORE.search(text, max(0, word.start() - 40), word.start())
        after = _AFTER.match(text, word.end(), word.end() + 40)
        yield pieces, _features([text[a:b] for a, b in pieces], before[1].lower() if before else "", after[1].lower() if after else "", whole)


@dataclass(frozen=True)
class Field:
    """Weights of features by tag, and of each tag after another (a chain starts and ends outside)."""

    emit: np.ndarray
    follow: np.ndarray

    def tag(self, features: list[list[int]]) -> list[int]:
        """The likeliest tags of a chain (Viterbi)."""
        scores = self.emit[np.array(features)].sum(1)
        best, back = self.follow[OUTSIDE] + scores[0], []
        for s in scores[1:]:
            ways = best[:, None] + self.follow
            back.append(ways.argmax(0))
            best = ways.max(0) + s
        tags = [int((best + self.follow[:, OUTSIDE]).argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def learn(rows: list[tuple[list[int], list[int]]], steps: int = 120, penalty: float = 0.001) -> Field:
    """Fit the field on (flat features, tags) of words by gradient steps on their likelihood.

    Without any secret among the rows, the field tags everything as outside.
    """
    impossible = np.zeros((3, 3))
    impossible[OUTSIDE, INSIDE] = -1e4
    emit, follow = np.zeros((BUCKETS, 3)), impossible.copy()
    if not any(BEGIN in tags for _, tags in rows):
        emit[:, OUTSIDE] = 1.0
        return Field(emit, follow)
    size, most = len(rows), max(len(t) for _, t in rows)
    feats, tags, real = np.zeros((size, most, WIDTH), int), np.zeros((size, most), int), np.zeros((size, most), bool)
    for i, (f, t) in enumerate(rows):
        feats[i, : len(t)], tags[i, : len(t)], real[i, : len(t)] = np.reshape(f, (-1, WIDTH)), t, True
    given = np.eye(3)[tags] * real[..., None]
    before = np.concatenate([np.zeros((size, 1), int), tags], 1)
    after = np.concatenate([tags * real, np.zeros((size, 1), int)], 1)
    steps_taken = np.concatenate([np.ones((size, 1), bool), real], 1)
    pairs = np.zeros((3, 3))
    np.add.at(pairs, (before[steps_taken], after[steps_taken]), 1)
    moments = [np.zeros_like(emit), np.zeros_like(emit), np.zeros_like(follow), np.zeros_like(follow)]
    for step in range(1, steps + 1):
        score = emit[feats].sum(2) * real[..., None]
        # Past its end, a chain stays outside at no cost.
        forward, moves = [follow[OUTSIDE] + score[:, 0]], []
        stay = np.full((3, 3), -1e4)
        stay[OUTSIDE, OUTSIDE] = 0
        end = follow[:, [OUTSIDE]] + np.array([0, -1e4, -1e4])
        for k in range(1, most + 1):
            now, prior = real[:, k] if k < most else np.zeros(size, bool), real[:, k - 1]
            moves.append(np.where(now[:, None, None], follow, np.where(prior[:, None, None], end, stay)))
            forward.append(_log_sum(forward[-1][:, :, None] + moves[-1], 1) + (score[:, k] if k < most else 0))
        total = _log_sum(forward[-1], 1)
        backward = np.zeros((size, 3))
        expected, moved = np.zeros_like(score), np.zeros((3, 3))
        for k in range(most, 0, -1):
            inner = backward + (score[:, k] if k < most else 0)
            joint = np.exp(np.minimum(forward[k - 1][:, :, None] + moves[k - 1] + inner[:, None, :] - total[:, None, None], 0))
            moved += joint[real[:, k - 1]].sum(0)
            expected[:, k - 1] = joint.sum(2)
            backward = _log_sum(moves[k - 1] + inner[:, None, :], 2)
        moved[OUTSIDE] += expected[:, 0].sum(0)
        miss = (given - expected * real[..., None]).reshape(-1, 3)
        slope = np.stack([np.bincount(feats.ravel(), np.repeat(miss[:, y], WIDTH), BUCKETS) for y in range(3)], 1)
        for x, (value, grad) in enumerate(((emit, slope / size - penalty * emit / 10), (follow, (pairs - moved) / size))):
            m, v = moments[2 * x], moments[2 * x + 1]
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            value += 0.15 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        follow[OUTSIDE, INSIDE] = -1e4
    return Field(emit, follow)


def fit(df: DataFrame, text: str = "text") -> Field:
    """Learn the field from the words of all texts, or a sample of :data:`TRAINING_WORDS` if there are more."""
    schema = arrow_schema(features=pa.list_(pa.int32()), tags=pa.list_(pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tags = [], []
            for t in batch.column(0).to_pylist():
                marked = None
                for pieces, f in chains(t or ""):
                    if len(pieces) > TRAINING_PIECES:
                        continue
                    marked = pattern_spans(t) if marked is None else marked
                    inside = [next((s for s in marked if s[3] <= a and b <= s[1]), None) for a, b in pieces]
                    tags.append([OUTSIDE if s is None else BEGIN if not i or inside[i - 1] != s else INSIDE for i, s in enumerate(inside)])
                    features.append([x for piece in f for x in piece])
                    # Once more without the words around, and the secret without its name: shapes alone must do, too.
                    bare = [t[a:b] for (a, b), s in zip(pieces, inside, strict=True) if s is not None]
                    tags.append([BEGIN, *[INSIDE] * (len(bare) - 1)] if bare else tags[-1])
                    shapes = _features(bare or [t[a:b] for a, b in pieces], "", "", _whole(t))
                    features.append([0 if i in NEARBY else x for piece in shapes for i, x in enumerate(piece)])
            yield pa.RecordBatch.from_arrays([pa.array(features, schema[0].type), pa.array(tags, schema[1].type)], schema=schema)

    words = map_batches(df.select(text), run, schema)
    # Equal words with equal surroundings count once, however often they are copied.
    sample = words.distinct().orderBy(F.xxhash64("features"), "features", "tags").limit(TRAINING_WORDS)
    return learn([(r["features"], r["tags"]) for r in sample.collect()])


def find_secrets(text: str, field: Field) -> list[Span]:
    """All spans of a text: those of the patterns, and the field's that touch none of them."""
    spans = pattern_spans(text)
    added: list[Span] = []
    for pieces, features in chains(text):
        if any(s[0] < pieces[-1][1] and pieces[0][0] < s[1] for s in spans):
            continue
        for (a, b), tag in zip(pieces, field.tag(features), strict=True):
            if tag == BEGIN:
                added.append((a, b, "tagged", a))
            elif tag == INSIDE and added:
                added[-1] = (added[-1][0], b, "tagged", added[-1][0])
    return sorted(spans + added, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with each secret replaced by ``mark``; names before an assigned secret stay."""
    out, at = [], 0
    for start, end in sorted((s[3], s[1]) for s in spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(df: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``df`` with every secret in ``text`` replaced; NULL texts stay NULL."""
    sent = df.sparkSession.sparkContext.broadcast(field)

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array((None if t is None else redact(t, find_secrets(t, sent.value)) for t in texts.to_pylist()), pa.string())]

    return add_columns(df, [text], arrow_schema(**{text: pa.string()}), make).select(df.columns)


def secret_spans(df: DataFrame, field: Field, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add ``name``: start, end and kind of every secret in the whole ``text``; NULL and empty texts have none."""
    sent = df.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def make(texts: pa.Array) -> list[pa.Array]:
        found = ([{"start": a, "end": b, "kind": k} for a, b, k, _ in find_secrets(t or "", sent.value)] for t in texts.to_pylist())
        return [pa.array(found, kind)]

    return add_columns(df, [text], arrow_schema(**{name: kind}), make)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    documents = read(spark, base, "documents").select("doc_id", "text")
    found = secret_spans(documents, fit(documents)).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    fixed = F.filter(listed, lambda s: ~s.startswith("tagged"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join(fixed, ","), 256).alias("base_sha256"), F.array_join(listed, ",").alias("spans"))
