"""SpotSigs fingerprints: what follows the common words of a text.

Wherever a common word (an anchor) stands, the chain of the next content words
forms a spot signature.  Menus, lists and other page furniture hold few common
words and so hardly count.  A text's fingerprint is its set of signatures.
Fingerprints are compared by Jaccard likeness; sets whose lengths differ too
much can't be alike, so only sets of near length classes need a comparison.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainward.llm.tables import add_columns, arrow_schema
from chainward.llm.words import SIGNS, chained, word_hashes

#: Content words in a chain.
CHAIN = 2
#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from had has have he her his in is it not of on or she that the their they this to was were which with you "
    "auf aus bei das dem den der des die ein eine er es für hat ich im ist mit nicht sich sie sind und von war wird zu "
    "au aux avec ce dans de du elle en est et il je la le les ne ou par pas pour que qui se sur un une "
    "al como con del el esta la las lo los más no para pero por se su sus un una y"
).split()

_anchors = np.unique(np.concatenate([h for _, h, _ in word_hashes(pa.array(ANCHORS))]))


def spot_signatures(words: np.ndarray, chain: int = CHAIN) -> np.ndarray:
    """The set of spot signatures (32 bits each, ascending) of one text's word hashes.

    A quarter of the content words, chosen by their hash, are anchors as well, so
    that lists and other texts with few common words have spots.  A text that
    still has none gets one signature of all its words.
    """
    if not len(words):
        return np.zeros(0, np.uint32)
    common = _anchors[np.minimum(np.searchsorted(_anchors, words), len(_anchors) - 1)] == words
    content = words[~common]
    links = chained(content, chain)
    # The content word that comes next after each anchor.
    spots = np.unique(np.cumsum(~common)[common | (words % np.uint64(4) == 0)])
    spots = spots[spots < len(links)]
    found = links[spots] if len(spots) else chained(words, len(words))
    return np.unique((found >> np.uint64(32)).astype(np.uint32))


def fingerprints(texts: pa.Array, chain: int = CHAIN) -> list[np.ndarray]:
    """Signature sets of many texts; equal texts are read once."""
    coded = texts.fill_null("").dictionary_encode()
    sets = []
    for _, hashes, ends in word_hashes(coded.dictionary, SIGNS):
        sets += [spot_signatures(hashes[a:b], chain) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return [sets[i] for i in coded.indices.to_pylist()]


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 without a comparison if their lengths rule out ``least``.

    Two empty sets are alike.
    """
    short, long = sorted((len(a), len(b)))
    if not long:
        return 1.0
    if not short or short < least * long:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (short + long - both)


def length_class(size: int, least: float) -> int:
    """Class of a set by its length: sets with a likeness of ``least`` or more are in the same class or the next."""
    return int(math.log(size) / -math.log(least)) if size else -1


def packed(signatures: np.ndarray) -> str:
    """A signature set as text."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def unpacked(fingerprint: str) -> np.ndarray:
    """The signature set of a fingerprint made by :func:`packed`."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", least: float = 0.5) -> DataFrame:
    """Add ``name``, the fingerprint of the whole ``text`` (NULL: empty), and ``length_class`` to look for others like it."""

    def make(texts: pa.Array) -> list[pa.Array]:
        sets = fingerprints(texts)
        return [pa.array(map(packed, sets), pa.string()), pa.array((length_class(len(s), least) for s in sets), pa.int32())]

    return add_columns(df, [text], arrow_schema(**{name: pa.string(), "length_class": pa.int32()}), make)


def compare(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints and add how like ``text`` each of the ``others`` is.

    ``others`` maps text columns to the names of their likeness columns.
    """
    columns = [text, *others]

    def make(*texts: pa.Array) -> list[pa.Array]:
        # One call for all columns, so that a text standing in several is read once.
        sets = fingerprints(pa.concat_arrays([t.cast(pa.string()) for t in texts]))
        rows = len(texts[0])
        by = [sets[i * rows : (i + 1) * rows] for i in range(len(texts))]
        prints = [pa.array(map(packed, s), pa.string()) for s in by]
        return prints + [pa.array((likeness(a, b) for a, b in zip(by[0], s, strict=True)), pa.float64()) for s in by[1:]]

    schema = arrow_schema(**dict.fromkeys(columns, pa.string()), **dict.fromkeys(others.values(), pa.float64()))
    return add_columns(df, columns, schema, make)
