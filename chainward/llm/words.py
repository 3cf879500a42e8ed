"""Hashes of all words of many texts at once, straight from Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
_PERIOD = 4096

#: White space that separates words: blank and the control characters from tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: White space, digits' companions and signs of ASCII, for texts where only words matter.
SIGNS = BLANKS + bytes(c for c in range(33, 127) if not chr(c).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> U(33))) * U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U(29))) * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(32))


_LETTER = mix(np.arange(1, 257, dtype=U))
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_PLACE = mix(np.arange(1, _PERIOD + 1, dtype=U)) | U(1)


def word_hashes(texts: pa.Array, breaks: bytes = BLANKS, piece: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes, offsets) for runs of texts of about ``piece`` bytes; a longer text is a run of its own.

    Words ``offsets[i]`` to ``offsets[i + 1]`` belong to the i-th text of the run.  NULL texts have no words.
    """
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    edges = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    every = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + piece, "right")) - 1)
        codes, inner = every[edges[at] : edges[to]], edges[at : to + 1] - edges[at]
        word = ~is_break[codes]
        first = word.copy()
        first[1:] &= ~word[:-1]
        starts_text = inner[:-1][inner[:-1] < len(codes)]
        first[starts_text] = word[starts_text]
        starts = np.flatnonzero(first)
        if len(starts):
            lead = starts[0]
            place = np.arange(lead, len(codes)) - np.repeat(starts, np.diff(np.append(starts, len(codes))))
            value = _LETTER[codes[lead:]] * _PLACE[place % _PERIOD]
            if place.max() >= _PERIOD:
                value *= (2 * (place // _PERIOD) + 1).astype(U)
            value[~word[lead:]] = 0
            hashes = mix(np.add.reduceat(value, starts - lead))
        else:
            hashes = np.zeros(0, U)
        yield at, hashes, np.searchsorted(starts, inner)
        at = to


def chained(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each ``length`` words in a row, from every word that has enough after it."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, U)
    for i in range(length):
        out = out * U(0x9FB21C651E98DF25) + hashes[i : i + count]
    return mix(out)
