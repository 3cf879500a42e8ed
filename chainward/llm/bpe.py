"""Byte-level BPE without merge loops: one pass over prefixes finds the exact encoding.

For every prefix of a word exactly one token can end its encoding: a token that
is a suffix of the prefix and that the merge rules leave apart from the last
token of what comes before it.  An automaton over the vocabulary lists the
suffixes, :meth:`PrefixEncoder.apart` tests the pair, and following the stored
last tokens backwards gives the ids.  Work grows with the length of the word,
also for words of many thousand letters.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainward.llm.tables import add_columns, arrow_schema, read

# The word pattern of byte-level BPE vocabularies of this kind.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids a worker keeps, to encode repeated words once.
KEPT_WORDS = 150_000
#: Texts that are encoded together.
TOGETHER = 2000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else the next from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each token id stands for, by a tokenizer file's content."""
    spec, letters = json.loads(definition), byte_letters()
    found = {i: bytes(letters[c] for c in word) for word, i in spec["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def decode_all(packed: pa.Array, definition: str) -> pa.Array:
    """The texts of packed ids; invalid UTF-8 becomes replacement characters."""
    piece = token_bytes(definition).__getitem__
    return pa.array((b"".join(map(piece, memoryview(p.as_py() or b"").cast("I"))).decode("utf-8", "replace") for p in packed), pa.string())


class PrefixEncoder(dict):
    """Encodes texts by the vocabulary of a tokenizer file; as a dict, it keeps the packed ids of words seen before."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"]
        plain = model["type"] == "BPE" and before["type"] == "ByteLevel" and before["use_regex"]
        if not plain or before["add_prefix_space"] or spec["normalizer"] or spec["post_processor"]:
            raise ValueError("only plain byte-level BPE tokenizers can be used")
        added = spec["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added):
            raise ValueError("added tokens with blanks, or that take in their surroundings, are not supported")
        vocab, self.bytes_of = model["vocab"], token_bytes(definition)
        size = len(self.bytes_of)
        # When each token comes about (bytes: from the start), and the two tokens it is merged from.
        self.born, self.halves, self.merged = [-1] * size, [(-1, -1)] * size, {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.merged[left, right] = rank
            if self.born[whole] < 0:
                self.born[whole], self.halves[whole] = rank, (left, right)
        self.known: dict[tuple[int, int], bool] = {}
        self.suffixes = ahocorasick.Automaton()
        for i in sorted(vocab.values(), key=self.born.__getitem__):
            left, right = self.halves[i]
            # A token that its own merge rules never reach can't occur.
            if left < 0 or self.apart(left, right, self.born[i]):
                self.suffixes.add_word(self.bytes_of[i].decode("latin-1"), (len(self.bytes_of[i]), i))
        self.suffixes.make_automaton()
        self.find_words = regex.compile(WORDS).findall
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.split_added = re.compile(f"({'|'.join(longest_first)})").split if added else lambda text: [text]

    def apart(self, left: int, right: int, until: int | None = None) -> bool:
        """Whether the merge rules leave two neighbouring tokens as they are (up to the merge ``until``).

        Goes back in time: the younger token is split again into its halves,
        and at no moment may the two pieces that then touched have a merge of
        their own that comes first.  Equal merges run from left to right.
        """
        limit = len(self.merged) if until is None else until
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            if self.born[left] > self.born[right]:
                limit = self.born[left]
                left = self.halves[left][1]
            elif self.born[right] >= 0:
                limit = self.born[right] + 1
                right = self.halves[right][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word."""
        last = [-1] * (len(word) + 1)
        known = self.known
        for at, (size, token) in self.suffixes.iter(word.decode("latin-1")):
            end = at + 1
            if last[end] >= 0:
                continue
            if size == end:
                last[end] = token
                continue
            pair = (last[end - size], token)
            fits = known.get(pair)
            if fits is None:
                fits = known[pair] = self.apart(*pair)
            if fits:
                last[end] = token
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        packed = self[word] = array("I", self.encode_word(word.encode())).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of one text, packed as unsigned 32-bit integers."""
        out = []
        for piece in self.split_added(text):
            if piece in self.added:
                out.append(array("I", [self.added[piece]]).tobytes())
            else:
                out.extend(map(self.__getitem__, self.find_words(piece)))
        return b"".join(out)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Packed ids of many texts; each distinct part between blanks is encoded once.

        A word pattern never reaches over a blank that a visible character
        follows, so texts can be cut there.  Texts with other blanks, or with
        strings of added tokens, are encoded one by one.
        """
        if len(self) > KEPT_WORDS:
            self.clear()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        texts = pc.fill_null(texts, "")
        parts = pc.split_pattern(texts, " ")
        first = pa.array([self.encode(t) for t in pc.list_element(parts, 0).to_pylist()], pa.binary())
        rest = pc.list_slice(parts, 1)
        coded = rest.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        whole = np.array([not p or p[0].isspace() or any(a in p for a in self.added) for p in distinct], bool)
        ids, find = self.__getitem__, self.find_words
        made = (b"" if w else b"".join(map(ids, find(" " + p))) for p, w in zip(distinct, whole, strict=True))
        packed = pa.array(made, pa.binary())
        codes = coded.indices.to_numpy()
        joined = pc.binary_join(pa.ListArray.from_arrays(rest.offsets, packed.take(coded.indices)), b"")
        out = pc.binary_join_element_wise(first, joined, b"")
        loose = np.add.reduceat(np.append(whole[codes], False), rest.offsets.to_numpy()[:-1]) > 0 if len(codes) else np.zeros(len(texts), bool)
        loose &= np.diff(rest.offsets.to_numpy()) > 0
        if loose.any():
            one_by_one = [self.encode(t) for t in texts.filter(pa.array(loose)).to_pylist()]
            out = pc.replace_with_mask(out, pa.array(loose), pa.array(one_by_one, pa.binary()))
        return out


@lru_cache(maxsize=1)
def encoder(definition: str) -> PrefixEncoder:
    """The encoder of a tokenizer file's content, built once per Python worker."""
    return PrefixEncoder(definition)


def encode_all(texts: pa.Array, definition: str) -> pa.Array:
    """Packed ids of an array of texts of any length."""
    parts = [encoder(definition).encode_all(texts.slice(i, TOGETHER)) for i in range(0, len(texts), TOGETHER)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(df: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None) -> DataFrame:
    """Add ``ids``: the token ids of the whole ``text`` as packed little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids.  Strings of added tokens inside a text get
    the added token's id.  Other columns stay; a column named ``ids`` is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(tokenizer_definition(path))
    return add_columns(df, [text], arrow_schema(**{ids: pa.binary()}), lambda texts: [encode_all(texts, sent.value)])


def decode(df: DataFrame, ids: str = "ids", text: str = "decoded", path: str | None = None) -> DataFrame:
    """Add ``text``: what the packed ``ids`` stand for; invalid UTF-8 becomes replacement characters."""
    sent = df.sparkSession.sparkContext.broadcast(tokenizer_definition(path))
    return add_columns(df, [ids], arrow_schema(**{text: pa.string()}), lambda packed: [decode_all(packed, sent.value)])


def round_trip(df: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """Add ``ids`` as :func:`encode` and ``decoded`` as :func:`decode`, in one pass."""
    sent = df.sparkSession.sparkContext.broadcast(tokenizer_definition(path))

    def make(texts: pa.Array) -> list[pa.Array]:
        ids = encode_all(texts, sent.value)
        return [ids, decode_all(ids, sent.value)]

    return add_columns(df, [text], arrow_schema(ids=pa.binary(), decoded=pa.string()), make)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and digests of its ids and of the text they decode to."""
    return round_trip(read(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
