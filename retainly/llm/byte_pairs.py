"""Byte-pair encoding by ranks, with a segment tree per word.

A word starts as single bytes. Each byte position holds the rank of the pair
that starts there, and a segment tree over the positions keeps the leftmost of
the lowest ranks at its root. Merging that pair changes the pairs of its live
neighbours only, so a merge costs a few point updates of logarithmic length, and
a word of a million bytes is encoded in well under its square.

Texts are split and encoded as the tiktoken library does with the same ranks.
Tasks work on a few texts at a time and keep a bounded memory of words seen
before; nothing is shuffled.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
AGREED_BELOW = 0x530  # up to here all Unicode versions in use have the same classes
REMEMBERED_WORDS = 200_000
TEXTS_AT_ONCE = 200


@lru_cache(maxsize=1)
def stand_ins() -> dict[int, str]:
    """Characters that tiktoken and the ``regex`` library put into different
    classes, as they know different Unicode versions. Each comes with a character
    that both put where tiktoken puts it."""
    single = {bytes([b]): b for b in range(256)}
    out: dict[int, str] = {}
    for name, member in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")):
        theirs = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single, special_tokens={})
        ours = regex.compile(name)
        for low in range(0, 0x110000, 0x10000):
            some = "".join(map(chr, range(max(low, AGREED_BELOW), low + 0x10000))).encode("utf-8", "ignore").decode()
            there, here = set(bytes(theirs.encode_ordinary(some)).decode()), set(ours.findall(some))
            out |= {ord(c): member for c in there - here}
            for c in here - there:
                out.setdefault(ord(c), "!")
    return out


class RankCodec:
    """Texts to token ids and back. ``ranks`` maps the bytes of every token to
    its id, which is also its rank; all single bytes are among them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.no_pair = ranks, max(ranks.values()) + 1
        self.bytes_of = [b""] * self.no_pair
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.pattern = regex.compile(pattern)
        self.words: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The matches of the pattern, in order."""
        if text.isascii() or ord(max(text)) < AGREED_BELOW:
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(text.translate(stand_ins()))]

    def merge(self, word: bytes) -> list[int]:
        """Merges the leftmost pair of the lowest rank until none is left."""
        ranks, end = self.ranks, len(word)
        if word in ranks:
            return [ranks[word]]
        rank_of, no_pair = ranks.get, self.no_pair
        size = 1 << (end - 1).bit_length()
        # Keys order by rank, then by position. Nothing starts at the last byte.
        none = no_pair * size
        tree = [none] * (2 * size)
        tree[size : size + end - 1] = [rank_of(word[i : i + 2], no_pair) * size + i for i in range(end - 1)]
        for node in range(size - 1, 0, -1):
            one, other = tree[2 * node], tree[2 * node + 1]
            tree[node] = one if one < other else other
        after, before = list(range(1, end + 2)), list(range(-1, end))
        while tree[1] < none:
            at = tree[1] % size
            gone = after[at]
            after[at] = far = after[gone]
            before[far] = at
            changed = [(gone, none), (at, rank_of(word[at : after[far]], no_pair) * size + at if far < end else none)]
            if at:
                last = before[at]
                changed.append((last, rank_of(word[last:far], no_pair) * size + last))
            for leaf, key in changed:
                node = size + leaf
                tree[node] = key
                while node > 1:
                    other = tree[node ^ 1]
                    if other < key:
                        key = other
                    node >>= 1
                    if tree[node] == key:
                        break
                    tree[node] = key
        out, at = [], 0
        while at < end:
            out.append(ranks[word[at : after[at]]])
            at = after[at]
        return out

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        words, pieces = self.words, self.split(text)
        for piece in set(pieces).difference(words):
            words[piece] = array("I", self.merge(piece.encode())).tobytes()
        return b"".join(map(words.__getitem__, pieces))

    def forget(self) -> None:
        """Keeps the memory of words bounded."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def rank_codec(path: str) -> RankCodec:
    """The codec of a rank file, one per worker process. Each line of the file
    has a token in Base64 and its rank."""
    with open(path, "rb") as lines:
        return RankCodec({base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())})


def with_column(df: DataFrame, source: str, out: str, empty: object, convert: str, path: str) -> DataFrame:
    """Adds ``out``: ``source`` as converted by that method of the codec."""
    kept = df.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = rank_codec(path)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                made = pa.array([getattr(codec, convert)(v.as_py() or empty) for v in some.column(source)], pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns, made], names=[*some.schema.names, out])
                codec.forget()
        pa.default_memory_pool().release_unused()

    return kept.mapInArrow(run, kept.withColumn(out, F.lit(b"")).schema)


def encode_by_ranks(df: DataFrame, ranks: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Adds column ``out`` with the token ids of ``text``: binary, little-endian
    unsigned 32-bit integers, no special tokens.

    ``ranks`` is the path of the rank file on every machine. A null or empty text
    has no ids (empty binary). Rows are kept as they are, repeated ones included;
    an existing column named ``out`` is replaced.
    """
    return with_column(df, text, out, "", "encode", ranks)


def decode_by_ranks(df: DataFrame, ranks: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds column ``out`` with the bytes that packed ids stand for, which need
    not be valid UTF-8. Null ids give none; ids outside the vocabulary raise."""
    return with_column(df, ids, out, b"", "decode", ranks)
