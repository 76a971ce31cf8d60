"""Byte-pair encoding and decoding of whole texts.

The vocabulary comes from a ``tokenizers`` JSON file with a byte-level BPE
model; nothing is trained here. Words are encoded by a traversal of their
prefix trie: every prefix of a valid encoding is itself valid, so the only
state a trie node needs is the *last token* of its prefix. A child's last
token is the one vocabulary entry that ends there and may follow the state
left before it. Prefixes shared by many words are therefore encoded once.

Tasks work on one Arrow batch at a time and keep a bounded memory of words
seen before, so no shuffle is needed and a lost executor only repeats its own
tasks.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Below this character PATTERN splits exactly as the tokenizers library does.
# Above it their Unicode versions may differ, and the library's splitter is asked.
AGREED_BELOW = "԰"
DISPUTED = regex.compile(f"[{AGREED_BELOW}-\U0010FFFF]")
# A space inside or at the end of a longer run of white space. Every other
# space starts a new word, whatever surrounds it.
SPACE_IN_RUN = regex.compile(r"\s (?!\S)")
WORD_STARTS = regex.compile(r"(?<=\S)(?= )|(?<=\s)(?= \S)")
REMEMBERED_WORDS = 250_000
TEXTS_AT_ONCE = 1000  # encoded or decoded before they are handed on


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    the byte's own Latin-1 character where that is visible, else the next free
    one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes sets of words (as bytes) into token ids."""

    def __init__(self, vocab: dict[bytes, int], merges: list[tuple[int, int]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.text = {i: b for b, i in vocab.items()}
        made = {}
        for rank, (a, b) in enumerate(merges):
            whole = vocab[self.text[a] + self.text[b]]
            if whole in made or made.get(a, -1) >= rank or made.get(b, -1) >= rank:
                raise ValueError("merges must list each token once, after its parts")
            made[whole] = rank
        # Edges of each token: its outermost parts on either side, with the
        # rank of the merge that absorbs the part into the next larger one.
        self.left: dict[int, list[tuple[int, float]]] = {}
        self.right: dict[int, list[tuple[int, float]]] = {}
        self.ids: dict[bytes, int] = {}
        for token in sorted(self.text, key=lambda t: made.get(t, -1)):
            rank = made.get(token)
            if rank is None:
                self.left[token] = self.right[token] = [(token, inf)]
                if len(self.text[token]) == 1:
                    self.ids[self.text[token]] = token
                continue
            a, b = merges[rank]
            self.left[token] = [(token, inf), (a, rank), *self.left[a][1:]]
            self.right[token] = [(token, inf), (b, rank), *self.right[b][1:]]
            # A token that its own bytes never produce is never a candidate.
            if self.text[a] in self.ids and self.text[b] in self.ids and self._stay_apart(a, b, rank):
                self.ids[self.text[token]] = token
        self.prefixes = {t[:i] for t in self.ids for i in range(len(t) + 1)}
        self.follows: dict[tuple[int, int], bool] = {}
        self.reach: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}

    def _stay_apart(self, a: int, b: int, until: float = inf) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before
        ``until``, the time at which both are complete and stay so."""
        for x, x_gone in self.right[a]:
            for y, y_gone in self.left[b]:
                rank = self.ranks.get((x, y))
                if rank is not None and rank < min(x_gone, until) and rank <= y_gone:
                    return False
        return True

    def _reached(self, tail: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """What matters of a prefix that ends in ``tail``: its longest ending
        that can grow into a token, and the tokens that end it, longest first,
        with their lengths."""
        ends = [tail[i:] for i in range(len(tail))]
        tokens = [(self.ids[e], len(e)) for e in ends if e in self.ids]
        found = self.reach[tail] = next(e for e in [*ends, b""] if e in self.prefixes), tokens
        return found

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids per distinct word. Sorting lays the trie out depth first:
        ``last`` and ``tails`` hold the states on the path to the current node."""
        reach, follows, text = self.reach, self.follows, self.text
        out: dict[bytes, list[int]] = {}
        last, tails = [-1], [b""]
        before = b""
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], tails[shared + 1 :]
            tail = tails[shared]
            for end in range(shared + 1, len(word) + 1):
                tail += word[end - 1 : end]
                tail, tokens = reach.get(tail) or self._reached(tail)
                for token, length in tokens:
                    if length < end:
                        pair = (last[end - length], token)
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self._stay_apart(*pair)
                        if not fits:
                            continue
                    break
                last.append(token)
                tails.append(tail)
            before = word
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= len(text[last[end]])
            out[word] = tokens[::-1]
        for memo in (follows, reach):
            if len(memo) > REMEMBERED_WORDS:
                memo.clear()
        return out


class RankEncoder:
    """The same ids from tiktoken's merge loop, for jobs that only need them
    and not the trie."""

    def __init__(self, vocab: dict[bytes, int]):
        self.text = {i: b for b, i in vocab.items()}
        self.ranks = tiktoken.Encoding("ranks", pat_str=PATTERN.pattern, mergeable_ranks=vocab, special_tokens={})
        self.piece = self.ranks._core_bpe.encode_single_piece

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        return {w: self.piece(w) for w in words}

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text that both libraries split alike."""
        return array("I", self.ranks.encode_ordinary(text)).tobytes()


class TextCodec:
    """Whole texts to token ids and back, as the tokenizers library does with
    the same file. ``trie=False`` encodes new words with tiktoken instead."""

    def __init__(self, path: str, trie: bool = True):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        as_byte = byte_characters()
        raw = lambda token: bytes(as_byte[c] for c in token)
        vocab = {raw(t): i for t, i in model["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = [(vocab[raw(a)], vocab[raw(b)]) for a, b in pairs]
        self.trie = TrieEncoder(vocab, merges) if trie else RankEncoder(vocab)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        texts = self.trie.text | {i: s.encode() for s, i in self.special.items()}
        self.bytes_of = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.words: dict[str, bytes] = {}

    def _pieces(self, chunk: str) -> list[str]:
        if chunk and max(chunk) >= AGREED_BELOW:
            return [chunk[a:b] for _, (a, b) in self.split(chunk)]
        return PATTERN.findall(chunk)

    def _learn(self, chunks: set[str]) -> None:
        """Remembers the ids of chunks that follow a space."""
        words = self.words
        pieces = {c: self._pieces(" " + c) for c in chunks}
        new = {p.encode() for ps in pieces.values() for p in ps if p[0] != " " or p[1:] not in words}
        ids = {w: array("I", t).tobytes() for w, t in self.trie.encode(new).items()}
        for c, ps in pieces.items():
            words[c] = b"".join([ids.get(p.encode()) or words[p[1:]] for p in ps])

    def _opening(self, chunk: str) -> bytes:
        """Ids of a chunk that no space precedes."""
        ids = self.trie.encode(p.encode() for p in set(self._pieces(chunk)))
        return b"".join([array("I", ids[p.encode()]).tobytes() for p in self._pieces(chunk)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if isinstance(self.trie, RankEncoder):
            plain = lambda t: not DISPUTED.search(t) and not any(s in t for s in self.special)
            return [self.trie.encode_text(t) if plain(t) else self._encode_words([t])[0] for t in texts]
        return self._encode_words(texts)

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        gc.disable()  # many small objects, no cycles
        plans, new = [], set()
        for text in texts:
            parts = [text]
            if self.at_special and any(s in text for s in self.special):
                parts = self.at_special.split(text)
            plan = []
            for at, part in enumerate(parts):
                if at % 2:
                    plan.append(([array("I", [self.special[part]]).tobytes()], []))
                    continue
                if SPACE_IN_RUN.search(part):
                    first, *rest = WORD_STARTS.split(part)
                    rest = [r[1:] for r in rest]
                else:
                    first, *rest = part.split(" ")
                plan.append(([self._opening(first)] if first else [], rest))
                new.update(set(rest).difference(self.words))
            plans.append(plan)
        self._learn(new)
        gc.enable()
        word = self.words.__getitem__
        return [b"".join([b"".join([*head, *map(word, rest)]) for head, rest in plan]) for plan in plans]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str, trie: bool = True) -> TextCodec:
    """One codec per worker process, so its remembered words outlive a task."""
    return TextCodec(path, trie)


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", out: str = "ids", trie: bool = True) -> DataFrame:
    """Adds column ``out`` with the token ids of ``text``: binary, little-endian
    unsigned 32-bit integers, no special tokens added.

    ``tokenizer`` is the path of the vocabulary on every machine. A null or
    empty text has no ids (empty binary). Other columns are kept; an existing
    column named ``out`` is replaced.
    """
    kept = df.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(tokenizer, trie)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            ids = tool.encode([t or "" for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, out])

    return kept.mapInArrow(run, kept.withColumn(out, F.lit(b"")).schema)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds column ``out`` with the text of packed token ids, special tokens
    included. Null ids give an empty text; ids outside the vocabulary raise."""
    kept = df.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(tokenizer, trie=False)  # decoding needs no trie
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, len(b), TEXTS_AT_ONCE)):
            texts = [tool.decode(i or b"") for i in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, out])

    return kept.mapInArrow(run, kept.withColumn(out, F.lit("")).schema)
