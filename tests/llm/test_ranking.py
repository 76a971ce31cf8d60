"""Rank encoding, ranked search and hard negatives on small made-up rows,
against the tiktoken library and plain versions of each computation."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from retainly.llm.byte_pairs import PATTERN, decode_by_ranks, encode_by_ranks, rank_codec
from retainly.llm.negatives import AnchorTree, hard_negatives
from retainly.llm.ranked import TERM, best_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=rank_codec(RANKS).ranks, special_tokens={})


def test_rank_encoding_gives_the_ids_of_tiktoken(spark, library):
    draw = random.Random(2)
    parts = ["a", "e", "th", " ", "\n", "7", "'s", "é", "東", "🙂", "՘", "₏", "!", "<|endoftext|>"]
    texts = [None, "", " ", "ab" * 4000, "x" * 3001, *["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(300)]]
    df = spark.createDataFrame([(i, t, "old", "kept") for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, ids string, word string")
    got = decode_by_ranks(encode_by_ranks(df, RANKS), RANKS).collect()
    assert len(got) == len(texts) + 3 and all(r.word == "kept" for r in got)
    for r in got:
        assert list(memoryview(bytes(r.ids)).cast("I")) == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert encode_by_ranks(df.where("doc_id < 0"), RANKS).count() == 0


def test_rank_encoding_of_every_character_class(library):
    codec = rank_codec(RANKS)
    for low in range(0, 0x110000, 0x4000):
        text = "".join(f"a{chr(c)}1{chr(c)} " for c in range(low, low + 0x4000, 7) if not 0xD800 <= c < 0xE000)
        assert list(memoryview(codec.encode(text)).cast("I")) == library.encode_ordinary(text)
        codec.forget()


def plain_ranking(docs, items, k):
    words = lambda t: re.findall(TERM, "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    held = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n, length = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item in {i for i, _ in items}:
        terms = {w for i, t in items if i == item for w in words(t)}
        scores = []
        for doc, c in held:
            m = 50 + 50 * c.total() * n // length
            score = sum(int(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranked_search_finds_what_scoring_everything_finds(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Émile", "東京", "the"] * 5
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(400)]
    docs = [*enumerate(texts), (500, None), (501, ""), (502, "--- !"), (503, "THE the " * 5000), (504, texts[0]), (505, texts[0]), (None, texts[1])]
    items = [(i, " ".join(draw.choices(words, k=9))) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "w1"), (22, "w2, W1"), (None, "the w3")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    import retainly.llm.ranked as ranked

    monkeypatch.setattr(ranked, "TERMS_AT_ONCE", 40)  # several passes
    monkeypatch.setattr(ranked, "SHARD_POSTINGS", 900)
    for k in (1, 7, 1000):
        got = sorted((tuple(r) for r in best_documents(df, asked, k).collect()), key=str)
        assert got == plain_ranking(docs, items, k)
    assert best_documents(df.where("false"), asked).count() == 0 and best_documents(df, asked.where("false")).count() == 0


def plain_negatives(rows, anchors, share, positives, k):
    exact = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(exact[a][1], exact[b][1]))
    out = []
    for a in anchors:
        ranked = sorted((-score(a, b), b) for b in exact if b != a)
        for p, pos in [r for r in ranked if exact[r[1]][0] == exact[a][0]][:positives]:
            fits = [(s, b) for s, b in ranked if exact[b][0] != exact[a][0] and share[0] * -p <= 100 * -s <= share[1] * -p]
            out += [(a, pos, rank, b, -p, -s) for rank, (s, b) in enumerate(fits[:k], 1)]
    return sorted(out)


def test_hard_negatives_are_those_among_all_scores(spark, monkeypatch):
    draw = random.Random(6)
    centres = [[draw.uniform(-1, 1) for _ in range(5)] for _ in range(8)]
    near = lambda c: [float(np.float32(x + draw.uniform(-0.3, 0.3))) for x in c]
    rows = [(i, near(centres[i % 8]), i % 8 // 2) for i in range(600)]
    rows += [(600 + i, rows[40][1], i % 3) for i in range(150)]  # many equal vectors
    rows += [(800, [-x for x in centres[0]], 7), (840, [0.0] * 5, 8), (841, [0.0] * 5, 8)]  # without positives, with a score of 0
    odd = [(900, None, 1), (920, [1.0, None], 1), (940, [float("nan")] * 5, 1), (960, [1.0] * 5, None), (None, [1.0] * 5, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows + rows[:50] + odd], "vec_id long, embedding array<float>, label int, score string")
    anchor = F.col("vec_id") % 20 == 0
    import retainly.llm.negatives as negatives

    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 15)  # several blocks of anchors
    want = plain_negatives(rows, [r[0] for r in rows if r[0] % 20 == 0], (30, 90), 5, 10)
    assert sorted(tuple(r) for r in hard_negatives(df, anchor, F.col("label")).collect()) == want and want
    assert hard_negatives(df.where("false"), anchor, F.col("label")).count() == 0
    assert hard_negatives(df, F.lit(None).cast("boolean"), F.col("label")).count() == 0


def test_tree_bounds_spare_most_scores_between_groups():
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 1000, (10, 8))
    points = (centres[np.arange(2000) % 10] + draw.normal(0, 5, (2000, 8))).astype(np.int64)
    tree = AnchorTree(np.arange(0, 2000, 20), np.zeros(100, np.int64), points[::20])
    scored = 0
    for a, rows, scores in tree.scores(points, lambda a, low, high: high >= 0.9 * (tree.vectors[a] ** 2).sum()):
        assert (scores == points[rows] @ tree.vectors[a]).all()
        left_out = np.setdiff1d(np.arange(2000), rows)
        assert (points[left_out] @ tree.vectors[a] < 0.9 * (tree.vectors[a] ** 2).sum()).all()
        scored += len(rows)
    assert scored < 0.5 * 100 * 2000
