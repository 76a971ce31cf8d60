"""The mixing model behind text scores: a true distribution that follows the
order of words, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retainly.llm.scoring import Mixer, score_texts, short_codes


def test_no_code_opens_another_and_frequent_symbols_have_short_ones():
    counts = np.array([3, 900, 0, 40, 40, 1, 10**12, 0], float)
    codes, lengths = short_codes(counts)
    texts = [f"{c:0{n}b}" for c, n in zip(codes, lengths)]
    assert not any(b.startswith(a) for i, a in enumerate(texts) for j, b in enumerate(texts) if i != j)
    assert lengths.argmin() == 6 and lengths.max() <= 28


@pytest.mark.parametrize("common", [0, 5])
def test_probabilities_of_all_next_symbols_add_up_to_one(spark, common):
    draw = random.Random(5)
    rows = [(bytes(draw.choices(range(12), [2**i for i in range(12)], k=30)), i % 4 == 0) for i in range(200)]
    mixer = Mixer(np.arange(256, dtype=np.uint32), np.full(256, 8, np.uint32), (0, 1, 2), common)
    mixer.fit(spark.createDataFrame(rows, "sequence binary, tuning boolean"))
    for start in (b"\x05", b"\x0b\x0a\x0b\x01"):
        longer = np.exp2(mixer.log2(pa.array([start + bytes([i]) for i in range(256)]))).sum()
        assert longer == pytest.approx(np.exp2(mixer.log2(pa.array([start]))[0]), rel=1e-3)
    # A sequence costs the same alone, among others and in a slice of an array.
    some = [r[0] for r in rows[:9]]
    assert mixer.log2(pa.array(some).slice(3, 2)) == pytest.approx([mixer.log2(pa.array([x]))[0] for x in some[3:5]])


def test_the_order_of_words_tells_and_repeated_rows_score_alike(spark):
    ring = [f"w{i}" for i in range(20)]
    say = lambda at: " ".join(ring[(at + k) % 20] for k in range(40))
    words = say(3).split()
    random.Random(1).shuffle(words)
    rows = [(i, say(i)) for i in range(400)] + [(1000, say(3)), (1000, say(3)), (1010, " ".join(words)), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit(1), "_doc": F.lit("x"), "word": F.lit(None)})
    got = score_texts(df, F.col("doc_id") % 10).collect()
    assert len(got) == len(rows)
    ordered, again, shuffled = (r.score for r in sorted((r for r in got if (r.doc_id or 0) >= 1000), key=lambda r: r.doc_id))
    assert ordered == again and ordered > 0.5 * shuffled
    assert [(r.held_out, r.n_tokens) for r in got if r.doc_id is None] == [(True, 1)]


def test_scores_of_empty_tables_and_without_rows_to_learn_from(spark):
    rows = [(0, "nothing is known of this"), (10, ""), (20, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(df, F.col("doc_id") % 10).collect()
    assert len(got) == 3 and all(np.isfinite(r.score) and r.score < 0 and r.n_known == 0 for r in got)
    assert score_texts(df.where("false"), F.lit(1)).collect() == []
