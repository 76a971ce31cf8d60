"""Encoding, packing, near-duplicates, quality, language and scoring of small
made-up texts, against plain versions of each computation."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from retainly.llm.bpe import decode_ids, encode_texts
from retainly.llm.language import identify
from retainly.llm.packing import pack_sequences
from retainly.llm.quality import fit_rules, with_quality, RuleEnsemble
from retainly.llm.scoring import score_texts
from retainly.llm.simhash import near_duplicates

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = re.compile("[^\x20\x09-\x0D]+")
TEXTS = [
    None,
    "",
    " ",
    "The cat sat on the mat.\n\nThe cat sat.",
    "Straße  naïve — 東京 🙂\t\r\n x",
    "a" * 5000,
    "<|endoftext|> in the middle <|endoftext|>",
    " leading and trailing  ",
    "don't we'll I'VE 12345 !!??",
    "The cat sat on the mat.\n\nThe cat sat.",
]


def frame(spark, texts=TEXTS):
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_ids_are_those_of_the_tokenizers_library(spark):
    out = decode_ids(encode_texts(frame(spark), VOCABULARY), VOCABULARY).collect()
    tool = Tokenizer.from_file(VOCABULARY)
    tool.no_truncation()
    for row in out:
        want = tool.encode(row.text or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(row.ids)).cast("I")) == want
        assert row.decoded == tool.decode(want, skip_special_tokens=False)
    assert len(out) == len(TEXTS)
    assert encode_texts(frame(spark, []), VOCABULARY).count() == 0
    # Packing's encoder gives the same ids without the trie.
    direct = {r.doc_id: r.ids for r in encode_texts(frame(spark), VOCABULARY, trie=False).collect()}
    assert direct == {r.doc_id: r.ids for r in out}


def test_packing_places_every_token_once_with_little_padding(spark):
    lengths = [0, 1, 7, 64, 65, 200, 31, 31, 31, 12, 12]
    rows = [(i, b"".join((i * 1000 + k).to_bytes(4, "little") for k in range(n))) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "doc_id long, ids binary")
    pieces = pack_sequences(df, capacity=64).collect()
    rebuilt, used = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(rebuilt.get(p.doc_id, b"")) // 4 and len(p.ids) == 4 * p.length
        rebuilt[p.doc_id] = rebuilt.get(p.doc_id, b"") + bytes(p.ids)
    assert rebuilt == {i: ids for i, ids in rows if ids}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 64
    assert sum(n not in (1, 2, 4, 8, 16, 32, 64) for n in used.values()) == 0


def plain_fingerprint(text: str) -> int:
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_the_components_of_close_fingerprints(spark):
    base = " ".join(f"word{i} thing{i % 7}" for i in range(150))
    near = [base.replace(f"word{i} ", "other ") for i in (3, 50, 149)]
    texts = [*TEXTS, base, *near, base, "something else entirely is here"] + [f"{base} {i}" for i in range(20)]
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))}


def test_scores_match_a_plain_unigram_base_and_beat_it_on_new_texts(spark):
    common = {"en": "the of and to in is was he for it", "de": "der die und in den von zu das mit sich"}
    texts = [" ".join((w := common[("en", "de")[i % 2]].split())[(i * k) % 10] for k in range(40)) for i in range(300)] + TEXTS
    rows = [(i, t, ("en", "de")[i % 2]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in score_texts(df, F.col("doc_id") % 10).collect()}
    tokens = lambda t: [*WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), ""]
    counts = Counter(w for i, t, _ in rows if i % 10 for w in tokens(t))
    total = sum(counts.values())
    for i, t, _ in rows:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t))
        assert got[i].base_score == pytest.approx(base) and got[i].held_out == (i % 10 == 0)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total)
        assert math.isfinite(got[i].score) and got[i].score < 0
    new = [i for i in range(0, 300, 10)]
    assert sum(got[i].score for i in new) > sum(got[i].base_score for i in new)


def test_rules_separate_what_their_statistics_separate(spark):
    rows = [(float(i % 2), (i % 2) * 0.5 + (i % 5) * 0.05, float(i % 3)) for i in range(400)]
    examples = spark.createDataFrame(rows, "label double, a double, b double")
    scored = examples.withColumn("score", fit_rules(examples, ["a", "b"]).score()).collect()
    assert all((r.score >= 0.5) == (r.label == 1) for r in scored)
    one_sided = fit_rules(examples.where("label = 1"), ["a", "b"])
    assert one_sided.weights == {} and one_sided.intercept > 0


def test_quality_scores_odd_texts(spark):
    rule = (("symbols", ">", 0.1),)
    got = with_quality(frame(spark), RuleEnsemble(0.5, {rule: -3.0})).collect()
    assert len(got) == len(TEXTS) and all(0 <= r.score <= 1 and r.ids == "mine" for r in got)


def test_language_follows_text_over_a_wrong_declaration(spark):
    say = {"en": "the weather is nice and the house is on the hill with them", "de": "das wetter ist schön und das haus steht auf dem hügel mit ihnen"}
    rows = [(i, say[("en", "de")[i % 2]] * 4, ("en", "de")[i % 2], "host") for i in range(200)]
    rows += [(900, say["de"] * 4, "en", "host"), (901, None, None, None), (902, "", "de", "new")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    got = {r.doc_id: r for r in identify(df, F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("host"), ["doc_id"]).collect()}
    assert got[900].language == "de" and got[902].language == "de" and got[901].text_language is None
    assert all(got[i].language == ("en", "de")[i % 2] for i in range(200))


def test_rare_languages_are_told_among_many_rows(spark):
    # Made-up languages, each with words of its own and a single declared text.
    draw = random.Random(3)
    speak = lambda: " ".join(draw.choices(["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)], k=120))
    rare = [(i, speak(), f"q{chr(97 + i // 26)}{chr(97 + i % 26)}") for i in range(230)]
    common = spark.range(1000, 61000).select("id", F.lit("the weather is nice and the house is on the hill").alias("text"), F.lit("en").alias("lang"))
    df = common.union(spark.createDataFrame(rare + [(999, rare[7][1], None)], "id long, text string, lang string"))
    nothing = F.lit(None).cast("string")
    got = {r.id: r for r in identify(df, F.col("text"), F.col("lang"), nothing, nothing, ["id"]).where("id < 1010").collect()}
    assert [got[i].language for i, _, _ in rare] == [lang for _, _, lang in rare]
    assert got[999].text_language == rare[7][2] and got[1005].language == "en"


def test_documents_without_declared_languages_stay(spark):
    rows = [(1, "the house is on the hill", None, "a"), (2, "12 + 34", None, "a"), (3, None, None, None), (4, "東京は夜の七時", "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {1, 4}
