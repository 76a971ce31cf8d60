"""Vector search, license scans, page extraction and fingerprints on small
made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retainly.llm import extraction
from retainly.llm.extraction import main_text, with_main_text
from retainly.llm.fingerprint import as_text, likeness, minus, plus, signs, with_fingerprint, with_next
from retainly.llm.licenses import default_templates, license_matches
from retainly.llm.search import top_products


def test_search_finds_what_all_products_give(spark):
    draw = random.Random(5)
    vectors = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(700)]
    vectors += [(i, vectors[0][1]) for i in range(700, 900)]  # a large group of ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    exact = {r.vec_id: [int(x * 256 // 1) for x in r.embedding] for r in df.where("vec_id < 900").collect()}
    got = sorted(tuple(r) for r in top_products(df, F.col("vec_id") % 50 == 0, shards=3).collect())
    want = []
    for q in range(0, 900, 50):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert got == want
    assert top_products(df.where("vec_id is null"), F.col("vec_id") == 0).count() == 0


def test_licenses_are_found_with_their_place(spark):
    notice = "Licensed under the\n * Apache License; version 2.0"
    texts = [(1, f"  before it. {notice} and after"), (2, None), (3, ""), (4, "licensed under nothing at all"), (5, "Released under the MIT License. " * 3)]
    df = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, license string")
    got = license_matches(df).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "apache-2.0"), (5, "mit"), (5, "mit"), (5, "mit")]
    assert got[0].passage == notice and texts[0][1][got[0].start : got[0].end] == notice and got[0].coverage == 1


def test_other_licenses_are_not_taken_for_known_ones(spark):
    three = default_templates()["bsd-3-clause.text"].replace("the copyright holder nor", "Example Works nor")
    texts = ["Licensed under the BSD License", "Licensed under CC BY 3.0", "Licensed under the Apache License, Version 1.1", "licensed under the GNU Affero General Public License, version 3", "licensed under the GNU General Public License, version 3.0", three]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_matches(df).collect())
    assert got == [(3, "agpl-3.0"), (4, "gpl-3.0"), (5, "bsd-3-clause.text")]


PAGE = """<html><head><title>t</title><script>var a = "</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, sorry.</div>
<article><h1>A &amp; B</h1><p><b>First</b> part,
 with   space.<p>Short.</p><ul><li>one<li>two</ul></article>
<div id="comments"><p>Great post, I agree, truly!</p></div><footer>&copy; me</footer></body></html>"""


def test_a_license_with_words_inserted_or_left_out_is_found_whole(spark):
    text = default_templates()["mit.text"].replace("[[", "").replace("]]", "")
    words = text.split()
    half = len(words) // 2
    inserted = " ".join([*words[:half], *(f"inserted{i}" for i in range(50)), *words[half:]])
    shortened = " ".join(words[:half] + words[half + len(words) // 10 :])
    df = spark.createDataFrame([(1, f"before {inserted} after"), (2, f"before {shortened} after"), (3, " ".join(words[:half]) + " and no more")], "doc_id long, text string")
    got = {r.doc_id: r for r in license_matches(df, {"mit": default_templates()["mit.text"]}).collect()}
    assert set(got) == {1, 2} and got[1].passage == inserted and got[2].passage == shortened
    assert got[1].coverage == 1 and 0.85 < got[2].coverage < 0.95


# A made-up page whose markup names nothing: plain elements with meaningless classes.
UNNAMED = """<html><body><div class=q1><div class=x>Home</div><div class=x>Topics</div><div class=x>Archive</div><div class=x>Contact us</div></div>
<div class=q2><div class=z><div class=y>When the river rose in spring, the town, as ever, moved its market uphill.</div>
<div class=y>Nobody minded: the view was better, the fish were fresher, and the mayor, who lived there, was pleased.</div>
<div class=y>By June it had dried up, and everyone came down again, complaining of the dust.</div></div></div>
<div class=q3><div class=w>Top</div><div class=w>Terms</div><div class=w>Jobs</div></div></body></html>"""


def test_path_scores_find_articles_in_unnamed_markup(monkeypatch):
    lines = main_text(UNNAMED).split("\n")
    assert len(lines) == 3 and lines[0].startswith("When the river") and lines[2].endswith("dust.")
    real = extraction.path_scores
    monkeypatch.setattr(extraction, "path_scores", lambda found: (dict.fromkeys((b[0] for b in found), 1.0), real(found)[1]))
    assert "Home" in main_text(UNNAMED) and "Site" in main_text(PAGE)  # scores decide in both


def test_formulas_stay_in_their_sentence():
    page = "<article><p>It is <math><mi>E</mi><mo>=</mo><mi>m</mi><annotation>tex</annotation></math> in total, as he wrote.</p></article>"
    assert main_text(page) == "It is E=m in total, as he wrote."


def test_pages_give_their_article(spark):
    assert main_text(PAGE) == "A & B\nFirst part, with space.\nShort.\none\ntwo"
    df = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "plain &lt;text", "old"), (4, "<p", "old")], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in with_main_text(df).collect()}
    assert got == {1: main_text(PAGE), 2: "", 3: "plain <text", 4: ""}


def test_articles_in_several_elements_are_whole():
    # Made-up prose.
    say = "It was late, and the road was long; nobody spoke until the lights of the town came up. "
    menu = "<div class=links><a href=/>Home</a> <a href=/b>More of this site</a></div>"
    cut = f"<body>{menu}<div class=page><section class=a id=intro><h2>Intro</h2><p>{say * 3}</section><section class=b id=history><h2>History</h2><p>{say}</section></div></body>"
    assert main_text(cut) == "\n".join(["Intro", (say * 3).strip(), "History", say.strip()])
    titled = f"<body>{menu}<article><h1>Title</h1><div class=entry-content><p>{say * 9}<div class=callout>Mind the gap</div><div class=code><pre>x = 1</pre></div><p>{say * 9}</div></article></body>"
    assert main_text(titled) == "\n".join(["Title", (say * 9).strip(), "Mind the gap", "x = 1", (say * 9).strip()])
    assert main_text(titled.replace("article>", "div>")) == main_text(titled)


def test_open_heads_and_telling_ids_cost_no_text():
    say = "It was late, and the road was long; nobody spoke until the lights of the town came up."  # made-up prose
    assert main_text(f"<html><head><meta charset=utf-8><title>t</title><body><p>{say}</body></html>") == say
    assert main_text(f"<head><title>t</title><p>{say}") == say
    parts = "".join(f'<section id="{i}"><h2 id="{i}">{i}</h2><p>{say}</section>' for i in ("navier-stokes-equations", "related-work", "social-impact", "comments"))
    page = f'<body><article>{parts}<div id="related-work-2"><p>{say}</div><div class="related-posts"><p>{say}</div><div id="comments"><p>{say}</div></article></body>'
    got = main_text(page).split("\n")
    assert got == ["navier-stokes-equations", say, "related-work", say, "social-impact", say, "comments", say, say]
    assert main_text(f"<body><form id=page><div><p>{say}</div></form></body>") == say


def test_fingerprints_add_up_over_paragraphs(spark):
    a, b = "one two three four\nfive six", "seven eight nine\nten"
    rows = [("a", a), ("b", b), ("ab", f"{a}\n{b}"), ("ba", f"{b}\n{a}"), ("none", None), ("long", "x y z " * 50_000)]
    prints = with_fingerprint(spark.createDataFrame(rows, "k string, text string"))
    one = prints.groupBy().pivot("k", [r[0] for r in rows]).agg(F.first("lanes"))
    c = F.col
    got = one.select(
        (c("ab") == c("ba")).alias("order"), (plus(c("a"), c("b")) == c("ab")).alias("plus"), (minus(c("ab"), c("b")) == c("a")).alias("minus"),
        (as_text(c("a")) != as_text(c("b"))).alias("differ"), (likeness(signs(c("ab")), signs(c("ab"))) > 0.999).alias("self"),
        (likeness(signs(c("long")), signs(c("long"))) > 0.999).alias("long"),
    ).first()
    assert all(got), got


def test_texts_without_spaces_are_alike_after_an_edit(spark):
    draw = random.Random(2)
    for letters in ("".join(map(chr, range(0x4E00, 0x4F00))), "".join(map(chr, range(0x0E01, 0x0E2F))), "abcdefghijklmnopqrstuvwxyz"):
        one, other = ("".join(draw.choices(letters, k=2000)) for _ in range(2))  # made-up text
        rows = [("one", one), ("edited", one[:1500] + other[:500]), ("other", other)]
        prints = with_fingerprint(spark.createDataFrame(rows, "k string, text string")).groupBy().pivot("k", [r[0] for r in rows]).agg(F.first("lanes"))
        near, far = prints.select(*[likeness(signs(F.col("one")), signs(F.col(k))) for k in ("edited", "other")]).first()
        assert near > 0.5 and far < 0.4, (near, far)


def test_next_rows_wrap_around(spark):
    ids = [None, *range(0, 500, 7), 21]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5)
    got = sorted(((r.doc_id is not None, r.doc_id or 0), r.next) for r in with_next(df, "doc_id", {"text": "next"}, 9).collect())
    order = sorted(ids, key=lambda i: (i is not None, i or 0))
    assert sorted(n for _, n in got) == sorted(map(str, ids)) and got[-1][1] == "None" and got[0][1] == str(order[1])
    single = with_next(df.where("doc_id = 7"), "doc_id", {"text": "next"}, 4).first()
    assert single.next == "7"
