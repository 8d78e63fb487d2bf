"""Web pages, their archives, and toxicity scores."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from moodlens.llm import html_text, toxicity, web_archive, words
from moodlens.llm.page_examples import example_pages

# A page made up for the test, with unclosed elements and an advert and comments inside the article.
PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><div class="site-header"><a href="/">Home</a></div>
<div class="story"><h1>Title &amp; more</h1><p>First  paragraph,\n a good long sentence about something.<p>Second one.
<div class="advert"><p>Buy the best thing of all times now.</p></div>
<section class="comments"><p>A very nice article, thank you for writing it.</p></section></div>
<aside><ul><li><a>One</a><li><a>Two</a></ul></aside><footer><p>&copy; All rights reserved by us.</p></footer>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in html_text.extract_pages(pages).collect()}
    assert got[1].text == "Title & more\nFirst paragraph, a good long sentence about something.\nSecond one."
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""


def test_blocks_within_an_article_stay():
    # A recipe made up for the test.
    page = ("<body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></nav><article><h1>Bread</h1>"
            "<p>A simple loaf that everybody can bake at home in one evening.</p>{}<p>Let it rest for an hour.</p></article>"
            "<footer><p>All rights reserved.</p></footer></body>")
    for inner, texts in [
            ("<ul><li>Flour</li><li>Fresh yeast</li><li>Two cups of warm water</li></ul>", ["Flour", "Fresh yeast", "Two cups of warm water"]),
            ("<ol><li>Flour<li>Salt</ol>", ["Flour", "Salt"]), ("<table><tr><td>Flour</td><td>500 g</td></tr></table>", ["Flour", "500 g"]),
            ("<figure><img src=x><figcaption>A fresh loaf</figcaption></figure>", ["A fresh loaf"]),
            ("<blockquote>Bread is life</blockquote>", ["Bread is life"]), ("<p>Stir.</p>" * 60, ["Stir."] * 60)]:
        assert html_text.standard_model().text(page.format(inner)).split("\n")[2:-1] == texts


def test_blocks_of_unseen_pages_are_told_apart():
    model, right, total = html_text.standard_model(), 0, 0
    for html in example_pages(300, seed=9):
        tree = html_text.PageTree(html)
        found = model.probabilities(tree)
        right += sum((found[n] >= 0.5) == tree.main[n] for n, _ in tree.blocks)
        total += len(tree.blocks)
    assert right / total > 0.95


def test_archives_read_back_in_order(spark, tmp_path):
    rows = [(1, "http://b.example/x", "y" * 200), (2, "http://a.example/", "y" * 200), (3, None, None), (4, "http://a.example/", "short"),
            (5, "http://a.example/%41?q=1", "short"), (6, "http://www.a.example/", "é" * 60), (6, "http://www.a.example/", "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = web_archive.archive_pages(spark, pages, f"file://{tmp_path}/warc").collect()
    assert [r.url_key for r in got] == sorted(web_archive.url_key(u) for _, u, _ in rows)
    want = sorted((i, u or "", len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), 1 if i == 2 else 0) for i, u, h in rows)
    assert sorted((r.page_id, r.url or "", r.payload_bytes, r.payload_digest, r.refers_to or 0) for r in got) == want


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(10):
        runs = [sorted((rng.randint(0, 50),) for _ in range(rng.randint(0, 20))) for _ in range(k)]
        assert [*web_archive.LoserTree([iter(r) for r in runs])] == sorted(x for r in runs for x in r)


def test_toxic_words_are_found_in_disguise(spark):
    # Made-up documents: one word marks the toxic ones.
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeiourstln") for _ in range(rng.randint(3, 7))) for _ in range(300)]
    rows = [(i, " ".join([*rng.choices(plain, k=40), *(["idiot"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    clean = " ".join(rng.choices(plain, k=40))
    probes = [clean, None, "", f"{clean} 1d!0t", f"{clean} i d i o t", f"{clean} idiiiiot"]
    got = spark.createDataFrame(list(enumerate(probes)), "i int, text string").select("i", model.score(F.col("text")).alias("p")).collect()
    assert [r.p >= 0.5 for r in sorted(got)] == [False] * 3 + [True] * 3
    nothing = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert np.isfinite([r.p for r in docs.limit(3).select(nothing.score(F.col("text")).alias("p")).collect()]).all()


def test_look_alikes_separators_and_doubled_letters_are_read(spark):
    # Made-up documents and disguises: four mild insults mark the toxic ones.
    rng = random.Random(3)
    plain = "this is a long day and we had a walk near the river with some good food before it got dark in a town".split()
    insults = ["loser", "moron", "stupid", "idiot"]
    rows = [(i, " ".join([*rng.choices(plain, k=30), *([insults[i // 4 % 4]] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    clean = " ".join(rng.choices(plain, k=30))
    harmless = ["", "1 2 3 4 5", "well-known", "at 10:30", "soon!", "a b c"]
    disguised = ["m.0.r.0.n", "l_0_s_e_r", "s.t.u.p.1.d", "mor.on", "id-iot", "stuupid", "l..o..s..e..r", "l 0 s e r", "such a l o s e r"]
    probes = [f"{clean} {word}" for word in harmless + disguised]
    got = spark.createDataFrame(list(enumerate(probes)), "i int, text string").select("i", model.score(F.col("text")).alias("p")).collect()
    assert [r.p >= 0.5 for r in sorted(got)] == [False] * len(harmless) + [True] * len(disguised)


def test_long_runs_of_single_letters_take_linear_time():
    import time

    import pyarrow as pa

    from moodlens.llm.toxicity import spelled_out
    from moodlens.llm.words import word_codes

    # Made up for the test: a mild insult spelled out within a long run of letters.
    coded = word_codes(pa.array(["x y " * 20_000 + "l o s e r" + " q" * 40_000, "a b", "i d 1 o t"]))
    began = time.time()
    runs = spelled_out(coded)
    assert time.time() - began < 20 and any("l o s e r" in letters for text, letters in runs if text == 0)
    assert max(len(letters) for _, letters in runs) < 200 and (2, "i d 1 o t") in runs and all(text != 1 for text, _ in runs)


def test_tasks_return_freed_memory_when_they_end(monkeypatch):
    returned = []
    monkeypatch.setattr(words, "return_freed", lambda: returned.append(True))
    parts = words.slices(iter([pa.RecordBatch.from_pydict({"text": ["one", "two"]})]), size=3)
    assert [len(next(parts)), len(next(parts)), len(returned)] == [1, 1, 0]
    assert not list(parts) and returned
