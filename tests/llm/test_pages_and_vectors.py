"""Operators on pages, URLs, languages and vectors against plain versions and held-out rows."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from terroir.llm.embeddings import quantised, similar_vectors
from terroir.llm.language import fit_languages, identify_languages
from terroir.llm.main_text import extract_main_text, frequent_words, main_text
from terroir.llm.urls import Rule, fit_urls, judge_urls


def test_similar_vectors_equal_all_pairs(spark):
    noise = np.random.default_rng(1)
    centres = noise.normal(size=(5, 16))
    vectors = [(centres[k % 5] + noise.normal(size=16) * 0.25).astype(np.float32).tolist() for k in range(150)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, vectors[0], None)]
    rows += [(204, [float("nan")] * 16, 0), (205, [None] * 16, 0), (206, [], 0)]
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(spark.createDataFrame(rows, "id long, embedding array<float>, label int")).collect()}
    usable = [r for r in rows if r[0] < 201]
    units = np.array([v for _, v, _ in usable], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in usable])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    reach = linked.copy()
    while ((wider := reach @ reach) != reach).any():
        reach = wider
    expected = {r[0]: (int(linked[k].sum()) - 1, usable[int(reach[k].argmax())][0]) for k, r in enumerate(usable)}
    assert found == expected | {k: (0, k) for k in range(201, 207)}


def test_quantisation_error_is_bounded():
    x = np.random.default_rng(2).normal(size=(100, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes, scale, error = quantised(x)
    assert (np.linalg.norm(x - codes * scale[:, None], axis=1) <= error).all() and np.abs(codes).max() <= 127


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies on this site for the best of it.</div><article><h1>A &amp; B</h1>
    <p>First <b>para</b>graph<br>of the   text.</p><div class="comments"><p>Nice article, and so on.</p></div><p>###</p></article>
    <aside>More to read in the same place.</aside><form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "A & B\n\nFirst paragraph of the text.\n\n###"
    plain = "<div><a href=x>One</a> <a href=y>Two</a></div><p>" + "This is the text of a page that has no marks. " * 3 + "</p><p>Short end.</p>"
    assert main_text(plain).endswith("Short end.") and "One" not in main_text(plain)
    assert main_text(None) == main_text("") == ""


def test_languages_on_held_out_rows(spark):
    words = {"en": "the of and that with this from have which were", "fr": "les des une dans pour que est avec sur pas", "de": "der die und nicht mit ist auf eine sich auch"}
    chance = random.Random(3)
    rows = [(k, " ".join(chance.choices(words[lang].split(), k=chance.randrange(3, 40))), lang) for k in range(600) for lang in [list(words)[k % 3]]]
    docs = spark.createDataFrame([*rows, (1000, None, "en"), (1001, "12 ###", "fr"), (1002, "the of", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs, F.col("doc_id") % 4 != 2)
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert np.mean([found[k]["lang_pred"] == lang for k, _, lang in rows if k % 4 == 2]) > 0.97
    assert found[1000]["lang_pred"] == found[1001]["lang_pred"] == "und" and found[1002]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = fit_languages(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_url_rules_and_words(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/")]
    sites = ["http://quiet.example.com/en/1", "https://blog.garden.example.org/fr/2"] * 30 + ["http://cheap-pills.example.com/en/1", "http://spam-farm.example.org/x"] * 4
    urls = [*sites, "http://A.Example.NET/en/x?y#z", "http://a.net/", "http://anet/", None, "no url", "http://cheappills.example.com/en/3"]
    found = judge_urls(spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string"), rules).orderBy("page_id").collect()
    last = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found[len(sites) :]]
    assert last == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("a.net", "/", "net/", "block"), ("anet", "/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("cheappills.example.com", "/en/3", None, "block"),
    ]
    assert [r["verdict"] for r in found[: len(sites)]] == ["allow"] * 60 + ["block"] * 8


def test_main_text_in_any_language_with_tables_and_text_beside_the_article(spark):
    # Pages made up for the test.
    polish = "Wiosną w ogrodzie jest dużo pracy, a w sadzie i na polu jest jej jeszcze więcej, bo w maju na drzewach i w trawie jest już ciepło."
    table = " ".join(f"K{k}-{k * 37} {k * 11}.50" for k in range(30))
    menu, foot = '<div><a href="/a">Start</a> <a href="/b">Kontakt</a></div>', '<div class="footer">Adres</div>'
    english = "The river is at the end of the valley, and the road to the mill is on the other side of it. " * 3
    beside = f"<article><p>{english}</p></article><div>{english}</div><div>Log in</div>{foot}"
    listing = f'<main><p>{english}</p><p><a href="/1">One more</a></p><p>Pick</p><p><a href="/2">And another</a></p></main>'
    pages = [f"{menu}<p>{polish}</p><pre>{table}</pre>{foot}", f"{menu}<table><tr><td>{table}</td></tr></table>{foot}", beside, listing]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    texts = [r["text"] for r in extract_main_text(rows).orderBy("page_id").collect()]
    english = english.strip()
    assert texts == [f"{polish}\n\n{table}", table, f"{english}\n\n{english}", english]
    assert {"w", "na", "jest", "the", "of"} <= frequent_words(rows)
    assert extract_main_text(rows.limit(0)).collect() == []


def test_urls_with_one_mark_or_marks_in_the_path(spark):
    # Sites made up for the test.
    good = [f"http://{a}-{b}.example.com/{c}/{k}" for k in range(20) for a in ("berry", "river") for b in ("garden", "house") for c in ("en", "de")]
    bad = [f"http://{a}-{b}.example.com/en/{k}" for k in range(5) for a, b in [("cheap", "pills"), ("casino", "bingo"), ("casino", "poker")]]
    asked = {"http://free-bingo.example.com/en/1": "block", "http://hello.example.com/casino/poker": "block", "http://berry-farm.example.com/en/1": "allow"}
    urls = spark.createDataFrame([(k, u) for k, u in enumerate([*good, *bad, *asked])], "page_id long, url string")
    found = {r["url"]: r["verdict"] for r in judge_urls(urls, []).collect()}
    assert {u: found[u] for u in asked} == asked
    assert {found[u] for u in good} == {"allow"} and {found[u] for u in bad} == {"block"}


def test_url_words_are_known_by_their_share_of_all(spark):
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    urls = spark.range(10_000, 70_000).select(F.lit("a.com").alias("host"), F.concat(F.lit("/"), word).alias("path"))
    assert len(fit_urls(urls).segmenter.scores) >= 60_000


def test_main_text_with_missing_end_tags():
    english = ("The river is at the end of the valley, and the road to the mill is on the other side of it. " * 3).strip()
    pages = [
        f"<head><title>T</title><meta charset=x><p>{english}", f"<svg width='1' /><p>{english}</p>", f"<button>Go<p>{english}</p>",
        f"<p>{english}</p><a " + 'b="c" ' * 10_000, f"<svg><svg></svg><text>no</text></svg><p>{english}<script>x", f"<p title=5\">{english}</p>",
    ]
    assert [main_text(page) for page in pages] == [english] * len(pages)


def test_broken_pages_take_little_time():
    start = time.monotonic()
    for page in ("<a " * 300_000, "<div>" * 50_000 + "</p></b></td>" * 50_000, "<button>x" * 100_000, "<!-- " * 100_000, "<a '\" " * 100_000, "<svg>" * 100_000):
        main_text(page)
    assert time.monotonic() - start < 20
