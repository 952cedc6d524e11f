"""Main text of made-up web pages, with and without markup that says what is what."""

from __future__ import annotations

import random

from lendscope.llm.html_extraction import extract_main_text, main_texts

SCHEMA = "page_id bigint, url string, html string, text string, host string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_slots_of_a_layout_without_names(spark):
    """The template is found by what pages have in common, as no box says what it holds."""
    rng = random.Random(6)
    menus = ["Home News Shop", "Home News About us"]
    texts = [[words(rng, 12), words(rng, 30)] for _ in range(20)]
    texts[7] = texts[3]  # a copy of an article is no template
    notice = "<div>We changed our terms, please read them before you go on.</div>"
    pages = [
        f"<html><body><div>{rng.choice(menus)}</div>{notice if i % 3 else ''}<div><h2>{a}</h2><p>{b}</div><div>Imprint</div></body></html>"
        for i, (a, b) in enumerate(texts)
    ]
    assert main_texts(pages) == ["\n".join(text) for text in texts]


def test_marked_parts_are_left_out():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">Cookies?</div>
    <main><article><header><h1>A &amp; B</h1></header><p>One <b>t</b>wo&nbsp; three<br>four<p>1 &lt; 2 <!-- no --> <script>var a = "</p>";</script>
    <form>Your mail <input></form><blockquote>Said</blockquote><div class="share-buttons">Share</div></article>
    <section id="comments"><article class="comment">First!</article></section></main>
    <aside>More</aside><div class=ad>Buy</div><footer>&copy; me</footer>"""
    assert main_texts([page]) == ["A & B\nOne two three four\n1 < 2\nSaid"]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [None, "", "plain text", "<p>open <a href='x", "<article></article>", deep, "</div></p>&#0;x", "<div class='a>b'>q</div>", "<p>" + "long " * 50_000]
    table = spark.createDataFrame([(i, None, html, "old", "h") for i, html in enumerate(rows)] + [(2, None, "plain text", "old", "h")], SCHEMA)
    got = extract_main_text(table)
    assert got.columns == ["page_id", "url", "text"] and got.count() == len(rows) + 1
    texts = {row["page_id"]: row["text"] for row in got.collect()}
    assert [texts[i] for i in range(8)] == ["", "", "plain text", "open", "", "deep", "�x", "q"]
    assert texts[8] == ("long " * 50_000).strip()
    assert extract_main_text(table.limit(0)).count() == 0


def test_groups_follow_hosts(spark):
    rng = random.Random(8)
    pages = [(i, f"https://{'big' if i % 3 else 'small'}.example/{i}", f"<div>Menu of all</div><div><p>{words(rng, 9)}</div>", "", "") for i in range(200)]
    found = extract_main_text(spark.createDataFrame(pages, SCHEMA)).collect()
    assert len(found) == 200 and not any("Menu" in row["text"] or not row["text"] for row in found)
