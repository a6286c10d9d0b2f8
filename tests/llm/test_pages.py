"""Main text of pages; all pages are made up for the test."""

import itertools
import random

from fintally.llm.main_text import content_side, extract_main_text, main_texts

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies to remember what you like and to show you what you may like.</div>
<div id="content"><h1>A&nbsp;title</h1><p>Hello <a href="x">world</a>, this is
 a   text.<p>Short.<div class="ad">Buy now</div><p>Next &amp; last<br>line</p>
<div class="comments"><article>I liked this article a lot, thank you for all of it.</article></div>
<form><label>Name</label><input></form></div><footer>&copy; 2020</footer></body></html>"""


def test_article_only():
    assert extract_main_text(PAGE) == "A title\nHello world, this is a text.\nShort.\nNext & last line"


def test_end_tags_may_be_missing():
    article = "The text of an article that is long enough to be told from a menu. " * 3
    assert extract_main_text(f"<html><head><title>T</title><body><p>{article}") == article.strip()
    items = f'<div><ul><li class="share"><p>Share<li>{article}<li>{article}</ul><p>{article}</div>'
    assert extract_main_text(items) == "\n".join([article.strip()] * 3)


def test_neighbours_decide_on_doubtful_blocks():
    article = "A paragraph of the article that surrounds the doubtful one. " * 4
    doubtful = '<p class="related-work">Other people have looked at this before us, in ways that differ a little from ours. </p>'
    assert "Other people" in extract_main_text(f"<div><p>{article}</p>{doubtful}<p>{article}</p></div>")
    assert "Other people" not in extract_main_text(f"<div>{doubtful}</div><div><p>{article}</p></div>")


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(200):
        costs = [rng.randint(-5, 5) + 0.1 for _ in range(rng.randint(1, 7))]
        edges = [(a, b, float(rng.randint(0, 4))) for a in range(len(costs)) for b in range(a) if rng.random() < 0.5]

        def price(labels, costs=costs, edges=edges):
            return (sum(abs(c) for c, keep in zip(costs, labels, strict=True) if keep != (c > 0))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        best = min(price(x) for x in itertools.product((False, True), repeat=len(costs)))
        assert abs(price(content_side(costs, edges)) - best) < 1e-6


def test_odd_pages(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "<p>" + "<b>deep " * 3000, "c"), (3, "<", "d"), (3, "<", "d")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = main_texts(pages)
    assert found.columns == ["page_id", "text"] and found.count() == 5
    assert {r.text for r in found.filter("page_id < 3").collect()} == {""}
    assert main_texts(pages.limit(0)).count() == 0
