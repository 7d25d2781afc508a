"""Main text of pages. All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from millrace.llm import articles

STORY = ["Stone &amp; river", "It  was\n late &lt;again&gt;.", "Short.", "The <b>miller</b> slept<br>well, caf&eacute; open", "End"]
LINES = ["Stone & river", "It was late <again>.", "Short.", "The miller slept well, caf\u00e9 open", "End"]
MENU = "<nav><ul>" + "<li><a href='/x>y'>Go here</a></li>" * 9 + "</ul></nav>"


def _page(article: str, mark: str = "article") -> str:
    return (f"<!DOCTYPE html><html><head><title>Site</title><script>if (a<b) x='</p>';</script></head><body class='has-menu'>"
            f"<header><p>Mill news</p></header>{MENU}<!-- <p>old</p> --><div class='cookie-notice'>We use cookies to be nice to you</div>"
            f"<{mark}>{article}</{mark}><div id=comments><p>First! I read it all and liked every word of it.</p></div>"
            f"<footer><p>All rights reserved by the mill and its owners")


@pytest.mark.parametrize("mark", ["article", "main", "div"])
def test_the_article_is_returned_whole_and_alone(mark):
    inside = "<header><h1>{}</h1></header><p>{}<p>{}</p><div class=ad>Buy flour now</div><p>{}</p><form><p>Your name</form><p>{}".format(*STORY)
    if mark == "div":  # without a marked article, a header counts as the site's
        inside = inside.replace("header>", "section>")
    assert articles.main_text(_page(inside, mark), {}).split("\n") == LINES


def test_scores_are_learned_from_marked_pages(spark):
    rnd = random.Random(2)
    rows, expected = [], {}
    for i in range(60):
        texts = [" ".join(rnd.choices(["mill", "stone", "AT&amp;T", "x"], k=rnd.randrange(1, 30))) for _ in range(rnd.randrange(1, 6))]
        # The made-up slogan has no telling name; only its place outside the articles gives it away.
        rows.append((i, "u", "<div>Our slogan is good flour</div>" + _page("".join(f"<p>{t}</p>" for t in texts)), "x"))
        expected[i] = "\n".join(texts).replace("&amp;", "&")
    rows += [(100, None, None, "x"), (101, "u", "", "x"), (102, "u", "<p", "x"), (103, "u", "plain words", "x"),
             (104, "u", "<p>" + "word " * 300_000, "x")]
    expected |= {100: "", 101: "", 102: "<p", 103: "plain words", 104: ("word " * 300_000).strip()}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = articles.extract(pages, ["page_id", "url"], "html").collect()
    assert {r.page_id: r.text for r in found} == expected
    assert articles.extract(pages.limit(0), ["page_id"], "html").count() == 0


@pytest.mark.parametrize("markup", ['<a "', "<!-- ", "<p>", "<script>", "<a x='\">", "<b></i>", '<div class="a" '])
def test_broken_markup_takes_linear_time(markup):
    assert len(articles.main_text(markup * 100_000, {})) <= 100_000 * len(markup)
