"""Main text of pages in several layouts, all made up."""

import random

import pytest
from pyspark.sql import functions as F

from larder.llm.html_text import blocks, extract_text, fit, train

WORDS = [a + b for a in "ba de ki lo mu na po ri sa tu".split() for b in "ven tor lin mas".split()]


def sentence(rnd):
    return " ".join(rnd.choices(WORDS, k=rnd.randint(8, 20))).capitalize() + "."


LAYOUTS = {
    "plain": "<nav><a href=/>Home</a> <a href=/n>News</a></nav><article><h1>{0}</h1><p>{1}</p><p>{2}</p></article><footer>All rights reserved</footer>",
    "sidebar": "<div class='page has-sidebar'><div class=sidebar><ul><li><a href=/a>Most read</a></ul></div><main><h2>{0}</h2>{1}<br>{2}</main></div>"
               "<div id=comments><p>First comment, so good!</p></div>",
    "notices": "<div class=cookie-notice>We use cookies.</div><div role=main><h1>{0}</h1><p>{1}</p><form>Subscribe now</form><p>{2}</p></div>",
    "wrapped": "<body class=with-comments><header>Daily</header><section id=article><p>{0}<p>{1}<p>{2}<aside>Advert: buy it</aside></section>",
}


@pytest.mark.parametrize("long", [False, True])
def test_layouts_and_long_pages(spark, long):
    rnd = random.Random(2)
    rows, expected = [], {}
    for n in range(160):
        parts = [sentence(rnd) for _ in range(3)]
        if long:  # over 20,000 characters each
            parts[2] = " ".join(sentence(rnd) for _ in range(250))
        rows.append((n, list(LAYOUTS.values())[n % 4].format(*parts)))
        expected[n] = " ".join(parts)
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages, fit(pages)).collect()}
    assert [n for n in found if found[n] != expected[n]] == []


def test_pages_that_mark_no_article(spark):
    rnd = random.Random(4)
    rows = [(n, f"<div class=menu><a href=/>Home</a></div><div><p>{sentence(rnd)}</p><p>{sentence(rnd)}</p></div><footer>Imprint</footer>")
            for n in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    for text in extract_text(pages, fit(pages)).select("text").collect():
        assert text[0].count(".") == 2 and "Home" not in text[0] and "Imprint" not in text[0]


def test_stray_quotes_lose_no_text():
    page = "<p title=it's>Hello</p><p>World isn't</p><p title='a > b' class=\"x > y\">Bye</p><p data-x=\"open>lost"
    assert [b.text for b in blocks(page)][:3] == ["Hello", "World isn't", "Bye"]


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, None), (2, "")], "page_id long, html string")
    assert [r["text"] for r in extract_text(pages, fit(pages)).collect()] == ["", ""]
    assert fit(pages.where(F.lit(False))).labels([blocks("<p>text")])[0].tolist() == [False]
    assert train([[]]).labels([[]])[0].tolist() == []
