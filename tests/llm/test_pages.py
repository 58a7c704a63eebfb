"""Page parsing: broken markup, and the rows that every corpus operator must stand."""

from __future__ import annotations

import time

import pytest

from eventide.llm import html


@pytest.mark.parametrize("page, text", [
    ("<article><pre>a b</pre><svg/>after</article>", ["a b", "after"]),
    ("<p>one<svg><text>no</text></svg> two</p>", ["one two"]),
    ("5 < 6 and 7 > 2", ["5 < 6 and 7 > 2"]),
    ("<p title='a > b'>quoted</p><p title=\"open>next</p>", ["quoted", "next"]),
    ("<p>a<!-- <p>no --> b<p>c<!-- open", ["a b", "c"]),
    ("a &lt;b&gt; &amp;amp; &#233;<br>\n\t c", ["a <b> &amp; é", "c"]),
    ("<div>a</i>b</p>c</div></div>d", ["ab", "c", "d"]),
    (None, []),
])
def test_text_of_broken_markup(page, text):
    assert [b.text for b in html.parse(page).blocks] == text


@pytest.mark.parametrize("page", ["<a " * 300_000, "<b>" * 50_000 + "</i>" * 50_000, "<a \"'" * 100_000, "<div>" * 30_000,
                                  "<b>" * 30_000 + "<p>x" * 30_000, "<!-" * 200_000])
def test_long_broken_pages_take_no_longer_than_others(page):
    start = time.process_time()
    html.parse(page)
    assert time.process_time() - start < 10


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    page = "<nav>menu</nav><article>the text</article>"
    rows = [(1, "http://a/", page, "x"), (1, "http://a/", page, "x"), (None, None, page, "x"), (2, "http://a/", None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(((r.page_id, r.text, r.n_chars) for r in html.main_text(pages).collect()), key=repr)
    assert got == [(1, "the text", 8), (1, "the text", 8), (2, "", 0), (None, "the text", 8)]
    assert html.main_text(pages.limit(0)).count() == 0
