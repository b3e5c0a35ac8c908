"""Article text under the markup of common site templates.  All pages are made up for the test."""

from __future__ import annotations

import time

import pytest
from spendlake.llm.html_text import extract_main_text, main_text, parse

STORY = "<p>First part.</p><p>Second part.</p>"
TEXT = "First part.\nSecond part."


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="post has-sidebar"><div class="with-sidebar">{STORY}</div></body>',
        f'<div style="overflow:hidden" class="overflow-hidden">{STORY}</div>',
        f'<div class="site-header">Shop</div>{STORY}<div id="comment-list">Nice!</div>',
        f'<article>{STORY}<section class="comments"><article class="comment">Nice!</article></section></article>',
        f'<main>{STORY}</main><article class="comment">Nice!</article>',
        f'<div hidden>Later</div><div aria-hidden="true">x</div><div style="display: none">y</div>{STORY}',
        f'<div data-x="a > b">{STORY}</div>',
        f"{STORY}<p class=",
        f"<p title=\"it's\">First part.</p><p>Second part.</p>",
    ],
)
def test_article_is_kept_and_the_rest_goes(page):
    assert main_text(parse(page), set()) == TEXT


def test_words_in_names_and_titles_drop_nothing():
    page = (
        '<article><header class="entry-header"><h1>Title</h1></header><p title="the hidden fortress">One.</p>'
        '<section id="notice-period"><h2 id="related-work">Related</h2><h2 id="search">Search</h2><p class="search-method">Two.</p></section></article>'
    )
    assert main_text(parse(page), set()) == "Title\nOne.\nRelated\nSearch\nTwo."


@pytest.mark.parametrize("broken", ["<p a ", '<p a="', "<p a=' \"", "<a<b ", "< ", "<!-", '<p a="x>', "<!-- "])
def test_broken_pages_are_read_in_one_go(broken):
    start = time.perf_counter()
    main_text(parse("<p>Text.</p>" + broken * (1_000_000 // len(broken))), set())
    main_text(parse("<p>Text.</p>" + broken * (1_000_000 // len(broken)) + ">"), set())
    assert time.perf_counter() - start < 4


def test_shared_headings_stay_and_shared_notices_go(spark):
    notice = "<div><p>We use your data.</p></div>"
    pages = [
        (k, "http://site/x", f"{notice}<h1>Story {k}</h1><p>Begin {k}.</p><h2>Summary</h2><ul><li>Same</li></ul>{notice}<p>End {k}.</p>{notice}", "x")
        for k in range(4)
    ]
    table = spark.createDataFrame([*pages, pages[0]], "page_id bigint, url string, html string, template string")
    found = sorted((r.page_id, r.text) for r in extract_main_text(table).collect())
    assert found == sorted((k, f"Story {k}\nBegin {k}.\nSummary\nSame\nEnd {k}.") for k in [0, 0, 1, 2, 3])
