"""Main texts of made-up pages that wrap, name and nest their parts in odd ways."""

from __future__ import annotations

import time

import pytest

from tests.row_compare import assert_same_rows
from tidemark.llm import html_text
from tidemark.llm.html_text import main_text
from tidemark.sources.tables import read_table

ONE = "The first paragraph of the article has enough words, commas, and sense to win."
TWO = "The second one follows it, is about as long, and ends the article in style."
P = f"<p>{ONE}</p><p>{TWO}</p>"
WHOLE = f"{ONE}\n\n{TWO}"
LONG = "<p>A paragraph that is long, has commas, and tells a story, as articles do, at some length.</p>" * 10


@pytest.mark.parametrize("page", [
    f"<form id=aspnet><input name=q><label>Search</label><nav><a>Home</a></nav><div>{P}</div></form>",
    f"<form><article>{P}</article><footer>Legal text</footer></form>",
    f"<div class='content-with-sidebar'><div class=sidebar><p>Other things, here.</p></div><div>{P}</div></div>",
    f"<article class='post tag-social'>{P}<div class='comments'><p>Nice post, thanks.</p></div></article>",
    f"<main><div class=widget>{P}</div><aside>More</aside></main>",
    f"<div>Buy our lamps today.</div><div id=x>{P}</div><div>(c) 2024 Some Company</div>",
    f"<body><ul><li><a>Home</a></li><li><a>News</a></li></ul>{P}<div class=ad-box>Buy now</div></body>",
    f"<main>{P}</main><div class='comment-list'>{LONG}</div>",
    f"<div id=post>{P}</div><div id=comments>{LONG}</div>",
    f"<div class=widget>{P}</div><p>(c) 2024</p>",
    f"<header><p>Daily News, the best paper</p></header><article><header><p>by Ann</p></header>{P}</article>"])
def test_article_is_kept_and_the_rest_goes(page):
    assert main_text(page) == WHOLE


def test_names_inside_sentences_and_of_sections_drop_nothing():
    page = (f"<article>{P}<p>Log in as <span class='login-name'>root</span> and open <code class=nav>menu</code>.</p>"
            "<section id='social-history'><h2>Social history</h2><p>It was long.</p></section>"
            "<h2>Sources</h2><ul><li><a>One</a></li><li><a>Two</a></li></ul></article>")
    assert main_text(page) == (f"{WHOLE}\n\nLog in as root and open menu.\n\nSocial history\n\nIt was long.\n\n"
                               "Sources\n\nOne\n\nTwo")


def test_sections_without_a_common_tag_stay_together():
    page = f"<div id=page><div><h2>Start</h2>{LONG}</div><div><h2>End</h2><p>One sentence.</p></div></div><div>An advert.</div>"
    text = main_text(page)
    assert text.startswith("Start") and text.endswith("End\n\nOne sentence.")


@pytest.mark.parametrize("part", ["<div>", "<b>", "<div><b>", "</p><div>", "<b></i>", "<table><tr><td>", "<p>", "<a>", "<li>", "<ul><li>"])
def test_broken_nesting_takes_time_in_proportion(part):
    started = time.perf_counter()
    text = main_text(part * 8000 + f"<p>{ONE}</p>" + f"{part}x" * 2000)
    assert time.perf_counter() - started < 2
    assert part == "<a>" or ONE in text


def test_stored_pages_give_their_article_blocks(spark, data_dir):
    """The stored pages mark their articles, so a pattern finds the same text."""
    import html
    import re
    expected = []
    for page_id, url, page in read_table(spark, f"{data_dir}/sf0.01", "pages").select("page_id", "url", "html").collect():
        article = re.search("<article>(.*?)</article>", page or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split()) for b in blocks]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(html_text.page_text(spark, f"{data_dir}/sf0.01"), expected)
