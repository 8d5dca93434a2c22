"""Whole articles from pages made up for the tests: what stands beside the winning container, and what does not belong."""

from __future__ import annotations

import random
import time

import pytest

from hydroframe.llm import main_text

PARTS = {
    "byline": '<div class="byline">By A. Writer</div>',
    "table": "<table><tr><th>Year<td>Flow<tr><td>2001<td>17</table>",
    "terms": "<dl><dt>weir<dd>a low dam</dl>",
    "figure": "<figure><img src=x><figcaption>The weir</figcaption></figure>",
    "sources": '<ul class="sources"><li><a href="/{i}">Source {i} of the text</a></ul>',
}
MENU = '<div class="links"><a href="/">Home page</a> <a href="/all">All other pages</a></div>'


def page(i, around="div"):
    rng = random.Random(i)
    section = lambda: f'<div class="text"><p>{" ".join(rng.choices("one two three four".split(), k=60))}.</p></div>'
    inner = f"<h1>Title {i}</h1>{PARTS['byline']}{section()}{PARTS['table']}{PARTS['terms']}{PARTS['figure']}{section()}{PARTS['sources']}{MENU}"
    rest = "".join(f'<div class="{c}"><p>Not part of it.</p></div>' for c in ("comment-section", "user-comments", "google-ad", "advertisement-box", "ad"))
    return f'<html><body>{MENU}<{around} class="post">{inner.replace("{i}", str(i))}</{around}>{rest}</body></html>'


@pytest.mark.parametrize("around", ["div", "article"])
@pytest.mark.parametrize("hosts", [0, 100])
def test_everything_in_the_article_is_returned_and_nothing_else(spark, monkeypatch, around, hosts):
    monkeypatch.setattr(main_text, "BROADCAST_HOSTS", hosts)
    rows = [(i, f"http://h.org/{i}", page(i, around)) for i in range(8)]
    for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        lines = r.text.split("\n")
        short = [line for line in lines if not line.startswith(("one", "two", "three", "four"))]
        assert short == [f"Title {r.page_id}", "By A. Writer", "Year Flow", "2001 17", "weir", "a low dam", "The weir", f"Source {r.page_id} of the text"]
        assert len(lines) == 10


@pytest.mark.parametrize("tag", ["div", "ul", "figure", "b", "article"])
def test_deeply_nested_pages_take_linear_time(tag):
    deep = f"<{tag}>Some word. " * 10_000 + "<p>The end.</p>" + f"</{tag}></section>" * 10_000
    start = time.monotonic()
    text = main_text.extract(f"<body>{deep}</body>")
    assert text.endswith("The end.") and text.split().count("word.") == 10_000 and time.monotonic() - start < 5


def test_names_of_topics_and_layouts_hide_nothing():
    posts = [f'<div class="post {c}"><p>Post {c}.</p></div>' for c in ("category-comments", "tag-ads", "has-sidebar", "no-comments", "adagio", "a")]
    assert main_text.extract("<body>" + "".join(posts)).count("Post") == 6
