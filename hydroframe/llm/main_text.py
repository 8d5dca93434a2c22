"""Main text of web pages, found by the consensus of each host's pages."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.session import materialize, table_path

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
RAW = {"script", "style", "template", "noscript", "iframe", "textarea", "title", "xmp", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements around an article rather than in it.
SKIPPED = RAW | {"head", "nav", "footer", "aside", "form", "menu", "button", "select", "svg", "canvas", "object", "dialog"}
# Whole classes, ids and roles of such parts, which are skipped unless they hold most of the page's prose.
SKIPPED_NAMES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|sponsor(?:s|ed)?|promo(?:s|tions?)?|banner|cookies?|consent|notices?|alert|popup|modal|menu"
    r"|nav(?:bar|igation)?|breadcrumbs?|sidebar|footer|masthead|comments?|respond|disqus|share|sharing|social|related"
    r"|newsletter|subscribe|widget|search|complementary|contentinfo|pagination"
    r"|site-(?:header|footer|navigation)|(?:main|nav)-menu|main-nav|post-navigation|widget-area|search-form"
    r"|comments-area|comment-(?:list|body|respond|form)|cookie-(?:banner|notice|consent|bar)|ad-(?:banner|container|slot|wrapper)"
    r"|share-buttons|social-(?:share|links|icons)|related-(?:posts|articles)|newsletter-(?:signup|form))(?!\S)",
    re.I,
)
# Words at the start or end of longer names of such parts. Such names can also say something else, so
# they only count for elements with a small share of the page's prose, and not where they name a topic.
PARTS_OF_NAMES = re.compile(
    r"(?<!\S)(?!(?:category|tag|topic|term|has|is|no|without)[-_])(?:(?:ads?|advert\w*|sponsor(?:s|ed)?|promo(?:s|tions?)?|cookies?|comments?|newsletter"
    r"|breadcrumbs?|sidebar|popup|disqus)[-_]\S*|\S*[-_](?:ads?|advert\w*|sponsor(?:s|ed)?|promo(?:s|tions?)?|cookies?|comments?|newsletter"
    r"|breadcrumbs?|sidebar|popup|disqus))(?!\S)",
    re.I,
)
SMALL_SHARE = 0.25
CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"}
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr",
    "th", "caption", "blockquote", "pre", "figure", "figcaption", "header", "hgroup", "address", "hr", "details",
    "summary", "html", "fieldset",
}
# An opening tag ends these elements if they are still open inside the nearest container.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOST_PARTS = 64
# Up to so many hosts their winning paths are sent to every task.
BROADCAST_HOSTS = 10_000
PROSE = {"p", "pre", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "li"}
SENTENCE_END = re.compile(r"""[.!?\u2026\u3002]["')\]\u00bb\u201d\u2019]*$""")
# Elements that can be a menu as a whole.
LISTS = CONTAINERS | {"ul", "ol", "dl", "table"}


@dataclass(eq=False)
class Element:
    """An element with text blocks ``first`` to ``end`` inside; ``marked`` is the share of the page's prose up to which it is skipped."""

    tag: str
    path: int
    marked: float
    parent: Element | None
    first: int
    in_article: bool
    in_prose: bool
    end: int = 0
    prose: float = 0.0
    score: float = 0.0
    hidden: bool = False
    shown: bool = False

    def line(self) -> Iterator[Element]:
        """The element and all around it, from the inside out."""
        e: Element | None = self
        while e:
            yield e
            e = e.parent


@dataclass
class Block:
    text: str
    size: int  # characters outside links
    owner: Element


@dataclass
class Page:
    """Text blocks in page order, and all elements, outer ones first."""

    blocks: list[Block]
    elements: list[Element]

    def containers(self) -> list[Element]:
        return [e for e in self.elements if e.score]

    def menus(self) -> Iterator[tuple[int, int]]:
        """Path and content of every list of links that is not part of another one."""
        linked = self.linked()
        for e in self.elements:
            if e in linked and e.parent not in linked:
                yield e.path, _number("\n".join(b.text for b in self.blocks[e.first : e.end] if not b.owner.hidden))

    def linked(self) -> set[Element]:
        """Lists and containers most of whose visible text is links, with all elements inside them."""
        sums = [(0, 0)]
        for b in self.blocks:
            text, size = (0, 0) if b.owner.hidden else (len(b.text), b.size)
            sums.append((sums[-1][0] + text, sums[-1][1] + size))
        found: set[Element] = set()
        for e in self.elements:
            text, size = (sums[e.end][i] - sums[e.first][i] for i in (0, 1))
            if e.parent in found or e.tag in LISTS and 2 * size < text:
                found.add(e)
        return found


def _number(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def path_number(path: str) -> int:
    """Number of a path of steps like ``body>div.post``, as pages vote for it. It has a fixed size, however deep the path."""
    number = 0
    for step in path.split(">"):
        number = _number(f"{number}>{step}")
    return number


def _step(tag: str, names: str) -> str:
    """Tag and classes; digits become #, so numbered classes are the same on every page."""
    return ".".join([tag, *sorted({re.sub(r"\d+", "#", c.lower()) for c in names.split()})])


def _hide(page: Page) -> None:
    """Decide which elements are skipped.

    Marks do not count on elements that hold more of the page's prose than such parts do, nor around the page's articles if none
    stands elsewhere.
    """
    total = 0.0
    for b in page.blocks:
        weight = b.size if b.owner.in_prose else b.size / 4
        b.owner.prose += weight
        total += weight
    for e in page.elements:
        e.hidden = bool(e.marked) or bool(e.parent and e.parent.hidden)
    for b in page.blocks:
        b.owner.shown |= not b.owner.hidden
    for e in reversed(page.elements):
        if e.parent:
            e.parent.prose += e.prose
            e.parent.shown |= e.shown
    articles = [e for e in page.elements if e.tag in ("article", "main") and not e.marked and e.prose]
    if not any(e.shown for e in articles):
        cleared: set[Element] = set()
        for article in articles:
            for e in article.line():
                if e in cleared:
                    break
                cleared.add(e)
                e.marked = 0
    for e in page.elements:
        e.hidden = bool(e.marked) and e.prose <= e.marked * total or bool(e.parent and e.parent.hidden)


def parse(html_text: str) -> Page:
    """Text blocks and elements of a page, in time that grows with its length, however deeply it is nested.

    A block outside skipped elements scores its characters outside links for the nearest container, and half of that for the next
    one, if it is prose (a paragraph, heading, list item or quote); bare text counts for a quarter.
    """
    here = root = Element("", 0, 0, None, 0, False, False)
    page = Page([], [root])
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0
    links = 0
    at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        size, linked = max(0, len(text) - linked), 0
        if text:
            page.blocks.append(Block(text, size, here))

    def close(until: Element) -> None:
        nonlocal here
        while here is not until:
            here.end = len(page.blocks)
            open_tags[here.tag] -= 1
            here = here.parent

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * bool(links)

    while m := MARKUP.search(html_text, at):
        add(html_text[at : m.start()])
        at = m.end()
        if m["data"]:
            add(html.escape(m["data"]))
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in ("br", "td", "th"):
            parts.append(" ")
        if tag == "a":
            links = 0 if m["end"] else 1
        if tag in BLOCKS or tag in SKIPPED:
            if tag not in ("td", "th"):
                flush()
        else:
            continue
        if m["end"]:
            if open_tags[tag] > 0:
                e = here
                while e.tag != tag:
                    e = e.parent
                close(e.parent)
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html_text, at)
            at = end.end() if end else len(html_text)
            continue
        ended = CLOSED_BY.get(tag, {"p"} if tag in BLOCKS else set())
        e = here
        while any(open_tags[t] > 0 for t in ended) and e.parent and (e.tag in ended or e.tag not in CONTAINERS | {"ul", "ol", "dl", "table", "blockquote"}):
            if e.tag in ended:
                close(e.parent)
                break
            e = e.parent
        given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m["rest"])} if m["rest"] else {}
        names = f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}"
        step = _step(tag, given.get("class", ""))
        marked = 0.0
        if tag in SKIPPED or tag == "header" and not here.in_article:
            marked = 0.5
        elif tag not in ("html", "body") and names.strip():
            marked = 0.5 if SKIPPED_NAMES.search(names) else SMALL_SHARE if tag not in ("article", "main") and PARTS_OF_NAMES.search(names) else 0.0
        path = _number(f"{here.path}>{step}") if tag in LISTS else here.path
        in_article = here.in_article or "article" in step or "main" in step
        here = Element(tag, path, marked, here, len(page.blocks), in_article, here.in_prose or tag in PROSE)
        page.elements.append(here)
        open_tags[tag] += 1
    add(html_text[at:])
    flush()
    close(root)
    root.end = len(page.blocks)
    _hide(page)
    for b in page.blocks:
        e, share = None if b.owner.hidden else b.owner, 1.0 if b.owner.in_prose else 0.25
        while e and share >= 0.125:
            if e.tag in CONTAINERS:
                e.score += b.size * share
                share /= 2
            e = e.parent
    return page


def _is_prose(block: Block) -> bool:
    """Whether a visible block is a paragraph or the like, or ends like a sentence, and is not mostly links."""
    sentences = block.owner.in_prose or SENTENCE_END.search(block.text)
    return bool(sentences) and not block.owner.hidden and 2 * block.size >= len(block.text)


def _around(page: Page, chosen: list[Element]) -> list[Element]:
    """The elements that hold the whole text of which ``chosen`` are parts.

    That is the article around them with the articles beside it. Without one, it is the outermost element with
    prose beside them, or the innermost one around all of them.
    """
    articles = [e for e in chosen[0].line() if e.tag == "article"]
    if articles:
        return [e for e in page.elements if e.tag == "article" and e.parent is articles[-1].parent]
    top = chosen[0]
    while top.end < chosen[-1].end:
        top = top.parent
    inside = top
    while inside.parent:
        e = inside.parent
        if any(map(_is_prose, page.blocks[e.first : inside.first] + page.blocks[inside.end : e.end])):
            top = e
        inside = e
    return [top]


def extract(html_text: str | None, path: int | None = None, menus: Collection[int] | None = None) -> str:
    """The whole text that the containers at ``path`` are part of; without them, the page's own best container, else all text.

    Every visible block in it stays, however short, except menus: lists of links whose path is in ``menus``. If
    ``menus`` is None, nothing is known of other pages, and all lists of links outside an article count as menus.
    """
    page = parse(html_text or "")
    containers = page.containers()
    chosen = [c for c in containers if c.path == path] or sorted(containers, key=lambda c: -c.score)[:1]
    tops = _around(page, chosen) if chosen else page.elements[:1]
    linked, main, dropped = page.linked(), set(), set()
    for c in chosen:
        for e in c.line():
            if e in main:
                break
            main.add(e)
    for e in page.elements:
        menu = e.path in menus if menus is not None else tops[0].tag != "article"
        if e.parent in dropped or main and menu and e in linked and e not in main:
            dropped.add(e)
    blocks = (b for top in tops for b in page.blocks[top.first : top.end])
    return "\n".join(b.text for b in blocks if not b.owner.hidden and b.owner not in dropped)


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``(page_id, url, html)``; other columns are ignored.

    Every page votes for the paths of its containers with their scores. The votes are summed
    per host before they are shuffled on, and each host's winning path finds the text
    of all its pages: the whole article around it, not only the part at that path. A list of links is left out of it if
    the host shows the same links at that path on most of its pages; other ones, such as lists of sources, stay.
    Pages without a host (NULL or malformed url) form one host.
    NULL or empty html gives an empty text. Repeated rows vote and return one by one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: dict[tuple[str, int, int | None], list[float]] = defaultdict(lambda: [0.0, 0])
            for name, text in zip(batch["host"], batch["html"]):
                page = parse(text or "")
                votes[name, 0, None][1] += 1
                for c in page.containers():
                    votes[name, c.path, None][0] += c.score
                for path, links in page.menus():
                    votes[name, path, links][1] += 1
            rows = [(*key, *value) for key, value in votes.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "links", "votes", "times"]).astype({"links": "Int64"})

    counted = (
        pages.select("host", "html")
        .mapInPandas(vote, "host string, path long, links long, votes double, times long")
        .groupBy("host", "path", "links")
        .agg(F.sum(F.round("votes", 3)).alias("votes"), F.sum("times").alias("times"))
        .groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"), F.sum("times").alias("times"), F.count("links").alias("different"))
    )
    menu = F.when((F.col("different") > 0) & (F.col("times") > 1) & (2 * F.col("different") <= F.col("times")), F.col("path"))
    best = F.max_by("path", F.struct("votes", "path"))
    # a row per host remains; once written, its size is known before the pages are joined with it
    winners = materialize(
        counted.groupBy("host").agg(
            F.when(F.max("votes") > 0, best).alias("path"), F.when(F.max(F.when(F.col("path") == 0, F.col("times"))) > 1, F.collect_list(menu)).alias("menus")),
        "host-paths",
    )

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, paths: pd.Series, menus: pd.Series) -> pd.Series:
        rows = zip(htmls, paths, menus)
        return pd.Series([extract(h, None if pd.isna(p) else int(p), None if m is None else set(m)) for h, p, m in rows], dtype=object)

    if winners.count() <= BROADCAST_HOSTS:
        joined = pages.join(F.broadcast(winners), "host")
    else:  # a host can hold a large share of all pages, so its pages are dealt over several copies of its one winner
        salted = winners.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        joined = pages.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(HOST_PARTS))).join(salted, ["host", "salt"])
    return joined.select("page_id", "url", text_of("html", F.col("path").cast("string"), "menus").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = main_text(spark.read.parquet(table_path(data_dir, "pages")))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
