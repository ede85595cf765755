"""Main text of web pages by differencing pages with neighbouring URLs.

Pages of one host that lie next to each other by URL path share a template.
Every page is cut into text lines, one for each block element.  The lines of a
page and of the nearest page with other lines are aligned by longest common
subsequence, and lines that both have are deleted as template text.

Differencing alone can't tell a menu made of a page's own words from prose, nor
a passage that two articles both quote from a template.  The markup settles
both: elements that never hold main text are left out before, and prose inside
a marked article isn't up for deletion.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.neighbours import with_neighbours
from sluice.llm.storage import save
from sluice.sources.tables import table_path

#: Elements without main text, wherever they stand.
LEFT_OUT = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "svg", "iframe", "object"}
#: Elements whose content isn't markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "xmp"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "dd", "dt", "figcaption"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names in a class, id or role that mark menus, notices, adverts and comments.  Words for parts of the layout count
#: as whole names only, and no name counts that tells what a wrapper has or lacks, such as ``has-comments``.
MARKS = re.compile(
    r"(?<!\S)(?:(?:(?:site|main|page|primary|secondary|top)[_-])?"
    r"(?:sidebar|side|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead)(?!\S)|"
    r"(?!(?:has|no|with|without|hide|show)[_-])(?:\S*[_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|"
    r"consent|notice|alert|popup|modal|share|sharing|social|related|recommend\w*|newsletter|subscribe|comments?|"
    r"commentlist|replies|disqus|search|login|complementary|contentinfo)(?:$|[\s_-]))", re.I)

_PIECE = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>|([^<]+|<)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def text_lines(page: str | None) -> list[tuple[str, bool]]:
    """The text lines of a page that may be main text, in order.

    Each comes with whether differencing may delete it.  If the page marks an
    article (``article`` or ``main``), only lines inside it are given.  An
    article inside elements that ``MARKS`` names is the page's own if it is a
    ``main`` or has more text than all that stands outside of them.
    """
    lines, around = _lines(page or "", frozenset())
    inside = [line for line in lines if line[2]]
    if around and not inside:
        is_main, wrappers = around
        own = [line for line in _lines(page, wrappers)[0] if line[2]]
        if is_main or sum(len(line[0]) for line in own) > sum(len(line[0]) for line in lines):
            inside = own
    return [(text, doubtful) for text, doubtful, _ in inside or lines]


def _lines(page: str, wrappers: frozenset[int]) -> tuple[list[tuple[str, bool, bool]], tuple[bool, frozenset[int]] | None]:
    """Text lines, whether each is doubtful and in an article, and what surrounds a left-out article.

    Elements that start at the places ``wrappers`` are read whatever their
    names say.  Of several left-out articles a ``main`` is chosen first, then
    the one in the fewest marked elements.
    """
    lines: list[tuple[str, bool, bool]] = []
    words: list[str] = []
    opened: list[str] = []
    marks: list[int | None] = []  # where each open element starts, if it is marked
    around = None
    skip_from = article_from = None  # depths at which a left-out element and the article were opened
    at, last_tag = 0, page.rfind(">")

    def end_line() -> None:
        text = " ".join("".join(words).split())
        if text:
            block = next((name for name in reversed(opened) if name in BLOCKS), "")
            lines.append((text, not (article_from is not None and block in PROSE), article_from is not None))
        words.clear()

    while at <= last_tag and (piece := _PIECE.match(page, at)):
        at = piece.end()
        if piece[4]:
            if skip_from is None:
                words.append(html.unescape(piece[4]))
            continue
        if not piece[2]:
            continue
        name = piece[2].lower()
        if name in RAW:
            if not piece[1]:
                close = re.compile(rf"</{name}[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if name in EMPTY:
            if skip_from is None:
                end_line() if name == "hr" else words.append(" " if name in {"br", "img"} else "")
            continue
        if skip_from is None and (name in BLOCKS or name in LEFT_OUT):
            end_line()
        if piece[1]:
            if name in opened:
                depth = len(opened) - 1 - opened[::-1].index(name)
                if skip_from is None or depth <= skip_from:
                    del opened[depth:], marks[depth:]
                    skip_from = None
                    if article_from is not None and depth <= article_from:
                        article_from = None
                elif depth > skip_from:
                    del opened[depth:], marks[depth:]
            continue
        if name == "p" and opened and opened[-1] == "p":
            opened.pop()
            marks.pop()
        opened.append(name)
        marked = name not in {"article", "main", "body", "html"} and at not in wrappers and any(
            MARKS.search(a or b or c) for a, b, c in _NAMES.findall(piece[3]))
        marks.append(at if marked else None)
        if skip_from is not None:
            if name in {"article", "main"} and article_from is None and LEFT_OUT.isdisjoint(opened):
                found = (name == "main", frozenset(place for place in marks if place is not None))
                if around is None or (found[0], -len(found[1])) > (around[0], -len(around[1])):
                    around = found
        else:
            if name in LEFT_OUT or (name == "header" and article_from is None) or marked:
                skip_from = len(opened) - 1
            elif name in {"article", "main"} and article_from is None:
                article_from = len(opened) - 1
    if skip_from is None:  # no tag ends behind this place, so the rest is text
        words.append(html.unescape(page[at:].partition("<!--")[0]))
    end_line()
    return lines, around


def shared_lines(one: list[str], other: list[str]) -> list[int]:
    """Places in ``one`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j in range(len(other) - 1, -1, -1):
        places[other[j]].append(j)
    ends: list[int] = []
    last: list[tuple] = []  # (place in one, chain before it) that ends at each length
    for i, line in enumerate(one):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(link)
            else:
                ends[k], last[k] = j, link
    found, link = [], last[-1] if last else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lines = [text_lines(page) for page in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                            "lines": [[t for t, _ in page] for page in lines],
                            "doubtful": [[i for i, (_, d) in enumerate(page) if d] for page in lines]})


def _template(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Places of the doubtful lines of each page that its nearest neighbour shares."""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            near = [n for n in (row.previous, row.next) if n is not None and n["host"] == row.host]
            if near:
                nearest = max(near, key=lambda n: len(commonprefix([n["path"], row.path])))
                shared = shared_lines(list(row.texts), list(nearest["texts"]))
                out.append((row.copy, row.path, [row.doubtful[i] for i in shared]))
        yield pd.DataFrame(out, columns=["copy", "path", "gone"])


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The result has ``page_id``, ``url``, ``text`` and ``n_chars``.  Blocks are
    joined by line breaks; white space inside a block becomes one space.  Null
    and empty pages have an empty text.  Pages without a URL have no
    neighbours.  Pages of a host with the same lines are copies: none of them
    is held against another, and what the first one by path shares with its
    neighbour is deleted from all.
    """
    lines = save(pages.select("page_id", "url", "html").mapInPandas(
        _cut, "page_id long, url string, lines array<string>, doubtful array<int>"), "page-lines")
    address = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)([^?#]*)", 1)
    path = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)([^?#]*)", 2)
    lines = lines.withColumn("copy", F.xxhash64(F.lower(address), "lines"))
    open_lines = lines.filter((F.size("doubtful") > 0) & (address != "")).select(
        F.lower(address).alias("host"), path.alias("path"), "copy", "doubtful",
        F.transform("doubtful", lambda i: F.get("lines", i)).alias("texts")).dropDuplicates(["path", "copy"])
    order = [F.col("host"), F.col("path"), F.col("copy")]
    # Of copies in a row only the first stays, so that neighbours always differ.
    first = with_neighbours(open_lines.select("host", "path", "copy"), order).filter(
        ~F.col("copy").eqNullSafe(F.col("previous.copy"))).select("path", "copy")
    paired = with_neighbours(open_lines.join(first, ["path", "copy"]).select(open_lines.columns), order)
    gone = paired.mapInPandas(_template, "copy long, path string, gone array<int>")
    gone = save(gone.groupBy("copy").agg(F.min_by("gone", "path").alias("gone")).filter(F.size("gone") > 0),
                "page-template")
    kept = lines.join(gone, "copy", "left").withColumn("gone", F.array_intersect(
        "doubtful", F.coalesce("gone", F.array().cast("array<int>"))))
    text = F.array_join(F.filter("lines", lambda line, i: ~F.array_contains("gone", i)), "\n")
    return kept.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return main_text(spark.read.parquet(table_path(base_dir, "pages")))
