"""Main text of web pages by wrapper induction.

Pages of one host share a template.  They are dealt into groups of about ``GROUP_PAGES`` pages of the
same host, and in a group the document trees are aligned by simple tree matching.  A text block that
sits in the same aligned node on nearly all pages with different texts is template (inside a marked article:
on all pages of many different articles), unless most of a page's text would be; the aligned nodes whose text varies
are slots.  The article is what ``article`` or ``main`` elements mark, else the smallest region that covers all slots.  Elements that HTML or their
names mark as something else (menus, footers, adverts, forms, comments) never count as article, but a name
on or around the largest marked article is taken as a name of the layout.

A host with very many pages has many groups, so no task receives a whole host.  A page without fellows is
judged by its own tree.  Odd input: a null or empty page has an empty text, a null or malformed address is a host of its
own, repeated rows are extracted alike (equal texts say nothing about the template), an empty table
gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import python_ready, stored, table
from .dom import BLOCK, Node, match, parse
from .url_filter import parts

GROUP_PAGES = 24
TEMPLATE_SHARE = 0.8
#: Inside marked articles, only what all of at least so many different articles repeat is template.
ARTICLES = 10
NEVER = frozenset("aside button footer form head iframe input nav noscript object option script select style svg template textarea".split())
_OTHER = ("ad|ads|advert|advertisement|adverts|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|cookies|disclaimer|footer|"
          "masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|pagination|popup|promo|promoted|recommended|related|"
          "share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget")
#: A class, id or role that names a part of a page other than its article: ``sidebar`` or ``related-posts``, but not ``has-sidebar``.
OTHER = re.compile(rf"(?:{_OTHER})(?:[-_]+(?:{_OTHER}|area|buttons|links|list|posts|section|[0-9]+))*")


class Block:
    """A run of text in one block element, with the elements around it."""

    __slots__ = ("text", "around", "linked")

    def __init__(self, text: str, around: tuple[Node, ...], linked: bool) -> None:
        self.text, self.around, self.linked = text, around, linked


def _others(node: Node) -> set[str]:
    return {n for n in node.names if OTHER.fullmatch(n)} if node.tag != "body" else set()


def _layout_names(root: Node) -> set[str]:
    """Names that exclude nothing on this page, because they are on the largest marked article or around it.

    Articles under such a name are small texts of their own (comments, teasers) if more text stands outside all such names.
    """
    size: Counter = Counter({None: 0})
    names: dict[int | None, set[str]] = {None: set()}
    stack: list[tuple] = [(root, set(), None, False)]
    while stack:
        node, around, mark, marked = stack.pop()
        if others := _others(node):
            around = around | others
        if node.tag == "article" and marked != "article" or node.tag == "main" and not marked:
            mark, marked = id(node), node.tag
            names[mark] = around
        for c in node.children:
            if isinstance(c, str):
                if mark is not None or not around:
                    size[mark] += len(c.strip())
            elif c.tag not in NEVER and c.tag != "a":
                stack.append((c, around, mark, marked))
    return names[max(size, key=lambda m: size[m])]


def _blocks(root: Node) -> list[Block]:
    """Text blocks outside the excluded elements, in page order."""
    layout = _layout_names(root)
    out: list[Block] = []
    text: list[str] = []
    linked = [0, 0]

    def flush(around: tuple[Node, ...]) -> None:
        if words := " ".join("".join(text).split()):
            out.append(Block(words, around, 2 * linked[0] > linked[1]))
        text.clear()
        linked[:] = 0, 0

    # An explicit stack, because broken pages nest thousands deep.
    stack: list[tuple] = [("open", root, (), False, False)]
    while stack:
        step, item, around, in_link, in_article = stack.pop()
        if step == "text":
            text.append(item)
            linked[0] += len(item) if in_link else 0
            linked[1] += len(item)
        elif step == "flush":
            flush(around)
        elif item.tag == "br":
            text.append(" ")
        elif not (item.tag in NEVER or _others(item) - layout or item.tag == "header" and not in_article):
            in_link, in_article = in_link or item.tag == "a", in_article or item.tag in ("article", "main")
            inside = (*around, item) if item.tag in BLOCK else around
            if item.tag in BLOCK:
                flush(around)
                stack.append(("flush", None, inside, False, False))
            for c in reversed(item.children):
                stack.append(("open" if isinstance(c, Node) else "text", c, inside, in_link, in_article))
    flush(())
    return out


def _marked(blocks: list[Block]) -> list[Block]:
    """The blocks in the page's article elements, else in its main elements.

    Several articles are parts of one text, except those that open with a link: they tease another page.
    Where the largest one opens so too, the page is a list of articles, and all belong to it.
    """
    for tag in ("article", "main"):
        within = [next((id(e) for e in b.around if e.tag == tag), None) for b in blocks]
        size: Counter = Counter()
        opens: dict[int, bool] = {}
        for b, e in zip(blocks, within):
            if e is not None:
                size[e] += 0 if b.linked else len(b.text)
                opens.setdefault(e, b.linked)
        if size:
            every = opens[max(size, key=lambda e: size[e])]
            return [b for b, e in zip(blocks, within) if e is not None and (every or not opens[e])]
    return []


def _region(varying: list[Block]) -> list[Block]:
    """The blocks of the smallest element that covers all text outside links."""
    paths = [b.around for b in varying if not b.linked] or [b.around for b in varying]
    shared = os.path.commonprefix([[id(e) for e in p] for p in paths])
    return [b for b in varying if [id(e) for e in b.around[:len(shared)]] == shared]


def _template(trees: list[Node], texts: list[list[Block]], pages: list[int], least: int, share: float) -> dict[int, set[int]]:
    """The numbers of the template blocks of each page: those that ``share`` of at least ``least`` different texts have in one place."""
    different: dict[tuple, int] = {}
    for i in pages:
        if plain := tuple(b.text for b in texts[i] if not b.linked):
            different.setdefault(plain, i)
    if len(different) < least:
        return {}
    places: dict[int, list[tuple]] = {}
    for i in pages:
        pairs: dict[int, int] = {}
        match([trees[min(different.values())]], [trees[i]], pairs)
        places[i] = [(pairs.get(id(b.around[-1])), b.text) for b in texts[i]]
    seen = Counter(place for i in different.values() for place in set(places[i]) if place[0] is not None)
    constant = {place for place, n in seen.items() if n >= share * len(different)}
    return {i: {n for n, place in enumerate(at) if place in constant} for i, at in places.items()}


def extract(pages: list[str | None]) -> list[str]:
    """The main text of each page, given pages of one host."""
    trees = [parse(p) for p in pages]
    blocks = [_blocks(t) for t in trees]
    articles = [_marked(own) for own in blocks]
    texts = [article or own for article, own in zip(articles, blocks)]
    template = (_template(trees, texts, [i for i, a in enumerate(articles) if a], ARTICLES, 1)
                | _template(trees, texts, [i for i, a in enumerate(articles) if not a], 4, TEMPLATE_SHARE))
    out = []
    for i, own in enumerate(texts):
        constant = template.get(i, set())
        plain = {n: len(b.text) for n, b in enumerate(own) if not b.linked}
        if 2 * sum(plain.get(n, 0) for n in constant) > sum(plain.values()):
            # Most of the text is no template: the pages share one article and differ in a counter or a date.
            constant = set() if articles[i] else constant - plain.keys()
        varying = [b for n, b in enumerate(own) if n not in constant]
        out.append("\n".join(b.text for b in (varying if articles[i] else _region(varying))))
    return out


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``."""
    hosted = pages.select("page_id", "url", F.col("html").cast("string")).withColumn("host", parts("url")["host"])
    counts = stored(hosted.groupBy(F.col("host").alias("h")).agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("groups")), "hosts")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        texts = extract([h if isinstance(h, str) else None for h in rows.html])
        return pd.DataFrame({"page_id": rows.page_id, "url": rows.url, "text": texts, "n_chars": [len(t) for t in texts]})

    grouped = (python_ready(hosted).join(counts, F.coalesce("host", F.lit("")) == F.coalesce("h", F.lit("")))
               .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.col("groups"))))
    return grouped.select("host", "part", "page_id", "url", "html").groupBy("host", "part").applyInPandas(
        run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_texts(table(spark, folder, "pages"))
