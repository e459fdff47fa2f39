"""Extract the main text of web pages with wrappers inferred for each host.

A page is read as a stream of text blocks, each known by the elements around it. The streams
of a host's pages are aligned one after the other into one union-free regular expression,
the wrapper: blocks that follow each other repeatedly become a repeated group, a block that
some pages lack becomes optional, and where texts differ the wrapper has a slot. Slots and
optional blocks show where a host puts what changes from page to page, and the innermost element
around all of it is the article. Tasks align the pages that they read; then the few partial wrappers of
each host are aligned in the same way.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.common import in_batches, rows, write_once
from feedmerge.llm.urls import host_and_path

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^<>])*+)>"  # quotes count after = only
    r"|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that can hold a part of a page, and those that begin a new block of text.
CONTAINERS = frozenset("body main article section div nav header footer aside form td".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html"
    " legend li ol p pre summary table tbody tfoot th thead title tr ul".split()
)

#: Elements that may lack an end tag: they end where one of these begins, or where what is around them ends.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "tr": {"tr"}} | dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(("td", "th"), {"td", "th", "tr"})

#: Elements, and words in class names, ids and roles, that mark what isn't the article. Names
#: like "has-sidebar" describe what is around the article.
BOILERPLATE = frozenset("head title nav footer aside form header".split())
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])"
    r"(?:ads?|adsby\w*|advert\w*|banner|breadcrumbs?|comment\w*|complementary|consent|contentinfo|cookies?|dialog|disqus|footer"
    r"|gdpr|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|recommended|related|respond|search"
    r"|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|topbar)(?:$|[\s_-])",
    re.I,
)
#: Names that say what an article is about, such as "category-social".
TOPIC_NAME = re.compile(r"(?:^|(?<=\s))(?:category|cat|tag|topic)[_-]\S+", re.I)
HEADER_NAME = re.compile(r"(?:^|\s)(?:site|page|top)?[_-]?header(?:$|\s)", re.I)

#: Longest group of blocks whose repetition is recognized.
GROUP_BLOCKS = 6

#: Where ``main`` elements hold more than this share of the changing text, what is outside them isn't the article.
MAIN_SHARE = 0.5


def text_blocks(html: str) -> Iterator[tuple[str, str, str]]:
    """(path, tag, text) of the blocks of text that aren't boilerplate by their element.

    ``path`` names the containers around a block. White space is single and trimmed.
    """
    path, tag, pending = [], "", []
    skipped: list[str] = []  # the boilerplate element being skipped, and what is open inside it
    at = 0

    def block() -> Iterator[tuple[str, str, str]]:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            yield "/".join(path), tag, text

    for markup in MARKUP.finditer(html):
        if not skipped:
            pending.append(html[at : markup.start()])
        at = markup.end()
        closes, name, attributes = markup[2], (markup[3] or "").lower(), markup[4]
        if not name:
            continue
        if skipped and name in BLOCKS and name != "hr":
            if closes and name in skipped:
                del skipped[len(skipped) - 1 - skipped[::-1].index(name) :]
                continue
            if closes and (name in path or skipped[0] in ENDED_BY):
                skipped.clear()
            elif not closes:
                if name in ENDED_BY.get(skipped[-1], ()):
                    skipped.pop()
                if skipped:
                    skipped.append(name)
        if skipped:
            continue
        if name == "br":
            pending.append(" ")
        elif name in BLOCKS:
            yield from block()
            tag = "" if closes else name
            if closes:
                if name in path:
                    del path[len(path) - 1 - path[::-1].index(name) :]
                continue
            named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""
            named = TOPIC_NAME.sub("", named)
            page_header = (name == "header" or HEADER_NAME.search(named)) and "article" not in path and "main" not in path
            by_name = named and name not in ("html", "body", "main", "hr") and BOILERPLATE_NAME.search(named)
            if page_header or by_name or name in BOILERPLATE and name != "header":
                skipped = [name]
            elif name in CONTAINERS:
                path.append(name)
    if not skipped:
        pending.append(html[at:])
        yield from block()


class Part(NamedTuple):
    """A group of blocks in a wrapper. ``text`` is the hash of what it says on every page, or
    None for a slot; ``chars`` is how much text it held in all pages."""

    blocks: tuple[str, ...]
    repeated: bool
    optional: bool
    text: int | None
    chars: int


def page_wrapper(html: str) -> list[Part]:
    """A page as a wrapper of its own, with repeated groups folded."""
    stream = [(f"{path} {tag}", text) for path, tag, text in text_blocks(html)]
    names = [name for name, _ in stream]
    parts, at = [], 0
    while at < len(stream):
        size, end = 1, at + 1
        for group in range(1, GROUP_BLOCKS + 1):
            stop = at + group
            while names[stop : stop + group] == names[at : at + group]:
                stop += group
            if stop > at + group:
                size, end = group, stop
                break
        said = "\n".join(text for _, text in stream[at:end])
        parts.append(Part(tuple(names[at : at + size]), end > at + size, False, xxhash.xxh64_intdigest(said), len(said)))
        at = end
    return parts


def align(one: list[Part], other: list[Part]) -> list[Part]:
    """The wrapper that matches all pages of both."""

    def both(a: Part, b: Part) -> Part:
        same = a.text if a.text == b.text else None
        return Part(a.blocks, a.repeated or b.repeated, a.optional or b.optional, same, a.chars + b.chars)

    left, right = [part.blocks for part in one], [part.blocks for part in other]
    if left == right:
        return list(map(both, one, other))
    merged = []
    for what, i, i_end, j, j_end in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if what == "equal":
            merged += map(both, one[i:i_end], other[j:j_end])
        else:
            merged += (part._replace(optional=True) for part in [*one[i:i_end], *other[j:j_end]])
    return merged


def article_path(wrapper: list[Part]) -> str:
    """Path of the innermost element around all text that changes from page to page, or around
    all text where pages don't differ; empty if no element is around all of it. An ``article``
    or ``main`` element is taken whole."""
    changing = [part for part in wrapper if part.text is None or part.optional] or wrapper
    places = [([block.split(" ")[0].split("/") for block in part.blocks], part.chars) for part in changing]
    in_main = [(paths, chars) for paths, chars in places if all("main" in path for path in paths)]
    if sum(chars for _, chars in in_main) > MAIN_SHARE * sum(chars for _, chars in places):
        places = in_main
    innermost = os.path.commonprefix([path for paths, _ in places for path in paths])
    whole = next((depth for depth, name in enumerate(innermost, 1) if name in ("article", "main")), len(innermost))
    return "/".join(innermost[:whole])


def article_text(html: str, path: str) -> str:
    """The blocks inside ``path``, or all if it is empty or the page has none there, joined by empty lines."""
    blocks = [(f"{around}/", text) for around, _, text in text_blocks(html)]
    inside = [text for around, text in blocks if path and around.startswith(f"{path}/")]
    return "\n\n".join(inside or [text for _, text in blocks])


def host_articles(pages: DataFrame) -> DataFrame:
    """(host, path): where each host of ``pages(host, html)`` puts the article."""
    schema = pa.schema([("host", pa.string()), ("wrapper", pa.string())])

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Part]] = {}
        for host, html in rows(batches):
            page = page_wrapper(html)
            wrappers[host] = align(wrappers[host], page) if host in wrappers else page
        yield from in_batches(((host, json.dumps(wrapper)) for host, wrapper in wrappers.items()), schema)

    def align_wrappers(partial: pd.DataFrame) -> pd.DataFrame:
        wrappers = ([Part(tuple(blocks), *rest) for blocks, *rest in json.loads(w)] for w in partial["wrapper"])
        return pd.DataFrame({"host": [partial["host"].iloc[0]], "path": [article_path(reduce(align, wrappers))]})

    partial = pages.select("host", "html").mapInArrow(align_pages, "host string, wrapper string")
    return partial.groupBy("host").applyInPandas(align_wrappers, "host string, path string")


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages(page_id, url, html)``.

    Other columns are ignored. Returns page_id, url, text: the article's blocks in page order,
    joined by an empty line, without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and comments. NULL and empty pages have empty text; pages without a
    host are taken to be one host's.
    """
    pages = pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    articles = write_once(host_articles(pages), "host_articles")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((page_id, url, article_text(html, path)) for page_id, url, html, path in rows(batches)), schema)

    return pages.join(articles, "host").select("page_id", "url", "html", "path").mapInArrow(
        extract, "page_id long, url string, text string"
    )
