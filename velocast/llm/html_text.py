"""The main text of a web page as its best-scoring contiguous region.

A page is read as a row of words and tags. Words score positive and tags
negative, by weights learned from pages that mark their article. The region with
the highest sum, found in one scan, is the main text.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>?",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset("br td th img".split())
ASIDES = frozenset("nav aside footer form head button select iframe svg dialog menu".split())
"""Elements that are never part of an article."""

WRAPPERS = frozenset("html body main article".split())
"""Elements that are never left out, whatever their classes say."""

MAIN_PARTS = frozenset(("main", "article"))

ASIDE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"subscribe|comments?|replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social|related|"
    r"recommended|login|search)(?=$|[\s_-])"
)
"""Classes and ids of elements that are never part of an article."""

NAMED = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
MARKED = "<article"
LABELLED_PAGES = 500
"""Pages with a marked article from which the weights are learned."""

INSIDE_COST = 0.01
"""What a tag costs at least, and one that mostly stands inside articles; a word brings 1."""

ODDS_COST = 20.0
"""What a tag costs for each natural logarithm of its odds to stand outside articles."""

UNSEEN = 0.01
"""How often every tag counts as seen inside and outside, besides the real counts."""


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """The page as (tag, "") and ("", text). Comments, scripts, styles and
    elements that are never part of an article are left out; of the latter stays
    the name with a slash behind it. So does that of the site's header, the first one
    that stands outside the article; a header inside belongs to the text."""
    found, at, inside, site_header = [], 0, 0, False
    for token in TOKEN.finditer(page):
        if token.start() > at:
            found.append(("", page[at : token.start()], False))
        at = token.end()
        if token["name"]:
            name = token["name"].lower()
            aside = name in ASIDES or any(ASIDE_NAMES.search(n.strip("\"'")) for n in NAMED.findall(token["attributes"] or ""))
            if name in MAIN_PARTS:
                inside += -1 if token["end"] else 1
            elif name == "header" and not token["end"] and not inside and not site_header:
                aside = site_header = True
            found.append((token["end"] + name, "", aside and name not in WRAPPERS and not token["end"]))
    if at < len(page):
        found.append(("", page[at:], False))
    skipped = 0
    ends = _ends(found)
    for place, (tag, text, _) in enumerate(found):
        if place < skipped:
            continue
        if place in ends:
            skipped = ends[place] + 1
            yield f"{tag}/", ""
        else:
            yield tag, text


def _ends(found: list[tuple[str, str, bool]]) -> dict[int, int]:
    """Where the elements end that are left out. One that is never closed stays,
    and so does one around the main part of the page: the main element, the first
    or longest article or, on a page without articles, most words."""
    open_tags: dict[str, list[int]] = {}
    ends, articles = {}, {}
    for place, (tag, _, _) in enumerate(found):
        if tag.startswith("/"):
            begun = open_tags.get(tag[1:])
            if begun:
                begin = begun.pop()
                if found[begin][2]:
                    ends[begin] = place
                elif tag == "/article":
                    articles[begin] = place
        elif tag:
            open_tags.setdefault(tag, []).append(place)
    if not ends:
        return ends
    articles |= dict.fromkeys(open_tags.get("article", []), len(found))
    words = list(accumulate((len(text.split()) for _, text, _ in found), initial=0))
    # Comments and teasers are often articles too, so not every article counts.
    main = [place for place, (tag, _, _) in enumerate(found) if tag == "main"]
    if articles:
        main += [min(articles), max(articles, key=lambda place: words[articles[place]] - words[place])]
    main.sort()

    def stays(begin: int, end: int) -> bool:
        if bisect(main, begin) < bisect(main, end):
            return True
        wraps = not articles and found[begin][0] not in ASIDES - {"form"}
        return wraps and 2 * (words[end] - words[begin]) > words[-1]

    return {begin: end for begin, end in ends.items() if not stays(begin, end)}


def learn_costs(pages: list[str]) -> dict[str, float]:
    """What each tag costs, by how often it stands inside and outside the articles
    of all pages. Outside, only tags next to words count, and those of the article
    itself: a tag that just wraps the page tells nothing."""
    inside, outside = Counter(), Counter()
    for page in pages:
        depth, words, last = 0, 0, ""
        for tag, text in tokens(page):
            if text:
                words += len(text.split())
                continue
            near = [name for name in (last, tag) if name and name.strip("/") != "article"]
            if depth:
                inside.update(near)
            elif words:
                outside.update(near)
            if tag == "/article":
                depth = max(depth - 1, 0)
            if tag in ("article", "/article"):
                (inside if depth else outside)[tag] += 2
            if tag == "article":
                depth += 1
            words, last = 0, tag
    return {
        tag: max(ODDS_COST * math.log((outside[tag] + UNSEEN) / (inside[tag] + UNSEEN)), INSIDE_COST)
        for tag in inside.keys() | outside.keys()
        if not tag.endswith("/")
    }


def main_text(page: str, costs: dict[str, float]) -> str:
    """The blocks of the best region, one to a line. White space inside a block
    becomes one space; character references are decoded."""
    row = [(tag, html.unescape(text)) for tag, text in tokens(page)]
    total = best = low = 0.0
    begin = first = last = 0
    for place, (tag, text) in enumerate(row):
        if not tag.endswith("/"):
            total += -costs.get(tag, 1.0) if tag else len(text.split())
        if total < low:
            low, begin = total, place + 1
        if total - low > best:
            best, first, last = total - low, begin, place + 1
    blocks, block = [], []
    for tag, text in row[first:last]:
        name = tag.strip("/")
        if name in BLOCKS:
            blocks.append("".join(block))
            block = []
        else:
            block.append(" " if name in SPACES else text)
    blocks.append("".join(block))
    return "\n".join(line for line in (" ".join(block.split()) for block in blocks) if line)


def extract_text(pages: DataFrame, labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """The main text of every page.

    Returns one row per input row: page_id, url, text (empty if there is none)
    and n_chars. The weights are learned from at most ``labelled_pages`` pages
    that mark their article, those whose hashed ids are smallest; only their ids
    are compared, so no task sends more than its own part of them to the driver.
    Without such pages every tag costs as much as a word brings.

    Null and empty pages have an empty text. Repeated rows and null ids are kept.
    """
    marked = pages.where(F.contains("html", F.lit(MARKED)) & F.col("page_id").isNotNull())
    picked = marked.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(labelled_pages)
    sample = marked.join(F.broadcast(picked), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    costs = learn_costs([row.html for row in sample.collect()])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", costs) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
