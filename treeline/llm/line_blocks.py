"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block of the page; menus, notices and
other furniture leave blank lines behind. The lengths of the lines are summed
over a sliding window. Where the sum surges from nothing the main text begins,
where it dives back to nothing it ends, and the text between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# Characters of text that a stretch needs.
MIN_CHARS = 80
# How much more a character weighs inside an article.
ARTICLE_WEIGHT = 4
# Weight a stretch needs, as a share of all text on the other side of the article's edge.
SIDE_SHARE = 0.1
# Share of a line's characters in links from which on it is a link and nothing else.
LINK_SHARE = 0.9

# One piece of markup, up to the end of the page if it is never closed. Quotes in a
# tag count only after an equals sign. Nothing is read twice, however broken it is.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S,
)
# Elements left out with all they hold. The first ones hold code or plain characters,
# so without an end tag they reach to the end of the page.
CODE = frozenset("script style textarea title iframe".split())
SKIPPED = CODE | frozenset("noscript template svg select button object".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
# Tags that hold no main text, however long they are.
NEVER_TEXT = frozenset("nav footer menu dialog".split())
ATTRIBUTE = re.compile(r"([^\s=/]++)\s*+(?:=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S*+)))?+")
NAMING = frozenset(("class", "id", "role"))
# Names in class, id or role that mark page furniture, alone or as the first or last
# part of a longer name such as cookie-banner or commentList.
MARKED_PART = (
    r"ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
PARTLY_MARKED = re.compile(MARKED_PART, re.I)
# The same, and names that also occur in those of main text, such as entry-header.
MARKED = re.compile(rf"{MARKED_PART}|complementary|contentinfo|(?:site-|page-)?header|masthead|search", re.I)
PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
# Parts of names that say what an element has or lacks, not what it is.
DESCRIBING = frozenset("has is no with without hide show".split())
ARTICLE = frozenset(("article", "main"))
# An article with a smaller share of the page's text is a teaser or a comment.
ARTICLE_SHARE = 0.25


class Tag(NamedTuple):
    """A piece of markup; without a name if only its extent matters."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str


def _tags(html: str) -> list[Tag]:
    """The page's markup in order; skipped elements are one piece with what they hold."""
    tags, at = [], 0
    unclosed: set[str] = set()
    while found := MARKUP.search(html, at):
        at = found.end()
        name, closing, attributes = (found[2] or "").lower(), bool(found[1]), found[3] or ""
        if name in SKIPPED:
            if not closing and name not in unclosed and not (name == "svg" and attributes.endswith("/")):
                end = re.compile(rf"</{name}(?![^\s/>])[^>]*+>?", re.I).search(html, at)
                if end:
                    at = end.end()
                elif name in CODE:
                    at = len(html)
                else:
                    unclosed.add(name)
            name = ""
        tags.append(Tag(found.start(), at, closing, name, attributes))
    return tags


def _marks_furniture(name: str) -> bool:
    if MARKED.fullmatch(name):
        return True
    parts = [part for part in PARTS.split(name) if part]
    return (
        len(parts) > 1 and DESCRIBING.isdisjoint(part.lower() for part in parts)
        and any(PARTLY_MARKED.fullmatch(part) for part in (parts[0], parts[-1]))
    )


def _is_marked(attributes: str) -> bool:
    return any(
        _marks_furniture(name)
        for key, *values in ATTRIBUTE.findall(attributes) if key.lower() in NAMING for name in "".join(values).split()
    )


def _furniture(html: str, tags: list[Tag]) -> dict[int, int]:
    """The tags that open a piece of furniture, each with the tag that ends it.

    An element that holds the article, or most of the text outside links, is a
    wrapper of the page whatever it is called.
    """
    open_tags: list[int] = []
    count: Counter[str] = Counter()
    ends: dict[int, int] = {}
    before = [0]  # characters outside links in front of each tag
    in_link = False
    at = 0
    for i, tag in enumerate(tags):
        before.append(before[-1] + (0 if in_link else len(html[at : tag.start].strip())))
        at, name = tag.end, tag.name
        if name == "a":
            in_link = not tag.closing
        if not name or name in INLINE or name in VOID:
            continue
        if not tag.closing:
            # Paragraphs end where another block begins, list items where the next does.
            for implied in ("p", "li") if name == "li" else ("p",):
                if open_tags and tags[open_tags[-1]].name == implied:
                    ends[open_tags.pop()] = i
                    count[implied] -= 1
            open_tags.append(i)
            count[name] += 1
        elif count[name]:
            closed = ""
            while closed != name:
                ends[open_tags[-1]] = i
                closed = tags[open_tags.pop()].name
                count[closed] -= 1
    ends.update(dict.fromkeys(open_tags, len(tags)))
    total = before[-1] + (0 if in_link else len(html[at:].strip()))
    before = [*before[1:], total]

    size = {i: before[end] - before[i] for i, end in ends.items()}
    article = max((i for i in ends if tags[i].name in ARTICLE), key=lambda i: (size[i], -i), default=-1)
    if article >= 0 and size[article] < ARTICLE_SHARE * total:
        article = -1
    out = {}
    for i, end in ends.items():
        name = tags[i].name
        if name in ARTICLE or name in ("body", "html") or i < article < end:
            continue
        if name in NEVER_TEXT or (2 * size[i] <= total and (name in FURNITURE or _is_marked(tags[i].attributes))):
            out[i] = end
    return out


def _lines(html: str) -> list[tuple[str, int, int]]:
    """(text, characters inside links, article level) of each block in order.

    Furniture becomes as many blank lines as the window is long.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    linked = articles = 0
    in_link = False
    at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        lines.append((text, linked, articles))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            if in_link:
                linked += len(text.strip())

    tags = _tags(html)
    furniture = _furniture(html, tags)
    skip_to = -1  # the tag that ends the outermost piece of furniture
    for i, tag in enumerate(tags):
        if i > skip_to:
            take(html[at : tag.start])
        at, name, closing = tag.end, tag.name, tag.closing
        # Furniture left open ends with the element around it, whose end still counts.
        if i < skip_to or not name:
            continue
        if name == "a":
            in_link = not closing
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        end_block()
        if name in ARTICLE:
            articles = max(0, articles + (-1 if closing else 1))
        elif i in furniture and not (name == "header" and articles):
            skip_to = furniture[i]
            in_link = False
            lines.extend([("", 0, articles)] * WINDOW)
    if skip_to < len(tags):
        take(html[at:])
    end_block()
    return lines


def _link_lists(lines: list[tuple[str, int, int]]) -> set[int]:
    """The lines that are links alone, where at least ``WINDOW`` of them follow each other.

    A text of nothing but links has none, as they are all it says.
    """
    texts = [i for i, (text, _, _) in enumerate(lines) if text]
    out: set[int] = set()
    for alone, row in groupby(texts, lambda i: lines[i][1] >= LINK_SHARE * len(lines[i][0])):
        row = list(row)
        if alone and len(row) >= WINDOW:
            out.update(row)
    return out if len(out) < len(texts) else set()


def _stretches(lines: list[tuple[str, int, int]]) -> list[tuple[int, bool, list[str]]]:
    """(weight, whether in an article, texts) of each stretch between a surge and a dive.

    Link text weighs nothing outside articles, nor in an article's lists of links,
    which are left out. A stretch ends where an article begins or ends.
    """
    out = []
    for inside, run in groupby(lines, lambda line: line[2] > 0):
        run = list(run)
        if inside:
            lists = _link_lists(run)
            run = [("", 0, level) if i in lists else (text, linked, level) for i, (text, linked, level) in enumerate(run)]
        weights = [ARTICLE_WEIGHT * len(text) if inside else max(0, len(text) - 2 * linked) for text, linked, _ in run]
        start = None
        for i in range(len(run) + 1):
            total = sum(weights[i : i + WINDOW])
            if total and start is None:
                start = i
            elif not total and start is not None:
                out.append((sum(weights[start:i]), inside, [text for text, _, _ in run[start:i] if text]))
                start = None
    return out


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if it has none.

    A stretch needs the weight of ``MIN_CHARS`` characters. Where a page has text
    both in and outside articles, it also needs ``SIDE_SHARE`` of the weight on the
    other side, so neither a teaser nor a remark beside the article counts. If no
    stretch is heavy enough, the heaviest stays. Short ones between kept stretches
    or right after them belong to the text, as do all short ones of a kept article.
    """
    stretches = _stretches(_lines(html or ""))
    if not stretches:
        return ""
    sides = {side: sum(weight for weight, inside, _ in stretches if inside == side) for side in (True, False)}
    heavy = [i for i, (weight, inside, _) in enumerate(stretches) if weight >= max(MIN_CHARS, SIDE_SHARE * sides[not inside])]
    heavy = heavy or [max(range(len(stretches)), key=lambda i: stretches[i][0])]
    kept_sides = {stretches[i][1] for i in heavy}
    kept = set(heavy)
    for i, (_, inside, _) in enumerate(stretches):
        if inside in kept_sides and (inside or heavy[0] < i < heavy[-1] or i - 1 in heavy):
            kept.add(i)
    return "\n".join(text for i in sorted(kept) for text in stretches[i][2])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A null or empty page has an empty text. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    out = pages.select("page_id", "url", text_of("html").alias("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("bigint"))
