"""Extract the main text of web pages by comparing each page with its neighbours.

Pages of a host are sorted by URL path, so that neighbours come from the same part of
the site and share its menus, notices and footers.  The text lines of a page are aligned
by a longest common subsequence with those of the nearest page before it that is no near
copy of it, or else the nearest after it, and shared lines go.  Two things bound this:

* Shared lines come back if they stand in what the page itself marks as its article, for
  articles may have a heading or a sentence in common.  The mark also decides alone where
  there is no page to compare with.
* Elements that are no text of the page (menus, forms, scripts, adverts, comments and the
  like, by tag or class) go everywhere, shared or not.  Wrappers that hold an article stay,
  whatever their class.

The pages of a large host are dealt into groups of some thousands by a hash of their URL, and
pages are compared within their group, so results do not depend on how Spark deals out the rows.
Null counts as an empty page; pages without a host are compared with none.  Equal rows have
equal texts.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import small_side
from tallyspark.session import materialize

#: A comment, or a tag with its attributes; either may be cut off at the end of the page.  Only
#: right after an equals sign does a quote begin a value, which may hold a `>`.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg"}
NO_TEXT = RAW | set("head nav header footer aside form button select menu dialog".split())
WRAPPERS = {"form", "header"}  # of these, some hold the whole page
NO_TEXT_CLASS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|menu|nav\w*|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored",
    re.I,
)
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])([^\s=/"']++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++))""")
#: Start tags that end an open paragraph.
ENDS_P = set("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split())


GROUP = 2000  # pages of a host that are compared with each other


class Line(NamedTuple):
    text: str
    in_article: bool


class Skipped(NamedTuple):
    place: int  # among the open elements
    size: int  # lines before it
    before: list[str]  # text before it in its line
    final: bool  # whether it goes even if it holds an article


def no_text(attributes: str) -> bool:
    """Whether a class, id or role says that an element is no text of the page."""
    return any(
        name.lower() in ("class", "id", "role") and any(map(NO_TEXT_CLASS.fullmatch, "".join(values).split()))
        for name, *values in ATTRIBUTE.findall(attributes)
    )


def lines(page: str | None) -> list[Line]:
    """The text blocks of a page, without elements that are no text of it."""
    page = page or ""
    found: list[Line] = []
    held: list[str] = []
    elements: list[str] = []  # open ones; inline ones only within skipped ones
    places: dict[str, list[int]] = defaultdict(list)  # of each tag among them
    skipped: list[Skipped] = []
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            found.append(Line(text, bool(places["article"] or places["main"])))
        held.clear()

    def end(place: int) -> None:
        """End the open elements from a place on."""
        close()
        while skipped and skipped[-1].place >= place:
            last = skipped.pop()
            del found[last.size :]
            held[:] = last.before
            if last.place > place:
                close()
        while len(elements) > place:
            places[elements.pop()].pop()

    while match := MARKUP.search(page, at):
        held.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag, inline = match[2].lower(), match[2].lower() in INLINE
        if match[1]:
            if not inline:
                close()
            if places[tag]:
                end(places[tag][-1])
                if not inline:
                    close()
            continue
        if tag in ENDS_P and places["p"]:
            end(places["p"][-1])
        if tag == "li" and places["li"] and places["li"][-1] > max(places[k][-1] if places[k] else -1 for k in ("ul", "ol", "menu")):
            end(places["li"][-1])
        if tag == "body" and places["head"]:
            end(places["head"][-1])
        if not inline:
            close()
        elif tag == "br":
            held.append(" ")
        if tag in VOID:
            continue
        if tag in RAW:  # its content is no markup
            last = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = last.end() if last else len(page)
            continue
        final = bool(skipped) and skipped[-1].final
        if tag in ("article", "main"):
            if skipped and not final and not no_text(match[3]):
                for wrapper in reversed(skipped):
                    if text := " ".join(html.unescape("".join(wrapper.before)).split()):
                        found.insert(wrapper.size, Line(text, False))
                skipped.clear()
        elif not final and tag not in ("html", "body") and (tag in NO_TEXT or no_text(match[3])):
            skipped.append(Skipped(len(elements), len(found), held[:], tag in NO_TEXT - WRAPPERS))
            held.clear()
        if skipped or not inline:
            places[tag].append(len(elements))
            elements.append(tag)
    held.append(page[at:])
    end(0)
    close()
    return found


def shared(one: list[Line], other: list[Line]) -> set[int]:
    """Places in `one` of a longest common subsequence of lines with `other`."""
    places: dict[str, list[int]] = {}
    for k, line in enumerate(other):
        places.setdefault(line.text, []).append(k)
    ends: list[int] = []  # least last place in `other` of a common run of each length
    tails: list[tuple] = []  # that run, as (place in `one`, run before)
    for k, line in enumerate(one):
        for place in reversed(places.get(line.text, [])):
            size = bisect_left(ends, place)
            run = (k, tails[size - 1] if size else None)
            ends[size : size + 1], tails[size : size + 1] = [place], [run]
    found, run = set(), tails[-1] if tails else None
    while run:
        found.add(run[0])
        run = run[1]
    return found


def near_copies(one: list[Line], other: list[Line]) -> bool:
    """Whether two pages have nearly the same text, so that their shared lines are no mark of the site."""
    if one == other:
        return True
    both = shared(one, other)
    if not both:
        return False
    for page, same in ((one, both), (other, shared(other, one))):
        if 5 * sum(len(page[k].text) for k in same) >= 4 * sum(len(line.text) for line in page):
            return True
    # Edited lines count as different above, but have most words in common.
    left, right = ({w for line in {*a} - {*b} for w in line.text.split()} for a, b in ((one, other), (other, one)))
    return 2 * len(left & right) > len(left | right)


def main_text(page: list[Line], other: list[Line] | None) -> str:
    """The lines that `other`, a page of the same site, does not share, and those of the article."""
    if other is None or near_copies(page, other):
        marked = any(line.in_article for line in page)
        return "\n".join(line.text for line in page if line.in_article or not marked)
    gone = shared(page, other)
    return "\n".join(line.text for k, line in enumerate(page) if line.in_article or k not in gone)


def texts(pages: Iterable[tuple]) -> Iterator[tuple]:
    """(id, url, text) of sorted pages, given as (id, url, site, lines); pages of one site are compared."""
    before, other, waiting = (None, None, None, []), None, []
    for page in pages:
        if not page[3]:
            yield page[0], page[1], ""
            continue
        if not page[2] or page[2] != before[2]:
            yield from ((p[0], p[1], main_text(p[3], None)) for p in waiting)
            other, waiting = None, []
        elif not near_copies(page[3], before[3]):
            other = before[3]
            yield from ((p[0], p[1], main_text(p[3], page[3])) for p in waiting)
            waiting = []
        elif page[3] == before[3]:
            page = (*page[:3], before[3])  # equal pages are held once
        if other is None:
            waiting.append(page)
        else:
            yield page[0], page[1], main_text(page[3], other)
        before = page
    yield from ((p[0], p[1], main_text(p[3], None)) for p in waiting)


def extract(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Table (id, url, text): the main text of every page."""
    address = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    url = F.col(url_column)
    rows = pages.select(
        F.col(id_column).alias("id"), url.alias("url"), F.col(html_column).alias("html"),
        F.lower(F.regexp_extract(url, address, 1)).alias("host"), F.regexp_extract(url, address, 2).alias("path"),
    )
    # At most one host for every `GROUP` pages, so pages need not be shuffled to meet them.
    large = materialize(rows.groupBy("host").agg(F.ceil(F.count("*") / GROUP).alias("groups")).where("groups > 1"))
    dealt = rows.join(small_side(large)(large), "host", "left").withColumn("part", F.pmod(F.xxhash64("url", "id"), F.coalesce("groups", F.lit(1))))
    site = F.when(F.col("host") != "", F.concat_ws(" ", "host", "part"))
    near = dealt.withColumn("site", site).repartition("host", "part")
    near = near.sortWithinPartitions("site", "part", "path", "url", "id", F.xxhash64("html"))

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parsed = ((row.id, row.url, row.site, lines(row.html)) for frame in frames for row in frame.itertuples(index=False))
        found = texts(parsed)
        while out := list(islice(found, 1000)):
            yield pd.DataFrame(out, columns=["id", "url", "text"])

    kind = dict(rows.dtypes)["id"]
    return near.select("id", "url", "site", "html").mapInPandas(extracted, f"id {kind}, url string, text string")
