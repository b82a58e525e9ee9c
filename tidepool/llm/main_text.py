"""Main text of web pages, found by agreement among the pages of a host.

Pages of one host mostly share a template.  Every page scores its containers
and votes for the path (tags with generalised classes) that holds its text;
the host's winning path then tells where the text of each of its pages is,
also where a page alone would mislead.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import sha1
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z_:][-\w:.]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements that begin and end a block of text.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
#: Elements that can be the container of a page's text.
CONTAINERS = {"article", "body", "div", "main", "section", "table", "tbody", "td", "tr"}
#: Elements that never hold main text.
DROPPED = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "option", "script", "select", "style", "svg",
           "template", "textarea", "title"}
#: Words of class names, ids and roles that mark what is not main text.
MARKS = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
         "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
         "notice", "notices", "popup", "promo", "related", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
         "subscribe", "toolbar", "widget"}
#: Start tags that end an open element of the second set, as end tags may be left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body"}
ENOUGH = 0.6  # share of a page's text that its container holds
LONGEST_PATH = 1000  # characters


def described(tag: str, attributes: str) -> tuple[str, bool]:
    """The tag with its classes, digits generalised, and whether the element is not main text."""
    found = {name.lower(): a or b or c or "" for name, a, b, c in ATTRIBUTE.findall(attributes)} if "=" in attributes or "hidden" in attributes else {}
    names = found.get("class", "").lower().split()
    words = {word for name in [*names, found.get("id", "").lower(), found.get("role", "").lower()]
             if not name.startswith(("has-", "no-", "with-", "without-")) for word in re.split(r"[^a-z]+", name)}
    hidden = "hidden" in found or "display:none" in found.get("style", "").replace(" ", "").lower()
    path = ".".join([tag, *sorted({re.sub(r"\d+", "#", name) for name in names})])
    return path, tag not in ("html", "body") and (tag in DROPPED or hidden or bool(words & MARKS))


class Container(NamedTuple):
    tag: str
    path: str     # of a deep container, a digest
    parent: int   # its number, smaller than the own one; -1 if there is none


Block = tuple[str, int, bool]


def blocks(page: str) -> tuple[list[Block], list[Container]]:
    """Blocks of text outside of dropped elements, in page order, each with the
    number of its container and whether it is the page's headline; and all
    containers."""
    found, words, containers = [], [], []
    open_: list[tuple[str, bool, bool]] = []  # tag, dropped, within the headline
    around = [-1]
    at = 0

    def flush() -> None:
        if text := " ".join(html.unescape("".join(words)).split()):
            found.append((text, around[-1], bool(open_) and open_[-1][2]))
        words.clear()

    def close(depth: int) -> None:
        if any(tag in BLOCKS for tag, *_ in open_[depth:]):
            flush()
        del open_[depth:], around[depth + 1:]

    def reach(tags: set[str], until: set[str]) -> int | None:
        for depth in range(len(open_) - 1, -1, -1):
            if open_[depth][0] in tags:
                return depth
            if open_[depth][0] in until:
                return None
        return None

    while match := TAG.search(page, at):
        if not (open_ and open_[-1][1]):
            words.append(page[at:match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if (depth := reach({tag}, set())) is not None:
                close(depth)
            continue
        if tag in BLOCKS:
            if (depth := reach({"p"}, SCOPES)) is not None:
                close(depth)
            if (depth := reach(ENDED_BY.get(tag, set()), SCOPES)) is not None:
                close(depth)
            flush()
        elif tag in ENDED_BY:
            if (depth := reach(ENDED_BY[tag], SCOPES)) is not None:
                close(depth)
            words.append(" ")
        elif tag == "br":
            words.append(" ")
        if tag in VOID:
            continue
        path, dropped = described(tag, match[3])
        inside = bool(open_) and open_[-1][1]
        if tag == "header":  # a page's header, not that of its article
            dropped = dropped or reach({"article", "main"}, set()) is None
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        open_.append((tag, inside or dropped, tag == "h1" or bool(open_) and open_[-1][2]))
        if tag in CONTAINERS:
            outer = around[-1]
            path = f"{containers[outer].path}>{path}" if outer >= 0 else path
            containers.append(Container(tag, path if len(path) <= LONGEST_PATH else sha1(path.encode()).hexdigest(), outer))
            around.append(len(containers) - 1)
        else:
            around.append(around[-1])
    if not (open_ and open_[-1][1]):
        words.append(page[at:])
    flush()
    return found, containers


def chain(container: int, containers: list[Container]) -> list[int]:
    """The container and those around it, outermost first."""
    outer = []
    while container >= 0:
        outer.append(container)
        container = containers[container].parent
    return outer[::-1]


def within(wanted: str, found: list[Block], containers: list[Container]) -> list[str]:
    """Texts of the blocks in containers of that path."""
    inside = [False]  # for blocks without a container, which have number -1
    for container in containers:
        inside.insert(len(inside) - 1, container.path == wanted or inside[container.parent])
    return [text for text, container, _ in found if inside[container]]


def best_container(found: list[Block], containers: list[Container]) -> str:
    """Path of the container that holds a page's whole article.

    The innermost container with most of the text may lack the headline or the
    lead.  So it widens to the article or main element around it or, without
    one, to the container that also holds the headline."""
    held = [0] * len(containers)
    for text, container, _ in found:
        if container >= 0:
            held[container] += len(text)
    for number in range(len(containers) - 1, 0, -1):
        if containers[number].parent >= 0:
            held[containers[number].parent] += held[number]
    whole = sum(len(text) for text, *_ in found)
    best = max((number for number, size in enumerate(held) if size and size >= ENOUGH * whole), default=None)
    if best is None:
        return ""
    outer = chain(best, containers)
    for tag in ("article", "main"):
        if around := [number for number in outer if containers[number].tag == tag]:
            return containers[around[0]].path
    headline = next((set(chain(container, containers)) for _, container, heading in found if heading), set(outer))
    return containers[max(headline.intersection(outer), default=best)].path


def host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by an empty line.  Null and empty pages, and pages with
    nothing but menus and the like, have an empty text.  Pages without a usable
    url vote as one host; a page that lacks its host's path uses its own best
    container.  Repeated rows keep their rows; other columns are ignored."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "path": [best_container(*blocks(page)) for page in batch["html"]]})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page, path in zip(batch["html"], batch["path"]):
                found = blocks(page or "")
                texts.append("\n\n".join(within(path, *found) or within(best_container(*found), *found) or [text for text, *_ in found[0]]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    pages = pages.select(F.col("page_id").cast("string"), "url", "html", host().alias("host"))
    votes = pages.where("html <> ''").select("host", "html").mapInPandas(vote, "host string, path string")
    agreed = (votes.where("path <> ''").groupBy("host", "path").agg(F.count("*").alias("votes"))
              .groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")))
    found = pages.join(agreed, "host", "left").select("page_id", "url", "html", "path").mapInPandas(extract, "page_id string, url string, text string")
    return found.withColumn("page_id", F.col("page_id").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
