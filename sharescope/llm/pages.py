"""Main text of web pages, by containers that the pages of a host agree on.

Every page's containers are scored by the running text that they hold. A
container is known by its path of tags and classes, without numbers, so that
pages made from one template share it. The pages of a host vote with their
scores, and the winning paths are looked for in every page of the host; a page
that has none of them falls back to its own best container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import settled

# Elements whose content is never article text.
DROPPED = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe svg math canvas "
    "object audio video menu dialog".split()
)
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Opening one of these closes an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
CONTAINERS = frozenset("article body div main section td".split())
# Words of class names, ids and roles that mark page furniture.
FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios consent "
    "cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices alert modal popup "
    "pagination pager promo promoted promotion related recommended reply replies respond share sharing shares sidebar "
    "social sponsor sponsored subscribe subscription toolbar widget contentinfo complementary search".split()
)
# First and last words of names that tell of a page's state or kind, as in has-sidebar, no-comments or search-page.
STATES = frozenset("has have no not with without is hide show".split())
KINDS = frozenset("page layout template body enabled disabled open closed".split())
# Elements of running text, whose names tell of their content: a price of a share isn't a share button.
WORDING = (INLINE - {"a"}) | frozenset("h1 h2 h3 h4 h5 h6".split())
# Paths that a host's vote can choose.
WINNERS = 3

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|</?[a-zA-Z][^>]*(?:>|\Z)", re.S)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WHITE = re.compile(r"\s+")


class Block:
    """A run of text between block boundaries, with the containers around it."""

    __slots__ = ("containers", "linked", "text")

    def __init__(self, text: str, linked: int, containers: tuple[int, ...]):
        self.text, self.linked, self.containers = text, linked, containers


def names_furniture(names: str) -> bool:
    """Whether one of the class names, ids or roles is that of page furniture."""
    for name in names.split():
        said = [w for w in re.split(r"[^a-z]+", name) if w]
        if not FURNITURE.isdisjoint(said) and said[0] not in STATES and said[-1] not in KINDS:
            return True
    return False


def page_blocks(html: str, spared: frozenset[int] = frozenset()) -> tuple[list[Block], list[str]]:
    """The blocks of a page outside furniture, and the path of each container.

    Unclosed, crossed and cut-off elements are closed as browsers do: an end tag
    closes the nearest open element of its name, and without one it is skipped.
    Headings and inline elements are never dropped for their names, except links.
    An element that only its names mark as furniture stays if it holds the page's
    main element or only article, or if nothing is left without such elements.
    ``spared`` has the places where elements that stay begin.
    """
    blocks: list[Block] = []
    paths: list[str] = ["body"]
    # Each open element: tag, whether its content is dropped, its container's number.
    stack: list[tuple[str, bool, int]] = [("", False, 0)]
    around: list[int] = [0]
    parts: list[str] = []
    linked, links, at = 0, 0, 0
    # Where open elements begin that their names mark as furniture, by their place in the stack; and all of them.
    named: dict[int, int] = {}
    marked: set[int] = set()
    # The marked elements around the first main element and the first article; none if it stands free.
    holders: dict[str, set[int]] = {}

    def flush() -> None:
        nonlocal linked
        text = _WHITE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append(Block(text, min(linked, len(text)), tuple(around)))
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        while len(stack) > depth:
            tag, _, own = stack.pop()
            named.pop(len(stack), None)
            if tag == "a":
                links -= 1
            if own:
                around.pop()

    while at < len(html):
        m = _TOKEN.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if text and not stack[-1][1]:
            parts.append(text)
            linked += len(text) * (links > 0)
        if not m:
            break
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            flush()
        elif tag == "br" or tag == "wbr":
            parts.append(" " if tag == "br" else "")
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
            continue
        if tag in ENDS_P:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p":
                    close(depth)
                    break
                if stack[depth][0] in CONTAINERS:
                    break
        if tag in VOID or m[3].endswith("/") and tag in ("svg", "path"):
            continue
        names = {k.lower(): (a or b or c or "").lower() for k, a, b, c in _NAMED.findall(m[3])} if m[3] else {}
        said = f"{names.get('class', '')} {names.get('id', '')} {names.get('role', '')}" if names and tag not in WORDING else ""
        # A paragraph is furniture only if one of its names is a listed word as a whole.
        by_name = not FURNITURE.isdisjoint(said.split()) if tag == "p" else names_furniture(said)
        furniture = tag in DROPPED or "hidden" in names or names.get("aria-hidden") == "true"
        # A header inside the article holds its title.
        if tag == "header" and any(paths[i].rpartition(">")[2].split(".")[0] in ("article", "main") for i in around) and not by_name:
            furniture = False
        if tag in ("article", "main"):
            # Comments can be articles too.
            if not by_name and (tag not in holders or not named):
                holders[tag] = set(named.values())
        elif by_name and tag not in ("body", "html") and at not in spared:
            if not furniture:
                named[len(stack)] = at
                marked.add(at)
            furniture = True
        own = 0
        if tag in CONTAINERS and tag != "body" and not stack[-1][1]:
            classes = ".".join(sorted({re.sub(r"\d+", "", c) for c in names.get("class", "").split()} - {""}))
            paths.append(f"{paths[around[-1]]}>{tag}" + (f".{classes}" if classes else ""))
            own = len(paths) - 1
            around.append(own)
        links += tag == "a"
        stack.append((tag, stack[-1][1] or furniture, own))
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, at)
            if tag in DROPPED or tag == "title":
                at = end.start() if end else len(html)
    flush()
    kept = holders.get("main", set()) | holders.get("article", set()) or (set() if blocks else marked)
    return page_blocks(html, spared | kept) if kept else (blocks, paths)


def container_scores(html: str) -> dict[str, float]:
    """How much running text each container path of a page holds directly or in plain wrappers.

    Text in links counts against a container. One that merely wraps a better one
    gets less, as text counts half for each container between.
    """
    blocks, paths = page_blocks(html)
    scores: dict[str, float] = {}
    for b in blocks:
        worth = len(b.text) - 2.0 * b.linked
        for container in reversed(b.containers):
            scores[paths[container]] = scores.get(paths[container], 0.0) + worth
            worth /= 2
    return scores


def whole_article(blocks: list[Block], paths: list[str], path: str) -> set[int]:
    """The containers that hold all of the article of which ``path`` has a part.

    That is the outermost article around it, else the outermost main element, and
    from there any container further out that holds running text itself. What is
    added must be more text than links. The body is never taken.
    """
    inside = [b for b in blocks if any(paths[c] == path for c in b.containers)]
    if not inside:
        return set()
    chain = inside[0].containers
    depth = next(d for d, c in enumerate(chain) if paths[c] == path)
    tags = ["body", *(paths[c][len(paths[outer]) + 1 :].split(".")[0] for outer, c in zip(chain, chain[1 : depth + 1]))]
    held = {id(b) for b in inside}

    def added(d: int) -> list[Block]:
        tops = {b.containers[d] for b in inside}
        return [b for b in blocks if len(b.containers) > d and b.containers[d] in tops and id(b) not in held]

    def is_text(more: list[Block]) -> bool:
        return sum(len(b.text) - 2 * b.linked for b in more) >= 0

    best = depth
    for tag in ("article", "main"):
        if outer := [d for d in range(1, depth + 1) if tags[d] == tag and is_text(added(d))]:
            best = outer[0]
            break
    for d in range(best - 1, 0, -1):
        more = added(d)
        if any(len(b.containers) == d + 1 and b.text.count(" ") >= 10 and 3 * b.linked < len(b.text) for b in more) and is_text(more):
            best = d
    return {b.containers[best] for b in inside}


def main_text(html: str, winners: list[str]) -> str:
    """The article around the first winning path that the page has, else around its own best container."""
    blocks, paths = page_blocks(html)
    found = set(paths)
    path = next((p for p in winners if p in found), None)
    if path is None or not any(paths[c] == path for b in blocks for c in b.containers):
        scores = container_scores(html)
        path = max(scores, key=scores.get, default=None)
    whole = whole_article(blocks, paths, path) if path is not None else set()
    return "\n".join(b.text for b in blocks if not whole.isdisjoint(b.containers))


def _votes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for p in parts:
        total: dict[tuple[str, str], float] = {}
        for host, html in zip(p["host"], p["html"], strict=True):
            scores = container_scores(html)
            best = max(scores, key=scores.get, default=None)
            if best is not None and scores[best] > 0:
                total[host, best] = total.get((host, best), 0.0) + min(scores[best], 5000.0)
        yield pd.DataFrame([(h, path, s) for (h, path), s in total.items()], columns=["host", "path", "score"])


def _texts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for p in parts:
        winners = [[] if w is None else list(w) for w in p["winners"]]
        p["text"] = [main_text(html, w) for html, w in zip(p["html"], winners, strict=True)]
        yield p[["id", "url", "text"]]


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages`` with its main ``text``, one line for each block.

    Character references are decoded and white space inside a block is one space.
    A null or empty page has the text ''. Pages without a URL form one host. Only
    the votes are shuffled: one row for each host, path and batch.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    votes = rows.select("host", "html").mapInPandas(_votes, "host string, path string, score double")
    votes = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("score"), "path"))
    chosen = votes.withColumn("place", place).where(F.col("place") <= WINNERS)
    chosen = chosen.groupBy("host").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "path"))), lambda x: x["path"]).alias("winners"))
    kinds = f"id {pages.schema[id_col].dataType.simpleString()}, url {pages.schema[url_col].dataType.simpleString()}, text string"
    texts = rows.join(settled(chosen, "host-paths"), "host", "left").select("id", "url", "html", "winners").mapInPandas(_texts, kinds)
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
