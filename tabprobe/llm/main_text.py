"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"""<!--|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<attrs>(?:[^"'<>]|"[^"]*+"|'[^']*+')*+)>|<[!?/][^<>]*+>"""
)
CUT_TAG = re.compile(r"<[a-zA-Z!?/]")
MARKERS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object", "canvas"}
#: Elements that stand inside a line; every other tag ends the line.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr del".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around an article, and the words in class, id or role that mark others as such.
AROUND = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
AROUND_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo related replies "
    "share sharing sidebar skip social sponsor sponsored subscribe toolbar widget contentinfo complementary alert".split()
)
#: Readers' texts, whose own elements may be marked as articles too.
REPLY_WORDS = {"comment", "comments", "disqus", "replies", "related"}
#: Words beside them in such names that say nothing, and first words of names that describe another element.
PLAIN_WORDS = set(
    "article articles area bar body bottom box button buttons container content form group inner item items left link "
    "links list main media outer page post posts right section signup site text this title top wrap wrapper".split()
)
STATE_WORDS = {"has", "hide", "is", "no", "not", "show", "with", "without"}
#: Names with these words and "header" mark the title of an article.
TITLE_WORDS = {"article", "content", "entry", "page", "post", "story"}
BODY = {"article", "main"}
#: Elements that hold one line; the element around them says what the line is part of.
LINE_HOLDERS = set("h1 h2 h3 h4 h5 h6 p li pre blockquote dt dd td th tr".split())

WINDOW = 3
#: A stretch of lines counts as text once a window holds so much; a character in a marked article weighs as much alone.
SURGE = 86


def _around_word(token: str, in_body: bool) -> str:
    """The word of a class, id or role that marks an element beside the article, or an empty text."""
    parts = [w for w in re.split(r"[^a-z]+", token) if w]
    words = [w for w in parts if w not in PLAIN_WORDS]
    if not words or words[0] in STATE_WORDS or words[-1] not in AROUND_WORDS:
        return ""
    is_title = words[-1] == "header" and (in_body or not TITLE_WORDS.isdisjoint(parts))
    return "" if is_title else words[-1]


def _around(name: str, attrs: str, in_body: bool) -> str:
    """What marks an element as one beside the article: its name, or a word in its attributes; else an empty text."""
    if name in AROUND or (name == "header" and not in_body):
        return name
    if name in BODY:
        return ""
    tokens = " ".join("".join(m) for m in MARKERS.findall(attrs)).lower().split()
    return next(filter(None, (_around_word(t, in_body) for t in tokens)), "")


def page_lines(page: str) -> tuple[list[str], list[bool], list[int]]:
    """The text lines of a page without markup, whether each lies in its article, and the element it is part of.

    What surrounds an article (menus, adverts, forms, comments ...) leaves WINDOW
    empty lines, as a gap in the distribution.
    """
    lines, inside, owners, text = [], [], [], []
    open_tags: list[str] = []
    holders = [0]  # for each open tag, the number of the element that its lines are part of
    opened: Counter[str] = Counter()
    around_at = body_at = None  # depth at which the outermost such element is open
    around_by, at = "", 0

    def close_line(gap: int = 0) -> None:
        lines.append(" ".join(html.unescape("".join(text)).split()))
        inside.append(body_at is not None)
        owners.append(holders[-1])
        text.clear()
        lines.extend([""] * gap)
        inside.extend([False] * gap)
        owners.extend([-1] * gap)

    while True:
        tag = TAG.search(page, at)
        rest = page[at : tag.start() if tag else len(page)]
        if not tag and (cut := CUT_TAG.search(rest)):
            rest = rest[: cut.start()]
        if around_at is None:
            text.append(rest)
        if not tag:
            close_line()
            return lines, inside, owners
        at = tag.end()
        if tag.group() == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if not tag["end"] and name in RAW:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name not in INLINE and around_at is None:
            close_line()
        if name in VOID or (tag["attrs"] or "").endswith("/"):
            continue
        if not tag["end"]:
            if name in ("p", "li", "b", "i") and name in INLINE | {"p", "li"} and not _around(name, tag["attrs"], True):
                continue  # often left open; they hold no other lines that matter here
            open_tags.append(name)
            holders.append(holders[-1] if name in LINE_HOLDERS | INLINE else at)
            opened[name] += 1
            if around_at is not None and name in BODY and around_by not in AROUND | REPLY_WORDS | {"header"}:
                around_at = None  # a layout that names its sidebar, not the sidebar
            by = "" if around_at is not None or name in ("html", "body") else _around(name, tag["attrs"], body_at is not None)
            if by:
                close_line(WINDOW)
                around_at, around_by = len(open_tags), by
            elif body_at is None and around_at is None and name in BODY:
                body_at = len(open_tags)
        elif opened[name]:
            closed = ""
            while closed != name:
                closed = open_tags.pop()
                holders.pop()
                opened[closed] -= 1
            if around_at is not None and len(open_tags) < around_at:
                around_at = None
            if body_at is not None and len(open_tags) < body_at:
                body_at = None


def extract(page: str) -> str:
    """The article of a page as one line of text.

    Text lengths are summed over windows of three lines. The sums surge where a
    stretch of text begins and dive to zero where it ends. A stretch is kept if a
    window in it reaches SURGE, or if it is part of the same element as such a stretch,
    as a title before an advert is. Lines of a marked article weigh SURGE times as much,
    and others on such a page nothing. If no window reaches SURGE, the fullest stretch is kept.
    """
    lines, inside, owners = page_lines(page)
    marked = any(line and body for line, body in zip(lines, inside))
    weights = np.array([len(line) * (SURGE * body if marked else 1) for line, body in zip(lines, inside)])
    sums = np.convolve(weights, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1 :]  # of a line and those after it
    filled = np.concatenate(([0], (sums > 0).astype(np.int8), [0]))
    surges, dives = np.flatnonzero(np.diff(filled) == 1), np.flatnonzero(np.diff(filled) == -1)
    highest = [sums[a:b].max() for a, b in zip(surges, dives)]
    least = min(SURGE, max(highest, default=0))
    strong = {i for a, b, top in zip(surges, dives, highest) if top >= least for i in owners[a:b]} - {-1}
    kept = [
        line for a, b, top in zip(surges, dives, highest) if top >= least or not strong.isdisjoint(owners[a:b])
        for line, weight in zip(lines[a:b], weights[a:b]) if weight
    ]
    return " ".join(kept)


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null or empty page has an empty text.

    Rows that repeat an id are each extracted; other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": [extract(h) for h in b["html"]]})

    rows = pages.select(
        pages[id_col].cast("long").alias("page_id"),
        pages[url_col].cast("string").alias("url"),
        F.coalesce(pages[html_col].cast("string"), F.lit("")).alias("html"),
    )
    return rows.mapInPandas(run, "page_id long, url string, text string")
