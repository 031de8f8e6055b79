"""Main text of web pages by template deduction from pages of the same host.

Markup elements are the tokens of a page, named by their path. Elements with
the same occurrence vector over the pages of a host (equally often on every
page) form an equivalence class; classes whose elements occur once per page are
valid, and nested by their paths they are the host's template. The text between
template elements fills its slots, and the slot that holds the articles is
extracted from every page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.storage import stored

#: Hosts whose templates are sent to every executor, a few hundred bytes each; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000
#: A template element is on this share of a host's pages at least.
TEMPLATE_SHARE = 0.5

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    # A quote opens a value only after an equals sign, and a tag that is never closed runs to the end.
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_CONTAINERS = frozenset("html head body header nav main article section div aside footer form ul ol table figure dialog details".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr td th caption figcaption blockquote pre hr address summary title".split())
_ARTICLES = frozenset({"article", "main"})
#: Elements that never hold an article, and those that only a page or an article has as parts.
_BESIDE = frozenset("head nav aside footer dialog".split())
_PARTS = _ARTICLES | frozenset("header nav aside footer".split())
#: An element holds the page when the article text in it is this many times that beside it.
WRAPPED_TEXT = 9
#: Elements and words in class names that mark text around an article.
_AROUND = frozenset(
    "head nav aside footer form dialog menu navbar navigation breadcrumb breadcrumbs sidebar ad ads advert adverts advertisement "
    "banner promo sponsored cookie cookies consent notice notices comment comments reply replies disqus share sharing social "
    "related recommended newsletter subscribe popup modal login search pagination pager toolbar widget".split()
)
#: Words that say nothing of what a section is about.
_LAYOUT = frozenset(
    "area article articles block box col container content group inner item items link links list module more outer panel post posts "
    "row section stories story wrap wrapper".split()
)


@lru_cache(maxsize=65_536)
def _around(name: str) -> bool:
    tag, *names = name.split(" ")
    if tag == "section":
        # Sections are parts of articles too: "related-posts" lies around one, "related-work" is about its subject.
        words = [{*re.split(r"[^a-z]+", n)} - {""} for n in names]
        return any(w & _AROUND and w <= _AROUND | _LAYOUT for w in words)
    return tag not in ("html", "body") and not _AROUND.isdisjoint(re.split(r"[^a-z]+", name))


def _tag(name: str) -> str:
    return name.split(" ", 1)[0]


def text_blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """``(path, text)`` of every block in page order: its enclosing containers and its clean text.

    Unclosed elements end with the container around them. Comments, scripts,
    styles and controls are skipped. Blocks without text are given as well when
    they open a container.
    """
    html = html or ""
    stack: list[str] = []
    parts: list[str] = []
    at = 0
    for tag in _MARKUP.finditer(html):
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br" or tag[1]:
            parts.append(" ")
        if name not in _BLOCKS:
            continue
        if text := " ".join(unescape("".join(parts)).split()):
            yield tuple(stack), text
        parts.clear()
        if name in _CONTAINERS:
            if not tag[2]:
                named = " ".join(n.strip("\"'") for n in _NAMES.findall(tag[4])).lower()
                stack.append(f"{name} {named}".strip())
                yield tuple(stack), ""
            elif name in (open_names := [s.split(" ", 1)[0] for s in stack]):
                del stack[len(stack) - 1 - open_names[::-1].index(name) :]
    parts.append(html[at:])
    if text := " ".join(unescape("".join(parts)).split()):
        yield tuple(stack), text


def _is_plain_form(name: str) -> bool:
    """Whether an element is a form without a name that marks it, such as "login"."""
    return _tag(name) == "form" and not _around("div" + name.removeprefix("form"))


def _wrappers(chars: dict[tuple[str, ...], int], slot: tuple[str, ...] = ()) -> set[tuple[str, ...]]:
    """Elements below ``slot`` that are named like something around an article but hold the page itself.

    Themes name the outer element after the layout ("has-sidebar"), and some pages
    are one form. ``chars`` has the characters of text directly in every element.
    """
    # A form with a page's parts in it is the page's.
    parts = ((path, i) for path in chars for i, name in enumerate(path) if _tag(name) in _PARTS)
    found = {path[: n + 1] for path, i in parts for n in range(len(slot), i) if _is_plain_form(path[n])}
    while True:
        beside, inside, alone = 0, Counter(), Counter()
        tags: dict[tuple[str, ...], set[str]] = {}
        for path, n in chars.items():
            if path[: len(slot)] != slot:
                continue
            marked = [i for i in range(len(slot), len(path)) if _around(path[i]) and path[: i + 1] not in found]
            if not marked:
                beside += n * _in_article(path, slot, found)
                continue
            outer, below = path[: marked[0] + 1], {_tag(name) for name in path[marked[0] + 1 :]}
            tags.setdefault(outer, set()).update(below, ["marked"] if len(marked) > 1 else [])
            inside[outer] += n * below.isdisjoint(_BESIDE)
            alone[outer] += n * (len(marked) == 1)
        more = set()
        for outer, below in tags.items():
            if _tag(outer[-1]) in _BESIDE:
                continue
            form = _is_plain_form(outer[-1])
            if (
                "main" in below
                or ("article" in below and inside[outer] > WRAPPED_TEXT * beside)
                or ((form or "marked" in below or not _PARTS.isdisjoint(below)) and alone[outer] > WRAPPED_TEXT * beside)
            ):
                more.add(outer)
        if not more:
            return found
        found |= more


def _in_article(path: tuple[str, ...], slot: tuple[str, ...], wrappers: set[tuple[str, ...]]) -> bool:
    """Whether a block at ``path`` is text of the article in ``slot``, and not of something around it.

    What encloses the slot, or is one of the ``wrappers``, is not around the article, whatever its name.
    """
    if path[: len(slot)] != slot:
        return False
    inner = next((i for i, name in enumerate(path) if _tag(name) in _ARTICLES), len(path))
    return not any(
        (_around(path[i]) and path[: i + 1] not in wrappers) or (path[i].startswith("header") and i < inner) for i in range(len(slot), len(path))
    )


def main_text(html: str | None, slot: tuple[str, ...]) -> str:
    """The text of the article in ``slot``, one line per block; of the whole page where it lacks that slot."""
    blocks = list(text_blocks(html))
    if not any(path[: len(slot)] == slot for path, _ in blocks):
        slot = ()
    wrappers: set[tuple[str, ...]] = set()
    if not any(_tag(name) in _ARTICLES for name in slot):
        chars: Counter = Counter()
        for path, text in blocks:
            chars[path] += len(text)
        wrappers = _wrappers(chars, slot)
    return "\n".join(text for path, text in blocks if text and _in_article(path, slot, wrappers))


def _elements(pages: DataFrame) -> DataFrame:
    """Per page and element path: how often it occurs and the characters of text directly in it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, html in zip(*(c.to_pylist() for c in batch.columns)):
                times, chars = Counter(), Counter()
                for path, text in text_blocks(html):
                    times["\n".join(path)] += not text
                    chars["\n".join(path)] += len(text)
                rows += [(page, host, path, n, chars[path]) for path, n in times.items() if path]
            columns = zip(*rows) if rows else [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "host", "path", "times", "chars"])

    return pages.select("page_id", "host", "html").mapInArrow(read, "page_id long, host string, path string, times long, chars long")


def _article_slot(elements: pd.DataFrame) -> str:
    """The path of the template element whose slot holds a host's articles; empty when there is none."""
    pages = elements["pages"].max()
    classes = elements.groupby("vector")["most"].transform("max")
    template = elements[(classes == 1) & (elements["pages"] >= TEMPLATE_SHARE * pages)]
    template = {tuple(p.split("\n")) for p in template["path"]}
    held: Counter = Counter()
    texts = {tuple(path.split("\n")): chars for path, chars in zip(elements["path"], elements["chars"])}
    wrappers = _wrappers(texts)
    for path, chars in texts.items():
        if _in_article(path, (), wrappers):
            slot = next((path[:n] for n in range(len(path), 0, -1) if path[:n] in template), ())
            held[slot] += chars
    named = {slot: n for slot, n in held.items() if n and any(_tag(s) in _ARTICLES for s in slot)}
    if named:
        # The outermost article element of the fullest slot, so that its nested slots come with it.
        slot = max(sorted(named), key=named.get)
        return "\n".join(slot[: 1 + next(i for i, s in enumerate(slot) if _tag(s) in _ARTICLES)])
    return "\n".join(max(sorted(held), key=held.get)) if held else ""


def templates(pages: DataFrame) -> DataFrame:
    """``host, slot``: where each host's template holds its articles.

    Occurrence vectors are compared by a sum of hashes of (page, count), so a
    host's pages are never gathered: what is grouped by host is one row per
    distinct element path.
    """
    vectors = _elements(pages).groupBy("host", "path").agg(
        F.count("*").alias("pages"),
        F.max("times").alias("most"),
        F.sum("chars").alias("chars"),
        F.sum(F.xxhash64("page_id", "times").cast("decimal(38,0)")).cast("string").alias("vector"),
    )

    def slot(key: tuple, elements: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "slot": [_article_slot(elements)]})

    return vectors.groupBy("host").applyInPandas(slot, "host string, slot string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its article without what surrounds it.

    Character references are decoded and white space within a block becomes one
    space. Pages without a url form a host of their own; a null or empty page,
    or one without an article, gives an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    slots = stored(templates(pages), "page-templates")
    if slots.count() <= BROADCAST_HOSTS:
        slots = F.broadcast(slots)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [tuple(s.split("\n")) if s else () for s in batch.column(3).to_pylist()]
            texts = [main_text(html, slot) for html, slot in zip(batch.column(2).to_pylist(), slots)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = pages.join(slots, "host", "left").select("page_id", "url", "html", "slot")
    return joined.mapInArrow(read, "page_id long, url string, text string")
