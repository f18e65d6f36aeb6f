"""Main text of web pages by tag-path ratios.

A page's text lies in few tag paths (the tags from the root down to the text),
and those paths hold long runs of text with much punctuation, while menus,
links and captions hold short ones.  Text length and punctuation are summed per
path, spread back over the page, smoothed, fused and compared with a threshold.
The nodes above it mark the article.  Inside it, paths whose text is mostly links
are left out, and so is what is marked up as something else.  Forms and names
such as "has-sidebar" are weak marks: if most of the page's text lies in elements
with the same mark, it says nothing on this page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from plantline.llm.common import map_batches, table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z][^<>]*\Z"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[,.;:!?，。；：！？、]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text, and names (of class, id or role) that say the same of any element.
OTHER_TAGS = frozenset("head title nav footer aside button select option dialog menu".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary consent "
    "contentinfo cookie cookies disqus footer form menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promoted related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Of these, the names that also count as a part of longer ones ("comment-list"); the others are weak marks there.
OTHER_PARTS = frozenset("ad ads advert adverts advertisement advertising comment comments commentlist consent cookie cookies disqus replies".split())
# Page headers; inside an article they hold its heading.
HEADER_NAMES = frozenset("header masthead".split())
# An element of the first kind ends open elements of the second kind, if no element of the third lies between.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_END_PARAGRAPH = ({"p"}, {"td", "th", "li", "div", "article", "section", "main", "body", "blockquote"})
SMOOTHING = np.array([0.25, 0.5, 0.25])


@dataclass
class Element:
    tag: str
    parent: int
    # A number for the tags from the root down to here.
    path: int
    skipped: bool
    article: int
    weak_marks: frozenset[str] = frozenset()


@dataclass
class Block:
    """A run of text that no block element interrupts."""

    owner: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def read_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, and its blocks of text outside skipped elements, in page order."""
    elements = [Element("", -1, 0, False, -1)]
    stack, blocks, links = [0], [], 0
    paths: dict[tuple[int, str], int] = {}
    current: Block | None = None
    for token in _TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text:
            top = elements[stack[-1]]
            if top.skipped:
                continue
            if current is None:
                owner = next(i for i in reversed(stack) if elements[i].tag not in INLINE)
                current = Block(owner)
                blocks.append(current)
            text = html.unescape(text)
            current.parts.append(text)
            current.linked += len(text) if links else 0
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br" and current is not None:
            current.parts.append(" ")
        if tag not in INLINE:
            current = None
        if token["close"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), 0)
            if at and not (tag in INLINE and any(elements[i].tag not in INLINE for i in stack[at + 1 :])):
                del stack[at:]
        else:
            ended, fence = _ENDS.get(tag, _END_PARAGRAPH if tag not in INLINE else ((), ()))
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag in ended:
                    del stack[i:]
                    break
                if elements[stack[i]].tag in fence:
                    break
            if tag in VOID:
                continue
            above = elements[stack[-1]]
            article = above.article
            whole = {n for found in _NAMED.findall(token["attrs"]) for n in "".join(found).lower().split()}
            parts = {name: set(re.split(r"[^a-z]+", name)) for name in whole}
            every = set().union(*parts.values())
            skipped, weak_marks = above.skipped or tag in OTHER_TAGS, above.weak_marks
            if tag == "form":
                weak_marks |= {"<form>"}
            if tag not in ("html", "body", "main", "article"):
                skipped |= bool(whole & OTHER_NAMES) or bool(every & OTHER_PARTS)
                skipped |= article < 0 and (tag == "header" or bool(whole & HEADER_NAMES))
                others = OTHER_NAMES if article >= 0 else OTHER_NAMES | HEADER_NAMES
                found = {name for name in whole if parts[name] & others}
                weak_marks = weak_marks | found if found else weak_marks
            elif tag == "article":
                skipped |= bool(every & {"comment", "ad", "promo", "related"})
                article = len(elements) if article < 0 else article
            path = above.path if tag in INLINE else paths.setdefault((above.path, tag), len(paths) + 1)
            elements.append(Element(tag, stack[-1], path, skipped, article, weak_marks))
            stack.append(len(elements) - 1)
        if tag == "a":
            links = sum(elements[i].tag == "a" for i in stack)
    for block in blocks:
        block.text = " ".join("".join(block.parts).split())
    return elements, [b for b in blocks if b.text]


def without_marked(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Blocks without those in weakly marked elements, but for marks that most of the page's rich text bears."""
    marks = [elements[b.owner].weak_marks for b in blocks]
    if not any(marks):
        return blocks
    size, total = {}, 0
    for good, block, own in zip(content_nodes(elements, blocks), blocks, marks):
        rich = max(0, len(block.text) - block.linked) if good else 0
        total += rich
        for mark in own:
            size[mark] = size.get(mark, 0) + rich
    telling = {mark for mark, rich in size.items() if 2 * rich < total or not total}
    return [b for b, own in zip(blocks, marks) if telling.isdisjoint(own)]


def content_nodes(elements: list[Element], blocks: list[Block]) -> np.ndarray:
    """Which blocks lie in paths rich in text and punctuation."""
    length = np.array([len(b.text) - min(len(b.text), b.linked) for b in blocks], float)
    marks = np.array([len(_PUNCTUATION.findall(b.text)) for b in blocks], float)
    _, path = np.unique([elements[b.owner].path for b in blocks], return_inverse=True)
    nodes = np.bincount(path)
    text_ratio, mark_ratio = (np.bincount(path, of) / nodes for of in (length, marks))
    spread = [np.convolve(np.pad(ratio[path], 1, "edge"), SMOOTHING, "valid") for ratio in (text_ratio, mark_ratio)]
    fused = spread[0] * (1 + spread[1])
    return fused >= min(fused.max(), 0.5 * fused.mean())


def main_text(page: str | None) -> str:
    """The article of a page: blocks of text joined by blank lines; empty for null, empty and textless pages."""
    elements, blocks = read_blocks(page or "")
    blocks = without_marked(elements, blocks) if blocks else []
    if not blocks:
        return ""
    chosen = content_nodes(elements, blocks)
    size: dict[int, int] = {}
    for block, good in zip(blocks, chosen):
        article = elements[block.owner].article
        if good:
            size[article] = size.get(article, 0) + len(block.text)
    largest = max(size.values())
    articles = {a for a, n in size.items() if a >= 0 and 3 * n >= largest}
    if articles:
        # Paths that hold mostly links, such as lists of further articles, are no part of it.
        linked: dict[int, int] = {}
        for block in blocks:
            path = elements[block.owner].path
            linked[path] = linked.get(path, 0) + 2 * min(block.linked, len(block.text)) - len(block.text)
        return "\n\n".join(b.text for b in blocks if elements[b.owner].article in articles and linked[elements[b.owner].path] <= 0)
    # No element is marked as the article: what the chosen nodes enclose, but for lists of links.
    first, last = np.flatnonzero(chosen)[[0, -1]]
    while first and re.fullmatch(r"h[1-6]", elements[blocks[first - 1].owner].tag):
        first -= 1
    return "\n\n".join(b.text for b in blocks[first : last + 1] if 2 * b.linked <= len(b.text))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page (page_id, url, html), from the whole HTML."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"].array, "url": batch["url"].to_numpy(), "text": texts, "n_chars": [len(t) for t in texts]})

    return map_batches(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract(table(spark, folder, "pages"))
