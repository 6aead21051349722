"""Main text of web pages by tag-path ratios.

The text of a page is gathered into blocks, each with its path of tags from
the root.  Paths that carry running text stand out by their text length and
punctuation per block.  Both figures are fused and smoothed over neighbouring
blocks; the paths above the threshold show which element holds the article.
All blocks of an ``article`` or ``main`` belong to the text, so that headings
and short paragraphs are kept, except parts whose tag or name says that they are
something else; an ambiguous name (``share-price``) counts only where the ratio
of its path is low, too.  Any other element may also hold menus and notices without
a telling name, so there the text goes from the first to the last block above
the threshold, below the headings that these blocks stand under.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from closebook.llm.texts import by_bytes, filled

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
RAW = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "title", "object", "canvas")
ARTICLE = frozenset(("article", "main"))
# Elements that never belong to an article, and a page header outside one.
OTHER_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
# Words in a class, id or role that mark such elements.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary contentinfo consent "
    "cookie cookies disqus footer menu nav navbar navigation newsletter pagination popup related replies sidebar "
    "sponsor sponsored subscribe".split())
# Words that also name parts of articles.
AMBIGUOUS_NAMES = frozenset(
    "banner form login modal notice promo promotion reply search share sharing social toolbar widget".split())
# These close an open paragraph or item of the same kind.
CLOSES = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}

# A quote opens a value only after an equals sign; anywhere else it is a letter like others.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)|[^>])*+)>"
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)|[^<]+|<", re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HEADING = re.compile(r"h[1-6]")
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")


# How surely an element is no part of an article.
PART, DOUBTFUL, OTHER = range(3)


class Tree:
    """The paths of a page: numbers in page order, each with its last step and the path around it."""

    def __init__(self):
        self.steps, self.parents, self.known = [""], [0], {}

    def child(self, parent: int, step: str) -> int:
        """The path one step below another; the same step gives the same path."""
        path = self.known.setdefault((parent, step), len(self.steps))
        if path == len(self.steps):
            self.steps.append(step)
            self.parents.append(parent)
        return path

    def up(self, path: int) -> Iterator[int]:
        """The path itself and all around it, from the inside out, but for the root."""
        while path:
            yield path
            path = self.parents[path]

    def inside(self, outer: int) -> list[bool]:
        """Whether each path is the given one or lies in it."""
        found = []
        for path, parent in enumerate(self.parents):
            found.append(path == outer or path > 0 and found[parent])
        return found


class Block(NamedTuple):
    """One block of text, its path, and how surely it is no part of an article."""

    path: int
    text: str
    other: int


class Open(NamedTuple):
    """An open element with what it inherits."""

    tag: str
    path: int
    other: int
    in_article: bool


def other_part(tag: str, attributes: str, in_article: bool) -> int:
    """How surely an element's tag or name says that it is no part of an article."""
    if tag in OTHER_TAGS or tag == "header" and not in_article:
        return OTHER
    if tag in ("html", "body") or tag in ARTICLE:
        return PART
    found = PART
    for value in NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            words = re.split(r"[-_]+", name)
            if words[0] not in ("has", "with", "no"):
                if not OTHER_NAMES.isdisjoint(words):
                    return OTHER
                if not AMBIGUOUS_NAMES.isdisjoint(words):
                    found = DOUBTFUL
    return found


def blocks(page: str) -> tuple[list[Block], Tree]:
    """The text blocks of a page in order, references decoded and white space joined, and their paths."""
    found: list[Block] = []
    tree, root = Tree(), Open("", 0, PART, False)
    stack, number = [root], Counter()  # open elements, and how many there are of each tag
    text: list[str] = []

    def finish() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            found.append(Block(stack[-1].path, joined, stack[-1].other))

    def close(tag: str) -> None:
        while number[tag]:
            last = stack.pop().tag
            number[last] -= 1
            if last == tag:
                return

    def enter(tag: str, step: str | None, attributes: str) -> None:
        around = stack[-1]
        inline = step is None
        stack.append(Open(tag, around.path if inline else tree.child(around.path, step),
                          max(around.other, other_part(tag, attributes, inline or around.in_article)),
                          around.in_article or tag in ARTICLE))
        number[tag] += 1

    at, containers = 0, Counter()
    while token := TOKEN.match(page, at):
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
        elif tag in RAW and not token[1]:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag in INLINE:
            if token[1]:
                close(tag)
            else:
                enter(tag, None, token[3])
        elif tag in VOID or tag in RAW:
            if tag == "hr":
                finish()
        else:
            finish()
            if token[1]:
                close(tag)
                continue
            close("p")
            if tag in CLOSES and stack[-1].tag in (tag, CLOSES[tag]):
                number[stack.pop().tag] -= 1
            # Paragraphs of one parent share a path; containers are told apart.
            step = tag
            if tag in ("div", "section", "td") or tag in ARTICLE:
                containers[tag] += 1
                step = f"{tag}.{containers[tag]}"
            enter(tag, step, token[3])
    finish()
    return found, tree


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by an empty line; empty if there is none."""
    found, tree = blocks(page)
    found = [b for b in found if b.other != OTHER]
    if not found:
        return ""
    chars, marks, number = Counter(), Counter(), Counter()
    for b in found:
        chars[b.path] += len(b.text)
        marks[b.path] += len(PUNCTUATION.findall(b.text))
        number[b.path] += 1
    fused = np.array([(chars[b.path] / number[b.path]) * (1 + marks[b.path] / number[b.path]) for b in found])
    padded = np.pad(fused, 1, mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    least = smooth.mean() / 2
    content = Counter()
    for b, ratio in zip(found, smooth):
        if ratio >= least:
            content[tree.parents[b.path]] += len(b.text)
    outer = _container(content, tree)
    inside = tree.inside(outer)
    held = [k for k, b in enumerate(found) if (not outer or inside[b.path]) and (b.other == PART or fused[k] >= least)]
    if tree.steps[outer].split(".")[0] not in ARTICLE:
        # A long neighbour lifts a menu, too; only running text has punctuation.
        running = [k for k in held if smooth[k] >= least and (fused[k] >= least or marks[found[k].path])]
        if not running:
            return ""
        above = _headings_above(found, tree, [k for k in held if k < running[0]])
        held = [k for k in held if k in above or running[0] <= k <= running[-1]]
    return "\n\n".join(found[k].text for k in held)


def _headings_above(found: list[Block], tree: Tree, before: list[int]) -> set[int]:
    """Those of the blocks ``before`` a text that are its heading, the heading over that one, and so on."""
    headings: list[str] = []
    for step, parent in zip(tree.steps, tree.parents):
        headings.append(step if HEADING.fullmatch(step) else headings[parent] if headings else "")
    above, rank = set(), "h7"
    for k in reversed(before):
        heading = headings[found[k].path]
        if heading and heading < rank:
            above.add(k)
            rank = heading
    return above


def _container(content: Counter[int], tree: Tree) -> int:
    """The element around the content: the article of most of it, or else what all of it shares."""
    around = list(tree.up(max(content, key=content.get)))
    for path in reversed(around):
        if tree.steps[path].split(".")[0] in ARTICLE:
            return path
    # Paths are numbered from the outside in: the highest is around none of the others, so it can give way.
    paths = set(content)
    for path in range(max(paths), 0, -1):
        if len(paths) == 1:
            break
        if path in paths:
            paths.remove(path)
            paths.add(tree.parents[path])
    return paths.pop()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text and n_chars (its code points).

    A NULL or empty page, or one without an article, gives an empty text.
    One row per input row; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "html"):
                texts = [main_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", filled("html").alias("html")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
