"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and its commas to its ancestors: all to its parent,
half to the next, and so on. A container's points are discounted by the share of its text that
lies in links. The best container is the article; siblings that read like it are kept.

Forms and names such as "sidebar" mark what surrounds an article, but also wrap whole articles
("content with-sidebar"). So a marked element goes only if it holds little of the page's text;
otherwise its text just counts for less.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.X | re.S)
_HINTS = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that never hold article text.
SKIPPED = frozenset("head title script style noscript template iframe object svg math canvas nav header footer "
                    "aside button select textarea input dialog menu".split())
#: Elements whose content isn't markup; it ends at their closing tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn del em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
                   "notice pagination pager popup promo related replies respond share sharing sidebar social sponsor "
                   "sponsored subscribe toolbar widget".split())
#: A marked element with a smaller share of the page's paragraph points is left out.
SMALL = 0.2
#: With a larger share it is the page itself, and its mark means nothing.
WHOLE = 0.8
#: What paragraphs count for in marked elements between the two.
LOWERED = 1 / 3


class Node:
    __slots__ = ("tag", "parent", "block", "in_link", "skipped", "marks", "own", "amount", "share", "points", "size",
                 "linked", "kept")

    def __init__(self, tag: str, parent: Node | None, attributes: str = "") -> None:
        self.tag, self.parent = tag, parent
        inline = tag in INLINE and parent is not None
        #: The nearest element that isn't inline, and whether a link lies between it and the text.
        self.block: Node = parent.block if inline else self
        self.in_link = inline and (tag == "a" or parent.in_link)
        self.skipped = tag in SKIPPED or parent is not None and parent.skipped
        self.marks = _marks(tag, attributes)
        if tag == "form":
            self.marks |= {self}
        self.own = self.amount = self.points = 0.0
        self.share, self.size, self.linked, self.kept = 1.0, 0, 0, False

    def up(self) -> Iterator[Node]:
        node: Node | None = self
        while node:
            yield node
            node = node.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0


def _marks(tag: str, attributes: str) -> frozenset[str | Node]:
    """The names in an element's class, id and role that hold a word of ``AROUND``."""
    if tag in ("html", "body", "main", "article"):
        return frozenset()
    return frozenset(name for hint in _HINTS.findall(attributes) for name in hint.lower().strip("\"'").split()
                     if not AROUND.isdisjoint(re.split(r"[^a-z]+", name)))


def _shares(nodes: list[Node], total: float) -> None:
    """Give each element the smallest share of the page that a mark on it or around it holds.

    Elements with a common name are judged together, as an article may be cut into many of them.
    """
    held: Counter[str | Node] = Counter()
    around: Counter[str | Node] = Counter()  # marks on the path to the current element
    path: list[Node] = []
    for node in nodes:
        while path and path[-1] is not node.parent:
            around.subtract(path.pop().marks)
        for mark in node.marks:
            if not around[mark]:
                held[mark] += node.amount
            around[mark] += 1
        path.append(node)
    for node in nodes:
        own = max(held[m] for m in node.marks) / total if node.marks else 1.0
        node.share = min(own, node.parent.share if node.parent else 1.0)


def _score(nodes: list[Node], found: list[tuple[Node, str, int]]) -> list[tuple[Node, str]]:
    """Put sizes and points on the tree, whose elements are listed parents first. Returns the
    blocks without those of small marked elements.

    Everything is added up once per element, so the time doesn't depend on how deep they lie. A
    page without paragraphs is judged by the length of its text.
    """
    points = [1 + content.count(",") + min(len(content) / 100, 3)
              if len(content) >= 25 and holder.tag not in HEADINGS else 0.0 for holder, content, _ in found]
    amounts = points if any(points) else [float(len(content)) for _, content, _ in found]
    for (holder, _, _), amount in zip(found, amounts, strict=True):
        holder.amount += amount
    for node in reversed(nodes):
        if node.parent:
            node.parent.amount += node.amount
    if found:
        _shares(nodes, sum(amounts))
    # Where there are nothing but small marked elements, they are the page.
    judged = any(amount and holder.share >= SMALL for (holder, _, _), amount in zip(found, amounts, strict=True))
    out = []
    for (holder, content, linked), own in zip(found, points, strict=True):
        if judged and holder.share < SMALL:
            continue
        holder.own += own * LOWERED if judged and holder.share < WHOLE else own
        holder.size += len(content)
        holder.linked += min(linked, len(content))
        out.append((holder, content))
    for node in reversed(nodes):
        if node.parent:
            node.parent.points += node.own + node.points / 2
            node.parent.size += node.size
            node.parent.linked += node.linked
    return out


def blocks(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The page's elements, parents first, and its blocks of text in order, each with its element."""
    root = node = Node("html", None)
    nodes = [root]
    out: list[tuple[Node, str, int]] = []  # with the length of linked text
    text: list[tuple[str, bool]] = []  # pieces of the current block, and whether each is linked
    #: How many elements of a tag are open; inline ones count within their block only.
    opened: Counter[tuple[str, Node | None]] = Counter()
    holder, at = root, 0

    def end_block() -> None:
        content = " ".join(unescape("".join(x for x, _ in text)).split())
        if content and not holder.skipped:
            out.append((holder, content, sum(len(x.strip()) for x, link in text if link)))
        text.clear()

    def place(tag: str, block: Node) -> tuple[str, Node | None]:
        return tag, block if tag in INLINE else None

    def close(last: Node) -> Node:
        """Close the open elements up to this one; returns the one around it."""
        for open_node in node.up():
            opened[place(open_node.tag, open_node.block)] -= 1
            if open_node is last:
                break
        return last.parent or root

    while at < len(html):
        m = _MARKUP.search(html, at)
        if (end := m.start() if m else len(html)) > at:
            if node.block is not holder:
                end_block()
                holder = node.block
            text.append((html[at:end], node.in_link))
        if not m:
            break
        at = m.end()
        if not m[2]:  # a comment or declaration
            continue
        tag = m[2].lower()
        if tag == "br" or tag == "wbr":
            text.append((" " if tag == "br" else "", False))
            continue
        if tag not in INLINE:
            end_block()
        if m[1]:
            if opened[place(tag, node.block)]:
                node = close(next(x for x in node.up() if x.tag == tag))
            continue
        if tag not in INLINE:  # a block ends an open paragraph, an item the one before it
            around = node.block
            if around.tag == "p" or around.tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                node = close(around)
        if tag in RAW:
            end_tag = re.compile(f"</{tag}", re.I).search(html, at)
            at = end_tag.start() if end_tag else len(html)
            if tag not in ("noscript", "iframe") and end_tag:
                at = html.find(">", at) + 1 or len(html)
                continue
        if tag not in VOID and not m[3].endswith("/"):
            node = Node(tag, node, m[3])
            nodes.append(node)
            opened[place(tag, node.block)] += 1
    end_block()
    return nodes, _score(nodes, out)


def main_text(html: str) -> str:
    """The article's blocks, one per line. Empty if the page has no text outside its frame."""
    nodes, found = blocks(html)
    if not found:
        return ""
    holders: dict[Node, None] = {}  # inner elements first, which win ties
    for holder, _ in found:
        for node in holder.up():
            if node in holders:
                break
            holders[node] = None
    best = max(holders, key=Node.score)
    if not best.points:  # only short lines: all of them
        return "\n".join(content for _, content in found)
    best = next((n for n in best.up() if n.tag == "article"), best)
    enough = best.score() / 5
    for node in nodes:
        if node is best:
            node.kept = True
        elif node.parent is best.parent:  # a sibling
            prose = node.linked < node.size / 4 and (node.size >= 80 or node.tag in HEADINGS)
            node.kept = node.score() >= enough or node.tag in HEADINGS | {"p"} and prose
        else:
            node.kept = node.parent is not None and node.parent.kept
    return "\n".join(content for holder, content in found if holder.kept)


def extract(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Per row: the ``keep`` columns and ``text``, the main text of the whole page.

    A null page has an empty text. Rows are handled one by one, so repeated rows simply appear
    again in the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(html or "") for html in batch["html"].to_pylist()], pa.string())
            yield pa.record_batch([*batch.columns[:-1], text], [*(f"k{i}" for i in range(len(keep))), "text"])

    kept = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    kinds = ", ".join(f"k{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    return (pages.select(*kept, F.col(html_col).alias("html")).mapInArrow(run, f"{kinds}, text string")
            .toDF(*keep, "text"))
