"""Main text of web pages by composite text density.

A page is read into a tree of elements. Each element's density is its number of
characters per tag, lowered the more of its text is link text. The main text
is the subtree whose children's densities sum highest, among elements at least
as dense as the sparsest one on the way from the densest element up to the body.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermart.llm.tasks import map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
DROPPED = frozenset("script style noscript template head title nav aside footer form button select "
                    "option textarea input iframe object svg canvas dialog menu".split())
# Those of them that can still be wrapped around a whole page's content.
WRAPPERS = frozenset("nav aside footer form dialog menu".split())
# Any other element, or text, ends a head that was not closed.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# Elements whose text runs on with the text around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Words in a class, id or role that mark menus, notices, adverts, comments and the like.
CLUTTER = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs "
                    "comment comments consent cookie cookies disqus footer masthead menu modal nav "
                    "navbar navigation newsletter notice overlay pagination popup promo promotion "
                    "recommended related reply replies respond share sharing sidebar signup "
                    "social sponsor sponsored subscribe toolbar widget".split())
# Words that say how an element is laid out, not what it holds.
LAYOUT = frozenset("area bar block body bottom box btn button buttons col column container content "
                   "group holder icons inner item items left link links list main outer panel right "
                   "row section slot top unit wrap wrapper articles posts stories thread form".split())
# An opening tag ends these elements if they are still open.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer "
                           "form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table "
                           "ul".split())
SCOPES = frozenset("table ul ol dl article section div body td th".split())
_SPLIT = re.compile(r"[^a-z]+")


class Node:
    __slots__ = ("tag", "parent", "parts", "dropped", "chars", "tags", "link_chars", "link_tags",
                 "density", "density_sum", "plain", "hidden", "doubtful")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.doubtful = False  # inside an article, and only part of its name speaks against it
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = self.plain = 0
        self.hidden = False
        self.density = self.density_sum = 0.0


class _Reader(HTMLParser):
    """Builds the tree; tolerates missing and stray end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Node("html", None)
        self.nodes: list[Node] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.here.tag == "head" and tag not in IN_HEAD:
            self._close(("head",))
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._close(("p",))
        elif tag in CLOSES:
            self._close(CLOSES[tag])
        if tag in VOID:
            if tag in ("br", "hr"):
                self.here.parts.append(Node(tag, self.here))
            return
        node = Node(tag, self.here, tag in DROPPED or self._is_clutter(tag, attrs))
        node.doubtful = (node.dropped and tag not in DROPPED and tag != "header"
                         and self._in_article() and not _named_clutter(attrs))
        self.here.parts.append(node)
        self.nodes.append(node)
        self.here = node

    def _is_clutter(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("article", "main"):
            return False
        if tag == "header":  # a page's header, not the headline of an article
            return not self._in_article()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                if not CLUTTER.isdisjoint(_SPLIT.split(value.lower())):
                    return True
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return True
        return False

    def _in_article(self) -> bool:
        node = self.here
        while node is not None and node.tag not in ("article", "main"):
            node = node.parent
        return node is not None

    def _close(self, tags: tuple[str, ...]) -> None:
        node = self.here
        while node is not self.root and node.tag not in SCOPES.difference(tags):
            if node.tag in tags:
                self.here = node.parent
                return
            node = node.parent

    def handle_endtag(self, tag: str) -> None:
        node = self.here
        while node is not self.root:
            if node.tag == tag:
                self.here = node.parent
                return
            node = node.parent

    def handle_data(self, data: str) -> None:
        if self.here.tag == "head" and data.strip():
            self._close(("head",))
        self.here.parts.append(data)


def _named_clutter(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether the element is hidden, or one of its names has no word but those of clutter
    and of layout: `related-posts`, not `related-work`."""
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name in ("class", "id", "role") and value:
            for one in value.lower().split():
                words = set(_SPLIT.split(one)) - {""}
                if words & CLUTTER and words <= CLUTTER | LAYOUT:
                    return True
    return False


def _keep_doubtful(nodes: list[Node]) -> None:
    """Keep doubtful elements unless links make up half of their text or more."""
    text: dict[Node, tuple[int, int]] = {}  # characters in all, and in links
    for node in reversed(nodes):  # children come after parents
        parts = [(len(p.strip()), 0) if isinstance(p, str) else text.get(p, (0, 0)) for p in node.parts]
        total = 0 if node.tag in DROPPED else sum(p[0] for p in parts)
        linked = total if node.tag == "a" else min(total, sum(p[1] for p in parts))
        text[node] = total, linked
        if node.doubtful and 2 * linked < total:
            node.dropped = False


def _shown(top: Node) -> int:
    """Characters outside links below top, without dropped elements."""
    total, stack = 0, [top]
    while stack:
        node = stack.pop()
        total += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        stack.extend(p for p in node.parts if isinstance(p, Node) and not p.dropped and p.tag != "a")
    return total


def _keep_wrappers(root: Node, nodes: list[Node]) -> None:
    """Keep elements that look like clutter but are wrapped around the page's main
    element, around its longest article if no article is outside of clutter, or, on a
    page without either, around nearly all text that is not in links."""
    for node in reversed([root, *nodes]):
        if node.tag != "a" and (node.tag not in DROPPED or node.tag in WRAPPERS):
            node.plain = sum(len(p.strip()) if isinstance(p, str) else p.plain for p in node.parts)
    for tag in ("main", "article"):
        found = [n for n in nodes if n.tag == tag and n.plain]
        if found and (tag == "main" or all(map(_under_dropped, found))):
            node = max(found, key=lambda n: n.plain)
            while node is not None and (node.tag not in DROPPED or node.tag in WRAPPERS):
                node.dropped, node = False, node.parent
        if found:
            return
    shown = _shown(root)
    for node in nodes:  # in page order, so parents come first
        if (node.dropped and not node.parent.hidden and (node.tag == "form" or node.tag not in DROPPED)
                and 2 * node.plain > root.plain and node.plain >= 9 * shown):
            node.dropped = False
            shown += _shown(node)
        node.hidden = node.dropped or node.parent.hidden


def _measure(root: Node, nodes: list[Node]) -> None:
    """Fill in densities; nodes are in page order, so children come after parents."""
    for node in reversed([root, *nodes]):
        if node.dropped:
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            elif not part.dropped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    share = root.link_chars / max(root.chars, 1)
    for node in [root, *nodes]:
        if node.dropped or not node.chars:
            continue
        plain = max(node.chars - node.link_chars, 1)
        link_chars, link_tags, tags = (max(node.link_chars, 1), max(node.link_tags, 1),
                                       max(node.tags, 1))
        base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
        ratio = node.chars / link_chars * tags / link_tags
        node.density = node.chars / tags * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + 1)
    for node in [root, *nodes]:
        node.density_sum = sum(p.density for p in node.parts if isinstance(p, Node))
        # text directly in an element counts like a child that holds it
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if own and not node.dropped:
            node.density_sum += node.density * own / max(node.chars, 1)


def _main_subtree(root: Node, nodes: list[Node]) -> Node:
    kept = [n for n in nodes if n.density > 0 and n.tag not in INLINE and not _under_dropped(n)]
    if not kept:
        return root
    node = max(kept, key=lambda n: n.density)
    threshold = node.density
    while node is not root:
        threshold, node = min(threshold, node.density), node.parent
    return max((n for n in [root, *kept] if n is root or n.density >= threshold),
               key=lambda n: n.density_sum)


def _under_dropped(node: Node | None) -> bool:
    while node is not None:
        if node.dropped:
            return True
        node = node.parent
    return False


def _text(top: Node) -> str:
    """Text below top: blanks collapsed, blocks in page order joined by a blank."""
    out: list[str] = []
    stack: list[Node | str] = [top]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.dropped:
            if part.tag not in INLINE:
                out.append(" ")
                stack.append(" ")
            stack.extend(reversed(part.parts))
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The page's main text, "" if it has none. An article element that holds most
    of the densest subtree's text, or the other way round, is taken whole."""
    if not html:
        return ""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    if any(n.doubtful for n in reader.nodes):
        _keep_doubtful(reader.nodes)
    if any(n.dropped for n in reader.nodes):
        _keep_wrappers(reader.root, reader.nodes)
    _measure(reader.root, reader.nodes)
    top = _main_subtree(reader.root, reader.nodes)
    node = top
    while node is not None:  # a dense part of an article stands for the article
        if node.tag in ("article", "main"):
            top = node
        node = node.parent
    return _text(top)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of pages
    (page_id, url, html). Null or empty html gives an empty text."""
    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return map_texts(pages.select("page_id", "url", "html"), extract,
                     "page_id long, url string, text string, n_chars long", text="html")
