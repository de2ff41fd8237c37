"""Main text of web pages by composite text density.

Every element has the characters and tags below it, and how many of them lie in
links.  Its density is characters per tag, lowered by the share of links.  An
element's density sum adds up its children's densities; the element with the
largest sum holds the article.  The smallest density on the way from the body to
that element is the threshold: every child subtree above it gives up its own
largest-sum element too, so an article split over several elements is whole.
Where the page marks articles, a choice inside one is widened to all of it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold article text.
SKIPPED = frozenset("""head title script style noscript template nav footer aside button select textarea input iframe object svg canvas
    audio video menu dialog""".split())
#: Class names, ids and roles that mark page furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies disqus footer masthead menu menubar nav navbar navigation newsletter notice notices pager pagination popup promo promoted
    related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Parts that follow such a word in the name of its container, as in comment-list.
CONTAINERS = frozenset("""area bar block box button buttons container content form inner item items link links list panel post posts section
    thread wrap wrapper""".split())
#: What a head can hold; anything else ends it.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: What stands before an article and belongs to it.
LEADS = frozenset("h1 h2 h3 h4 h5 h6 hgroup p".split())
#: Open elements that a new element of the kind closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
LIMITS = frozenset("ul ol dl table tbody thead tfoot select div article section main body".split())
KEEP_WHOLE = frozenset(("article", "main"))


def is_furniture(name: str) -> bool:
    """Whether a class name, id or role is that of page furniture."""
    first, *rest = re.split("[-_]+", name)
    return name in FURNITURE or first in FURNITURE and CONTAINERS.issuperset(rest)


class Node:
    """An element: its parts are texts and child elements in page order."""

    __slots__ = ("chars", "density", "link_chars", "link_tags", "named", "parent", "parts", "skip", "sum", "tag", "tags")

    def __init__(self, tag: str, parent: Node | None, skip: bool = False):
        self.tag, self.parent, self.skip, self.named = tag, parent, skip, False
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0

    def children(self) -> Iterator[Node]:
        return (p for p in self.parts if isinstance(p, Node) and not p.skip)


class PageParser(HTMLParser):
    """Builds the element tree, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.order: list[Node] = [self.root]

    def _close(self, node: Node) -> None:
        self.at = node.parent or self.root

    def _open(self, tags: frozenset | set, limits: frozenset) -> Node | None:
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in limits:
                return None
            node = node.parent
        return node if node.parent is not None else None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.at.parts.append(" ")
        if self.at.tag == "head" and tag not in HEAD_PARTS:
            self._close(self.at)
        if tag in VOID or tag == "html":
            return
        if tag in BLOCKS and (paragraph := self._open({"p"}, LIMITS)):
            self._close(paragraph)
        if tag in CLOSES and (before := self._open(CLOSES[tag], LIMITS)):
            self._close(before)
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        skip = tag in SKIPPED or tag == "header" and not self._open(KEEP_WHOLE, frozenset())
        skip = skip or any(k == "hidden" for k, _ in attrs)
        # A form may wrap the whole page, so it is judged like a name.
        furniture = not skip and tag not in ("body", "article", "main") and (tag == "form" or any(map(is_furniture, named.split())))
        node = Node(tag, self.at, skip or furniture)
        node.named = furniture
        self.at.parts.append(node)
        self.order.append(node)
        self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS and self.at.tag == tag:
            self._close(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and (node := self._open({tag}, frozenset() if tag in BLOCKS else BLOCKS)):
            self._close(node)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and not data.isspace():
            self._close(self.at)
        self.at.parts.append(data)


def spare_wrappers(nodes: list[Node]) -> None:
    """Leave to its density what only its name marks as furniture, if it holds most of the article's text.

    The article is the longest <article>, else the longest <main>, else the page.
    """
    if not any(n.named for n in nodes):
        return
    hidden: set[Node] = set()
    for node in nodes:
        if node.skip and not node.named or node.parent in hidden:
            hidden.add(node)
    size = dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        if node not in hidden:
            size[node] += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
            if node.parent in size:
                size[node.parent] += size[node]
    marked = [max((n for n in nodes if n.tag == tag and n not in hidden), key=size.get, default=None) for tag in ("article", "main")]
    article = marked[0] or marked[1] or nodes[0]
    above, inside, top = set(), {article}, article
    while top is not None:
        above.add(top)
        top = top.parent
    for node in nodes:
        if node.parent in inside:
            inside.add(node)
        if node.named and (node in above or node in inside and 2 * size[node] > size[article]):
            node.skip = False


def measure(nodes: list[Node]) -> None:
    """Counts and densities of all elements, children first."""
    for node in reversed(nodes):
        node.chars = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        for child in node.children():
            node.chars += child.chars
            node.tags += child.tags + 1
            node.link_chars += child.link_chars
            node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    whole = nodes[0]
    links = whole.link_chars / max(1, whole.chars)
    for node in reversed(nodes):
        if node.chars:
            tags, plain = max(1, node.tags), max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + links * node.chars + math.e)
            ratio = node.chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
            node.density = node.chars / tags * max(0.0, math.log(max(ratio, 1.0)) / base)
        node.sum = sum(c.density for c in node.children()) or node.density


def _largest(node: Node) -> Node:
    """The element with the largest density sum in a subtree; the outermost one on a tie."""
    best, stack = node, [node]
    while stack:
        own = stack.pop()
        if own.sum > best.sum:
            best = own
        stack.extend(own.children())
    return best


def content(body: Node) -> set[Node]:
    """The elements chosen as article text."""
    best = _largest(body)
    path = [best]
    while path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    chosen, stack = {best}, [body]
    while stack:
        for child in stack.pop().children():
            if child.density >= threshold and child.density > 0:
                chosen.add(_largest(child))
                stack.append(child)
    whole = {_marked(node, body) for node in chosen}
    return whole | {near for node in whole if node is not body for near in _belonging(node)}


def _marked(node: Node, body: Node) -> Node:
    """The outermost <article> or <main> around an element, or the element itself."""
    found = node
    while node is not body:
        if node.tag in KEEP_WHOLE:
            found = node
        node = node.parent
    return found


def _belonging(node: Node) -> Iterator[Node]:
    """Headings and paragraphs just before an element, and other articles beside an article, unless they are mostly links."""
    beside = node.parent.parts
    for part in reversed(beside[:beside.index(node)]):
        if isinstance(part, Node) and not part.skip:
            if part.tag not in LEADS or 2 * part.link_chars >= part.chars:
                break
            yield part
    if node.tag == "article":
        yield from (n for n in node.parent.children() if n.tag == "article" and 2 * n.link_chars < n.chars)


def blocks(body: Node, chosen: set[Node]) -> list[str]:
    """The chosen elements' text blocks in page order, white space inside a block made one space."""
    out: list[str] = []
    run: list[str] = []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            out.append(text)
        run.clear()

    stack: list[tuple[Node | str | None, bool]] = [(body, False)]
    while stack:
        part, inside = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            if inside:
                run.append(part)
        elif not part.skip:
            inside = inside or part in chosen
            if part.tag in BLOCKS:
                end()
                stack.append((None, False))
            stack.extend((p, inside) for p in reversed(part.parts))
    end()
    return out


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by blank lines; empty for a null, empty or textless page."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    body = next((n for n in parser.order if n.tag == "body"), parser.root)
    nodes = parser.order[parser.order.index(body):] if body.tag == "body" else parser.order
    spare_wrappers(nodes)
    measure(nodes)
    return "\n\n".join(blocks(body, content(body)))


def extract(html: Column) -> Column:
    """Column of `main_text` values."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(h) for h in pages], dtype=object)

    return run(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; repeated pages each get their row."""
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
