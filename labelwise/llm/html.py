"""Main-text extraction from web pages by composite text density.

Each block of a page is scored by its characters per tag, adjusted for how
much of it is link text.  The block whose children have the largest sum of
scores holds the article; blocks beside it are kept or dropped by the lowest
score met on the way from it to the page's body, or, inside the same <article>,
by whether they are mostly links.  A block without links that is marked up just
like the one beside it that has the article is a further section of it.  Elements that say what they are (menus,
adverts, forms, reader comments, ...) are left out beforehand, unless most of
the page's text lies in them: then they are its layout.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the text of an article.
SKIPPED = frozenset(
    "applet aside audio button canvas dialog footer head iframe menu nav noscript object script select style "
    "svg template textarea video".split()
)
SKIPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
#: Words in a class or id that name something beside the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments consent "
    "cookie cookies disqus footer form masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promotion related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of text that may well be longer than a short article.
LONG_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts comment commentlist comments consent cookie cookies disqus "
    "newsletter promo promotion replies sidebar sponsor sponsored".split()
)
#: Elements that an opening tag ends where they are still open, up to the given containers.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH_SCOPE = BLOCKS - HEADINGS - {"p"}
#: Stand for any tag of a set in the lists of open elements.
ANY_BLOCK, ANY_SCOPE = "any block", "any scope"


class _Node:
    """A block or link of a page: what it counts, and the range of text pieces that lie in it."""

    __slots__ = (
        "tag", "parent", "children", "chars", "link_chars", "tags", "link_tags", "first", "last", "density", "names", "style"
    )

    def __init__(
        self, tag: str, parent: _Node | None, first: int, names: frozenset[str] = frozenset(), style: str | None = None
    ):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.children: list[_Node] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = 0.0
        self.names = names  # words that say it lies beside the article
        self.style = style  # its class

    @property
    def plain(self) -> int:
        return self.chars - self.link_chars


def _beside_article(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element says that it isn't part of an article."""
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    if (attributes.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in attributes:
        return True
    return bool(re.search(r"display\s*:\s*none", attributes.get("style") or ""))


def _names(tag: str, attributes: dict[str, str | None], in_article: bool) -> frozenset[str]:
    """Words by which an element names itself as something beside the article."""
    if tag in ("html", "body", "main", "article"):
        return frozenset()
    found = {"form"} if tag == "form" or (attributes.get("role") or "").lower() == "form" else set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
        if words and words[0] not in ("has", "no", "with", "without"):
            found.update(SKIPPED_NAMES.intersection(words))
            if not in_article and words[0] == "header":
                found.add("header")
    return frozenset(found)


def _listed_as(tag: str) -> tuple[str, ...]:
    """The lists of open elements that an element of this tag is on."""
    if tag not in BLOCKS:
        return (tag,)
    return (tag, ANY_BLOCK, ANY_SCOPE) if tag in PARAGRAPH_SCOPE else (tag, ANY_BLOCK)


class _Page(HTMLParser):
    """Reads a page into a tree of blocks and a list of text pieces; None parts two blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.root = _Node("body", None, 0)
        self.nodes = [self.root]
        #: Open elements: tag, node (None for inline elements), whether the text inside is skipped.
        self.open: list[tuple[str, _Node | None, bool]] = [("", self.root, False)]
        #: Depths of the open elements of each tag.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.node, self.links, self.articles = self.root, 0, 0

    def _end(self, depth: int) -> None:
        """Close all open elements from this depth on."""
        while len(self.open) > depth:
            tag, node, _ = self.open.pop()
            for name in _listed_as(tag):
                self.depths[name].pop()
            if tag == "a":
                self.links -= 1
            if tag in ("article", "main"):
                self.articles -= 1
            if node is not None:
                if tag in BLOCKS:
                    self.pieces.append(None)
                node.last = len(self.pieces)
                parent = self.node = node.parent
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.tags += node.tags
                parent.link_tags += node.link_tags

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _depth_of(self, tags: Iterable[str], within: Iterable[str] = ()) -> int:
        """Depth of the innermost open element of these tags, 0 if a container in ``within`` comes first."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(within) else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        skipped = self.open[-1][2]
        if tag in BLOCKS:
            if depth := self._depth_of(("p",), (ANY_SCOPE,)):
                self._end(depth)
            if tag == "body" and (depth := self._depth_of(("head",))):
                self._end(depth)
            if tag in ENDED_BY and (depth := self._depth_of(*ENDED_BY[tag])):
                self._end(depth)
            skipped = self.open[-1][2]
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        attributes = dict(attrs)
        skipped = skipped or _beside_article(tag, attributes, self.articles > 0)
        names = frozenset() if skipped else _names(tag, attributes, self.articles > 0)
        node = None
        if not skipped and (tag in BLOCKS or tag == "a" or names):
            node = _Node(tag, self.node, len(self.pieces), names, attributes.get("class"))
            node.link_tags = int(tag == "a")
            self.node.children.append(node)
            self.nodes.append(node)
            self.node = node
        self.links += tag == "a"
        self.articles += tag in ("article", "main")
        for name in _listed_as(tag):
            self.depths[name].append(len(self.open))
        self.open.append((tag, node, skipped))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth_of((tag,), () if tag in BLOCKS else (ANY_BLOCK,)):
            self._end(depth)

    def handle_data(self, data: str) -> None:
        if self.open[-1][2]:
            return
        self.pieces.append(data)
        count = len(data.strip())
        self.node.chars += count
        if self.links:
            self.node.link_chars += count

    def finish(self) -> None:
        self.close()
        self._end(1)
        self.root.last = len(self.pieces)


def _drop_named(read: _Page) -> list[_Node]:
    """Take out the elements that name themselves as something beside the article, and return them.

    A name that most of the page's text goes under, in one element or in many,
    is one of its layout and says nothing.
    """
    named = [x for x in read.nodes if x.names]
    if not named:
        return []
    half = read.root.plain / 2
    titles = [
        x.first for x in read.nodes if x.tag in ("h1", "main") and x.chars or x.tag == "article" and x.plain > half
    ]
    kept: set[_Node] = set()
    first_end: dict[str, int] = {}  # of the kept elements of each name
    last_start: dict[str, int] = {}
    for node in named:
        title = bisect_left(titles, node.first)
        own_text = node.names & LONG_NAMES and not (title < len(titles) and titles[title] < node.last)
        if node.plain > half and not own_text:
            kept.add(node)
            for name in node.names - LONG_NAMES:
                first_end[name] = min(first_end.get(name, node.last), node.last)
                last_start[name] = max(last_start.get(name, node.first), node.first)
    under: dict[str, int] = {}
    ends: dict[str, int] = {}
    for node in named:
        for name in () if node in kept else node.names - LONG_NAMES:
            if node.first >= ends.get(name, 0):  # not inside another of that name
                under[name] = under.get(name, 0) + node.plain
                ends[name] = node.last
    layout = {name for name, plain in under.items() if plain > half}
    dropped: list[_Node] = []
    gone: set[_Node] = set()
    for node in read.nodes:  # parents come before their children
        if node.parent in gone:
            gone.add(node)
        elif node.names and node not in kept:
            # a kept element of the same name beside this one shows that the name is one of the layout
            alike = {x for x in node.names if x in first_end and (first_end[x] <= node.first or node.last <= last_start[x])}
            if node.names - layout - alike:
                gone.add(node)
                dropped.append(node)
    if dropped:
        _subtract(read, dropped)
        read.nodes = [x for x in read.nodes if x not in gone]
        for node in read.nodes:
            node.children = [x for x in node.children if x not in gone]
    return dropped


def _subtract(read: _Page, dropped: list[_Node]) -> None:
    """Take what elements count off the counts of all elements around them."""
    lost = {node: (node.chars, node.link_chars, node.tags, node.link_tags) for node in dropped}
    outermost = set(dropped)
    for node in reversed(read.nodes):  # children come before their parents
        if node not in lost:
            continue
        counts = lost[node]
        if node not in outermost:
            node.chars -= counts[0]
            node.link_chars -= counts[1]
            node.tags -= counts[2]
            node.link_tags -= counts[3]
        if node.parent is not None:
            lost[node.parent] = tuple(map(sum, zip(counts, lost.get(node.parent, (0, 0, 0, 0)))))


def _score(node: _Node, link_share: float) -> float:
    """Composite text density: characters per tag, raised where little of the text and few tags are links."""
    if not node.chars:
        return 0.0
    plain = max(1, node.chars - node.link_chars)
    links = max(1, node.link_chars)
    base = math.log(node.chars / plain * links + link_share * node.chars + math.e)
    return node.chars / node.tags * math.log(node.chars / links * node.tags / max(1, node.link_tags) + 1, base)


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one line each; empty if there is none."""
    if not page:
        return ""
    read = _Page()
    read.feed(page)
    read.finish()
    named = _drop_named(read)
    link_share = read.root.link_chars / max(1, read.root.chars)
    for node in read.nodes:
        node.density = _score(node, link_share)
    blocks = [x for x in read.nodes if x.tag != "a"]
    best = max(blocks, key=lambda x: sum(child.density for child in x.children))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    articles = [i for i, x in enumerate(path) if x.tag == "article"]
    marked = set(path[: articles[-1] + 1]) if articles else set()  # an article's own short blocks belong to it
    dropped = [(x.first, x.last) for x in named]
    for outer, inner in zip(path[1:], path):
        least = min(threshold, inner.density / 2)  # a story may go on in a block much like its first
        for child in outer.children:
            listed = child.link_chars * 2 > child.chars
            section = (child.tag, child.style, child.link_tags) == (inner.tag, inner.style, 0)
            dense = child.density >= least or child.tag in HEADINGS or section
            if child is not inner and child.tag != "a" and (listed if outer in marked else not dense):
                dropped.append((child.first, child.last))
    pieces, at = [], 0
    for first, last in sorted(dropped):
        pieces += [*read.pieces[at:first], None]
        at = max(at, last)
    pieces += [*read.pieces[at:], None]
    lines, line = [], []
    for piece in pieces:
        if piece is not None:
            line.append(piece)
        elif line:
            lines.append(" ".join("".join(line).split()))
            line = []
    return "\n".join(x for x in lines if x)


@F.pandas_udf(T.StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text, na_action=None).astype(object)


def extract_main_text(pages: DataFrame, html: str | Column = "html") -> Column:
    """A column with the main text of each row's page.

    ``html`` names the column, or is an expression over ``pages``.  A null or
    empty page gives an empty text.  Malformed markup is read as browsers read
    it in the common cases: paragraphs, list items and cells end where the next
    one starts.  Rows are independent, so there is no shuffle.
    """
    column = pages[html] if isinstance(html, str) else html
    return _main_texts(column.cast("string"))
