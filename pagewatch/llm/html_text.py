"""Main text of web pages by composite text density.

A page becomes a tree. Parts that are rarely the article (menus, footers,
forms, adverts, comments and so on) are left out by their element or by the
words of their class and id, unless they hold an article element or most of
the text: then they are a frame around it. For every other node the density is its
characters outside links per tag; a link's text counts for nothing. The node
whose children have the largest sum of densities holds the main text. If an
article element encloses it, that is the article. Otherwise the parts beside it
on the way up to the main element or the body must be comparable: their
characters outside links must stand in blocks at least half as long as those of
the main text. Tags in a paragraph or around it do not count there, so a short
section of the article stays while link lists, teasers and short comments go.
Headings and single lines next to the main text stay with it, and so does what
stands between two comparable parts, unless it is a list of links.

A header element outside an article is part of it if it stands with the main
text, apart from the site's menu. Headings and paragraphs are never judged by
their class or id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is raw text, not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())
# Elements that are never part of an article.
DROPPED = RAW | frozenset("head select template svg canvas object audio video".split())
# Elements that are not part of an article unless they wrap it.
DOUBTFUL = frozenset("nav footer aside form button dialog menu".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that group other blocks; menus and teasers are built from them.
GROUPS = frozenset("div section center table tbody tr td th ul ol dl".split())
# Elements whose short lines form one block.
WHOLE = frozenset("table pre figure".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A part beside the main text needs blocks of at least this share of its length.
COMPARABLE = 0.5
# Start tags that end an open element of these names within the same parent.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
# Elements that an implied end never crosses.
SCOPES = frozenset("html body table ul ol dl article section main div td th blockquote".split())
ROOTS = frozenset(("article", "main"))
# Elements whose class or id says nothing about whether they belong to the article.
TRUSTED = INLINE | HEADINGS | frozenset(("p", "html", "body", *ROOTS))
# Words of a class or id that mark a part as not belonging to the article.
NOT_ARTICLE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|footer|header|masthead|cookies?|consent|notice|newsletter|subscribe|popup|modal|comments?|replies|disqus|"
    r"related|share|sharing|social|widget|toolbar|pagination)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Classes and ids of reader comments, which may be longer than the article and be article elements themselves.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|replies|disqus)(?:[_-](?:area|list|section|thread))?(?:$|\s)", re.IGNORECASE)
HIDING_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z|(?=[\"']))", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s\"'=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"']++)))?+|\"[^\"]*+\"|'[^']*+'")


class Node:
    """An element with its text pieces and child nodes in page order."""

    __slots__ = ("name", "parent", "parts", "dropped", "doubt", "root", "chars", "holds_root", "tags", "density", "total", "linked", "squares")

    def __init__(self, name: str, parent: Node | None, attributes: str = ""):
        self.name, self.parent, self.dropped = name, parent, name in DROPPED
        self.root: Node | None = parent and (parent if parent.name in ROOTS else parent.root)
        self.doubt = _doubt(name, attributes, self.root is not None)
        self.parts: list[str | Node] = []


def _doubt(name: str, attributes: str, within_article: bool) -> str:
    """Why a part may not belong to the article: "comments", "part" for any other reason, or nothing."""
    doubt = "part" if name in DOUBTFUL or (name == "header" and not within_article) else ""
    if not attributes or name in ROOTS or name in ("html", "body"):
        return doubt
    named = name not in TRUSTED
    for match in _ATTRIBUTE.finditer(attributes):
        key, value = (match[1] or "").lower(), match[2] or match[3] or match[4] or ""
        if named and key in ("class", "id") and COMMENTS.search(value):
            return "comments"
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true") or (key == "role" and value.lower() in HIDING_ROLES):
            doubt = "part"
        elif named and key in ("class", "id") and NOT_ARTICLE.search(value):
            doubt = "part"
    return doubt


def _close(at: Node, names: set[str] | frozenset[str], scopes: frozenset[str] = frozenset()) -> Node:
    """The parent of the nearest open element with one of `names`, or `at`."""
    node = at
    while node.parent is not None and node.name not in names:
        if node.name in scopes:
            return at
        node = node.parent
    return node.parent or at


def parse(page: str) -> Node:
    """The tree of a page; unclosed and wrongly nested elements are repaired."""
    root = at = Node("html", None)
    position, size = 0, len(page)
    while position < size:
        match = _TOKEN.search(page, position)
        if match is None:
            at.parts.append(page[position:])
            break
        if match.start() > position:
            at.parts.append(page[position : match.start()])
        position = match.end()
        if match[2] is None:
            continue
        name = match[2].lower()
        if match[1]:
            if name not in VOID:
                at = _close(at, {name}, frozenset() if name not in INLINE else SCOPES)
            continue
        if name in VOID:
            at.parts.append(" ")
            if name == "hr":
                at.parts.append(Node(name, at))
            continue
        if name not in INLINE:
            at = _close(at, {"p"}, SCOPES)
            if name in ENDS:
                at = _close(at, ENDS[name], SCOPES - ENDS[name])
        node = Node(name, at, match[3])
        at.parts.append(node)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, position)
            position = end.end() if end else size
        elif not match[3].endswith("/") or name not in ("path", "use", "circle"):
            at = node
    _drop_doubtful(root)
    return root


def _in_order(root: Node) -> list[Node]:
    """Kept nodes, parents before children."""
    nodes = [root]
    for node in nodes:
        nodes += [p for p in node.parts if isinstance(p, Node) and not p.dropped]
    return nodes


def _drop_doubtful(root: Node) -> None:
    """Drop the doubtful parts that are no frame around the article.

    A frame holds an article or main element, or most of the text outside
    links of the article around it. Without an article, the page counts.
    """
    nodes = _in_order(root)
    for node in reversed(nodes):
        inner = [p for p in node.parts if isinstance(p, Node) and not p.dropped]
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.chars = 0 if node.name == "a" else own + sum(x.chars for x in inner)
        node.holds_root = any(x.name in ROOTS or x.holds_root for x in inner)
    marked, doubted = False, set()
    for node in nodes:
        if node.doubt or node.parent in doubted:
            doubted.add(node)
        elif node.name in ROOTS:
            marked = True
    for node in nodes:
        if node.doubt:
            around = node.root or root
            if node.doubt == "comments":
                frame = 0 < node.chars == around.chars
            else:
                frame = node.holds_root and (node.root is None or node.root.name == "main")
                frame = frame or (2 * node.chars > around.chars and (node.root is not None or not marked))
            node.dropped = not frame


def _measure(node: Node) -> None:
    """Set the sizes of a node whose children have theirs."""
    inner = [p for p in node.parts if isinstance(p, Node) and not p.dropped]
    own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
    chars = own + sum(x.chars for x in inner)
    node.linked = sum(x.linked for x in inner) + (chars if node.name == "a" else 0)
    node.chars = 0 if node.name == "a" else chars
    node.tags = 1 + sum(x.tags for x in inner)
    node.density = node.chars / node.tags
    node.total = own + sum(x.density for x in inner)
    line = node.chars if node.name in WHOLE else own + sum(x.chars for x in inner if x.name in INLINE)
    node.squares = line**2 + (0 if node.name in WHOLE else sum(x.squares for x in inner if x.name not in INLINE))


def _block_length(node: Node) -> float:
    """The length of the block in which an average character outside links stands."""
    return node.squares / node.chars if node.chars else 0.0


def _is_apart(part: Node, beside_main: bool) -> bool:
    """Whether a part with short blocks is more than a line or list of the main text next to it."""
    if part.name in HEADINGS or part.name in INLINE:
        return False
    if part.name in GROUPS and part.linked > part.chars:
        return True
    if not beside_main:
        return True
    return part.name in ("div", "section", "center", "td") and any(isinstance(p, Node) and p.name not in INLINE for p in part.parts)


def densest(nodes: list[Node]) -> Node:
    """The node whose children have the largest sum of densities; `nodes` stand parents before children."""
    for node in reversed(nodes):
        _measure(node)
    return max(nodes, key=lambda n: n.total)


def _keep_headline(best: Node, top: Node) -> None:
    """Take back the header that stands with the main text, unless a menu shows that it is the site's."""
    for around in (best, best.parent):
        if around is None or around is top or around.name == "body":
            return
        inner = [p for p in around.parts if isinstance(p, Node)]
        if not any(p.name == "nav" for p in inner):
            for part in inner:
                if part.name == "header" and part.doubt == "part" and not any(x.name == "nav" for x in _in_order(part)):
                    part.dropped = False
                    densest(_in_order(part))


def _prune(at: Node, least: float, below: Node | None, beside_main: bool) -> None:
    """Drop the parts of `at` that do not compare with the main text."""
    parts = [p for p in at.parts if isinstance(p, Node) and not p.dropped]
    comparable = [i for i, part in enumerate(parts) if part is below or _block_length(part) >= least]
    for i, part in enumerate(parts):
        if part is below or part.name == "header" or _block_length(part) >= least:
            continue
        if comparable and comparable[0] < i < comparable[-1]:
            part.dropped = part.name in GROUPS and part.linked > part.chars
        else:
            part.dropped = _is_apart(part, beside_main)


def main_node(root: Node) -> Node:
    """The subtree that holds the main text; parts in it that do not belong are dropped."""
    nodes = _in_order(root)
    best = densest(nodes)
    top = next((n for n in nodes if n.name == "body"), root)
    outer = best
    while outer is not None and outer.name not in ROOTS:
        outer = outer.parent
    if outer is not None and outer.name == "article":
        return outer
    top = outer or top
    _keep_headline(best, top)
    least, at, below = COMPARABLE * _block_length(best), best, None
    while True:
        _prune(at, least, below, beside_main=at is best or at is not top)
        if at is top or at.parent is None:
            return at
        at, below = at.parent, at


def _blocks(node: Node) -> Iterator[str]:
    """Runs of text between block boundaries, in page order."""
    line: list[str] = []
    todo: list[str | Node | None] = [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if part is None or part.name not in INLINE:
            yield "".join(line)
            line = []
        if part is not None and not part.dropped:
            if part.name not in INLINE:
                todo.append(None)
            todo += reversed(part.parts)
    yield "".join(line)


def main_text(page: str | None) -> str:
    """The article of a page: blocks joined by an empty line.

    Character references are decoded and white space within a block becomes
    one space. A null page, or one without text, gives an empty string.
    """
    blocks = (" ".join(unescape(block).split()) for block in _blocks(main_node(parse(page or ""))))
    return "\n\n".join(block for block in blocks if block)


def main_text_column(page: Column) -> Column:
    """`main_text` of a string column."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(F.coalesce(page, F.lit("")))
