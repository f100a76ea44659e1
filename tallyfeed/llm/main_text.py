"""Main text of web pages by scoring their trees.

A page is parsed into a tree of elements.  What can't be article text is taken out first: scripts,
styles, forms, menus, and elements that their tag, role, class or id names as headers, footers,
sidebars, notices, adverts or reader comments.  Every paragraph then passes points for its length and
its commas to the elements around it, less with each level.  Points are discounted by the share of
text that lies in links.  The element with the most points is the article's container; it is kept
whole, together with the siblings that aren't lists of links.  A container inside an ``article``
or ``main`` element stands for all of that element.

Character references are decoded, white space inside a block becomes one space, and blocks are
joined by line feeds in page order.  Nothing else is dropped or cut.

Null and empty pages, and pages without any text, give an empty text.  Unclosed, crossed and
unfinished tags are read as browsers do, roughly.  Repeated rows and other columns stay as they are,
but for earlier columns ``text`` and ``n_chars``, which are replaced.
"""

from __future__ import annotations

import html
import re
from collections.abc import Container
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A comment, a declaration, or a tag with its attributes.  A quote counts only after "=".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
                     | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""",
                     re.S | re.X)
_NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACES = re.compile(r"\s+")

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style title textarea xmp iframe noembed noframes noscript".split())
# Elements that never hold article text.
UNWANTED = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noembed noframes noscript
    object script select style svg template textarea title video audio""".split())
# Elements that begin and end a block of text; any of them also ends an open paragraph.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
# What a start tag ends when it is still open, up to the elements that enclose such parts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"tr"}, "option": {"option"}, "tbody": {"thead", "tbody"}, "tfoot": {"thead", "tbody"}}
ENCLOSING = frozenset("ul ol menu dl table select".split())
# Words of a class, an id or a role that name parts around an article.
AROUND = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice notices pager pagination paywall popup promo promotion recommended related replies share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre td blockquote li dd div section article main body".split())
WHOLE = frozenset(["article", "main"])

# Points of a paragraph: one, one for each comma, and one for every hundred characters up to three.
CHARS_PER_POINT, MOST_LENGTH_POINTS = 100, 3
# Levels that points rise; each passes on half of what the one below it got.
LEVELS = 5
# From this share of linked text on, a sibling or a list is a menu.
MENU_SHARE, MENU_LINKS = 0.6, 3


@dataclass
class Node:
    """An element; ``parts`` holds its texts and elements in page order."""

    tag: str
    parent: Node | None = None
    names: frozenset[str] = frozenset()
    parts: list = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    linked: int = 0
    links: int = 0
    has_article: bool = False
    has_heading: bool = False

    def link_share(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def is_menu(self) -> bool:
        return self.links >= MENU_LINKS and self.link_share() >= MENU_SHARE


def _names(rest: str) -> frozenset[str]:
    if "=" not in rest:
        return frozenset()
    return frozenset(word.lower() for m in _NAMES.finditer(rest) for word in _WORD.findall(m[2] or m[3] or m[4] or ""))


def parse(page: str) -> list[Node]:
    """The elements of a page in the order they begin; the first one holds all others."""
    here = Node("html")
    nodes, still_open, at = [here], {}, 0

    def close(tags: Container[str], within: Container[str] = ()) -> None:
        """End the innermost open element of ``tags``, and all that began inside it."""
        nonlocal here
        found = here
        while found.parent is not None and found.tag not in tags:
            if found.tag in within:
                return
            found = found.parent
        while found.parent is not None and here is not found.parent:
            still_open[here.tag] -= 1
            here = here.parent

    while at < len(page):
        markup = _MARKUP.search(page, at)
        until = markup.start() if markup else len(page)
        if until > at:
            here.parts.append(html.unescape(page[at:until]))
        if not markup:
            break
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if markup["end"]:
            if still_open.get(tag):
                close({tag})
            continue
        if tag in BLOCKS and still_open.get("p"):
            close({"p"}, {"table", "select"})
        if any(still_open.get(t) for t in ENDS.get(tag, ())):
            close(ENDS[tag], ENCLOSING)
        node = Node(tag, here, _names(markup["rest"]))
        here.parts.append(node)
        nodes.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag not in VOID and not (markup["rest"].endswith("/") and tag in ("svg", "path")):
            still_open[tag] = still_open.get(tag, 0) + 1
            here = node
    return nodes


def _is_around(node: Node) -> bool:
    """The element holds something other than the article."""
    if node.tag in UNWANTED:
        return True
    if node.tag == "header" or "header" in node.names:
        # An article's own header holds its heading.
        return not (node.has_heading and _inside(node, WHOLE)) and not node.has_article
    return bool(node.names & AROUND) and node.tag not in ("html", "body") and not node.has_article


def _inside(node: Node, tags: frozenset[str]) -> bool:
    while node.parent is not None:
        node = node.parent
        if node.tag in tags:
            return True
    return False


def _drop_surroundings(nodes: list[Node]) -> list[Node]:
    """Empty the elements around the article; returns those that are left."""
    for node in reversed(nodes):
        # An article that is itself named as a comment or an advert proves nothing.
        if node.parent is not None:
            own = node.tag in WHOLE and not node.names & AROUND
            node.parent.has_article |= own or node.has_article
            node.parent.has_heading |= node.tag in HEADINGS or node.has_heading
    gone: set[int] = set()
    for node in nodes:
        if node.parent is not None and (id(node.parent) in gone or _is_around(node)):
            gone.add(id(node))
            node.parts = []
    return [node for node in nodes if id(node) not in gone]


def _measure(nodes: list[Node]) -> None:
    """Count the characters, linked characters and links of every element, and hand out points."""
    for node in reversed(nodes):
        texts = [part for part in node.parts if isinstance(part, str)]
        own = sum(len(_SPACES.sub(" ", text).strip()) for text in texts)
        node.chars += own
        if node.tag == "a":
            node.linked, node.links = node.chars, 1
        # Inline elements belong to the paragraph around them.
        inline = [part for part in node.parts if isinstance(part, Node) and part.tag not in BLOCKS]
        length = own + sum(part.chars for part in inline)
        if node.tag in PARAGRAPHS and length:
            commas = sum(text.count(",") for text in texts)
            points = 1 + commas + min(length / CHARS_PER_POINT, MOST_LENGTH_POINTS)
            above = node if node.tag not in ("p", "pre", "li", "td", "dd") or node.parent is None else node.parent
            for _ in range(LEVELS):
                above.points += points
                points /= 2
                if above.parent is None:
                    break
                above = above.parent
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.links += node.links


def _container(nodes: list[Node]) -> list[Node]:
    """The elements that make up the article, in page order."""
    best = max(nodes, key=lambda node: node.points * (1 - node.link_share()))
    whole = best
    while whole.parent is not None and whole.tag not in WHOLE:
        whole = whole.parent
    if whole.tag in WHOLE:
        best = whole
    if best.parent is None:
        return [best]
    return [part for part in best.parent.parts
            if part is best or (isinstance(part, Node) and part.chars and not part.is_menu())]


def _blocks(kept: list[Node]) -> list[str]:
    """Texts of the blocks of the kept elements."""
    blocks, line = [], []

    def finish() -> None:
        text = _SPACES.sub(" ", "".join(line)).strip()
        if text:
            blocks.append(text)
        line.clear()

    # A stack instead of recursion: pages may nest deeply.
    todo: list = [part for node in reversed(kept) for part in (None, node, None)]
    while todo:
        part = todo.pop()
        if part is None:
            finish()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not (part.tag in ("ul", "ol", "div", "table") and part.is_menu() and part not in kept):
            edge = [None] if part.tag in BLOCKS else []
            todo += [*edge, *reversed(part.parts), *edge]
    finish()
    return blocks


def main_text(page: str | None) -> str:
    """The article of one page."""
    if not page:
        return ""
    nodes = _drop_surroundings(parse(page))
    _measure(nodes)
    return "\n".join(_blocks(_container(nodes)))


@F.arrow_udf(T.StringType())
def article_text(pages: pa.Array) -> pa.Array:
    """The articles of a column of pages."""
    return pa.array((main_text(page.as_py()) for page in pages), pa.string())


def extract_articles(pages: DataFrame, page: Column | str = "html") -> DataFrame:
    """Add the ``text`` of the article on each page and its length ``n_chars`` in characters."""
    source = F.col(page) if isinstance(page, str) else page
    return pages.withColumn("text", article_text(source)).withColumn("n_chars", F.length("text").cast("long"))
