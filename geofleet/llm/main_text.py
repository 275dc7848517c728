"""Main text of web pages by composite text density.

Every element of the page gets its characters per tag, lowered where they are
link text. The element whose children's densities sum highest is the core of the
article, which goes up to where its other dense parts and its title stand. Parts
that are mostly links and thinner than every element between the core and the
page's body are left out (Sun et al., 2011).
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm.bytetext import slices
from geofleet.session import ship_package

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't page text.
RAW = frozenset("script style noscript template textarea title iframe svg math object select button".split())
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside form dialog menu".split())
#: Elements that flow within a block's text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Classes, ids and roles of readers' comments.
COMMENT_NAMES = frozenset("comment comments comment-list comment-respond comments-area commentlist disqus disqus_thread replies reply respond".split())
#: Classes, ids and roles of surroundings, as whole names: "has-sidebar" is a page's content.
#: They say nothing of headings, paragraphs and parts of a line, whose ids often come from their words.
AROUND_NAMES = COMMENT_NAMES | frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies disclaimer "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation nav-links nav-menu "
    "newsletter-signup page-footer post-navigation related-articles related-posts share-buttons sidebar-left sidebar-right site-footer "
    "site-navigation social-links social-share widget-area".split()
)
#: Elements that end when another of their kind begins beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements inside which an open one of those isn't ended.
SCOPES = frozenset("article section main div ul ol dl table td th body blockquote".split())

#: Characters that a site's own lines outside a marked article may have in all, however short the article.
SITE_LINES = 200
#: Links that a block outside marked articles needs to be taken for a list of links.
LINK_LIST = 3

#: Elements of headings, by rank.
HEADINGS = {f"h{rank}": rank for rank in range(1, 7)}

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*)(?:>|$)", re.S)
#: A site's own line at the end of a page.
_RIGHTS = re.compile(r"(?:copyright\s*)?(?:©|\(c\))|copyright\s+\d{4}\b", re.I)
_NAME = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    """An element with the totals of its subtree."""

    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total", "rank", "articles", "mains", "plain", "comments", "out", "inside")

    def __init__(self, tag: str, parent: Node | None, names: frozenset[str] = frozenset()):
        self.tag, self.parent = tag, parent
        #: Whether it is, or lies in, an element that marks a page's own content.
        self.inside = tag in ("article", "main") or parent is not None and parent.inside
        self.out, self.comments = _surrounds(tag, names, self.inside), not names.isdisjoint(COMMENT_NAMES)
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        #: Of the highest heading in it; 7 without any.
        self.rank = HEADINGS.get(tag, 7)
        self.mains = int(tag == "main")
        self.articles = self.mains or int(tag == "article")
        self.plain = 0


def _surrounds(tag: str, names: frozenset[str], inside: bool) -> bool:
    if tag in AROUND or tag in RAW:
        return True
    if tag == "header":
        return not inside
    return tag not in ("html", "body", "main", "article") and not names.isdisjoint(AROUND_NAMES)


def _names(tag: str, attributes: str, inside: bool) -> frozenset[str]:
    """The names that tell an element's role. A section's id within an article comes from its title."""
    if tag == "p" or tag in HEADINGS or tag in INLINE:
        return frozenset()
    names: set[str] = set()
    for kind, a, b, c in _NAME.findall(attributes):
        found = (a or b or c).lower().split()
        names.update(COMMENT_NAMES.intersection(found) if inside and tag == "section" and kind.lower() == "id" else found)
    return frozenset(names)


class _Path:
    """The open elements, with the places of each kind, so that none has to be searched for."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}
        self.scopes = [0]

    def open(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        if node.tag in SCOPES:
            self.scopes.append(len(self.nodes))
        self.nodes.append(node)

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of these kinds; 0 without any."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, place: int) -> None:
        """End the element at a place and all in it."""
        while len(self.nodes) > place:
            tag = self.nodes.pop().tag
            self.places[tag].pop()
            if tag in SCOPES:
                self.scopes.pop()


def _release(root: Node) -> None:
    """Count every element's own text, and unmark surroundings that hold the page's.

    Those hold a main, all articles of the page, or most of its text outside links.
    Where other articles stand outside, that much text counts only with an article in
    it. Readers' comments often outweigh a post and may be articles themselves, so
    they need nine tenths of the text.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(part for part in node.parts if isinstance(part, Node))
    for node in reversed(nodes):
        node.chars = sum(len(" ".join(part.split())) for part in node.parts if isinstance(part, str))
        node.plain = 0 if node.tag == "a" else node.plain + node.chars
        if up := node.parent:
            up.plain += node.plain
            up.mains += node.mains
            up.articles += 0 if node.comments else node.articles
    for node in nodes:
        if node.out and node.tag not in RAW:
            most = 2 * node.plain > root.plain
            if node.comments:
                own = 10 * node.plain > 9 * root.plain
            elif root.articles:
                own = node.articles == root.articles or node.articles and most
            else:
                own = most
            node.out = not (own or node.mains)


def parse(page: str) -> Node:
    """The page's elements, with those that surround an article marked."""
    root = Node("body", None)
    path = _Path(root)
    at = 0
    while match := _TAG.search(page, at):
        if match.start() > at:
            path.nodes[-1].parts.append(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if place := path.last([tag]):
                path.close(place)
            continue
        if tag in ("html", "body", "head"):
            continue
        if tag not in INLINE:
            # A block ends an open paragraph, and an item ends the item before it.
            place = path.last(SIBLINGS.get(tag, set()) | {"p"})
            if place and place >= path.scopes[-1]:
                path.close(place)
        node = path.nodes[-1]
        child = Node(tag, node, _names(tag, match[3], node.inside))
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not match[3].rstrip().endswith("/"):
            path.open(child)
    path.nodes[-1].parts.append(page[at:])
    _release(root)
    return root


def _order(root: Node) -> list[Node]:
    """Elements that may hold the article, parents first."""
    out, rest = [], [root]
    while rest:
        node = rest.pop()
        out.append(node)
        rest.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.out)
    return out


def _density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    """Characters per tag, lowered where they are link text; ``share`` is the page's part of link text."""
    if not chars:
        return 0.0
    plain, links = max(chars - link_chars, 1), max(link_chars, 1)
    base = math.log(chars / plain * links + share * chars + math.e)
    ratio = chars / links * max(tags, 1) / max(link_tags, 1)
    density = chars / max(tags, 1) * math.log(max(ratio, 1) + 1e-9) / math.log(base) if base > 1 else 0.0
    return max(density, 0.0)


def _whole(core: Node, least: float, share: float) -> Node:
    """The element that holds all of the article around its core.

    That is the outermost article element around the core, or else main. Without
    either, and for more articles side by side, it is the highest element in which
    something as dense as ``least`` or a higher heading before it stands beside the rest.
    """
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    articles = [node for node in path if node.tag == "article"]
    top = node = (articles or [node for node in path if node.tag == "main"] or [core])[-1]
    while node.tag != "main" and (up := node.parent):
        at = next(i for i, part in enumerate(up.parts) if part is node)
        beside = [(i, part) for i, part in enumerate(up.parts) if isinstance(part, Node) and part is not node and not part.out]
        if articles:
            more = any(part.articles and part.density >= least > 0 for _, part in beside)
        else:
            loose = sum(len(" ".join(part.split())) for part in up.parts if isinstance(part, str))
            more = _density(loose, 0, 0, 0, share) >= least > 0
            more = more or any(part.density >= least > 0 or i < at and part.rank < top.rank for i, part in beside)
        top, node = up if more else top, up
    return top


def article(root: Node) -> tuple[Node, float]:
    """The element that holds the article, and the least density from its core up to the body."""
    nodes = _order(root)
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if up := node.parent:
            up.chars += node.chars
            up.tags += node.tags + (node.tag not in INLINE or node.tag == "a")
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.rank = min(up.rank, node.rank)
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, share)
        node.total = max(node.total, node.density)
        if node.parent:
            node.parent.total += node.total if node.tag in INLINE else node.density
    # A short article may weigh less than the site's own lines beside it.
    own = sum(n.chars for n in nodes if n.inside and not (n.parent and n.parent.inside))
    marked = own > 0 and root.chars - own <= max(own, SITE_LINES)
    best = max((n for n in nodes if n.tag not in INLINE and (n.inside or not marked)), key=lambda n: n.total)
    least, up = best.density, best
    while up := up.parent:
        least = min(least, up.density)
    return _whole(best, least, share), least


def main_text(page: str) -> str:
    """The article's blocks, each on one line, with an empty line between them."""
    best, least = article(parse(page))
    blocks: list[list[str]] = [[]]
    rest: list[Node | str | None] = [best]
    while rest:
        part = rest.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.out and (part is best or part.inside or part.link_tags < LINK_LIST or 2 * part.link_chars <= part.chars or part.density >= least):
            inline = part.tag in INLINE
            rest.extend([*([] if inline else [None]), *reversed(part.parts), *([] if inline else [None])])
    lines = [line for block in blocks if (line := " ".join(html.unescape("".join(block)).split()))]
    while lines and not best.inside and len(lines[-1]) <= SITE_LINES and _RIGHTS.match(lines[-1]):
        lines.pop()
    return "\n\n".join(lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page: its article without what surrounds it.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Pages
    without text, null and empty ones give an empty text. Repeated rows stay.
    """
    ship_package(spark)
    cells = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return cells.mapInArrow(_extract, "page_id bigint, url string, text string")
