"""Main text of web pages by scoring the containers of the page's tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var br wbr img".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
NO_TEXT = frozenset("head script style noscript template iframe svg math object canvas button "
                    "select textarea".split())
ASIDE = frozenset("nav footer aside form menu dialog".split())
NEAR = 8  # containers that a block's points reach
RAW = frozenset("script style textarea title".split())
# A new element of the key ends an open one of the values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article main body td th".split())
# Words of class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer hidden menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promotion recommended related reply "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
# Words that say nothing about what a box holds.
PLAIN = frozenset("area articles bar block body bottom box button buttons card container content form group "
                  "icons inner item items left link links list module panel posts right row section stories "
                  "text title top wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DISCUSSION = frozenset("comment comments disqus reply replies respond".split())
PAGE_TOP = frozenset("header masthead topbar".split())
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
                 r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
                 re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
UNSEEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true"
                    r"|display\s*:\s*none", re.IGNORECASE)
PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Node:
    """An element: its blocks of text lie between ``first`` and ``last``."""

    __slots__ = ("tag", "parent", "skipped", "content", "score", "first", "last", "chars", "links",
                 "attributes", "furniture")

    def __init__(self, tag: str, parent: Node | None, skipped: bool, content: bool, first: int):
        self.tag, self.parent, self.skipped, self.content = tag, parent, skipped, content
        self.score, self.first, self.last, self.chars, self.links = 0.0, first, first, 0, 0
        self.attributes, self.furniture = "", False


def names(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    return {part.lower() for found in NAMES.findall(attributes)
            for part in PARTS.findall(" ".join(found))} if attributes else set()


def is_furniture(tag: str, attributes: str, content: bool) -> bool:
    """Whether an element is marked as page furniture; ``content``: in an article."""
    if tag in ASIDE or (tag == "header" and not content):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if UNSEEN.search(attributes):
        return True
    if content:  # in an article only a name that says nothing else marks furniture
        return any(words <= FURNITURE | PLAIN and words & FURNITURE for words in (
            {part.lower() for part in PARTS.findall(name)}
            for found in NAMES.findall(attributes) for name in " ".join(found).split()))
    return not names(attributes).isdisjoint(FURNITURE | PAGE_TOP)


def read_tree(page: str, spared: set[int] | None = None) -> tuple[
        list[Node], list[tuple[str, Node]]]:
    """The page's elements and its blocks of text with their elements.

    Furniture is read only where ``spared`` has its place among the elements,
    and everywhere without ``spared``.
    """
    node = Node("", None, False, False, 0)
    nodes, blocks, pieces, links = [node], [], [], 0

    def end_block() -> None:
        nonlocal links
        text = " ".join("".join(pieces).split())
        if text:
            owner = node
            while owner.tag in INLINE:
                owner = owner.parent
            blocks.append((text, owner))
            owner.chars += len(text)
            owner.links += min(links, len(text))
        pieces.clear()
        links = 0

    def add_text(text: str) -> None:
        nonlocal links
        if text and not node.skipped:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            above = node
            while above.tag in INLINE:
                if above.tag == "a":
                    links += len(text.strip())
                    break
                above = above.parent

    def close(upto: Node) -> None:
        nonlocal node
        while node is not upto:
            node.last = len(blocks)
            node = node.parent

    at, size = 0, len(page)
    while at < size:
        found = TAG.search(page, at)
        if not found:
            add_text(page[at:])
            break
        add_text(page[at:found.start()])
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br" or tag in VOID:
            pieces.append(" ")
            if tag == "hr":
                end_block()
            continue
        if tag not in INLINE:
            end_block()
        if slash:
            open_one = node
            while open_one.parent and open_one.tag != tag:
                open_one = open_one.parent
            if open_one.parent:
                close(open_one.parent)
            continue
        ends = {"p"} | ENDS.get(tag, set()) if tag not in INLINE else ()
        open_one = node
        while ends and open_one.parent and (open_one.tag not in SCOPES or open_one.tag in ends):
            if open_one.tag in ends:
                close(open_one.parent)
            open_one = open_one.parent
        content = node.content or tag in ("article", "main")
        furniture = is_furniture(tag, attributes, node.content)
        skipped = node.skipped or tag in NO_TEXT or (
            furniture and spared is not None and len(nodes) not in spared)
        node = Node(tag, node, skipped, content, len(blocks))
        node.attributes, node.furniture = attributes, furniture
        nodes.append(node)
        if tag in RAW:
            stop = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = stop.start() if stop else size
    end_block()
    close(nodes[0])
    nodes[0].last = len(blocks)
    for inner in reversed(nodes[1:]):
        inner.parent.chars += inner.chars
        inner.parent.links += inner.links
    return nodes, blocks


def holding_content(page: str) -> set[int]:
    """Places of the elements that are marked as furniture but hold an article,
    a main element or most of the page's text outside links.

    Articles inside others or named as furniture, such as single comments, do
    not count.  A discussion may well be longer than what it discusses, so its
    length counts only where no article has a fifth of it besides.
    """
    nodes, _ = read_tree(page)

    def above(node: Node) -> set[Node]:
        found = set()
        while node:
            found.add(node)
            node = node.parent
        return found

    plain = {n: n.chars - n.links for n in nodes}
    articles = {n: above(n) for n in nodes if n.tag in ("article", "main") and plain[n]
                and not n.parent.content and names(n.attributes).isdisjoint(FURNITURE)}
    holders = set().union(*articles.values())

    def is_discussion(node: Node) -> bool:
        if names(node.attributes).isdisjoint(DISCUSSION):
            return False
        around = above(node)
        return any(5 * (plain[n] - plain[node] * (n in around)) >= plain[node] for n in articles)

    return {i for i, n in enumerate(nodes) if n.furniture and (n in holders or (
        2 * plain[n] > plain[nodes[0]] and not is_discussion(n)))}


def main_text(page: str) -> str:
    """The article's blocks in page order with an empty line between them.

    Every block of text gives its container a point, one for each comma and up
    to three for its length; containers further up get half, a third and so on
    of that.  A container's points count less the more of its text is links.
    The best one is kept, widened to the article element around it, together
    with siblings that score at least a fifth of it, are plain text or hold only
    headings.  Only
    page furniture is left out of it, and only what holds no content.
    """
    nodes, blocks = read_tree(page, holding_content(page))
    if not blocks:
        return ""
    for text, owner in blocks:
        points, depth = 1 + text.count(",") + min(len(text) / 100, 3), 1
        above = owner.parent if owner.tag in TEXT_BLOCKS else owner
        while above and depth <= NEAR:
            above.score += points / depth
            above, depth = above.parent, depth + 1

    def density(node: Node) -> float:
        return node.links / max(node.chars, 1)

    best = max(nodes, key=lambda n: n.score * (1 - density(n)))
    around = best
    while around.parent and around.tag not in ("article", "main"):
        around = around.parent
    best = around if around.parent else best
    def only_headings(node: Node) -> bool:
        return node.first < node.last and all(
            blocks[i][1].tag in HEADINGS for i in range(node.first, node.last))

    floor = best.score * (1 - density(best)) / 5
    chosen = {best} | {n for n in nodes if best.parent and n.parent is best.parent
                       and density(n) < 0.25 and (
                           n.tag in TEXT_BLOCKS or only_headings(n)
                           or n.score * (1 - density(n)) >= floor)}
    kept = {i for n in chosen for i in range(n.first, n.last)}
    return "\n\n".join(blocks[i][0] for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's whole ``html``.

    Other columns are ignored.  A null or empty page, and one without text
    outside its furniture, gives an empty text; repeated rows give equal
    results, and an empty table an empty one.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")
