"""A small, forgiving HTML reader that yields block elements and their text."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as text.
HIDDEN = frozenset("script style template noscript iframe title textarea svg object audio video canvas"
                   " annotation annotation-xml mphantom".split())
# Of these only drawings and formulas may close themselves with "/>".
SELF_CLOSING = frozenset("svg annotation annotation-xml mphantom".split())
# Controls of a form; their labels are no text of the page.
CONTROLS = frozenset("label button select datalist".split())
# Names of things that are put into a line of text without belonging to it.
INSERTED = frozenset("ad ads advert adverts advertisement sponsored promo cookie consent notice newsletter subscribe share sharing social".split())
# Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark math nobr q ruby rp rt s samp small span"
    " strike strong sub sup time tt u var".split())
# The parts of a formula; the whole formula is one inline element.
FORMULA = frozenset(
    "maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mprescripts mroot mrow ms mspace msqrt mstyle msub"
    " msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
# An element on the left is ended by the start of one on the right.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
# These keep what is open outside of them from being ended by what starts inside.
SCOPES = frozenset("html body table td th ul ol dl select article section div main aside nav header footer".split())

# A quote opens a value only directly behind "="; anywhere else in a tag it is an ordinary character.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attrs>(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|(?!["'])[^\s>]*+)|(?!\s*+=)))*+)>|<[!?/][^>]*>""",
    re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMING = ("class", "id", "role", "itemprop")


@dataclass(slots=True)
class Block:
    """A block element: its place in the tree, and the text that belongs to no smaller block.

    Text that stands beside smaller blocks is a block of its own, with the tag "text".
    """

    tag: str
    parent: int
    depth: int
    tokens: frozenset[str] = frozenset()
    texts: list[tuple[int, str]] = field(default_factory=list)
    link_chars: int = 0
    elements: int = 0
    start: int = 0


def _tokens(attributes: str) -> frozenset[str]:
    found = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() in NAMING:
            found.update(t.lower() for t in _TOKEN.findall(html.unescape(value)))
    return frozenset(found)


def parse(source: str) -> list[Block]:
    """The page's blocks in document order; block 0 is the whole page.

    Each text comes with its order on the page, one text per stretch without a
    block boundary.  An unfinished tag at the end of the page is dropped.
    """
    blocks = [Block("page", -1, 0)]
    stack: list[tuple[str, int]] = [("page", 0)]  # open elements with the block each belongs to
    order, joined, at, links = 0, False, 0, 0
    linked: dict[int, int] = {}  # characters within links of each text

    def text(piece: str) -> None:
        nonlocal order, joined
        piece = html.unescape(piece)
        block = blocks[stack[-1][1]]
        if joined and block.texts and block.texts[-1][0] == order:
            block.texts[-1] = (order, block.texts[-1][1] + piece)
        else:
            order += 1
            block.texts.append((order, piece))
        joined = True
        if links:
            linked[order] = linked.get(order, 0) + len(piece.strip())

    while at < len(source):
        start = source.find("<", at)
        if start < 0:
            text(source[at:])
            break
        if start > at:
            text(source[at:start])
        tag = _TAG.match(source, start)
        if not tag:
            if start + 1 == len(source) or source[start + 1].isalpha() or source[start + 1] in "/!?":
                break  # cut off within a tag
            text("<")
            at = start + 1
            continue
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if name in FORMULA:
            if name in ("mtd", "mspace"):
                text(" ")
            continue
        if tag["end"]:
            if name in INLINE or any(open_name == name for open_name, _ in stack):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == name:
                        links -= sum(open_name == "a" for open_name, _ in stack[i:])
                        del stack[i:]
                        break
                    if name in INLINE and stack[i][0] not in INLINE:
                        break
            joined = joined and name in INLINE
            continue
        if name in CONTROLS and (end := re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)):
            at = end.end()
            continue
        if name in HIDDEN:
            if name not in SELF_CLOSING or not tag["attrs"].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            continue
        blocks[stack[-1][1]].elements += 1
        if name in VOID:
            if name == "br":
                text(" ")
            elif name == "hr":
                joined = False
            continue
        tokens = _tokens(tag["attrs"])
        if name in INLINE and not tokens & INSERTED:
            stack.append((name, stack[-1][1]))
            links += name == "a"
            continue
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == "p" or name in ENDED_BY.get(stack[i][0], ()):
                links -= sum(open_name == "a" for open_name, _ in stack[i:])
                del stack[i:]
                break
            if stack[i][0] in SCOPES:
                break
        parent, order = stack[-1][1], order + 1
        blocks.append(Block(name, parent, blocks[parent].depth + 1, tokens, start=order))
        stack.append((name, len(blocks) - 1))
        joined = False
    return _with_text_blocks(blocks, linked)


def _with_text_blocks(blocks: list[Block], linked: dict[int, int]) -> list[Block]:
    """The blocks in page order, with a block for each text that stands beside others."""
    containers = {b.parent for b in blocks}
    loose = []
    for i, block in enumerate(blocks):
        if i in containers:
            loose += [Block("text", i, block.depth + 1, texts=[t], start=t[0]) for t in block.texts if t[1].strip()]
            block.texts = []
    every = blocks + loose
    order = sorted(range(len(every)), key=lambda i: every[i].start)
    place, ordered = {old: new for new, old in enumerate(order)}, [every[i] for i in order]
    for block in ordered:
        block.parent = place.get(block.parent, -1)
        block.link_chars = sum(linked.get(text, 0) for text, _ in block.texts)
    return ordered
