"""A web page as a small tree of layout boxes that hold its text blocks.

Only elements that lay out a page (``div``, ``nav``, ``article`` and so on) become
boxes. Paragraphs, headings and list items are text blocks of the box around them, and
inline markup vanishes, so the tree stays small however long the page is.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

#: Elements that become boxes.
BOXES = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header html main menu nav ol "
    "section table ul".split()
)
#: Elements that end the text block before them.
BREAKS = BOXES | frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary tbody td tfoot th thead tr".split()
)
#: Elements whose content is never text of the page.
UNSEEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
#: Boxes that hold menus, adverts and the like by their element.
ASIDE_TAGS = frozenset("aside dialog form menu nav".split())
#: The same by a word in the class, id or role.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset("comment comments reply replies".split())
#: First parts of class names that describe the page as a whole, as in ``has-sidebar``.
_ABOUT_PAGE = frozenset("has is no not with without".split())
_DEEPEST = 100

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^>]*\Z""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Box:
    """One layout element: its kind, its text blocks and inner boxes in page order, and how much of the text is links."""

    __slots__ = ("tag", "kind", "aside", "items", "linked")

    def __init__(self, tag: str, kind: str, aside: bool):
        self.tag, self.kind, self.aside = tag, kind, aside
        self.items: list[str | Box] = []
        self.linked = 0

    def blocks(self) -> list[str]:
        return [item for item in self.items if isinstance(item, str)]

    def inner(self) -> list[Box]:
        return [item for item in self.items if isinstance(item, Box)]


@lru_cache(10_000)
def _kind(tag: str, attributes: str) -> tuple[str, bool]:
    """Name that boxes of the same make share, and whether the box stands beside the main text."""
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).split()
    parts = [[part.lower() for part in _PARTS.findall(name)] for name in names]
    parts = [own for own in parts if own and own[0] not in _ABOUT_PAGE]
    words = {part for own in parts for part in own}
    if tag in ("html", "body", "main"):
        aside = False
    elif tag == "article":
        aside = any(own[0] in _COMMENT_WORDS for own in parts)
    else:
        aside = tag in ASIDE_TAGS or not words.isdisjoint(ASIDE_WORDS)
    return f"{tag} {' '.join(sorted(words))}", aside


def parse(html: str | None) -> Box:
    """The boxes of a page, in a root box; broken and unfinished markup is read as far as it goes."""
    root = Box("", "", False)
    open_boxes, held = [root], []
    in_link, linked = False, 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            held.append(text)
            if in_link:
                linked += len(text)

    def end_block() -> None:
        nonlocal linked
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                open_boxes[-1].items.append(text)
                open_boxes[-1].linked += min(linked, len(text))
            held.clear()
            linked = 0

    at, html = 0, html or ""
    while token := _TOKEN.search(html, at):
        add(html[at:token.start()])
        at = token.end()
        tag = token[2] or token[5]
        if not tag:
            continue
        tag, closes = tag.lower(), token[1] or token[4]
        if tag in UNSEEN and not closes:
            if tag not in ("head", "object") and (end := re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at)):
                at = end.end()
            elif tag in ("script", "style"):
                at = len(html)
        elif tag == "a":
            in_link = not closes
        elif tag == "br":
            add(" ")
        elif tag in BREAKS:
            end_block()
            if tag in BOXES:
                if not closes:
                    if len(open_boxes) <= _DEEPEST:
                        box = Box(tag, *_kind(tag, token[3] or token[6] or ""))
                        open_boxes[-1].items.append(box)
                        open_boxes.append(box)
                elif any(box.tag == tag for box in open_boxes):
                    while open_boxes.pop().tag != tag:
                        pass
    add(html[at:])
    end_block()
    return root
