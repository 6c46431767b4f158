"""Web pages as the sequence of their leaf blocks, with what surrounds each."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Elements that end a run of text; all others stand within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is no text of the page.  Annotations repeat a formula in another notation, which browsers do not show.
HIDDEN_TAGS = frozenset(
    "script style noscript template textarea title svg annotation annotation-xml iframe object canvas audio video".split()
)
#: Elements that have no content and so no end.
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these kinds ends where one of the listed ones begins.
_ENDS_BEFORE = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option", "optgroup"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_TAG = re.compile(
    r"<!--(?:>|.*?(?:-->|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.DOTALL
)
_NAMES = re.compile(r"(?:^|[\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPLIT_NAME = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")


@dataclass(eq=False)
class Element:
    """A block element, the one around it, and what it adds: of its tag and names, those that no element around it has.

    Elements share what is around them, so a deeply nested page takes no more room than a flat one.
    """

    tag: str
    names: frozenset[str]
    parent: Element | None
    adds: list[str]


@dataclass
class Block:
    """A run of text, the characters of it in links, and the innermost element around it."""

    text: str
    link_chars: int
    within: Element | None


def _marks(tag: str, names: frozenset[str]) -> list[str]:
    return [f"in {tag}", *(f"named {n}" for n in sorted(names))]


def leaf_blocks(html: str) -> list[Block]:
    """The non-empty runs of text between block elements, in page order.

    Character references are decoded and white space is turned into single
    spaces.  Elements that are left open end where a browser would end them.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    opened: list[Element] = []
    # How many open elements have each tag and each name.
    held: Counter[str] = Counter()
    in_link, at = False, 0

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, len(" ".join("".join(linked).split())), opened[-1] if opened else None))
        parts.clear()
        linked.clear()

    def leave() -> str:
        element = opened.pop()
        held.subtract(_marks(element.tag, element.names))
        return element.tag

    def add(text: str) -> None:
        if text:
            parts.append(unescape(text))
            if in_link:
                linked.append(parts[-1])

    while tag := _TAG.search(html, at):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "a":
                in_link = False
            elif name in BLOCK_TAGS:
                close()
                while held[f"in {name}"] and leave() != name:
                    pass
        elif name in HIDDEN_TAGS:
            if not tag[3].endswith("/") or name not in ("svg", "annotation", "annotation-xml"):
                end = re.compile(rf"</{re.escape(name)}(?:[\s/][^>]*)?>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            parts.append(" " if name in ("svg", "iframe") else "")
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = True
        elif name in BLOCK_TAGS:
            close()
            while opened and name in _ENDS_BEFORE.get(opened[-1].tag, ()):
                leave()
            if name not in EMPTY_TAGS:
                found = " ".join("".join(m) for m in _NAMES.findall(tag[3]))
                names = frozenset(n.lower() for n in _SPLIT_NAME.split(found) if n)
                marks = _marks(name, names)
                opened.append(Element(name, names, opened[-1] if opened else None, [m for m in marks if not held[m]]))
                held.update(marks)
    add(html[at:])
    close()
    return blocks
