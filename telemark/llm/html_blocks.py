"""Cut a web page into its blocks of text with the path of elements around each."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that start a block of their own.
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section "
    "summary table tbody td tfoot th thead tr ul").split())
# Elements whose content is never text of the page.
_HIDDEN = "script|style|title|noscript|template|iframe|object|textarea|svg|math|canvas|audio|video"
_SELF_CLOSING = {"li", "dd", "dt", "tr", "td", "th", "option", "p"}

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int


def blocks(html: str) -> list[Block]:
    """Blocks with text, in page order.

    Character references are decoded and white space inside a block is one
    space.  ``path`` holds the elements around the block from the outside in,
    each followed by the words of its class, id and role with a dot before
    them; ``linked`` counts the characters inside links.  Unclosed and stray
    tags are tolerated as browsers do.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(token for _, tokens in stack for token in tokens), linked))
        parts.clear()
        linked = 0

    for match in _MARKUP.finditer(html):
        if match.start() > at:
            parts.append(html[at:match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in BLOCKS:
            if match["end"] and tag != "p" and all(tag != name for name, _ in stack):
                continue
            close()
            if match["end"]:
                if any(tag == name for name, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            else:
                if stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in _SELF_CLOSING):
                    stack.pop()
                names = (f".{part}" for m in _NAMED.finditer(match["rest"]) for part in _NAME_PART.findall(m[m.lastindex].lower()))
                if tag != "hr":
                    stack.append((tag, (tag, *names)))
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not match["end"]
    parts.append(html[at:])
    close()
    return found
