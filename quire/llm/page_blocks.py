"""Split web pages into blocks of text with the path of elements around each."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements whose start and end also end a block of text. All others run with the text.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details
dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html iframe
legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead
title tr ul""".split())
#: Elements that end when one of the same kind starts beside them.
UNCLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
EMPTY_TAGS = frozenset("hr iframe".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(script|style|noscript|template|svg|textarea)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_PARTS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """Text of a block (white space folded, references decoded), the elements around it from the
    outermost in, each with the words of its class, id and role, and the characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


def read_blocks(html: str) -> list[Block]:
    """All blocks with text, in page order. Unclosed and stray tags are read past."""
    out: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    link_from, linked, end = None, 0, 0

    def finish() -> None:
        nonlocal parts, linked, link_from
        text = " ".join(unescape("".join(parts)).split())
        if link_from is not None:
            linked += sum(map(len, parts[link_from:]))
            link_from = 0
        if text:
            out.append(Block(text, tuple(name for _, name in path), min(linked, len(text))))
        parts, linked = [], 0

    for match in MARKUP.finditer(html):
        if match.start() > end:
            parts.append(html[end:match.start()])
        end = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            if link_from is not None:
                linked += sum(map(len, parts[link_from:]))
            link_from = None if match[2] else len(parts)
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            finish()
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if match[2]:
                link_from = None
                if depth is not None:
                    del path[depth:]
                continue
            if tag in UNCLOSED_TAGS and depth is not None and not any(
                    name in ("ul", "ol", "dl", "table", "select", "div") for name, _ in path[depth:]):
                del path[depth:]
            elif path and path[-1][0] == "p":
                path.pop()
            if tag not in EMPTY_TAGS:
                path.append((tag, _name(tag, match[4])))
    parts.append(html[end:])
    finish()
    return out


def _name(tag: str, attributes: str) -> str:
    if not attributes or "=" not in attributes:
        return tag
    words = NAME_PARTS.findall(" ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower())
    return " ".join([tag, *words])
