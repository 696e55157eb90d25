"""Reading one stored catalogue page: a small element tree over the standard library's
HTML tokenizer, and the two readers (listing page, detail page) the extraction passes
call on executors.

The tree keeps what the selectors need: tag, attributes, children in document order and
the parent link. Void elements never take children; an end tag closes the nearest open
element of that name and is ignored when none is open, so unclosed and stray tags do
not derail the rest of the page. Text is the concatenation of descendant text nodes
with character references decoded (script and style contents are not text).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have content (HTML living standard, plus legacy names).
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen", "command",
})
_RAW_TEXT = frozenset({"script", "style"})

# The Unicode White_Space characters stripped from both ends of every text.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_CLASS_SPLIT = re.compile(r"[ \t\n\x0c\r]+")

# Attribute table headers read into record fields.
ATTRIBUTE_HEADERS = {
    "UPC": "upc",
    "Product Type": "product_type",
    "Price (excl. tax)": "price_excl_tax",
    "Price (incl. tax)": "price_incl_tax",
    "Tax": "tax",
    "Availability": "stock_text",
    "Number of reviews": "reviews_text",
}


class Element:
    __slots__ = ("tag", "attrs", "children", "elements", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []  # elements and text, in document order
        self.elements: list = []  # the element children only
        self.parent = parent

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return [c for c in _CLASS_SPLIT.split(value) if c] if value else []

    def has_class(self, token: str) -> bool:
        return token in self.classes()

    def iter(self):
        """Descendant elements in document order (iterative, so deep pages are fine)."""
        stack = self.elements[::-1]
        while stack:
            node = stack.pop()
            yield node
            if node.elements:
                stack.extend(node.elements[::-1])

    def find(self, tag: str | None = None, pred=None) -> "Element | None":
        for node in self.iter():
            if (tag is None or node.tag == tag) and (pred is None or pred(node)):
                return node
        return None

    def find_all(self, tag: str, pred=None) -> list["Element"]:
        return [n for n in self.iter() if n.tag == tag and (pred is None or pred(n))]

    def text(self) -> str:
        parts: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in _RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def next_sibling_element(self, tag: str) -> "Element | None":
        if self.parent is None:
            return None
        after = False
        for node in self.parent.elements:
            if node is self:
                after = True
            elif after and node.tag == tag:
                return node
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self._open = [self.root]

    @staticmethod
    def _attrs(attrs) -> dict[str, str]:
        out: dict[str, str] = {}
        for name, value in attrs:
            out[name] = "" if value is None else value
        return out

    def _add(self, tag, attrs) -> Element:
        parent = self._open[-1]
        node = Element(tag, self._attrs(attrs), parent)
        parent.children.append(node)
        parent.elements.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                return

    def parse_marked_section(self, i, report=1):
        """Read past marked sections, known or not; they hold no text of the page."""
        closing = "]]>" if self.rawdata.startswith("<![CDATA[", i) else ">"
        end = self.rawdata.find(closing, i)
        return len(self.rawdata) if end < 0 else end + len(closing)

    def handle_data(self, data):
        self._open[-1].children.append(data)


def parse_document(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def strip(text: str | None) -> str | None:
    return None if text is None else text.strip(WHITESPACE)


def _class_is(value: str):
    return lambda node: node.attrs.get("class") == value


def _has_class(token: str):
    return lambda node: node.has_class(token)


def read_listing(html: str | None, page_url: str) -> dict:
    """Cards, card count and next-link flag of one listing page.

    Each card is a dict with ``card_pos`` (from 1), the read fields and ``reason``
    (None for a well-formed card; then all read fields are None otherwise).
    """
    doc = parse_document(html)
    cards = []
    for pos, article in enumerate(doc.find_all("article", _has_class("product_pod")), 1):
        cards.append(_read_card(article, pos, page_url))
    has_next = doc.find("li", _has_class("next")) is not None
    return {"cards": len(cards), "has_next": has_next, "items": cards}


def _read_card(article: Element, pos: int, page_url: str) -> dict:
    h3 = article.find("h3")
    link = h3.find("a") if h3 is not None else None
    price = article.find("p", _has_class("price_color"))
    stars = article.find("p", _has_class("star-rating"))
    stock = article.find("p", _class_is("instock availability"))
    image = article.find("img")
    missing = [name for name, node in (("title link", link), ("price", price),
                                       ("star rating", stars), ("availability", stock),
                                       ("image", image)) if node is None]
    if missing:
        return _malformed_card(pos, "card without " + ", ".join(missing))
    try:
        book_url = urljoin(page_url, link.attrs.get("href"))
        thumbnail_url = urljoin(page_url, image.attrs.get("src"))
    except ValueError:
        return _malformed_card(pos, "card with an unreadable link")
    rating = next((c for c in stars.classes() if c != "star-rating"), None)
    return {
        "card_pos": pos,
        "title": link.attrs.get("title"),
        "price_text": strip(price.text()),
        "rating_word": rating,
        "availability_text": strip(stock.text()),
        "book_url": book_url,
        "book_thumbnail_url": thumbnail_url,
        "reason": None,
    }


def _malformed_card(pos: int, reason: str) -> dict:
    return {"card_pos": pos, "title": None, "price_text": None, "rating_word": None,
            "availability_text": None, "book_url": None, "book_thumbnail_url": None,
            "reason": reason}


def read_detail(html: str | None) -> dict:
    """Breadcrumb category, description and attribute table of one detail page.

    ``attributes`` lists (header, value, occurrences) in first-seen order, the value
    being that of the last row with the header. A page without a breadcrumb list, or
    with a table row lacking a header or value cell, is malformed (``reason`` set and
    the other fields None).
    """
    doc = parse_document(html)
    crumbs = doc.find("ul", _has_class("breadcrumb"))
    if crumbs is None:
        return _malformed_detail("no breadcrumb list")
    items = crumbs.find_all("li")
    category = strip(items[2].text()) if len(items) >= 3 else None
    anchor = doc.find(None, lambda n: n.attrs.get("id") == "product_description")
    paragraph = anchor.next_sibling_element("p") if anchor is not None else None
    description = strip(paragraph.text()) if paragraph is not None else None
    table = doc.find("table", _class_is("table table-striped"))
    values: dict[str, str] = {}
    counts: dict[str, int] = {}
    if table is not None:
        for row in table.find_all("tr"):
            header, value = row.find("th"), row.find("td")
            if header is None or value is None:
                return _malformed_detail("attribute row without th or td")
            key = strip(header.text())
            values[key] = strip(value.text())
            counts[key] = counts.get(key, 0) + 1
    return {"category": category, "product_description": description,
            "attributes": [{"header": k, "value": values[k], "occurrences": counts[k]}
                           for k in values],
            "has_table": table is not None, "reason": None}


def _malformed_detail(reason: str) -> dict:
    return {"category": None, "product_description": None, "attributes": None,
            "has_table": None, "reason": reason}
