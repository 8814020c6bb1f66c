"""Parse an HTML page, following browser parsing rules for tables and nested lists.

This module runs inside Spark tasks and is pickled by value, so it imports only the standard library.
"""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_DOCUMENT_TAGS = {"html", "head", "body"}
_CELL_TAGS = {"td", "th"}
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_PART_TAGS = _CELL_TAGS | _TABLE_SECTION_TAGS | {"tr", "caption", "colgroup"}
_TABLE_SCOPE_TAGS = _CELL_TAGS | {"table", "caption"}
_CONTAINER_TAGS = _TABLE_SCOPE_TAGS | set(
    "ul ol dl dd dt menu nav main section article aside header footer form fieldset figure "
    "blockquote center details pre h1 h2 h3 h4 h5 h6".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | {"li", "p", "div", "address", "hr"}

_WHITE_SPACE = re.compile("[ \t\n\f\r\xa0]+")
_PADDING = "".join(map(chr, range(0x21)))
_FIRST_PARAMETER = re.compile(r"[^?#]*\?[^=&#]*=\+?0*([1-9][0-9]{0,18})(?:[&#]|\Z)")


class Element:
    """An HTML element and its content. ``place`` is its position in document order."""

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]], place: int):
        self.tag = tag
        self.attributes = attributes
        self.place = place
        self.content: list[Element | str] = []

    def attribute(self, name: str) -> str:
        return next((value or "" for key, value in self.attributes if key == name), "")

    def children(self, tag: str) -> list["Element"]:
        return [
            node
            for node in self.content
            if not isinstance(node, str) and node.tag == tag
        ]

    def text(self) -> str:
        """Return the element's text content, with whitespace collapsed and trimmed."""
        fragments, stack = [], self.content[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
            elif node.tag not in ("script", "style"):
                stack.extend(reversed(node.content))
        return _WHITE_SPACE.sub(" ", "".join(fragments)).strip(_PADDING)


class Page(HTMLParser):
    """The element tree of a page, with omitted optional tags inferred."""

    def __init__(self, html: str):
        super().__init__()
        self.body = Element("body", [], 0)
        self.tables: list[Element] = []
        self._open = [self.body]
        self._elements = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS or (
            tag in _TABLE_PART_TAGS and not self._prepare_table_part(tag)
        ):
            return
        if tag == "li":
            self._close({"li"}, within=_CONTAINER_TAGS)
        elif tag in ("a", "table"):
            self._close({tag}, within=_BLOCK_TAGS if tag == "a" else _TABLE_SCOPE_TAGS)
        if tag in _BLOCK_TAGS and tag not in _CELL_TAGS:
            self._close({"p"}, within=_CONTAINER_TAGS)
        if tag not in _VOID_TAGS:
            self._push(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, within={"table"})
        elif tag == "li":
            self._close({tag}, within=_TABLE_SCOPE_TAGS | {"ul", "ol"})
        elif tag not in _DOCUMENT_TAGS:
            self._close(
                {tag}, within=_TABLE_SCOPE_TAGS if tag in _BLOCK_TAGS else _BLOCK_TAGS
            )

    def handle_data(self, data):
        self._open[-1].content.append(data)

    def _prepare_table_part(self, tag: str) -> bool:
        """Make the required parent of a cell, row or section the current element. Return False if no table is open."""
        if tag not in _CELL_TAGS and tag != "tr":
            return self._return_to({"table"}, within=set())
        parent_tags, implied_tag = (
            ({"tr"}, "tr") if tag in _CELL_TAGS else (_TABLE_SECTION_TAGS, "tbody")
        )
        if not self._return_to(parent_tags, within={"table"}):
            if not self._prepare_table_part(implied_tag):
                return False
            self._push(implied_tag, [])
        return True

    def _push(self, tag: str, attributes: list) -> None:
        self._elements += 1
        element = Element(tag, attributes, self._elements)
        self._open[-1].content.append(element)
        self._open.append(element)
        if tag == "table":
            self.tables.append(element)

    def _return_to(self, tags: set[str], within: set[str]) -> bool:
        """Unwind the stack to the innermost open element in ``tags``. The search stops at any tag in ``within``."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth + 1 :]
                return True
            if self._open[depth].tag in within:
                break
        return False

    def _close(self, tags: set[str], within: set[str]) -> None:
        if self._return_to(tags, within):
            self._open.pop()


def body_rows(html: str) -> Iterator[dict]:
    """Yield the ``td`` texts and table summary of each table row outside ``thead`` and ``tfoot``."""
    for table in Page(html).tables:
        summary = table.attribute("summary")
        for section in table.children("tbody"):
            for row in section.children("tr"):
                cells = [cell.text() for cell in row.children("td")]
                yield {"place": row.place, "summary": summary, "cells": cells}


def linked_items(html: str) -> Iterator[dict]:
    """Yield the nested list items that link to an id. Other items are skipped along with their descendants."""
    stack = [(Page(html).body, None, ())]
    while stack:
        parent, parent_id, ancestor_labels = stack.pop()
        for item in (
            item for ul in parent.children("ul") for item in ul.children("li")
        ):
            if link := _first_id_link(item):
                item_id = link[0]
                labels = (*ancestor_labels, link[1])
                yield {
                    "place": item.place,
                    "item_id": item_id,
                    "parent_id": parent_id,
                    "labels": labels,
                }
                stack.append((item, item_id, labels))


def _first_id_link(item: Element) -> tuple[int, str] | None:
    """Return the id and label of the first labelled link whose first query parameter is a positive integer."""
    for link in item.children("a"):
        id_match = _FIRST_PARAMETER.match(link.attribute("href"))
        label = link.text()
        if id_match and label and int(id_match[1]) < 2**63:
            return int(id_match[1]), label
    return None
