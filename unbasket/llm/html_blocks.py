"""Parse HTML into leaf blocks: runs of text between block-level tags or line breaks, with their DOM paths.

Any string is accepted and parsed in linear time. As in a browser, missing end tags are implied and unmatched ones ignored.
"""

import re
from collections import Counter
from html import unescape
from itertools import batched
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe|template)(?=[\s>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ATTRIBUTE_TOKEN = re.compile("[A-Za-z][a-z]+|[A-Z]{2,}")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#[0-9]{100,};?")

# HTML tags that delimit a block. Custom elements (names containing a hyphen) also delimit blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre search section select
    summary table tbody td tfoot th thead tr ul""".split()
)

# Open elements that each start tag implicitly closes. Any other block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "br": (),
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}


class Element(NamedTuple):
    """An HTML element. ``marks`` holds its tag and its class, id and role tokens; ``parent`` indexes an earlier element."""

    parent: int
    tag: str
    marks: tuple[str, ...]


class Block(NamedTuple):
    """A leaf text block. ``n_closed`` is the number of elements closed since the previous block."""

    text: str
    element: int
    link_share: float
    n_closed: int


class Page(NamedTuple):
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str | None) -> Page:
    """Parse HTML into non-blank blocks, decoding character references and collapsing whitespace.

    Scripts, styles, comments and the title are excluded. Null input produces an empty page.
    """
    elements, blocks = [Element(0, "", ())], []
    stack, open_counts, n_closed = [0], Counter(), 0
    fragments, n_link_chars, in_link = [], 0, False
    for text, _, is_end_tag, tag, attributes in batched(
        [*_MARKUP.split(html or ""), None, "", "hr", ""], 5
    ):
        if text:
            fragments.append(_decode_entities(text))
            n_link_chars += len(fragments[-1].strip()) if in_link else 0
        tag = (tag or "").lower()
        if tag == "a":
            in_link = not is_end_tag
        elif (tag in _BLOCK_TAGS or "-" in tag) and (
            not is_end_tag or open_counts[tag] or tag == "p"
        ):
            if block_text := " ".join("".join(fragments).split()):
                blocks.append(
                    Block(
                        block_text,
                        stack[-1],
                        min(n_link_chars / len(block_text), 1.0),
                        n_closed,
                    )
                )
                n_closed = 0
            fragments = []
            n_link_chars = 0
            n_outer = open_counts[tag] - 1
            while (
                open_counts[tag] > n_outer >= 0
                if is_end_tag
                else elements[stack[-1]].tag in _IMPLIED_END_TAGS.get(tag, ("p",))
            ):
                open_counts[elements[stack.pop()].tag] -= 1
                n_closed += 1
            if not is_end_tag and tag not in ("br", "hr", "body"):
                elements.append(
                    Element(
                        stack[-1],
                        tag,
                        (
                            (tag, *_extract_attribute_markers(attributes))
                            if attributes
                            else (tag,)
                        ),
                    )
                )
                stack.append(len(elements) - 1)
                open_counts[tag] += 1
    return Page(elements, blocks)


def extract_visible_text(html: str | None) -> str:
    """Return the visible text of a page, replacing each tag with a space."""
    return _decode_entities(_MARKUP.sub(" ", html or ""))


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_NUMERIC_ENTITY.sub("\ufffd", text)) if "&" in text else text
    )


def _extract_attribute_markers(attributes: str) -> list[str]:
    markers = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            markers += map(str.lower, _ATTRIBUTE_TOKEN.findall(value))
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            markers.append("hidden")
    return markers
