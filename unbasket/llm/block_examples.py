"""Generate labelled HTML blocks for training when no manual labels are available.

There are two sources. Real pages are weakly labelled from markup that identifies the article. Synthetic pages put real
text into random layouts, a third of them with few semantic markers, so that a model also learns to use context.
"""

from collections.abc import Sequence
from enum import Enum, auto
from random import Random

from unbasket.llm.html_blocks import Page, parse_page

# Tags and class, id and role keywords that commonly identify each kind of boilerplate.
FURNITURE = {
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination tags share social".split(),
    "header": "header masthead banner topbar".split(),
    "footer": "footer contentinfo copyright legal".split(),
    "sidebar": "aside sidebar side widget related recommended complementary".split(),
    "notice": "dialog notice cookie cookies consent alert popup modal hidden".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo".split(),
    "form": "form button select search newsletter subscribe signup login".split(),
    "comments": "comments comment replies reply discussion".split(),
}

# Markers of a page's main content, strongest signal first.
CONTENT = ("article", "main", "entry", "story", "post", "content")

_BOILERPLATE_MARKERS = frozenset(
    marker for markers in FURNITURE.values() for marker in markers
)
_TAG_MARKERS = frozenset(
    "article main nav menu header footer aside dialog form button select search".split()
)

# A private-use character that identifies the article's blocks after a synthetic page is parsed.
_ARTICLE_SENTINEL = "\ue000"


class _PageRegion(Enum):
    OUTSIDE = auto()
    CONTENT = auto()
    CONTENT_HEADER = auto()
    FURNITURE = auto()


def labels_from_markup(page: Page) -> list[bool] | None:
    """Return whether each block is in the marked content and outside boilerplate, or None if no content is marked."""
    for content_marker in CONTENT:
        regions = [_PageRegion.OUTSIDE]
        for element in page.elements[1:]:
            region = regions[element.parent]
            boilerplate = _BOILERPLATE_MARKERS.intersection(element.marks)
            is_headline = region is _PageRegion.CONTENT_HEADER and element.tag == "h1"
            if boilerplate:
                region = (
                    _PageRegion.CONTENT_HEADER
                    if region is _PageRegion.CONTENT and boilerplate == {"header"}
                    else _PageRegion.FURNITURE
                )
            elif (
                is_headline
                or region is _PageRegion.OUTSIDE
                and content_marker in element.marks
            ):
                region = _PageRegion.CONTENT
            regions.append(region)
        if any(
            labels := [
                regions[block.element] is _PageRegion.CONTENT for block in page.blocks
            ]
        ):
            return labels
    return None


class SyntheticPageGenerator:
    """Generates synthetic pages from ``paragraphs`` of real text."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        tokenized = (
            text.translate(
                {ord(char): " " for char in f"<&{_ARTICLE_SENTINEL}"}
            ).split()
            for text in paragraphs
        )
        self._paragraphs = [words for words in tokenized if words] or [
            ["word"] * size for size in (3, 12, 40, 90)
        ]
        self._random = Random(seed)
        self._share_named = 1.0

    def page(self) -> tuple[Page, list[bool]]:
        """Generate a page and a label per block indicating whether it belongs to the article."""
        self._share_named = self._random.choice([1.0, 1.0, 0.2])
        main_html = self._named(CONTENT[:1] * 4 + CONTENT, self._article())
        main_html += self._some(0.35, "comments", "sidebar", "form")
        if self._random.random() < 0.3 * self._share_named:
            main_html = f"<main>{self._some(0.3, 'menu')}{main_html}</main>"
        leading_html = self._some(
            0.5, "notice", "header", "menu", "advert"
        ) + self._some(0.2, "sidebar", "form")
        trailing_html = (
            self._some(0.3, "sidebar", "advert")
            + self._some(0.8, "footer")
            + self._some(0.2, "notice")
        )
        page = parse_page(
            self._inside(["body", "div"], leading_html + main_html + trailing_html)
        )
        blocks = [
            block._replace(text=block.text.replace(_ARTICLE_SENTINEL, ""))
            for block in page.blocks
        ]
        return page._replace(blocks=blocks), [
            _ARTICLE_SENTINEL in block.text for block in page.blocks
        ]

    def _article(self) -> str:
        def render_blocks(
            tag: str, max_words: int | None = None, count: int = 1
        ) -> str:
            texts = (
                f"{_ARTICLE_SENTINEL}{self._words(max_words)}" for _ in range(count)
            )
            return "".join(
                f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"
                for text in texts
            )

        paragraph_tag = self._random.choice(["p", "p", "p", "p", "div", "br"])
        weighted_builders = [
            (12, lambda: render_blocks(paragraph_tag)),
            (
                2,
                lambda: f"<p>{_ARTICLE_SENTINEL}{self._words(20)} <a>{self._words(6)}</a></p>",
            ),
            (
                2,
                lambda: render_blocks(self._random.choice(["h2", "h2", "h3", "h4"]), 8)
                + render_blocks(paragraph_tag),
            ),
            (
                1,
                lambda: render_blocks(
                    self._random.choice(["blockquote", "pre", "figcaption", "dd", "dt"])
                ),
            ),
            (
                1,
                lambda: self._inside(
                    ["section", "blockquote", "div"], render_blocks("p", count=2)
                ),
            ),
            (1, lambda: self._inside(["ul", "ol"], render_blocks("li", 15, 3))),
            (
                1,
                lambda: f"<table><tr>{render_blocks('th', 2, 2)}<tr>{render_blocks('td', 4, 2)}</table>",
            ),
            (1, lambda: f"<p>{render_blocks('br', count=3)}</p>"),
            (
                2,
                lambda: self._furniture(
                    self._random.choice(list(FURNITURE)), is_named=True
                ),
            ),
        ]
        weights, builders = zip(*weighted_builders)
        body = "".join(
            build()
            for build in self._random.choices(
                builders, weights, k=self._random.randrange(10)
            )
        )
        headline = render_blocks("h1", 12)
        header = self._random.choice(
            [
                headline,
                headline,
                "",
                f"<header>{headline}<p>{self._words(4)}</p></header>",
            ]
        )
        return header + render_blocks(paragraph_tag) + body

    def _some(self, probability: float, *kinds: str) -> str:
        return "".join(
            self._furniture(kind)
            for kind in kinds
            if self._random.random() < probability
        )

    def _furniture(self, kind: str, is_named: bool = False) -> str:
        n_links = self._random.randint(1, 5)
        line = self._words(25)
        label = self._words(3)
        links = [
            f"<a>{self._words(8 if kind == 'sidebar' else 2)}</a> "
            for _ in range(n_links)
        ]
        links_html = self._random.choice(
            ["".join(links), *2 * [f"<ul><li>{'<li>'.join(links)}</ul>"]]
        )
        comment_tag = self._random.choice(["div", "div", "li", "article"])
        comments_html = "".join(
            f"<{comment_tag}>{link}<p>{self._words(60)}</p></{comment_tag}>"
            for link in links
        )
        variants = {
            "menu": [links_html],
            "header": [
                f"<h1>{links[0]}</h1>{line}",
                f"<h1>{label}</h1>",
                label + links_html,
            ],
            "footer": [
                f"© {line}",
                f"{links_html}<p>© {label} All rights reserved.</p>",
                f"<p>{self._words()}</p>",
            ],
            "sidebar": [
                f"<h3>{label}</h3>{links_html}",
                f"<h2>{label}</h2><p>{self._words()}</p>{links_html}",
            ],
            "notice": [
                f"<p>We use cookies. {line}</p><button>Accept</button>",
                f"<p>{line}</p>",
                line,
            ],
            "advert": [line, f"<a>{line}</a>", f"<p>{line}</p>"],
            "form": [
                f"{line}<button>Subscribe</button>",
                f"<p>{line}</p><select><option>{label}</select>",
                label,
            ],
            "comments": [
                f"<h3>Comments</h3>{comments_html}",
                comments_html,
                f"<p>{self._words()}<p>{line}</p>",
            ],
        }
        return self._named(
            FURNITURE[kind], self._random.choice(variants[kind]), is_named
        )

    def _named(
        self, markers: Sequence[str], inner_html: str, is_named: bool = False
    ) -> str:
        """Wrap HTML in an element with one of ``markers``. The marker may be omitted unless ``is_named`` is set."""
        marker = self._random.choice([markers[0], *markers])
        if not is_named and self._random.random() >= self._share_named:
            return self._random.choice(
                [f"<div>{inner_html}</div>"] * 3
                + [f"<table><tr><td>{inner_html}</table>"]
            )
        if marker in _TAG_MARKERS and self._random.random() < 0.7:
            return f"<{marker}>{inner_html}</{marker}>"
        tag = self._random.choice(
            ["div", "div", "section", "div" if "<" in inner_html else "p"]
        )
        return f'<{tag} class="{marker}">{inner_html}</{tag}>'

    def _inside(self, tags: Sequence[str], inner_html: str) -> str:
        tag = self._random.choice(tags)
        return f"<{tag}>{inner_html}</{tag}>"

    def _words(self, max_words: int | None = None) -> str:
        return " ".join(
            self._random.choice(self._paragraphs)[
                : self._random.randint(1, max_words or 400)
            ]
        )
