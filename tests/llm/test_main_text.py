"""Tests for HTML block parsing, the BiLSTM, and main text extraction on unseen pages."""

import html
import re
from itertools import compress

import numpy as np
import pytest

from tests.llm.support import create_partitioned_df, generate_text, read_parquet_rows
from tests.support import assert_same_rows, collect_rows
from unbasket.llm.block_examples import SyntheticPageGenerator, labels_from_markup
from unbasket.llm.html_blocks import parse_page
from unbasket.llm.lstm import BiLstm
from unbasket.llm.main_text import extract_main_text, fit_block_labeller
from unbasket.llm.queries import page_texts

PAGE_SCHEMA = "page_id bigint, html string"
A, B, C, OTHER = (" ".join(generate_text(seed, 45).split()) for seed in range(4))

# Synthetic test pages, each mapped to its expected main content blocks.
LAYOUTS = {
    f"""<body class="has-sidebar"><div id="cookieNotice"><p>{OTHER}</p><button>OK</button></div>
    <header><h1><a href="/">Site</a></h1><nav><ul><li><a>Home</a><li><a>News</a></ul></nav></header>
    <main><article><h1>A headline</h1><p>{A}<div class="ad-slot">{OTHER}</div><h2>More</h2><p>{B}<p>Yes.
    <ul><li>first point<li>second point</ul><form><p>Sign up<input></form></article>
    <section id="comments"><h3>2 comments</h3><article><a>Kim</a><p>{OTHER}</p></article></section></main>
    <aside><h3>About</h3><p>{OTHER}</p></aside><footer><p>&copy; Site</p></footer>""": [
        "A headline",
        A,
        "More",
        B,
        "Yes.",
        "first point",
        "second point",
    ],
    f"""<div class="menu"><a>Home</a> <a>Shop</a></div><div class="post"><h1>Title here</h1><div>{A}</div>
    <blockquote>{B}</blockquote></div><div class="sidebar"><p>{OTHER}</p></div><div class="footer">{OTHER}</div>""": [
        "Title here",
        A,
        B,
    ],
    f"""<div><ul><li><a>Home</a><li><a>About us</a><li><a>Shop</a></ul></div>
    <div><h1>No names at all</h1><p>{A}</p><p>So.</p><p>{B}</p><p>{C}</p></div>
    <div><ul><li><a>Terms</a><li><a>Contact</a></ul><p>&copy; Site</p></div>""": [
        "No names at all",
        A,
        "So.",
        B,
        C,
    ],
}


def extract_article_text(page):
    blocks = re.split(
        "<(?:h1|p)>", page.partition("<article>")[2].rpartition("</article>")[0]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", text)).split())
                for text in blocks
            ),
        )
    )


@pytest.fixture(scope="module")
def labeller(spark, sample):
    return fit_block_labeller(
        spark.read.parquet(f"{sample}/pages.parquet").where("page_id % 2 = 0")
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>one<b>two</b>\n three<br>four<P>five</p>six",
            ["onetwo three", "four", "five", "six"],
        ),
        (
            "a &lt;p&gt; &amp;amp; &#233;&nbsp;&#x1F642; &bogus; 1 < 2",
            ["a <p> &amp; é 🙂 &bogus; 1 < 2"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</script ><style>p{}</style>a<!-- <p>b -->c<!-->d",
            ["acd"],
        ),
        (
            """<div title="a > b" data-x='<p>'>x</div></div></li>y<p class=it's>z<!-- open""",
            ["x", "y", "z"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><x-y>d</x-y>e<script>open",
            ["a", "b", "c", "d", "e"],
        ),
        ("&#" + "9" * 5000 + "; <![if x]>y<a href=", ["� y"]),
    ],
    ids=range(6),
)
def test_parse_page_extracts_text_blocks(page, texts):
    assert [block.text for block in parse_page(page).blocks] == texts


@pytest.mark.parametrize(
    "piece", ["<div>x", "<", "<a b='", "<!--", "</p>", "<script ", "<p a=b c "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert len(parse_page(piece * 100_000).blocks) <= 100_000


def test_labels_from_markup_requires_semantic_markup():
    *semantic_pages, non_semantic_page = map(parse_page, LAYOUTS)
    for page, texts in zip(semantic_pages, LAYOUTS.values()):
        assert [
            block.text for block in compress(page.blocks, labels_from_markup(page))
        ] == texts
    assert labels_from_markup(non_semantic_page) is None


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, 4, 3, 0, np.float64)
    lengths = np.array([3, 0, 6, 1])
    features = rng.normal(size=(10, 5))
    labels = rng.integers(2, size=10)

    def compute_perturbed_loss(weights, step):
        weights += step
        probabilities = network.probabilities(network.embed(features), lengths)
        weights -= step
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_perturbed_loss(
            network.weights[name], step
        ) - compute_perturbed_loss(network.weights[name], -step)
        assert loss_delta / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-15
        )


def test_bilstm_uses_bidirectional_context():
    rng = np.random.default_rng(0)
    network = BiLstm(1, 8, 8, 0)

    def generate_marked_span_batch():
        markers = rng.permuted(np.tile(np.arange(16) < 2, (32, 1)), axis=1)
        markers &= rng.random(markers.shape) < 0.8
        labels = (markers.cumsum(axis=1) == 1) & (
            markers.sum(axis=1, keepdims=True) == 2
        )
        return (
            markers.reshape(-1, 1).astype(np.float32),
            np.full(32, 16),
            labels.ravel().astype(np.float32),
        )

    network.fit(generate_marked_span_batch, 300, 0.05)
    features, lengths, labels = generate_marked_span_batch()
    assert (
        np.mean(
            (network.probabilities(network.embed(features), lengths) > 0.5) == labels
        )
        > 0.99
    )


def test_extracts_main_text_from_unseen_layouts_and_edge_cases(spark, labeller):
    long_page = f"<nav><a>Home</a></nav><article>{f'<p>{A}' * 5000}</article><footer>{B}</footer>"
    blocks_by_page = {
        **LAYOUTS,
        long_page: [A] * 5000,
        None: [],
        "": [],
        "<nav><a>Home</a></nav>": [],
        "<p> </p>": [],
    }
    rows = [*enumerate(blocks_by_page), (None, long_page), (0, None), (0, None)]
    result_df = extract_main_text(
        create_partitioned_df(spark, rows, PAGE_SCHEMA).selectExpr("*", "1 AS text"),
        labeller,
    )
    expected = [(page_id, "\n".join(blocks_by_page[page])) for page_id, page in rows]
    assert_same_rows(
        result_df.select("page_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )


def test_block_accuracy_on_unseen_synthetic_pages(labeller):
    generator = SyntheticPageGenerator(
        [generate_text(seed, 3 + seed) for seed in range(90)], seed=99
    )
    pages, labels = zip(*(generator.page() for _ in range(300)))
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) > 0.98
    )


def test_extracts_main_text_from_held_out_pages(spark, sample, labeller):
    held_out_df = spark.read.parquet(f"{sample}/pages.parquet").where("page_id % 2 = 1")
    actual = collect_rows(
        extract_main_text(held_out_df, labeller).select("html", "text")
    )
    assert len(actual) > 100 and all(
        text == extract_article_text(page) for page, text in actual
    )


def test_labeller_can_be_fitted_on_empty_input(spark):
    labeller, (page, texts) = fit_block_labeller(
        create_partitioned_df(spark, [], PAGE_SCHEMA)
    ), next(iter(LAYOUTS.items()))
    assert extract_main_text(
        create_partitioned_df(spark, [(1, page)], PAGE_SCHEMA), labeller
    ).first().text == "\n".join(texts)
    assert not extract_main_text(
        create_partitioned_df(spark, [], PAGE_SCHEMA), labeller
    ).count()


def test_page_texts_match_reference_on_sample_corpus(spark, sample):
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_parquet_rows(sample, "pages")
    ]
    assert_same_rows(
        page_texts(spark, sample), [(*row, len(row[2])) for row in expected]
    )
