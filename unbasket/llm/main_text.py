"""Extract main text from web pages with a recurrent block labeller (Leonhardt, Anand and Khosla: BoilerNet, WWW 2020).

Each leaf block is encoded as a vector of DOM path markers, hashed words and a few numeric features. A bidirectional
LSTM classifies each block as main content or boilerplate, using the rest of the page as context.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unbasket.llm import ragged
from unbasket.llm.block_examples import SyntheticPageGenerator, labels_from_markup
from unbasket.llm.frames import (
    SampleLimit,
    add_columns,
    broadcast_model,
    collect_training_sample,
)
from unbasket.llm.html_blocks import Block, Element, Page, parse_page
from unbasket.llm.lstm import BiLstm
from unbasket.llm.words import split_words, word_rule

TRAINING_BOUND = SampleLimit(n_rows=300, n_bytes=16 * 2**20)
SYNTHETIC_PAGES = 1200

# Feature dimensions per block: the most frequent DOM path markers, word hash buckets and numeric features.
N_MARKS, N_WORD_BUCKETS, N_MEASURES = 192, 64, 3

_WORD_RULE = word_rule(rb"\s", fold_case=True)
_BLOCK_BATCH_SIZE = 4096

# Number and maximum length of the contiguous block sequences in a training batch. Inference uses whole pages.
_RUNS_PER_STEP, _RUN_BLOCKS = 32, 48


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier and its vocabulary, which maps each known marker to a feature index."""

    marks: dict[str, int]
    network: BiLstm

    def label(self, pages: Sequence[Page]) -> list[list[bool]]:
        """Predict whether each block of each page is main text."""
        embeddings = [self.network.embed(features) for features in self.features(pages)]
        lengths = np.array([len(page.blocks) for page in pages])
        probabilities = (
            self.network.probabilities(np.concatenate(embeddings), lengths)
            if embeddings
            else np.empty(0)
        )
        is_main = iter((probabilities > 0.5).tolist())
        return [list(islice(is_main, length)) for length in lengths]

    def features(self, pages: Sequence[Page]) -> Iterator[np.ndarray]:
        """Yield feature matrices in batches, with one row per block."""
        for batch in batched(
            chain.from_iterable(map(self._with_paths, pages)), _BLOCK_BATCH_SIZE
        ):
            blocks, path_masks = zip(*batch)
            texts, _, link_densities, n_closed = zip(*blocks)
            words = split_words(pa.array(texts), _WORD_RULE)
            flat_indices = (
                ragged.parent_indices(words.counts) * N_WORD_BUCKETS
                + words.hashes() % N_WORD_BUCKETS
            )
            word_counts = np.bincount(
                flat_indices, minlength=len(blocks) * N_WORD_BUCKETS
            ).reshape(len(blocks), -1)
            columns = [
                np.unpackbits(
                    np.frombuffer(b"".join(path_masks), np.uint8), bitorder="little"
                ).reshape(len(blocks), -1),
                word_counts / (words.counts[:, None] + 4),
                np.transpose(
                    [
                        np.log1p(words.counts) / 4,
                        link_densities,
                        np.minimum(n_closed, 4) / 2,
                    ]
                ),
            ]
            yield np.concatenate(columns, axis=1, dtype=np.float32)

    def _with_paths(self, page: Page) -> Iterator[tuple[Block, bytes]]:
        """Yield each block with a bitmask encoding its innermost tag and the known markers on its DOM path."""
        path_masks = [0]
        for element in page.elements[1:]:
            path_masks.append(path_masks[element.parent] | self._bits(element.marks))
        for block in page.blocks:
            mask = path_masks[block.element] | self._bits(
                [_innermost_tag_feature(page.elements[block.element])]
            )
            yield block, mask.to_bytes(N_MARKS // 8, "little")

    def _bits(self, markers: Sequence[str]) -> int:
        return sum(
            {1 << self.marks[marker] for marker in markers if marker in self.marks}
        )


def fit_block_labeller(
    pages: DataFrame, bound: SampleLimit = TRAINING_BOUND, seed: int = 0
) -> BlockLabeller:
    """Train with weak supervision on a sample of rows with ``page_id`` and ``html``, limited by ``bound``.

    See :mod:`unbasket.llm.block_examples`. If no page has markup identifying its article, only synthetic pages are used.
    """
    sample = collect_training_sample(
        pages.select("page_id", "html"), "page_id", "html", bound
    )
    parsed = [parse_page(html) for html in ragged.as_strings(sample["html"])]
    examples = [
        (page, labels) for page in parsed if (labels := labels_from_markup(page))
    ]
    generator = SyntheticPageGenerator(
        [
            block.text
            for page, labels in examples
            for block in compress(page.blocks, labels)
        ],
        seed,
    )
    return train_block_labeller(
        examples + [generator.page() for _ in range(SYNTHETIC_PAGES)], seed=seed
    )


def train_block_labeller(
    examples: Sequence[tuple[Page, list[bool]]],
    steps: int = 250,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> BlockLabeller:
    """Train on parsed pages with one label per block."""
    pages = [page for page, _ in examples]
    marker_counts = Counter()
    for page in pages:
        marker_counts.update(
            sorted(
                {
                    marker
                    for element in page.elements
                    for marker in (*element.marks, _innermost_tag_feature(element))
                }
            )
        )
    vocabulary = {
        marker: index
        for index, (marker, _) in enumerate(marker_counts.most_common(N_MARKS))
    }
    labeller = BlockLabeller(
        vocabulary, BiLstm(N_MARKS + N_WORD_BUCKETS + N_MEASURES, 32, 16, seed)
    )

    features = np.concatenate(
        [batch.astype(np.float16) for batch in labeller.features(pages)]
    )
    labels = np.concatenate(
        [page_labels for _, page_labels in examples], dtype=np.float32
    )
    block_counts = np.array([len(page.blocks) for page in pages])
    rng = np.random.default_rng(seed)
    offsets = ragged.lengths_to_offsets(block_counts)

    def sample_batch():
        page_indices = rng.integers(len(pages), size=_RUNS_PER_STEP)
        lengths = np.minimum(block_counts[page_indices], _RUN_BLOCKS)
        starts = np.clip(
            rng.integers(-lengths, block_counts[page_indices] + 1),
            0,
            block_counts[page_indices] - lengths,
        )
        block_indices = ragged.concat_ranges(offsets[page_indices] + starts, lengths)
        return (
            features[block_indices].astype(np.float32),
            lengths,
            labels[block_indices],
        )

    labeller.network.fit(sample_batch, steps, learning_rate)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract the main content of ``html`` as ``text`` (one line per block) and its length in code points as ``n_chars``.

    Pages that are null, empty or have no main content produce an empty string. Each page is labelled in full,
    independently and without a shuffle, so identical pages produce identical text.
    """
    broadcast_labeller = broadcast_model(pages.sparkSession, labeller)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        parsed = [parse_page(html) for html in ragged.as_strings(html_batch)]
        main_blocks = (
            compress(page.blocks, labels)
            for page, labels in zip(parsed, broadcast_labeller.value.label(parsed))
        )
        texts = ["\n".join(block.text for block in blocks) for blocks in main_blocks]
        return ragged.as_struct(
            text=pa.array(texts, pa.string()),
            n_chars=pa.array(map(len, texts), pa.int64()),
        )

    return add_columns(
        pages,
        "text string, n_chars bigint",
        lambda html_batch: ragged.map_slices(extract_batch, html_batch),
        "html",
    )


def _innermost_tag_feature(element: Element) -> str:
    return f"<{element.tag}>"
