"""Detect benchmark contamination with Wu-Manber search (Wu and Manber, University of Arizona TR-94-17).

The alphabet is the benchmark vocabulary, and the patterns are its word n-grams. The search looks up the last block of
words in the current window in a shift table, which gives the distance the window can safely advance. When the shift is
zero, candidate patterns are selected by suffix hash, filtered by prefix hash, and verified by exact comparison.
The search runs within each input partition, so the corpus is not shuffled.
"""

import math
import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.sql import unique_column_name
from unbasket.llm import ragged
from unbasket.llm.frames import add_columns, broadcast_model
from unbasket.llm.words import Words, split_words, word_rule
from unbasket.operators.lookups import join_lookup, materialise_lookup

WINDOW_WORDS = 10

# The search tables are about six times the size of the benchmark text they index.
BENCHMARK_BYTES_PER_PASS = 16 * 2**20

# ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TOKENIZATION_RULE = word_rule(f"[{_SEPARATORS}]".encode(), fold_case=True)

_WINDOWS_PER_CHUNK = 1000
_WORDS_PER_CURSOR = 256
_COMPARISON_BATCH_SIZE = 2**18

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Annotate documents (``doc_id``, ``text``) with their overlap with a ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A pattern is ``window``
    consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``; ``n_hit``, the number of words
    covered by a match; ``spans``, the maximal matched runs as half-open word and code point ranges; and ``item_ids``,
    the sorted, distinct IDs (as strings) of the matched items.

    Null or empty text has no words. Items with a null ID match but are not listed. Duplicate items count once.
    A benchmark larger than ``bytes_per_pass`` is partitioned, with one pass over the documents per partition.
    """
    chunks = materialise_lookup(_chunk_benchmark(benchmark, window))
    n_passes = max(math.ceil(chunks.n_bytes / bytes_per_pass), 1)
    digest_col = unique_column_name("_digest", docs.columns)
    previous_col = unique_column_name("_earlier", docs.columns)

    def run_pass(df: DataFrame, pass_index: int) -> DataFrame:
        pass_chunks = chunks.rows.where(
            f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_index}"
        )
        matcher = broadcast_model(
            docs.sparkSession, BenchmarkMatcher(pass_chunks.toArrow(), window)
        )
        return add_columns(
            df, _FINDINGS_SCHEMA, partial(_search_batch, matcher), "text", previous_col
        ).drop(previous_col)

    result = run_pass(
        docs.withColumn(
            previous_col,
            F.lit(None).cast(f"struct<spans: {_SPANS_TYPE}, item_ids: array<string>>"),
        ),
        0,
    )
    for pass_index in range(1, n_passes):
        matches = (
            result.where("n_hit > 0")
            .select(F.sha2("text", 256), F.struct("spans", "item_ids"))
            .toDF(digest_col, previous_col)
        )
        hashed_docs = docs.withColumn(digest_col, F.sha2("text", 256))
        joined = join_lookup(
            hashed_docs,
            matches.dropDuplicates([digest_col]),
            [digest_col],
            "left",
            spread_by="doc_id",
        )
        result = run_pass(joined.drop(digest_col), pass_index)
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the original rows for which :func:`find_contamination` finds no match in ``text``."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, window)
        .where("n_hit = 0")
        .select("row.*")
    )


def _chunk_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Split benchmark items into overlapping chunks of bounded length, preserving the set of word n-grams."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)
    starts_sql = (
        f"sequence(1, greatest(size(words) - {window - 1}, 1), {_WINDOWS_PER_CHUNK})"
    )
    chunk_sql = (
        f"array_join(slice(words, start, {_WINDOWS_PER_CHUNK + window - 1}), ' ')"
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
        .selectExpr(
            "item_id", f"explode(transform({starts_sql}, start -> {chunk_sql})) AS text"
        )
        .where("text != ''")
        .distinct()
    )


def _search_batch(matcher: Broadcast, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            matcher.value.findings(texts[batch], earlier[batch])
            for batch in ragged.text_slices(texts)
        ]
    )


class WuManber:
    """Wu-Manber search tables for distinct patterns of equal ``length``, located at offsets ``starts`` in ``symbols``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.symbols = symbols
        self.starts = starts
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.bits = min((16 * length * len(starts)).bit_length(), 24)
        self.shifts = np.full(
            2**self.bits, length - self.block + 1, np.min_scalar_type(length)
        )
        for end in range(self.block - 1, length):
            self.shifts[self._block_hashes(symbols, starts + end)] = length - 1 - end
        keys = self._keys(symbols, starts)
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and pattern indices of all matches in a symbol sequence."""
        candidates = self.unskippable(text)
        keys = self._keys(text, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        matches, offsets = [], np.arange(self.length)
        for batch in ragged.slice_by_size(bucket_sizes, _COMPARISON_BATCH_SIZE):
            positions = np.repeat(candidates[batch], bucket_sizes[batch])
            pattern_ids = self.by_key[
                ragged.concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            is_match = (
                text[positions[:, None] + offsets]
                == self.symbols[self.starts[pattern_ids, None] + offsets]
            ).all(axis=1)
            matches.append([positions[is_match], pattern_ids[is_match]])
        return tuple(np.concatenate(matches, axis=1))

    def unskippable(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets of windows with a shift of 0. The scan is vectorised, with one cursor per segment."""
        cursors = np.arange(self.length - 1, len(text), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends) - (self.length - 1)

    def _keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return sort keys that bucket patterns by suffix hash and order each bucket by prefix hash."""
        suffix_hashes = self._block_hashes(symbols, starts + self.length - 1)
        return suffix_hashes << self.bits | self._block_hashes(
            symbols, starts + self.block - 1
        )

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + symbols[ends - offset]) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)


class BenchmarkMatcher:
    """An index of benchmark n-grams. Each pattern length has its own tables, so short items don't slow down the rest."""

    def __init__(self, chunks: pa.Table, window: int):
        words = split_words(chunks["text"].combine_chunks(), _TOKENIZATION_RULE)
        encoded = words.as_array().dictionary_encode()
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy().astype(np.uint32)
        self.item_ids = chunks["item_id"].to_pylist()
        self.searches = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths).tolist():
            n_windows = np.where(lengths == length, words.counts - length + 1, 0)
            starts = ragged.concat_ranges(words.offsets[:-1], n_windows).astype(
                np.int32
            )
            ngrams = (
                sliding_window_view(symbols, length)[starts]
                .view(f"V{4 * length}")
                .ravel()
            )
            _, first_indices, pattern_ids = np.unique(
                ngrams, return_index=True, return_inverse=True
            )
            postings = ragged.parent_indices(n_windows)[np.argsort(pattern_ids)].astype(
                np.int32
            )
            postings = ragged.as_lists(
                postings, ragged.lengths_to_offsets(np.bincount(pattern_ids))
            )
            self.searches.append(
                (WuManber(symbols, starts[first_indices], length), postings)
            )

    def findings(self, texts: pa.Array, earlier: pa.Array) -> pa.StructArray:
        """Compute the contamination columns for ``texts``, merging in the spans and item IDs from ``earlier`` passes."""
        words = split_words(texts, _TOKENIZATION_RULE)
        encoded = pc.index_in(words.as_array(), value_set=self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        symbols = encoded.to_numpy().astype(np.uint32)
        is_hit = np.zeros(len(symbols), bool)
        matched_items = [set() for _ in texts]
        for searcher, postings in self.searches:
            starts, pattern_ids = searcher.search(symbols)
            doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
            is_within_doc = starts + searcher.length <= words.offsets[doc_indices + 1]
            for offset in range(searcher.length):
                is_hit[starts[is_within_doc] + offset] = True
            matches = pa.table({"owner": doc_indices, "pattern": pattern_ids}).filter(
                is_within_doc
            )
            matches_by_doc = matches.group_by("owner", use_threads=False).aggregate(
                [("pattern", "distinct")]
            )
            for doc_index, doc_patterns in zip(
                matches_by_doc["owner"].to_pylist(), matches_by_doc["pattern_distinct"]
            ):
                matched_items[doc_index].update(
                    self.item_ids[row]
                    for row in np.unique(postings.take(doc_patterns.values).flatten())
                )
        for doc_index, previous in enumerate(earlier.to_pylist()):
            if previous:
                matched_items[doc_index].update(previous["item_ids"])
                for span in previous["spans"]:
                    is_hit[words.offsets[doc_index] :][
                        span["first_word"] : span["end_word"]
                    ] = True
        return ragged.as_struct(
            n_words=words.counts,
            n_hit=ragged.list_sums(is_hit, words.offsets, np.int64),
            spans=_find_matched_spans(texts, words, is_hit),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in matched_items], pa.list_(pa.string())
            ),
        )


def _find_matched_spans(
    texts: pa.Array, words: Words, is_hit: np.ndarray
) -> pa.ListArray:
    """Return the maximal runs of consecutive matched words in each text."""
    hit_indices = np.flatnonzero(is_hit)
    doc_indices = np.searchsorted(words.offsets, hit_indices, side="right") - 1
    is_span_start = np.diff(hit_indices + doc_indices, prepend=-2) > 1
    first, last, doc_indices = (
        hit_indices[is_span_start],
        hit_indices[np.roll(is_span_start, -1)],
        doc_indices[is_span_start],
    )
    data, doc_offsets = ragged.utf8_buffers(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        n_before_doc, n_before_offset = np.searchsorted(
            continuation_offsets,
            [doc_offsets[doc_indices], doc_offsets[doc_indices] + byte_offsets],
        )
        return byte_offsets - (n_before_offset - n_before_doc)

    spans = ragged.as_struct(
        first_word=first - words.offsets[doc_indices],
        end_word=last + 1 - words.offsets[doc_indices],
        start=to_code_point_offsets(
            words.ends[first] - (words.starts[first + 1] - 1 - words.starts[first])
        ),
        end=to_code_point_offsets(words.ends[last]),
    )
    return ragged.as_lists(
        spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    )
