"""Tests for histogram-based sequence packing against a sequential best-two-fit reference."""

import random
import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.brute_force.study import group_by_key
from tests.llm.support import (
    create_partitioned_df,
    encode_ids,
    make_edge_case_documents,
    plain_ids,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_rows
from unbasket.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    split_into_pieces,
    plan_sequences,
)
from unbasket.llm.queries import BYTE_TOKENIZER, packed_pieces
from unbasket.llm.tokens import vocabulary_path


def reference_bin_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin, skipped = [], []
        for length in remaining:
            (current_bin if sum(current_bin) + length <= capacity else skipped).append(
                length
            )
        pairs = [
            pair
            for pair in combinations(skipped, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if pairs:
            current_bin[-1:] = max(pairs, key=lambda pair: (sum(pair), min(pair)))
        remaining = sorted(
            (Counter(remaining) - Counter(current_bin)).elements(), reverse=True
        )
        bins.append(sorted(current_bin))
    return bins


def get_planned_bins(lengths, capacity):
    plan = plan_sequences(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(length_counts.elements())
        for length_counts, repeats in plan
        for _ in range(repeats)
    ]


def reference_chunks(docs, capacity):
    for doc_id, text in docs:
        ids = [*plain_ids(BYTE_TOKENIZER, text), 0]
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, encode_ids(ids[start:stop])


def get_sequence_lengths(packed_df):
    """Assert that sequence ids and offsets are contiguous, then return the piece lengths in each sequence."""
    sequences = group_by_key(
        (row[0], row[1:])
        for row in sorted(
            collect_rows(packed_df.select("sequence_id", "offset", "length"))
        )
    )
    assert list(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sorted(length for _, length in pieces) for pieces in sequences.values()]


def test_swapping_shortest_piece_for_pair_reduces_sequence_count():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize("capacity", [1, 2, 7, 30, 200])
def test_histogram_packing_matches_sequential_reference(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 15))],
            k=rng.randint(1, 70),
        )
        assert get_planned_bins(lengths, capacity) == reference_bin_packing(
            lengths, capacity
        )


def test_plan_stays_compact_for_a_trillion_pieces():
    histogram = np.random.default_rng(0).integers(10**9, size=2049)
    plan = list(plan_sequences(histogram))
    assert (
        len(plan) < 10_000
        and sum(length_counts.total() * repeats for length_counts, repeats in plan)
        == histogram[1:].sum()
    )


def test_splits_packs_and_assembles_edge_case_documents(spark):
    docs = make_edge_case_documents()
    packed_df = pack_best_two_fit(
        split_into_pieces(
            create_partitioned_df(spark, docs), vocabulary_path(BYTE_TOKENIZER), 0, 1000
        ),
        1000,
    )
    rows = collect_rows(packed_df)
    assert_same_rows([row[:5] for row in rows], reference_chunks(docs, 1000))
    assert get_sequence_lengths(packed_df) == get_planned_bins(
        [row[3] for row in rows], 1000
    )
    ids_by_sequence = group_by_key(
        (row[5], row[4]) for row in sorted(rows, key=lambda row: row[5:])
    )
    assert dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    ) == {sequence_id: b"".join(ids) for sequence_id, ids in ids_by_sequence.items()}


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    lengths = [7 if i % 3 else i % 20 + 1 for i in range(3000)]
    pieces_df = create_partitioned_df(
        spark,
        [*enumerate(lengths), (-1, None), (-2, 0), (-3, 21)],
        "offset_of int, length int",
    )
    packed_df = pack_best_two_fit(pieces_df.selectExpr("*", "-1 AS offset"), 20)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert get_sequence_lengths(packed_df.where("offset_of >= 0")) == get_planned_bins(
        lengths, 20
    )
    assert (
        collect_rows(packed_df.where("offset_of < 0").select("sequence_id", "offset"))
        == [(None, None)] * 3
    )
    assert_same_rows(pack_best_two_fit(pieces_df.repartition(7), 20), packed_df)


def test_empty_input_returns_no_pieces(spark):
    assert not pack_best_two_fit(
        split_into_pieces(
            create_partitioned_df(spark, []), vocabulary_path(BYTE_TOKENIZER), 0, 8
        ),
        8,
    ).count()


def test_packing_is_near_optimal_on_sample_corpus(spark, sample):
    packed_df = packed_pieces(spark, sample)
    docs = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(sample, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_chunks(docs, 2048)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_sizes = list(map(sum, get_sequence_lengths(packed_df)))
    assert (
        max(sequence_sizes) <= 2048
        and len(sequence_sizes) <= 1.005 * sum(sequence_sizes) / 2048 + 1
    )
