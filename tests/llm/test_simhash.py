"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.brute_force.study import group_by_key
from tests.llm.support import (
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_rows
from unbasket.llm import simhash
from unbasket.llm.queries import near_duplicates
from unbasket.llm.simhash import (
    decoding_table,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from unbasket.operators.lookups import local_frame

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 1 << bit) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_edges(fingerprints, max_distance=2):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def reference_duplicate_groups(docs):
    doc_fingerprints = [(reference_fingerprint(text), doc_id) for doc_id, text in docs]
    ids_by_fingerprint = group_by_key(doc_fingerprints)
    components = reference_components(
        ids_by_fingerprint, reference_edges(ids_by_fingerprint)
    )
    for fingerprint, doc_id in doc_fingerprints:
        yield doc_id, fingerprint, min(
            {
                member_id
                for member in components[fingerprint]
                for member_id in ids_by_fingerprint[member]
            }
            - {None},
            default=None,
        )


def collect_edges(spark, fingerprints, max_distance=2):
    return collect_rows(
        find_near_duplicate_edges(
            local_frame(spark, zip(fingerprints), "fingerprint bigint"), max_distance
        )
    )


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits) ^ 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect_and_yields_one_or_six_keys():
    assert (
        sorted(map(len, group_by_key(decoding_table()).values()))
        == [1] * 277 + [6] * 1771
    )


def test_matches_all_pairs_within_hamming_distance_two_and_none_at_three(spark):
    rng = random.Random(0)
    fingerprints = set()
    expected = set()
    for bits in [
        *zip(range(64)),
        *combinations(range(64), 2),
        *(rng.sample(range(64), 3) for _ in range(500)),
    ]:
        value = rng.getrandbits(64)
        fingerprints.update(
            pair := tuple(sorted([flip_bits(value, []), flip_bits(value, bits)]))
        )
        expected.update([pair] * (len(bits) <= 2))
    assert set(collect_edges(spark, fingerprints)) == expected


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_skewed_buckets_preserve_connected_components(spark, max_distance):
    rng = random.Random(1)
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randrange(5)))
        for centre in (5, 7**22)
        for _ in range(900)
    }
    edges = collect_edges(spark, fingerprints, max_distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges(fingerprints, max_distance)
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="2 bits"):
        collect_edges(spark, [1], 3)


def test_groups_edge_case_documents_and_transitive_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_JOINED_BUCKET", 4)
    words = generate_text("chain", 1500).split()
    docs = [
        *make_edge_case_documents(),
        *((1000 - n, " ".join(words[n : n + 1200])) for n in range(150)),
    ]
    docs += [
        (2000 + n, "One  TWO\tthree" if n % 2 else "one two three") for n in range(100)
    ]
    result_df = near_duplicate_groups(create_partitioned_df(spark, docs)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, component_id)
            for doc_id, fingerprint, component_id in collect_rows(result_df)
        ],
        reference_duplicate_groups(docs),
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    retained_rows = [
        (1, "a b c"),
        (3, "d e f"),
        (5, None),
        (None, "g h i"),
        (9, "j k l"),
    ]
    duplicate_rows = [
        (2, "A b  c"),
        (None, "a b c"),
        (3, "d e f"),
        (6, ""),
        (None, "g h i"),
        (9, "d e f"),
    ]
    docs_df = create_partitioned_df(spark, retained_rows + duplicate_rows)
    assert_same_rows(
        drop_near_duplicates(docs_df), collect_rows(docs_df)[: len(retained_rows)]
    )
    assert (
        drop_near_duplicates(
            create_partitioned_df(
                spark, [(1, "same id"), (1, "Same  ID"), (1, "other text")]
            )
        ).count()
        == 2
    )
    assert not drop_near_duplicates(create_partitioned_df(spark, [])).count()


def test_near_duplicates_match_reference_on_sample_corpus(spark, sample):
    expected = list(
        reference_duplicate_groups(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(sample, "documents")
        )
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert_same_rows(near_duplicates(spark, sample), expected_hex)
