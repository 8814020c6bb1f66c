"""Test Wu-Manber decontamination against a brute-force lookup of every document n-gram."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_rows
from unbasket.llm.decontamination import WuManber, drop_contaminated, find_contamination
from unbasket.llm.queries import CONTAMINATION_REPORT_SQL, contamination_report

BENCHMARK_SCHEMA = "item_id bigint, text string"


def find_words(text):
    return list(
        re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_contamination(docs, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := [word[0] for word in find_words(text)]:
            for start in range(max(len(words) - window, 0) + 1):
                ngram_index[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        matches = find_words(text)
        words, hit_positions, matched_ids = [word[0] for word in matches], set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        spans = [
            (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
            for run in runs
        ]
        yield doc_id, len(words), len(hit_positions), spans, sorted(
            map(str, matched_ids - {None})
        )


def findings(spark, docs, items, **options):
    result_df = find_contamination(
        create_partitioned_df(spark, docs),
        create_partitioned_df(spark, items, BENCHMARK_SCHEMA),
        **options,
    )
    rows = result_df.select("doc_id", "n_words", "n_hit", "spans", "item_ids").collect()
    return [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in rows]


@pytest.mark.parametrize("bytes_per_pass", [10**6, 8000])
def test_edge_cases_match_reference_in_single_and_multiple_passes(
    spark, bytes_per_pass
):
    passage = generate_text("passage", 25)
    long_item = generate_text("long", 2500)
    items = [
        (9, passage),
        (10, passage),
        (9, passage),
        (None, "two WORDS"),
        (3, "école"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (6, long_item),
        (7, generate_text(20, 145)[300:500]),
        (8, EDGE_CASE_TEXTS[8]),
        (11, "words padded"),
    ]
    docs = [
        *make_edge_case_documents(),
        (
            300,
            f"É {passage.upper().replace('É', 'é').replace(' ', ' -- ')} ü, and again: {passage}",
        ),
        (301, " ".join(passage.split()[:9])),
        (302, " ".join(passage.split()[9:])),
        (
            303,
            " ".join(
                long_item.split()[995:1005] + ["école"] + long_item.split()[1990:]
            ),
        ),
    ]
    assert_same_rows(
        findings(spark, docs, items, bytes_per_pass=bytes_per_pass),
        reference_contamination(docs, items),
    )


def test_matches_reference_when_small_vocabulary_prevents_skipping(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(700))))
        for doc_id in range(40)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(6, 14))))
        for item_id in range(12)
    ]
    assert_same_rows(
        findings(spark, docs, items, window=8), reference_contamination(docs, items, 8)
    )


def test_wu_manber_skips_most_non_matching_positions():
    symbols, text = np.random.default_rng(0).integers(
        300, size=(2, 20_000), dtype=np.uint32
    )
    text[7000:7010] = symbols[50:60]
    matcher = WuManber(symbols, np.arange(2000), 10)
    assert [indexes.tolist() for indexes in matcher.search(text)] == [[7000], [50]]
    assert len(matcher.unskippable(text)) < 100


def test_empty_tables(spark):
    assert findings(spark, [], [(1, "some words")]) == []
    assert findings(spark, [(1, "some words")], []) == [(1, 2, 0, [], [])]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = create_partitioned_df(
        spark, [(1, "it holds the answer"), (2, "clean"), (2, "clean"), (None, None)]
    )
    clean_df = drop_contaminated(
        docs_df, create_partitioned_df(spark, [(1, "The answer")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, collect_rows(docs_df)[1:])


def test_report_matches_reference_without_shuffle(spark, sample, capsys):
    docs, items = (
        [tuple(row.values())[:2] for row in read_parquet_rows(sample, name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, item_ids in reference_contamination(docs, items)
    ]
    report_df = contamination_report(spark, sample)
    assert_same_rows(report_df, expected)
    report_df.explain()
    assert (
        any(row[-1] for row in expected) and "Exchange" not in capsys.readouterr().out
    )


def test_report_matches_duckdb_reference(spark, sample):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        assert_same_rows(
            contamination_report(spark, sample),
            conn.sql(CONTAMINATION_REPORT_SQL).fetchall(),
        )
