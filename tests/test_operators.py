"""Tests for the generic operators, forcing the code paths used only for large or skewed data."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import results
from tests.brute_force.study import group_by_key
from tests.support import assert_same_rows, run_reference_sql, collect_rows
from unbasket import Study
from unbasket.jobs import clinical, cohort, loading, long_tables
from unbasket.operators import basket, clusters, lookups
from unbasket.operators.clusters import cluster_points
from unbasket.operators.cooccurrence import count_cooccurrences
from unbasket.operators.graphs import find_ancestors, connected_components
from unbasket.operators.lookups import (
    collect_metadata,
    join_lookup,
    local_frame,
    materialise_lookup,
)
from unbasket.operators.ranks import (
    MIDDLES,
    QUARTILES,
    add_row_numbers,
    add_running_total,
    values_at_ranks,
)


@pytest.fixture
def uncoalesced(spark, configure):
    """Return the session with AQE coalescing disabled, so small shuffles span many partitions like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)
    return spark


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join(spark, nothing_is_small, how):
    df = spark.range(900).selectExpr(
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id div 9 END AS key", "id"
    )
    df = df.selectExpr("*", "id AS _key", "id AS _salt", "id AS _salts")
    lookup_df = spark.range(0, 60, 2).selectExpr("int(id) AS key", "-id AS value")
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, spread_by="id"),
        df.join(lookup_df, "key", how),
    )


def test_hot_key_is_salted_across_partitions(uncoalesced, nothing_is_small):
    df = uncoalesced.range(6000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    joined_df = join_lookup(
        df, uncoalesced.range(6000).toDF("key"), ["key"], spread_by="id"
    )
    partition_sizes = Counter(
        collect_rows(joined_df.selectExpr("spark_partition_id()"))
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 1200


def test_large_lookup_is_computed_once(spark, nothing_is_small):
    row_counter = spark.sparkContext.accumulator(0)

    @F.arrow_udf("bigint")
    def track_evaluations(ids):
        row_counter.add(len(ids))
        return ids

    lookup_df = spark.range(100).select(track_evaluations("id").alias("key"))
    df = spark.range(900).selectExpr("id % 3 AS key", "id")
    assert join_lookup(df, lookup_df, ["key"], spread_by="id").count() == 900
    assert row_counter.value == 100


def test_lookup_with_few_wide_rows_is_too_large_to_broadcast(spark):
    lookup = materialise_lookup(
        spark.range(40_000).selectExpr(
            "id", "repeat('x', 1000) AS text", "array(id) AS ids"
        )
    )
    assert lookup.n_rows == 40_000 and not lookup.is_small
    assert materialise_lookup(spark.range(9).where("id < 0"))[1:] == (0, 0)


def test_collect_metadata_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_FETCHED_ROWS", 10)
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_metadata(spark.range(11))


def test_jobs_match_reference_without_broadcast_joins(
    spark, awkward, expected_awkward, nothing_is_small
):
    assert_same_rows(
        long_tables.clean_measurements(spark, awkward),
        results.clean_measurements(expected_awkward),
    )
    for job in (loading.insert_statements, clinical.diagnosis_pairs):
        assert_same_rows(job(spark, awkward), run_reference_sql(job, awkward))


def test_row_numbers_are_consecutive_across_range_partitions(uncoalesced):
    df = uncoalesced.range(3000).selectExpr(
        "IF(id % 3 > 0, 'hot', string(id % 11)) AS part", "xxhash64(id) AS key"
    )
    keys = group_by_key(sorted(collect_rows(df)))
    expected = [
        (part, key, row_number)
        for part in keys
        for row_number, key in enumerate(keys[part], 1)
    ]
    assert_same_rows(add_row_numbers(df, ["part"], ["key"], "number"), expected)


def test_running_totals_accumulate_across_range_partitions(uncoalesced):
    df = uncoalesced.range(3000).selectExpr(
        "IF(id % 3 > 0, 0, id % 11) AS part", "xxhash64(id) AS key", "id"
    )
    expected_df = df.selectExpr("*", "sum(id) OVER (PARTITION BY part ORDER BY key)")
    assert_same_rows(add_running_total(df, ["part"], "key", "id", "total"), expected_df)


def test_values_at_ranks_are_exact_beyond_quantile_sketch_accuracy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 3333, 5001, 10_002, 150_001)
    }
    groups[0] = [float(rng.randrange(3)) for _ in range(50_000)]
    df = local_frame(
        spark,
        [(key, x) for key, values in groups.items() for x in [*values, None]],
        "key int, x double",
    )
    expected = []
    for key, values in groups.items():
        sorted_values, n = sorted(values), len(values)
        expected.append(
            (
                key,
                *(
                    sorted_values[i]
                    for i in ((n - 1) // 4, (3 * n - 1) // 4, (n - 1) // 2, n // 2)
                ),
            )
        )
    assert sorted(
        collect_rows(values_at_ranks(df, "key", "x", QUARTILES | MIDDLES))
    ) == sorted(expected)


def test_find_ancestors_handles_deep_chains_and_cycles(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 130)},
        200: 201,
        201: 202,
        202: 200,
        203: 202,
        300: 300,
    }
    ancestors_df = find_ancestors(
        local_frame(spark, parents.items(), "node int, parent int")
    )
    assert_same_rows(
        ancestors_df,
        [
            (node, ancestor)
            for node in parents
            for ancestor in results.get_ancestors_and_self(node, parents)
        ],
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    chain = random.Random(3).sample(range(400), 400)
    star = range(1000, 1300)
    pairs = [(node, node + 1) for node in range(2000, 2040, 2)]
    edges = [*pairwise(chain), *((1150, node) for node in star), *pairs, *pairs]
    components_df = connected_components(
        local_frame(spark, edges, "a bigint, b bigint")
    )
    nodes_by_component = group_by_key(
        (component, node) for node, component in collect_rows(components_df)
    )
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        list(star),
        *map(list, pairs),
    ]


def test_cooccurrence_counts_are_exact_with_tiled_code_lists(uncoalesced):
    rng = random.Random(4)
    codes = [f"C{i}" for i in range(40)] + ["￿", "🙂"]
    codes_by_eid = {
        eid: sorted(rng.sample(codes, rng.choice([1, 2, 5, 9, 42])))
        for eid in range(60)
    }
    rows = [(eid, code) for eid in codes_by_eid for code in codes_by_eid[eid]]
    codes_df = local_frame(uncoalesced, rows, "eid bigint, code string")
    expected = Counter(
        pair
        for eid_codes in codes_by_eid.values()
        for pair in combinations(eid_codes, 2)
    )
    assert_same_rows(
        count_cooccurrences(codes_df, codes_per_tile=2),
        [(*pair, count) for pair, count in expected.items()],
    )


@pytest.mark.parametrize(
    "places", [[], [5.0], [0.0, 9.0, 4.0], [0.0, 1e-3, 1.0, 1e3, 1e6]]
)
def test_up_to_k_distinct_points_get_one_cluster_each(spark, places):
    points_df = local_frame(
        spark,
        enumerate([[x, 1.0] for x in places] * 30),
        "eid bigint, point array<double>",
    )
    assert_same_rows(
        cluster_points(points_df, 5),
        [(eid, eid % len(places), 0.0) for eid in range(30 * len(places))],
    )


def test_overlapping_clusters_converge_without_extra_restarts(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(4000, 3))
    original_fit = clusters.KMeans.fit
    fit_calls = []
    monkeypatch.setattr(clusters, "TRIAL_ITERATIONS", 3)
    monkeypatch.setattr(
        clusters.KMeans,
        "fit",
        lambda kmeans, df: fit_calls.append(kmeans) or original_fit(kmeans, df),
    )
    clusters_df = cluster_points(
        local_frame(
            spark, enumerate(points.tolist()), "eid bigint, point array<double>"
        ),
        5,
    )
    labels = np.array([label for _, label, _ in sorted(collect_rows(clusters_df))])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )
    assert len(fit_calls) == clusters.RESTARTS


def test_visit_comparison_parallelism_scales_with_basket_size(
    spark, awkward, expected_awkward, monkeypatch
):
    sc = spark.sparkContext
    records = Study(spark, awkward).basket
    n_tasks = 3 * sc.defaultParallelism
    tracker = sc.statusTracker()
    monkeypatch.setattr(
        basket, "CELLS_PER_TASK", records.lines.count() * records.width // n_tasks
    )
    sc.setLocalProperty("spark.jobGroup.id", "visits")
    try:
        assert_same_rows(
            cohort.repeat_visit_change(spark, awkward),
            results.repeat_visit_change(expected_awkward),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job in tracker.getJobIdsForGroup("visits")
        for stage_id in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= n_tasks
    )
