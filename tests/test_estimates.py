"""Tests for sketches against exact counts, and for models against reference fits on held-out rows."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import results
from tests.brute_force.results import cell
from tests.support import assert_same_rows, collect_rows
from unbasket.jobs import assays, models, sketches


def exact_value_counts(study):
    return {
        (table, column_number): Counter(
            row.cell_values[position]
            for row in study.current[table]
            if row.cell_values[position]
        )
        for table, column_numbers in study.staged_columns.items()
        for position, column_number in enumerate(column_numbers)
    }


def get_complete_cases(study, *cell_specs):
    """Return the sorted ids whose requested cells are all valid for their types, and a matrix of those values."""
    rows = {
        eid: [cell(study.kept[eid], *spec) for spec in cell_specs]
        for eid in sorted(study.kept)
    }
    complete_rows = {eid: row for eid, row in rows.items() if None not in row}
    return np.array(list(complete_rows)), np.array(list(complete_rows.values()), float)


def test_approx_distinct_counts_are_within_five_percent(spark, delivery, expected):
    exact = exact_value_counts(expected)
    actual = collect_rows(sketches.approx_distinct_values(spark, delivery))
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for table, column_number, n_non_empty, estimate in actual:
        assert n_non_empty == exact[table, column_number].total()
        assert estimate == pytest.approx(
            len(exact[table, column_number]), rel=0.05, abs=2 if n_non_empty else 0
        )


def test_approx_frequent_values_include_heavy_hitters_and_exclude_rare_values(
    spark, delivery, expected
):
    exact = exact_value_counts(expected)
    actual = collect_rows(sketches.approx_frequent_values(spark, delivery))
    heavy_hitters = {
        (*key, value)
        for key in exact
        for value, n in exact[key].items()
        if n >= 0.05 * exact[key].total()
    }
    assert heavy_hitters and heavy_hitters <= {row[:3] for row in actual}
    for table, column_number, value, n_non_empty, estimate in actual:
        counts = exact[table, column_number]
        assert n_non_empty == counts.total() and counts[value] >= 0.04 * n_non_empty
        assert abs(estimate - counts[value]) <= 0.01 * n_non_empty


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, delivery, expected
):
    values_by_field = {
        field: sorted(row[-1] for row in rows)
        for field, rows in results.group_measurements_by_field(expected).items()
    }
    actual = collect_rows(sketches.approx_field_quantiles(spark, delivery))
    assert len(actual) == 7 * len(values_by_field)
    for field, percentile, n, value in actual:
        min_rank = bisect_left(values_by_field[field], value) + 1
        max_rank = bisect_right(values_by_field[field], value)
        assert n == len(values_by_field[field]) and min_rank <= max_rank
        assert (
            min_rank - (0.005 * n + 1)
            <= n * percentile / 100
            <= max_rank + (0.005 * n + 1)
        )


def test_approx_overlap_error_is_within_five_percent_of_union_size(
    spark, delivery, expected
):
    eids_by_table = {
        table: {row.eid for row in rows}
        for table, rows in expected.current.items()
        if rows
    }
    actual = collect_rows(sketches.approx_table_overlap(spark, delivery))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(eids_by_table), 2)
    )
    for a, b, n_union, n_intersection in actual:
        exact = len(eids_by_table[a] | eids_by_table[b]), len(
            eids_by_table[a] & eids_by_table[b]
        )
        assert (n_union, n_intersection) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        ) and 0 <= n_intersection <= n_union


def test_waist_imputation_error_matches_least_squares_on_held_out_rows(
    spark, delivery, expected
):
    eids, features = get_complete_cases(
        expected, ("int", 1101), ("int", 2103), ("double", 2301), ("double", 2302)
    )
    waists = [cell(expected.kept[eid], "double", 2303) for eid in eids]
    splits = np.array(
        [
            "missing" if w is None else "train" if eid % 5 else "test"
            for eid, w in zip(eids, waists)
        ]
    )
    actual = sorted(collect_rows(models.impute_waist(spark, delivery)))
    assert [row[:3] for row in actual] == list(zip(eids, splits, waists))

    design_matrix = np.c_[np.ones(len(eids)), features]
    targets = np.array(waists, float)
    reference_predictions = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[splits == "train"], targets[splits == "train"])[
            0
        ]
    )
    predictions = np.array([row[3] for row in actual])
    errors = [
        np.linalg.norm((estimate - targets)[splits == "test"])
        for estimate in (predictions, reference_predictions)
    ]
    assert np.isfinite(predictions).all() and errors[0] <= 1.01 * errors[1]


def test_risk_model_log_loss_matches_newton_fit_on_both_splits(
    spark, sample, expected_sample
):
    cohort = sorted(
        row for row in results.analysis_cohort(expected_sample) if None not in row
    )
    actual = sorted(collect_rows(models.diagnosis_risk_model(spark, sample)))
    assert [row[:3] for row in actual] == [
        (row[0], "train" if row[0] % 5 else "test", row[3]) for row in cohort
    ]

    design_matrix = np.array([(1, *row[4:]) for row in cohort], float)
    labels = np.array([row[3] for row in cohort])
    is_train = np.array([row[1] == "train" for row in actual])
    weights = np.zeros(6)
    for _ in range(25):
        reference_risks = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (is_train * reference_risks * (1 - reference_risks))
        ) @ design_matrix
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (is_train * (labels - reference_risks))
        )
    risks = np.array([row[3] for row in actual])
    for split_mask in (is_train, ~is_train):
        losses = [
            -np.log(np.where(labels, risk, 1 - risk))[split_mask].mean()
            for risk in (risks, reference_risks)
        ]
        assert losses[0] <= 1.01 * losses[1]


def reference_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < 5:
            squared_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        for _ in range(50):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [
                    points[assignments == cluster_id].mean(axis=0)
                    for cluster_id in range(5)
                ]
            )
        costs.append(((points - centroids[assignments]) ** 2).sum())
    return min(costs)


def test_clusters_converge_with_low_cost_and_are_numbered_by_min_id(
    spark, delivery, expected
):
    eids, points = get_complete_cases(
        expected, *(("double", 4201, 0, index) for index in range(1, 11))
    )
    actual_eids, clusters, distances = map(
        np.array, zip(*sorted(collect_rows(models.ancestry_clusters(spark, delivery))))
    )
    assert list(actual_eids) == list(eids) and list(dict.fromkeys(clusters)) == [
        0,
        1,
        2,
        3,
        4,
    ]
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroid_distances.argmin(axis=1)) == list(
        clusters
    ) and distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() <= 1.1 * reference_kmeans_cost(points)


def test_pca_scores_match_svd_reference(spark, delivery, expected):
    eids, assay_values = get_complete_cases(
        expected, *(("double", field) for field in range(4101, 4113))
    )
    standardised = (assay_values - assay_values.mean(axis=0)) / np.where(
        np.ptp(assay_values, axis=0), assay_values.std(axis=0, ddof=1), np.inf
    )
    singular_vectors = np.linalg.svd(standardised, full_matrices=False).Vh[:3]
    components = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in singular_vectors
    ]
    scores = (standardised @ np.transpose(components)).tolist()
    assert_same_rows(
        assays.assay_components(spark, delivery),
        [(eid, *row) for eid, row in zip(eids.tolist(), scores)],
    )
