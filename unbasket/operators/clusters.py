"""k-means with restarts, since a single run often converges to a poor local optimum."""

from collections.abc import Sequence
from operator import attrgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from unbasket.functions.sql import literal
from unbasket.operators.lookups import collect_metadata, join_lookup, local_frame
from unbasket.session import map_concurrently

# Short runs are enough to compare initialisations. Only the best one is then run to convergence.
RESTARTS = 10
TRIAL_ITERATIONS = 12

# Clustering has converged when at most this fraction of the points is closer to another cluster's mean.
MAX_REASSIGNED_FRACTION = 0.002

Centres = Sequence[Sequence[float]]


def cluster_points(points: DataFrame, n_clusters: int, seed: int = 0) -> DataFrame:
    """Cluster the ``point`` arrays, returning ``cluster_no`` and ``distance`` to the cluster mean for each ``eid``.

    Clusters are numbered from 0 in order of their lowest id. There are fewer than ``n_clusters`` only if
    there are fewer distinct points.
    """
    if points.isEmpty():
        return points.selectExpr("eid", "0 AS cluster_no", "0D AS distance")
    centres, summaries = _run_until_converged(
        points, _best_initial_centres(points, n_clusters, seed), n_clusters
    )
    clusters_df = local_frame(
        points.sparkSession,
        [
            (row.centre, cluster_no, row.mean)
            for cluster_no, row in enumerate(
                sorted(summaries, key=attrgetter("lowest_id"))
            )
        ],
        "centre int, cluster_no int, mean array<double>",
    )
    distance_sql = "sqrt(aggregate(zip_with(point, mean, (x, m) -> x - m), 0D, (total, gap) -> total + gap * gap))"
    assigned_df = points.selectExpr(
        "*", f"{_nearest_centre_sql(centres)}.centre AS centre"
    )
    return join_lookup(assigned_df, clusters_df, ["centre"]).selectExpr(
        "eid", "cluster_no", f"{distance_sql} AS distance"
    )


def _best_initial_centres(points: DataFrame, n_clusters: int, seed: int) -> Centres:
    features_df = points.select(
        array_to_vector(F.col("point")).alias("features")
    ).persist()
    try:
        estimators = [
            KMeans(k=n_clusters, seed=seed * RESTARTS + run, maxIter=TRIAL_ITERATIONS)
            for run in range(RESTARTS)
        ]
        models = map_concurrently(
            points.sparkSession,
            lambda estimator: estimator.fit(features_df),
            estimators,
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return [centre.tolist() for centre in best_model.clusterCenters()]
    finally:
        features_df.unpersist()


def _run_until_converged(
    points: DataFrame, centres: Centres, n_clusters: int
) -> tuple[Centres, list[Row]]:
    """Run Lloyd's algorithm to convergence, one pass per iteration. Each iteration lowers the cost, so it terminates.

    While there are too few clusters, the farthest point of the highest-cost cluster becomes a new centre.
    """
    summaries = _summarise_clusters(points, centres, centres)
    while True:
        means = [row.mean for row in summaries]
        splittable = [row for row in summaries if row.is_divisible]
        if needs_split := len(summaries) < n_clusters and splittable:
            means.append(max(splittable, key=attrgetter("spread")).farthest)
        next_summaries = _summarise_clusters(
            points, means, [centres[row.centre] for row in summaries]
        )
        if not needs_split and sum(
            row.n_moved for row in next_summaries
        ) <= MAX_REASSIGNED_FRACTION * sum(row.n for row in summaries):
            return centres, summaries
        centres, summaries = means, next_summaries


def _summarise_clusters(
    points: DataFrame, centres: Centres, previous_centres: Centres
) -> list[Row]:
    """Summarise each non-empty cluster. ``n_moved`` counts points assigned differently under ``previous_centres``."""
    assigned_df = points.selectExpr(
        "*",
        f"inline(array({_nearest_centre_sql(centres)}))",
        f"{_nearest_centre_sql(previous_centres)}.centre AS before",
    )
    summaries_df = assigned_df.groupBy("centre").agg(
        F.expr(
            f"array({', '.join(f'avg(point[{axis}])' for axis in range(len(centres[0])))}) AS mean"
        ),
        F.expr("count(*) AS n"),
        F.expr("count_if(centre != before) AS n_moved"),
        F.expr("min(eid) AS lowest_id"),
        F.expr("sum(cost) AS spread"),
        F.expr("max_by(point, cost) AS farthest"),
        F.expr(
            "min(point) != max(point) AND max(cost) BETWEEN 1e-300D AND 1e300D AS is_divisible"
        ),
    )
    return sorted(collect_metadata(summaries_df))


def _nearest_centre_sql(centres: Centres) -> str:
    """Build SQL for a struct of the squared distance (``cost``) and index (``centre``) of the centre nearest ``point``."""

    def build_cost_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - {literal(value)}, 2)"
            for axis, value in enumerate(centre)
        )

    candidates_sql = ", ".join(
        f"struct({build_cost_sql(centre)} AS cost, {index} AS centre)"
        for index, centre in enumerate(centres)
    )
    return f"array_min(array({candidates_sql}))"
