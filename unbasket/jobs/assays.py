"""Correlation and principal component analysis of the blood assay panel."""

import logging
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import literal
from unbasket.jobs.known_fields import BLOOD_ASSAYS
from unbasket.operators.lookups import collect_metadata, local_frame
from unbasket.operators.reshape import baseline_column, read_values
from unbasket.storage import materialise
from unbasket.study import Study

log = logging.getLogger(__name__)

ASSAYS = [
    baseline_column(f"assay_{field_id}", "double", field_id)
    for field_id in BLOOD_ASSAYS
]


def assay_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each assay pair over the participants who have both values."""
    indexed_pairs = combinations(enumerate(BLOOD_ASSAYS), 2)
    pairs = local_frame(
        spark,
        [a + b for a, b in indexed_pairs],
        "a int, field_a bigint, b int, field_b bigint",
    )
    return pairs.join(
        _compute_moments(_read_assay_panel(spark, input_dir)), ["a", "b"], "left"
    ).selectExpr(
        "field_a", "field_b", "coalesce(n, 0) AS n_participants", "correlation"
    )


def assay_components(
    spark: SparkSession, input_dir: str, n_components: int = 3
) -> DataFrame:
    """Compute principal component scores for each participant with a complete blood panel.

    Spark aggregates the correlation matrix and applies the weights. Only the matrix, with one entry per
    assay pair, is collected to the driver.
    """
    panel = materialise(_read_assay_panel(spark, input_dir).dropna())
    moments = collect_metadata(_compute_moments(panel))
    correlations = np.zeros((len(ASSAYS), len(ASSAYS)))
    z_score_exprs = ["0D"] * len(ASSAYS)
    for pair in moments:
        correlations[pair.a, pair.b] = correlations[pair.b, pair.a] = (
            pair.correlation or 0
        )
        if pair.a == pair.b and pair.correlation:
            z_score_exprs[pair.a] = (
                f"({ASSAYS[pair.a].name} - {literal(pair.mean)}) / {literal(pair.deviation)}"
            )

    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    score_exprs = []
    for component in range(1, n_components + 1):
        eigenvector = eigenvectors[:, -component]
        weights = eigenvector * np.sign(
            eigenvector[np.argmax(np.abs(eigenvector).round(12))]
        )
        variance_ratio = eigenvalues[-component] / (eigenvalues.sum() or 1)
        log.info(
            "Component %d has %.1f%% of the variance; weights %s",
            component,
            100 * variance_ratio,
            weights.round(4),
        )
        terms = (
            f"{literal(weight)} * ({z_score})"
            for weight, z_score in zip(weights.tolist(), z_score_exprs)
        )
        score_exprs.append(f"{' + '.join(terms)} AS score_{component}")
    has_enough_samples = bool(moments) and moments[0].n >= 2
    return panel.where(F.lit(has_enough_samples)).selectExpr("eid", *score_exprs)


def _read_assay_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_values(Study(spark, input_dir).basket, ASSAYS)


def _compute_moments(panel: DataFrame) -> DataFrame:
    """Compute ``n``, ``correlation``, and assay a's ``mean`` and ``deviation`` for each index pair ``a`` <= ``b``.

    The panel has a fixed size and each task pre-aggregates its matrix, so only partial aggregates are shuffled.
    """
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    return (
        panel.selectExpr(
            f"array({', '.join(assay.name for assay in ASSAYS)}) AS amounts"
        )
        .selectExpr("amounts", "posexplode_outer(amounts) AS (a, x)")
        .selectExpr("a", "x", "posexplode_outer(amounts) AS (b, y)")
        .where("a <= b AND x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(x) AS mean"),
            F.expr("stddev(x) AS deviation"),
            F.expr(
                f"IF({has_variance}, try_divide(covar_samp(x, y), stddev(x) * stddev(y)), NULL) AS correlation"
            ),
        )
    )
