"""Cohort models trained with Spark MLlib. IDs divisible by five are held out as the test set."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.jobs import known_fields as known
from unbasket.jobs.clinical import analysis_cohort
from unbasket.jobs.cohort import BASELINE_TRAITS
from unbasket.operators.clusters import cluster_points
from unbasket.operators.reshape import baseline_column, read_values
from unbasket.storage import materialise
from unbasket.study import Study

log = logging.getLogger(__name__)

TRAIN_TEST_SPLIT_EXPR = "IF(eid % 5 = 0, 'test', 'train')"
WAIST_PREDICTORS = ["sex_code", "age", "height", "weight"]
RISK_PREDICTORS = ["age", "sex_code", "bmi", "systolic", "smoker"]


def impute_waist(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each participant's waist circumference from sex, age, height and weight, to impute missing values."""
    traits = [
        baseline_column("sex_code", "int", known.SEX),
        *BASELINE_TRAITS,
        baseline_column("waist", "double", known.WAIST),
    ]
    df = read_values(Study(spark, input_dir).basket, traits)
    df = _assemble_features(
        df.selectExpr(
            "*", f"IF(waist IS NULL, 'missing', {TRAIN_TEST_SPLIT_EXPR}) AS split"
        ),
        WAIST_PREDICTORS,
    )
    train_df = df.where("split = 'train'")
    if train_df.isEmpty():
        return df.selectExpr("eid", "split", "waist", "double(NULL) AS predicted")

    model = LinearRegression(
        labelCol="waist", predictionCol="predicted", solver="normal"
    ).fit(train_df)
    predictions_df = model.transform(df).selectExpr(
        "eid", "split", "waist", "predicted"
    )
    _log_test_metric(
        predictions_df,
        "root mean squared error",
        "sqrt(avg(pow(predicted - waist, 2)))",
    )
    return predictions_df


def diagnosis_risk_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each participant's risk of the target diagnosis using logistic regression on baseline traits."""
    cohort_df = analysis_cohort(spark, input_dir).selectExpr(
        "*", f"{TRAIN_TEST_SPLIT_EXPR} AS split", "double(diagnosed) AS label"
    )
    features_df = _assemble_features(cohort_df, RISK_PREDICTORS)
    train_df = features_df.where("split = 'train'")
    if train_df.isEmpty():
        return features_df.selectExpr(
            "eid", "split", "diagnosed", "double(NULL) AS risk"
        )

    scored_df = LogisticRegression().fit(train_df).transform(features_df)
    # The positive-class probability is missing if the training set has no positive examples.
    risk = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    predictions_df = scored_df.select("eid", "split", "diagnosed", risk.alias("risk"))
    _log_test_metric(
        predictions_df,
        "log loss",
        "-avg(ln(greatest(IF(diagnosed, risk, 1 - risk), 1e-15)))",
    )
    return predictions_df


def ancestry_clusters(
    spark: SparkSession, input_dir: str, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster participants by their gene axes with k-means, so that analyses can be stratified."""
    axes = [
        baseline_column(f"axis_{index}", "double", known.GENE_AXIS, index)
        for index in known.GENE_AXIS_INDEXES
    ]
    participants_df = read_values(Study(spark, input_dir).basket, axes).dropna()
    points_df = participants_df.selectExpr(
        "eid", f"array({', '.join(axis.name for axis in axes)}) AS point"
    )
    return cluster_points(materialise(points_df), n_clusters, seed)


def _assemble_features(df: DataFrame, predictors: list[str]) -> DataFrame:
    """Drop rows with missing predictors, materialise the rest for multi-pass training, and add ``features``."""
    complete_df = materialise(df.dropna(subset=predictors))
    return VectorAssembler(inputCols=predictors, outputCol="features").transform(
        complete_df
    )


def _log_test_metric(
    predictions_df: DataFrame, metric_name: str, metric_expr: str
) -> None:
    n_rows, value = (
        predictions_df.where("split = 'test'")
        .selectExpr("count(*)", metric_expr)
        .first()
    )
    log.info("The %s on %d held-out participants is %s", metric_name, n_rows, value)
