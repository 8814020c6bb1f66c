"""Descriptive analyses of the cohort based on clinic visit data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.values import mean_ignoring_nulls, trim_padding
from unbasket.jobs import known_fields as known
from unbasket.operators.answers import decode
from unbasket.operators.graphs import connected_components
from unbasket.operators.lookups import join_lookup, to_local_relation
from unbasket.operators.ranks import MIDDLES, values_at_ranks
from unbasket.operators.reshape import (
    baseline_column,
    visit_column,
    read_values,
    pivot_repeats,
)
from unbasket.plans.tables import Cell
from unbasket.session import run_concurrently
from unbasket.storage import materialise
from unbasket.study import Study

BASELINE_TRAITS = [
    baseline_column("age", "int", known.AGE),
    baseline_column("height", "double", known.HEIGHT),
    baseline_column("weight", "double", known.WEIGHT),
]
BMI_EXPR = (
    "IF(height > 0 AND weight > 0, try_divide(10000 * weight, height * height), NULL)"
)


def baseline_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise cohort size, age and BMI at baseline by centre and sex. A null centre or sex marks a subtotal."""
    study = Study(spark, input_dir)
    basket, codings = run_concurrently(
        spark, lambda: study.basket, lambda: study.metadata.codings
    )
    code_columns = [
        baseline_column("centre_code", "string", known.CENTRE),
        baseline_column("sex_code", "string", known.SEX),
    ]
    participants = read_values(basket, [*code_columns, *BASELINE_TRAITS])
    participants = decode(
        participants, "centre_code", codings, known.CENTRE_CODING, "centre"
    )
    participants = decode(participants, "sex_code", codings, known.SEX_CODING, "sex")
    participants = materialise(
        participants.selectExpr("centre", "sex", "age", f"{BMI_EXPR} AS bmi").fillna(
            "unknown"
        )
    )

    strata = ", ".join(
        f"struct({centre} AS centre, {sex} AS sex)"
        for centre in ("centre", "NULL")
        for sex in ("sex", "NULL")
    )
    stratum_rows = participants.selectExpr(
        f"explode(array({strata})) AS stratum", "age", "bmi"
    )
    means = stratum_rows.groupBy("stratum").agg(
        F.expr("count(*) AS n_participants"),
        F.expr("avg(age) AS mean_age"),
        F.expr("avg(bmi) AS mean_bmi"),
    )
    return means.join(
        values_at_ranks(stratum_rows, "stratum", "bmi", MIDDLES), "stratum", "left"
    ).selectExpr(
        "stratum.*",
        "n_participants",
        "mean_age",
        "mean_bmi",
        "(lower_middle + upper_middle) / 2 AS median_bmi",
    )


def repeat_visit_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the change in each numeric field between consecutive visits, skipping visits without a value."""
    lag_expr = "lag(struct(instance_id, level)) OVER (PARTITION BY eid, field_id ORDER BY instance_id)"
    study = Study(spark, input_dir)
    changes = (
        study.amounts("size(instances) > 1")
        .groupBy("eid", "field_id", "instance_id")
        .agg(F.expr("avg(amount) AS level"))
        .selectExpr(
            "field_id", "instance_id AS to_instance", "level", f"{lag_expr} AS before"
        )
        .where("before IS NOT NULL")
        .groupBy(
            "field_id", F.expr("before.instance_id AS from_instance"), "to_instance"
        )
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("avg(before.level) AS mean_before"),
            F.expr("avg(level) AS mean_after"),
            F.expr("avg(abs(level - before.level)) AS mean_abs_change"),
        )
    )
    return to_local_relation(changes, study.basket.grouping_session())


def last_known_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return waist, first assay and tobacco use at each dated visit, forward-filling missing values."""
    visits = read_values(
        Study(spark, input_dir).basket,
        [
            visit_column("visit_date", "date", known.VISIT_DATE),
            visit_column("waist", "double", known.WAIST),
            visit_column("assay", "double", known.BLOOD_ASSAYS[0]),
            visit_column("tobacco_code", "int", known.TOBACCO_USE),
        ],
    ).withColumn("tobacco_code", F.expr("IF(tobacco_code >= 0, tobacco_code, NULL)"))
    window_clause = "IGNORE NULLS OVER (PARTITION BY eid ORDER BY instance_id)"
    instance_columns = {
        "waist": "waist_instance",
        "assay": "assay_instance",
        "tobacco_code": "tobacco_instance",
    }
    fill_exprs = []
    for value_column, instance_column in instance_columns.items():
        fill_exprs.append(f"last({value_column}) {window_clause} AS {value_column}")
        fill_exprs.append(
            f"last(IF({value_column} IS NULL, NULL, instance_id)) {window_clause} AS {instance_column}"
        )
    return visits.selectExpr("eid", "instance_id", "visit_date", *fill_exprs).where(
        "visit_date IS NOT NULL"
    )


def operator_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each cuff operator's mean systolic reading with that of the other operators at the same centre."""
    basket = Study(spark, input_dir).basket
    readings = pivot_repeats(
        "systolic", "int", known.SYSTOLIC, basket.array_indexes(known.SYSTOLIC)
    )
    group_keys = [
        baseline_column("centre_code", "int", known.CENTRE),
        visit_column("operator_code", "int", known.CUFF_OPERATOR),
    ]
    centre_window = "OVER (PARTITION BY centre_code)"
    return (
        read_values(basket, [*group_keys, *readings])
        .selectExpr(
            "centre_code",
            "operator_code",
            f"{mean_ignoring_nulls([column.name for column in readings])} AS reading",
        )
        .dropna()
        .groupBy("centre_code", "operator_code")
        .agg(F.expr("count(*) AS n_visits"), F.expr("sum(reading) AS total"))
        .selectExpr(
            "centre_code",
            "operator_code",
            "n_visits",
            "total / n_visits AS mean_reading",
            f"try_divide(sum(total) {centre_window} - total, sum(n_visits) {centre_window} - n_visits) AS others_mean",
        )
        .selectExpr("*", "try_divide(mean_reading, others_mean) AS ratio")
    )


def family_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group participants into families, defined as the connected components formed by shared kin pair labels."""
    cells = Study(spark, input_dir).basket.pick({"label": Cell(known.KIN_PAIR)})
    labels = materialise(
        cells.selectExpr(
            "eid", f"nullif({trim_padding('label')}, '') AS label"
        ).distinct()
    )
    non_null_labels = labels.where("label IS NOT NULL")
    # Linking to the label's minimum eid connects all of its participants with only one edge each.
    min_eid_by_label = non_null_labels.groupBy("label").agg(F.expr("min(eid) AS b"))
    edges = join_lookup(
        non_null_labels, min_eid_by_label, ["label"], spread_by="eid"
    ).selectExpr("eid AS a", "b")
    components = connected_components(edges).toDF("eid", "component")
    families = components.groupBy("component").agg(
        F.expr("min(eid) AS lowest_id"), F.expr("count(*) AS members")
    )
    family_members = join_lookup(components, families, ["component"], spread_by="eid")
    return (
        labels.selectExpr("eid")
        .distinct()
        .join(family_members, "eid", "left")
        .selectExpr(
            "eid",
            "coalesce(lowest_id, eid) AS family_id",
            "coalesce(members, 1) AS family_size",
        )
    )
