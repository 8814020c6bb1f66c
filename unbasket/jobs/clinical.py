"""Cohort follow-up analyses using linked hospital, practice and death records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import literal, eval_once
from unbasket.functions.values import mean_ignoring_nulls, normalize_code
from unbasket.jobs import known_fields as known
from unbasket.jobs.cohort import BMI_EXPR, BASELINE_TRAITS
from unbasket.operators.cooccurrence import count_cooccurrences
from unbasket.operators.graphs import find_ancestors
from unbasket.operators.lookups import join_lookup, materialise_lookup
from unbasket.operators.reshape import baseline_column, visit_column, read_values
from unbasket.operators.staging import Staging
from unbasket.operators.versions import latest
from unbasket.session import run_concurrently
from unbasket.storage import materialise
from unbasket.study import Study

END_OF_FOLLOW_UP = "2022-12-31"
DEFAULT_DIAGNOSIS = "HX100"
DAYS_IN_1000_YEARS = 365_250
LOOK_BACK_DAYS = 365
MAX_DAYS_SUPPLIED = 3650


def analysis_cohort(
    spark: SparkSession,
    input_dir: str,
    diagnosis: str = DEFAULT_DIAGNOSIS,
    end_date: str = END_OF_FOLLOW_UP,
) -> DataFrame:
    """Return baseline traits and the follow-up outcome for each participant at risk of a diagnosis.

    Follow-up runs from the first visit to the diagnosis, death or the end date. Prevalent cases are excluded.
    """
    study = Study(spark, input_dir)
    basket, staging = run_concurrently(spark, lambda: study.basket, study.consented)
    systolic_columns = [
        baseline_column(f"systolic_{index}", "int", known.SYSTOLIC, index)
        for index in basket.array_indexes(known.SYSTOLIC)
    ]
    trait_columns = [
        baseline_column("entry_on", "date", known.VISIT_DATE),
        baseline_column("sex_code", "int", known.SEX),
        baseline_column("tobacco_code", "int", known.TOBACCO_USE),
    ]
    onsets = _get_onset_dates(staging).where(f"code = {literal(diagnosis)}")
    return (
        read_values(basket, [*trait_columns, *BASELINE_TRAITS, *systolic_columns])
        .join(onsets, "eid", "left")
        .join(_get_death_dates(staging), "eid", "left")
        .selectExpr(
            "eid",
            "entry_on",
            f"least(onset, died_on, DATE {literal(end_date)}) AS exit_on",
            "onset <=> exit_on AS diagnosed",
            "age",
            "sex_code",
            f"{BMI_EXPR} AS bmi",
            f"{mean_ignoring_nulls([column.name for column in systolic_columns])} AS systolic",
            f"tobacco_code <=> {known.CURRENT_SMOKER} AS smoker",
        )
        .where("entry_on < exit_on")
    )


def diagnosis_incidence(
    spark: SparkSession, input_dir: str, end_date: str = END_OF_FOLLOW_UP
) -> DataFrame:
    """Compute the incidence of each diagnosis per 1000 person-years at risk.

    A code's time at risk is the cohort's total follow-up minus its cases' follow-up after onset, which avoids
    a cross join of participants and codes.
    """
    study = Study(spark, input_dir)
    basket, staging = run_concurrently(spark, lambda: study.basket, study.consented)
    follow_up = materialise(
        read_values(basket, [baseline_column("entry_on", "date", known.VISIT_DATE)])
        .join(_get_death_dates(staging), "eid", "left")
        .selectExpr(
            "eid", "entry_on", f"least(died_on, DATE {literal(end_date)}) AS end_on"
        )
        .where("entry_on < end_on")
    )
    total_person_days = follow_up.selectExpr(
        "coalesce(sum(datediff(end_on, entry_on)), 0)"
    ).first()[0]
    days_after_onset = "greatest(datediff(end_on, greatest(onset, entry_on)), 0)"
    return (
        _get_onset_dates(staging)
        .join(follow_up, "eid")
        .groupBy("code")
        .agg(
            F.expr("count_if(onset <= entry_on) AS n_prevalent"),
            F.expr("count_if(onset > entry_on AND onset <= end_on) AS n_incident"),
            F.expr(f"{total_person_days} - sum({days_after_onset}) AS days_at_risk"),
        )
        .selectExpr(
            "*", f"try_divide({DAYS_IN_1000_YEARS}D * n_incident, days_at_risk) AS rate"
        )
    )


def diagnosis_pairs(
    spark: SparkSession, input_dir: str, min_participants: int = 2
) -> DataFrame:
    """Return diagnosis pairs that co-occur in participants, with their observed-to-expected ratio (``lift``)."""
    diagnoses = materialise(
        _read_diagnoses(Study(spark, input_dir).consented())
        .selectExpr("eid", "code")
        .distinct()
    )
    # A pair is no more frequent than either of its codes, so prune rare codes before counting pairs.
    frequent_codes, n_diagnosed = run_concurrently(
        spark,
        lambda: materialise_lookup(
            diagnoses.groupBy("code").count().where(f"count >= {min_participants}")
        ),
        diagnoses.selectExpr("eid").distinct().count,
    )
    pairs = count_cooccurrences(
        join_lookup(diagnoses, frequent_codes, ["code"], "left_semi", spread_by="eid")
    )
    pairs = pairs.where(f"n_both >= {min_participants}")
    pairs = join_lookup(
        pairs, frequent_codes.renamed("code_a", "n_a"), ["code_a"], spread_by="code_b"
    )
    pairs = join_lookup(
        pairs, frequent_codes.renamed("code_b", "n_b"), ["code_b"], spread_by="code_a"
    )
    lift_expr = f"double(n_both) * {n_diagnosed} / (double(n_a) * n_b) AS lift"
    return pairs.selectExpr("code_a", "code_b", "n_both", "n_a", "n_b", lift_expr)


def diagnosis_tree_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up diagnosis and distinct participant counts to each node of the diagnosis code hierarchy."""
    study = Study(spark, input_dir)
    codings, staging = run_concurrently(
        spark, lambda: study.metadata.codings, study.consented
    )
    nodes = codings.where(f"coding_id = {known.DIAGNOSIS_CODING}")
    ancestors = find_ancestors(
        nodes.selectExpr("code AS node", "parent_code AS parent"),
        study.metadata.planner,
    )
    direct_counts = (
        _read_diagnoses(staging).groupBy("eid", F.expr("code AS node")).count()
    )
    subtree_counts = (
        join_lookup(direct_counts, ancestors, ["node"])
        .groupBy(F.expr("ancestor AS code"))
        .agg(
            F.expr("sum(IF(node = ancestor, count, 0)) AS n_own"),
            F.expr("sum(count) AS n_rows"),
            F.expr("count(DISTINCT eid) AS n_participants"),
        )
    )
    return (
        nodes.selectExpr("code", "meaning")
        .join(subtree_counts, "code", "left")
        .fillna(0)
    )


def tests_before_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest practice test per test code in the year before each clinic visit.

    To limit join fan-out, tests are deduplicated to the latest per day and bucketed by period. Each visit is
    joined only to the two periods that its look-back window overlaps.
    """
    study = Study(spark, input_dir)
    basket, staging = run_concurrently(
        spark, lambda: study.basket, lambda: study.consented(known.PRACTICE_TESTS_TABLE)
    )
    order_columns = ["sampled_at", "row_id"]
    tests = (
        staging.current_values(
            {"test_code": "string", "sampled_at": "timestamp", "reading": "double"}
        )
        .dropna()
        .selectExpr(
            "eid",
            "test_code",
            "reading",
            *order_columns,
            "floor(unix_seconds(sampled_at) / 86400) AS day",
        )
    )
    latest_daily_tests = latest(tests, ["eid", "test_code", "day"], order_columns)
    period_expr = f"floor(unix_date(visit_date) / {LOOK_BACK_DAYS})"
    visits = (
        read_values(basket, [visit_column("visit_date", "date", known.VISIT_DATE)])
        .where("visit_date IS NOT NULL")
        .selectExpr("*", f"explode(array({period_expr} - 1, {period_expr})) AS period")
    )
    key_columns = ["eid", "instance_id", "test_code"]
    candidates = (
        latest_daily_tests.selectExpr("*", f"floor(day / {LOOK_BACK_DAYS}) AS period")
        .join(visits, ["eid", "period"])
        .selectExpr(
            *key_columns,
            *order_columns,
            "reading",
            "int(unix_date(visit_date) - day) AS days_before",
        )
        .where(f"days_before >= 0 AND days_before <= {LOOK_BACK_DAYS}")
    )
    return latest(candidates, key_columns, order_columns).drop("row_id")


def treatment_episodes(
    spark: SparkSession, input_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Merge a participant's prescriptions of a medicine into episodes, splitting at supply gaps over ``max_gap_days``.

    Prescriptions are pre-aggregated by day, so each window partition has at most one row per date.
    """
    column_types = {"medicine_code": "int", "issued_on": "date", "days_supplied": "int"}
    window_spec = "PARTITION BY eid, medicine_code ORDER BY issued_on"
    previous_supply_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        Study(spark, input_dir)
        .consented(known.PRESCRIPTIONS_TABLE)
        .current_values(column_types)
        .dropna()
        .where(f"days_supplied >= 1 AND days_supplied <= {MAX_DAYS_SUPPLIED}")
        .groupBy("eid", "medicine_code", "issued_on")
        .agg(
            F.expr("date_add(issued_on, max(days_supplied) - 1) AS last_day"),
            F.expr("count(*) AS issued"),
        )
        .selectExpr(
            "*",
            f"datediff(issued_on, {previous_supply_end}) <= {max_gap_days} AS continues",
        )
        .selectExpr(
            "*",
            f"max(IF(continues, NULL, issued_on)) OVER ({window_spec}) AS started_on",
        )
        .groupBy("eid", "medicine_code", "started_on")
        .agg(
            F.expr("max(last_day) AS ended_on"),
            F.expr("sum(issued) AS n_prescriptions"),
        )
    )


def _read_diagnoses(staging: Staging) -> DataFrame:
    rows = staging.of_tables(known.DIAGNOSES_TABLE).current_values(
        {"code": "string", "admitted_on": "date"}
    )
    return rows.selectExpr(
        "eid", "admitted_on", f"{eval_once(normalize_code('code'))} AS code"
    ).where("code IS NOT NULL")


def _get_onset_dates(staging: Staging) -> DataFrame:
    dated_diagnoses = _read_diagnoses(staging).where("admitted_on IS NOT NULL")
    return dated_diagnoses.groupBy("eid", "code").agg(
        F.expr("min(admitted_on) AS onset")
    )


def _get_death_dates(staging: Staging) -> DataFrame:
    rows = staging.of_tables(known.DEATHS_TABLE).current_values({"died_on": "date"})
    return rows.groupBy("eid").agg(F.expr("min(died_on) AS died_on"))
