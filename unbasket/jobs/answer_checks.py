"""Data quality checks on participant answers: invalid values, unknown codes, conflicts and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import map_lookup
from unbasket.functions.values import (
    TYPE_IDS,
    is_castable,
    is_castable_by_type_id,
    trim_padding,
)
from unbasket.jobs.known_fields import VISIT_DATE
from unbasket.operators.answers import ANSWER_KEY, CODING_COLUMNS, join_codings
from unbasket.operators.lookups import join_lookup
from unbasket.operators.ranks import QUARTILES, values_at_ranks
from unbasket.operators.reshape import visit_column, read_values
from unbasket.plans.documentation import DATE, IS_CHOICE, SINGLE_CHOICE
from unbasket.session import run_concurrently
from unbasket.storage import materialise, new_folder, store
from unbasket.study import Study

TYPE_ID_EXPR = f"{map_lookup('data_type', TYPE_IDS)} AS type_no"
IS_CASTABLE_EXPR = is_castable_by_type_id("cell_value", "type_no")

IQR_MULTIPLIER = 3
FENCE_TOLERANCE = 1e-6


def cast_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find cells that would become null when cast to their column's type, and write them to ``rejects/``."""
    output_dir = output_dir or new_folder(spark, "cast_rejects")
    requires_cast = "NOT flagged AND data_type != 'string'"
    answers = Study(spark, input_dir).answers(
        requires_cast, "table_name", "data_type", TYPE_ID_EXPR
    )
    rejects = answers.where(f"NOT {IS_CASTABLE_EXPR}")
    return store(
        rejects.selectExpr(*ANSWER_KEY, "table_name", "data_type", "cell_value"),
        f"{output_dir}/rejects",
    )


def cell_accounting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each field's non-empty cells by their outcome in a full run, to detect silent data loss.

    The ``fate`` column is ``stored``, ``rejected`` (failed cast), ``flag`` (sets a flag) or ``unknown_code``
    (matches no flag). For fields not mapped to a table, it is the field's status.
    """
    study = Study(spark, input_dir)
    typed_fields, _ = run_concurrently(
        spark, lambda: study.metadata.typed_fields, lambda: study.withdrawn
    )
    fields = study.metadata.bindings.selectExpr(
        "field_id", "status", "table_name"
    ).join(
        typed_fields.selectExpr(
            "field_id", "flagged AS coded", "coding_id", "all_integer", TYPE_ID_EXPR
        ),
        "field_id",
        "left",
    )
    cells = study.basket.melt(
        study.metadata.settle(study.metadata.dictionary.join(fields, "field_id"))
    )
    outcome_expr = f"""CASE WHEN status != 'bound' THEN status
                    WHEN coded THEN IF(option_no IS NULL, 'unknown_code', 'flag')
                    ELSE IF({IS_CASTABLE_EXPR}, 'stored', 'rejected') END"""
    classified_cells = join_codings(cells, study.metadata.codings, "left").withColumn(
        "fate", F.expr(outcome_expr)
    )
    return classified_cells.groupBy("field_id", "fate", "table_name").agg(
        F.expr("count(*) AS n_cells")
    )


def placeholder_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sentinel dates from a field's code list, such as "No date given", that are stored as real dates."""
    study = Study(spark, input_dir)
    is_coded_date = f"value_type = {DATE} AND n_options > 0"
    answers = study.answers(
        is_coded_date, "table_name", "coding_id", "true AS coded", "all_integer"
    )
    return join_codings(answers, study.metadata.codings).selectExpr(
        *ANSWER_KEY, "table_name", "cell_value", "meaning"
    )


def type_override_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find fields declared as integers that contain decimals, which would be lost without a type override."""
    answers = Study(spark, input_dir).answers(
        "NOT flagged AND declared_type = 'int'",
        "data_type != declared_type AS overridden",
    )
    is_decimal = f"IF({is_castable('cell_value', 'int')}, NULL, {is_castable('cell_value', 'double')})"
    return (
        answers.selectExpr("field_id", "overridden", f"{is_decimal} AS is_decimal")
        .groupBy("field_id", "overridden")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("count_if(is_decimal) AS n_decimal"),
            F.expr("count_if(NOT is_decimal) AS n_other"),
        )
        .where("n_decimal > 0")
        .selectExpr(
            "field_id",
            "n_cells",
            "n_decimal",
            "n_other",
            "n_decimal / n_cells AS decimal_share",
            "overridden",
        )
    )


def unknown_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count answers to choice questions that are not in the code list, which flag columns would silently drop."""
    study = Study(spark, input_dir)
    answers = study.answers(f"coded AND {IS_CHOICE}", *CODING_COLUMNS)
    group_columns = ["field_id", "cell_value", "coding_id"]
    return (
        join_codings(answers, study.metadata.codings, "left_anti")
        .groupBy("eid", *group_columns)
        .count()
        .groupBy(*group_columns)
        .agg(F.expr("sum(count) AS n_cells"), F.expr("count(*) AS n_participants"))
    )


def single_choice_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find single-choice questions with multiple distinct answers for the same participant and visit."""
    answer = f"nullif({trim_padding('cell_value')}, '')"
    return (
        Study(spark, input_dir)
        .answers(f"value_type = {SINGLE_CHOICE} AND size(array_indexes) > 1")
        .groupBy("eid", "field_id", "instance_id")
        .agg(F.expr(f"sort_array(collect_set({answer})) AS given"))
        .where("size(given) > 1")
        .selectExpr(
            "eid",
            "field_id",
            "instance_id",
            "size(given) AS n_answers",
            "array_join(given, '|') AS answers",
        )
    )


def visit_order_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find visits dated before a lower-numbered visit, which would distort longitudinal analyses."""
    preceding_window = "PARTITION BY eid ORDER BY instance_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        read_values(
            Study(spark, input_dir).basket,
            [visit_column("visit_date", "date", VISIT_DATE)],
        )
        .where("visit_date IS NOT NULL")
        .selectExpr(
            "*",
            f"max(struct(visit_date, instance_id)) OVER ({preceding_window}) AS latest",
        )
        .where("visit_date < latest.visit_date")
        .selectExpr(
            "eid",
            "instance_id",
            "visit_date",
            "latest.instance_id AS preceding_instance",
            "datediff(latest.visit_date, visit_date) AS days_early",
        )
    )


def measurement_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find measurements more than three interquartile ranges outside their field's quartiles, such as unit errors."""
    amounts = materialise(Study(spark, input_dir).amounts())
    quartiles = values_at_ranks(amounts, "field_id", "amount", QUARTILES).where(
        "q1 < q3"
    )
    iqr_margin = f"{IQR_MULTIPLIER} * (q3 - q1)"
    return (
        join_lookup(amounts, quartiles, ["field_id"], spread_by="eid")
        .where(
            f"greatest(q1 - {iqr_margin} - amount, amount - (q3 + {iqr_margin})) > {FENCE_TOLERANCE}"
        )
        .selectExpr(*ANSWER_KEY, "amount", "q1", "q3")
    )
