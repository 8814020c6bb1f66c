"""Jobs that unpivot the basket to long format, with one row per answer across all categories."""

from pyspark.sql import DataFrame, SparkSession

from unbasket.functions.sql import eval_once
from unbasket.functions.values import count_filled, read_as
from unbasket.operators.answers import ANSWER_KEY, normalize_code
from unbasket.operators.lookups import join_lookup
from unbasket.plans.documentation import COMPOUND
from unbasket.plans.tables import KEY_TYPES, ROOT_TABLE
from unbasket.session import run_concurrently
from unbasket.study import Study


def melt_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw non-empty cells of all bound fields, keyed by participant, field, instance and array index."""
    return Study(spark, input_dir).answers().selectExpr(*ANSWER_KEY, "cell_value")


def route_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the key and non-empty source cell count of every row that a full run produces."""
    _, rows_df = Study(spark, input_dir).tables_and_rows()
    cell_count_expr = (
        f"IF(target_table = '{ROOT_TABLE}', 0, {count_filled('cell_values')})"
    )
    return rows_df.selectExpr(
        "target_table AS table_name", *KEY_TYPES, f"{cell_count_expr} AS n_cells"
    )


def choice_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all multiple-choice tables in sparse format: one row per set flag, with its table and column."""
    study = Study(spark, input_dir)
    flags_df, _ = run_concurrently(
        spark, lambda: study.metadata.columns.where("flagged"), lambda: study.withdrawn
    )
    fields_df = flags_df.where("option_no = 1").selectExpr("field_id", "all_integer")
    codes_expr = (
        f"array_distinct(transform(cell_values, text -> {normalize_code('text')}))"
    )
    questions_df = study.basket.questions(
        study.metadata.settle(study.metadata.dictionary.join(fields_df, "field_id"))
    )
    choices_df = questions_df.selectExpr(
        "eid", "field_id", "instance_id", f"explode({codes_expr}) AS code"
    )
    column_names_df = flags_df.selectExpr(
        "field_id", "code", "table_name", "column_name"
    )
    joined_df = join_lookup(
        choices_df, study.metadata.settle(column_names_df), ["field_id", "code"]
    )
    return joined_df.selectExpr(*choices_df.columns, "table_name", "column_name")


def clean_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return numeric answers with sentinel codes such as "Not sure" separated out so they don't skew statistics."""
    return Study(spark, input_dir).measurements()


def trace_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each compound value, such as a spirometry curve, by its length, peak and sum."""
    pieces_expr = (
        f"transform(split(cell_value, ','), piece -> {read_as('piece', 'double')})"
    )
    return (
        Study(spark, input_dir)
        .answers(f"value_type = {COMPOUND}")
        .selectExpr(*ANSWER_KEY, f"{eval_once(pieces_expr)} AS pieces")
        .selectExpr(
            "*", "array_compact(pieces) AS samples", "array_max(pieces) AS peak"
        )
        .selectExpr(
            *ANSWER_KEY,
            "size(pieces) AS n_pieces",
            "size(samples) AS n_samples",
            "peak",
            "int(array_position(pieces, peak)) - 1 AS peak_at",
            "IF(peak IS NULL, NULL, aggregate(samples, 0D, (total, sample) -> total + sample)) AS total",
        )
    )
