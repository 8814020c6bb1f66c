"""Data profiling jobs that guide the choice of tables and layouts for a basket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.operators.answers import CODING_COLUMNS, join_codings
from unbasket.operators.lookups import join_lookup, to_local_relation
from unbasket.plans.documentation import CELL_ADDRESS, IS_CHOICE
from unbasket.session import run_concurrently
from unbasket.study import Study


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each basket column: filled, empty and distinct counts, maximum length and most frequent value."""
    study = Study(spark, input_dir)
    stats_df = to_local_relation(
        study.basket.filled_cells(study.basket.positions.values())
        .groupBy("csv_position", F.expr("IF(csv_position = 0, '', cell_value) AS text"))
        .count()
        .groupBy("csv_position")
        .agg(
            F.expr("sum(count) AS filled"),
            F.expr("count(*) AS texts"),
            F.expr("max(length(text)) AS longest"),
            F.expr("min(struct(-count AS rank, text)) AS top"),
        )
    )
    id_stats = stats_df.where("csv_position = 0").first()
    return study.metadata.dictionary.join(stats_df, "csv_position", "left").selectExpr(
        *CELL_ADDRESS,
        "coalesce(filled, 0) AS n_filled",
        f"{id_stats.filled if id_stats else 0} - n_filled AS n_empty",
        "coalesce(texts, 0) AS n_distinct",
        "coalesce(longest, 0) AS max_length",
        "top.text AS top_value",
        "coalesce(-top.rank, 0) AS top_count",
    )


def exclusion_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each table as informative, empty, constant or self-naming (each value is its own cell address)."""
    study = Study(spark, input_dir)
    bindings_df, _ = run_concurrently(
        spark, lambda: study.metadata.bindings, lambda: study.withdrawn
    )
    columns_df = study.metadata.settle(
        study.metadata.dictionary.join(
            bindings_df.where("status IN ('bound', 'excluded')"), "field_id"
        ).selectExpr(
            "csv_position",
            "table_name",
            "min(category_id) OVER (PARTITION BY table_name) AS table_no",
            "status = 'excluded' AS excluded",
            f"concat_ws('_', {', '.join(CELL_ADDRESS)}) AS own_name",
        )
    )
    content_expr = """CASE WHEN min(cell_value) = max(cell_value) THEN 'constant'
                      WHEN bool_and(cell_value = own_name) THEN 'self_naming' ELSE 'informative' END"""
    # Spark uses sort-based aggregation for min/max of strings, and a numeric key sorts much faster than a name.
    cells_by_table = study.basket.melt(columns_df).groupBy("table_no")
    stats_df = cells_by_table.agg(
        F.expr("count(*) AS cells"), F.expr(f"{content_expr} AS content")
    )
    tables_df = columns_df.selectExpr("table_no", "table_name", "excluded").distinct()
    return tables_df.join(stats_df, "table_no", "left").selectExpr(
        "table_name",
        "coalesce(cells, 0) AS n_cells",
        "coalesce(content, 'no_data') AS finding",
        "excluded",
    )


def array_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many slots of each array field are populated, to help choose between row and column layout."""
    study = Study(spark, input_dir)
    slot_no_expr = "row_number() OVER (PARTITION BY field_id, instance_id ORDER BY array_index) AS slot_no"
    columns_df = study.answer_columns(
        "max_array > 0", "size(array_indexes) AS n_slots", slot_no_expr
    )
    usage_df = (
        study.basket.melt(columns_df)
        .groupBy("eid", "field_id", "instance_id")
        .agg(F.expr("int(count(*)) AS length"), F.expr("max(slot_no) AS last_slot"))
        .groupBy("field_id")
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("avg(length) AS mean_length"),
            F.expr("max(length) AS max_length"),
            F.expr("count_if(last_slot > length) AS n_gapped"),
        )
    )
    fields_df = columns_df.groupBy("field_id").agg(F.expr("max(n_slots) AS n_slots"))
    return fields_df.join(usage_df, "field_id", "left").fillna(
        0, ["n_series", "n_gapped"]
    )


def answer_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and share of respondents who selected each option, per choice question and visit."""
    study = Study(spark, input_dir)
    columns_df = study.answer_columns(f"coded AND {IS_CHOICE}", *CODING_COLUMNS)
    question_key = ["field_id", "instance_id"]
    # Answers are highly repetitive, so aggregate first and decode each distinct combination only once.
    combinations_df = (
        study.basket.questions(columns_df)
        .groupBy(*question_key, *CODING_COLUMNS, "cell_values")
        .count()
    )
    answers_df = combinations_df.selectExpr("*", "explode(cell_values) AS cell_value")
    # Each respondent has exactly one first choice, so summing first choices gives the respondent count.
    option_counts_df = (
        join_codings(answers_df, study.metadata.codings, spread_by="cell_values")
        .groupBy(*question_key, "cell_values", "count")
        .agg(F.expr("collect_set(option_no) AS options"))
        .selectExpr(*question_key, "count", "posexplode(options) AS (place, option_no)")
        .groupBy(*question_key, "option_no")
        .agg(
            F.expr("sum(count) AS n_chosen"),
            F.expr("sum(count) FILTER (WHERE place = 0) AS n_first"),
        )
    )
    options_df = (
        columns_df.selectExpr(*question_key, "coding_id")
        .distinct()
        .join(study.metadata.codings, "coding_id")
    )
    n_answered_expr = (
        "sum(n_first) OVER (PARTITION BY field_id, instance_id) AS n_answered"
    )
    return (
        options_df.join(option_counts_df, [*question_key, "option_no"], "left")
        .fillna(0, ["n_chosen", "n_first"])
        .selectExpr(*question_key, "code", "meaning", "n_chosen", n_answered_expr)
        .selectExpr("*", "try_divide(n_chosen, n_answered) AS share")
    )


def category_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the fields, answers and distinct participants in each category, including its descendants."""
    study = Study(spark, input_dir)
    columns_df, ancestors_df = run_concurrently(
        spark,
        lambda: study.answer_columns("true", "category_id AS node"),
        lambda: study.metadata.branches,
    )
    node_counts_df = study.basket.melt(columns_df).groupBy("eid", "node").count()
    rollup_df = (
        join_lookup(node_counts_df, ancestors_df, ["node"])
        .groupBy("eid", "ancestor")
        .agg(F.expr("sum(count) AS count"))
        .groupBy("ancestor")
        .agg(F.expr("sum(count) AS n_cells"), F.expr("count(*) AS n_participants"))
    )
    return (
        ancestors_df.join(columns_df, "node", "left")
        .groupBy("ancestor")
        .agg(F.expr("count(DISTINCT field_id) AS n_fields"))
        .join(rollup_df, "ancestor", "left")
        .fillna(0)
        .withColumnRenamed("ancestor", "category_id")
    )
