"""Delivery-level data quality checks: headers, consent, resent records, constraints and source reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions import csv_text
from unbasket.functions.names import column_code_parts
from unbasket.functions.values import normalize_code
from unbasket.jobs.known_fields import (
    DIAGNOSES_TABLE,
    DIAGNOSIS_COUNT,
    DIAGNOSIS_SUMMARY,
)
from unbasket.operators.basket import RECORD_VERSION
from unbasket.operators.lookups import join_lookup, to_local_relation
from unbasket.operators.ranks import add_row_numbers
from unbasket.operators.reshape import baseline_column, read_values
from unbasket.operators.staging import (
    HAS_KEY,
    HAS_EXPECTED_WIDTH,
    IS_ROOT,
    Staging,
    with_parsed_eid,
)
from unbasket.operators.text_rows import (
    INVALID_POSITIONS,
    filter_suspect_rows,
    with_column_metadata,
)
from unbasket.plans.documentation import CELL_ADDRESS
from unbasket.session import run_concurrently
from unbasket.sinks.schema_script import FOREIGN_KEY_SUFFIX, NAME_STEM_LENGTH
from unbasket.sources.lists import withdrawals
from unbasket.sources.wide_records import cells_by_position
from unbasket.storage import materialise
from unbasket.study import Study

CONSTRAINT_RULES = ("not_null", "unique", "foreign_key", "width", "length", "type")


def header_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each chunk's header against the dictionary. Cells are read by position, so a shift corrupts the data."""
    study = Study(spark, input_dir)
    dictionary = study.metadata.dictionary
    expected_width = dictionary.selectExpr(
        "coalesce(max(csv_position), 0) + 1"
    ).first()[0]
    cells_expr = f"IF({csv_text.is_record('header')}, {csv_text.split_raw_cells('header')}, NULL)"
    lines = study.delivery.table("basket_lines")
    headers = (
        lines.where("line_no = 1")
        .groupBy("chunk_id")
        .agg(F.expr("min_by(line_text, line_id) AS header"))
    )
    header_cells = (
        lines.select("chunk_id")
        .distinct()
        .join(headers, "chunk_id", "left")
        .selectExpr(
            "chunk_id", f"posexplode_outer({cells_expr}) AS (csv_position, raw)"
        )
        .selectExpr(
            "chunk_id", "csv_position", f"{csv_text.unquote_cell('raw')} AS heading"
        )
        .selectExpr("*", *column_code_parts("heading"))
    )
    expected_columns = to_local_relation(dictionary.selectExpr("*", "true AS listed"))
    is_match = "IF(csv_position = 0, heading <=> 'eid', listed IS NOT NULL)"
    return (
        join_lookup(header_cells, expected_columns, dictionary.columns, "left")
        .groupBy("chunk_id")
        .agg(
            F.expr("int(count(csv_position)) AS n_cells"),
            F.expr(f"int(count_if({is_match})) AS n_agreeing"),
            F.expr(f"min(csv_position) FILTER (WHERE NOT {is_match}) AS first_wrong"),
        )
        .selectExpr(
            "chunk_id",
            "n_cells",
            f"greatest(n_cells, {expected_width}) - n_agreeing AS n_mismatches",
            f"coalesce(first_wrong, IF(n_cells < {expected_width}, n_cells, NULL)) AS first_mismatch",
        )
    )


def withdrawal_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report when each withdrawn participant was first listed and how much of their data remains in the inputs."""
    study = Study(spark, input_dir)
    withdrawal_summary = (
        withdrawals(study.delivery.table("withdrawal_lines"))
        .groupBy("eid")
        .agg(F.expr("min(listed_at) AS first_listed_at"), F.expr("count(*) AS n_lines"))
    )
    record_counts = (
        join_lookup(
            study.basket.records(),
            study.withdrawn,
            ["eid"],
            "left_semi",
            spread_by="line_id",
        )
        .groupBy("eid")
        .agg(
            F.expr(
                f"count(*) FILTER (WHERE {csv_text.is_record('line_text', study.basket.width)}) AS n_records"
            )
        )
    )
    staged_rows = with_parsed_eid(study.delivery.table("staged_rows"))
    staged_counts = (
        join_lookup(
            staged_rows, study.withdrawn, ["eid"], "left_semi", spread_by="row_id"
        )
        .groupBy("eid")
        .agg(
            F.expr("count(*) AS n_staged_rows"),
            F.expr("count(DISTINCT target_table) AS n_staged_tables"),
        )
    )
    return (
        withdrawal_summary.join(record_counts, "eid", "left")
        .join(staged_counts, "eid", "left")
        .fillna(0)
    )


def resent_cell_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cells added, removed or changed between consecutive versions of a participant's record."""
    study = Study(spark, input_dir)
    basket = study.basket
    # Resent records are rare and identifiable by ID, so filter to them before parsing.
    resent_ids = basket.resent_ids().join(basket.withdrawn.rows, "eid", "left_anti")
    records = join_lookup(
        basket.records(), resent_ids, ["eid"], "left_semi", spread_by="line_id"
    )
    valid_records = materialise(
        basket.judge(records)
        .where("reason IS NULL")
        .selectExpr("eid", *RECORD_VERSION, "line_text")
    )
    numbered_records = add_row_numbers(valid_records, ["eid"], RECORD_VERSION, "nth")
    versions = cells_by_position(
        numbered_records, basket.width, [0, *basket.positions.values()]
    )
    previous_versions = versions.selectExpr(
        "eid",
        "nth + 1 AS nth",
        "line_id AS previous_line_id",
        "cells AS previous_cells",
    )
    pairs_expr = "map_zip_with(previous_cells, cells, (position, old_value, new_value) -> array(old_value, new_value))"
    differences = (
        versions.join(previous_versions, ["eid", "nth"])
        .selectExpr(
            "eid",
            "line_id",
            "previous_line_id",
            f"explode({pairs_expr}) AS (csv_position, pair)",
        )
        .selectExpr("*", "pair[0] AS old_value", "pair[1] AS new_value")
        .where("NOT old_value <=> new_value")
    )
    return join_lookup(
        differences, study.metadata.dictionary, ["csv_position"]
    ).selectExpr(
        "line_id",
        *CELL_ADDRESS,
        "eid",
        "previous_line_id",
        "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old_value",
        "new_value",
    )


def constraint_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that violate each relational constraint, per staged table."""
    staging = Study(spark, input_dir).staged
    stack_args = ", ".join(
        f"'{rule}', coalesce(n_{rule}, 0)" for rule in CONSTRAINT_RULES
    )
    foreign_key_name = (
        f"concat(upper(left(target_table, {NAME_STEM_LENGTH})), '{FOREIGN_KEY_SUFFIX}')"
    )
    return (
        staging.table_names()
        .join(_count_key_violations(staging), "target_table", "left")
        .join(_count_value_violations(staging), "target_table", "left")
        .selectExpr(
            "target_table",
            f"stack({len(CONSTRAINT_RULES)}, {stack_args}) AS (rule, n_violations)",
        )
        .selectExpr(
            "*",
            f"IF(rule = 'foreign_key', {foreign_key_name}, NULL) AS constraint_name",
        )
    )


def record_count_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return participants whose hospital record count in the basket differs from the delivered row count."""
    study = Study(spark, input_dir)
    basket, diagnoses = run_concurrently(
        spark, lambda: study.basket, lambda: study.consented(DIAGNOSES_TABLE)
    )
    expected_counts = read_values(
        basket, [baseline_column("stated", "int", DIAGNOSIS_COUNT)]
    )
    actual_counts = diagnoses.current(columns=()).groupBy("eid").count()
    return (
        expected_counts.selectExpr("*", "true AS has_record")
        .join(actual_counts, "eid", "full")
        .selectExpr(
            "eid",
            "stated",
            "coalesce(count, 0) AS found",
            """CASE WHEN has_record IS NULL THEN 'no_record'
                    WHEN found > coalesce(stated, 0) THEN 'more_rows'
                    WHEN found < coalesce(stated, 0) THEN 'fewer_rows' END AS finding""",
        )
        .where("finding IS NOT NULL")
    )


def summary_field_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return diagnosis codes found only in the basket's summary field or only in the hospital records.

    The summary field is safe to ignore as long as all of its codes also appear in the hospital records.
    """
    study = Study(spark, input_dir)
    basket, diagnoses = run_concurrently(
        spark, lambda: study.basket, lambda: study.consented(DIAGNOSES_TABLE)
    )
    summary_cells = basket.melt(
        study.metadata.dictionary.where(f"field_id = {DIAGNOSIS_SUMMARY}"), "left"
    )
    summaries = materialise(
        summary_cells.where("csv_position = 0 OR field_id IS NOT NULL").selectExpr(
            "eid",
            "csv_position = 0 AS is_id",
            f"{normalize_code('cell_value')} AS code",
        )
    )
    hospital_codes = diagnoses.current_values({"code": "string"}).selectExpr(
        "eid", normalize_code("code"), "false"
    )
    unmatched_codes = (
        summaries.where("NOT is_id")
        .selectExpr("eid", "code", "true AS in_summary")
        .union(hospital_codes)
        .where("code IS NOT NULL")
        .groupBy("eid", "code")
        .agg(
            F.expr("bool_and(in_summary) AS summary_only"),
            F.expr("bool_or(in_summary) AS in_summary"),
        )
        .where("summary_only OR NOT in_summary")
        .selectExpr(
            "eid", "code", "IF(summary_only, 'summary_only', 'records_only') AS side"
        )
    )
    return join_lookup(
        unmatched_codes,
        summaries.where("is_id").selectExpr("eid"),
        ["eid"],
        spread_by="code",
    )


def _count_key_violations(staging: Staging) -> DataFrame:
    """Count not-null, unique and foreign key violations using only the key columns.

    Rows are aggregated by key, then by participant and table, then by table.
    """
    return (
        staging.of_tables(*(table.name for table in staging.tables))
        .rows.groupBy(
            F.expr(f"IF({HAS_KEY}, eid, NULL) AS eid"),
            "target_table",
            F.expr(f"IF({HAS_KEY} AND NOT {IS_ROOT}, instance_id, 0)"),
            F.expr(f"IF({HAS_KEY} AND NOT {IS_ROOT}, array_index, 0)"),
        )
        .count()
        .groupBy("eid", "target_table")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_keys"))
        .selectExpr("*", f"bool_or({IS_ROOT}) OVER (PARTITION BY eid) AS has_root")
        .groupBy("target_table")
        .agg(
            F.expr("sum(n_rows) FILTER (WHERE eid IS NULL) AS n_not_null"),
            F.expr("sum(n_rows - n_keys) FILTER (WHERE eid IS NOT NULL) AS n_unique"),
            F.expr(
                "sum(n_rows) FILTER (WHERE eid IS NOT NULL AND NOT has_root) AS n_foreign_key"
            ),
        )
    )


def _count_value_violations(staging: Staging) -> DataFrame:
    """Count width, length and type violations using only the values.

    Only strings have a length limit and they always pass the type check, so an invalid string is a length violation.
    """
    return (
        with_column_metadata(
            filter_suspect_rows(staging.rows, staging.tables), staging.tables
        )
        .selectExpr(
            "*",
            f"transform({INVALID_POSITIONS}, place -> max_lengths[place] IS NOT NULL) AS too_long",
        )
        .groupBy("target_table")
        .agg(
            F.expr(f"count_if(NOT {HAS_EXPECTED_WIDTH}) AS n_width"),
            F.expr(
                f"count_if({HAS_EXPECTED_WIDTH} AND array_contains(too_long, true)) AS n_length"
            ),
            F.expr(
                f"count_if({HAS_EXPECTED_WIDTH} AND array_contains(too_long, false)) AS n_type"
            ),
        )
    )
