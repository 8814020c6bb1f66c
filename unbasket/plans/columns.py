"""Plan and name each table's data columns, and build the code dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.names import (
    MAX_NAME_LENGTH,
    to_sql_identifier,
    collapse_underscores,
)
from unbasket.functions.sql import literal_list
from unbasket.plans.tables import KEY_TYPES

# Column length limits of the dictionary table in a SQL database.
MAX_CODE_LENGTH = 20
MAX_MEANING_LENGTH = 500


def plan_columns(fields: DataFrame, codings: DataFrame) -> DataFrame:
    """Expand fields to one row per output column, with its ``column_no`` and its ``code`` or ``array_index``."""
    options_df = codings.selectExpr(
        "coding_id", "'flag' AS kind", "option_no", "code", "meaning"
    )
    return (
        fields.join(options_df, ["coding_id", "kind"], "left")
        .selectExpr(
            "*",
            "posexplode_outer(IF(kind = 'slot', array_indexes, NULL)) AS (slot, array_index)",
        )
        .selectExpr("*", "first_column + coalesce(option_no - 1, slot, 0) AS column_no")
    )


def propose_names(columns: DataFrame, reserved_words: DataFrame) -> DataFrame:
    """Derive ``column_name`` from the title or answer text, prefixing reserved words and numbering duplicates."""
    identifier_expr = f"concat_ws('_', {to_sql_identifier('coalesce(meaning, title)', digit_prefix='F_')}, array_index)"
    prefixed_expr = collapse_underscores("concat(coalesce(prefix, ''), word)")
    numbered_expr = (
        f"IF(nth = 1, base, concat(left(base, {MAX_NAME_LENGTH - 2}), '_', nth))"
    )
    return (
        columns.selectExpr("*", f"{identifier_expr} AS word")
        .join(reserved_words.selectExpr("word", "'R_' AS prefix"), "word", "left")
        .selectExpr("*", rf"regexp_replace({prefixed_expr}, r'[^\w\s]', '') AS base")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY table_name, base ORDER BY column_no) AS nth",
        )
        .selectExpr(
            *columns.columns,
            f"lower({collapse_underscores(numbered_expr)}) AS column_name",
        )
    )


def assign_unique_names(columns: DataFrame, reserved_words: DataFrame) -> DataFrame:
    """Apply :func:`propose_names`, then append the column number to empty or colliding names."""
    unique_name = F.expr(f"""IF(column_name IN ({literal_list(["", *KEY_TYPES])})
               OR column_no > min(column_no) OVER (PARTITION BY table_name, column_name),
               concat(column_name, '_c', column_no), column_name)""")
    # The second pass handles a suffixed name that collides with another column's original name.
    named_df = propose_names(columns, reserved_words)
    return named_df.withColumn("column_name", unique_name).withColumn(
        "column_name", unique_name
    )


def build_code_dictionary(columns: DataFrame, codings: DataFrame) -> DataFrame:
    """Return one row per coded field and code, with its meaning and the physical column that stores it."""
    title_name_expr = f"lower({to_sql_identifier('title', digit_prefix='F_')})"
    fields = (
        columns.groupBy(
            "table_name",
            "field_id",
            "title",
            "display_order",
            "coding_id",
            "coded",
            "flagged",
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(column_no, column_name))).column_name AS names"
            )
        )
        .selectExpr("*", f"{title_name_expr} AS title_name")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY table_name, title_name ORDER BY display_order, field_id) AS nth",
        )
    )
    return (
        fields.where("coded")
        .join(codings, "coding_id")
        .selectExpr(
            "field_id",
            "option_no",
            "table_name",
            "IF(nth = 1, title_name, concat(title_name, nth)) AS column_name",
            "IF(all_integer, try_cast(code AS int), NULL) AS integer_code",
            "IF(all_integer, NULL, code) AS string_code",
            "meaning",
            "element_at(names, IF(flagged, option_no, 1)) AS physical_column",
            f"length(code) > {MAX_CODE_LENGTH} OR length(meaning) > {MAX_MEANING_LENGTH} AS too_long",
        )
    )
