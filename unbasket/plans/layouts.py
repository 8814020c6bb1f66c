"""Assign a table name and a layout to each category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.names import to_sql_identifier
from unbasket.functions.sql import literal_list

# Layouts in order of precedence, for when several settings refer to the same table.
LAYOUTS = (
    "multichoice",
    "ignore_multi",
    "row_table",
    "column_table",
    "mixed",
    "exclude",
)
DEFAULT_LAYOUT = "row_table"


def name_tables(categories: DataFrame) -> DataFrame:
    """Derive ``natural_name`` from the parent and category labels, and disambiguate it as ``table_name``."""
    parents_df = categories.selectExpr(
        "category_id AS parent_id", "label AS parent_label"
    )
    name_expr = to_sql_identifier(
        "concat_ws('_', parent_label, label)", digit_prefix="T_"
    )
    return (
        categories.join(parents_df, "parent_id", "left")
        .selectExpr("category_id", f"lower({name_expr}) AS natural_name")
        .selectExpr(
            "*",
            "category_id > min(category_id) OVER (PARTITION BY natural_name) AS renamed",
        )
        .selectExpr(
            "*",
            "IF(renamed, concat(natural_name, '_', category_id), natural_name) AS table_name",
        )
    )


def choose_layouts(tables: DataFrame, settings: DataFrame) -> DataFrame:
    """Add each table's ``layout``, and whether it has any setting (``named``) or a valid one (``configured``)."""
    layouts_expr = f"array({literal_list(LAYOUTS)})"
    table_settings_df = settings.groupBy(F.expr("lower(key) AS table_name")).agg(
        F.expr(
            f"get(array_intersect({layouts_expr}, collect_set(lower(value))), 0) AS chosen"
        ),
        F.expr("count(*) AS n_settings"),
    )
    return tables.join(table_settings_df, "table_name", "left").selectExpr(
        "category_id",
        "table_name",
        f"coalesce(chosen, '{DEFAULT_LAYOUT}') AS layout",
        "chosen IS NOT NULL AS configured",
        "n_settings IS NOT NULL AS named",
    )
