"""Map each basket field to its target table, data type and output columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.sql import literal_list, map_lookup
from unbasket.functions.values import SQL_TYPES, integer
from unbasket.plans.documentation import (
    CONTINUOUS,
    DATE,
    IS_CHOICE,
    TIME,
    VALUE_TYPES,
    WHOLE_NUMBER,
)

OVERRIDE_TYPES = {
    name: data_type for name, data_type in SQL_TYPES.items() if name != "BIGINT"
}


def bind_fields(
    dictionary: DataFrame,
    catalogue: DataFrame,
    layouts: DataFrame,
    ignored_fields: DataFrame,
) -> DataFrame:
    """Return one row per dictionary field, with its target table or a ``status`` explaining why it is skipped."""
    field_stats_df = dictionary.groupBy("field_id").agg(
        F.expr("int(count(*)) AS n_columns"),
        F.expr("max(array_index) AS max_array"),
        F.expr("sort_array(collect_set(array_index)) AS array_indexes"),
        F.expr("collect_set(instance_id) AS instances"),
    )
    return (
        field_stats_df.join(
            ignored_fields.selectExpr("field_id", "true AS ignored"), "field_id", "left"
        )
        .join(catalogue, "field_id", "left")
        .join(layouts, "category_id", "left")
        .selectExpr(
            *field_stats_df.columns,
            *(name for name in catalogue.columns if name != "field_id"),
            "layout",
            "IF(ignored, NULL, table_name) AS table_name",
            """CASE WHEN ignored THEN 'ignored'
                    WHEN value_type IS NULL THEN 'no_field'
                    WHEN layout IS NULL THEN 'no_category'
                    WHEN layout = 'exclude' THEN 'excluded'
                    ELSE 'bound' END AS status""",
        )
    )


def assign_types(
    fields: DataFrame, codings: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Add each field's types, whether it is ``coded``, and whether it is ``flagged`` (encoded as 0/1 columns).

    Sentinel codes on a measurement, such as -1 for "Not sure", never change its type.
    """
    option_counts_df = codings.groupBy("coding_id", "all_integer").agg(
        F.expr("int(count(*)) AS n_options")
    )
    type_overrides_df = overrides.where(f"key = string({integer('key')})").selectExpr(
        f"{integer('key')} AS field_id",
        f"{map_lookup('upper(value)', OVERRIDE_TYPES)} AS override",
    )
    return (
        fields.join(option_counts_df, "coding_id", "left")
        .join(type_overrides_df, "field_id", "left")
        .selectExpr(
            "*",
            f"value_type != {DATE} AND n_options IS NOT NULL AS coded",
            f"coded AND {IS_CHOICE} AND layout != 'ignore_multi' AS flagged",
            f"""CASE value_type WHEN {WHOLE_NUMBER} THEN 'int' WHEN {CONTINUOUS} THEN 'double'
                                WHEN {DATE} THEN 'date' WHEN {TIME} THEN 'timestamp'
                                ELSE IF(coded AND all_integer, 'int', 'string') END AS declared_type""",
            "coalesce(override, declared_type) AS data_type",
        )
    )


def assign_table_positions(fields: DataFrame) -> DataFrame:
    """Add the table's ``array_mode``, the ``kind`` of the field's columns and its ``first_column``.

    Flags aggregate over the array index, so a table with flags must also pivot its other arrays into columns.
    """
    return fields.selectExpr(
        "*",
        """IF(layout IN ('column_table', 'mixed') OR bool_or(flagged) OVER (PARTITION BY table_name),
              'columns', 'rows') AS array_mode""",
    ).transform(number_columns)


def number_columns(fields: DataFrame) -> DataFrame:
    """Assign column positions within each table in display order, with fields pivoted into array slots last."""
    return fields.selectExpr(
        "*",
        """CASE WHEN flagged THEN 'flag' WHEN array_mode = 'columns' AND max_array > 0 THEN 'slot'
                ELSE 'value' END AS kind""",
        "CASE kind WHEN 'flag' THEN coalesce(n_options, 0) WHEN 'slot' THEN size(array_indexes) ELSE 1 END"
        " AS width",
    ).selectExpr(
        "*",
        """int(sum(width) OVER (PARTITION BY table_name ORDER BY kind = 'slot', display_order, field_id)
               - width + 1) AS first_column""",
    )


def summarise_tables(fields: DataFrame) -> DataFrame:
    """Return one row per table with its array sizes and required key columns."""
    return fields.groupBy("category_id", "table_name", "layout").agg(
        F.expr("int(count(*)) AS n_fields"),
        F.expr("size(array_distinct(flatten(collect_set(instances)))) AS n_instances"),
        F.expr("max(max_array) AS max_array"),
        F.expr("min(max_array) < max(max_array) AS mixed_sizes"),
        F.expr("max(array_mode) AS array_mode"),
        F.expr("max(array_max(instances)) > 0 AS has_instance_key"),
        F.expr("bool_or(array_mode = 'rows' AND max_array > 0) AS has_array_key"),
    )


def group_by_array_size(fields: DataFrame) -> DataFrame:
    """List field IDs and value types per table and maximum array index, for tables with mixed array sizes."""
    field_labels_expr = "transform(sort_array(collect_list(array(field_id, value_type))), pair -> array_join(pair, ' -- '))"
    return (
        fields.groupBy("table_name", "max_array")
        .agg(
            F.expr("int(count(*)) AS n_fields"),
            F.expr(f"array_join({field_labels_expr}, ', ') AS fields"),
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY table_name) AS n_sizes")
        .where("n_sizes > 1")
        .drop("n_sizes")
    )


def lint_metadata(
    bindings: DataFrame,
    catalogue: DataFrame,
    codings: DataFrame,
    ignored_fields: DataFrame,
) -> DataFrame:
    """Return one row per field and metadata issue: ``field_id``, ``issue`` and ``title``."""
    issue_conditions = {
        "no_field": "status = 'no_field'",
        "no_category": "status = 'no_category'",
        "missing_coding": f"status = 'bound' AND value_type != {DATE} AND coding_id > 0 AND code IS NULL",
        "uncoded_choice": f"status = 'bound' AND {IS_CHOICE} AND coding_id IS NULL",
        "unknown_type": f"status = 'bound' AND value_type NOT IN ({literal_list(VALUE_TYPES)})",
    }
    issues_sql = ", ".join(
        f"IF({condition}, '{issue}', NULL)"
        for issue, condition in issue_conditions.items()
    )
    basket_issues_df = bindings.join(
        codings.where("option_no = 1"), "coding_id", "left"
    ).selectExpr(
        "field_id", f"explode(array_compact(array({issues_sql}))) AS issue", "title"
    )
    pilot_fields_df = catalogue.where("contains(lower(title), 'pilot')").join(
        ignored_fields, "field_id", "left_anti"
    )
    return basket_issues_df.union(
        pilot_fields_df.selectExpr("field_id", "'pilot'", "title")
    )
