"""Reconcile the loaded tables with the Parquet export before the loaded tables are retired."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import identifier, literal
from unbasket.jobs.exports import export_current_rows
from unbasket.jobs.loading import load_pending_chunks
from unbasket.operators.lookups import (
    collect_metadata,
    join_lookup,
    local_frame,
    union_all,
)
from unbasket.operators.staging import ROW_KEY
from unbasket.plans.tables import KEY_TYPES, Table
from unbasket.session import map_concurrently, run_concurrently
from unbasket.sinks.parquet_export import ParquetExport
from unbasket.sinks.warehouse import Warehouse
from unbasket.storage import new_folder, store
from unbasket.study import Study

log = logging.getLogger(__name__)

# Canonical strings match if and only if the values do. Adding zero turns -0 into 0; local times can be ambiguous.
_CANONICAL_STRING_EXPRS = {
    "double": "string({} + 0D)",
    "timestamp": "string(unix_micros({}))",
}

_COMPARISON_SCHEMA = "target_table string, eid bigint, instance_id int, array_index int, side string, texts array<string>"


def reconcile_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the loaded tables with their export, row by row. Returns one row per mismatched key.

    ``loaded/`` and ``exported/`` are the output folders of ``load_staged_chunks`` and ``export_tables``. Each is
    created if missing and is otherwise only read. Mismatches are written to ``findings/``, and ``agreement/`` records
    whether the two sides match for each table.
    """
    output_dir = output_dir or new_folder(spark, "reconcile_export")
    study = Study(spark, input_dir)
    export = ParquetExport(spark, f"{output_dir}/exported/tables")
    staging, exported_tables = study.staged, export.discover()
    warehouse = Warehouse(spark, f"{output_dir}/loaded", staging.tables)
    _, exported_tables = run_concurrently(
        spark,
        lambda: warehouse.committed_loads()
        or load_pending_chunks(staging, warehouse, commits=1),
        lambda: exported_tables or export_current_rows(study, export),
    )

    def read_both_sides(table: Table) -> DataFrame:
        loaded = _normalize_for_comparison(warehouse.read(table), table, "loaded")
        return (
            loaded.union(
                _normalize_for_comparison(export.read(table), table, "exported")
            )
            if table.name in exported_tables
            else loaded
        )

    rows = union_all(
        spark,
        map_concurrently(spark, read_both_sides, staging.tables),
        _COMPARISON_SCHEMA,
    )
    mismatches = store(_find_mismatches(rows, staging.tables), f"{output_dir}/findings")
    counts = staging.table_names().join(
        mismatches.groupBy("target_table").count(), "target_table", "left"
    )
    summary = counts.selectExpr(
        "target_table", "count IS NULL AS agrees", "coalesce(count, 0) AS n_findings"
    )
    for row in collect_metadata(store(summary, f"{output_dir}/agreement")):
        log.info(
            "%s: %s",
            row.target_table,
            "both sides agree" if row.agrees else f"{row.n_findings} findings",
        )
    return mismatches


def _normalize_for_comparison(df: DataFrame, table: Table, side: str) -> DataFrame:
    value_dtypes = df.select(
        *map(identifier, table.schema.names[len(KEY_TYPES) :])
    ).dtypes
    string_exprs = ", ".join(
        _CANONICAL_STRING_EXPRS.get(data_type, "string({})").format(identifier(name))
        for name, data_type in value_dtypes
    )
    return df.selectExpr(
        literal(table.name), *KEY_TYPES, literal(side), f"array({string_exprs})"
    )


def _find_mismatches(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the mismatched keys. Only a key's min and max rows are needed to find its first differing column."""
    column_names = [
        (table.name, [column.name for column in table.columns]) for table in tables
    ]
    column_names = local_frame(
        df.sparkSession, column_names, "target_table string, names array<string>"
    )
    by_key = df.groupBy(*ROW_KEY).agg(
        F.expr("count_if(side = 'loaded') AS n_loaded"),
        F.expr("count_if(side = 'exported') AS n_exported"),
        F.expr("min(texts) AS least"),
        F.expr("max(texts) AS greatest"),
    )
    first_difference = (
        "array_position(zip_with(least, greatest, (a, b) -> a <=> b), false)"
    )
    return join_lookup(
        by_key.where("n_loaded != n_exported OR least != greatest"),
        column_names,
        ["target_table"],
    ).selectExpr(
        *ROW_KEY,
        """CASE WHEN n_loaded = 0 THEN 'only_exported' WHEN n_exported = 0 THEN 'only_loaded'
                WHEN least != greatest THEN 'differs' ELSE 'repeated' END AS finding""",
        "n_loaded",
        "n_exported",
        f"IF(finding = 'differs', get(names, {first_difference} - 1), NULL) AS first_column",
    )
