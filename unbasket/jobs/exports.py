"""Export the current staged rows to typed Parquet or compressed CSV, and register exports in the catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from unbasket.jobs.known_fields import LETTERS_TABLE
from unbasket.operators.lookups import collect_metadata
from unbasket.operators.staging import ROW_VERSION
from unbasket.operators.totals import column_totals, row_counts
from unbasket.plans.tables import KEY_TYPES, Table, describe_schemas
from unbasket.session import map_concurrently
from unbasket.sinks.catalog import Database
from unbasket.sinks.csv_files import CsvFormat
from unbasket.sinks.fan_out import split_by_table
from unbasket.sinks.parquet_export import ParquetExport
from unbasket.storage import encode_table_name, new_folder, archive_existing
from unbasket.study import Study

log = logging.getLogger(__name__)


def export_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every declared table, even if empty, to ``tables/<name>`` and return the files' column totals."""
    study = Study(spark, input_dir)
    export = ParquetExport(
        spark, f"{output_dir or new_folder(spark, 'export_tables')}/tables"
    )
    totals = column_totals(spark, export_current_rows(study, export))
    for table in collect_metadata(totals.where("ordinal = 1")):
        log.info("Exported %d rows of %s", table.n_rows, table.table_name)
    declared_columns = study.delivery.table("staged_columns").selectExpr(
        "*",
        "target_table AS table_name",
        f"{len(KEY_TYPES)} + row_number() OVER (PARTITION BY target_table ORDER BY column_no) AS ordinal",
    )
    return declared_columns.join(totals, ["table_name", "ordinal"]).selectExpr(
        "target_table", "column_no", "target_column", "n_rows", "n_filled", "total"
    )


def crawl_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register each exported folder as a catalog table and return the catalog's columns and row counts.

    Table names and schemas are inferred from the folders alone. If ``output_dir`` has no export, one is created first.
    """
    export = ParquetExport(
        spark, f"{output_dir or new_folder(spark, 'crawl_exports')}/tables"
    )
    if not export.discover():
        export_current_rows(Study(spark, input_dir), export)
    locations = export.discover()
    catalog = Database(spark, export.folder, database)
    catalog.keep_only(locations)
    catalog.register(locations)
    tables = dict(zip(locations, map_concurrently(spark, catalog.table, locations)))
    columns = describe_schemas(
        spark, {name: table.schema for name, table in tables.items()}
    )
    return columns.drop("required").join(row_counts(spark, tables), "table_name")


def csv_bulk_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table_name: str = LETTERS_TABLE,
    delimiter: str = "|",
) -> DataFrame:
    """Write the current rows as gzip CSV and bulk-load those files using the declared schemas.

    CSV files are written to ``csv/<name>`` and loaded tables to ``tables/<name>``. Empty tables are skipped unless
    a previous load wrote them. Returns one loaded table, by default the one with the most CSV edge cases in its text.
    """
    output_dir = output_dir or new_folder(spark, "csv_bulk_load")
    staging = Study(spark, input_dir).consented()
    csv_format = CsvFormat(delimiter, compressed=True)
    export = ParquetExport(spark, f"{output_dir}/tables")
    existing_tables = export.discover()
    csv_folder = archive_existing(spark, f"{output_dir}/csv")

    def get_csv_path(table: Table) -> str:
        return f"{csv_folder}/{encode_table_name(table.name)}"

    with split_by_table(staging.current().drop(*ROW_VERSION)) as split:
        tables = [
            table
            for table in staging.tables
            if split.has_rows(table) or table.name in existing_tables
        ]
        map_concurrently(
            spark,
            lambda table: csv_format.write(split.typed(table), get_csv_path(table)),
            tables,
        )
    loaded_tables = export.replace(
        tables, lambda table: csv_format.read(spark, get_csv_path(table), table.schema)
    )
    export.keep_only(loaded_tables)
    if table_name in loaded_tables:
        return loaded_tables[table_name]
    return spark.read.schema(staging.table(table_name).schema).parquet()


def export_current_rows(study: Study, export: ParquetExport) -> dict[str, DataFrame]:
    """Overwrite the export with the current rows of the declared tables and remove any other tables from it."""
    staging = study.consented()
    with split_by_table(staging.current().drop(*ROW_VERSION)) as split:
        exported_tables = export.replace(staging.tables, split.typed)
    export.keep_only(exported_tables)
    return exported_tables
