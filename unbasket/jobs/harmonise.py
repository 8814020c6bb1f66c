"""Core ETL jobs that transform a basket and its metadata into typed category tables."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.operators.lookups import (
    collect_metadata,
    join_lookup,
    local_frame,
    materialise_lookup,
)
from unbasket.operators.ranks import add_row_numbers
from unbasket.operators.staging import Staging
from unbasket.operators.text_rows import align_cells_to_columns, find_invalid_values
from unbasket.operators.totals import ALL_SIZES, NUMBER_SIZES, column_totals
from unbasket.plans.metadata import Metadata
from unbasket.plans.tables import (
    DICTIONARY_TABLE,
    KEY_TYPES,
    ROOT_TABLE,
    SEQUENCE_KEY,
    Table,
    describe_schemas,
)
from unbasket.session import run_concurrently
from unbasket.sinks import load_lists, sql_scripts
from unbasket.sinks.catalog import Database
from unbasket.sinks.csv_files import CsvFormat
from unbasket.sinks.fan_out import for_each_table, split_basket_by_table, split_by_table
from unbasket.sinks.parquet_export import ParquetExport
from unbasket.sinks.schema_script import (
    DECLARED_SCHEMA,
    declare_columns,
    write_schema_script,
)
from unbasket.storage import (
    exists,
    encode_table_name,
    materialise,
    new_folder,
    store,
    archive_existing,
)
from unbasket.study import Study

log = logging.getLogger(__name__)


def basket_to_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    sequence_keys: bool = False,
) -> DataFrame:
    """Run the full pipeline: build, export and register all category tables, and return their control totals.

    Writes one Parquet directory per category to ``tables/``, plus the participant table and the code dictionary.
    Malformed records go to ``quarantine/`` and values that fail type conversion go to ``rejects/``.
    If ``sequence_keys`` is set, each table starts with a gapless surrogate key, ``ref_id``. Tables from a previous
    run that are no longer in the plan are removed from ``tables/`` and the catalog.
    """
    output_dir = output_dir or new_folder(spark, "basket_to_tables")
    study = Study(spark, input_dir)
    export = ParquetExport(spark, f"{output_dir}/tables")
    tables = study.tables
    with split_basket_by_table(study.basket, tables) as (split, quarantined_df):
        exported_dfs, dictionary_df, *_ = run_concurrently(
            spark,
            lambda: _export(export, tables, split.typed, sequence_keys),
            lambda: study.metadata.code_dictionary,
            lambda: store(
                _get_rejected_cells(split.all_rows(), tables), f"{output_dir}/rejects"
            ),
            lambda: store(quarantined_df, f"{output_dir}/quarantine"),
        )
    _drop_stale_tables(export, exported_dfs, database)
    return _finalize_export(export, exported_dfs, dictionary_df, database).drop(
        "data_type"
    )


def rebuild_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    sequence_keys: bool = False,
) -> DataFrame:
    """Rebuild the tables on the rebuild list with the layouts it specifies, and return their control totals.

    Run this on the ``output_dir`` of a full run. It overwrites the participant table and the listed tables, along
    with their rejects and their code dictionary and catalog entries. Cells of other tables are not split.
    ``sequence_keys`` is enabled automatically if the full run used it.
    """
    output_dir = output_dir or new_folder(spark, "rebuild_tables")
    study = Study(spark, input_dir, rebuild=True)
    export = ParquetExport(spark, f"{output_dir}/tables")
    if ROOT_TABLE in export.discover():
        sequence_keys |= (
            SEQUENCE_KEY in spark.read.parquet(export.location(ROOT_TABLE)).columns
        )
    tables = study.tables

    def merge_with_existing(df: DataFrame, path: str) -> DataFrame:
        existing_df = spark.read.schema(df.schema).parquet(
            *([path] if exists(spark, path) else [])
        )
        return materialise(
            df.union(
                existing_df.where(
                    ~F.col("table_name").isin([table.name for table in tables])
                )
            )
        )

    with split_basket_by_table(study.basket, tables) as (split, _):
        exported_dfs, dictionary_df, rejects_df = run_concurrently(
            spark,
            lambda: _export(export, tables, split.typed, sequence_keys),
            lambda: merge_with_existing(
                study.metadata.code_dictionary, export.location(DICTIONARY_TABLE)
            ),
            lambda: merge_with_existing(
                _get_rejected_cells(split.all_rows(), tables), f"{output_dir}/rejects"
            ),
        )
    store(rejects_df, f"{output_dir}/rejects")
    return _finalize_export(export, exported_dfs, dictionary_df, database)


def create_schema(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    sequence_keys: bool = False,
) -> DataFrame:
    """Create empty tables and the code dictionary, replacing all existing tables. Return one row per column."""
    output_dir = output_dir or new_folder(spark, "create_schema")
    metadata = Study(spark, input_dir).metadata
    export = ParquetExport(spark, f"{output_dir}/tables")
    tables = (
        list(map(_with_sequence_key, metadata.tables))
        if sequence_keys
        else metadata.tables
    )
    created_dfs, dictionary_df = run_concurrently(
        spark,
        lambda: export.replace(
            tables, lambda table: spark.read.schema(table.schema).parquet()
        ),
        lambda: metadata.code_dictionary,
    )
    _drop_stale_tables(export, created_dfs, database)
    _register_tables(export, created_dfs, dictionary_df, database)
    _log_coverage(metadata)
    return describe_schemas(spark, {table.name: table.schema for table in tables})


def schema_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sequence_keys: bool = True,
) -> DataFrame:
    """Write the DDL script that creates all tables in an external database. Return one row per declared column.

    The script is written to ``schema_sql/``. It has named foreign keys and documents each table's category and each
    column's field. Codes or meanings that are too long for the dictionary table go to ``too_long_codes/`` instead.
    """
    output_dir = output_dir or new_folder(spark, "schema_script")
    metadata = Study(spark, input_dir).metadata
    columns = declare_columns(metadata, sequence_keys)
    dictionary_df = metadata.code_dictionary
    write_schema_script(columns, dictionary_df, f"{output_dir}/schema_sql")
    if n_skipped := store(
        dictionary_df.where("too_long"), f"{output_dir}/too_long_codes"
    ).count():
        log.warning(
            "%d codes don't fit the dictionary table; see %s/too_long_codes",
            n_skipped,
            output_dir,
        )
    _log_coverage(metadata)
    return local_frame(spark, columns, DECLARED_SCHEMA)


def code_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the code dictionary table, which maps each code to its meaning and column."""
    export = ParquetExport(
        spark, f"{output_dir or new_folder(spark, 'code_dictionary')}/tables"
    )
    return store(
        Study(spark, input_dir).metadata.code_dictionary,
        export.location(DICTIONARY_TABLE),
    )


def convert_chunks_to_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each delivered chunk's table rows as CSV for bulk loading, and return the load lists.

    Files go to ``csv/<table>/chunk_id=<n>`` in the format set by the run options. ``load_lists/chunk_id=<n>`` is a
    manifest of the chunk's files in load order, omitting tables for which it has no rows. A newer chunk can
    supersede records in any other chunk, so the output of all chunks is overwritten.
    """
    output_dir = output_dir or new_folder(spark, "convert_chunks_to_csv")
    study = Study(spark, input_dir)
    tables, csv_format = run_concurrently(
        spark,
        lambda: study.tables,
        lambda: CsvFormat.from_run_options(study.metadata.config),
    )
    table_dirs = {
        table.name: f"{output_dir}/csv/{encode_table_name(table.name)}"
        for table in tables
    }
    with split_basket_by_table(study.basket, tables) as (split, _):

        def write_table_csv(table: Table) -> None:
            df = split.typed(table, "chunk_id").hint("rebalance", "chunk_id")
            csv_format.write(df, table_dirs[table.name], "chunk_id")

        manifest_dir = archive_existing(spark, f"{output_dir}/load_lists")
        archive_existing(spark, f"{output_dir}/csv")
        for_each_table(spark, tables, write_table_csv)
        manifest_df = load_lists.write_load_lists(
            split.all_rows(), tables, table_dirs, csv_format, manifest_dir
        )
    return manifest_df.selectExpr(
        "chunk_id", "table_name", "load_order", "n_rows", "delimiter", "compressed"
    )


def load_converted_chunks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Bulk-load the files in the load lists into new typed tables, and return their control totals.

    Run this on the ``output_dir`` of :func:`convert_chunks_to_csv`; if it has no load lists, the conversion runs first.
    Each chunk loads atomically and fails if any of its files is missing, incomplete or contains an invalid row.
    Chunk statuses are written to ``outcomes/`` and invalid rows to ``errors/``.
    """
    output_dir = output_dir or new_folder(spark, "load_converted_chunks")
    if not exists(spark, f"{output_dir}/load_lists"):
        convert_chunks_to_csv(spark, input_dir, output_dir)
    metadata = Study(spark, input_dir).metadata
    export = ParquetExport(spark, f"{output_dir}/tables")
    manifest_df, tables = run_concurrently(
        spark,
        lambda: materialise(
            load_lists.read_load_lists(spark, f"{output_dir}/load_lists")
        ),
        lambda: list(map(load_lists.as_delivered, metadata.tables)),
    )
    rows_df = load_lists.read_listed_rows(manifest_df, tables).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    with split_by_table(rows_df) as split:
        staging = Staging(
            split.all_rows().selectExpr("*", "string(eid) AS eid_text"), tables
        )
        errors_df = store(staging.faults(), f"{output_dir}/errors")
        outcomes_df = store(
            _get_chunk_load_statuses(manifest_df, staging.rows, errors_df),
            f"{output_dir}/outcomes",
        )
        failed_chunks = materialise_lookup(
            outcomes_df.where("status = 'failed'").select("chunk_id")
        )
        log.info(
            "%d chunks failed; each chunk's outcome is in %s/outcomes",
            failed_chunks.n_rows,
            output_dir,
        )

        def get_valid_rows(table: Table) -> DataFrame:
            return join_lookup(
                split.typed(table, "chunk_id"), failed_chunks, ["chunk_id"], "left_anti"
            ).drop("chunk_id")

        _drop_stale_tables(export, {}, database)
        loaded_dfs = export.replace(tables, get_valid_rows)
    valid_manifest_df = join_lookup(
        manifest_df, failed_chunks, ["chunk_id"], "left_anti"
    )
    chunk_counts_df = valid_manifest_df.groupBy("table_name").agg(
        F.expr("count(*) AS n_chunks")
    )
    totals_df = _finalize_export(
        export, loaded_dfs, metadata.code_dictionary, database, ALL_SIZES
    ).join(chunk_counts_df, "table_name", "left")
    return totals_df.fillna(0).select(
        "table_name",
        "ordinal",
        "column_name",
        "n_rows",
        "n_chunks",
        "n_filled",
        "total",
    )


def convert_chunks_to_sql(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each delivered chunk's table rows as an INSERT script, and return one statement per table row.

    The scripts in ``scripts/chunk_id=<n>`` populate the tables defined by :func:`schema_script`. Like the CSV files,
    they are gzip-compressed if the ``COMPRESS_OUTPUT`` run option is enabled.
    """
    output_dir = output_dir or new_folder(spark, "convert_chunks_to_sql")
    study = Study(spark, input_dir)
    quote_name = sql_scripts.quoted_name
    (tables, rows_df), compression = run_concurrently(
        spark,
        study.tables_and_rows,
        lambda: CsvFormat.from_run_options(study.metadata.config).compression,
    )
    rendered_df = sql_scripts.with_statements(
        align_cells_to_columns(rows_df, tables), tables, quote_name
    )
    columns = ["target_table", *KEY_TYPES, "chunk_id", "statement"]
    statements_df = store(
        rendered_df.selectExpr(*columns), f"{output_dir}/statements", compression="zstd"
    )
    sql_scripts.write_scripts(
        statements_df,
        tables,
        f"{output_dir}/scripts",
        "target_table",
        *KEY_TYPES,
        spell=quote_name,
        compression=compression,
    )
    return statements_df


def _with_sequence_key(table: Table) -> Table:
    return replace(table, keys=(SEQUENCE_KEY, *table.keys))


def _export(
    export: ParquetExport,
    tables: Sequence[Table],
    get_typed_rows: Callable[[Table], DataFrame],
    sequence_keys: bool,
) -> dict[str, DataFrame]:
    """Overwrite the exported tables, optionally adding a sequence key that numbers the rows in key order."""

    def get_numbered_rows(table: Table) -> DataFrame:
        df = get_typed_rows(replace(table, keys=table.keys[1:])).toDF(
            *table.schema.names[1:]
        )
        return add_row_numbers(df, [], table.keys[1:], SEQUENCE_KEY).to(
            table.schema.toNullable()
        )

    if sequence_keys:
        return export.replace(list(map(_with_sequence_key, tables)), get_numbered_rows)
    return export.replace(tables, get_typed_rows)


def _get_chunk_load_statuses(
    manifest_df: DataFrame, rows_df: DataFrame, errors_df: DataFrame
) -> DataFrame:
    """Return each listed chunk's ``status``, error count and tables whose row count differs from the load list."""
    actual_counts_df = rows_df.groupBy(
        "chunk_id", F.expr("target_table AS table_name")
    ).count()
    return (
        manifest_df.join(actual_counts_df, ["chunk_id", "table_name"], "left")
        .groupBy("chunk_id")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(count = n_rows, NULL, coalesce(table_name, '')))) AS miscounted"
            )
        )
        .join(errors_df.groupBy("chunk_id").count(), "chunk_id", "left")
        .selectExpr(
            "chunk_id",
            "IF(count > 0 OR size(miscounted) > 0, 'failed', 'loaded') AS status",
            "coalesce(count, 0) AS n_faults",
            "miscounted",
        )
    )


def _log_coverage(metadata: Metadata) -> None:
    category_tables = [table for table in metadata.tables if table.name != ROOT_TABLE]
    field_ids = {cell.field_id for table in category_tables for cell in table.sources}
    log.info(
        "The schema covers %d categories and %d fields",
        len(category_tables),
        len(field_ids),
    )


def _drop_stale_tables(
    export: ParquetExport, table_names: Collection[str], database: str | None
) -> None:
    """Drop all tables except ``table_names`` and the code dictionary from the catalog and the export."""
    tables_to_keep = {*table_names, DICTIONARY_TABLE}
    Database(export.spark, export.folder, database).keep_only(tables_to_keep)
    export.keep_only(tables_to_keep)


def _get_rejected_cells(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the key and raw value of each cell that is stored as null because it is invalid for its type."""
    return find_invalid_values(df, tables).selectExpr(
        "eid",
        "source.cell.field_id",
        "instance_id",
        "coalesce(source.cell.array_index, array_index) AS array_index",
        "target_table AS table_name",
        "source.data_type",
        "text AS cell_value",
    )


def _register_tables(
    export: ParquetExport,
    table_dfs: dict[str, DataFrame],
    dictionary_df: DataFrame,
    database: str | None,
) -> None:
    """Write the code dictionary alongside the exported tables and register them all in the catalog."""
    table_dfs = {
        **table_dfs,
        DICTIONARY_TABLE: store(dictionary_df, export.location(DICTIONARY_TABLE)),
    }
    catalog = Database(export.spark, export.folder, database)
    catalog.register(
        {name: export.location(name) for name in table_dfs},
        {name: df.schema for name, df in table_dfs.items()},
    )
    log.info("Registered %d tables in the database %s", len(table_dfs), catalog.name)


def _finalize_export(
    export: ParquetExport,
    table_dfs: dict[str, DataFrame],
    dictionary_df: DataFrame,
    database: str | None,
    size_exprs: Mapping[str, str] = NUMBER_SIZES,
) -> DataFrame:
    """Register the exported tables, log participant and row counts, and return the control totals."""
    totals_df, _ = run_concurrently(
        export.spark,
        lambda: column_totals(export.spark, table_dfs, size_exprs),
        lambda: _register_tables(export, table_dfs, dictionary_df, database),
    )
    row_counts = dict(
        collect_metadata(
            totals_df.where("ordinal = 1").selectExpr("table_name", "n_rows")
        )
    )
    log.info(
        "Processed %d participants into %d rows",
        row_counts[ROOT_TABLE],
        sum(row_counts.values()),
    )
    return totals_df
