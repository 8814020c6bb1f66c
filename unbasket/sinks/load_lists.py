"""Load lists: manifests that describe each chunk's CSV files for a bulk loader."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import literal
from unbasket.functions.values import integer
from unbasket.operators.lookups import (
    collect_metadata,
    join_lookup,
    local_frame,
    union_all,
)
from unbasket.plans.tables import KEY_TYPES, ROOT_TABLE, Column, Table
from unbasket.session import map_concurrently
from unbasket.sinks.csv_files import CsvFormat
from unbasket.storage import materialise, archive_existing

_ENTRY_SCHEMA = "table_name string, files string, n_rows bigint, delimiter string, compressed boolean, chunk_id bigint"
_ROW_SCHEMA = """chunk_id bigint, target_table string, eid bigint, instance_id int, array_index int,
                 cell_values array<string>, file_set int"""


def write_load_lists(
    rows: DataFrame,
    tables: Sequence[Table],
    csv_folders: Mapping[str, str],
    csv_format: CsvFormat,
    folder: str,
) -> DataFrame:
    """Write and return one JSON entry per chunk and non-empty table, participant table first and then by name."""
    spark = rows.sparkSession
    files_df = local_frame(
        spark,
        [
            (
                table.name,
                csv_folders[table.name],
                table.schema.names,
                csv_format.delimiter,
                csv_format.compressed,
            )
            for table in tables
        ],
        "table_name string, table_folder string, columns array<string>, delimiter string, compressed boolean",
    )
    row_counts = rows.groupBy("chunk_id", F.expr("target_table AS table_name")).agg(
        F.expr("count(*) AS n_rows")
    )
    entries = join_lookup(row_counts, files_df, ["table_name"]).selectExpr(
        f"row_number() OVER (PARTITION BY chunk_id ORDER BY table_name != '{ROOT_TABLE}', table_name) AS load_order",
        "table_name",
        "concat(table_folder, '/chunk_id=', chunk_id) AS files",
        "n_rows",
        "delimiter",
        "compressed",
        "columns",
        "chunk_id",
    )
    entries = materialise(entries)
    sorted_entries = entries.repartition("chunk_id").sortWithinPartitions(
        "chunk_id", "load_order"
    )
    sorted_entries.write.partitionBy("chunk_id").json(archive_existing(spark, folder))
    return entries


def read_load_lists(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_ENTRY_SCHEMA).json(folder)


def as_delivered(table: Table) -> Table:
    """Return the table definition matching its CSV files, where each column maps to one already formatted value."""
    columns = (
        Column(column.name, column.data_type, (ordinal,))
        for ordinal, column in enumerate(table.columns, 1)
    )
    return replace(table, columns=tuple(columns))


def read_listed_rows(entries: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Read unvalidated text rows for ``tables`` from the files in the load lists. Missing files yield no rows.

    Each table is read in a single scan across all chunks, and rows from unlisted files are filtered out.
    """
    spark = entries.sparkSession
    tables_by_name = {table.name: table for table in tables}
    table_folder_expr = "regexp_extract(files, concat('^(.*)/chunk_id=', chunk_id, '$'), 1) AS table_folder"
    entries = (
        entries.selectExpr("*", table_folder_expr).where("table_folder != ''").dropna()
    )
    file_sets_df = entries.select(
        "table_name", "table_folder", "delimiter", "compressed"
    ).distinct()
    file_sets = list(
        enumerate(
            row
            for row in collect_metadata(file_sets_df)
            if row.table_name in tables_by_name
        )
    )

    def read_file_set(file_set: tuple[int, Row]) -> DataFrame:
        set_id, (table_name, folder, *csv_format) = file_set
        table = tables_by_name[table_name]
        key_exprs = {
            key: integer(f"texts[{index}]", KEY_TYPES[key])
            for index, key in enumerate(table.keys)
        }
        values_expr = f"slice(texts, {len(key_exprs) + 1}, {len(table.columns)})"
        columns = [
            "chunk_id",
            literal(table_name),
            *(key_exprs.get(key, "0") for key in KEY_TYPES),
            values_expr,
            str(set_id),
        ]
        return (
            CsvFormat(*csv_format)
            .read_chunks(spark, folder, table.schema.names)
            .selectExpr(*columns)
        )

    set_ids_df = local_frame(
        spark,
        [(n, *row) for n, row in file_sets],
        f"file_set int, {file_sets_df.schema.toDDL()}",
    )
    listed_chunks = join_lookup(entries, set_ids_df, file_sets_df.columns).select(
        "file_set", "chunk_id"
    )
    rows = union_all(
        spark, map_concurrently(spark, read_file_set, file_sets), _ROW_SCHEMA
    )
    return join_lookup(rows, listed_chunks, listed_chunks.columns, "left_semi").drop(
        "file_set"
    )
