"""Split a DataFrame of text rows for many tables into one typed DataFrame per table."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unbasket import storage
from unbasket.operators.basket import (
    QUARANTINE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_VERSION,
    Basket,
)
from unbasket.operators.text_rows import cast_to_table_schema
from unbasket.operators.versions import latest
from unbasket.plans.tables import KEY_TYPES, ROOT_TABLE, Table
from unbasket.session import Result, create_helper_session, map_concurrently

# Scratch files are read once in full, so dictionary encoding and statistics aren't worth the overhead.
SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

# Tables are written concurrently, so a small table needs only one task. Each table has its own generated code for
# casting columns, which is usually too large for whole-stage codegen.
PER_TABLE_SETTINGS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.codegen.wholeStage": "false",
}


class RowsByTable:
    """Text rows partitioned on disk by target table.

    Partitioning scans the input only once, whereas filtering would scan it once per table.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._helper = create_helper_session(spark, PER_TABLE_SETTINGS)
        self._partitions = set(storage.list_subfolders(spark, folder))

    def has_rows(self, table: Table) -> bool:
        return partition_of(table.name) in self._partitions

    def all_rows(self) -> DataFrame:
        folders = [self.folder] if self._partitions else []
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def typed(self, table: Table, *extra_cols: str, checked: bool = False) -> DataFrame:
        """Return the table's rows cast to its schema, with ``extra_cols`` from the input appended."""
        folders = (
            [f"{self.folder}/{partition_of(table.name)}"]
            if self.has_rows(table)
            else []
        )
        return cast_to_table_schema(
            self._helper.read.schema(self.schema).parquet(*folders),
            table,
            *extra_cols,
            checked=checked,
        )


@contextmanager
def split_by_table(rows: DataFrame) -> Iterator[RowsByTable]:
    """Yield a :class:`RowsByTable` backed by a scratch folder that is valid until the context exits.

    No shuffle is needed. Each task writes one file per table, and small files are coalesced on read.
    """
    with storage.scratch_folder(rows.sparkSession) as folder:
        with_partition(rows).write.options(**SCRATCH_OPTIONS).partitionBy(
            "part"
        ).parquet(folder)
        yield RowsByTable(rows.sparkSession, folder, rows.schema)


@contextmanager
def split_basket_by_table(
    basket: Basket, tables: Sequence[Table]
) -> Iterator[tuple[RowsByTable, DataFrame]]:
    """Split a basket like :func:`split_by_table` and also yield its rejected records, parsing each record once.

    Participants with a single record are written directly. Resent records are staged, deduplicated to the
    latest version and then appended.
    """
    spark = basket.lines.sparkSession
    columns = ["target_table", *KEY_TYPES, "chunk_id", "cell_values"]
    records = basket.routed_cells(tables).where("route != 'withdrawn'")
    rows = records.selectExpr(
        "*", "explode_outer(IF(route = 'sole', cells, NULL)) AS (group_no, cell_values)"
    )
    rows = basket.with_row_keys(rows, tables).withColumn(
        "cells", F.expr("IF(route = 'resent', cells, NULL)")
    )
    with storage.scratch_folder(spark) as folder:
        read_route = storage.write_routes(
            with_partition(rows), folder, "part", **SCRATCH_OPTIONS
        )
        latest_df = latest(
            read_route("resent").select(*RECORD_COLUMNS, "cells"),
            ["eid"],
            RECORD_VERSION,
        )
        resent_df = basket.with_row_keys(
            latest_df.selectExpr("*", "explode(cells) AS (group_no, cell_values)"),
            tables,
        )
        resent_df, output_folder = resent_df.select(*columns), storage.route_folder(
            folder, "sole"
        )
        with_partition(resent_df).write.options(**SCRATCH_OPTIONS).parquet(
            output_folder, "append", "part"
        )
        yield RowsByTable(spark, output_folder, resent_df.schema), read_route(
            "rejected"
        ).select(*QUARANTINE_COLUMNS)


def partition_of(table_name: str) -> str:
    return f"part={storage.partition_name(table_name)}"


def with_partition(rows: DataFrame) -> DataFrame:
    """Add the partition column ``part``, derived from ``target_table``."""
    return rows.selectExpr("*", f"{storage.partition_name_sql('target_table')} AS part")


def for_each_table(
    spark: SparkSession, tables: Sequence[Table], action: Callable[[Table], Result]
) -> dict[str, Result]:
    """Run ``action`` on the participant table first, since all others reference it, then on the rest concurrently."""
    results = {
        table.name: action(table) for table in tables if table.name == ROOT_TABLE
    }
    child_tables = {table.name: table for table in tables if table.name != ROOT_TABLE}
    return results | dict(
        zip(child_tables, map_concurrently(spark, action, child_tables.values()))
    )
