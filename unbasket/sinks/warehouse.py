"""Typed Parquet tables with atomic chunk appends."""

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from unbasket import storage
from unbasket.functions.sql import literal_list, map_lookup
from unbasket.operators.versions import latest
from unbasket.plans.tables import Table
from unbasket.sinks.fan_out import for_each_table, partition_of, split_by_table

OUTCOME_SCHEMA = (
    "chunk_id bigint, status string, n_rows bigint, n_faults bigint, first_fault string"
)


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables that use a ledger as their commit log.

    A load writes its rows to ``tables/part=<table>/load_id=<id>``, then its outcomes to the ledger. Readers
    only scan loads with a complete ledger entry, so that final write atomically commits all chunks across all
    tables, and partial output from an interrupted load is never visible. Only one writer at a time is supported.
    """

    spark: SparkSession
    folder: str
    tables: Sequence[Table]

    def begin(self) -> str:
        """Generate a new load ID. IDs sort chronologically."""
        return f"t{time.time_ns()}_{uuid.uuid4().hex[:8]}"

    def write(self, load_id: str, rows: DataFrame) -> None:
        """Append validated staged rows to their tables without committing. A failed write is retried once."""
        with split_by_table(rows) as rows_by_table:

            def append_to_table(table: Table) -> None:
                location = (
                    f"{self.folder}/tables/{partition_of(table.name)}/load_id={load_id}"
                )
                storage.store_with_retry(
                    rows_by_table.typed(table, "chunk_id", checked=True), location
                )

            for_each_table(
                self.spark,
                list(filter(rows_by_table.has_rows, self.tables)),
                append_to_table,
            )

    def commit(self, load_id: str, outcomes: DataFrame) -> None:
        """Record each chunk's outcome, which makes the load's rows visible."""
        storage.write_with_success_marker(
            outcomes, f"{self.folder}/ledger/load_id={load_id}"
        )

    def committed_loads(self) -> list[str]:
        ledger = f"{self.folder}/ledger"
        entries = storage.list_subfolders(self.spark, ledger)
        return [
            name.removeprefix("load_id=")
            for name in entries
            if storage.has_success_marker(self.spark, f"{ledger}/{name}")
        ]

    def outcomes(self) -> DataFrame:
        """Return the latest committed outcome for each chunk."""
        return latest(
            self._committed("ledger", OUTCOME_SCHEMA), ["chunk_id"], ["load_id"]
        ).drop("load_id")

    def read(self, table: Table) -> DataFrame:
        """Read the table's committed rows with their source ``chunk_id``."""
        schema_ddl = f"{table.schema.toDDL()}, chunk_id bigint"
        return self._committed(f"tables/{partition_of(table.name)}", schema_ddl).drop(
            "load_id"
        )

    def row_origins(self) -> DataFrame:
        """Return ``target_table``, ``eid`` and ``chunk_id`` for the committed rows of all tables."""
        names_by_partition = {
            storage.partition_name(table.name): table.name for table in self.tables
        }
        rows = self._committed("tables", "eid bigint, chunk_id bigint, part string")
        return rows.selectExpr(
            f"string({map_lookup('part', names_by_partition)}) AS target_table",
            "eid",
            "chunk_id",
        )

    def _committed(self, subfolder: str, schema_ddl: str) -> DataFrame:
        load_ids = self.committed_loads()
        folder = f"{self.folder}/{subfolder}"
        reader = self.spark.read.schema(f"{schema_ddl}, load_id string")
        if not load_ids or not storage.exists(self.spark, folder):
            return reader.parquet()
        return reader.parquet(folder).where(f"load_id IN ({literal_list(load_ids)})")
