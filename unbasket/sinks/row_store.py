"""Storage for raw staged rows, partitioned by table, with support for purging participants."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket import storage
from unbasket.functions.values import integer
from unbasket.operators.lookups import Lookup, collect_metadata, join_lookup
from unbasket.sinks.fan_out import partition_of, with_partition
from unbasket.sources.delivery import SCHEMAS


@dataclass(frozen=True)
class RowStore:
    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return bool(storage.list_subfolders(self.spark, self.folder))

    def fill(self, staged_rows: DataFrame) -> None:
        with_partition(staged_rows).hint("rebalance", "part").write.partitionBy(
            "part"
        ).parquet(self.folder)

    def read(self, *table_names: str) -> DataFrame:
        """Read the rows of the given tables, or of all tables if none are specified."""
        partitions = (
            map(partition_of, table_names)
            if table_names
            else storage.list_subfolders(self.spark, self.folder)
        )
        folders = [f"{self.folder}/{partition}" for partition in partitions]
        return (
            self.spark.read.schema(SCHEMAS["staged_rows"])
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def purge(self, participants: Lookup, archive_folder: str) -> DataFrame:
        """Physically remove the participants' rows from the store by rewriting the affected partitions.

        The old files are moved to ``archive_folder``. Returns, for each table, the row counts ``n_before`` and
        ``n_deleted`` and the number of deleted participants, ``n_participants``.
        """
        purge_ids_df = participants.rows.selectExpr("eid AS id", "true AS listed")
        id_expr = f"{integer('eid')} AS id"
        counts_by_id = self.read().groupBy("target_table", F.expr(id_expr)).count()
        counts = storage.materialise(
            counts_by_id.join(purge_ids_df, "id", "left")
            .groupBy("target_table")
            .agg(
                F.expr("sum(count) AS n_before"),
                F.expr("sum(IF(listed, count, 0)) AS n_deleted"),
                F.expr("count(listed) AS n_participants"),
            )
        )
        if affected_tables := [
            table.target_table
            for table in collect_metadata(counts.where("n_deleted > 0"))
        ]:
            rows = self.read(*affected_tables).selectExpr("*", id_expr)
            retained_df = join_lookup(
                rows,
                participants.renamed("id"),
                ["id"],
                "left_anti",
                spread_by="row_id",
            ).drop("id")
            self._replace(affected_tables, retained_df, archive_folder)
        return counts

    def _replace(
        self, table_names: Sequence[str], rows: DataFrame, archive_folder: str
    ) -> None:
        with storage.scratch_folder(self.spark) as scratch:
            with_partition(rows).write.partitionBy("part").parquet(scratch)
            written_partitions = storage.list_subfolders(self.spark, scratch)
            for partition in map(partition_of, table_names):
                folder = storage.archive_existing(
                    self.spark, f"{self.folder}/{partition}", archive_folder
                )
                if partition in written_partitions:
                    storage.publish(self.spark, f"{scratch}/{partition}", folder)
