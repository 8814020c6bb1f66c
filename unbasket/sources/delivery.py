"""Read a delivery: a folder of Parquet tables containing all source data received from a study."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "basket_lines": "line_id bigint, chunk_id bigint, line_no int, extracted_at timestamp, line_text string",
    "withdrawal_lines": "listed_at timestamp, line_text string",
    "staged_rows": (
        "row_id bigint, chunk_id bigint, target_table string, eid string, instance_id int, "
        "array_index int, cell_values array<string>, staged_at timestamp"
    ),
    "staged_columns": "target_table string, column_no int, target_column string, sql_type string",
    "field_lines": "line_no bigint, line_text string",
    "meta_pages": "page_id bigint, page_kind string, html string",
    "config_lines": "file_name string, line_no int, line_text string",
}

FILES_PER_MICRO_BATCH = 2000


@dataclass(frozen=True)
class Delivery:
    """Reader for the tables in ``SCHEMAS``, each stored in ``folder`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(
        self, name: str, files_per_batch: int = FILES_PER_MICRO_BATCH
    ) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")
