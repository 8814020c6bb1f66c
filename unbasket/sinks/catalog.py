"""Register exported folders in the Spark catalog so they can be queried by name."""

import hashlib
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from unbasket.functions.sql import identifier, literal
from unbasket.session import map_concurrently
from unbasket.storage import absolute_uri


def catalog_name(table_name: str) -> str:
    """Sanitise a table name for the catalog. Altered names get a hash suffix to avoid collisions."""
    if re.fullmatch(r"[a-z0-9_]+", table_name):
        return table_name
    return f"{re.sub(r'[^a-z0-9_]', '_', table_name.lower())}_{_digest(table_name)}"


class Database:
    """A catalog database of external tables, created if missing. The default name is derived from ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark = spark
        self.folder = absolute_uri(spark, folder)
        self.name, location = (
            name or f"unbasket_{_digest(self.folder)}",
            f"{self.folder}/_catalog",
        )
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} LOCATION {literal(location)}"
        )

    def qualified(self, table_name: str) -> str:
        return f"{identifier(self.name)}.{identifier(catalog_name(table_name))}"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.table(self.qualified(table_name))

    def keep_only(self, table_names: Iterable[str]) -> None:
        """Drop all external tables in the export folder except ``table_names``. Data files are left intact."""
        for name in self._known() - set(map(catalog_name, table_names)):
            details = {
                row.col_name: row.data_type
                for row in self._sql(f"DESCRIBE EXTENDED {self.qualified(name)}")
            }
            if details.get("Type") == "EXTERNAL" and self._is_exported(
                details["Location"]
            ):
                self._sql(f"DROP TABLE {self.qualified(name)}")

    def register(
        self,
        locations: Mapping[str, str],
        schemas: Mapping[str, StructType] | None = None,
    ) -> None:
        """Register each Parquet folder as an external table, inferring its schema if ``schemas`` is omitted."""
        existing_tables = self._known()

        def register_table(table_name: str) -> None:
            name = self.qualified(table_name)
            if catalog_name(table_name) in existing_tables:
                if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} is not an external table; replacing it would destroy its data."
                    )
                self._sql(f"DROP TABLE {name}")
            columns_ddl = (
                f"({schemas[table_name].toNullable().toDDL()})" if schemas else ""
            )
            location = absolute_uri(self.spark, locations[table_name])
            self._sql(
                f"CREATE TABLE {name} {columns_ddl} USING parquet LOCATION {literal(location)}"
            )

        map_concurrently(self.spark, register_table, locations)

    def _known(self) -> set[str]:
        return {
            row.tableName
            for row in self._sql(f"SHOW TABLES IN {identifier(self.name)}")
            if not row.isTemporary
        }

    def _is_exported(self, location: str) -> bool:
        return absolute_uri(self.spark, location).rpartition("/")[0] == self.folder

    def _sql(self, statement: str) -> list[Row]:
        return self.spark.sql(statement).collect()


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:10]
