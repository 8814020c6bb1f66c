"""A Parquet table that supports upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from unbasket import storage
from unbasket.operators.lookups import Lookup, join_lookup
from unbasket.operators.versions import latest

MAX_LIVE_PARTS = 32


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each key.

    Data is stored in numbered folders: a ``state`` snapshot followed by ``changes`` deltas. Folders are
    immutable and visible only once complete, so an interrupted merge leaves the previous contents readable.
    Conflicts are resolved by version rather than arrival order, so replaying a batch is idempotent. Only one
    writer at a time is supported. A key is treated as deleted if its latest row matches the ``deleted`` predicate.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str]
    version: Sequence[str]
    deleted: str = "false"

    def read(self) -> DataFrame:
        parts = self._live_parts()
        rows = self._scan(parts)
        return (
            rows if len(parts) <= 1 else latest(rows, self.keys, self.version)
        ).where(f"NOT {self.deleted}")

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch. Apart from periodic compaction, the cost scales with batch size rather than table size."""
        self._write(latest(batch, self.keys, self.version), "changes")
        if len(self._live_parts()) > MAX_LIVE_PARTS:
            self.replace(self.read())

    def merge_all(self, batches: Sequence[DataFrame], withdrawn: Lookup) -> DataFrame:
        """Upsert batches in order, excluding ``withdrawn`` participants, and return the table.

        The last merge writes a new snapshot, dropping superseded rows and those of newly withdrawn participants.
        """

        def exclude_withdrawn(rows: DataFrame) -> DataFrame:
            return join_lookup(
                rows, withdrawn, ["eid"], "left_anti", spread_by=", ".join(self.version)
            )

        for batch in batches[:-1]:
            self.merge(exclude_withdrawn(batch))
        rows = exclude_withdrawn(
            self._scan(self._live_parts()).unionByName(batches[-1])
        )
        self.replace(latest(rows, self.keys, self.version))
        return self.read()

    def purge(self, withdrawn: Lookup) -> None:
        """Write a new snapshot without the ``withdrawn`` participants if any live part contains their rows."""
        if not join_lookup(
            self._scan(self._live_parts()), withdrawn, ["eid"], "left_semi"
        ).isEmpty():
            self.merge_all([self._scan([])], withdrawn)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys and may be derived from this table.

        Once the write completes, all previous parts are moved to an archive folder next to the table.
        """
        previous_parts = storage.list_subfolders(self.spark, self.folder)
        self._write(rows, "state")
        parent, _, name = self.folder.rpartition("/")
        for part in previous_parts:
            storage.archive_existing(
                self.spark,
                f"{self.folder}/{part}",
                f"{parent or '.'}/{storage.ARCHIVE_FOLDER}/{name}",
            )

    def _write(self, rows: DataFrame, kind: str) -> None:
        part_numbers = [
            int(name.partition("-")[0])
            for name in storage.list_subfolders(self.spark, self.folder)
        ]
        storage.write_with_success_marker(
            rows, f"{self.folder}/{max(part_numbers, default=0) + 1:09}-{kind}"
        )

    def _live_parts(self) -> list[str]:
        parts = []
        for name in reversed(storage.list_subfolders(self.spark, self.folder)):
            if storage.has_success_marker(self.spark, f"{self.folder}/{name}"):
                parts.append(f"{self.folder}/{name}")
                if name.endswith("-state"):
                    break
        return parts

    def _scan(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*parts)
