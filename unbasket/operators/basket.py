"""Validate and deduplicate basket records, and extract their cells."""

from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions import csv_text
from unbasket.functions.sql import eval_once
from unbasket.operators.lookups import (
    Lookup,
    collect_metadata,
    join_lookup,
    local_frame,
    to_local_relation,
)
from unbasket.operators.versions import latest
from unbasket.plans.tables import ID_CELL, TEXT_CODE, Cell, Table
from unbasket.session import create_helper_session
from unbasket.sources import wide_records
from unbasket.sources.csv_cells import UNLISTED

# A later extraction replaces an earlier one; arrival order breaks ties.
RECORD_VERSION = ["extracted_at", "line_id"]
RECORD_COLUMNS = ["eid", "chunk_id", *RECORD_VERSION]
QUARANTINE_COLUMNS = ["line_id", "chunk_id", "line_no", "reason", "line_text"]

# Identifies the participant a record belongs to, even if the record is rejected.
RECORD_EID_SQL = csv_text.parse_participant_id("line_text", may_be_padded=True)

# Number of basket cells, including empty ones, whose answers one task can group and sort with low memory use.
CELLS_PER_TASK = 10_000_000

_TEXT_ROW_KEY = "target_table string, instance_id int, array_index int"


@dataclass(frozen=True)
class Basket:
    """Basket lines, with the withdrawn ids and the CSV position of each cell.

    A participant's *current record* is their latest well-formed one, unless they withdrew. This deduplication is
    the only shuffle, and it includes only the requested cells. Results stay partitioned by ``eid``, so further
    grouping within a participant needs no extra shuffle. Jobs that need nearly all cells use :meth:`routed`
    instead, so that only resent records have to be shuffled.
    """

    lines: DataFrame
    withdrawn: Lookup
    positions: Mapping[Cell, int]

    @classmethod
    def described_by(
        cls, dictionary: DataFrame, lines: DataFrame, withdrawn: Lookup
    ) -> "Basket":
        entries = collect_metadata(dictionary.selectExpr(*Cell._fields, "csv_position"))
        return cls(
            lines,
            withdrawn,
            {Cell(*address): position for *address, position in entries},
        )

    @property
    def width(self) -> int:
        return 1 + max(self.positions.values(), default=0)

    def with_lines(self, lines: DataFrame) -> "Basket":
        return replace(self, lines=lines)

    def grouping_session(self) -> SparkSession:
        """Return a session with shuffle partitions scaled to the basket, for jobs with about one group per answer.

        Spark sizes a task by the packed records it reads, but their unpivoted answers use many times more memory.
        A small basket keeps its existing session.
        """
        spark = self.lines.sparkSession
        n_tasks = self.lines.count() * self.width // CELLS_PER_TASK + 1
        if n_tasks <= spark.sparkContext.defaultParallelism:
            return spark
        return create_helper_session(
            spark,
            {
                "spark.sql.shuffle.partitions": str(n_tasks),
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            },
        )

    def array_indexes(self, field_id: int) -> list[int]:
        return sorted({cell.array_index for cell in self._cells_by_field[field_id]})

    def header(self) -> str:
        """Build the CSV header that matches the dictionary."""
        codes = {
            position: cell.code
            for cell, position in sorted(self.positions.items(), reverse=True)
        }
        return ",".join(
            ["eid", *(codes.get(position, "") for position in range(1, self.width))]
        )

    def records(self) -> DataFrame:
        """Return all non-header lines, unvalidated, with their leading ``eid``, if any."""
        return self.lines.where("line_no != 1").selectExpr(
            "*", f"{eval_once(csv_text.parse_participant_id('line_text'))} AS eid"
        )

    def identified(self) -> DataFrame:
        """Return the unvalidated records that start with an id."""
        return (
            self.records()
            .where("eid IS NOT NULL")
            .selectExpr(*RECORD_COLUMNS, "line_text")
        )

    def keep(self, records: DataFrame) -> DataFrame:
        """Deduplicate well-formed records to the latest per participant, excluding withdrawn participants."""
        # Both sides are unique on eid here, so the join has no skew and reuses the preceding shuffle.
        return join_lookup(
            latest(records, ["eid"], RECORD_VERSION),
            self.withdrawn,
            ["eid"],
            "left_anti",
        )

    def resent_ids(self) -> DataFrame:
        """Return each ``eid`` that has multiple records, without parsing the records."""
        return self.identified().groupBy("eid").count().where("count > 1").drop("count")

    def judge(self, records: DataFrame) -> DataFrame:
        """Validate records, adding the rejection ``reason``, if any, and ``n_filled`` (non-empty cells after the id)."""
        counted_df = wide_records.count_non_empty_cells(records, self.width)
        return counted_df.selectExpr(
            *records.columns, _rejection_reason("n_filled"), "n_filled - 1 AS n_filled"
        )

    def rejected(self) -> DataFrame:
        """Return rejected records with their ``reason``, redacting the text of those that start with a withdrawn id."""
        rejected_df = (
            self.judge(self.records())
            .where("reason IS NOT NULL")
            .select(*QUARANTINE_COLUMNS)
        )
        return self.withhold(rejected_df).drop("withheld")

    def withhold(self, records: DataFrame) -> DataFrame:
        """Redact the text of records that start with a withdrawn id, and flag them as ``withheld``."""
        withdrawn_lookup = self.withdrawn._replace(
            rows=self.withdrawn.rows.selectExpr("eid AS owner", "true AS withheld")
        )
        keyed_df = records.selectExpr("*", f"{RECORD_EID_SQL} AS owner")
        flagged_df = join_lookup(
            keyed_df, withdrawn_lookup, ["owner"], "left", spread_by="line_id"
        ).drop("owner")
        return flagged_df.withColumn(
            "line_text", F.expr("IF(withheld, NULL, line_text)")
        )

    def routed(self, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Assign each record a ``route`` after a single pass of ``parse``, which must add the ``reason`` column.

        The route is 'rejected', 'withdrawn', 'sole' for a current record whose id is unique, or 'resent' for a record
        that still needs deduplication. The text of records that start with a withdrawn id is redacted.
        """
        route_overrides_df = (
            self.resent_ids()
            .join(
                self.withdrawn.rows.selectExpr("eid", "'withdrawn' AS route"),
                "eid",
                "full",
            )
            .selectExpr("eid AS owner", "coalesce(route, 'resent') AS route")
        )
        keyed_df = self.records().selectExpr(
            "*", f"coalesce(eid, {RECORD_EID_SQL}) AS owner"
        )
        parsed_df = parse(
            join_lookup(
                keyed_df, route_overrides_df, ["owner"], "left", spread_by="line_id"
            ).drop("owner")
        )
        return parsed_df.withColumns(
            {
                "line_text": F.expr("IF(route = 'withdrawn', NULL, line_text)"),
                "route": F.expr(
                    "IF(reason IS NULL, coalesce(route, 'sole'), 'rejected')"
                ),
            }
        )

    def routed_cells(self, tables: Sequence[Table]) -> DataFrame:
        """Return :meth:`routed` records with their ``cells`` for ``tables``. Only rejected records retain their text."""
        selections = self._wanted(*self._table_groups(tables))

        def parse(records: DataFrame) -> DataFrame:
            return wide_records.cells_by_group(
                records, self.width, selections, "eid"
            ).selectExpr("*", _rejection_reason("cells"))

        return self.routed(parse)

    def with_row_keys(self, rows: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Replace ``group_no``, the map key from :meth:`routed_cells`, with the table and keys of its text row."""
        return _with_keys(rows, self._table_groups(tables)[0], _TEXT_ROW_KEY)

    def filled_cells(self, positions: Iterable[int]) -> DataFrame:
        """Explode current records into ``csv_position`` and ``cell_value`` for the id and requested non-empty cells."""
        records = self.keep(
            wide_records.cells_by_position(
                self.identified(), self.width, [0, *positions]
            )
        )
        return records.selectExpr(
            *RECORD_COLUMNS, "explode(cells) AS (csv_position, cell_value)"
        )

    def melt(self, columns: DataFrame, how: str = "inner") -> DataFrame:
        """Unpivot to one row per current record and row of ``columns`` whose ``csv_position`` has a ``cell_value``.

        With ``how="left"``, every current record also gets a row in which the attributes of ``columns`` are null.
        """
        columns = to_local_relation(columns)
        cells = self.filled_cells(
            position
            for (position,) in collect_metadata(columns.selectExpr("csv_position"))
        )
        return join_lookup(cells, columns, ["csv_position"], how)

    def gather(
        self,
        groups: Mapping[tuple, Sequence[Cell]],
        key_schema: str,
        blank_as_null_fields: Container[int] = (),
    ) -> DataFrame:
        """Return one row per current record and non-empty cell group, with the group's key and ``cell_values``.

        Empty cells and cells missing from the dictionary are null, as are blank cells of ``blank_as_null_fields``.
        """
        selections = self._wanted(groups, blank_as_null_fields)
        records = self.keep(
            wide_records.cells_by_group(self.identified(), self.width, selections)
        )
        exploded_df = records.selectExpr(
            *RECORD_COLUMNS, "explode(cells) AS (group_no, cell_values)"
        )
        return _with_keys(exploded_df, groups, key_schema)

    def questions(self, columns: DataFrame) -> DataFrame:
        """Unpivot like :meth:`melt`, but group a field's repeats at each instance into ``cell_values``."""
        keys_df = columns.drop("csv_position", "array_index")
        get_key = itemgetter(*keys_df.columns)
        groups = defaultdict(list)
        for column in collect_metadata(columns):
            groups[get_key(column)].append(
                Cell(column.field_id, column.instance_id, column.array_index)
            )
        return self.gather(groups, keys_df.schema.toDDL())

    def pick(self, cells: Mapping[str, Cell]) -> DataFrame:
        """Select cells of every current record as named string columns; null if empty or not in the dictionary.

        An unbound instance or array index in the cell addresses becomes a key column. Each record then
        produces one row for each value of that key that the dictionary lists for those cells.
        """
        groups = {
            key: [*(cell.at(*key) for cell in cells.values()), ID_CELL]
            for key in self.row_keys(cells.values())
        }
        return self.gather(groups, "instance_id int, array_index int").selectExpr(
            *RECORD_COLUMNS,
            *unbound_keys(cells.values()),
            *(
                f"get(cell_values, {index}) AS {name}"
                for index, name in enumerate(cells)
            ),
        )

    def text_rows(self, tables: Sequence[Table]) -> DataFrame:
        """Extract the text rows for ``tables`` in one pass over the basket, omitting rows with no data.

        A blank counts as data, except in text-coded fields.
        """
        groups, text_coded_fields = self._table_groups(tables)
        return self.gather(groups, _TEXT_ROW_KEY, text_coded_fields)

    def row_keys(self, cells: Iterable[Cell]) -> list[tuple[int, int]]:
        """Return the instance and array index of each row for which the dictionary lists one of the cells.

        A key component is 0 if the cell addresses already bind it.
        """
        keys = set()
        for cell in cells:
            for candidate in (
                self._cells_by_field[cell.field_id] if None in cell else ()
            ):
                key = tuple(
                    value if part is None else 0
                    for part, value in zip(cell[1:], candidate[1:])
                )
                if cell.at(*key) == candidate:
                    keys.add(key)
        return sorted(keys) or [(0, 0)]

    def _table_groups(
        self, tables: Sequence[Table]
    ) -> tuple[dict[tuple, list[Cell]], set[int]]:
        """Return the source cells of each text row a record can produce, and the ids of text-coded fields."""
        groups, text_coded_fields = {}, set()
        for table in tables:
            for key in self.row_keys(table.sources):
                groups[table.name, *key] = [cell.at(*key) for cell in table.sources]
            text_coded_fields |= {
                cell.field_id
                for cell, column in table.sources.items()
                if column.source_type == TEXT_CODE
            }
        return groups, text_coded_fields

    def _wanted(
        self,
        groups: Mapping[tuple, Sequence[Cell]],
        blank_as_null_fields: Container[int],
    ) -> list[list]:
        positions = {**self.positions, ID_CELL: 0}
        return [
            [
                wide_records.CellSelection(
                    positions.get(cell, UNLISTED), cell.field_id in blank_as_null_fields
                )
                for cell in group
            ]
            for group in groups.values()
        ]

    @cached_property
    def _cells_by_field(self) -> dict[int, list[Cell]]:
        by_field = defaultdict(list)
        for cell in self.positions:
            by_field[cell.field_id].append(cell)
        return by_field


def unbound_keys(cells: Iterable[Cell]) -> list[str]:
    """Return the names of the address components that are unbound in any of the cells."""
    return [name for name, parts in zip(Cell._fields, zip(*cells)) if None in parts]


def _rejection_reason(parsed_col: str) -> str:
    """Build SQL for a record's rejection reason, given a column that is null for ragged records."""
    return f"CASE WHEN {parsed_col} IS NULL THEN 'ragged' WHEN eid IS NULL THEN 'bad_id' END AS reason"


def _with_keys(rows: DataFrame, keys: Iterable[tuple], key_schema: str) -> DataFrame:
    indexed_keys = [(group_no, *key) for group_no, key in enumerate(keys)]
    keys_df = local_frame(
        rows.sparkSession, indexed_keys, f"group_no int, {key_schema}"
    )
    return join_lookup(rows, keys_df, ["group_no"], "left").drop("group_no")
