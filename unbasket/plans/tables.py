"""Output table definitions: schemas and source-to-column mappings.

A single DataFrame holds rows for any number of tables as *text rows*: ``target_table``, ``eid``, ``instance_id``,
``array_index`` and ``cell_values``, an array with one unvalidated string per source of the table.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from unbasket.functions.values import SQL_TYPES
from unbasket.operators.lookups import collect_metadata, local_frame

ROOT_TABLE = "participant"
DICTIONARY_TABLE = "data_dictionary"
KEY_TYPES = {"eid": "bigint", "instance_id": "int", "array_index": "int"}
SEQUENCE_KEY = "ref_id"
INTEGER_CODE = "integer_code"
TEXT_CODE = "text_code"

_SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


class Cell(NamedTuple):
    """The address of a basket cell. Components set to None are resolved from the output row's keys."""

    field_id: int
    instance_id: int | None = None
    array_index: int | None = None

    @property
    def code(self) -> str:
        return f"{self.field_id}-{self.instance_id}.{self.array_index}"

    def at(self, instance_id: int, array_index: int) -> "Cell":
        """Return this address with unset components filled in from the given row keys."""
        return Cell(
            self.field_id,
            instance_id if self.instance_id is None else self.instance_id,
            array_index if self.array_index is None else self.array_index,
        )


# The first cell of a record, which belongs to no field.
ID_CELL = Cell(-1, 0, 0)

# A column's source: a basket cell or a column number in a staged table.
Source = Cell | int


@dataclass(frozen=True)
class Column:
    """A data column holding its source value cast to ``data_type``, or null if the value is empty or invalid.

    If ``code`` is set, it is a flag column instead: 1 if any source holds that code, otherwise 0.
    """

    name: str
    data_type: str
    sources: tuple[Source, ...]
    code: int | str | None = None
    max_length: int | None = None

    @property
    def is_flag(self) -> bool:
        return self.code is not None

    @property
    def source_type(self) -> str:
        """The type used to parse the sources: the column's data type, or the code type for a flag."""
        if not self.is_flag:
            return self.data_type
        return TEXT_CODE if isinstance(self.code, str) else INTEGER_CODE


@dataclass(frozen=True)
class Table:
    name: str
    keys: tuple[str, ...]
    columns: tuple[Column, ...]

    @cached_property
    def sources(self) -> dict[Source, Column]:
        """The sources in ``cell_values`` order, each mapped to one of the columns derived from it."""
        return {source: column for column in self.columns for source in column.sources}

    @cached_property
    def places(self) -> dict[Source, int]:
        """The zero-based index of each source in ``cell_values``."""
        return {source: index for index, source in enumerate(self.sources)}

    @cached_property
    def schema(self) -> StructType:
        """Non-nullable keys followed by data columns. Empty or duplicate names get their position as a suffix."""
        fields = [
            StructField(key, _SPARK_TYPES[KEY_TYPES.get(key, "bigint")], False)
            for key in self.keys
        ]
        used_names = {"", *self.keys}
        for position, column in enumerate(self.columns, 1):
            name = column.name
            while name.lower() in used_names:
                name += f"_c{position}"
            used_names.add(name.lower())
            fields.append(StructField(name, _SPARK_TYPES[column.data_type]))
        return StructType(fields)


PARTICIPANT = Table(
    ROOT_TABLE,
    ("eid",),
    (Column("unique_participant_identifier", "bigint", (ID_CELL,)),),
)


def planned_tables(named_columns: DataFrame) -> list[Table]:
    """Return the participant table followed by the category tables defined by a column plan."""
    column_specs_df = named_columns.selectExpr(
        *(
            "table_name",
            "column_no",
            "column_name",
            "data_type",
            "code",
            "all_integer",
            "field_id",
        ),
        """CASE WHEN flagged THEN array_indexes WHEN array_mode = 'rows' THEN array(NULL)
                ELSE array(coalesce(array_index, 0)) END AS source_indexes""",
        "true AS eid",
        "array_max(instances) > 0 AS instance_id",
        "array_mode = 'rows' AND max_array > 0 AS array_index",
    )
    tables = [PARTICIPANT]
    for name, rows in group_by_table(
        collect_metadata(column_specs_df), "table_name"
    ).items():
        if name in (ROOT_TABLE, DICTIONARY_TABLE):
            raise ValueError(
                f"A category takes the name of the table {name}; rename or exclude it."
            )
        keys = tuple(key for key in KEY_TYPES if any(row[key] for row in rows))
        tables.append(Table(name, keys, tuple(map(_planned_column, rows))))
    return tables


def declared_tables(staged_columns: DataFrame) -> list[Table]:
    """Return the target tables for staged rows, each with all three key columns."""
    return [
        Table(name, tuple(KEY_TYPES), tuple(map(_declared_column, rows)))
        for name, rows in group_by_table(
            collect_metadata(staged_columns), "target_table"
        ).items()
    ]


def get_table(name: str, tables: Sequence[Table]) -> Table:
    for table in tables:
        if table.name == name:
            return table
    raise ValueError(
        f"There is no table {name}, only {', '.join(table.name for table in tables)}."
    )


def describe_schemas(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """Return one row per table and column, with its one-based ``ordinal``."""
    return local_frame(
        spark,
        [
            (
                table_name,
                ordinal,
                field.name,
                field.dataType.simpleString(),
                not field.nullable,
            )
            for table_name, schema in schemas.items()
            for ordinal, field in enumerate(schema, 1)
        ],
        "table_name string, ordinal int, column_name string, data_type string, required boolean",
    )


def group_by_table(rows: Sequence[Row], table_column: str) -> dict[str, list[Row]]:
    """Group column metadata rows by table, sorted by ``column_no``."""
    rows_by_table = defaultdict(list)
    for row in sorted(rows, key=attrgetter(table_column, "column_no")):
        rows_by_table[row[table_column]].append(row)
    return rows_by_table


def _planned_column(row: Row) -> Column:
    cells = tuple(Cell(row.field_id, array_index=index) for index in row.source_indexes)
    if row.code is None:
        return Column(row.column_name, row.data_type, cells)
    return Column(
        row.column_name,
        "int",
        cells,
        code=int(row.code) if row.all_integer else row.code,
    )


def _declared_column(row: Row) -> Column:
    varchar_match = re.fullmatch(r"VARCHAR\(([0-9]{1,18})\)", row.sql_type)
    data_type = SQL_TYPES.get(row.sql_type, "string")
    return Column(
        row.target_column,
        data_type,
        (row.column_no,),
        max_length=int(varchar_match[1]) if varchar_match else None,
    )
