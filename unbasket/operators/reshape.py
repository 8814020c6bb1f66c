"""Build a typed table directly from a basket, using a list of column definitions.

A record contains all of a participant's visits and repeats, so every layout is a projection of that single row.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from unbasket.functions.sql import eval_all_once
from unbasket.operators.basket import Basket, unbound_keys
from unbasket.operators.text_rows import cast_to_table_schema
from unbasket.plans.tables import ID_CELL, Cell, Column, Table


@dataclass(frozen=True)
class Flags:
    """One 0/1 indicator column per named code, set if any cell of the field at the row's instance contains it."""

    field_id: int
    codes: Mapping[str, int] | Mapping[str, str]


def repeat_column(
    name: str, data_type: str, field_id: int, instance_id: int | None = None
) -> Column:
    """Define a column for the field's value at the row's array index. The instance defaults to the row's."""
    return Column(name, data_type, (Cell(field_id, instance_id),))


def visit_column(
    name: str, data_type: str, field_id: int, array_index: int = 0
) -> Column:
    """Define a column for the field's value at the row's instance."""
    return Column(name, data_type, (Cell(field_id, array_index=array_index),))


def baseline_column(
    name: str, data_type: str, field_id: int, array_index: int = 0
) -> Column:
    """Define a column for the field's value at the first visit."""
    return Column(name, data_type, (Cell(field_id, 0, array_index),))


def pivot_repeats(
    prefix: str, data_type: str, field_id: int, array_indexes: Iterable[int]
) -> list[Column]:
    """Define a ``<prefix>_<array index>`` column for each of the field's repeats at the row's instance."""
    return [
        visit_column(f"{prefix}_{index}", data_type, field_id, index)
        for index in array_indexes
    ]


def read_values(basket: Basket, columns: Sequence[Column]) -> DataFrame:
    """Return ``eid``, the unbound keys and the typed values of every current record, even if all values are null."""
    df = _build_from_columns(basket, columns, also_counting=[ID_CELL])
    value_cols = [column.name for column in columns]
    return df.selectExpr(
        *(key for key in df.columns if key not in value_cols), eval_all_once(value_cols)
    )


def build_table(
    basket: Basket, definitions: Sequence[Column | Flags], whole_fields: bool = False
) -> DataFrame:
    """Build a table with a row wherever any source cell is non-empty, even if its value is invalid for the column.

    With ``whole_fields``, a repeat that is not mapped to a column also produces a row.
    """
    columns = []
    for definition in definitions:
        if isinstance(definition, Flags):
            cells = _repeat_cells(basket, definition.field_id)
            columns += [
                Column(name, "int", cells, code)
                for name, code in definition.codes.items()
            ]
        else:
            columns.append(definition)
    field_ids = dict.fromkeys(
        column.sources[0].field_id for column in columns if whole_fields
    )
    return _build_from_columns(
        basket,
        columns,
        also_counting=[
            cell for field_id in field_ids for cell in _repeat_cells(basket, field_id)
        ],
    )


def _repeat_cells(basket: Basket, field_id: int) -> tuple[Cell, ...]:
    return tuple(
        Cell(field_id, array_index=index)
        for index in basket.array_indexes(field_id) or [0]
    )


def _build_from_columns(
    basket: Basket, columns: Sequence[Column], also_counting: Sequence[Cell]
) -> DataFrame:
    """Build a table from ``columns``. Non-empty cells in ``also_counting`` produce a row even if no column uses them."""
    source_cells = {cell for column in columns for cell in column.sources}
    table = Table("table", ("eid", *unbound_keys(source_cells)), tuple(columns))
    placeholder_columns = tuple(
        Column("", "string", (cell,))
        for cell in also_counting
        if cell not in source_cells
    )
    return cast_to_table_schema(
        basket.text_rows(
            [Table(table.name, table.keys, table.columns + placeholder_columns)]
        ),
        table,
    )
