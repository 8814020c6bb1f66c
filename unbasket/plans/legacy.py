"""Reproduce the legacy loader's table plan, whose rules differ from the current ones in a few places."""

from collections.abc import Container, Iterator, Sequence
from functools import cached_property
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from unbasket.functions.values import trim_padding
from unbasket.operators.lookups import collect_metadata
from unbasket.plans.columns import plan_columns, propose_names
from unbasket.plans.documentation import (
    DATE,
    IS_CHOICE,
    IS_NUMBER,
    TIME,
    coding_rows,
    order_codes,
)
from unbasket.plans.fields import number_columns
from unbasket.plans.layouts import choose_layouts, name_tables
from unbasket.plans.metadata import Metadata
from unbasket.plans.tables import (
    ID_CELL,
    PARTICIPANT,
    ROOT_TABLE,
    Cell,
    Column,
    group_by_table,
)
from unbasket.sources import lists

# Why the legacy loader dropped a cell, or null if it didn't. Requires the field metadata and ``with_table_traits``.
LOSS_REASON_SQL = """CASE WHEN layout = 'mixed' THEN 'mixed_layout'
               WHEN layout = 'column_table' OR flagged OR array_index = 0 THEN NULL
               WHEN has_flags THEN 'beside_flags'
               WHEN NOT mixed_sizes THEN 'equal_sizes'
               WHEN array_index = last_index THEN 'last_index' END"""


def with_table_traits(fields: DataFrame) -> DataFrame:
    """Add to each field the table-level properties that determined the legacy loader's layout."""
    table_window = "OVER (PARTITION BY table_name)"
    return fields.selectExpr(
        "*",
        f"bool_or(flagged) {table_window} AS has_flags",
        f"max(array_max(instances)) {table_window} > 0 AS has_instances",
        f"max(max_array) {table_window} AS last_index",
        f"min(max_array) {table_window} < max(max_array) {table_window} AS mixed_sizes",
    )


class LegacyMetadata(Metadata):
    """The table plan under the legacy rules. Each override documents how the legacy behaviour differs."""

    @cached_property
    def codings(self) -> DataFrame:
        """Non-selectable codes keep a trailing space, so their whole code list is treated as strings."""
        return self.settle(order_codes(coding_rows(self.pages), "code_text"))

    @cached_property
    def layouts(self) -> DataFrame:
        """Right-padded layouts are ignored, upper-case exclusions take precedence, and duplicate names share a file."""
        settings = lists.settings(self.config, "table_settings").where("NOT padded")
        excluded_df = settings.where("lower(value) = 'exclude' AND key = upper(key)")
        names_df = name_tables(self.categories)
        file_layouts_df = choose_layouts(
            names_df.selectExpr("category_id", "natural_name AS table_name"), settings
        )
        return self.settle(
            file_layouts_df.join(
                excluded_df.selectExpr("lower(key) AS table_name"),
                "table_name",
                "left_anti",
            )
            .selectExpr("category_id", "table_name AS file_name", "layout")
            .join(names_df.selectExpr("category_id", "table_name"), "category_id")
        )

    @cached_property
    def fields(self) -> DataFrame:
        """Uncoded choice fields are also flagged, producing no columns, and flags don't force arrays to be pivoted."""
        fields = self.typed_fields.drop("flagged").selectExpr(
            "*",
            f"{IS_CHOICE} AND layout != 'ignore_multi' AS flagged",
            "IF(layout IN ('column_table', 'mixed'), 'columns', 'rows') AS array_mode",
        )
        file_names_df = self.layouts.selectExpr("table_name", "file_name")
        return self.settle(
            with_table_traits(number_columns(fields)).join(file_names_df, "table_name")
        )

    @cached_property
    def columns(self) -> DataFrame:
        """Names that are empty or still collide after numbering are left unchanged."""
        planned_df = plan_columns(self.fields.where("width > 0"), self.codings)
        return self.settle(propose_names(planned_df, self.reserved))


class LineFormat(NamedTuple):
    """The format of one line that a record can produce in an output file.

    A column's data type encodes its output format: ``bare`` or ``quoted``, followed by ``_text`` or ``_date``.
    The ``unprinted`` cells belong to uncoded choice fields: they can trigger the line but are never written.
    """

    file_name: str
    keys: tuple[str, ...]
    instance_id: int
    array_index: int
    columns: tuple[Column, ...]
    unprinted: tuple[Cell, ...] = ()


def plan_files(
    metadata: LegacyMetadata, known_cells: Container[Cell]
) -> tuple[dict[str, list[str]], list[LineFormat]]:
    """Return each file's header and all line formats. If tables share a file, the last one supplies the header."""
    is_unquoted = f"{IS_NUMBER} OR coding_id IS NOT NULL AND (all_integer OR NOT coded)"
    style_expr = f"concat(IF({is_unquoted}, 'bare', 'quoted'), IF(value_type IN ({DATE}, {TIME}), '_date', '_text'))"
    column_specs_df = metadata.columns.selectExpr(
        *(
            "table_name",
            "column_no",
            "field_id",
            "array_index",
            "array_indexes",
            "all_integer",
        ),
        f"{trim_padding('column_name')} AS name",
        f"{trim_padding('code')} AS code",
        f"{style_expr} AS style",
    )
    columns_by_table = group_by_table(collect_metadata(column_specs_df), "table_name")
    fields_by_table = group_by_table(
        collect_metadata(
            metadata.fields.withColumnRenamed("first_column", "column_no")
        ),
        "table_name",
    )

    headers = {ROOT_TABLE: PARTICIPANT.schema.names}
    formats = [
        LineFormat(
            ROOT_TABLE, PARTICIPANT.keys, 0, 0, (Column("", "bare_text", (ID_CELL,)),)
        )
    ]
    for fields in sorted(
        fields_by_table.values(), key=lambda fields: fields[0].category_id
    ):
        table = fields[0]
        headers[table.file_name] = [
            *_keys(table),
            *(column.name for column in columns_by_table[table.table_name]),
        ]
        if table.layout != "mixed":
            formats += _line_formats(
                fields, columns_by_table[table.table_name], known_cells
            )
    return headers, formats


def _keys(table: Row) -> tuple[str, ...]:
    has_array_key = (
        table.array_mode == "rows" and table.last_index > 0 and not table.has_flags
    )
    key_required = {
        "eid": True,
        "instance_id": table.has_instances,
        "array_index": has_array_key,
    }
    return tuple(key for key in key_required if key_required[key])


def _line_formats(
    fields: Sequence[Row], columns: Sequence[Row], known_cells: Container[Cell]
) -> Iterator[LineFormat]:
    """Yield a table's line formats.

    Arrays are exploded into rows only if their sizes differ, and the last index is dropped.
    Column tables skip cells that don't exist for an instance.
    """
    table, keys = fields[0], _keys(fields[0])
    indexes = {0}
    if "array_index" in keys and table.mixed_sizes:
        indexes = {index for field in fields for index in field.array_indexes} - {
            table.last_index
        }

    def get_array_cells(field: Row, instance_id: int) -> tuple[Cell, ...]:
        return tuple(
            Cell(field.field_id, instance_id, index) for index in field.array_indexes
        )

    for instance_id, row_index in product(
        sorted({instance for field in fields for instance in field.instances}), indexes
    ):
        output_columns = []
        for column in columns:
            cell = Cell(column.field_id, instance_id, column.array_index or row_index)
            if column.code is not None:
                code = int(column.code) if column.all_integer else column.code
                output_columns.append(
                    Column(
                        column.name, "int", get_array_cells(column, instance_id), code
                    )
                )
            elif table.array_mode == "rows" or cell in known_cells:
                output_columns.append(Column(column.name, column.style, (cell,)))
        omitted_cells = tuple(
            cell
            for field in fields
            if field.width == 0
            for cell in get_array_cells(field, instance_id)
        )
        if output_columns:
            yield LineFormat(
                table.file_name,
                keys,
                instance_id,
                row_index,
                tuple(output_columns),
                omitted_cells,
            )
