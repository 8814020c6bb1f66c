"""Generate the DDL script for an external database, annotated with the study's source fields and categories."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from unbasket.functions.values import SQL_TYPES
from unbasket.operators.lookups import collect_metadata, local_frame
from unbasket.plans.columns import MAX_CODE_LENGTH, MAX_MEANING_LENGTH
from unbasket.plans.documentation import IS_CHOICE
from unbasket.plans.layouts import name_tables
from unbasket.plans.metadata import Metadata
from unbasket.plans.tables import DICTIONARY_TABLE, ROOT_TABLE, SEQUENCE_KEY, Table
from unbasket.sinks.sql_scripts import in_quotes, quoted_name
from unbasket.storage import archive_existing

# Constraint and sequence names use a prefix of the table name to stay within the 63-character identifier limit.
NAME_STEM_LENGTH, MAX_WHOLE_STEM_LENGTH = 54, 56
FOREIGN_KEY_SUFFIX = "_F_K1"
SEQUENCE_SUFFIX = "_SEQ"

SHORT_TEXT = "VARCHAR(65)"

# (name, SQL type, required) for each column of the code dictionary.
DICTIONARY_COLUMNS = (
    ("table_name", SHORT_TEXT, True),
    ("column_name", SHORT_TEXT, True),
    ("integer_code", "INTEGER", False),
    ("string_code", f"VARCHAR({MAX_CODE_LENGTH})", False),
    ("meaning", f"VARCHAR({MAX_MEANING_LENGTH})", True),
)

DECLARED_SCHEMA = """table_name string, ordinal int, column_name string, sql_type string, required boolean,
                     field_id bigint, category_path string, foreign_key string, sequence_name string"""

_TYPE_NAMES = {data_type: name for name, data_type in SQL_TYPES.items()}


class DeclaredColumn(NamedTuple):
    """A column definition in the DDL script."""

    table_name: str
    ordinal: int
    column_name: str
    sql_type: str
    required: bool
    field_id: int | None = None
    category_path: str | None = None
    foreign_key: str | None = None
    sequence_name: str | None = None


def declare_columns(metadata: Metadata, sequence_keys: bool) -> list[DeclaredColumn]:
    """Return column definitions for the participant table, category tables and code dictionary, in that order."""
    fields = metadata.columns.selectExpr(
        "field_id", "category_id", f"{IS_CHOICE} AND override IS NULL AS holds_codes"
    )
    categories = name_tables(metadata.categories).join(
        metadata.categories, "category_id"
    )
    field_details = fields.distinct().join(
        categories.select("category_id", "renamed", "path"), "category_id"
    )
    fields_by_id = {
        row.field_id: row for row in collect_metadata(metadata.settle(field_details))
    }

    def declare_table_columns(table: Table) -> Iterator[DeclaredColumn]:
        table_fields = [
            fields_by_id.get(column.sources[0].field_id) for column in table.columns
        ]
        path, suffix = (
            (
                table_fields[0].path,
                table_fields[0].category_id if table_fields[0].renamed else "",
            )
            if table_fields[0]
            else (None, "")
        )
        stem = table.name[:NAME_STEM_LENGTH].upper()
        if sequence_keys:
            name = (
                table.name.upper() if len(table.name) <= MAX_WHOLE_STEM_LENGTH else stem
            )
            sequence = f"{name}{SEQUENCE_SUFFIX}{suffix}"
            yield DeclaredColumn(
                table.name,
                0,
                SEQUENCE_KEY,
                "BIGINT",
                True,
                category_path=path,
                sequence_name=sequence,
            )
        for ordinal, (column, field) in enumerate(
            zip(table.schema, [None] * len(table.keys) + table_fields), 1
        ):
            sql_type = _TYPE_NAMES[column.dataType.simpleString()]
            yield DeclaredColumn(
                table.name,
                ordinal,
                column.name,
                SHORT_TEXT if sql_type == "TEXT" and field.holds_codes else sql_type,
                required=not column.nullable,
                field_id=field and field.field_id,
                category_path=path,
                foreign_key=(
                    f"{stem}{FOREIGN_KEY_SUFFIX}{suffix}"
                    if path and column.name == "eid"
                    else None
                ),
            )

    dictionary = (
        DeclaredColumn(DICTIONARY_TABLE, ordinal, *column)
        for ordinal, column in enumerate(DICTIONARY_COLUMNS, 1)
    )
    return [
        *(
            column
            for table in metadata.tables
            for column in declare_table_columns(table)
        ),
        *dictionary,
    ]


def write_schema_script(
    columns: Sequence[DeclaredColumn], dictionary: DataFrame, folder: str
) -> None:
    """Write a single script that drops and recreates the tables and populates the code dictionary, skipping oversized rows."""
    tables = [
        list(table_columns)
        for _, table_columns in groupby(columns, attrgetter("table_name"))
    ]
    statements = [
        f"DROP TABLE IF EXISTS {quoted_name(table[0].table_name)};"
        for table in reversed(tables)
    ]
    statements += map(_create_table_sql, tables)
    spark = dictionary.sparkSession
    values = ", ".join(_sql_value(*column[:2]) for column in DICTIONARY_COLUMNS)
    insert_expr = f"concat('INSERT INTO {DICTIONARY_TABLE} VALUES (', concat_ws(', ', {values}), ');') AS statement"
    inserts_df = dictionary.where("NOT too_long").selectExpr(
        "field_id", "option_no", insert_expr
    )
    ddl_df = local_frame(
        spark,
        [(None, None, "\n".join(statements))],
        inserts_df.schema.toNullable().toDDL(),
    )
    script_df = (
        ddl_df.union(inserts_df)
        .repartition(1)
        .sortWithinPartitions("field_id", "option_no")
    )
    script_df.select("statement").write.text(archive_existing(spark, folder))


def _create_table_sql(columns: Sequence[DeclaredColumn]) -> str:
    first_column = columns[0]
    lines = [
        "",
        f"-- {' '.join((first_column.category_path or first_column.table_name).split())}",
    ]
    constraints = []
    if sequence := first_column.sequence_name and quoted_name(
        first_column.sequence_name
    ):
        lines += [
            f"DROP SEQUENCE IF EXISTS {sequence};",
            f"CREATE SEQUENCE {sequence} START 1;",
        ]
        constraints.append(f'PRIMARY KEY ("{SEQUENCE_KEY}")')
    if first_column.table_name == ROOT_TABLE:
        constraints.append('UNIQUE ("eid")')
    for name in filter(None, map(attrgetter("foreign_key"), columns)):
        constraints.append(
            f'CONSTRAINT {quoted_name(name)} FOREIGN KEY ("eid") REFERENCES "{ROOT_TABLE}" ("eid")'
        )

    lines.append(f"CREATE TABLE {quoted_name(first_column.table_name)} (")
    for column in columns:
        line = f"  {quoted_name(column.column_name)} {column.sql_type}{' NOT NULL' if column.required else ''}"
        line += (
            f""" DEFAULT nextval('{sequence.replace("'", "''")}')"""
            if column.sequence_name
            else ""
        )
        line += "," if constraints or column is not columns[-1] else ""
        lines.append(
            line if column.field_id is None else f"{line} -- field {column.field_id}"
        )
    if constraints:
        lines.append(",\n".join(f"  {constraint}" for constraint in constraints))
    return "\n".join([*lines, ");"])


def _sql_value(name: str, sql_type: str) -> str:
    return f"coalesce({f'string({name})' if sql_type == 'INTEGER' else in_quotes(name)}, 'null')"
