"""Cast and validate text rows, from a basket or from staging, against their target table schemas."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.sql import eval_all_once, literal, map_lookup, eval_once
from unbasket.functions.values import (
    TYPE_IDS,
    FAST_PATH_PATTERNS,
    is_castable,
    is_castable_by_type_id,
    integer,
    read_as,
    trim_padding,
)
from unbasket.operators.lookups import join_lookup, local_frame
from unbasket.plans.tables import INTEGER_CODE, TEXT_CODE, Cell, Column, Table

# Whether a non-empty ``text`` at index ``place`` passes its type and length checks. Requires ``with_column_metadata``.
_IS_VALID_VALUE = f"""({is_castable_by_type_id("text", "get(type_nos, place)")}
             AND coalesce(get(max_lengths, place) >= length(text), true))"""

# The indexes of the non-empty ``cell_values`` that fail those checks.
INVALID_POSITIONS = f"array_compact(transform(cell_values, (text, place) -> IF(text != '' AND NOT {_IS_VALID_VALUE}, place, NULL)))"

# For each data type, an expression that returns ``text`` if it is castable and null otherwise.
VALID_TEXT_EXPRS = {
    "string": "text",
    **{name: f"IF({is_castable('text', name)}, text, NULL)" for name in TYPE_IDS},
}

_FAST_PATH_MAX_LENGTH = 1_000_000

# Spark generates one method per projection. With more tables' patterns, it gets too large for the JVM to optimise.
_TABLES_PER_STEP = 10


def cast_to_table_schema(
    df: DataFrame, table: Table, *extra_cols: str, checked: bool = False
) -> DataFrame:
    """Cast one table's text rows to its schema and append ``extra_cols``.

    Set ``checked`` if every value is already known to be empty or valid.
    """

    def source_exprs(column: Column) -> list[str]:
        return [
            f"get(cell_values, {table.places[source]})" for source in column.sources
        ]

    # Parse each field's answers once and reuse them across its flag columns.
    flag_by_sources = {
        column.sources: column for column in table.columns if column.is_flag
    }
    answer_cols = {sources: f"answers_{i}" for i, sources in enumerate(flag_by_sources)}
    if flag_by_sources:
        code_exprs = (
            ", ".join(_code(expr, flag.source_type) for expr in source_exprs(flag))
            for flag in flag_by_sources.values()
        )
        array_exprs = (
            f"array({elements}) AS {name}"
            for name, elements in zip(answer_cols.values(), code_exprs)
        )
        df = df.selectExpr(*table.keys, *extra_cols, "cell_values", *array_exprs)

    def column_expr(column: Column) -> str:
        if column.is_flag:
            return f"IF(array_contains({answer_cols[column.sources]}, {literal(column.code)}), 1, 0)"
        (text_expr,) = source_exprs(column)
        cast_expr = read_as(text_expr, column.data_type, checked)
        return (
            cast_expr
            if column.max_length is None
            else f"IF(length({text_expr}) > {column.max_length}, NULL, {cast_expr})"
        )

    value_exprs = (
        f"{column_expr(column)} AS column_{i}" for i, column in enumerate(table.columns)
    )
    return df.selectExpr(*table.keys, *value_exprs, *extra_cols).toDF(
        *table.schema.names, *extra_cols
    )


def with_column_metadata(
    df: DataFrame, tables: Sequence[Table], how: str = "inner"
) -> DataFrame:
    """Add the arrays ``sources``, ``type_nos`` and ``max_lengths``, which describe a row's ``cell_values``."""

    def build_metadata_row(table: Table) -> tuple:
        columns = table.sources.values()
        sources = [
            (
                column.name,
                column.source_type,
                source if isinstance(source, Cell) else None,
            )
            for source, column in table.sources.items()
        ]
        type_ids = [TYPE_IDS.get(column.source_type) for column in columns]
        return table.name, sources, type_ids, [column.max_length for column in columns]

    cell_type = "struct<field_id bigint, instance_id int, array_index int>"
    schema = f"""target_table string, sources array<struct<column_name string, data_type string, cell {cell_type}>>,
                 type_nos array<int>, max_lengths array<bigint>"""
    metadata_df = local_frame(df.sparkSession, map(build_metadata_row, tables), schema)
    return join_lookup(df, metadata_df, ["target_table"], how)


def filter_suspect_rows(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the rows that fail the fast-path check and may be invalid for their target table."""
    return flag_suspect_rows(df, tables).where("is_doubtful").drop("is_doubtful")


def flag_suspect_rows(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add ``is_doubtful``, which is false only for rows known to be valid for their target table.

    One fast-path regex per table validates a whole row of commonly formatted values, so few need per-value checks.
    Values are joined with a control character; a value containing that delimiter only marks its row as suspect.
    """

    def fast_path_pattern(column: Column) -> str:
        if column.source_type in FAST_PATH_PATTERNS:
            return f"(?:{FAST_PATH_PATTERNS[column.source_type]})?+"
        max_length = (
            _FAST_PATH_MAX_LENGTH
            if column.max_length is None
            else min(column.max_length, _FAST_PATH_MAX_LENGTH)
        )
        return rf"[^\x1f]{{0,{max_length}}}+"

    def fast_path_predicate(table: Table) -> str:
        pattern = r"\x1f".join(map(fast_path_pattern, table.sources.values()))
        return rf"array_size(cell_values) <=> {len(table.sources)} AND joined RLIKE r'\A{pattern}\z'"

    table_no_expr = map_lookup(
        "target_table", {table.name: i for i, table in enumerate(tables)}
    )
    helper_exprs = [
        f"{table_no_expr} AS table_no",
        "array_join(cell_values, chr(31), '') AS joined",
        "false AS is_usual",
    ]
    flagged_df = df.selectExpr("*", eval_all_once(helper_exprs))
    for batch in batched(enumerate(tables), _TABLES_PER_STEP):
        when_clauses = " ".join(
            f"WHEN table_no = {i} THEN {fast_path_predicate(table)}"
            for i, table in batch
        )
        match_expr = eval_once(f"CASE {when_clauses} ELSE is_usual END")
        flagged_df = flagged_df.selectExpr(
            *df.columns, "table_no", "joined", f"{match_expr} AS is_usual"
        )
    return flagged_df.selectExpr(*df.columns, "NOT is_usual AS is_doubtful")


def find_invalid_values(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return one row per invalid ``text`` that :func:`cast_to_table_schema` sets to null, with its ``source``."""
    invalid_df = with_column_metadata(
        filter_suspect_rows(df, tables), tables
    ).selectExpr("*", f"explode({INVALID_POSITIONS}) AS place")
    return invalid_df.selectExpr(
        *df.columns, "cell_values[place] AS text", "sources[place] AS source"
    )


def align_cells_to_columns(
    df: DataFrame,
    tables: Sequence[Table],
    parse_exprs: Mapping[str, str] = VALID_TEXT_EXPRS,
) -> DataFrame:
    """Replace a basket's ``cell_values`` with one string per output column, using a single plan for all tables.

    Flag columns yield 0 or 1. For other columns, ``parse_exprs`` maps the data type to a SQL expression over ``text``.
    """
    parse_exprs = {
        **parse_exprs,
        **{
            code_type: f"string({_code('text', code_type)})"
            for code_type in (INTEGER_CODE, TEXT_CODE)
        },
    }
    parser_ids = {source_type: i for i, source_type in enumerate(parse_exprs)}

    def build_metadata_row(table: Table) -> tuple:
        return (
            table.name,
            [parser_ids[column.source_type] for column in table.sources.values()],
            [table.places[column.sources[0]] for column in table.columns],
            [len(column.sources) for column in table.columns],
            [str(column.code) if column.is_flag else None for column in table.columns],
        )

    schema = "target_table string, reader_nos array<int>, starts array<int>, sizes array<int>, codes array<string>"
    metadata_df = local_frame(df.sparkSession, map(build_metadata_row, tables), schema)
    when_clauses = " ".join(
        f"WHEN reader_no = {i} THEN {expr}"
        for i, expr in enumerate(parse_exprs.values())
    )
    texts_expr = f"zip_with(cell_values, reader_nos, (text, reader_no) -> CASE WHEN text IS NULL THEN NULL {when_clauses} END)"
    value_expr = """CASE WHEN code IS NULL THEN texts[starts[n]]
                    WHEN array_contains(slice(texts, starts[n] + 1, sizes[n]), code) THEN '1' ELSE '0' END"""
    return (
        join_lookup(df, metadata_df, ["target_table"])
        .selectExpr("*", f"{eval_once(texts_expr)} AS texts")
        .withColumn(
            "cell_values", F.expr(f"transform(codes, (code, n) -> {value_expr})")
        )
        .selectExpr(*df.columns)
    )


def _code(text_expr: str, source_type: str) -> str:
    """Build SQL that normalises an answer code: parse integer codes and trim text codes."""
    return (
        integer(text_expr, "int")
        if source_type == INTEGER_CODE
        else f"nullif({trim_padding(text_expr)}, '')"
    )
