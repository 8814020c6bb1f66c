"""Parse the study's basket documentation: field catalogue, dictionary, code lists and categories."""

from pyspark.sql import DataFrame

from unbasket.functions.names import column_code_parts
from unbasket.functions.sql import eval_once
from unbasket.functions.values import integer, read_as, trim_padding
from unbasket.operators.versions import latest
from unbasket.sources.pages import extract_list_items, extract_table_rows

# The catalogue's value types.
WHOLE_NUMBER = 11
SINGLE_CHOICE = 21
MULTIPLE_CHOICE = 22
CONTINUOUS = 31
TEXT, DATE, TIME, COMPOUND = 41, 51, 61, 101
VALUE_TYPES = (
    WHOLE_NUMBER,
    SINGLE_CHOICE,
    MULTIPLE_CHOICE,
    CONTINUOUS,
    TEXT,
    DATE,
    TIME,
    COMPOUND,
)
IS_CHOICE = f"value_type IN ({SINGLE_CHOICE}, {MULTIPLE_CHOICE})"
IS_NUMBER = f"value_type IN ({WHOLE_NUMBER}, {CONTINUOUS})"

CELL_ADDRESS = ["field_id", "instance_id", "array_index"]

# Catalogue column name -> (position in the line, parser type).
CATALOGUE_CELLS = {
    "field_id": (0, "integer"),
    "title": (1, "text"),
    "value_type": (5, "integer"),
    "base_type": (6, "integer"),
    "item_type": (7, "integer"),
    "units": (12, "optional"),
    "category_id": (13, "integer"),
    "coding_id": (14, "integer"),
    "notes": (20, "optional"),
    "item_count": (24, "integer"),
    "display_order": (25, "decimal"),
}
_CELL_READERS = {
    "integer": integer,
    "decimal": lambda cell: read_as(cell, "double"),
    "optional": lambda cell: read_as(cell, "string"),
    "text": lambda cell: cell,
}
_IS_VALID_LINE = " AND ".join(
    f"{name} IS NOT NULL"
    for name, (_, kind) in CATALOGUE_CELLS.items()
    if kind in ("integer", "decimal")
)
_READING_ORDER = ["page_id", "place"]


def read_catalogue(field_lines: DataFrame) -> DataFrame:
    """Return one typed row per field, parsed from its last valid line."""
    latest_df = latest(
        _catalogue_lines(field_lines).where(_IS_VALID_LINE), ["field_id"], ["line_no"]
    )
    coding_id_expr = "IF(coding_id > 0, coding_id, NULL) AS coding_id"
    return latest_df.selectExpr(
        *(coding_id_expr if name == "coding_id" else name for name in CATALOGUE_CELLS)
    )


def invalid_catalogue_lines(field_lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` of each line with missing columns or an invalid number."""
    return (
        _catalogue_lines(field_lines).where(f"NOT ({_IS_VALID_LINE})").select("line_no")
    )


def read_dictionary(meta_pages: DataFrame) -> DataFrame:
    """Return the ``csv_position`` of each field, instance and array index, keeping the last of any duplicates."""
    entries_df = (
        extract_table_rows(meta_pages.where("page_kind = 'dictionary'"))
        .where("size(cells) >= 3")
        .selectExpr(
            *column_code_parts("get(cells, 1)"),
            f"{integer('get(cells, 0)', 'int')} AS csv_position",
            *_READING_ORDER,
        )
        .where("field_id IS NOT NULL AND csv_position > 0")
    )
    return latest(entries_df, CELL_ADDRESS, _READING_ORDER).drop(*_READING_ORDER)


def coding_rows(meta_pages: DataFrame) -> DataFrame:
    """Extract all code list rows, keeping ``code_text`` verbatim except for the "(not selectable)" marker."""
    coding_id_expr = integer(r"regexp_extract(summary, r'\A\S++ (\S++)\z', 1)")
    return (
        extract_table_rows(meta_pages.where("page_kind = 'codings'"))
        .where(f"size(cells) >= 3 AND {coding_id_expr} IS NOT NULL")
        .selectExpr(
            f"{coding_id_expr} AS coding_id",
            "replace(get(cells, 1), '(not selectable)', '') AS code_text",
            "get(cells, 2) AS meaning",
            "nullif(get(cells, 3), '') AS parent_code",
            *_READING_ORDER,
        )
    )


def order_codes(df: DataFrame, code_expr: str) -> DataFrame:
    """Deduplicate each coding's codes and rank them: numerically if all are integers, otherwise lexicographically."""
    int_expr = integer(code_expr, "int")
    entries_df = df.selectExpr(
        "*",
        f"coalesce(string({int_expr}), {code_expr}) AS code",
        f"{int_expr} AS number",
    )
    return (
        latest(entries_df, ["coding_id", "code"], _READING_ORDER)
        .selectExpr(
            "*",
            "bool_and(number IS NOT NULL) OVER (PARTITION BY coding_id) AS all_integer",
        )
        .selectExpr(
            "coding_id",
            "code",
            "meaning",
            "parent_code",
            "all_integer",
            """row_number() OVER (PARTITION BY coding_id ORDER BY IF(all_integer, number, 0), code)
               AS option_no""",
        )
    )


def read_codings(meta_pages: DataFrame) -> DataFrame:
    """Return the entries of all code lists, with integer codes normalised to plain decimal."""
    return order_codes(coding_rows(meta_pages), trim_padding("code_text"))


def read_categories(meta_pages: DataFrame) -> DataFrame:
    """Return one row per category with its parent, depth and path, keeping the last of any duplicates."""
    items_df = extract_list_items(meta_pages.where("page_kind = 'categories'"))
    return latest(items_df, ["item_id"], _READING_ORDER).selectExpr(
        "item_id AS category_id",
        "element_at(labels, -1) AS label",
        "parent_id",
        "size(labels) - 1 AS depth",
        "array_join(labels, ' --> ') AS path",
    )


def _catalogue_lines(field_lines: DataFrame) -> DataFrame:
    cells_expr = eval_once(r"split(line_text, '\t')")
    columns_sql = ", ".join(
        f"{_CELL_READERS[kind](f'get(cells, {position})')} AS {name}"
        for name, (position, kind) in CATALOGUE_CELLS.items()
    )
    return (
        field_lines.where("line_no != 1")
        .selectExpr("line_no", f"{cells_expr} AS cells")
        .selectExpr("line_no", f"inline(array(struct({columns_sql})))")
    )
