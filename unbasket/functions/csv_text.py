"""SQL expression builders for strict RFC 4180 CSV, used for the few records that are parsed or serialised in full.

The bulk of a basket is read by :mod:`unbasket.sources.wide_records` instead.
All regex quantifiers are possessive, so matching takes linear time and constant stack space for any cell length.
"""

_QUOTED = r'(?:"[^"]*+")++'
_CELL_AND_COMMA = rf'(?:,|[^",\r\n]++,|{_QUOTED},)'


def is_record(record: str, width: int | None = None) -> str:
    """Check whether the text is a single well-formed record, with exactly ``width`` cells if specified."""
    quantifier = "+" if width is None else f"{{{width}}}"
    return rf"(concat({record}, ',') RLIKE r'\A{_CELL_AND_COMMA}{quantifier}+\z')"


def has_unclosed_quote(line: str) -> str:
    """Check whether the line is a partial record that ends inside a quoted cell."""
    return rf"""({line} RLIKE r'\A{_CELL_AND_COMMA}*+(?:"[^"]*+")*+"[^"]*+\z')"""


def parse_participant_id(record: str, may_be_padded: bool = False) -> str:
    """Parse the first cell as a participant ID, returning null unless it is a 64-bit integer."""
    padding = r"[\x00-\x20]*+" if may_be_padded else ""
    pattern = rf"""\A("?+){padding}([+-]?+[0-9]++){padding}\1\z"""
    digits = f"regexp_extract(substring_index({record}, ',', 1), r'{pattern}', 2)"
    return f"try_cast(nullif({digits}, '') AS bigint)"


def split_raw_cells(record: str) -> str:
    """Split a well-formed record into an array of cells, preserving quotes."""
    return f"regexp_extract_all(concat({record}, ','), r'({_QUOTED}|[^,]*+),', 1)"


def unquote_cell(raw_cell: str) -> str:
    """Unquote and unescape a cell, returning null if it is empty."""
    return f"""CASE WHEN {raw_cell} IN ('', '""') THEN NULL
                    WHEN NOT startswith({raw_cell}, '"') THEN {raw_cell}
                    ELSE replace(substr({raw_cell}, 2, length({raw_cell}) - 2), '""', '"') END"""


def quoted(text: str) -> str:
    """Format text as a CSV cell, quoting only when necessary. Null becomes an empty string."""
    return rf"""IF({text} RLIKE r'[",\r\n]', concat('"', replace({text}, '"', '""'), '"'),
                   coalesce({text}, ''))"""
