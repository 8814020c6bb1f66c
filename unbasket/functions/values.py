"""Strict parsing of strings into typed values.

Spark's casts accept values that are invalid in study files (``NaN``, ``3d``, a bare year as a date), so
each cast is guarded by a format check. Results don't depend on the session's time zone or ANSI mode.
All functions take and return SQL expressions.
"""

from unbasket.functions.sql import literal

NUMERIC_TYPES = ("int", "bigint", "double")

# Maps SQL type names to Spark types. Any other name is treated as a string type.
SQL_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "NUMERIC": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TEXT": "string",
}

_TRIM_CHARS = literal("".join(map(chr, range(0x21))))
_PADDING = r"[\x00-\x20]*+"
_INTEGER = r"[+-]?+[0-9]++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    "double": r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+",
    "int": _INTEGER,
    "date": _DATE,
    "timestamp": _DATE + _TIME,
    "bigint": _INTEGER,
}

# Integer IDs for the types that require validation.
TYPE_IDS = {data_type: type_id for type_id, data_type in enumerate(_TYPE_PATTERNS)}

# Common formats that cover nearly all values. A match is known to be valid without attempting a cast.
_FAST_PATH_DATE = r"[12][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
FAST_PATH_PATTERNS = {
    "double": r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+",
    "int": r"-?+[0-9]{1,9}+",
    "date": _FAST_PATH_DATE,
    "timestamp": _FAST_PATH_DATE + _TIME,
    "bigint": r"-?+[0-9]{1,18}+",
}


def trim_padding(text: str) -> str:
    """Strip leading and trailing spaces and control characters."""
    return f"btrim({text}, {_TRIM_CHARS})"


def normalize_code(text: str) -> str:
    """Trim and upper-case a clinical code, returning null if the result is empty."""
    return f"nullif(upper({trim_padding(text)}), '')"


def integer(text: str, data_type: str = "bigint") -> str:
    """Parse an unpadded, optionally signed integer, returning null if it is malformed or out of range."""
    return rf"IF({text} RLIKE r'\A{_INTEGER}\z', try_cast({text} AS {data_type}), NULL)"


def is_castable(text: str, data_type: str) -> str:
    """Check whether the text, ignoring padding, is valid for the given numeric, date or timestamp type."""
    if data_type == "double":
        is_finite = f"abs(try_cast({text} AS double)) < double('inf')"
        return rf"({text} RLIKE r'\A{FAST_PATH_PATTERNS[data_type]}\z' OR {_matches_type_pattern(text, data_type)} AND {is_finite})"
    in_range = f"try_cast({text} AS {'date' if data_type == 'timestamp' else data_type}) IS NOT NULL"
    return f"({_matches_type_pattern(text, data_type)} AND {in_range})"


def is_castable_by_type_id(text: str, type_id_expr: str) -> str:
    """Apply :func:`is_castable` with a per-row type. Integer IDs are much faster to compare than type names."""
    cases = " ".join(
        f"WHEN {type_id} THEN {is_castable(text, data_type)}"
        for data_type, type_id in TYPE_IDS.items()
    )
    return f"CASE {type_id_expr} {cases} ELSE true END"


def read_as(text: str, data_type: str, checked: bool = False) -> str:
    """Cast the text to ``data_type``, returning null if it is empty or invalid. Timestamps are parsed as UTC.

    Set ``checked`` to skip the format check when the text is already known to be empty or valid.
    """
    if data_type == "string":
        return f"nullif({text}, '')"
    value = f"concat({trim_padding(text)}, 'Z')" if data_type == "timestamp" else text
    guard = (
        is_castable(text, data_type)
        if data_type == "double"
        else _matches_type_pattern(text, data_type)
    )
    if checked:
        guard = f"{text} != ''"
    return f"IF({guard}, try_cast({value} AS {data_type}), NULL)"


def count_filled(array_expr: str) -> str:
    """Count the array elements that are neither null nor empty."""
    return f"coalesce(array_size(filter({array_expr}, text -> text != '')), 0)"


def mean_ignoring_nulls(expressions: list[str]) -> str:
    """Return the mean of the non-null expressions, or null if all are null."""
    total = " + ".join(
        ["0D", *(f"coalesce({expression}, 0)" for expression in expressions)]
    )
    count = " + ".join(
        ["0", *(f"int({expression} IS NOT NULL)" for expression in expressions)]
    )
    return f"try_divide({total}, {count})"


def _matches_type_pattern(text: str, data_type: str) -> str:
    return rf"{text} RLIKE r'\A{_PADDING}{_TYPE_PATTERNS[data_type]}{_PADDING}\z'"
