"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

import re
from collections.abc import Iterable, Mapping


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal. ``$`` is escaped too, since Spark substitutes ``${...}`` before parsing."""
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"[\\'$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"double('{value}')" if isinstance(value, float) else str(value)


def literal_list(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def map_lookup(key: str, mapping: Mapping[str, str | int]) -> str:
    """Look up the expression ``key`` in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return "NULL"
    return f"try_element_at(map({literal_list(part for item in mapping.items() for part in item)}), {key})"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, columns: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with any of ``columns``."""
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name


def eval_once(expression: str) -> str:
    """Wrap an expensive select expression so that downstream filters reuse its result instead of re-evaluating it."""
    return f"explode(array({expression}))"


def eval_all_once(named_expressions: Iterable[str]) -> str:
    """Like :func:`eval_once`, but for multiple columns."""
    return f"inline(array(struct({', '.join(named_expressions)})))"
