"""Convert titles and labels to SQL identifiers, and parse column codes."""

from unbasket.functions.sql import literal
from unbasket.functions.values import trim_padding

MAX_NAME_LENGTH = 60

# Characters to remove, characters to replace with underscores, and symbols to replace with words.
DROPPED_CHARACTERS = "()'.?\"#@"
SEPARATOR_CHARACTERS = ";,:\\/"
SYMBOL_REPLACEMENTS = {
    "<=": "LTE",
    "<": "LT",
    ">=": "GTE",
    ">": "GT",
    "+": "PLUS",
    "&": "AND",
}

_COLUMN_CODE_PATTERN = r"r'\A([0-9]{1,9})-([0-9]{1,9})(?:\.([0-9]{1,9}))?\z'"


def collapse_underscores(name: str) -> str:
    """Replace double underscores with single ones. This is a single pass, so three underscores become two."""
    return f"replace({name}, '__', '_')"


def to_sql_identifier(text: str, digit_prefix: str) -> str:
    """Convert free text to an upper-case identifier, prepending ``digit_prefix`` if it starts with a digit."""
    name = trim_padding(
        rf"upper(regexp_replace({text}, r'\A(?=[0-9])', '{digit_prefix}'))"
    )
    name = collapse_underscores(f"translate({name}, ' -', '__')")
    punctuation = literal(SEPARATOR_CHARACTERS + DROPPED_CHARACTERS)
    name = f"translate({name}, {punctuation}, '{'_' * len(SEPARATOR_CHARACTERS)}')"
    for symbol, replacement in SYMBOL_REPLACEMENTS.items():
        name = f"replace({name}, '{symbol}', '{replacement}')"
    return rf"regexp_replace(left({collapse_underscores(name)}, {MAX_NAME_LENGTH}), r'_\z', '')"


def column_code_parts(code: str) -> list[str]:
    """Parse ``F-I.A`` or ``F-I`` into ``field_id``, ``instance_id`` and ``array_index``; IDs are null if invalid."""
    field, instance, index = (
        f"nullif(regexp_extract({code}, {_COLUMN_CODE_PATTERN}, {group}), '')"
        for group in (1, 2, 3)
    )
    return [
        f"bigint({field}) AS field_id",
        f"int({instance}) AS instance_id",
        f"coalesce(int({index}), 0) AS array_index",
    ]
