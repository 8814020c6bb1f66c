"""Parse the operator's line-based files: settings, ignored fields, reserved words and withdrawals."""

from pyspark.sql import DataFrame

from unbasket.functions.sql import literal
from unbasket.functions.values import integer, normalize_code, read_as, trim_padding
from unbasket.operators.versions import latest


def settings(config_lines: DataFrame, file_name: str) -> DataFrame:
    """Parse ``key=value`` lines into a trimmed ``key`` and ``value``, with ``padded`` flagging trailing whitespace.

    For duplicate keys, the last occurrence is kept.
    """
    pairs = config_lines.where(
        f"""file_name = {literal(file_name)} AND contains(line_text, '=')
            AND NOT startswith({trim_padding("line_text")}, '#')"""
    ).selectExpr(
        trim_padding("substring_index(line_text, '=', 1)") + " AS key",
        trim_padding("substr(line_text, instr(line_text, '=') + 1)") + " AS value",
        "right(line_text, 1) IN (' ', chr(9)) AS padded",
        "line_no",
    )
    return latest(pairs, ["key"], ["line_no"]).drop("line_no")


def read_ignored_fields(config_lines: DataFrame) -> DataFrame:
    """Return the distinct ``field_id`` values that start the lines of the ignore list, skipping the header."""
    first_token = r"regexp_extract(line_text, r'\S+', 0)"
    return (
        config_lines.where("file_name = 'ignore_fields' AND line_no != 1")
        .selectExpr(f"{integer(first_token)} AS field_id")
        .where("field_id > 0")
        .distinct()
    )


def reserved_words(config_lines: DataFrame) -> DataFrame:
    """Return each ``word`` that the target database doesn't allow as a column name, in upper case."""
    return (
        config_lines.where("file_name = 'reserved_words' AND line_no != 1")
        .selectExpr(normalize_code("substring_index(line_text, '|', 1)") + " AS word")
        .where("word IS NOT NULL")
        .distinct()
    )


def withdrawals(withdrawal_lines: DataFrame) -> DataFrame:
    """Return ``eid`` and ``listed_at`` for each line that contains only an id. Duplicates are kept."""
    parsed = withdrawal_lines.selectExpr(
        f"{read_as('line_text', 'bigint')} AS eid", "listed_at"
    )
    return parsed.where("eid IS NOT NULL")
