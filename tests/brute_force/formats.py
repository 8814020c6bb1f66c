"""Reference implementations of value parsing, CSV handling and name sanitization."""

import math
import re
from datetime import date, datetime

PADDING_CHARS = "".join(map(chr, range(33)))
TYPE_PATTERNS = {
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d",
}


def trim(text):
    return (text or "").strip(PADDING_CHARS)


def integer(text, bits=64):
    if (
        text
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        return int(text)
    return None


def read_as(text, data_type):
    if data_type == "string":
        return text or None
    if data_type in ("int", "bigint"):
        return integer(trim(text), 32 if data_type == "int" else 64)
    if not re.fullmatch(TYPE_PATTERNS[data_type], trim(text), re.ASCII):
        return None
    if data_type == "double":
        return float(trim(text)) if math.isfinite(float(trim(text))) else None
    try:
        return (date if data_type == "date" else datetime).fromisoformat(trim(text))
    except ValueError:
        return None


def parse_record(line):
    """Parse a strict RFC 4180 record into cells, or return None if it is malformed."""
    cells, state = [""], "start"
    for char in line:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                cells[-1] += char
        elif char == ",":
            cells.append("")
            state = "start"
        elif char == '"' and state in ("start", "closed"):
            cells[-1] += '"' * (state == "closed")
            state = "quoted"
        elif state == "closed" or char in '"\r\n':
            return None
        else:
            cells[-1] += char
            state = "plain"
    return None if state == "quoted" else cells


def format_csv_record(cells, quote_all=False):
    return ",".join(
        (
            '"' + cell.replace('"', '""') + '"'
            if quote_all or set(cell) & set(',"\r\n')
            else cell
        )
        for cell in cells
    )


def parse_column_code(text):
    match = re.fullmatch(r"([0-9]{1,9})-([0-9]{1,9})(?:\.([0-9]{1,9}))?", text)
    return match and tuple(int(part or 0) for part in match.groups())


def sanitize_name(text, digit_prefix):
    name = trim((digit_prefix * bool(re.match("[0-9]", text)) + text).upper())
    name = re.sub(r"[()'.?\"#@]", "", re.sub("[ _-]{1,2}", "_", name))
    replacements = {
        "<=": "LTE",
        "<": "LT",
        ">=": "GTE",
        ">": "GT",
        "+": "PLUS",
        "&": "AND",
    }
    name = re.sub(
        r"[<>]=?|[+&;,:\\/]", lambda match: replacements.get(match[0], "_"), name
    )
    return name.replace("__", "_")[:60].removesuffix("_")
