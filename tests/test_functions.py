"""Tests for the value, CSV and identifier SQL expressions, using synthetic inputs that cover every rule."""

import re

import pytest

from tests.brute_force import formats
from tests.deliveries import EDGE_CASE_TEXTS, EDGE_CASE_VALUES
from tests.support import generate_all_strings, collect_rows
from unbasket import storage
from unbasket.functions import csv_text, names, values
from unbasket.functions.sql import literal_list
from unbasket.operators.lookups import local_frame

TYPES = ["int", "bigint", "double", "date", "timestamp", "string"]
VALUES = [
    *EDGE_CASE_VALUES,
    *EDGE_CASE_TEXTS,
    *("", None, "+", ".", "1e", "-2147483648", "9223372036854775808", "0" * 30 + "12"),
    *("\x7f1", "\x001", "\xa01", "0x1F", "2021-02-29 10:00:00"),
    *(
        "Infinity",
        "1e-999",
        "9" * 400,
        "2020",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
        "2020-01-01T",
    ),
    *(
        "2020-01-01T10:00",
        "2020-01-01T10:00:60",
        "2020-01-01T10:00:00Z",
        "\t2024-03-10 02:30:00\n",
    ),
]


def evaluate(spark, texts, *expressions):
    return collect_rows(
        local_frame(spark, [(text,) for text in texts], "text string").selectExpr(
            *expressions
        )
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_read_as_casts_strictly(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = storage.materialise(
        local_frame(spark, [(text,) for text in VALUES], "text string")
    )
    for text, *actual in collect_rows(
        df.selectExpr(
            "text", *(values.read_as("text", data_type) for data_type in TYPES)
        )
    ):
        assert actual == [
            formats.read_as(text, data_type) for data_type in TYPES
        ], repr(text)


@pytest.mark.parametrize("data_type", values.FAST_PATH_PATTERNS)
def test_fast_path_patterns_match_only_castable_values(data_type):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (1582, 1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    texts = [
        *filter(None, VALUES),
        *dates,
        *(date + "T23:59:59" for date in dates),
        *("9" * n for n in range(1, 22)),
    ]
    matches = [
        text
        for text in texts
        if re.fullmatch(values.FAST_PATH_PATTERNS[data_type], text)
    ]
    assert matches and None not in [
        formats.read_as(text, data_type) for text in matches
    ]


def test_trim_padding_removes_control_characters_but_keeps_non_breaking_spaces(spark):
    texts = generate_all_strings(" \x00a\xa0\n", 4)
    assert evaluate(spark, texts, values.trim_padding("text")) == [
        (formats.trim(text),) for text in texts
    ]


def test_sql_literals_round_trip_special_characters(spark):
    texts = [*EDGE_CASE_TEXTS, "\\u0041", "${spark.app.name}", "\x00"]
    assert spark.sql(f"SELECT array({literal_list(texts)})").first()[0] == texts


def test_csv_parsing_matches_strict_parser_on_all_short_strings(spark):
    texts = generate_all_strings('a,"\n', 7)
    cells_expr = f"transform({csv_text.split_raw_cells('text')}, raw -> {csv_text.unquote_cell('raw')})"
    expressions = [
        csv_text.is_record("text"),
        csv_text.is_record("text", 3),
        cells_expr,
    ]
    for text, (is_valid, has_three_cells, cells) in zip(
        texts, evaluate(spark, texts, *expressions)
    ):
        expected = formats.parse_record(text)
        assert (is_valid, has_three_cells) == (
            expected is not None,
            len(expected or []) == 3,
        ), repr(text)
        if expected:
            assert cells == [cell or None for cell in expected], repr(text)


def test_to_sql_identifier_sanitises_typical_titles(spark):
    titles = {
        "Yes, on most days": "YES_ON_MOST_DAYS",
        "3-MEDIUM": "F_3_MEDIUM",
        "BMI <= 25 & age": "BMI_LTE_25_AND_AGE",
        "Width (left) [raw]?": "WIDTH_LEFT_[RAW]",
        "a" * 59 + " b": "A" * 59,
    }
    assert evaluate(spark, titles, names.to_sql_identifier("text", "F_")) == [
        (name,) for name in titles.values()
    ]


def test_to_sql_identifier_matches_reference_on_separator_combinations(spark):
    texts = generate_all_strings("1_ .,<=", 5)
    assert evaluate(spark, texts, names.to_sql_identifier("text", "T_")) == [
        (formats.sanitize_name(text, "T_"),) for text in texts
    ]
