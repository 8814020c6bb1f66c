"""Tests for efficient validation, casting and reconciliation of staged rows. All test data is synthetic."""

import re

from tests.brute_force import formats
from tests.deliveries import START, write_delivery
from tests.support import assert_same_rows, collect_rows
from tests.test_functions import TYPES, VALUES
from unbasket.functions.values import read_as
from unbasket.jobs import reconciling
from unbasket.operators.lookups import local_frame
from unbasket.operators.text_rows import flag_suspect_rows
from unbasket.plans.tables import Column, Table
from unbasket.storage import materialise


def test_validation_codegen_for_many_tables_stays_within_jit_method_size_limit(
    spark, capsys
):
    tables = [
        Table(f"table_{i}", ("eid",), (Column("count", "int", (1,)),))
        for i in range(65)
    ]
    staged_rows = [(f"table_{i}", [text]) for i in range(66) for text in ("1", "x")]
    df = materialise(
        local_frame(
            spark, staged_rows, "target_table string, cell_values array<string>"
        )
    )
    flagged_df = flag_suspect_rows(df, tables)
    flagged_df.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
    assert_same_rows(
        flagged_df,
        [
            (name, cells, cells == ["x"] or name == "table_65")
            for name, cells in staged_rows
        ],
    )


def test_prevalidated_cast_matches_strict_cast(spark):
    for data_type in TYPES:
        valid_rows = [
            (text,)
            for text in VALUES
            if not text or formats.read_as(text, data_type) is not None
        ]
        df = materialise(local_frame(spark, valid_rows, "text string"))
        for text, value in collect_rows(
            df.selectExpr("text", read_as("text", data_type, checked=True))
        ):
            assert value == formats.read_as(text, data_type), repr(text)


def test_reconciliation_reports_first_mismatched_column_across_data_types(
    spark, tmp_path
):
    column_types = {
        "note": "TEXT",
        "day": "DATE",
        "amount": "NUMERIC",
        "moment": "TIMESTAMP",
        "count": "INTEGER",
    }
    original = ["a", "2020-01-01", "0", "2020-01-01 10:00:00", "1"]
    equivalent = ["a", " 2020-01-01", "-0.0", "2020-01-01T10:00:00", "+01"]
    changed = ["a ", "2020-01-02", "", "2020-01-01 10:00:01", None]
    rows = [("participant", eid, [str(eid)]) for eid in range(6)]
    rows += [
        ("notes", eid, cells)
        for eid in range(6)
        for cells in (original, equivalent[:eid] + changed[eid:])
    ]
    columns = [
        ("notes", ordinal, *column)
        for ordinal, column in enumerate(column_types.items(), 1)
    ]
    delivery = write_delivery(
        tmp_path,
        staged_rows=[
            (i, 1, table, str(eid), 0, 0, cells, START)
            for i, (table, eid, cells) in enumerate(rows)
        ],
        staged_columns=[
            ("participant", 1, "unique_participant_identifier", "BIGINT"),
            *columns,
        ],
    )
    expected = [
        ("notes", eid, 0, 0, "differs", 2, 1, name)
        for eid, name in enumerate(column_types)
    ]
    expected.append(("notes", 5, 0, 0, "repeated", 2, 1, None))
    assert_same_rows(reconciling.reconcile_export(spark, delivery), expected)
