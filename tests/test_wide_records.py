"""Compare the bulk CSV reader with a strict reference parser on synthetic valid and malformed records."""

import random

import pyarrow as pa
import pytest

from tests.brute_force.formats import parse_record, format_csv_record, trim
from tests.deliveries import EDGE_CASE_TEXTS
from tests.support import generate_all_strings, collect_rows
from unbasket.operators.lookups import local_frame
from unbasket.sources import wide_records
from unbasket.sources.csv_cells import UNLISTED, slice_by_bytes
from unbasket.sources.wide_records import (
    CellSelection,
    cells_by_group,
    cells_by_position,
    count_non_empty_cells,
)

SHORT_TEXTS = [*generate_all_strings('a,"\n', 7), *generate_all_strings('é,"\r ', 6)]
THREE_COLUMN_RECORDS = {
    no: cells
    for no, cells in enumerate(map(parse_record, SHORT_TEXTS))
    if len(cells or []) == 3
}


def create_lines_df(spark, texts):
    return local_frame(spark, enumerate(texts), "no int, line_text string")


def collect_cell_maps(df):
    return {no: dict(cells) for no, cells in collect_rows(df)}


def test_counts_non_empty_cells_only_in_records_of_expected_width(spark):
    counts = dict(
        collect_rows(
            count_non_empty_cells(create_lines_df(spark, SHORT_TEXTS), 3).drop(
                "line_text"
            )
        )
    )
    assert len(counts) == len(SHORT_TEXTS)
    assert {no: n for no, n in counts.items() if n is not None} == {
        no: sum(map(bool, cells)) for no, cells in THREE_COLUMN_RECORDS.items()
    }


def test_selects_non_empty_cells_by_position(spark):
    actual = collect_cell_maps(
        cells_by_position(create_lines_df(spark, SHORT_TEXTS), 3, [2, 0, 2])
    )
    assert actual == {
        no: {pos: cells[pos] for pos in (0, 2) if cells[pos]}
        for no, cells in THREE_COLUMN_RECORDS.items()
    }


def test_empty_groups_are_omitted(spark):
    groups = [
        [CellSelection(2), CellSelection(UNLISTED), CellSelection(0)],
        [CellSelection(1, blank_is_empty=True)],
        [CellSelection(1)],
    ]

    def build_expected_groups(first, second, third):
        texts = [
            [third or None, None, first or None],
            [second if trim(second) else None],
            [second or None],
        ]
        return {group_no: group for group_no, group in enumerate(texts) if any(group)}

    actual = collect_cell_maps(
        cells_by_group(create_lines_df(spark, SHORT_TEXTS), 3, groups)
    )
    assert actual == {
        no: build_expected_groups(*cells) for no, cells in THREE_COLUMN_RECORDS.items()
    }


@pytest.mark.parametrize("texts", [[], ['"'], [None, "a"]])
def test_handles_batch_without_valid_records(spark, texts):
    lines = create_lines_df(spark, texts)
    assert (
        collect_rows(cells_by_position(lines, 2, [1]))
        == collect_rows(cells_by_group(lines, 2, [[CellSelection(1)]]))
        == []
    )
    assert collect_rows(count_non_empty_cells(lines, 2).select("n_filled")) == [
        (None,)
    ] * len(texts)


@pytest.mark.parametrize("quote_all", [False, True])
def test_parses_very_wide_records_with_very_long_cells(spark, quote_all):
    rng, width = random.Random(1), 30_000
    cells = [
        "7",
        '"' * 200_000,
        *rng.choices(
            ["", "x", *EDGE_CASE_TEXTS],
            [300, 10] + [1] * len(EDGE_CASE_TEXTS),
            k=width - 2,
        ),
    ]
    positions = [1, width - 1, *rng.sample(range(width), 5000)]
    texts = [
        format_csv_record(record, quote_all)
        for record in (cells[:-1], cells, [*cells, ""])
    ]
    actual = collect_cell_maps(
        cells_by_position(create_lines_df(spark, texts).coalesce(1), width, positions)
    )
    assert actual == {
        1: {position: cells[position] for position in positions if cells[position]}
    }


def test_lines_are_sliced_by_byte_size():
    lines = pa.array(["ab", None, "é", "too long", "", "abc", "ab"])
    assert [(part.start, part.stop) for part in slice_by_bytes(lines, 4)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_batch_slicing_keeps_cells_and_rejected_text_aligned_with_records(
    spark, monkeypatch
):
    lines = create_lines_df(spark, SHORT_TEXTS).selectExpr(
        "*", "nullif(no % 5, 0) AS eid"
    )
    unsliced = collect_rows(
        cells_by_group(lines, 3, [[CellSelection(2), CellSelection(0)]], "eid")
    )
    monkeypatch.setattr(wide_records, "BYTES_PER_RESULT", 1000)
    assert (
        collect_rows(
            cells_by_group(lines, 3, [[CellSelection(2), CellSelection(0)]], "eid")
        )
        == unsliced
    )


@pytest.mark.parametrize("own_size", [None, 2**20])
def test_arrow_batch_size_uses_small_default_unless_set_in_session(spark, own_size):
    session = spark.newSession()
    limit = own_size or wide_records.BYTES_PER_BATCH
    if own_size:
        session.conf.set(wide_records.BATCH_SETTING, own_size)
    lines = session.range(0, 3000, 1, 1).selectExpr("repeat('x', 5000) AS line_text")
    cells_by_position(lines, 1, [0])
    sizes = lines.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(collect_rows(sizes))[0] == pytest.approx(limit, rel=0.1)
