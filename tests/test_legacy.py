"""Compatibility tests using hand-computed output for a synthetic basket that covers every legacy loader quirk."""

import pytest

from tests.brute_force.formats import format_csv_record
from tests.deliveries import (
    START,
    Field,
    render_categories_page,
    render_codings_page,
    column_codes,
    config_lines,
    render_dictionary_page,
    field_line,
    write_delivery,
)
from tests.support import read_part_files
from unbasket.jobs.legacy import legacy_compatible_tables

FIELDS = [
    Field(101, "Serial", 41, 0, (0,)),
    Field(102, "Reading", 11, 0, (0, 1), (0, 1)),
    Field(201, "Smoking", 21, 1, (0,)),
    Field(202, "Meal hour", 11, 0, (0,), (0, 1)),
    Field(203, "Uncoded", 21, 0, (0,)),
    Field(204, "Travel", 22, 3, (0,), (0, 1, 2)),
    Field(301, "Job", 22, 2, (0,), (0, 1, 2)),
    Field(302, "Year", 11, 0, (0,)),
    Field(401, "Seen at", 61, 0, (0,), (0, 1)),
    Field(402, "EID", 41, 0, (0,), (0, 1)),
    Field(501, "Power", 31, 0, (0,)),
    Field(601, "Link", 41, 0, (0,)),
    Field(701, "File", 41, 0, (0,)),
]
CATEGORIES = list(
    enumerate(["Cuff", "Habits", "Jobs", "Visits", "Eyes", "Links", "Files"], 1)
)
CODINGS = {
    1: {"2": "No", "10 (not selectable)": "Daily"},
    2: {"E1": "Baker"},
    3: {"1": "Car", "2": "Bus"},
}
SETTINGS = [
    "CUFF=column_table",
    "JOBS=ignore_multi",
    "EYES=mixed",
    "LINKS=exclude ",
    "FILES=exclude",
]
RECORDS = {
    "+1": {
        "101-0.0": "C9",
        "102-0.0": "120",
        "102-0.1": "n/a",
        "102-1.1": "130",
        "201-0.0": "10",
    }
    | {
        "202-0.0": "8",
        "202-0.1": "13",
        "301-0.0": "E1",
        "301-0.1": "E2",
        "301-0.2": "E3",
        "302-0.0": "1990",
    }
    | {
        "401-0.0": "2010-10-14T09:30:00",
        "401-0.1": "2011-01-01T00:00:00",
        "402-0.0": 'it\'s "ok"',
    }
    | {
        "501-0.0": "0.5",
        "601-0.0": "x",
        "701-0.0": "y",
        "204-0.0": "2",
        "204-0.2": "01",
    },
    "1": {"203-0.0": "4"},
    "2": {"601-0.0": "withdrawn"},
    "3000000000": {"601-0.0": "id too long"},
}
EXPECTED_FILES = {
    "participant": ["eid,unique_participant_identifier", "+1,+1", "1,1"],
    "cuff": [
        "eid,instance_id,serial,reading_0,reading_1",
        '+1,0,"C9",120,n/a',
        "+1,1,,130",
    ],
    "habits": ["eid,daily,r_no,meal_hour,car,bus", "+1,1,0,8,1,1", "1,0,0,,0,0"],
    "jobs": ["eid,array_index,job,year", '+1,0,"E1",1990', '+1,1,"E2",'],
    "visits": [
        "eid,array_index,seen_at,eid",
        '+1,0,"2010-10-14 09:30:00","it\'\'s "ok""',
    ],
    "eyes": ["eid,power"],
    "links": ["eid,link", '+1,"x"'],
}


@pytest.mark.parametrize(("setting", "delimiter"), [("", ","), (r'"\t"', "\t")])
def test_output_files_reproduce_legacy_loader_quirks(
    spark, tmp_path, output, setting, delimiter
):
    codes = column_codes(FIELDS)
    records = [
        ["eid", *codes],
        *(
            [eid, *(cells.get(code, "") for code in codes)]
            for eid, cells in RECORDS.items()
        ),
    ]
    delivery = write_delivery(
        tmp_path / "delivery",
        basket_lines=[
            (line_no, 1, line_no, START, format_csv_record(cells))
            for line_no, cells in enumerate(records, 1)
        ],
        withdrawal_lines=[(START, "2")],
        field_lines=list(enumerate(["heading", *map(field_line, FIELDS)], 1)),
        meta_pages=[
            (1, "dictionary", render_dictionary_page(enumerate(codes, 1))),
            (2, "codings", render_codings_page(CODINGS)),
            (3, "categories", render_categories_page(CATEGORIES)),
        ],
        config_lines=config_lines(
            table_settings=SETTINGS,
            reserved_words=["word", "no | R"],
            run_options=["COMPRESS_OUTPUT=t", f"CSV_DELIMITER={setting}"],
        ),
    )
    lines_df = legacy_compatible_tables(spark, delivery, output)
    assert lines_df.count() == sum(map(len, EXPECTED_FILES.values()))
    for name, expected in EXPECTED_FILES.items():
        actual = "".join(read_part_files(f"{output}/legacy_csv/part={name}"))
        assert actual.splitlines() == [
            line.replace(",", delimiter) for line in expected
        ]
