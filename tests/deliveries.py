"""Generators for small test deliveries. All IDs, answers and corrupted lines are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.formats import format_csv_record

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "basket_lines": dict(
        line_id=LONG, chunk_id=LONG, line_no=INT, extracted_at=TIME, line_text=TEXT
    ),
    "withdrawal_lines": dict(listed_at=TIME, line_text=TEXT),
    "staged_rows": dict(
        row_id=LONG,
        chunk_id=LONG,
        target_table=TEXT,
        eid=TEXT,
        instance_id=INT,
        array_index=INT,
        cell_values=pa.list_(TEXT),
        staged_at=TIME,
    ),
    "staged_columns": dict(
        target_table=TEXT, column_no=INT, target_column=TEXT, sql_type=TEXT
    ),
    "field_lines": dict(line_no=LONG, line_text=TEXT),
    "meta_pages": dict(page_id=LONG, page_kind=TEXT, html=TEXT),
    "config_lines": dict(file_name=TEXT, line_no=INT, line_text=TEXT),
}
START = datetime(2024, 4, 1)


def append_rows(folder, name, rows):
    """Append a Parquet part file to a delivery table to simulate newly arrived data."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_delivery(folder, **tables):
    """Write all delivery tables and return the delivery path. Tables not provided are written empty."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


class Field(NamedTuple):
    """A test field definition. Its category ID is ``field_id // 100``."""

    field_id: int
    title: str
    value_type: int
    coding_id: int = 0
    instances: tuple = (0, 1, 3)
    indexes: tuple = (0,)


def field_line(field, order="1"):
    cells = ["0"] * 28
    cells[0], cells[1], cells[5], cells[12], cells[20] = (
        field.field_id,
        field.title,
        field.value_type,
        "",
        '"note',
    )
    cells[13], cells[14], cells[25] = field.field_id // 100, field.coding_id, order
    return "\t".join(map(str, cells))


def column_codes(fields):
    return [
        f"{field.field_id}-{i}.{index}"
        for field in fields
        for i, index in product(field.instances, field.indexes)
    ]


def render_dictionary_page(positions):
    return (
        "<table>"
        + "".join(f"<TR><TD> {pos}<TD><a>{code}</a><TD>0" for pos, code in positions)
        + "</table>"
    )


def render_codings_page(codings):
    tables = (
        f'<table summary="Coding {coding_id}"><thead><tr><td>#</td><td>Code</td><td>Meaning</td></tr></thead>'
        + "".join(
            f"<tr><td>0<td>{code}<td>{meaning}" for code, meaning in entries.items()
        )
        + "</table>"
        for coding_id, entries in codings.items()
    )
    return "".join(tables)


def render_categories_page(nodes):
    """Render ``(id, label, *children)`` tuples as nested HTML lists."""
    entries = (
        f'<li><a href="group?id={key}">{label}</a>{render_categories_page(children)}</li>'
        for key, label, *children in nodes
    )
    return f"<ul>{''.join(entries)}</ul>"


def config_lines(**files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


LONG_LABEL = "Only on days when the weather kept me from going outdoors for long"
FIELDS = [
    Field(1101, "Sex", 21, 1, (0,)),
    Field(1104, "Centre", 21, 2, (0,)),
    Field(2101, "Visit date", 51, 15),
    Field(2102, "Check-in time", 61),
    Field(2103, "Age", 11, indexes=(0, 1)),
    Field(2104, "EID", 41),
    Field(2201, "Operator", 11),
    *(Field(key, "Size (µm) [raw]", 31, 4) for key in (2301, 2302, 2303)),
    Field(2401, "Systolic", 11, 4, indexes=(0, 1, 2)),
    Field(2402, "Diastolic", 11, indexes=(0, 1)),
    Field(2403, "Pulse", 11, 0, (0, 1), (0, 1)),
    Field(2404, "???", 41),
    Field(2501, "Volume", 31, indexes=(0, 2, 3)),
    Field(2502, "Curve", 101, indexes=(0, 1, 2)),
    Field(2503, "Inhaler", 21, 3, indexes=(0, 1)),
    Field(2504, "Order", 11),
    *(Field(key, "Ear done", 21, 3) for key in (2601, 2602)),
    Field(2603, "Loudness", 21, 5),
    Field(2604, "Noise margin", 11, 4, indexes=(1, 2, 3, 4, 5, 6)),
    Field(2701, "1st <= 2nd; a+b & c/d", 11, indexes=(0, 1, 2, 3)),
    Field(2702, "Turns - wrong", 11, indexes=(0, 1, 2, 3)),
    Field(2703, "", 31, indexes=(0, 1, 2)),
    Field(2704, "Screen", 77),
    Field(3101, "Tobacco", 21, 6),
    Field(3102, "Travel", 22, 7, indexes=(0, 1, 2)),
    *(Field(key, "Sleep", 21, 3) for key in (3103, 3104)),
    Field(3105, "Naps (Pilot)", 21, 3),
    Field(3106, "Uncoded (PILOT)", 22),
    Field(3107, "Lost coding", 21, 99),
    Field(3201, "Foods", 22, 8, indexes=(0, 1)),
    Field(3202, "Tea", 11, 4),
    Field(3203, "Meal hour", 11, indexes=(0, 1, 2, 4)),
    Field(3301, "Job", 22, 9, (0, 1), (0, 1, 2)),
    *(Field(key, "Year", 11, 0, (0,), (0, 1, 2)) for key in (3302, 3303)),
    *(Field(key, f"Assay {key}", 31, 0, (0, 1)) for key in range(4101, 4113)),
    Field(4201, "Axis", 31, 0, (0,), tuple(range(1, 11))),
    Field(4301, "Kin", 41, 0, (0,), (0, 1)),
    Field(4501, "Link", 41),
    Field(4601, "Unasked", 41),
    Field(5101, "Diagnoses", 11, 0, (0,)),
    Field(5201, "Summary", 22, 16, (0,), (0, 1, 2)),
    Field(9901, "Unfiled", 41),
]
CODINGS = {
    1: {"0": "Female", "01": "Male"},
    2: {"7": "North", "8": "South", "9": "North"},
    3: {"1": "Yes", "0": "No", "-1": "Not&nbsp;\n sure"},
    4: {"-1": "Not sure"},
    5: {
        "1": "25%",
        "2": LONG_LABEL,
        "3 (not selectable)": LONG_LABEL + " " + "x" * 500,
    },
    6: {"-3": "Declined", "0": "Never", "1": "", "2": "Current"},
    7: {
        "-7": "None",
        "1": "Car/van",
        "2": "Walk",
        "3": "Bus &amp; rail",
        "10": "2 wheels",
    },
    8: {
        "10": "Crème cakes",
        "09": "Other",
        "DA": "Dairy",
        "EG": "Instance id",
        "WH": "Wheat, rye",
    },
    9: {"J1": "Baker's mate", "77": "Unclassed", "J" * 21: "Long code"},
    15: {"2012-02-29": "No date given"},
    16: {
        "HX": "Chapter",
        "HX1": "Block<td>HX",
        "HX10": "Group<td>HX1",
        "HX100": "Leaf<td>HX10",
    }
    | {
        "A": "Loop<td>B",
        "B": "Loop<td>A",
        "C": "Stray<td>GONE",
        "D": "Own parent<td>D",
    },
}
CATEGORIES = [
    (10, "Cohort", (11, "Baseline"), (23, "Moved", (46, "Unasked"))),
    (
        20,
        "Clinic",
        (21, "Visits"),
        (22, "Visits?"),
        (23, "Size [µm] 5%"),
        (24, "Cuff"),
        (25, "Breath"),
        (26, "Tone"),
    ),
    (27, "2 card game"),
    (30, "Lifestyle", (31, "Habits", (32, "Diet", (33, "Jobs")))),
    (0, "Unsorted", (99, "Unfiled")),
    (40, "Lab", (41, "Blood"), (42, "Genes"), (43, "Kin"), (45, "Links")),
    (51, "Linked", (52, "Summary", (51, "Circle"))),
]
CONFIG = config_lines(
    ignore_fields=[
        "2301 heading",
        " 3105\tNaps",
        "# 2302",
        "2303x",
        "",
        "5201",
        "5201",
    ],
    reserved_words=[
        "never | heading",
        " no | R",
        "yes|R",
        " | blank",
        "order | R",
        "current | U",
        "YES | again",
    ],
    table_settings=[
        *(
            "COHORT_BASELINE=ignore_multi",
            "CLINIC_CUFF=exclude",
            "CLINIC_CUFF = Column_Table ",
            "CLINIC_BREATH=mixed",
        ),
        *(
            "DIET_JOBS=ignore_multi",
            "diet_jobs=column_table",
            "LAB_LINKS=exclude",
            " #LAB_KIN=exclude",
            "LAB_KIN=a=b",
        ),
    ],
    rebuild_tables=[
        *(
            "clinic_tone=ignore_multi",
            "T_2_CARD_GAME=column_table",
            "LAB_KIN=odd",
            "LAB_BLOOD=exclude",
            "X=mixed",
        ),
    ],
    type_overrides=[
        "2604=TEXT",
        "2604 = numeric",
        "02103=TEXT",
        "2201=BIGINT",
        "3101=TEXT",
        "x=DATE",
    ],
    run_options=['CSV_DELIMITER="\\"', "COMPRESS_OUTPUT=yes"],
)
STAGED_TABLES = {
    "participant": "unique_participant_identifier BIGINT",
    "hospital_diagnoses": "diagnosis_code VARCHAR(65), admitted_on DATE, diagnosis_level INTEGER, nights INTEGER",
    "practice_prescriptions": "medicine_code INTEGER, issued_on DATE, days_supplied INTEGER",
    "practice_tests": "test_code VARCHAR(65), sampled_at TIMESTAMP, reading NUMERIC",
    "registry_deaths": "died_on DATE, cause_code VARCHAR(65), certificate_text TEXT",
    "wristband_days": "steps INTEGER, sleep_hours NUMERIC",
    "postal_aches": "head INTEGER, knee INTEGER, r_none INTEGER",
    "postal_letters": (
        "received_on DATE, opened_at TIMESTAMP, sheets INTEGER, postage NUMERIC, topic_code VARCHAR(65), remark TEXT"
    ),
    "_Odd/é [1]": "order MONEY",
    "unused": "amount NUMERIC",
}
EDGE_CASE_TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    '","',
    ',"",',
    "it's",
    "back\\slash\\",
    "two\nlines",
    "cr\r",
    "crlf\r\n.",
    " pad ",
]
EDGE_CASE_TEXTS += ["null", "naïve 🙂", "\uffff", "a|b", "${x}", "#x", "\t"]
EDGE_CASE_VALUES = [
    " ",
    " 1 ",
    "\t2\x01",
    "+1",
    "01",
    "-1",
    "-0",
    "7.",
    "+.5",
    "1e2",
    "1e999",
    "NaN",
    "3d",
]
EDGE_CASE_VALUES += ["1,5", "١", "1\n"]
EDGE_CASE_VALUES += [
    "2147483648",
    "2020-02-30",
    "2020-1-1",
    "0000-01-01",
    " 2012-02-29",
    "2012-01-01T24:00:00",
    "y" * 66,
]
DIAGNOSIS_CODES = ["HX100", " hx100", "HX10", "HX", "A", "B", "C", "D", "ZZ"]
WITHDRAWAL_LINES = [
    "3",
    "+03",
    " 40\t",
    "# 5",
    "6 # by letter",
    "7.0",
    "",
    "999999",
    "3",
    "71",
]


def generate_edge_case_tables(n_participants=90):
    """Generate delivery tables covering edge cases and malformed input, with rows in random order."""
    rng = random.Random(7)
    codes = column_codes(FIELDS) + ["8801-0"]
    positions = [
        (1, "2104-0.0"),
        *enumerate(codes, 1),
        (2, "2201-2.0"),
        (0, "2104-1.0"),
        ("x", "2104-3.0"),
        (5, "77.1"),
    ]
    catalogue = [
        field_line(Field(1, "Header", 41)),
        field_line(Field(2103, "Draft", 41)),
        "2104\tshort",
    ]
    catalogue += [
        field_line(field, rng.choice(["1", " 2.5", "-1e1"])) for field in FIELDS
    ]
    catalogue += [
        field_line(Field(2103, "Bad order", 41), "NaN"),
        field_line(Field(7, "Autopilot", 41)),
    ]
    tables = {
        "basket_lines": _generate_basket_lines(rng, codes, n_participants),
        "withdrawal_lines": [
            (START + timedelta(hours=rng.randrange(-2, 4)), line)
            for line in WITHDRAWAL_LINES
        ],
        "staged_rows": _generate_staged_rows(rng, n_participants),
        "staged_columns": [
            (table, 2 * index + 1, *column.split())
            for table, columns in STAGED_TABLES.items()
            for index, column in enumerate(columns.split(", "))
        ],
        "field_lines": list(enumerate(catalogue, 1)),
        "meta_pages": [
            (1, "dictionary", render_dictionary_page(positions)),
            (
                2,
                "codings",
                render_codings_page(
                    {
                        1: {"+1": "Replaced"},
                        8: {"XX": "Split off"},
                        "1 of 2": {"5": "Skipped"},
                    }
                ),
            ),
            (3, "codings", render_codings_page(CODINGS)),
            (4, "categories", render_categories_page(CATEGORIES)),
        ],
        "config_lines": CONFIG,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_date(rng, span_days=900):
    return str(datetime(2011, 1, 1).date() + timedelta(days=rng.randrange(span_days)))


def _random_timestamp(rng):
    return _random_date(rng) + rng.choice(["T00:00:00", " 23:59:59", "T02:30:00"])


def _random_answer(rng, field, instance, index):
    if field.field_id == 4501:
        return f"4501_{instance}_{index}"
    if 4101 <= field.field_id <= 4201 and rng.random() < 0.98:
        return "1.5" if field.field_id == 4112 else f"{rng.gauss(0, 3):.2f}"
    if field.field_id == 4601 or rng.random() < (0.15 if instance == 0 else 0.75):
        return ""
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_VALUES)
    if field.field_id == 4301:
        return f"K{rng.randrange(120)}" + " " * rng.randrange(2)
    if field.value_type in (21, 22):
        return rng.choice(list(CODINGS.get(field.coding_id, "12"))).split()[0]
    by_type = {
        11: str(rng.randrange(5)),
        31: f"{rng.uniform(60, 190):.1f}",
        51: _random_date(rng),
        61: _random_timestamp(rng),
    }
    by_type[101] = ",".join(
        rng.choices(
            ["1", " 2.5", "2.50", "", "x", "-0", "0"], k=rng.choice([1, 3, 3, 400])
        )
    )
    return by_type.get(field.value_type, rng.choice(EDGE_CASE_TEXTS))


def _generate_basket_lines(rng, codes, n_participants):
    def make_record(eid):
        answers = [
            _random_answer(rng, field, *cell)
            for field in FIELDS
            for cell in product(field.instances, field.indexes)
        ]
        return format_csv_record(
            [str(eid), *answers, "x"], quote_all=rng.random() < 0.3
        )

    duplicate_eids = [1] * 12 + ["+2", "002", 3, 4, 4]
    records = [
        make_record(eid)
        for eid in [
            *range(1, n_participants),
            *duplicate_eids,
            -5,
            2**40,
            2**63,
            " 8",
            "9.0",
            "",
            "1,2",
        ]
    ]
    records += [
        records[0],
        "500" + "," * len(codes),
        "",
        "3,1",
        records[9] + ",",
        records[10] + "\n",
        '11,"cut',
    ]
    records += ['12,a"b' + "," * (len(codes) - 1), '13,"a"b' + "," * (len(codes) - 1)]
    names = ["eid", *codes]
    headers = [
        format_csv_record(names),
        format_csv_record(names, True),
        format_csv_record(["id", *codes, "x"]),
    ]
    headers += [
        format_csv_record(names[:9]),
        format_csv_record([names[0], names[2], names[1], *names[3:]]),
        'eid,"open',
    ]
    lines = [(chunk_id, 1, START, header) for chunk_id, header in enumerate(headers)]
    for line_no, text in enumerate(records, 2):
        lines.append(
            (
                rng.randrange(len(headers) + 1),
                line_no,
                START + timedelta(days=rng.randrange(3)),
                text,
            )
        )
    lines.append((0, 999, START + timedelta(days=9), "14" + "," * len(codes)))
    return [(7 * index - 20, *line) for index, line in enumerate(lines)]


def _random_staged_value(rng, name, sql_type):
    if name.endswith("_code") and sql_type != "INTEGER":
        return rng.choice(DIAGNOSIS_CODES)
    by_name = {
        "days_supplied": rng.choice(["0", "1", "28", "90", "3651"]),
        "issued_on": _random_date(rng, 400),
    }
    by_type = {"INTEGER": rng.choice(["0", "1", " +01", "2"]), "BIGINT": "9"}
    by_type |= {
        "NUMERIC": rng.choice(["1.5", "-7.", "1e2 "]),
        "DATE": _random_date(rng),
        "TIMESTAMP": _random_timestamp(rng),
    }
    return rng.choice(
        [by_name.get(name) or by_type.get(sql_type) or rng.choice(EDGE_CASE_TEXTS)] * 10
        + ["", None]
    )


def _generate_staged_rows(rng, n_participants):
    """Generate staged rows in chunks of 15 participants, skewed towards participant 1. Chunks 4+ have invalid rows."""
    child_tables = [
        table
        for table in STAGED_TABLES
        if table not in ("participant", "unused", "registry_deaths")
    ]
    rows = []
    for eid in range(1, n_participants + 5):
        chunk_id = eid // 15
        tables = ["participant"] * (eid not in (65, 80)) + [
            "registry_deaths"
        ] * rng.choice([0, 0, 0, 2])
        for table in tables + rng.choices(child_tables, k=600 if eid == 1 else 14):
            values = [
                _random_staged_value(rng, *column.split())
                for column in STAGED_TABLES[table].split(", ")
            ]
            raw_eid = rng.choice(["", "", "+", "0"]) + str(eid)
            row = [
                chunk_id,
                table,
                raw_eid,
                rng.randrange(2),
                rng.randrange(-1, 8),
                values,
            ]
            if chunk_id >= 4 and rng.random() < 0.4:
                corrupted_values = [
                    rng.choice([value, rng.choice(EDGE_CASE_VALUES)])
                    for value in values
                ]
                faults = [
                    (1, table.upper()),
                    (1, ""),
                    (2, None),
                    (2, f" {eid}"),
                    (3, None),
                    (4, None),
                ]
                pos, bad_value = rng.choice(
                    [
                        *faults,
                        (5, None),
                        (5, []),
                        (5, [*values, "1"]),
                        *[(5, corrupted_values)] * 12,
                    ]
                )
                row[pos] = bad_value
            rows.append(row)
    rows += [[5, "participant", "2", 0, 0, ["2"]], [5, "gone_table", "3", 0, 0, ["1"]]]
    rows += [[9, "unused", "1", 0, None, ["1"]]]
    return [
        (3 * index, *row, START + timedelta(minutes=30 * rng.randrange(8)))
        for index, row in enumerate(rows)
    ]
