"""Tests for the files and tables written by the record-level jobs."""

import csv
import io
from pathlib import Path

import pytest

from tests.brute_force import results
from tests.brute_force.formats import parse_column_code, parse_record
from tests.brute_force.study import group_by_key
from tests.deliveries import START, generate_edge_case_tables, write_delivery
from tests.support import assert_same_rows, read_part_files, collect_rows
from unbasket import cli
from unbasket.jobs import importing, long_tables, records
from unbasket.sources.raw_files import read_basket_files


def csv_records(text):
    return list(csv.reader(io.StringIO(text, newline=""), strict=True))


def test_ingest_stores_raw_records_and_excludes_withdrawn_participants(
    spark, awkward, expected_awkward, output
):
    records.ingest_basket(spark, awkward, output)
    valid_records = [
        (eid, line.line_text) for eid, line in expected_awkward.kept.items()
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/records").select("eid", "line_text"),
        valid_records,
    )
    truncated_withdrawn_record = "3,1"
    quarantined = [
        (
            line.verdict,
            None if line.line_text == truncated_withdrawn_record else line.line_text,
        )
        for line in expected_awkward.lines
        if line.verdict in ("ragged", "bad_id")
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("reason", "line_text"),
        quarantined,
    )


def test_rejected_record_is_redacted_if_padded_id_is_withdrawn(
    spark, expected_awkward, tmp_path, output
):
    texts = [
        first_cell + ",x" * (expected_awkward.width - 1)
        for first_cell in (" 3", '"+3 "', " 4", "3x")
    ]
    lines = [
        (line_no, 1, line_no, START, text) for line_no, text in enumerate(texts, 2)
    ]
    tables = generate_edge_case_tables() | {
        "basket_lines": lines,
        "withdrawal_lines": [(START, "3")],
    }
    records.ingest_basket(
        spark, write_delivery(tmp_path / "delivery", **tables), output
    )
    quarantined = spark.read.parquet(f"{output}/quarantine").select(
        "reason", "line_text"
    )
    assert_same_rows(
        quarantined, [("bad_id", text) for text in (None, None, *texts[2:])]
    )


@pytest.mark.parametrize("max_runs", [2, 1000])
def test_split_files_contain_header_and_records_in_order(
    spark, awkward, expected_awkward, output, monkeypatch, max_runs
):
    monkeypatch.setattr(records, "MAX_RUNS_OF_CHUNKS", max_runs)
    records.split_basket(spark, awkward, output, records_per_chunk=20)
    records.split_basket(spark, awkward, output, records_per_chunk=50)
    lines = sorted(expected_awkward.lines, key=lambda line: line.line_id)
    texts = [line.line_text + "\n" for line in lines if line.line_no != 1]
    files = [
        read_part_files(folder)
        for folder in sorted(Path(output, "chunks").glob("chunk_no=*"))
    ]
    assert files == [
        [lines[0].line_text + "\n" + "".join(texts[start : start + 50])]
        for start in (0, 50, 100)
    ]


def test_upsert_is_idempotent_across_batch_sizes_and_applies_new_withdrawals(
    spark, awkward, expected_awkward, tmp_path
):
    output = str(tmp_path / "output")
    rows = list(results.upsert_resent_records(expected_awkward))
    assert_same_rows(
        records.upsert_resent_records(spark, awkward, output, batches=7), rows
    )
    tables = generate_edge_case_tables()
    withdrawn_eid = rows[0][0]
    tables["withdrawal_lines"].append((START, str(withdrawn_eid)))
    later_delivery = write_delivery(tmp_path / "later", **tables)
    remaining = [row for row in rows if row[0] != withdrawn_eid]
    assert_same_rows(
        records.upsert_resent_records(spark, later_delivery, output, batches=1),
        remaining,
    )


def test_sub_basket_files_have_column_code_header(spark, awkward, output):
    returned = [
        parse_record(text)
        for _, text in collect_rows(records.extract_sub_basket(spark, awkward, output))
    ]
    files = [csv_records(text) for text in read_part_files(f"{output}/sub_basket")]
    assert all(header[:3] == ["eid", "3101-0.0", "3101-1.0"] for header, *_ in files)
    assert_same_rows(
        [record for _, *data_rows in files for record in data_rows], returned
    )


def test_trial_sample_selects_up_to_five_candidates_per_table(
    spark, delivery, expected, output
):
    sampled = collect_rows(records.trial_sample(spark, delivery, output))
    candidates = group_by_key({key[:2] for key in expected.routed})
    assert {table for table, *_ in sampled} == set(candidates)
    for (table, n_candidates), eids in group_by_key(
        ((table, n), eid) for table, eid, n in sampled
    ).items():
        assert n_candidates == len(candidates[table])
        assert (
            len(eids) == len(set(eids) & set(candidates[table])) == min(5, n_candidates)
        )
    ((header, *written),) = map(csv_records, read_part_files(f"{output}/trial_basket"))
    assert all(
        expected.dictionary[parse_column_code(code)] == position
        for position, code in enumerate(header[1:], 1)
    )
    assert_same_rows(
        written, [expected.kept[eid].cells for eid in {eid for _, eid, _ in sampled}]
    )


def test_trial_sample_depends_on_seed_but_not_input_order(spark, awkward, tmp_path):
    reversed_delivery = write_delivery(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    baseline = set(collect_rows(records.trial_sample(spark, awkward)))
    assert baseline == set(collect_rows(records.trial_sample(spark, reversed_delivery)))
    assert baseline != set(collect_rows(records.trial_sample(spark, awkward, seed=1)))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_file_splits(
    spark, configure, tmp_path, line_end
):
    # Synthetic records. The one truncated inside quotes must not be merged with adjacent records.
    templates = [
        "{},a,b",
        '{},"two\nlines",b',
        '{},"cut',
        '{},"x\n\n1,2,3\r\n","""y\n"""',
        "",
        '{},"\n",',
    ]
    files = [
        ["eid,1-0.0,2-0.0", *(templates[eid % 6].format(eid) for eid in range(size))]
        for size in (200, 3, 9)
    ]
    for file_no, texts in enumerate(files):
        (tmp_path / f"{file_no}.csv").write_bytes(
            "".join(text + line_end for text in texts).encode()
        )
    configure("spark.sql.files.maxPartitionBytes", 300)
    lines = sorted(collect_rows(read_basket_files(spark, str(tmp_path))))
    assert (
        list(
            group_by_key((chunk_id, text) for _, chunk_id, _, _, text in lines).values()
        )
        == files
    )
    assert [line[2] for line in lines] == [
        line_no for texts in files for line_no in range(1, len(texts) + 1)
    ]


def test_large_multiline_record_is_reassembled_across_many_splits(
    spark, configure, tmp_path
):
    # Synthetic records. Each line inside the long cell looks like a separate record.
    texts = [
        "eid,1-0.0,2-0.0",
        '1,"' + "77,a,b\n" * 5000 + '",x',
        '2,"cut',
        *(f"{eid},a,b" for eid in range(3, 3000)),
    ]
    (tmp_path / "basket.csv").write_text("".join(text + "\n" for text in texts))
    configure("spark.sql.files.maxPartitionBytes", 8000)
    lines = sorted(
        collect_rows(
            read_basket_files(spark, str(tmp_path)).select(
                "line_id", "line_no", "line_text"
            )
        )
    )
    assert lines == [(line_no, line_no, text) for line_no, text in enumerate(texts, 1)]


def test_ragged_record_stays_intact_and_is_not_merged_with_valid_records(
    spark, tmp_path
):
    # Synthetic records: too many cells; truncated before a valid record; truncated before a cell with a leading newline.
    texts = [
        "eid,1-0.0,2-0.0",
        '1,"a\nb",c,d',
        '2,"cut',
        "3,a,b",
        '4,stray"',
        '5,"cut',
        '6,"\n",x',
    ]
    (tmp_path / "basket.csv").write_text("".join(text + "\n" for text in texts))
    assert [
        line[-1]
        for line in sorted(collect_rows(read_basket_files(spark, str(tmp_path))))
    ] == texts


def test_cli_imports_raw_files(spark, expected_awkward, tmp_path, output):
    tables = {
        name: sorted(rows, key=lambda row: row[:2])
        for name, rows in generate_edge_case_tables().items()
    }
    header = tables["basket_lines"][0][-1]
    files = {
        "basket/all.csv": [
            header,
            *(
                line.line_text
                for line in expected_awkward.lines
                if line.eid is not None
            ),
        ],
        "fields.tsv": [text for _, text in tables["field_lines"]],
        "withdrawals/may.txt": [text for _, text in tables["withdrawal_lines"]],
        **{
            f"pages/{kind}{page_id}.html": [html]
            for page_id, kind, html in tables["meta_pages"]
        },
        **group_by_key(
            (f"config/{name}.txt", text) for name, _, text in tables["config_lines"]
        ),
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    cli.main(
        [
            "import_files",
            str(tmp_path),
            "--output-dir",
            output,
            "--result-dir",
            str(tmp_path / "sizes"),
        ]
    )
    assert dict(collect_rows(spark.read.parquet(str(tmp_path / "sizes"))))[
        "basket_lines"
    ] == len(files["basket/all.csv"])
    assert_same_rows(
        long_tables.melt_cells(spark, output), results.melt_cells(expected_awkward)
    )


def test_import_fails_without_withdrawals_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="withdrawals"):
        importing.import_files(spark, str(tmp_path))
