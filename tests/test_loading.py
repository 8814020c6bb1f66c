"""Tests for loading, merging and purging staged rows, including interruptions, retries and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.brute_force.formats import integer
from tests.deliveries import (
    SCHEMAS,
    START,
    append_rows,
    generate_edge_case_tables,
    write_delivery,
)
from tests.support import (
    assert_same_rows,
    read_part_files,
    run_reference_sql,
    collect_rows,
)
from unbasket import Study, storage
from unbasket.jobs import exports, loading, reconciling, upkeep
from unbasket.sinks import merge_table
from unbasket.sinks.merge_table import MergeTable
from unbasket.sinks.warehouse import Warehouse

COLUMNS = [
    ("participant", 1, "unique_participant_identifier", "BIGINT"),
    ("notes", 1, "note", "VARCHAR(5)"),
]


def chunks(path, eid_by_chunk):
    """Write a delivery with one participant row and one note row per chunk."""
    rows = [
        (2 * chunk_id + offset, chunk_id, table, str(eid), 0, 0, [str(eid)], START)
        for chunk_id, eid in eid_by_chunk.items()
        for offset, table in enumerate(["notes", "participant"])
    ]
    return write_delivery(path, staged_rows=rows, staged_columns=COLUMNS)


def test_invalid_rows_are_quarantined_unchanged(spark, awkward, output):
    invalid_ids = {
        row[0]
        for row in collect_rows(loading.staged_row_faults(spark, awkward, output))
    }
    quarantined_df = spark.read.parquet(f"{output}/quarantine").select(
        *SCHEMAS["staged_rows"]
    )
    assert_same_rows(
        quarantined_df,
        [
            row
            for row in generate_edge_case_tables()["staged_rows"]
            if row[0] in invalid_ids
        ],
    )


def test_uncommitted_load_is_invisible_and_restart_loads_each_chunk_once(
    spark, tmp_path, output
):
    loading.load_staged_chunks(spark, chunks(tmp_path / "first", {1: 10}), output)
    delivery = chunks(tmp_path / "later", {1: 10, 2: 20, 3: 123456})
    staging = Study(spark, delivery).staged
    warehouse = Warehouse(spark, output, staging.tables)
    warehouse.write(warehouse.begin(), staging.where("chunk_id = 2").rows)
    assert collect_rows(warehouse.read(staging.table("notes"))) == [(10, 0, 0, "10", 1)]

    for _ in range(2):
        outcomes_df = loading.load_staged_chunks(spark, delivery, output).select(
            "chunk_id", "first_fault", "n_loaded"
        )
        assert_same_rows(outcomes_df, [(1, None, 2), (2, None, 2), (3, "bad_value", 0)])
        assert_same_rows(
            warehouse.read(staging.table("notes")),
            [(10, 0, 0, "10", 1), (20, 0, 0, "20", 2)],
        )


@pytest.fixture
def late_sound_chunks(tmp_path):
    """Write a delivery of ten chunks, the first four of which have a note that exceeds the length limit."""
    return chunks(
        tmp_path / "delivery", {i: i * (1 if i > 4 else 100_000) for i in range(1, 11)}
    )


@pytest.fixture
def writes(monkeypatch):
    """Record the chunk IDs and target tables of each Warehouse.write call."""
    original_write, calls = Warehouse.write, []

    def spy_write(warehouse, load_id, df):
        calls.append(
            [
                set(values)
                for values in zip(*collect_rows(df.select("chunk_id", "target_table")))
            ]
        )
        original_write(warehouse, load_id, df)

    monkeypatch.setattr(Warehouse, "write", spy_write)
    return calls


def test_failed_load_keeps_committed_chunks(
    spark, late_sound_chunks, output, writes, monkeypatch
):
    def fail_second_commit(
        warehouse, load_id, outcomes_df, original_commit=Warehouse.commit
    ):
        if len(writes) == 2:
            raise OSError("power cut")
        original_commit(warehouse, load_id, outcomes_df)

    monkeypatch.setattr(Warehouse, "commit", fail_second_commit)
    with pytest.raises(OSError, match="power cut"):
        loading.load_staged_chunks(spark, late_sound_chunks, output)
    outcomes_df = loading.load_staged_chunks(spark, late_sound_chunks, output)
    assert_same_rows(
        outcomes_df.select("chunk_id", "n_loaded"),
        [(i, 2 * (i > 4)) for i in range(1, 11)],
    )
    assert writes[0][0] == {5, 6} and sorted(
        i for chunk_ids, _ in writes[2:] for i in chunk_ids
    ) == [7, 8, 9, 10]


def test_simulated_interruption_occurs_midway_through_valid_chunks(
    spark, late_sound_chunks, output, writes
):
    for _ in range(2):
        summary_df = loading.resume_chunk_load(spark, late_sound_chunks, output)
        assert_same_rows(summary_df, [("notes", 6, 6, 6), ("participant", 6, 6, 6)])
    tables = {"notes", "participant"}
    assert list(filter(None, writes)) == [
        [{5, 6, 7}, tables],
        [{8, 9, 10}, {"participant"}],
        [{8, 9, 10}, tables],
    ]


def test_reconciliation_detects_modified_export(spark, late_sound_chunks, output):
    reconciling.reconcile_export(spark, late_sound_chunks, output)
    notes_df = spark.read.parquet(notes_path := f"{output}/exported/tables/notes")
    changed_df = (
        notes_df.where("eid BETWEEN 6 AND 10")
        .union(notes_df.where("eid = 6"))
        .replace({"7": "7 ", "8": None})
    )
    storage.store(storage.materialise(changed_df), notes_path)
    findings_df = reconciling.reconcile_export(spark, late_sound_chunks, output).where(
        "target_table = 'notes'"
    )
    expected = [
        (5, "only_loaded", None),
        (6, "repeated", None),
        (7, "differs", "note"),
        (8, "differs", "note"),
    ]
    assert_same_rows(findings_df.select("eid", "finding", "first_column"), expected)
    assert_same_rows(
        spark.read.parquet(f"{output}/agreement"),
        [("notes", False, 4), ("participant", False, 4)],
    )


def test_rejects_duplicate_participant_across_loads(spark, tmp_path, output):
    loading.load_staged_chunks(spark, chunks(tmp_path / "first", {1: 10}), output)
    outcomes_df = loading.load_staged_chunks(
        spark, chunks(tmp_path / "later", {2: 10}), output
    )
    assert_same_rows(
        outcomes_df.select("chunk_id", "first_fault"),
        [(1, None), (2, "repeated_participant")],
    )


def test_failed_write_is_retried_once(spark, tmp_path, monkeypatch, caplog):
    original_store = storage.store
    failures = [PySparkException("connection reset")]

    def flaky_store(df, path):
        if "note" in df.columns and failures:
            raise failures.pop()
        return original_store(df, path)

    monkeypatch.setattr(storage, "store", flaky_store)
    assert (
        loading.load_staged_chunks(spark, chunks(tmp_path, {1: 10})).first().n_loaded
        == 2
    )
    assert "trying once more" in caplog.text


def test_each_script_contains_its_chunk_statements_with_participants_first(
    spark, awkward, output
):
    statements = collect_rows(loading.insert_statements(spark, awkward, output))
    statements.sort(
        key=lambda row: (not row[2].startswith("INSERT INTO participant "), row[0])
    )
    for chunk_id in {row[1] for row in statements}:
        script = "".join(read_part_files(f"{output}/scripts/chunk_id={chunk_id}"))
        assert script == "".join(
            sql + "\n"
            for _, row_chunk_id, sql in statements
            if row_chunk_id == chunk_id
        )


def test_export_and_crawl_are_idempotent(spark, awkward, output):
    for job in (exports.export_tables, exports.crawl_exports) * 2:
        assert_same_rows(job(spark, awkward, output), run_reference_sql(job, awkward))


def test_merge_is_idempotent_and_independent_of_batch_count(spark, awkward, output):
    for n_batches in (5, 1):
        merged_df = upkeep.merge_staged_rows(spark, awkward, output, n_batches)
        assert_same_rows(
            merged_df, run_reference_sql(upkeep.merge_staged_rows, awkward)
        )


def test_interrupted_merge_leaves_previous_state_readable(spark, output):
    table = MergeTable(spark, output, "id bigint, version int", ["id"], ["version"])
    table.merge(spark.range(2).selectExpr("id", "1 AS version"))
    writer = spark.range(9).selectExpr("id", "9 AS version").write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{output}/000000002-state"
    )
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    table.merge(spark.range(3).selectExpr("id", "int(2 * id) AS version"))
    assert_same_rows(table.read(), [(0, 1), (1, 2), (2, 4)])


def test_purge_removes_withdrawn_participants_from_all_files(
    spark, awkward, expected_awkward, output
):
    upkeep.purge_withdrawn(spark, awkward, output)
    actual = [
        row
        for file in Path(output).rglob("*.parquet")
        for row in collect_rows(pq.ParquetFile(file).read())
    ]
    expected = [
        row
        for row in generate_edge_case_tables()["staged_rows"]
        if integer(row[3]) not in expected_awkward.withdrawn
    ]
    assert_same_rows(actual, expected)
    assert (
        upkeep.purge_withdrawn(spark, awkward, output).where("n_deleted > 0").isEmpty()
    )


def test_subsequent_purge_moves_superseded_files_without_deleting_them(
    spark, tmp_path, output
):
    delivery = chunks(tmp_path / "delivery", {1: 10, 2: 20})
    upkeep.purge_withdrawn(spark, delivery, output)
    original_files = {file.name for file in Path(output).rglob("*.parquet")}
    append_rows(delivery, "withdrawal_lines", [(START, "20")])
    counts_df = upkeep.purge_withdrawn(spark, delivery, output)
    assert_same_rows(counts_df, [("notes", 2, 1, 1, 1), ("participant", 2, 1, 1, 1)])
    assert (
        collect_rows(spark.read.parquet(f"{output}/stored_rows").select("eid"))
        == [("10",)] * 2
    )
    assert {
        file.name for file in Path(output, "to_destroy").rglob("*.parquet")
    } == original_files


def test_multi_commit_load_matches_single_commit_load(spark, awkward, output):
    outcomes_df = loading.load_staged_chunks(spark, awkward, output, commits=3)
    assert_same_rows(
        outcomes_df, run_reference_sql(loading.load_staged_chunks, awkward)
    )
    assert len(storage.list_subfolders(spark, f"{output}/ledger")) == 3


def test_repeated_merges_trigger_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(merge_table, "MAX_LIVE_PARTS", 2)
    table = MergeTable(spark, output, "id bigint, version int", ["id"], ["version"])
    for version in range(3):
        table.merge(spark.range(version, 4).selectExpr("id", f"{version} AS version"))
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 2)])
    assert all("-state/" in file for file in table.read().inputFiles())
