"""Tests that streaming jobs produce the same tables regardless of input order, batching and restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import results
from tests.deliveries import (
    START,
    append_rows,
    generate_edge_case_tables,
    write_delivery,
)
from tests.support import assert_same_rows, run_reference_sql
from unbasket.streaming import ingest, micro_batches, monitors

STREAMING_TABLES = ("basket_lines", "staged_rows")


def run_incrementally_with_crash(spark, job, folder, monkeypatch, late_lists=False):
    """Run a job on a third of the rows, then on the rest with a crash after a batch's writes, then restart it."""
    tables = generate_edge_case_tables()
    withdrawals = sorted(tables["withdrawal_lines"], reverse=True)
    initial = {name: tables[name][0::3] for name in STREAMING_TABLES} | {
        "withdrawal_lines": withdrawals[: 3 if late_lists else None]
    }
    delivery = write_delivery(folder / "delivery", **tables | initial)
    output = str(folder / "output")
    job(spark, delivery, output)
    for offset in (1, 2):
        for name in STREAMING_TABLES:
            append_rows(delivery, name, tables[name][offset::3])
    append_rows(delivery, "withdrawal_lines", withdrawals)

    def catch_up_with_crash(stream, output_dir, process_batch):
        def process_batch_and_crash(batch, batch_no):
            process_batch(batch, batch_no)
            raise OSError("power cut")

        micro_batches.catch_up(stream, output_dir, process_batch_and_crash)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(f"{job.__module__}.catch_up", catch_up_with_crash)
        job(spark, delivery, output, files_per_batch=1)
    result = job(spark, delivery, output, files_per_batch=1)
    assert Path(output, "checkpoint", "commits", "2").exists()
    return result, output


@pytest.mark.parametrize(
    "job",
    [
        monitors.stream_load_progress,
        monitors.stream_consent_breaches,
        monitors.stream_orphan_rows,
    ],
)
def test_monitors_handle_late_files_and_restarts(
    spark, awkward, tmp_path, monkeypatch, job
):
    result, _ = run_incrementally_with_crash(
        spark, job, tmp_path, monkeypatch, late_lists=True
    )
    assert_same_rows(result, run_reference_sql(job, awkward))


def test_streamed_cells_match_melted_basket(
    spark, expected_awkward, tmp_path, monkeypatch
):
    _, output = run_incrementally_with_crash(
        spark, ingest.stream_basket_cells, tmp_path, monkeypatch
    )
    assert_same_rows(
        ingest.read_stored_answers(spark, output), results.melt_cells(expected_awkward)
    )
    bad_lines = [
        row[:2]
        for row in results.ingest_basket(expected_awkward)
        if row[1] in ("ragged", "bad_id")
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("line_id", "reason"),
        bad_lines,
    )


def test_late_participant_row_updates_only_matching_orphans(spark, tmp_path, output):
    orphans = [(eid, 1, "notes", str(eid), 0, 0, [], START) for eid in range(50)]
    delivery = write_delivery(tmp_path / "delivery", staged_rows=orphans)
    assert monitors.stream_orphan_rows(spark, delivery, output).count() == 50
    append_rows(delivery, "staged_rows", [(99, 1, "participant", "7", 0, 0, [], START)])
    assert monitors.stream_orphan_rows(spark, delivery, output).count() == 49
    latest_part = str(max(Path(output, "uncovered").iterdir()))
    assert_same_rows(
        spark.read.parquet(latest_part).select("eid", "covered"), [(7, True)]
    )


def test_late_withdrawal_list_looks_up_only_ids_whose_earliest_withdrawal_changed(
    spark, tmp_path, output, monkeypatch
):
    def lookup_spy(stored, participants, original_lookup=monitors._rows_of):
        looked_up_eids.extend(row.eid for row in participants.collect())
        return original_lookup(stored, participants)

    rows = [(eid, 1, "notes", str(eid), 0, 0, [], START) for eid in range(50)]
    looked_up_eids = []
    delivery = write_delivery(
        tmp_path / "delivery",
        staged_rows=rows,
        withdrawal_lines=[(START - timedelta(1), "3")],
    )
    monkeypatch.setattr(monitors, "_rows_of", lookup_spy)
    monitors.stream_consent_breaches(spark, delivery, output)
    append_rows(delivery, "withdrawal_lines", [(START, "3"), (START, "40")])
    assert_same_rows(
        monitors.stream_consent_breaches(spark, delivery, output).select("eid"),
        [(3,), (40,)],
    )
    assert looked_up_eids == [40]
