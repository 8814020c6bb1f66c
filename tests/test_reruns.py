"""Tests that rerunning a job into the same output folder removes dropped tables and withdrawn participants."""

from pathlib import Path

import pytest

from tests.deliveries import (
    START,
    append_rows,
    generate_edge_case_tables,
    write_delivery,
)
from unbasket.jobs import exports, harmonise, upkeep
from unbasket.sinks.catalog import Database
from unbasket.streaming import ingest

LEAVER = 11
CATEGORY_TABLE = "habits_diet"
STAGED_TABLE = "postal_letters"


@pytest.fixture(scope="module")
def later(tmp_path_factory):
    tables = generate_edge_case_tables()
    tables["withdrawal_lines"].append((START, str(LEAVER)))
    tables["config_lines"].append(("table_settings", 99, f"{CATEGORY_TABLE}=exclude"))
    tables["staged_columns"] = [
        column for column in tables["staged_columns"] if column[0] != STAGED_TABLE
    ]
    return write_delivery(tmp_path_factory.mktemp("later"), **tables)


def find_withdrawn_participant_rows(spark, folder):
    """Count the withdrawn participant's rows in all non-hidden Parquet files under the folder, including stale ones."""
    df = (
        spark.read.schema("eid bigint")
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    return df.where(f"eid = {LEAVER}").count()


@pytest.mark.parametrize("rerun", [harmonise.basket_to_tables, harmonise.create_schema])
def test_rerun_removes_stale_data_from_export_and_catalog(
    spark, awkward, later, tmp_path, rerun
):
    output = str(tmp_path / "my output")
    harmonise.basket_to_tables(spark, awkward, output)
    database = Database(spark, f"{output}/tables")
    spark.range(3).write.parquet(external_path := str(tmp_path / "elsewhere"))
    database.register({"someone_elses": external_path})
    assert database.table(CATEGORY_TABLE).count() and find_withdrawn_participant_rows(
        spark, f"{output}/tables"
    )

    rerun(spark, later, output)
    assert not spark.catalog.tableExists(database.qualified(CATEGORY_TABLE))
    assert not Path(
        output, "tables", CATEGORY_TABLE
    ).exists() and not find_withdrawn_participant_rows(spark, f"{output}/tables")
    assert database.table("someone_elses").count() == 3


def test_rerun_removes_excluded_table_from_converted_chunks(
    spark, awkward, later, output
):
    for delivery in (awkward, later):
        harmonise.convert_chunks_to_csv(spark, delivery, output)
        assert Path(output, "csv", CATEGORY_TABLE).exists() == (delivery == awkward)


def test_rerun_of_staged_export_and_crawl_removes_stale_data(
    spark, awkward, later, output
):
    for delivery in (awkward, later):
        exports.export_tables(spark, delivery, output)
        exports.crawl_exports(spark, delivery, output)
        is_registered = spark.catalog.tableExists(
            Database(spark, f"{output}/tables").qualified(STAGED_TABLE)
        )
        assert (
            is_registered
            == bool(find_withdrawn_participant_rows(spark, f"{output}/tables"))
            == (delivery == awkward)
        )


def test_rerun_purges_withdrawn_participant_from_all_merge_table_parts(
    spark, awkward, later, output
):
    for delivery in (awkward, later):
        upkeep.merge_staged_rows(spark, delivery, output)
        assert bool(
            find_withdrawn_participant_rows(spark, f"{output}/current_rows")
        ) == (delivery == awkward)
    assert len(list(Path(output, "current_rows").iterdir())) == 1


def test_merge_never_writes_already_withdrawn_participant(spark, later, output):
    upkeep.merge_staged_rows(spark, later, output)
    all_rows = spark.read.schema("eid bigint").parquet(
        *map(str, Path(output).rglob("*.parquet"))
    )
    assert all_rows.count() and all_rows.where(f"eid = {LEAVER}").isEmpty()


def test_rerun_purges_withdrawn_participant_from_streamed_cells_and_quarantine(
    spark, tmp_path, output
):
    def ingest_and_count_participant_rows():
        ingest.stream_basket_cells(spark, delivery, output)
        quarantined = spark.read.parquet(f"{output}/quarantine").where(
            f"line_text LIKE '{LEAVER},%'"
        )
        stored = ingest.read_stored_answers(spark, output).where(f"eid = {LEAVER}")
        return (
            stored.count(),
            find_withdrawn_participant_rows(spark, f"{output}/cells"),
            quarantined.count(),
        )

    delivery = write_delivery(tmp_path / "delivery", **generate_edge_case_tables())
    assert all(ingest_and_count_participant_rows())
    append_rows(delivery, "withdrawal_lines", [(START, str(LEAVER))])
    assert not any(ingest_and_count_participant_rows())
