"""Tests for the output files and catalog tables written by the basket jobs."""

import csv
import io
import json
import os
from pathlib import Path

import duckdb
import pytest

import unbasket
from tests.brute_force import results
from tests.brute_force.formats import read_as
from tests.brute_force.study import Study, group_by_key
from tests.support import assert_same_rows, read_part_files
from unbasket.jobs import harmonise
from unbasket.plans.tables import Table
from unbasket.sinks.catalog import Database, catalog_name


def assert_tables_match(spark, database, study):
    for name, expected_rows in study.contents.items():
        table_df = spark.table(f"{database}.{catalog_name(name)}")
        assert table_df.dtypes == study.schemas[name]
        assert_same_rows(table_df, expected_rows)


def test_full_run_then_rebuild_then_create_schema(
    spark, awkward, expected_awkward, output
):
    harmonise.basket_to_tables(spark, awkward, output, "life_cycle")
    assert_tables_match(spark, "life_cycle", expected_awkward)
    assert_same_rows(
        spark.read.parquet(f"{output}/rejects"), results.cast_rejects(expected_awkward)
    )
    assert_same_rows(
        spark.table("life_cycle.data_dictionary"),
        results.code_dictionary(expected_awkward),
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

    original_files = sorted(Path(output, "tables", "lifestyle_habits").iterdir())
    harmonise.rebuild_tables(spark, awkward, output, "life_cycle")
    rebuilt = Study(awkward, rebuild=True)
    assert_tables_match(spark, "life_cycle", rebuilt)
    assert (
        sorted(Path(output, "tables", "lifestyle_habits").iterdir()) == original_files
    )
    other_codes = [
        row
        for row in results.code_dictionary(expected_awkward)
        if row[2] not in rebuilt.tables
    ]
    assert_same_rows(
        spark.table("life_cycle.data_dictionary"),
        [*other_codes, *results.code_dictionary(rebuilt)],
    )
    other_rejects = [
        row
        for row in results.cast_rejects(expected_awkward)
        if row[4] not in rebuilt.tables
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/rejects"),
        [*other_rejects, *results.cast_rejects(rebuilt)],
    )

    harmonise.create_schema(spark, awkward, output, "life_cycle")
    for name, schema in expected_awkward.schemas.items():
        table_df = spark.table(f"life_cycle.{catalog_name(name)}")
        assert table_df.dtypes == schema and table_df.isEmpty()


def test_single_table_can_be_read_without_full_run(spark, awkward, expected_awkward):
    study = unbasket.Study(spark, awkward)
    assert_same_rows(
        study.table("habits_diet"), expected_awkward.contents["habits_diet"]
    )
    with pytest.raises(ValueError, match="habits_diet"):
        study.table("diet")


def test_sequence_keys_follow_natural_key_order(
    spark, awkward, expected_awkward, output
):
    harmonise.basket_to_tables(spark, awkward, output, sequence_keys=True)
    rows = sorted(expected_awkward.contents["t_2_card_game"], key=lambda row: row[:3])
    expected = [(ref_id, *row) for ref_id, row in enumerate(rows, 1)]
    assert_same_rows(spark.read.parquet(f"{output}/tables/t_2_card_game"), expected)

    first_columns_df = harmonise.rebuild_tables(spark, awkward, output).where(
        "ordinal = 1"
    )
    assert {row.column_name for row in first_columns_df.collect()} == {"ref_id"}
    expected = [
        (ref_id, eid, eid)
        for ref_id, eid in enumerate(sorted(expected_awkward.kept), 1)
    ]
    assert_same_rows(spark.read.parquet(f"{output}/tables/participant"), expected)
    harmonise.create_schema(spark, awkward, output, sequence_keys=True)
    assert spark.read.parquet(f"{output}/tables/t_2_card_game").columns[:2] == [
        "ref_id",
        "eid",
    ]


def test_register_resolves_relative_table_location(spark, tmp_path):
    relative_path = os.path.relpath(tmp_path / "my export")
    spark.range(3).write.parquet(f"{relative_path}/numbers")
    database = Database(spark, relative_path)
    database.register(
        {"numbers": f"{relative_path}/numbers"}, {"numbers": spark.range(0).schema}
    )
    assert database.table("numbers").count() == 3


def test_register_refuses_to_replace_managed_table(spark, output):
    database = Database(spark, output)
    spark.range(3).write.saveAsTable(database.qualified("owned"))
    with pytest.raises(ValueError, match="not an external table"):
        database.register({"owned": output})
    assert database.table("owned").count() == 3


def test_load_manifests_reference_csv_files_with_all_rows(
    spark, awkward, expected_awkward, output
):
    stale_partition = Path(output, "csv", "participant", "chunk_id=99")
    stale_partition.mkdir(parents=True)
    harmonise.convert_chunks_to_csv(spark, awkward, output)
    assert not stale_partition.exists()

    loaded_rows = []
    for manifest_dir in Path(output, "load_lists").glob("chunk_id=*"):
        entries = [
            json.loads(line)
            for line in "".join(read_part_files(manifest_dir)).splitlines()
        ]
        assert entries[0]["table_name"] == "participant"
        for entry in entries:
            names, types = zip(*expected_awkward.schemas[entry["table_name"]])
            for text in read_part_files(entry["files"]):
                header, *records = csv.reader(
                    io.StringIO(text, newline=""),
                    delimiter=entry["delimiter"],
                    strict=True,
                )
                assert header == entry["columns"] == list(names)
                loaded_rows += [
                    (entry["table_name"], tuple(map(read_as, record, types)))
                    for record in records
                ]
    for name, expected_rows in expected_awkward.contents.items():
        assert_same_rows(group_by_key(loaded_rows)[name], expected_rows)


def test_sql_scripts_build_same_tables_in_duckdb(
    spark, awkward, expected_awkward, output
):
    harmonise.schema_script(spark, awkward, output)
    harmonise.convert_chunks_to_sql(spark, awkward, output)
    (ddl,) = read_part_files(f"{output}/schema_sql")
    assert (
        'CONSTRAINT "HABITS_DIET_F_K1" FOREIGN KEY' in ddl
        and '"visit_date" DATE, -- field 2101' in ddl
    )
    assert f"\n-- {' --> '.join(expected_awkward.categories[32].labels)}\n" in ddl
    with duckdb.connect() as connection:
        # Without a scale, DuckDB's NUMERIC would keep only three decimal places.
        connection.execute(ddl.replace('" NUMERIC', '" DOUBLE'))
        for script_dir in Path(output, "scripts").glob("chunk_id=*"):
            connection.execute("".join(read_part_files(script_dir)))
        for name, expected_rows in expected_awkward.contents.items():
            actual_rows = sorted(connection.sql(f'FROM "{name}"').fetchall())
            assert [row[0] for row in actual_rows] == list(
                range(1, len(expected_rows) + 1)
            )
            assert_same_rows([row[1:] for row in actual_rows], expected_rows)
        codes = group_by_key(
            (row[-1], row) for row in results.code_dictionary(expected_awkward)
        )
        assert_same_rows(
            connection.sql("FROM data_dictionary").fetchall(),
            [row[2:7] for row in codes[False]],
        )
        assert_same_rows(spark.read.parquet(f"{output}/too_long_codes"), codes[True])
        connection.execute(ddl)
        assert connection.sql("FROM participant").fetchall() == []
