"""Tests for physical plan properties that cannot be verified from results on small inputs."""

import re
from pathlib import Path
from threading import Lock

import pytest

from tests.support import assert_same_rows
from unbasket.jobs import (
    category_tables,
    delivery_checks,
    exports,
    harmonise,
    loading,
    long_tables,
    profiles,
    records,
    upkeep,
)
from unbasket.operators.versions import latest


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def operators_of(spark, awkward, plan_of, monkeypatch):
    """Provide a function that runs a job and returns the physical plan operators of its writes and its result."""
    df_class = type(spark.range(0))
    plans = []
    lock = Lock()
    get_writer = df_class.write.fget

    def spy_write(df):
        with lock:
            plans.append(plan_of(df, "formatted"))
        return get_writer(df)

    def run_job(job):
        spy_write(job(spark, awkward))
        return re.findall(
            r"^\(\d+\) (.*?)\n\n", "".join(plans), re.MULTILINE | re.DOTALL
        )

    monkeypatch.setattr(df_class, "write", property(spy_write))
    return run_job


def count_shuffles(column, operators):
    return sum(
        bool(re.match(rf"Exchange\nInput .*\b{column}#", operator))
        for operator in operators
    )


@pytest.mark.parametrize(
    ("job", "payload"),
    [(records.ingest_basket, "line_text"), (harmonise.basket_to_tables, "cells")],
)
def test_records_are_parsed_once_and_only_duplicates_are_shuffled(
    operators_of, monkeypatch, job, payload
):
    def spy_latest(df, *args):
        deduplicated_eids.update(row.eid for row in df.select("eid").collect())
        return latest(df, *args)

    deduplicated_eids = set()
    for module in ("unbasket.jobs.records", "unbasket.sinks.fan_out"):
        monkeypatch.setattr(f"{module}.latest", spy_latest)
    operators = operators_of(job)
    assert (
        sum(
            operator.startswith(("ArrowEvalPython", "MapInArrow"))
            for operator in operators
        )
        == 1
    )
    assert (
        count_shuffles(payload, operators) == 1
        and count_shuffles("cell_values", operators) == 0
    )
    assert {1, 2} <= deduplicated_eids <= {1, 2, 4, 10, 11, 12, 13, 14}


@pytest.mark.parametrize(
    ("job", "payload"),
    [
        (loading.insert_statements, "cell_values"),
        (loading.staged_row_faults, "cell_values"),
        (records.split_basket, "line_text"),
        (harmonise.basket_to_tables, "line_text"),
    ],
)
def test_payload_is_shuffled_once_without_broadcast_joins(
    operators_of, nothing_is_small, job, payload
):
    assert count_shuffles(payload, operators_of(job)) == 1


def test_export_shuffles_cell_values_once(operators_of):
    assert count_shuffles("cell_values", operators_of(exports.export_tables)) == 1


def test_header_filter_is_pushed_down_to_scan(operators_of):
    scans = [
        op
        for op in operators_of(delivery_checks.header_check)
        if re.search("ReadSchema: .*line_text", op)
    ]
    assert scans and all("EqualTo(line_no,1)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (long_tables.route_rows, 1),
        (long_tables.choice_flags, 1),
        (category_tables.flag_columns, 1),
        (profiles.array_usage, 3),
    ],
)
def test_grouping_cells_per_participant_adds_no_shuffle(
    spark, awkward, plan_of, job, shuffles
):
    assert plan_of(job(spark, awkward)).count("Exchange hashpartitioning") == shuffles


def test_older_versions_are_dropped_before_the_shuffle(spark, plan_of):
    latest_df = latest(
        spark.range(3000).selectExpr("id % 3 AS key", "id"), ["key"], ["id"]
    )
    assert "WindowGroupLimit" in plan_of(latest_df).partition("Exchange")[2]
    assert_same_rows(latest_df, [(0, 2997), (1, 2998), (2, 2999)])


def test_target_table_filter_is_pushed_down_to_scan(spark, awkward, plan_of):
    assert "EqualTo(target_table,wristband_days)" in plan_of(
        upkeep.rows_to_columns(spark, awkward), "formatted"
    )


def test_key_constraint_checks_prune_value_columns(spark, awkward, plan_of):
    plan = plan_of(delivery_checks.constraint_report(spark, awkward), "formatted")
    assert (
        "ReadSchema: struct<target_table:string,eid:string,instance_id:int,array_index:int>"
        in plan
    )


def test_parallel_write_produces_one_file_per_table_and_chunk(
    spark, awkward, configure, output
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    harmonise.convert_chunks_to_csv(spark, awkward, output)
    assert {
        len(list(chunk_dir.glob("part-*")))
        for chunk_dir in Path(output, "csv").glob("*/chunk_id=*")
    } == {1}
