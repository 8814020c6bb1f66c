"""Compare every job that has an exact result with its brute-force or plain SQL reference implementation."""

from importlib.resources import files

import pytest

from tests.brute_force import results
from tests.brute_force.study import Study
from tests.deliveries import generate_edge_case_tables, write_delivery
from tests.support import assert_same_rows, run_reference_sql
from unbasket.cli import find_jobs

JOBS = find_jobs()
JOBS_WITH_BRUTE_FORCE = [name for name in JOBS if hasattr(results, name)]
JOBS_WITH_SQL = sorted(
    path.stem for path in files("unbasket").rglob("*.sql") if path.stem in JOBS
)
EMPTY_INPUT_JOBS = [
    *(
        "basket_to_tables",
        "ingest_basket",
        "split_basket",
        "load_converted_chunks",
        "column_profile",
    ),
    *("export_tables", "purge_withdrawn", "reconcile_export"),
]


def run(name, spark, delivery):
    result = JOBS[name](spark, delivery)
    assert result.sparkSession is spark
    return result


@pytest.mark.parametrize("name", JOBS_WITH_BRUTE_FORCE)
def test_job_matches_brute_force(spark, delivery, expected, name):
    assert_same_rows(run(name, spark, delivery), getattr(results, name)(expected))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, delivery, name):
    assert_same_rows(
        run(name, spark, delivery), run_reference_sql(JOBS[name], delivery)
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_job_handles_metadata_only_delivery(spark, tmp_path, name):
    folder = write_delivery(
        tmp_path,
        **generate_edge_case_tables() | {"basket_lines": [], "staged_rows": []}
    )
    expected = (
        run_reference_sql(JOBS[name], folder)
        if name in JOBS_WITH_SQL
        else getattr(results, name)(Study(folder))
    )
    assert_same_rows(run(name, spark, folder), expected)


def test_reference_results_are_non_empty_for_edge_case_delivery(
    awkward, expected_awkward
):
    assert [
        name
        for name in JOBS_WITH_BRUTE_FORCE
        if not list(getattr(results, name)(expected_awkward))
    ] == []
    assert [
        name for name in JOBS_WITH_SQL if not run_reference_sql(JOBS[name], awkward)
    ] == []
