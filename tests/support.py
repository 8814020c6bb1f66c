"""Test helpers for comparing results and reading job output."""

import gzip
import math
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.brute_force.study import plain
from tests.deliveries import SCHEMAS
from unbasket.plain_sql import build_job_sql


def generate_all_strings(alphabet, max_length):
    """Return every string over `alphabet` with at most `max_length` characters."""
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def collect_rows(result):
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(map(plain, column.to_pylist()) for column in result.columns))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def run_reference_sql(job, input_dir):
    """Run the job's reference SQL in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(build_job_sql(job)).fetchall()


def read_part_files(output_dir):
    """Return the text of each Spark part file in a directory, ordered by file name."""
    files = sorted(Path(output_dir).glob("part-*"))
    return [
        (gzip.decompress if file.suffix == ".gz" else bytes)(file.read_bytes()).decode()
        for file in files
    ]
