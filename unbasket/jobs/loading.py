"""Jobs that load staged rows into typed tables while enforcing relational constraints."""

import logging
from contextlib import suppress
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import literal_list
from unbasket.operators.lookups import materialise_lookup
from unbasket.operators.staging import IS_ROOT, ROW_KEY, Staging, compute_chunk_outcomes
from unbasket.session import run_concurrently
from unbasket.sinks import sql_scripts
from unbasket.sinks.warehouse import Warehouse
from unbasket.storage import materialise, new_folder, store
from unbasket.study import Study

log = logging.getLogger(__name__)

DEFAULT_NUM_COMMITS = 3


def staged_row_faults(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write staged rows that fail validation to ``quarantine/``, and return the failure reason for each."""
    output_dir = output_dir or new_folder(spark, "staged_row_faults")
    errors_df = store(
        Study(spark, input_dir).staged.faults(), f"{output_dir}/quarantine"
    )
    return errors_df.selectExpr(
        "row_id", "chunk_id", "target_table", "fault", "bad_column"
    )


def load_staged_chunks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    commits: int = DEFAULT_NUM_COMMITS,
) -> DataFrame:
    """Append each staged chunk to the typed tables atomically, and return each chunk's outcome.

    An invalid row fails only its own chunk. Chunks already loaded into ``output_dir`` are skipped.
    Chunks are committed in up to ``commits`` batches, so an interruption loses only the batch in progress.
    """
    staging = Study(spark, input_dir).staged
    warehouse = Warehouse(
        spark, output_dir or new_folder(spark, "load_staged_chunks"), staging.tables
    )
    load_pending_chunks(staging, warehouse, commits)
    loaded_counts_df = (
        warehouse.row_origins()
        .groupBy("chunk_id")
        .agg(
            F.expr("count(*) AS n_loaded"),
            F.expr("count(DISTINCT target_table) AS n_tables"),
        )
    )
    return warehouse.outcomes().join(loaded_counts_df, "chunk_id", "left").fillna(0)


def resume_chunk_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a load halfway, resume it, and return per-table counts.

    The first attempt commits half of the valid chunks, then fails after writing the participant rows of the rest.
    To resume a real load, rerun :func:`load_staged_chunks` with the same ``output_dir``.
    """
    staging = Study(spark, input_dir).staged
    warehouse = Warehouse(
        spark, output_dir or new_folder(spark, "resume_chunk_load"), staging.tables
    )
    with suppress(_SimulatedFailure):
        load_pending_chunks(
            staging,
            _FailingWarehouse(spark, warehouse.folder, staging.tables),
            commits=2,
        )
    load_pending_chunks(staging, warehouse, commits=1)
    table_counts_df = (
        warehouse.row_origins()
        .groupBy("target_table")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT eid) AS n_participants"),
            F.expr("count(DISTINCT chunk_id) AS n_chunks"),
        )
    )
    return staging.table_names().join(table_counts_df, "target_table", "left").fillna(0)


def insert_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate INSERT statements for the valid staged rows of consenting participants.

    Intended for databases that don't support bulk loading. Each chunk's script goes to ``scripts/chunk_id=<n>``.
    """
    output_dir = output_dir or new_folder(spark, "insert_statements")
    study = Study(spark, input_dir)
    staging, withdrawn = run_concurrently(
        spark, lambda: study.staged, lambda: study.withdrawn
    )
    rendered_df = sql_scripts.with_statements(staging.sound(withdrawn), staging.tables)
    columns = ["row_id", "chunk_id", "target_table", "statement"]
    statements_df = store(rendered_df.selectExpr(*columns), f"{output_dir}/statements")
    n_statements, _ = run_concurrently(
        spark,
        statements_df.count,
        lambda: sql_scripts.write_scripts(
            statements_df, staging.tables, f"{output_dir}/scripts", "row_id"
        ),
    )
    log.info("Wrote %d insert statements", n_statements)
    return statements_df.drop("target_table")


def load_pending_chunks(staging: Staging, warehouse: Warehouse, commits: int) -> None:
    """Load the valid chunks that are not yet in the warehouse, and record each chunk's outcome in its commit log.

    Invalid rows are written to ``errors/``.
    """
    participants_df = None
    if warehouse.committed_loads():
        staging = staging.without(
            materialise_lookup(
                warehouse.outcomes().where("status = 'loaded'").select("chunk_id")
            )
        )
        participants_df = warehouse.row_origins().where(IS_ROOT)
    errors_df = store(
        staging.faults(participants_df),
        f"{warehouse.folder}/errors/attempt={warehouse.begin()}",
    )
    outcomes_df, failed_chunks = run_concurrently(
        warehouse.spark,
        lambda: materialise(compute_chunk_outcomes(staging.rows, errors_df)),
        lambda: materialise_lookup(errors_df.select("chunk_id").distinct()),
    )
    for predicate in _build_chunk_range_predicates(outcomes_df, commits):
        load_id = warehouse.begin()
        warehouse.write(
            load_id,
            staging.where(predicate)
            .without(failed_chunks)
            .rows.select(*ROW_KEY, "chunk_id", "cell_values"),
        )
        warehouse.commit(load_id, outcomes_df.where(predicate))
        log.info(
            "Committed load %s; outcomes and errors are in %s",
            load_id,
            warehouse.folder,
        )


def _build_chunk_range_predicates(outcomes_df: DataFrame, n_ranges: int) -> list[str]:
    """Return predicates that split all chunks into up to ``n_ranges`` ranges with similar numbers of valid chunks."""
    quantiles = literal_list(i / n_ranges for i in range(1, n_ranges + 1))
    (upper_bounds,) = (
        outcomes_df.where("status = 'loaded'")
        .selectExpr(f"percentile_approx(chunk_id, array({quantiles}))")
        .first()
    )
    bound_predicates = [
        "false",
        *(f"chunk_id <= {bound}" for bound in sorted(set(upper_bounds or []))[:-1]),
        "true",
    ]
    return [
        f"{current} AND NOT {previous}"
        for previous, current in pairwise(bound_predicates)
    ]


class _SimulatedFailure(Exception):
    pass


class _FailingWarehouse(Warehouse):
    """Warehouse that simulates a mid-write failure on every load after the first commit."""

    def write(self, load_id: str, df: DataFrame) -> None:
        if self.committed_loads():
            super().write(load_id, df.where(IS_ROOT))
            raise _SimulatedFailure
        super().write(load_id, df)
