"""Maintenance jobs for loaded tables: upserts, withdrawals, surrogate keys and reshaping."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import literal
from unbasket.functions.values import count_filled
from unbasket.jobs.known_fields import ACHES_TABLE, WRISTBAND_DAYS_TABLE
from unbasket.operators.ranks import range_predicates, add_row_numbers
from unbasket.operators.staging import ROW_KEY, ROW_VERSION
from unbasket.plans.tables import KEY_TYPES
from unbasket.session import run_concurrently
from unbasket.sinks.merge_table import MergeTable
from unbasket.sinks.row_store import RowStore
from unbasket.storage import new_folder, publish, scratch_folder
from unbasket.study import Study

log = logging.getLogger(__name__)

WRISTBAND_VALUES = {"steps": "int", "sleep_hours": "double"}
DAYS_WORN = 7
NO_ACHES_FLAG = "r_none"


def merge_staged_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert staged rows by table and key into ``current_rows/``. Returns the latest row for each key.

    The most recently staged version of a key replaces the whole row, regardless of which batch it arrives in.
    """
    output_dir = output_dir or new_folder(spark, "merge_staged_rows")
    study = Study(spark, input_dir)
    staging, withdrawn, batch_predicates = run_concurrently(
        spark,
        lambda: study.staged,
        lambda: study.withdrawn,
        lambda: range_predicates(
            study.delivery.table("staged_rows"), "row_id", batches
        ),
    )
    rows = staging.usable().selectExpr(*ROW_KEY, *ROW_VERSION, "cell_values")
    table = MergeTable(
        spark, f"{output_dir}/current_rows", rows.schema, ROW_KEY, ROW_VERSION
    )
    current = table.merge_all(
        [rows.where(predicate) for predicate in batch_predicates], withdrawn
    )
    return current.selectExpr(
        "target_table",
        *KEY_TYPES,
        "row_id",
        f"{count_filled('cell_values')} AS n_filled",
    )


def purge_withdrawn(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete withdrawn participants from the row store. Returns the before and after counts per table.

    If ``output_dir`` has no store yet, the staged rows are written and purged in a scratch folder first, so none
    of those participants' data is left behind. Files from an earlier run are not deleted: they are moved out of
    the store to ``to_destroy/`` for the data owner to destroy.
    """
    output_dir = output_dir or new_folder(spark, "purge_withdrawn")
    study = Study(spark, input_dir)
    store = RowStore(spark, f"{output_dir}/stored_rows")
    if store.exists():
        purge_counts = store.purge(study.withdrawn, f"{output_dir}/to_destroy")
        log.warning(
            "Any files in %s/to_destroy hold rows of withdrawn participants", output_dir
        )
    else:
        with scratch_folder(spark) as scratch_dir:
            new_store = RowStore(spark, f"{scratch_dir}/stored_rows")
            rows = study.delivery.table("staged_rows")
            run_concurrently(
                spark, lambda: new_store.fill(rows), lambda: study.withdrawn
            )
            purge_counts = new_store.purge(study.withdrawn, f"{scratch_dir}/purged")
            if new_store.exists():
                publish(spark, new_store.folder, store.folder, "part")
    remaining_counts = store.read().groupBy("target_table").count()
    return purge_counts.join(remaining_counts, "target_table", "left").selectExpr(
        "target_table",
        "n_before",
        "n_deleted",
        "coalesce(count, 0) AS n_after",
        "n_participants",
    )


def surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign deterministic, sequential surrogate keys to each table's current rows in key order, starting at 1."""
    rows = Study(spark, input_dir).consented().current(columns=()).drop("staged_at")
    numbered = add_row_numbers(rows, ["target_table"], list(KEY_TYPES), "ref_id")
    return numbered.selectExpr("target_table", "ref_id", *KEY_TYPES, "row_id")


def rows_to_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot a week of wristband rows into per-day columns. Rows for days outside that week are only counted."""
    daily_rows = (
        Study(spark, input_dir)
        .consented(WRISTBAND_DAYS_TABLE)
        .current_values(WRISTBAND_VALUES)
    )
    return daily_rows.groupBy("eid", "instance_id").agg(
        *(
            F.expr(f"max(IF(array_index = {day}, {name}, NULL)) AS {name}_{day}")
            for name in WRISTBAND_VALUES
            for day in range(DAYS_WORN)
        ),
        F.expr(
            f"count_if(array_index < 0 OR array_index >= {DAYS_WORN}) AS n_unplaced"
        ),
    )


def flags_to_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the aches table's 0/1 flags to a list of answers, marking rows that combine "none" with another."""
    staging = Study(spark, input_dir).consented(ACHES_TABLE)
    answer_by_flag = {
        f"flag_{index}": column.name
        for index, column in enumerate(staging.table(ACHES_TABLE).columns)
    }
    answer_exprs = ", ".join(
        f"IF({flag} = 1, {literal(answer)}, NULL)"
        for flag, answer in answer_by_flag.items()
    )
    invalid_count_expr = " + ".join(
        f"IF({flag} IN (0, 1), 0, 1)" for flag in answer_by_flag
    )
    return (
        staging.current_values(dict.fromkeys(answer_by_flag, "int"))
        .selectExpr("*", f"array_compact(array({answer_exprs})) AS chosen")
        .selectExpr(
            *KEY_TYPES,
            "IF(size(chosen) = 0, NULL, array_join(chosen, '|')) AS answers",
            "size(chosen) AS n_set",
            f"{invalid_count_expr} AS n_unreadable",
            f"array_contains(chosen, '{NO_ACHES_FLAG}') AND size(chosen) > 1 AS contradictory",
        )
    )
