"""Incremental ingestion of basket chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.operators.basket import RECORD_VERSION, Basket
from unbasket.operators.lookups import collect_metadata
from unbasket.plans.documentation import CELL_ADDRESS
from unbasket.session import run_concurrently
from unbasket.sinks.merge_table import MergeTable
from unbasket.sources.delivery import FILES_PER_MICRO_BATCH
from unbasket.storage import exists, materialise, new_folder, store
from unbasket.streaming.micro_batches import catch_up
from unbasket.study import Study

CELLS_SCHEMA = (
    "eid bigint, extracted_at timestamp, line_id bigint, "
    "cells array<struct<field_id bigint, instance_id int, array_index int, cell_value string>>"
)


def stream_basket_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_MICRO_BATCH,
) -> DataFrame:
    """Upsert each participant's latest answers as chunks arrive, and return a summary per participant.

    A record's cells are merged as one unit, so a newer record also clears the cells that it leaves empty.
    :func:`read_stored_answers` reads them in long format. Invalid records go to ``quarantine/``. Each run also
    purges the data of newly withdrawn participants from both outputs.
    """
    output_dir = output_dir or new_folder(spark, "stream_basket_cells")
    study = Study(spark, input_dir)
    table = _cell_table(spark, output_dir)
    columns = study.answer_columns()
    basket = study.basket
    quarantine_dir = f"{output_dir}/quarantine"

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch_basket = basket.with_lines(lines)
        run_concurrently(
            spark,
            lambda: table.merge(_cells_by_record(batch_basket, columns)),
            lambda: store(
                batch_basket.rejected(), f"{quarantine_dir}/batch_no={batch_id}"
            ),
        )

    catch_up(
        study.delivery.stream("basket_lines", files_per_batch),
        output_dir,
        process_batch,
    )
    # A participant may have withdrawn since an earlier run stored their record.
    run_concurrently(
        spark,
        lambda: table.purge(study.withdrawn),
        lambda: _purge_quarantine(basket, quarantine_dir),
    )
    return (
        table.read()
        .where("size(cells) > 0")
        .selectExpr(
            "eid",
            "line_id",
            "bigint(size(cells)) AS n_cells",
            "bigint(size(array_distinct(cells.field_id))) AS n_fields",
            "bigint(length(array_join(cells.cell_value, ''))) AS n_chars",
        )
    )


def read_stored_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the answers that :func:`stream_basket_cells` has stored so far, one row per cell."""
    return _cell_table(spark, output_dir).read().selectExpr("eid", "inline(cells)")


def _cell_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark, f"{output_dir}/cells", CELLS_SCHEMA, ["eid"], RECORD_VERSION
    )


def _purge_quarantine(basket: Basket, quarantine_dir: str) -> None:
    """Redact the text of withdrawn participants' records, rewriting only the affected batch partitions."""
    spark = basket.lines.sparkSession
    if exists(spark, quarantine_dir):
        redacted = basket.withhold(
            spark.read.parquet(quarantine_dir).where("line_text IS NOT NULL")
        )
        for (batch_id,) in collect_metadata(
            redacted.where("withheld").select("batch_no").distinct()
        ):
            batch_dir = f"{quarantine_dir}/batch_no={batch_id}"
            store(
                materialise(
                    basket.withhold(spark.read.parquet(batch_dir)).drop("withheld")
                ),
                batch_dir,
            )


def _cells_by_record(basket: Basket, columns: DataFrame) -> DataFrame:
    cell_expr = (
        f"IF(field_id IS NULL, NULL, struct({', '.join(CELL_ADDRESS)}, cell_value))"
    )
    return (
        basket.melt(columns, "left")
        .groupBy("eid", *RECORD_VERSION)
        .agg(F.expr(f"collect_list({cell_expr}) AS cells"))
    )
