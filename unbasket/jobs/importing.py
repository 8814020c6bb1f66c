"""Ingestion job that converts a study's raw files into a delivery. Runs before all other jobs."""

from pyspark.sql import DataFrame, SparkSession

from unbasket.operators.totals import row_counts
from unbasket.session import map_concurrently
from unbasket.sources import raw_files
from unbasket.sources.delivery import Delivery
from unbasket.storage import exists, new_folder, store

REQUIRED_INPUTS = ("basket", "fields.tsv", "pages", "withdrawals")


def import_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of raw files as a delivery in ``output_dir``, and return each table's row count.

    The input directory contains ``basket/`` with CSV files, the catalogue ``fields.tsv``, ``pages/`` with files named
    ``dictionary*.html``, ``codings*.html`` and ``categories*.html``, ``withdrawals/`` with lists of IDs, and
    optionally ``config/`` with the settings files. ``withdrawals/`` may be empty, but it must exist.
    """
    if missing := [
        name for name in REQUIRED_INPUTS if not exists(spark, f"{input_dir}/{name}")
    ]:
        raise FileNotFoundError(f"{input_dir} lacks {', '.join(missing)}.")
    delivery = Delivery(spark, output_dir or new_folder(spark, "import_files"))
    catalogue_df = raw_files.read_numbered_lines(spark, f"{input_dir}/fields.tsv")
    table_dfs = {
        "basket_lines": raw_files.read_basket_files(spark, f"{input_dir}/basket"),
        "withdrawal_lines": raw_files.read_withdrawal_lists(
            spark, f"{input_dir}/withdrawals"
        ),
        "field_lines": catalogue_df.selectExpr(
            "bigint(line_no) AS line_no", "line_text"
        ),
        "meta_pages": raw_files.read_pages(spark, f"{input_dir}/pages"),
        "config_lines": raw_files.read_numbered_lines(spark, f"{input_dir}/config"),
    }
    stored_dfs = map_concurrently(
        spark, lambda name: store(table_dfs[name], delivery.path(name)), table_dfs
    )
    return row_counts(spark, dict(zip(table_dfs, stored_dfs)))
