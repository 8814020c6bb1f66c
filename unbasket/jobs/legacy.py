"""Migration jobs that reproduce the legacy loader's output and report the data it dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import literal, eval_once
from unbasket.operators.basket import Basket
from unbasket.operators.lookups import join_lookup, local_frame
from unbasket.operators.text_rows import align_cells_to_columns
from unbasket.plans.legacy import (
    LOSS_REASON_SQL,
    LegacyMetadata,
    LineFormat,
    plan_files,
    with_table_traits,
)
from unbasket.plans.tables import Column, Table
from unbasket.session import run_concurrently
from unbasket.sinks.csv_files import CsvFormat
from unbasket.storage import new_folder, partition_name_sql, store, archive_existing
from unbasket.study import Study

_TEXT = r"replace(text, '\'', '\'\'')"
_DATE = "replace(text, 'T', ' ')"

# SQL expressions that format ``text`` in each of the legacy loader's output styles.
OUTPUT_FORMAT_EXPRS = {
    "bare_text": _TEXT,
    "quoted_text": f"""concat('"', {_TEXT}, '"')""",
    "bare_date": _DATE,
    "quoted_date": f"""concat('"', {_DATE}, '"')""",
}


class LegacyBasket(Basket):
    """Basket with legacy semantics: no deduplication, and IDs must fit in 32 bits but are kept as raw strings."""

    def identified(self) -> DataFrame:
        records_df = super().identified().where("try_cast(eid AS int) IS NOT NULL")
        consented_df = join_lookup(
            records_df, self.withdrawn, ["eid"], "left_anti", spread_by="line_id"
        )
        return consented_df.withColumn(
            "eid", F.expr("""replace(substring_index(line_text, ',', 1), '"', '')""")
        )

    def keep(self, records_df: DataFrame) -> DataFrame:
        return records_df


def legacy_layout_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the answers dropped and participants affected by each legacy layout rule, per table."""
    study = Study(spark, input_dir)
    fields_df, _ = run_concurrently(
        spark, lambda: study.metadata.typed_fields, lambda: study.withdrawn
    )
    dropped_columns_df = (
        study.metadata.dictionary.join(with_table_traits(fields_df), "field_id")
        .selectExpr("csv_position", "table_name", f"{LOSS_REASON_SQL} AS reason")
        .where("reason IS NOT NULL")
    )
    return (
        study.basket.melt(study.metadata.settle(dropped_columns_df))
        .groupBy("table_name", "reason")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("count(DISTINCT eid) AS n_participants"),
        )
    )


def legacy_compatible_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-table CSV files in the legacy format for comparison with old exports, and return their lines.

    Legacy bugs are preserved: the cells reported by :func:`legacy_layout_loss` are dropped, resent records are
    duplicated, IDs and values are unvalidated strings, single quotes are escaped but double quotes are not, and
    values in a column-layout table shift left where a visit lacks a column. Ragged records, which could crash the
    legacy loader, are skipped.

    Concatenate the part files in ``legacy_csv/part=<table>`` in name order to get a table's CSV file. Header rows
    have a null ``line_id``.
    """
    output_dir = output_dir or new_folder(spark, "legacy_compatible_tables")
    study = Study(spark, input_dir)
    metadata = study.metadata = LegacyMetadata(study.delivery)
    csv_format, *_ = run_concurrently(
        spark,
        lambda: CsvFormat.from_run_options(metadata.config, tab_escape=True),
        lambda: metadata.fields,
        lambda: study.withdrawn,
    )
    basket = LegacyBasket(study.basket.lines, study.withdrawn, study.basket.positions)
    headers, line_formats = plan_files(metadata, basket.positions)
    records_df = _format_csv_lines(basket, line_formats, csv_format.delimiter)
    headers_df = local_frame(
        spark,
        [(name, csv_format.delimiter.join(headers[name])) for name in headers],
        "table_name string, line_text string",
    )
    lines_df = store(
        records_df.unionByName(headers_df, allowMissingColumns=True),
        f"{output_dir}/lines",
    )

    sort_keys = ["part", "line_id", "instance_id", "array_index"]
    parts_df = lines_df.selectExpr("*", f"{partition_name_sql('table_name')} AS part")
    sorted_df = (
        parts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("part", "line_text")
    )
    sorted_df.write.partitionBy("part").text(
        archive_existing(spark, f"{output_dir}/legacy_csv"), csv_format.compression
    )
    return lines_df


def _format_csv_lines(
    basket: Basket, line_formats: Sequence[LineFormat], delimiter: str
) -> DataFrame:
    """Render ``line_text`` for each record and line format with data, treating each format as a separate table."""
    tables, format_rows = [], []
    for index, line_format in enumerate(line_formats):
        hidden_columns = tuple(
            Column("", "bare_text", (cell,)) for cell in line_format.unprinted
        )
        tables.append(
            Table(str(index), line_format.keys, line_format.columns + hidden_columns)
        )
        key_values = [str(getattr(line_format, key)) for key in line_format.keys[1:]]
        output_key = (
            line_format.file_name,
            line_format.instance_id,
            line_format.array_index,
        )
        format_rows.append(
            (str(index), *output_key, key_values, len(line_format.columns))
        )
    schema = """target_table string, table_name string, instance_id int, array_index int,
                keys array<string>, n_printed int"""

    df = align_cells_to_columns(
        basket.text_rows(tables).drop("instance_id", "array_index"),
        tables,
        OUTPUT_FORMAT_EXPRS,
    )
    line_expr = f"concat_ws({literal(delimiter)}, eid, keys, array_join(texts, {literal(delimiter)}, ''))"
    return (
        join_lookup(
            df, local_frame(df.sparkSession, format_rows, schema), ["target_table"]
        )
        .selectExpr("*", f"{eval_once('slice(cell_values, 1, n_printed)')} AS texts")
        .where("array_max(texts) IS NOT NULL")
        .selectExpr(
            "table_name",
            "line_id",
            "instance_id",
            "array_index",
            f"{line_expr} AS line_text",
        )
    )
