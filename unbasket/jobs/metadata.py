"""Reports on each stage from parsing the documentation to planning the tables, for review before a long run."""

import logging

from pyspark.sql import DataFrame, SparkSession

from unbasket.plans import documentation
from unbasket.plans.columns import plan_columns
from unbasket.plans.fields import group_by_array_size, lint_metadata, summarise_tables
from unbasket.plans.layouts import choose_layouts, name_tables
from unbasket.sources.delivery import Delivery
from unbasket.sources.lists import settings
from unbasket.storage import new_folder, store
from unbasket.study import Study

log = logging.getLogger(__name__)


def field_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the catalogue into one typed row per field. Invalid lines are skipped and listed in ``invalid_lines/``."""
    lines_df = Delivery(spark, input_dir).table("field_lines")
    invalid_dir = f"{output_dir or new_folder(spark, 'field_catalogue')}/invalid_lines"
    if n_invalid := store(
        documentation.invalid_catalogue_lines(lines_df), invalid_dir
    ).count():
        log.warning(
            "Skipped %d invalid lines of the field catalogue; their numbers are in %s",
            n_invalid,
            invalid_dir,
        )
    return documentation.read_catalogue(lines_df)


def dictionary_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each column position in a basket record to its field, instance and array index."""
    return documentation.read_dictionary(Delivery(spark, input_dir).table("meta_pages"))


def coding_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each code with its meaning, its parent in the hierarchy and its option number."""
    return documentation.read_codings(Delivery(spark, input_dir).table("meta_pages"))


def category_tree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the hierarchy of question categories, with the full path of each."""
    return documentation.read_categories(Delivery(spark, input_dir).table("meta_pages"))


def table_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each category's table name, and whether its ID was appended to avoid a name collision."""
    return name_tables(category_tree(spark, input_dir)).selectExpr(
        "category_id", "table_name", "renamed"
    )


def table_layouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each table's layout, and whether it was configured or is the default."""
    metadata = Study(spark, input_dir).metadata
    table_settings = settings(metadata.config, "table_settings")
    return choose_layouts(name_tables(metadata.categories), table_settings).drop(
        "named"
    )


def bind_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each basket field's target table, or the reason the field is excluded."""
    bindings_df = Study(spark, input_dir).metadata.bindings
    return bindings_df.selectExpr(
        "field_id", "status", "table_name", "n_columns", "max_array"
    )


def field_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each bound field's type before and after overrides, and whether it is encoded as 0/1 flags."""
    fields_df = Study(spark, input_dir).metadata.typed_fields
    return fields_df.selectExpr(
        "field_id", "coded", "flagged", "declared_type", "data_type"
    )


def table_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each planned table with its array sizes and required key columns."""
    return summarise_tables(Study(spark, input_dir).metadata.fields)


def array_size_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group fields by array size for each table where mixed sizes prevent a regular layout."""
    return group_by_array_size(
        Study(spark, input_dir).metadata.bindings.where("status = 'bound'")
    )


def column_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each table's data columns with their position and source field, code or array index."""
    metadata = Study(spark, input_dir).metadata
    columns_df = plan_columns(metadata.fields, metadata.codings)
    return columns_df.selectExpr(
        "table_name", "column_no", "field_id", "kind", "code", "array_index"
    )


def column_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each data column's name, which is SQL-safe and unique within its table."""
    return Study(spark, input_dir).metadata.columns.selectExpr(
        "table_name", "column_no", "column_name"
    )


def metadata_lint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report metadata issues: missing fields, categories and codings, unknown types and pilot questions."""
    metadata = Study(spark, input_dir).metadata
    metadata.prepare("bindings", "codings")
    return lint_metadata(
        metadata.bindings, metadata.catalogue, metadata.codings, metadata.ignored
    )
