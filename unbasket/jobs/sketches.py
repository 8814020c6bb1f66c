"""Approximate aggregations using mergeable sketches, which shuffle kilobytes per task instead of every value."""

from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.sql import literal_list, map_lookup
from unbasket.operators.lookups import local_frame, to_local_relation
from unbasket.operators.staging import Staging
from unbasket.study import Study

# Distinct counts from sketches of 2 ** 14 entries have a standard error below 1%.
LOG_SKETCH_SIZE = 14

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 1000

# With this many counters, the count error is below 0.4% of the total. A 4.5% threshold therefore reports every
# value with a frequency of at least 5% and none below 4%, so at most 25 values can qualify.
FREQUENCY_COUNTERS = 1000
MIN_RELATIVE_FREQUENCY = 0.045
MAX_FREQUENT_VALUES = 25


def approx_distinct_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of each staged table."""
    grouped_values, columns = _group_values_by_column(
        Study(spark, input_dir).consented()
    )
    counts = grouped_values.agg(
        F.expr("count(*) AS n_filled"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(text), {LOG_SKETCH_SIZE})) AS approx_distinct"
        ),
    )
    return columns.join(counts, "column_id", "left").drop("column_id").fillna(0)


def approx_frequent_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find values that make up about 5% or more of a staged column, such as common codes and placeholders."""
    grouped_values, columns = _group_values_by_column(
        Study(spark, input_dir).consented()
    )
    frequent_values = (
        grouped_values.agg(
            F.expr("count(*) AS n_filled"),
            F.expr(
                f"approx_top_k(text, {MAX_FREQUENT_VALUES}, {FREQUENCY_COUNTERS}) AS top"
            ),
        )
        .selectExpr(
            "column_id", "n_filled", "inline(top) AS (cell_value, approx_count)"
        )
        .where(f"approx_count >= {MIN_RELATIVE_FREQUENCY} * n_filled")
    )
    return frequent_values.join(columns, "column_id").selectExpr(
        "target_table", "column_no", "cell_value", "n_filled", "approx_count"
    )


def approx_field_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric field's actual measurements, as reference ranges for individual values."""
    quantiles = literal_list(percentile / 100 for percentile in PERCENTILES)
    return (
        Study(spark, input_dir)
        .amounts()
        .groupBy("field_id")
        .agg(
            F.expr("count(*) AS n_amounts"),
            F.expr(
                f"percentile_approx(amount, array({quantiles}), {QUANTILE_ACCURACY}) AS amounts"
            ),
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({literal_list(PERCENTILES)}), amounts)) AS (percentile, amount)",
        )
        .selectExpr("field_id", "percentile", "n_amounts", "amount")
    )


def approx_table_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the participant overlap between each pair of staged tables, to assess study feasibility."""
    staging = Study(spark, input_dir).consented()
    # Any participant with a usable row also has a current row, so deduplication is unnecessary.
    by_table = staging.usable().groupBy("target_table")
    sketches = to_local_relation(
        by_table.agg(F.expr(f"theta_sketch_agg(eid, {LOG_SKETCH_SIZE}) AS ids"))
    )
    table_names = sorted(table.name for table in staging.tables)
    return (
        local_frame(
            spark, combinations(table_names, 2), "table_a string, table_b string"
        )
        .join(sketches.toDF("table_a", "a"), "table_a")
        .join(sketches.toDF("table_b", "b"), "table_b")
        .selectExpr(
            "table_a",
            "table_b",
            f"theta_sketch_estimate(theta_union(a, b, {LOG_SKETCH_SIZE})) AS approx_either",
            "least(theta_sketch_estimate(theta_intersection(a, b)), approx_either) AS approx_both",
        )
    )


def _group_values_by_column(staging: Staging) -> tuple[GroupedData, DataFrame]:
    """Return the non-empty current ``text`` values grouped by ``column_id``, and a lookup from id to declared column.

    With many groups, Spark sorts the input of a sketch aggregation, and one integer sorts much faster than names.
    """
    first_column_ids, column_rows = {}, []
    for table in staging.tables:
        first_column_ids[table.name] = len(column_rows)
        column_rows += [
            (len(column_rows) + index, table.name, column_no)
            for column_no, index in table.places.items()
        ]
    values = (
        staging.current()
        .selectExpr(
            f"{map_lookup('target_table', first_column_ids)} AS first_id", "cell_values"
        )
        .selectExpr("first_id", "posexplode(cell_values) AS (place, text)")
        .where("text != ''")
    )
    columns = local_frame(
        values.sparkSession,
        column_rows,
        "column_id int, target_table string, column_no int",
    )
    return values.groupBy(F.expr("first_id + place AS column_id")), columns
