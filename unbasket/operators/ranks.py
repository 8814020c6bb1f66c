"""Exact ranks within groups too large for a plain window, which processes each group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbasket.functions.sql import identifier, literal_list
from unbasket.operators.lookups import join_lookup
from unbasket.storage import materialise

SKETCH_ACCURACY = 10_000

# Three times the quantile sketch's rank error bound.
_MARGIN = 3 / SKETCH_ACCURACY


class Rank(NamedTuple):
    """A 1-based ``position`` adjacent to ``share * n``, expressed as SQL in terms of the group size ``n``."""

    share: float
    position: str


QUARTILES = {"q1": Rank(0.25, "(n + 3) div 4"), "q3": Rank(0.75, "(3 * n + 3) div 4")}
MIDDLES = {
    "lower_middle": Rank(0.5, "(n + 1) div 2"),
    "upper_middle": Rank(0.5, "n div 2 + 1"),
}


def range_predicates(df: DataFrame, column: str, n_ranges: int) -> list[str]:
    """Build predicates that split an integer column into at most ``n_ranges`` ascending ranges."""
    if n_ranges == 1:
        return ["true"]
    low, high = df.selectExpr(
        f"coalesce(min({column}), 0)", f"coalesce(max({column}), 0)"
    ).first()
    bounds = sorted(
        {low + (high + 1 - low) * step // n_ranges for step in range(n_ranges + 1)}
    )
    return [
        f"{column} >= {start} AND {column} <= {stop - 1}"
        for start, stop in pairwise(bounds)
    ]


def with_range_no(
    df: DataFrame, column: str, lower_bounds: Sequence[int], output_col: str
) -> DataFrame:
    """Add ``output_col``: the index of the last of the ascending ``lower_bounds`` that is at most ``column``."""
    steps_sql = literal_list(
        2**bit for bit in range(len(lower_bounds).bit_length(), -1, -1)
    )
    binary_search_sql = f"(found, step) -> IF(get(array({literal_list(lower_bounds)}), found + step) <= {column}, found + step, found)"
    return df.selectExpr(
        "*", f"aggregate(array({steps_sql}), 0, {binary_search_sql}) AS {output_col}"
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group as ``output_col``. The ordering by ``order_cols`` must have no ties.

    Range partitioning splits large groups. Each partition numbers its own rows, and only the per-partition
    counts go through a window. Range boundaries are sampled, so the partitioned rows are materialised before use.
    """
    sort_keys = [*group_cols, *order_cols]
    partitioned_df = materialise(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    return _add_row_numbers_by_range(partitioned_df, group_cols, output_col).drop(
        "_range", "_serial"
    )


def _add_row_numbers_by_range(
    partitioned_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number materialised rows that are ordered by ``_range`` and, within a range, by a consecutive ``_serial``."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.expr("count(*) AS n"), F.expr("max(_serial) AS last_serial"))
        .selectExpr(
            *group_cols,
            "_range",
            f"sum(n) OVER ({partition_clause} ORDER BY _range) - last_serial AS _offset",
        )
    )
    joined_df = join_lookup(partitioned_df, offsets_df, [*group_cols, "_range"])
    return joined_df.selectExpr(
        *map(identifier, partitioned_df.columns), f"_serial + _offset AS {output_col}"
    )


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's running total of ``value_col`` as ``output_col``, partitioning as in :func:`add_row_numbers`."""
    partitioned_df = materialise(
        df.repartitionByRange(*group_cols, order_col).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.expr(f"sum({value_col}) AS own"))
        .selectExpr(
            *group_cols,
            "_range",
            f"sum(own) OVER ({partition_clause} ORDER BY _range) - own AS _offset",
        )
    )
    total_sql = f"_offset + sum({value_col}) OVER (PARTITION BY {', '.join([*group_cols, '_range'])} ORDER BY {order_col}) AS {output_col}"
    return join_lookup(partitioned_df, offsets_df, [*group_cols, "_range"]).selectExpr(
        *df.columns, total_sql
    )


def values_at_ranks(
    df: DataFrame, group_col: str, value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per group with the exact value of ``value_col`` at each named rank, ignoring nulls.

    A quantile sketch first bounds the value at each rank. Values outside the bounds are only counted, leaving
    less than 0.1% of each group to sort. ``df`` is scanned twice.
    """
    values_df = df.where(f"{value_col} IS NOT NULL").selectExpr(
        group_col, f"{value_col} AS value"
    )
    percentiles_sql = ", ".join(
        f"{rank.share + sign * _MARGIN}D" for rank in ranks.values() for sign in (-1, 1)
    )
    targets_sql = ", ".join(
        f"struct({index} AS target, {rank.position} AS position, "
        f"ends[{2 * index}] AS low, ends[{2 * index + 1}] AS high)"
        for index, rank in enumerate(ranks.values())
    )
    bounds_df = (
        values_df.groupBy(group_col)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"percentile_approx(value, array({percentiles_sql}), {SKETCH_ACCURACY}) AS ends"
            ),
        )
        .selectExpr(group_col, f"inline(array({targets_sql}))")
    )
    counts_df = (
        join_lookup(values_df, bounds_df, [group_col], spread_by="value")
        .groupBy(
            group_col,
            "target",
            "position",
            F.expr("least(greatest(value, low), high) AS value"),
        )
        .count()
    )
    return (
        add_running_total(counts_df, [group_col, "target"], "value", "count", "reached")
        .where("reached >= position")
        .groupBy(group_col)
        .agg(
            *(
                F.expr(f"min(value) FILTER (WHERE target = {index}) AS {name}")
                for index, name in enumerate(ranks)
            )
        )
    )
