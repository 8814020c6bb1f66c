"""Helpers for small DataFrames and lookup joins.

Nothing is broadcast unless it is known to be small. A lookup that grows with the data is materialised once in shared
storage, where the executors measure its size. Large lookups use a shuffle join with salting for hot keys.
"""

from collections.abc import Iterable, Sequence, Sized
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from unbasket.functions.sql import identifier, unique_column_name
from unbasket.session import bind_to_session
from unbasket.storage import materialise

MAX_SMALL_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Row limit for DataFrames collected to the driver, such as the list of a basket's columns.
MAX_FETCHED_ROWS = 1_000_000

# Join keys with more rows than this are salted.
ROWS_PER_SALT = 1_000_000


class Lookup(NamedTuple):
    """A materialised DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_rows <= MAX_SMALL_ROWS and self.n_bytes <= MAX_BROADCAST_BYTES

    def renamed(self, *names: str) -> "Lookup":
        return self._replace(rows=self.rows.toDF(*names))


def materialise_lookup(df: DataFrame) -> Lookup:
    """Materialise a DataFrame of any size for reuse across joins. Only its size is collected to the driver."""
    materialised_df = materialise(df)
    row_bytes_sql = " + ".join(map(_value_bytes, df.schema))
    return Lookup(
        materialised_df,
        *materialised_df.selectExpr(
            "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
        ).first(),
    )


def _value_bytes(column: StructField) -> str:
    name = identifier(column.name)
    if isinstance(column.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length({name}), 0)"
    return (
        "8L"
        if isinstance(column.dataType, AtomicType)
        else f"8L + coalesce(octet_length(string({name})), 0)"
    )


def to_local_relation(
    df: DataFrame, helper_session: SparkSession | None = None
) -> DataFrame:
    """Convert a DataFrame that doesn't grow with the data to a local relation, using ``helper_session`` if given."""
    if df.isLocal():
        return df
    arrow_table = (
        bind_to_session(helper_session or df.sparkSession, df)
        .limit(MAX_FETCHED_ROWS + 1)
        .toArrow()
    )
    return df.sparkSession.createDataFrame(
        _check_row_limit(arrow_table, df), df.schema.toNullable()
    )


def collect_metadata(df: DataFrame) -> list[Row]:
    """Collect a DataFrame of table or column metadata, which doesn't grow with the data."""
    return _check_row_limit(df.take(MAX_FETCHED_ROWS + 1), df)


def _check_row_limit[Rows: Sized](rows: Rows, df: DataFrame) -> Rows:
    if len(rows) > MAX_FETCHED_ROWS:
        raise ValueError(
            f"Expected at most {MAX_FETCHED_ROWS} rows of {', '.join(df.columns)}."
        )
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which Spark reads without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(
    spark: SparkSession, frames: Sequence[DataFrame], schema: str
) -> DataFrame:
    """Union any number of DataFrames under one schema. A balanced tree keeps plan analysis time near linear."""

    def union_balanced(dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            dfs[0]
            if len(dfs) == 1
            else union_balanced(dfs[: len(dfs) // 2]).union(
                union_balanced(dfs[len(dfs) // 2 :])
            )
        )

    return union_balanced([local_frame(spark, [], schema), *frames])


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a ``lookup`` with few rows per key. ``how`` is inner, left, left_semi or left_anti.

    If the join key may be skewed, set ``spread_by`` to columns of ``rows`` that vary within a key. Their hash salts
    hot keys deterministically across task retries. This costs an extra pass over the join keys of ``rows``.
    """
    if isinstance(lookup, DataFrame):
        if lookup.isLocal():
            return rows.join(F.broadcast(lookup), list(on), how)
        lookup = materialise_lookup(lookup)
    if not lookup.n_rows:
        return rows.join(lookup.rows.limit(0), list(on), how)
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    if spread_by and (hot_keys := _find_hot_keys(rows, on)).n_rows:
        return _join_salted(rows, lookup.rows, hot_keys, list(on), how, spread_by)
    return rows.join(lookup.rows, list(on), how)


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> Lookup:
    """Return the hash and salt count (``_salts``) of each hot key: at most one row per million input rows."""
    counts_df = rows.groupBy(F.xxhash64(*on).alias("_key")).count()
    return materialise_lookup(
        counts_df.selectExpr(
            "_key", f"int(ceil(count / {ROWS_PER_SALT})) AS _salts"
        ).where("_salts > 1")
    )


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: Lookup,
    on: list[str],
    how: str,
    spread_by: str,
) -> DataFrame:
    """Run a salted shuffle join, spreading each hot key across partitions in proportion to its row count."""
    key_col, n_salts_col, salt_col = (
        unique_column_name(name, rows.columns + lookup.columns)
        for name in ("_key", "_salts", "_salt")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = join_lookup(
            df.withColumn(key_col, F.xxhash64(*on)),
            hot_keys.renamed(key_col, n_salts_col),
            [key_col],
            "left",
        )
        return joined_df.selectExpr(
            *map(identifier, df.columns), f"{salt_sql} AS {salt_col}"
        )

    # Equal keys only have the same hash if they have the same type.
    lookup = lookup.withColumns(
        {name: F.col(name).cast(rows.schema[name].dataType) for name in on}
    )
    salted_df = add_salt(
        rows, f"int(pmod(xxhash64({spread_by}), coalesce({n_salts_col}, 1)))"
    )
    replicated_df = add_salt(
        lookup, f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)
