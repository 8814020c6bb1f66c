"""Deduplicate rows by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``.

    Spark plans a ``row_number() = 1`` filter as a window group limit before the shuffle. Each task drops its own
    older versions, so a key with millions of duplicates shuffles only one row per task.
    """
    order_by = ", ".join(f"{column} DESC" for column in version_cols)
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _age").where("_age = 1").drop("_age")
    )
