"""Shared DataFrame helpers for bounded sampling, size-checked broadcasts and adding columns with Arrow UDFs."""

import pickle
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unbasket.functions.sql import identifier, literal_list

MAX_MODEL_BYTES = 512 * 2**20

# Driver memory is limited, so training samples are processed in batches of this many bytes.
FITTING_BYTES = 2**19


class SampleLimit(NamedTuple):
    """Maximum row count and total text size in bytes for a training sample."""

    n_rows: int
    n_bytes: int


def is_sampled(id_column: str, fraction: float) -> Column:
    """Return a deterministic, hash-based predicate that selects approximately ``fraction`` of the IDs."""
    return (
        F.expr(f"shiftrightunsigned(xxhash64({id_column}, 'draw'), 11)")
        < min(fraction, 1.0) * 2**53
    )


def collect_training_sample(
    rows: DataFrame, id_column: str, text_column: str, bound: SampleLimit
) -> pa.RecordBatch:
    """Collect a reproducible random sample of complete rows, deduplicated by ID and limited by ``bound``.

    IDs are sampled first and pushed down to the scan, which skips row groups that contain none of them.
    Rows with a null ID or text are excluded, as is any text larger than a quarter of the byte limit.
    """
    ids = rows.select(id_column).dropna()
    sort_key = f"xxhash64({id_column})"
    candidate_ids = ids.where(
        is_sampled(id_column, 2 * bound.n_rows / max(ids.count(), 1))
    ).distinct()
    sampled_ids = (
        candidate_ids.orderBy(F.expr(sort_key))
        .limit(bound.n_rows)
        .toArrow()[id_column]
        .to_pylist()
    )
    size_sql = f"octet_length({text_column})"
    sample = (
        rows.where(
            f"{id_column} IN ({literal_list(sampled_ids) or 'NULL'}) AND {size_sql} <= {bound.n_bytes // 4}"
        )
        .groupBy(id_column)
        .agg(F.min(F.struct(*rows.columns)).alias("row"))
        .select("row.*")
        .selectExpr("*", f"sum({size_sql}) OVER (ORDER BY {sort_key}) AS _reached")
        .where(f"_reached <= {bound.n_bytes}")
        .drop("_reached")
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns], sample.schema
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Check a model's size and broadcast it, with its code, once per executor. Workers cache it across tasks."""
    # Training is done, but Arrow's allocator would retain the sample's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"The {type(model).__name__} has {len(payload)} bytes; at most {MAX_MODEL_BYTES} can be sent."
        )
    return spark.sparkContext.broadcast(_SerializedModel(payload))


class _SerializedModel(NamedTuple):
    """A cloudpickle payload that unpickles to the original model. Broadcasts use plain pickle, which can't ship code."""

    packed: bytes

    def __reduce__(self):
        return pickle.loads, (self.packed,)


def add_columns(
    rows: DataFrame,
    schema: str,
    compute: Callable[..., pa.Array],
    *inputs: Column | str,
) -> DataFrame:
    """Apply ``compute`` to each Arrow batch of ``inputs`` and add the resulting struct fields as columns."""
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def compute_batch(*columns: pa.Array) -> pa.Array:
        return compute(*columns)

    passthrough_cols = [
        identifier(name)
        for name in rows.columns
        if name.lower() not in output_schema.names
    ]
    # Wrap the UDF in a generator so that filtering on an output field can't make Spark evaluate it twice.
    return rows.select(*passthrough_cols, F.inline(F.array(compute_batch(*inputs))))
