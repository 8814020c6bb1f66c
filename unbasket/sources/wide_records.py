"""Parse CSV records with thousands of columns from a DataFrame with one ``line_text`` per record.

Cells are returned in one nested column, so the query plan is no larger for a whole basket than for one field.
A record is *ragged* if it is not well-formed CSV with exactly ``width`` columns.
"""

from collections.abc import Callable, Sequence
from itertools import chain
from operator import methodcaller
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from unbasket.sources import csv_cells

cloudpickle.register_pickle_by_value(csv_cells)

# Parsed cells are several times larger than their text, so a task emits a batch after this many input bytes.
BYTES_PER_RESULT = 2**21

# A worker buffers several batches at once, and Spark's default of 10,000 rows is tens of megabytes of records.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BYTES_PER_BATCH = 2**22


class CellSelection(NamedTuple):
    position: int
    blank_is_empty: bool = False


def count_non_empty_cells(lines: DataFrame, width: int) -> DataFrame:
    """Add ``n_filled``: the number of non-empty cells in the record, or null if it is ragged."""

    @F.arrow_udf(IntegerType())
    def count_filled(texts: pa.Array) -> pa.Array:
        counts = [
            records.count_filled() for records in csv_cells.split_records(texts, width)
        ]
        return pa.chunked_array(counts, pa.int32()).combine_chunks()

    _limit_arrow_batch_size(lines.sparkSession)
    # Wrap the UDF in explode so that a pushed-down filter on the count can't evaluate it a second time.
    return lines.select(
        "*", F.explode(F.array(count_filled("line_text"))).alias("n_filled")
    )


def cells_by_position(
    lines: DataFrame, width: int, positions: Sequence[int]
) -> DataFrame:
    """Replace ``line_text`` with ``cells``, a map from each requested position to its value.

    Empty cells are omitted and ragged records are dropped.
    """
    unique_positions = np.unique(np.array(positions, np.int32))
    return _parse_cells(
        lines, width, methodcaller("by_position", unique_positions), StringType()
    )


def cells_by_group(
    lines: DataFrame,
    width: int,
    groups: Sequence[Sequence[CellSelection]],
    required_column: str | None = None,
) -> DataFrame:
    """Replace ``line_text`` with ``cells``, a map from each group's index to its cell values.

    Empty cells become null, and groups with only empty cells are omitted. Ragged records are dropped unless
    ``required_column`` is set, in which case they are kept with null ``cells``, and ``line_text`` is retained
    for records that are ragged or have a null in that column.
    """
    groups = groups or [[CellSelection(csv_cells.UNLISTED)]]
    positions, blank_is_empty = map(np.array, zip(*chain.from_iterable(groups)))
    sizes = np.array([len(group) for group in groups])
    value_type = ArrayType(StringType())
    return _parse_cells(
        lines,
        width,
        methodcaller("by_group", positions, blank_is_empty, sizes),
        value_type,
        required_column,
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets it. Results are unaffected."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BYTES_PER_BATCH)


def _parse_cells(
    lines: DataFrame,
    width: int,
    extract_cells: Callable[[csv_cells.Records], pa.Array],
    value_type: DataType,
    required_column: str | None = None,
) -> DataFrame:
    def parse_batches(batches):
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in csv_cells.slice_by_bytes(
                batch["line_text"], BYTES_PER_RESULT
            )
        )
        for batch in sub_batches:
            texts, passthrough = batch["line_text"], batch.drop_columns("line_text")
            has_width, cells = zip(
                *(
                    (records.has_width, extract_cells(records))
                    for records in csv_cells.split_records(texts, width)
                )
            )
            has_width = np.concatenate(has_width)
            cells = pa.concat_arrays(cells)
            if required_column:
                is_rejected = ~has_width | batch[required_column].is_null().to_numpy(
                    zero_copy_only=False
                )
                passthrough = passthrough.append_column(
                    "line_text",
                    csv_cells.scatter_with_nulls(
                        texts.filter(is_rejected), is_rejected
                    ),
                )
                yield passthrough.append_column(
                    "cells", csv_cells.scatter_with_nulls(cells, has_width)
                )
            else:
                yield passthrough.filter(has_width).append_column("cells", cells)

    _limit_arrow_batch_size(lines.sparkSession)
    passthrough_fields = [field for field in lines.schema if field.name != "line_text"]
    passthrough_fields += (
        [StructField("line_text", StringType())] if required_column else []
    )
    return lines.mapInArrow(
        parse_batches,
        StructType(passthrough_fields).add("cells", MapType(IntegerType(), value_type)),
    )
