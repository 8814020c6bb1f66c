"""Tests that Python workers bound memory use by parsing in small slices, regardless of the Arrow batch size."""

import pyarrow as pa
import pytest

from unbasket.cli import find_jobs
from unbasket.sources import csv_cells

JOBS = [
    "load_converted_chunks",
    "basket_to_tables",
    "convert_chunks_to_csv",
    "melt_cells",
    "legacy_compatible_tables",
    "family_groups",
]


class ParseStepReached(Exception):
    """Raised to stop a job at the parsing step and capture its input DataFrame and parse function."""


@pytest.mark.parametrize("name", JOBS)
def test_parsing_large_batch_allocates_less_memory_than_input_size(
    spark, awkward, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    allocated_bytes = []
    map_in_arrow = dataframe_cls.mapInArrow
    records_cls = csv_cells.Records

    def intercept_map_in_arrow(df, parse, schema):
        if "line_text" in df.columns:
            raise ParseStepReached(df, parse)
        return map_in_arrow(df, parse, schema)

    def track_memory(value):
        allocated_bytes.append(pa.total_allocated_bytes())
        return value

    monkeypatch.setattr(dataframe_cls, "mapInArrow", intercept_map_in_arrow)
    with pytest.raises(ParseStepReached) as exc_info:
        find_jobs()[name](spark, awkward)
    df, parse = exc_info.value.args
    small_batch = pa.concat_batches(df.toArrow().to_batches())
    copies = 2**25 // small_batch["line_text"].nbytes
    batch = track_memory(pa.concat_batches([small_batch] * copies))

    monkeypatch.setattr(
        csv_cells, "Records", lambda *args: track_memory(records_cls(*args))
    )
    assert sum(len(track_memory(cells)) for cells in parse([batch])) == copies * sum(
        map(len, parse([small_batch]))
    )
    assert max(allocated_bytes) - allocated_bytes[0] < batch["line_text"].nbytes
