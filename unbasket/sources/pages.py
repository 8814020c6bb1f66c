"""Extract table rows and list items from HTML pages into DataFrames. Pages are parsed in the tasks that read them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from unbasket.sources import html_tree

cloudpickle.register_pickle_by_value(html_tree)

_POSITION_FIELDS = [("page_id", pa.int64()), ("place", pa.int64())]
_ROW_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("summary", pa.string()), ("cells", pa.list_(pa.string()))]
)
_ITEM_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("item_id", pa.int64()),
        ("parent_id", pa.int64()),
        ("labels", pa.list_(pa.string())),
    ]
)


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Return the body rows of all tables as ``page_id``, ``place``, the table's ``summary`` and ``cells``."""
    return _extract(pages, html_tree.body_rows, _ROW_SCHEMA)


def extract_list_items(pages: DataFrame) -> DataFrame:
    """Return nested list items as ``page_id``, ``place``, ``item_id``, ``parent_id`` and ``labels`` (root first)."""
    return _extract(pages, html_tree.linked_items, _ITEM_SCHEMA)


def _extract(
    pages: DataFrame, parse: Callable[[str], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def parse_pages(batches):
        for batch in batches:
            for page in batch.to_pylist():
                records = [
                    {"page_id": page["page_id"], **entry}
                    for entry in parse(page["html"])
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

    return pages.select("page_id", "html").mapInArrow(
        parse_pages, from_arrow_schema(schema)
    )
