"""Read raw text files into the line tables of a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket import storage
from unbasket.functions import csv_text
from unbasket.operators.lookups import join_lookup
from unbasket.operators.ranks import add_running_total

_STRIP_TRAILING_CR = "IF(endswith(text, chr(13)), left(text, length(text) - 1), text)"

# Record numbers are derived from record counts per block of this many physical lines.
_BLOCK = "serial div 1024 AS block"


def read_basket_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under a folder as ``basket_lines``, in path order. ``extracted_at`` is the file's mtime.

    Cells may contain line breaks, and Spark's multiline CSV reader would use a single task per file. Instead,
    physical lines are read in parallel and then reassembled into multiline records of any length.
    A record with the first header's column count is never merged into one with a different count, so an
    unbalanced quote corrupts only its own record.
    """
    lines = _read_physical_lines(spark, folder)
    splits = storage.materialise(_summarise_splits(lines))
    (header_serial,) = splits.orderBy("path", "start").select("first").first() or (0,)
    (width,) = lines.where(f"serial = {header_serial}").selectExpr(
        f"size({csv_text.split_raw_cells('text')})"
    ).first() or (1,)
    span_lines = storage.materialise(
        join_lookup(lines, _find_quoted_spans(lines, splits), ["serial"])
    )
    span_lines = join_lookup(
        span_lines,
        _find_multiline_records(span_lines, width),
        ["opener"],
        "left_semi",
        spread_by="serial",
    )
    multiline_records = span_lines.groupBy(F.expr("opener AS serial")).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(start, serial, text))).text, chr(10)) AS text"
        )
    )
    candidates = lines.selectExpr("serial", "text", "false AS is_joined").union(
        multiline_records.selectExpr("*", "true")
    )
    offset_in_block = (
        "serial - first - size(filter(continuations, other -> other < serial))"
    )
    return (
        join_lookup(
            candidates.selectExpr("*", _BLOCK),
            _count_blocks(lines, span_lines),
            ["block"],
        )
        .where("serial BETWEEN first AND last")
        .where(
            "is_joined OR NOT array_contains(concat(openers, continuations), serial)"
        )
        .selectExpr(
            f"n_before + {offset_in_block} + 1 AS line_id",
            "chunk_id",
            "int(line_id - chunk_id + 1) AS line_no",
            "extracted_at",
            f"{_STRIP_TRAILING_CR} AS line_text",
        )
    )


def read_withdrawal_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lists under a folder as ``withdrawal_lines``, dated by file mtime. A missing folder yields no rows."""
    return _text_files(spark, folder).selectExpr(
        "_metadata.file_modification_time AS listed_at", "value AS line_text"
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read HTML files as ``meta_pages``. ``page_kind`` is the leading lowercase letters of the file name."""
    pages = _text_files(spark, folder, wholetext=True).selectExpr(
        "_metadata.file_path AS path",
        "regexp_extract(_metadata.file_name, '^[a-z]*', 0) AS page_kind",
        "value AS html",
    )
    return pages.selectExpr(
        "bigint(row_number() OVER (ORDER BY path)) AS page_id", "page_kind", "html"
    )


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read small text files as ``file_name`` (without extension), ``line_no`` and ``line_text``."""
    files = _text_files(spark, location, wholetext=True).selectExpr(
        "_metadata.file_name", "value"
    )
    lines_expr = r"split(regexp_replace(value, r'\A\uFEFF|\r?\n\z', ''), r'\r?\n')"
    exploded = files.selectExpr(
        "file_name", f"posexplode({lines_expr}) AS (place, line_text)"
    )
    return exploded.selectExpr(
        "substring_index(file_name, '.', 1) AS file_name",
        "place + 1 AS line_no",
        "line_text",
    )


def _text_files(spark: SparkSession, location: str, **options) -> DataFrame:
    locations = [location] if storage.exists(spark, location) else []
    return spark.read.text(locations, recursiveFileLookup=True, **options)


def _read_physical_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line's ``text``, its file split's ``start`` offset, and a ``serial`` consecutive within the split.

    ``opens`` is null for a line with an even number of quotes. Otherwise it is true if the line ends inside a
    quoted cell.
    """
    has_odd_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 = 1"""
    )
    return storage.materialise(
        _text_files(spark, folder, lineSep="\n").selectExpr(
            "value AS text",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS start",
            "_metadata.file_modification_time AS extracted_at",
            "monotonically_increasing_id() AS serial",
            f"IF({has_odd_quotes}, {csv_text.has_unclosed_quote('value')}, NULL) AS opens",
        )
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    return lines.groupBy("path", "start").agg(
        F.expr("min(serial) AS first"),
        F.expr("max(serial) AS last"),
        F.expr("min(serial) FILTER (WHERE opens IS NOT NULL) AS first_odd"),
        F.expr("max(serial) FILTER (WHERE opens IS NOT NULL) AS last_odd"),
        F.expr("max_by(opens, serial) FILTER (WHERE opens IS NOT NULL) AS ends_open"),
    )


def _find_quoted_spans(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the ``serial`` of each line from an ``opener`` to the file's next line with an odd number of quotes.

    The closing line is looked up within the same split first, then in the summaries of the following splits.
    """
    next_odd_line = (
        "lead(serial) OVER (PARTITION BY path, start ORDER BY serial) AS last"
    )
    inner_spans = lines.where("opens IS NOT NULL").selectExpr(
        "serial AS opener", "serial AS first", next_odd_line, "opens"
    )
    tail_spans = splits.selectExpr("last_odd", "last_odd", "last", "ends_open")
    over_prior_splits = "IGNORE NULLS OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    head_spans = splits.selectExpr(
        f"last(last_odd) {over_prior_splits}",
        "first",
        "coalesce(first_odd, last)",
        f"last(ends_open) {over_prior_splits}",
    )
    spans = inner_spans.union(tail_spans).union(head_spans).where("opens")
    return spans.selectExpr("opener", "explode(sequence(first, last)) AS serial")


def _find_multiline_records(span_lines: DataFrame, width: int) -> DataFrame:
    """Return the ``opener`` of each span that forms one record, validating line by line with quotes balanced."""
    is_last = "(serial != opener AND opens IS NOT NULL)"
    balanced_text = f"""concat(IF(serial = opener, '', '"'), IF({is_last}, {_STRIP_TRAILING_CR}, concat(text, '"')))"""
    spans = storage.materialise(
        span_lines.selectExpr("*", f"{balanced_text} AS closed")
        .groupBy("opener")
        .agg(
            F.expr(f"max(serial) FILTER (WHERE {is_last}) AS closer"),
            F.expr(f"bool_and({csv_text.is_record('closed')}) AS is_record"),
            F.expr(
                f"sum(size({csv_text.split_raw_cells('closed')}) - 1) + 1 = {width} AS has_width"
            ),
            F.expr(
                f"bool_or({csv_text.is_record(_STRIP_TRAILING_CR, width)}) AS holds_record"
            ),
        )
        .where("closer IS NOT NULL AND is_record AND (has_width OR NOT holds_record)")
    )
    # A line can't both end one record and start another. Prefer the full-width record, then the earlier one.
    full_width_starts = spans.where("has_width").selectExpr(
        "opener AS closer", "false AS has_width"
    )
    spans = spans.join(full_width_starts, ["closer", "has_width"], "left_anti")
    return spans.select("opener").join(
        spans.selectExpr("closer AS opener"), "opener", "left_anti"
    )


def _count_blocks(lines: DataFrame, span_lines: DataFrame) -> DataFrame:
    """Return each block's multiline record lines, preceding record count (``n_before``) and file ``chunk_id``."""
    block_key = ["path", "start", "block"]
    multiline_serials = (
        span_lines.selectExpr("*", _BLOCK)
        .groupBy(*block_key)
        .agg(
            F.expr("collect_list(IF(serial = opener, serial, NULL)) AS openers"),
            F.expr("collect_list(nullif(serial, opener)) AS continuations"),
        )
    )
    blocks = storage.materialise(
        lines.selectExpr("*", _BLOCK)
        .groupBy(*block_key, "extracted_at")
        .agg(F.expr("min(serial) AS first"), F.expr("max(serial) AS last"))
        .join(multiline_serials, block_key, "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("openers", "continuations")}
        )
        .selectExpr(
            "*",
            "struct(path, start, first) AS position",
            "last - first + 1 - size(continuations) AS n",
        )
    )
    blocks = add_running_total(blocks, [], "position", "n", "reached").selectExpr(
        "*", "reached - n AS n_before"
    )
    chunk_ids = blocks.groupBy("path").agg(F.expr("min(n_before) + 1 AS chunk_id"))
    return join_lookup(blocks, chunk_ids, ["path"], spread_by="block").drop(
        "path", "start", "position", "n", "reached"
    )
