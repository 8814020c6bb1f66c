"""Jobs that ingest, split, upsert, extract and sample whole basket records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions import csv_text
from unbasket.functions.values import read_as
from unbasket.jobs.known_fields import HEIGHT, QUESTIONNAIRE, WAIST, WEIGHT
from unbasket.operators.basket import QUARANTINE_COLUMNS, RECORD_VERSION, Basket
from unbasket.operators.lookups import (
    collect_metadata,
    join_lookup,
    local_frame,
    materialise_lookup,
    to_local_relation,
)
from unbasket.operators.ranks import range_predicates, add_row_numbers, with_range_no
from unbasket.operators.versions import latest
from unbasket.plans.documentation import CELL_ADDRESS
from unbasket.plans.tables import Cell
from unbasket.session import run_concurrently
from unbasket.sinks.csv_files import CsvFormat
from unbasket.sinks.merge_table import MergeTable
from unbasket.sources.delivery import Delivery
from unbasket.storage import (
    materialise,
    new_folder,
    publish,
    route_folder,
    scratch_folder,
    store,
    archive_existing,
    write_routes,
)
from unbasket.study import Study

BODY_SIZE_FIELDS = {"height": HEIGHT, "weight": WEIGHT, "waist": WAIST}

MAX_RUNS_OF_CHUNKS = 50_000


def ingest_basket(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store one record per consenting participant and quarantine invalid records. Returns a verdict per line.

    Each participant's latest well-formed record is written to ``records/``. Records with the wrong field count or
    an invalid id are written to ``quarantine/``. The other verdicts are header, withdrawn and superseded.
    """
    output_dir = output_dir or new_folder(spark, "ingest_basket")
    basket = Study(spark, input_dir).basket
    with scratch_folder(spark) as scratch_dir:
        read_route = write_routes(basket.routed(basket.judge), scratch_dir)
        # Most participants have a single record, which is already in this folder and needs no rewrite.
        kept_dir = route_folder(scratch_dir, "sole")
        _, rejected = run_concurrently(
            spark,
            lambda: latest(read_route("resent"), ["eid"], RECORD_VERSION).write.parquet(
                kept_dir, "append"
            ),
            lambda: store(
                read_route("rejected").select(*QUARANTINE_COLUMNS),
                f"{output_dir}/quarantine",
            ),
        )
        superseded = read_route("resent").join(
            read_route("sole"), "line_id", "left_anti"
        )
        dropped = superseded.selectExpr("line_id", "'superseded' AS verdict", "eid")
        dropped = materialise(
            dropped.union(
                read_route("withdrawn").selectExpr("line_id", "'withdrawn'", "eid")
            )
        )
        publish(spark, kept_dir, f"{output_dir}/records")
    ingested = spark.read.schema("line_id bigint, eid bigint, n_filled int").parquet(
        f"{output_dir}/records"
    )
    return (
        ingested.selectExpr("line_id", "'kept' AS verdict", "eid", "n_filled")
        .union(dropped.selectExpr("*", "NULL"))
        .union(rejected.selectExpr("line_id", "reason", "NULL", "NULL"))
        .union(
            basket.lines.where("line_no = 1").selectExpr(
                "line_id", "'header'", "NULL", "NULL"
            )
        )
    )


def split_basket(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    records_per_chunk: int = 1000,
) -> DataFrame:
    """Split the records, unvalidated and in arrival order, into CSV files that each start with the header.

    The files are written to ``chunks/chunk_no=<n>`` and can be loaded independently. Returns one row per file.
    """
    output_dir = output_dir or new_folder(spark, "split_basket")
    lines = Delivery(spark, input_dir).table("basket_lines")
    records = lines.where("line_no != 1").selectExpr("line_id", "line_text")
    lengths = records.selectExpr("line_id", "length(line_text) AS length")
    header, numbered = run_concurrently(
        spark,
        lambda: lines.where("line_no = 1").orderBy("line_id").first(),
        lambda: add_row_numbers(materialise(lengths), [], ["line_id"], "record_no"),
    )
    chunks = materialise_lookup(
        numbered.groupBy(
            F.expr(f"(record_no - 1) div {records_per_chunk} AS chunk_no")
        ).agg(
            F.expr("min(line_id) AS first_line_id"),
            F.expr("max(line_id) AS last_line_id"),
            F.expr("count(*) AS n_records"),
            F.expr("sum(length) AS n_chars"),
        )
    )
    # Shuffle the text only once: partition by line id into runs of whole chunks, then number the rows in each run.
    chunks_per_run = chunks.n_rows // MAX_RUNS_OF_CHUNKS + 1
    run_starts = collect_metadata(
        chunks.rows.where(f"chunk_no % {chunks_per_run} = 0").select("first_line_id")
    )
    row_index_expr = (
        "row_number() OVER (PARTITION BY run ORDER BY line_id) - 1 AS place"
    )
    is_first_in_chunk = F.expr(f"place % {records_per_chunk} = 0")
    text = F.concat_ws(
        "\n", F.when(is_first_in_chunk, F.lit(header and header.line_text)), "line_text"
    )
    ordered = (
        with_range_no(
            records, "line_id", sorted(start for (start,) in run_starts), "run"
        )
        .selectExpr("*", row_index_expr)
        .selectExpr(
            "*", f"run * {chunks_per_run}L + place div {records_per_chunk} AS chunk_no"
        )
        .sortWithinPartitions("chunk_no", "place")
    )
    writer = ordered.select("chunk_no", text.alias("text")).write.partitionBy(
        "chunk_no"
    )
    writer.text(archive_existing(spark, f"{output_dir}/chunks"))
    return chunks.rows


def upsert_resent_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert records into the stored body size table, one chunk range per batch. Returns the table.

    A participant's rows are stored together with their record's version. A newer record therefore replaces
    all of them, even if it has no rows itself, and a late-arriving older record is ignored.
    """
    output_dir = output_dir or new_folder(spark, "upsert_resent_records")
    basket = Study(spark, input_dir).basket
    updates = [
        _read_body_sizes(basket.with_lines(basket.lines.where(predicate)))
        for predicate in range_predicates(basket.lines, "chunk_id", batches)
    ]
    table = MergeTable(
        spark, f"{output_dir}/body_size", updates[0].schema, ["eid"], RECORD_VERSION
    )
    return table.merge_all(updates, basket.withdrawn).selectExpr(
        "eid", "inline(visits)", "line_id"
    )


def extract_sub_basket(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    category_id: int = QUESTIONNAIRE,
) -> DataFrame:
    """Extract a basket with only the fields in one branch of the category tree. Returns its records.

    It is written to ``sub_basket/`` as CSV with a header. Participants with no values in those fields are excluded.
    """
    output_dir = output_dir or new_folder(spark, "extract_sub_basket")
    study = Study(spark, input_dir)
    metadata = study.metadata
    metadata.prepare("branches", "bindings")
    branch = metadata.branches.where(f"ancestor = {category_id}").selectExpr(
        "node AS category_id"
    )
    fields = metadata.bindings.where("status = 'bound'").join(
        branch, "category_id", "left_semi"
    )
    cell_addresses = metadata.dictionary.join(
        fields, "field_id", "left_semi"
    ).selectExpr(*CELL_ADDRESS)
    selected_cells = sorted(
        map(Cell._make, collect_metadata(metadata.settle(cell_addresses)))
    )

    records = study.basket.gather(
        {(category_id,): selected_cells} if selected_cells else {}, "category_id bigint"
    )
    sub_basket = materialise(records.selectExpr("eid", "cell_values AS texts"))
    columns = (
        f"get(texts, {index}) AS `{cell.code}`"
        for index, cell in enumerate(selected_cells)
    )
    CsvFormat().write(
        sub_basket.selectExpr("eid", *columns), f"{output_dir}/sub_basket"
    )
    quoted_cells = f"transform(texts, text -> {csv_text.quoted('text')})"
    return sub_basket.selectExpr(
        "eid", f"concat_ws(',', string(eid), {quoted_cells}) AS line_text"
    )


def trial_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    per_table: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample a few participants per table into a small basket for a dry run. Returns the sampled participants.

    Taking the lowest hashes of seed, table and id keeps the sample unbiased and independent of input order.
    The sampled records are written to a single CSV file in ``trial_basket/``.
    """
    output_dir = output_dir or new_folder(spark, "trial_sample")
    study = Study(spark, input_dir)
    _, rows = study.tables_and_rows()
    candidates = materialise(
        rows.selectExpr("target_table AS table_name", "eid", "line_id").distinct()
    )
    counts = candidates.groupBy("table_name").agg(F.expr("count(*) AS n_candidates"))
    # Spark keeps only each task's top rows per table before it shuffles for this window.
    rank_expr = f"row_number() OVER (PARTITION BY table_name ORDER BY xxhash64({seed}L, table_name, eid), eid)"
    top_ranked = candidates.selectExpr("*", f"{rank_expr} AS lot").where(
        f"lot <= {per_table}"
    )
    sampled = to_local_relation(top_ranked.join(counts, "table_name"))

    records = join_lookup(study.basket.lines, sampled, ["line_id"], "left_semi")
    header = local_frame(
        spark, [(None, study.basket.header())], "line_id bigint, line_text string"
    )
    trial_lines = (
        header.union(records.select(*header.columns))
        .repartition(1)
        .sortWithinPartitions("line_id")
    )
    trial_lines.drop("line_id").write.text(
        archive_existing(spark, f"{output_dir}/trial_basket")
    )
    return sampled.selectExpr("table_name", "eid", "n_candidates")


def _read_body_sizes(basket: Basket) -> DataFrame:
    """Return one row per retained record, with its body size rows in the ``visits`` array."""
    raw_values = basket.pick(
        {
            name: Cell(field_id, array_index=0)
            for name, field_id in BODY_SIZE_FIELDS.items()
        }
    )
    cast_exprs = ", ".join(
        f"{read_as(name, 'double')} AS {name}" for name in BODY_SIZE_FIELDS
    )
    visit_expr = f"IF(coalesce({', '.join(BODY_SIZE_FIELDS)}) IS NULL, NULL, struct(instance_id, {cast_exprs}))"
    return raw_values.groupBy("eid", *RECORD_VERSION).agg(
        F.expr(f"collect_list({visit_expr}) AS visits")
    )
