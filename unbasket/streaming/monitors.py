"""Streaming monitors for staged rows: load progress, consent and referential integrity.

Files can arrive arbitrarily late, so no watermarks are used. State about earlier rows is kept in narrow tables
rather than in streaming join state, where one participant's rows would accumulate in one partition and cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.functions.values import count_filled
from unbasket.operators.lookups import collect_metadata, join_lookup, materialise_lookup
from unbasket.operators.staging import HAS_KEY, IS_ROOT, with_parsed_eid
from unbasket.sinks.merge_table import MergeTable
from unbasket.sources.delivery import FILES_PER_MICRO_BATCH, Delivery
from unbasket.sources.lists import withdrawals
from unbasket.storage import new_folder, store
from unbasket.streaming.micro_batches import catch_up

ROW_SCHEMA = "row_id bigint, eid bigint, target_table string, staged_at timestamp"
ROW_COLUMNS = ["row_id", "eid", "target_table", "staged_at"]
ROOT_ROW_GRACE_PERIOD = "INTERVAL 1 HOUR"

ID_RANGES = 64


def stream_load_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_MICRO_BATCH,
) -> DataFrame:
    """Maintain the ``progress/`` table of row, value and invalid key counts per staged table and UTC hour."""
    output_dir = output_dir or new_folder(spark, "stream_load_progress")
    counts = (
        with_parsed_eid(
            Delivery(spark, input_dir).stream("staged_rows", files_per_batch)
        )
        .groupBy(
            F.window("staged_at", "1 hour").start.alias("hour_start"), "target_table"
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"sum({count_filled('cell_values')}) AS n_values"),
            F.expr(f"count_if(NOT {HAS_KEY}) AS n_bad_keys"),
        )
    )
    # Running totals only increase, so the row count serves as the version column.
    progress = MergeTable(
        spark,
        f"{output_dir}/progress",
        counts.schema,
        ["hour_start", "target_table"],
        ["n_rows"],
    )
    catch_up(counts, output_dir, lambda updates, _: progress.merge(updates))
    return progress.read()


def stream_consent_breaches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_MICRO_BATCH,
) -> DataFrame:
    """Maintain the ``alerts/`` table of rows that were staged after their participant withdrew consent.

    New rows are checked against all withdrawal lists received so far. Earlier rows are stored sorted by ``eid``
    and rechecked only for participants whose earliest withdrawal time is changed by a new list.
    """
    output_dir = output_dir or new_folder(spark, "stream_consent_breaches")
    delivery = Delivery(spark, input_dir)
    withdrawal_stream = withdrawals(
        delivery.stream("withdrawal_lines", files_per_batch)
    )
    events = _stream_rows_with_eid(delivery, files_per_batch).unionByName(
        withdrawal_stream, allowMissingColumns=True
    )
    first_withdrawals = _FirstSeenTable(spark, f"{output_dir}/first_listings")
    # A new list can only move a withdrawal earlier, so the alert with the longest delay is the latest version.
    alert_schema = f"{ROW_SCHEMA}, first_listed_at timestamp, delay bigint"
    alerts = MergeTable(
        spark, f"{output_dir}/alerts", alert_schema, ["row_id"], ["delay"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_withdrawals = batch.where("row_id IS NULL")
        staged = batch.where("row_id IS NOT NULL").drop("listed_at")
        rows = store(
            staged.sortWithinPartitions("eid"),
            f"{output_dir}/seen_rows/batch_no={batch_id}",
        )
        if not new_withdrawals.isEmpty():
            first_withdrawals.add(new_withdrawals, "listed_at")
            if batch_id:
                # This selects the same ids if the batch is replayed after its withdrawals were merged.
                affected = (
                    first_withdrawals.read(_id_range_predicate(new_withdrawals))
                    .join(new_withdrawals, "eid")
                    .where("earliest = listed_at")
                )
                seen_rows = spark.read.schema(f"{ROW_SCHEMA}, batch_no bigint").parquet(
                    f"{output_dir}/seen_rows"
                )
                rows = rows.union(
                    _rows_of(
                        seen_rows.where(f"batch_no < {batch_id}"), affected
                    ).select(*ROW_COLUMNS)
                )
        known_withdrawals = first_withdrawals.read(_id_range_predicate(batch))
        breaches = join_lookup(
            rows, known_withdrawals, ["eid"], spread_by="row_id"
        ).where("staged_at >= earliest")
        delay_expr = "unix_micros(staged_at) - unix_micros(earliest) AS delay"
        alerts.merge(
            breaches.selectExpr(*ROW_COLUMNS, "earliest AS first_listed_at", delay_expr)
        )

    catch_up(events, output_dir, process_batch)
    return alerts.read().drop("delay")


def stream_orphan_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_MICRO_BATCH,
) -> DataFrame:
    """Maintain the ``uncovered/`` table of orphans: rows that had no participant row an hour after being staged.

    A late-arriving participant row deletes the orphans that it resolves. Each batch reads only the stored state
    for its own id ranges and writes only the changes.
    """
    output_dir = output_dir or new_folder(spark, "stream_orphan_rows")
    first_roots = _FirstSeenTable(spark, f"{output_dir}/first_roots")
    # A row can only go from uncovered to covered, so that flag serves as the version column.
    schema = f"{ROW_SCHEMA}, covered boolean"
    merge_key = ["eid", "row_id"]
    orphans = MergeTable(
        spark,
        f"{output_dir}/uncovered",
        schema,
        merge_key,
        ["covered"],
        deleted="covered",
    )
    covered_expr = (
        f"coalesce(earliest <= staged_at + {ROOT_ROW_GRACE_PERIOD}, false) AS covered"
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        first_roots.add(batch.where(IS_ROOT), "staged_at")
        id_predicate = _id_range_predicate(batch)
        new_rows = batch.where(f"NOT {IS_ROOT}").selectExpr(
            *ROW_COLUMNS, "false AS is_listed"
        )
        rows = new_rows.union(
            orphans.read().where(id_predicate).selectExpr(*ROW_COLUMNS, "true")
        )
        joined = join_lookup(
            rows, first_roots.read(id_predicate), ["eid"], "left", spread_by="row_id"
        )
        changes = joined.selectExpr(*ROW_COLUMNS, covered_expr, "is_listed").where(
            "covered = is_listed"
        )
        orphans.merge(changes.drop("is_listed"))

    catch_up(
        _stream_rows_with_eid(Delivery(spark, input_dir), files_per_batch),
        output_dir,
        process_batch,
    )
    return orphans.read().drop("covered")


def _stream_rows_with_eid(delivery: Delivery, files_per_batch: int) -> DataFrame:
    return (
        with_parsed_eid(delivery.stream("staged_rows", files_per_batch))
        .where("eid IS NOT NULL")
        .selectExpr(*ROW_COLUMNS)
    )


def _id_range_predicate(rows: DataFrame) -> str:
    """Build a predicate of a few ranges covering every ``eid`` in ``rows``, so scans can skip other Parquet pages."""
    ids = rows.select("eid").distinct().repartitionByRange(ID_RANGES, "eid")
    ranges = collect_metadata(
        ids.groupBy(F.spark_partition_id()).agg(F.min("eid"), F.max("eid"))
    )
    return " OR ".join(
        ["false", *(f"eid >= {low} AND eid <= {high}" for _, low, high in ranges)]
    )


def _rows_of(stored: DataFrame, participants: DataFrame) -> DataFrame:
    """Filter a table sorted by ``eid`` to the rows of the given participants."""
    ids = materialise_lookup(participants.select("eid").distinct())
    return join_lookup(
        stored.where(_id_range_predicate(ids.rows)),
        ids,
        ["eid"],
        "left_semi",
        spread_by="row_id",
    )


class _FirstSeenTable:
    """A persisted table of the ``earliest`` timestamp seen for each ``eid``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeTable(
            spark,
            folder,
            "eid bigint, earliest timestamp, age bigint",
            ["eid"],
            ["age"],
        )

    def add(self, rows: DataFrame, time_column: str) -> None:
        self._table.merge(
            rows.selectExpr(
                "eid",
                f"{time_column} AS earliest",
                f"-unix_micros({time_column}) AS age",
            )
        )

    def read(self, id_predicate: str) -> DataFrame:
        return self._table.read().where(id_predicate).drop("age")
