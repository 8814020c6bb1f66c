"""Spark session configuration and helpers for running many small, independent jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

CODEGEN_SETTINGS = {
    # With isolation enabled, executors look up classes over the network whenever they compile generated code, which
    # is several times slower, and each stream starts its own Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM never JIT-compiles larger methods, so stages that cast many columns should skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# For large query plans over a few thousand rows, where compilation and scheduling would dominate the runtime.
SMALL_DATA_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.leafNodeDefaultParallelism": "1",
}

# None of these settings affects results; the jobs also run on an externally created session.
DEFAULT_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.app.name": "unbasket",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Each output table has its own generated code, which overflows the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A basket record is kilobytes long, so the default batch of 4096 rows takes too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Sketches are aggregated per column. Above this many groups, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def create_helper_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session for codegen-heavy internal steps, inheriting the config of ``spark`` without modifying it."""
    helper = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - helper.conf.getAll.items())
    for key, value in {
        **inherited_settings,
        **CODEGEN_SETTINGS,
        **(settings or {}),
    }.items():
        # A builder can leave application-level settings on a session, and these cannot be set at runtime.
        with suppress(AnalysisException):
            helper.conf.set(key, value)
    return helper


def bind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to another session in the same application so it runs with that session's settings."""
    if df.sparkSession is session:
        return df
    view = f"unbasket_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently, running its Spark jobs in the caller's job group.

    Results are returned in input order. Pending items are cancelled on failure.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
