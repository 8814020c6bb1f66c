"""Manage folders on the cluster's shared file system and intermediate results that survive executor loss."""

import hashlib
import logging
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

ARCHIVE_FOLDER = "_replaced"

_SAFE_NAME_PATTERN = "[a-z0-9][a-z0-9_]{0,119}"


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="unbasket-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary folder that is deleted on exit."""
    folder = new_folder(spark, "scratch")
    try:
        yield folder
    finally:
        fs, path = _resolve(spark, folder)
        fs.delete(path, True)


def archive_existing(
    spark: SparkSession, folder: str, archive: str | None = None
) -> str:
    """Archive any existing output at ``folder`` and return the path, ready for writing.

    Existing output is never deleted. It is moved into ``archive``, by default a sibling folder that readers skip.
    """
    fs, path = _resolve(spark, folder)
    if fs.exists(path):
        archive = archive or f"{path.getParent().toString()}/{ARCHIVE_FOLDER}"
        archived_path = f"{archive}/{path.getName()}-{time.strftime('%Y%m%d-%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        if not _move(spark, folder, archived_path):
            raise OSError(f"Could not move {folder} to {archived_path}.")
        log.info("The earlier %s is kept as %s", folder, archived_path)
    return folder


def store(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write ``rows`` to ``folder`` as Parquet, archiving any existing output, and return the written table."""
    rows.write.options(**options).parquet(archive_existing(rows.sparkSession, folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def store_with_retry(rows: DataFrame, folder: str) -> DataFrame:
    """Call :func:`store`, retrying once on failure."""
    try:
        return store(rows, folder)
    except (Py4JJavaError, PySparkException) as error:
        log.warning("Writing %s failed; trying once more: %s", folder, error)
        return store(rows, folder)


def publish(
    spark: SparkSession, finished: str, folder: str, *partition_by: str
) -> None:
    """Replace ``folder`` with the Parquet table at ``finished`` by renaming it, or copying it across file systems."""
    if not _move(spark, finished, archive_existing(spark, folder)):
        spark.read.parquet(finished).write.partitionBy(*partition_by).parquet(folder)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint folder and read them back, to avoid recomputing a reused result."""
    return store(rows, new_folder(rows.sparkSession, "step"))


def write_routes(
    rows: DataFrame, folder: str, *partition_by: str, **options: str
) -> Callable[[str], DataFrame]:
    """Write rows in a single pass, partitioned by ``route``, and return a function that reads one route."""
    spark = rows.sparkSession
    schema = rows.drop("route", *partition_by).schema
    rows.write.options(**options).partitionBy("route", *partition_by).parquet(folder)

    def read_route(route: str) -> DataFrame:
        folders = (
            [route_path]
            if exists(spark, route_path := route_folder(folder, route))
            else []
        )
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    return read_route


def route_folder(folder: str, route: str) -> str:
    return f"{folder}/route={route}"


def write_with_success_marker(rows: DataFrame, folder: str) -> None:
    """Write a new Parquet folder, adding a ``_SUCCESS`` marker as the last step."""
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder
    )


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, for consumers that resolve relative paths against another base."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden subfolders, or an empty list if ``folder`` is missing."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    names = (
        entry.getPath().getName()
        for entry in fs.listStatus(path)
        if entry.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def encode_table_name(table_name: str) -> str:
    """Encode a table name as one non-hidden path segment without wildcards. Unsafe bytes are escaped as ``~XX``."""
    escaped = re.sub(
        rb"^_|\W", lambda match: b"~%02X" % match[0][0], table_name.encode()
    )
    return escaped.decode() or "~"


def decode_table_name(folder: str) -> str:
    """Decode a folder name produced by :func:`encode_table_name`."""
    return "" if folder == "~" else unquote(folder.replace("~", "%"))


def partition_name(table_name: str) -> str:
    """Return a partition value for a table: its name if safe on any file system, otherwise its SHA-256 digest."""
    if re.fullmatch(_SAFE_NAME_PATTERN, table_name):
        return table_name
    return hashlib.sha256(table_name.encode()).hexdigest()


def partition_name_sql(table_name: str) -> str:
    """Return the SQL expression equivalent to :func:`partition_name`."""
    return rf"IF({table_name} RLIKE r'\A{_SAFE_NAME_PATTERN}\z', {table_name}, sha2({table_name}, 256))"


def _move(spark: SparkSession, source: str, target: str) -> bool:
    source_fs, source_path = _resolve(spark, source)
    target_fs, target_path = _resolve(spark, target)
    if not source_fs.getUri().equals(target_fs.getUri()):
        return False
    return target_fs.mkdirs(target_path.getParent()) and target_fs.rename(
        source_path, target_path
    )


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
