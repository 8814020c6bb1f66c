"""Read and write CSV files with lossless round-tripping of text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from unbasket.functions.sql import literal_list, eval_once
from unbasket.operators.lookups import collect_metadata
from unbasket.sources.lists import settings
from unbasket.storage import exists, archive_existing


@dataclass(frozen=True)
class CsvFormat:
    """RFC 4180 CSV with a header in each file. Nulls are written as empty cells and timestamps in UTC."""

    delimiter: str = ","
    compressed: bool = False

    @classmethod
    def from_run_options(
        cls, config_lines: DataFrame, tab_escape: bool = False
    ) -> "CsvFormat":
        r"""Build a format from ``CSV_DELIMITER`` and ``COMPRESS_OUTPUT``. With ``tab_escape``, ``\t`` means a tab."""
        options = dict(
            collect_metadata(
                settings(config_lines, "run_options").selectExpr("key", "value")
            )
        )
        delimiter = options.get("CSV_DELIMITER", "").replace('"', "")
        delimiter = delimiter.replace(r"\t", "\t") if tab_escape else delimiter
        compressed = options.get("COMPRESS_OUTPUT", "").lower() in ("t", "true", "1")
        return cls(delimiter if len(delimiter) == 1 else ",", compressed)

    @property
    def compression(self) -> str:
        return "gzip" if self.compressed else "none"

    def write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        """Write CSV files to ``folder``, archiving any existing contents first."""
        writer = df.write.options(
            **self._options(), compression=self.compression
        ).partitionBy(*partition_by)
        writer.csv(archive_existing(df.sparkSession, folder))

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read CSV files with an explicit schema, failing on malformed records."""
        return (
            spark.read.schema(schema)
            .options(**self._options(), multiLine=True, mode="FAILFAST")
            .csv(folder)
        )

    def read_chunks(
        self, spark: SparkSession, folder: str, header: Sequence[str]
    ) -> DataFrame:
        """Read the records in a folder's ``chunk_id=<n>`` partitions as ``chunk_id`` and a ``texts`` array.

        ``texts`` is null if the column count differs from the header's. Corrupt files are read up to the corruption.
        """
        names = [f"text_{index}" for index in range(len(header))]
        reader = spark.read.schema(
            ", ".join(
                [*(f"{name} string" for name in (*names, "ragged")), "chunk_id bigint"]
            )
        )
        records = reader.options(**self._options(), ignoreCorruptFiles=True).csv(
            [folder] if exists(spark, folder) else [],
            header=False,
            multiLine=True,
            columnNameOfCorruptRecord="ragged",
            pathGlobFilter="*.csv.gz" if self.compressed else "*.csv",
        )
        texts = eval_once(f"IF(ragged IS NULL, array({', '.join(names)}), NULL)")
        return records.selectExpr("chunk_id", f"{texts} AS texts").where(
            f"NOT texts <=> array({literal_list(header)})"
        )

    def _options(self) -> dict:
        return {
            "sep": self.delimiter.replace("\\", "\\\\"),
            "header": True,
            "escape": '"',
            # An explicit line separator preserves carriage returns inside cells.
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampFormat": "yyyy-MM-dd HH:mm:ss",
            "timeZone": "UTC",
        }
