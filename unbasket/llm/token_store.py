"""Store a corpus as one stream of token ids, using directly addressable codes for random access to any token.

The folder contains ``codes/*.dac`` files of consecutive whole documents, and the Parquet table ``manifest``, which is
written last and records the ``n_docs``, ``n_tokens`` and stream offset (``first_token``) of each ``file``.

A file consists of the eight magic bytes ``DACODES1``, the header size as a little-endian 64-bit integer, a JSON header
listing each array's name, numpy dtype and length, and the arrays, each padded to a multiple of eight bytes. The
:class:`~unbasket.llm.addressable_codes.Codes` arrays come first, then ``doc_ids``, ``has_id`` and token ``offsets``.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.llm import ragged
from unbasket.llm.addressable_codes import Codes
from unbasket.llm.frames import broadcast_model
from unbasket.llm.tokens import TextEncoder
from unbasket.operators.lookups import join_lookup
from unbasket.operators.ranks import add_running_total
from unbasket.storage import absolute_uri, materialise, store, archive_existing

TOKENS_PER_FILE = 2**23

_MAGIC = b"DACODES1"
_FILE_SCHEMA = "file string, n_docs bigint, n_tokens bigint"

# Positions are matched to files by an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 2**22


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes token files in ``folder``, which executors must be able to access via a ``pyarrow`` filesystem."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        tokens_per_file: int = TOKENS_PER_FILE,
    ) -> None:
        """Write the token ids of each ``text``, followed by ``end_id``, in ascending order of ``doc_id``.

        A null or empty text produces only ``end_id``. Each row is a document: rows that share an id are ordered by
        text hash, and null ids sort last. A file rolls over at the first document boundary at or after
        ``tokens_per_file``, which bounds task memory. Any existing store in the folder is archived.
        """
        archive_existing(self.spark, self.folder)
        encoder = broadcast_model(self.spark, TextEncoder(tokenizer_path))
        codes_uri = self._codes_uri

        def write_files(batches):
            encoded = (
                (
                    batch["doc_id"][part],
                    *encoder.value.encode(batch["text"][part], end_id),
                )
                for batch in filter(len, batches)
                for part in ragged.text_slices(batch["text"])
            )
            for file_index, (doc_ids, token_ids, sizes) in enumerate(
                _group_into_files(encoded, tokens_per_file)
            ):
                name = (
                    f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.dac"
                )
                documents = {
                    "doc_ids": doc_ids.fill_null(0).to_numpy(),
                    "has_id": doc_ids.is_valid().to_numpy(False),
                    "offsets": ragged.lengths_to_offsets(sizes),
                }
                _write_arrays(
                    f"{codes_uri}/{name}",
                    Codes.encode(token_ids).to_arrays() | documents,
                )
                yield pa.record_batch(
                    {
                        "file": [name],
                        "n_docs": [len(sizes)],
                        "n_tokens": [len(token_ids)],
                    }
                )

        sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
        files = materialise(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS tie")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_files, _FILE_SCHEMA)
        )
        manifest = add_running_total(files, [], "file", "n_tokens", "reached")
        store(
            manifest.selectExpr(*files.columns, "reached - n_tokens AS first_token"),
            f"{self.folder}/manifest",
        )

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(f"{_FILE_SCHEMA}, first_token bigint").parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its stream offset ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian)."""
        codes_uri = self._codes_uri

        def read_files(batches):
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                arrays = read_arrays(f"{codes_uri}/{entry['file']}")
                token_ids = Codes.from_arrays(arrays).decode()
                offsets = arrays["offsets"]
                documents = pa.record_batch(
                    {
                        "doc_id": pa.array(arrays["doc_ids"], mask=~arrays["has_id"]),
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ragged.as_binary(token_ids, offsets),
                    }
                )
                yield from (
                    documents[part] for part in ragged.text_slices(documents["ids"])
                )

        # Set the partition count explicitly, or Spark would coalesce the small manifest into a single task.
        files = self.manifest().repartitionByRange(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "file"
        )
        return files.mapInArrow(
            read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return each distinct in-range ``position`` with its ``token_id``, without decoding whole files."""
        codes_uri = self._codes_uri

        def look_up_tokens(batches):
            for batch in batches:
                for name in batch["file"].unique().to_pylist():
                    file_rows = batch.filter(pc.equal(batch["file"], name))
                    token_ids = Codes.from_arrays(
                        read_arrays(f"{codes_uri}/{name}")
                    ).at(file_rows["place"].to_numpy())
                    yield pa.record_batch(
                        {
                            "position": file_rows["position"],
                            "token_id": token_ids.astype(np.int64),
                        }
                    )

        file_chunks = self.manifest().selectExpr(
            "*",
            f"explode(sequence(first_token div {_CHUNK_SIZE}, (first_token + n_tokens) div {_CHUNK_SIZE})) AS stretch",
        )
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position div {_CHUNK_SIZE} AS stretch"
        ).distinct()
        return (
            join_lookup(requested, file_chunks, ["stretch"])
            .where("position >= first_token AND position < first_token + n_tokens")
            .selectExpr("file", "position", "position - first_token AS place")
            .repartition("file")
            .sortWithinPartitions("file", "place")
            .mapInArrow(look_up_tokens, "position bigint, token_id bigint")
        )

    @property
    def _codes_uri(self) -> str:
        return quote(
            absolute_uri(self.spark, f"{self.folder}/codes"), safe="/:@"
        ).replace("s3a://", "s3://", 1)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read the arrays from a token file. Local files are memory-mapped, so only the accessed parts are loaded."""
    file_system, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        content = file.read_buffer()
    if content[:8].to_pybytes() != _MAGIC:
        raise ValueError(f"{uri} is not a token file.")
    offset = 16 + int.from_bytes(content[8:16], "little")
    arrays = {}
    for name, dtype, length in json.loads(content[16:offset].to_pybytes()):
        arrays[name] = np.frombuffer(content, dtype, length, offset)
        offset += arrays[name].nbytes + -arrays[name].nbytes % 8
    return arrays


def _write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write a token file atomically. Task retries are idempotent, as they overwrite it with the same bytes."""
    header = json.dumps(
        [[name, array.dtype.str, len(array)] for name, array in arrays.items()]
    ).encode()
    header += b" " * (-len(header) % 8)
    file_system, path = fs.FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        file.write(_MAGIC + len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            file.write(array.tobytes() + bytes(-array.nbytes % 8))
    file_system.move(temp_path, path)


def _group_into_files(
    encoded: Iterable[tuple], tokens_per_file: int
) -> Iterator[tuple]:
    """Regroup (document ids, token ids, offsets) batches into one (document ids, token ids, sizes) tuple per file."""
    pending, remaining = [], tokens_per_file

    def flush():
        doc_ids, token_ids, sizes = zip(*pending)
        pending.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(sizes),
        )

    for doc_ids, token_ids, offsets in encoded:
        start = 0
        while start < len(doc_ids):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(doc_ids)
            )
            bounds = offsets[start : stop + 1]
            pending.append(
                (
                    doc_ids[start:stop],
                    token_ids[bounds[0] : bounds[-1]],
                    np.diff(bounds),
                )
            )
            start = stop
            remaining = remaining - (bounds[-1] - bounds[0])
            if remaining <= 0:
                remaining = tokens_per_file
                yield flush()
    if pending:
        yield flush()
