"""Round-trip tests for directly addressable codes and the token files built on them."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import (
    create_partitioned_df,
    encode_ids,
    make_edge_case_documents,
    plain_ids,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_rows
from unbasket.llm.addressable_codes import Codes
from unbasket.llm.queries import WORD_TOKENIZER, token_files
from unbasket.llm.token_store import TokenStore, read_arrays
from unbasket.llm.tokens import vocabulary_path


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 255, 256, 257, 5000, 400_000])
def test_ids_round_trip_through_decoding_and_random_access(length):
    rng = np.random.default_rng(length)
    ids = np.where(
        rng.random(length) < 0.5,
        rng.integers(50, size=length),
        rng.integers(200_000, size=length),
    )
    codes = Codes.from_arrays(Codes.encode(ids.astype(np.uint32)).to_arrays())
    positions = rng.permutation(length)
    assert np.array_equal(codes.decode(), ids) and np.array_equal(
        codes.at(positions), ids[positions]
    )


def test_random_access_does_not_depend_on_earlier_chunks():
    ids = np.arange(3000, dtype=np.uint32)
    codes = Codes.encode(ids)
    # Deliberately corrupt the data by zeroing the earlier chunks and bitmap blocks.
    (
        codes.levels[0].chunks[:2900],
        codes.levels[0].continues[:40],
        codes.levels[1].chunks[:1000],
    ) = (0, 0, 0)
    assert codes.at(np.array([2900, 2999])).tolist() == [2900, 2999]


def test_edge_case_documents_round_trip_in_order_across_files(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = make_edge_case_documents()
    store = TokenStore(spark, str(tmp_path / "100% my tokens"))
    store.write(
        create_partitioned_df(spark, [(5, "an earlier run")]),
        vocabulary_path(WORD_TOKENIZER),
        1,
    )
    store.write(
        create_partitioned_df(spark, docs),
        vocabulary_path(WORD_TOKENIZER),
        1,
        tokens_per_file=500,
    )
    actual = sorted(collect_rows(store.documents()), key=lambda row: row[1])
    expected = [
        (doc_id, encode_ids([*plain_ids(WORD_TOKENIZER, text), 1]))
        for doc_id, text in docs
    ]
    assert_same_rows([(doc_id, ids) for doc_id, _, _, ids in actual], expected)
    assert [row[0] for row in actual] == [
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
        None,
    ]
    assert [row[1] for row in actual] == [
        0,
        *np.cumsum([row[2] for row in actual])[:-1],
    ]
    assert (
        store.manifest().count()
        == len(list(Path(store.folder, "codes").iterdir()))
        > 10
    )

    token_stream = np.frombuffer(b"".join(row[3] for row in actual), "<u4")
    positions_df = spark.range(-97, len(token_stream) + 1000, 97).toDF("position")
    expected = [
        (position, int(token_stream[position]))
        for position in range(0, len(token_stream), 97)
    ]
    assert_same_rows(
        store.tokens_at(
            positions_df.union(positions_df).union(spark.sql("SELECT NULL"))
        ),
        expected,
    )


def test_empty_input_writes_empty_store(spark, output):
    store = TokenStore(spark, output)
    store.write(create_partitioned_df(spark, []), vocabulary_path(WORD_TOKENIZER), 1)
    assert (
        not store.documents().count()
        and not store.tokens_at(spark.range(3).toDF("position")).count()
    )


def test_rejects_invalid_file_format(tmp_path):
    (tmp_path / "other").write_bytes(bytes(64))
    with pytest.raises(ValueError, match="not a token file"):
        read_arrays(str(tmp_path / "other"))


def test_sample_corpus_round_trips_in_under_two_bytes_per_token(spark, sample, output):
    expected, token_offset = [], 0
    for row in sorted(
        read_parquet_rows(sample, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*plain_ids(WORD_TOKENIZER, row["text"]), 1]
        expected.append(
            (row["doc_id"], token_offset, len(ids), zlib.crc32(encode_ids(ids)))
        )
        token_offset += len(ids)
    assert_same_rows(token_files(spark, sample, output), expected)
    assert (
        sum(file.stat().st_size for file in Path(output).rglob("*.dac"))
        < 1.6 * token_offset
    )
