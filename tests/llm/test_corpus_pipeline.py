"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import read_parquet_rows
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_packing import reference_chunks, get_sequence_lengths
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import assert_same_rows, collect_rows


def write_corpus(documents, sample_dir, folder):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet").append(
        pa.field("score", pa.string())
    )
    pq.write_table(
        pa.Table.from_pylist(documents, schema), folder / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet"), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, sample, tmp_path, output):
    documents = read_parquet_rows(sample, "documents")
    invalid_docs = [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "совсем другой язык " * 40, "lang": "en"},
    ]
    folder = write_corpus(
        [*documents, *invalid_docs, documents[1], {**documents[2], "doc_id": None}],
        sample,
        tmp_path,
    )
    packed_df = corpus_pipeline.run(spark, folder, output)
    stage_rows = [collect_rows(pq.read_table(f"{folder}/documents.parquet"))]
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_rows.append(collect_rows(spark.read.parquet(f"{output}/{name}")))
        assert set(stage_rows[-1]) < set(stage_rows[-2])
    _, readable, high_quality, deduplicated, decontaminated = (
        [row[:2] for row in rows] for rows in stage_rows
    )

    assert not dict(readable).keys() & {-1, -2, -3} and len(readable) > 0.99 * len(
        documents
    )
    labels = read_parquet_rows(sample, "labels")
    high_quality_by_id = dict(high_quality)
    assert sum(
        (row["doc_id"] in high_quality_by_id) == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    canonical_ids = {
        group_id for _, _, group_id in reference_duplicate_groups(high_quality)
    }
    assert_same_rows(
        deduplicated, {row for row in high_quality if row[0] in canonical_ids}
    )
    contamination = reference_contamination(
        deduplicated,
        [tuple(row.values()) for row in read_parquet_rows(sample, "benchmark")],
    )
    assert_same_rows(
        decontaminated,
        [row for row, result in zip(deduplicated, contamination) if not result[2]],
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        reference_chunks(decontaminated, 2048),
    )
    assert max(map(sum, get_sequence_lengths(packed_df))) == 2048


def test_empty_corpus_produces_no_chunks(spark, sample, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus([], sample, tmp_path)).count()
