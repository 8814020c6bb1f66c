"""Test size limits on training samples and broadcast models."""

import pytest

from unbasket.llm import frames
from unbasket.llm.frames import SampleLimit, broadcast_model, collect_training_sample


def test_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id div 2, 7) AS doc_id", "repeat('x', 10) AS text"
    )
    sample = collect_training_sample(df, "doc_id", "text", SampleLimit(100, 10**6))
    assert len(sample) == len(sample["doc_id"].unique()) == 100
    assert (
        collect_training_sample(
            df.repartition(5), "doc_id", "text", SampleLimit(100, 255)
        )
        == sample[:25]
    )


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100"):
        broadcast_model(spark, bytes(200))
