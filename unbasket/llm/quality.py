"""A quality classifier on subword embeddings (Joulin, Grave, Bojanowski and Mikolov: Bag of Tricks, EACL 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is represented by its mean
embedding, which a softmax layer maps to class probabilities. Both are trained jointly by stochastic gradient descent.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unbasket.llm import ragged
from unbasket.llm.frames import (
    FITTING_BYTES,
    SampleLimit,
    add_columns,
    broadcast_model,
    collect_training_sample,
)
from unbasket.llm.words import Subwords, softmax, split_words, word_rule

TRAINING_BOUND = SampleLimit(n_rows=5000, n_bytes=12 * 2**20)
FEATURES = Subwords(bits=19, longest=4, word_pairs=True)
THRESHOLD = 0.7

# Preserve case and punctuation, since both are strong quality signals.
_WORD_RULE = word_rule(rb"\s", fold_case=False)


@dataclass(frozen=True)
class QualityModel:
    """One embedding per feature bucket, plus the output layer's ``weights`` and ``bias`` for labels 0 and 1."""

    features: Subwords
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    labelled_df: DataFrame,
    sample_limit: SampleLimit = TRAINING_BOUND,
    features: Subwords = FEATURES,
    dimensions: int = 8,
    steps: int = 12_000,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train on rows with ``doc_id``, ``text`` and a ``label`` of 1 (good) or 0, sampled up to ``sample_limit``.

    Each step trains on one full document, and the learning rate decays linearly to 0. Rows with a null or invalid
    label are ignored, and rows are deduplicated by id. If there is no training data, every score is 0.5.
    """
    examples_df = labelled_df.where("label IN (0, 1)").selectExpr(
        "doc_id", "text", "int(label) AS label"
    )
    sample = collect_training_sample(examples_df, "doc_id", "text", sample_limit)
    texts = sample["text"]
    labels = sample["label"].to_numpy()
    bags = [
        bag
        for chunk in ragged.text_slices(texts, FITTING_BYTES)
        for bag in _feature_bags(features, texts[chunk])
    ]

    rng = np.random.default_rng(seed)
    vectors = np.zeros((2**features.bits, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = (
        [rng.permutation(len(bags)) for _ in range(0, steps, len(bags))] if bags else []
    )
    for step, example_idx in enumerate(np.ravel(epochs)[:steps]):
        (buckets, counts), lr = bags[example_idx], learning_rate * (1 - step / steps)
        bucket_vectors = vectors.take(buckets, axis=0)
        freqs = np.divide(counts, counts.sum(), dtype=np.float32)
        doc_vector = freqs @ bucket_vectors
        error = softmax(doc_vector @ weights + bias)
        error[labels[example_idx]] -= 1
        if len(buckets):
            # Normalise the update so that the change in the mean embedding is independent of document length.
            vectors[buckets] = (
                bucket_vectors
                - freqs[:, None] @ (lr / (freqs @ freqs) * (weights @ error))[None]
            )
        weights -= 0.1 * lr * np.outer(doc_vector, error)
        bias -= 0.1 * lr * error
    return QualityModel(features, vectors, weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1 for the full ``text``, and ``predicted``, 1 if ``score >= threshold``.

    Only the text is used, so identical texts get identical scores. Null, empty or blank text maps to the zero vector,
    so its score depends only on the output layer's bias.
    """
    features, bias = model.features, model.bias
    # The output layer is linear, so apply it once per bucket instead of once per document.
    bucket_logits = broadcast_model(
        docs.sparkSession, np.ascontiguousarray((model.vectors @ model.weights).T)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        logit_sums, counts = features.sums(
            split_words(texts, _WORD_RULE), bucket_logits.value
        )
        scores = softmax(logit_sums / np.maximum(counts, 1)[:, None] + bias)[:, 1]
        return ragged.as_struct(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    return add_columns(
        docs,
        "score double, predicted int",
        lambda texts: ragged.map_slices(score_texts, texts),
        "text",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, with their columns unchanged."""
    scored_df = score_quality(
        docs.selectExpr("text", "struct(*) AS row"), model, threshold
    )
    return scored_df.where("predicted = 1").select("row.*")


def _feature_bags(
    features: Subwords, texts: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and the feature count per bucket."""
    feature_groups = [
        [buckets[start:stop] for start, stop in pairwise(offsets)]
        for buckets, offsets in features.features(split_words(texts, _WORD_RULE))
    ]
    bucket_counts = (
        np.unique(np.concatenate(doc_buckets), return_counts=True)
        for doc_buckets in zip(*feature_groups)
    )
    return [
        (buckets, counts.astype(np.min_scalar_type(counts.max(initial=0))))
        for buckets, counts in bucket_counts
    ]
