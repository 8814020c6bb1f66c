"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the previous stage's output and the corpus directory containing its training and reference tables.
"""

from pyspark.sql import DataFrame, SparkSession

from unbasket.llm import queries
from unbasket.llm.decontamination import drop_contaminated
from unbasket.llm.language import filter_by_language
from unbasket.llm.packing import pack_best_two_fit
from unbasket.llm.quality import filter_by_quality
from unbasket.llm.simhash import drop_near_duplicates
from unbasket.storage import new_folder, store


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified with high confidence as one of the corpus languages."""
    return filter_by_language(docs, queries.fit_corpus_language_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the corpus quality labels."""
    return filter_by_quality(docs, queries.fit_corpus_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group."""
    queries.configure_batch_sizes(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token IDs and assign each chunk a sequence and offset."""
    queries.configure_batch_sizes(spark)
    return pack_best_two_fit(
        queries.tokenize_into_pieces(docs), queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output under its stage name, and return the final DataFrame."""
    docs = queries.read_table(spark, sf_dir, "documents")
    base_dir = output_dir or new_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
