"""Run each operator with production settings on a corpus directory of Parquet tables named ``<table>.parquet``."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.llm.decontamination import find_contamination
from unbasket.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    identify_page_languages,
)
from unbasket.llm.main_text import extract_main_text, fit_block_labeller
from unbasket.llm.neighbours import nearest_neighbours
from unbasket.llm.packing import pack_best_two_fit, split_into_pieces
from unbasket.llm.quality import QualityModel, fit_quality_model, score_quality
from unbasket.llm.simhash import near_duplicate_groups
from unbasket.llm.token_counts import count_tokens, read_word_pieces
from unbasket.llm.token_store import TokenStore
from unbasket.llm.tokens import vocabulary_path
from unbasket.storage import new_folder

SEQUENCE_LENGTH = 2048

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
WORD_PIECES = "piece_bpe_32k.model"

# Hold out a quarter of the documents from training for model evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"

# Plain SQL equivalent of contamination_report, to run in DuckDB over views of the tables.
CONTAMINATION_REPORT_SQL = (
    files("unbasket.llm").joinpath("contamination_report.sql").read_text()
)

# Spark's default batches hold thousands of rows, which for full documents would use several hundred megabytes of
# off-heap memory per executor. These settings don't affect results.
BATCH_SIZES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_batch_sizes(spark: SparkSession) -> None:
    """Apply ``BATCH_SIZES`` to the session without overriding existing settings."""
    for key, value in BATCH_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    configure_batch_sizes(spark)
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of BPE token ids that fit in a sequence, each with an ``ids_crc32`` checksum."""
    pieces = split_into_pieces(
        docs,
        vocabulary_path(BYTE_TOKENIZER, tokenizer_dir),
        BYTE_END_ID,
        SEQUENCE_LENGTH,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def fit_corpus_quality_model(spark: SparkSession, input_dir: str) -> QualityModel:
    """Train a model to predict ``labels.quality`` on the labelled documents, excluding the holdout set."""
    labels_df = (
        read_table(spark, input_dir, "labels")
        .where(f"NOT {HOLDOUT_CONDITION}")
        .selectExpr("doc_id", "quality AS label")
    )
    texts_df = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return fit_quality_model(texts_df.join(labels_df.distinct(), "doc_id"))


def fit_corpus_language_model(spark: SparkSession, input_dir: str) -> LanguageModel:
    """Train a model to predict ``documents.lang``, excluding the holdout set."""
    return fit_language_model(
        read_table(spark, input_dir, "documents").where(f"NOT {HOLDOUT_CONDITION}")
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` and return each piece's sequence and offset, with a checksum instead of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    )
    return pack_best_two_fit(pieces.drop("ids"), SEQUENCE_LENGTH)


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``documents`` as token files, then read back each document's offset, token count and checksum."""
    store = TokenStore(
        spark, f"{output_dir or new_folder(spark, 'token_files')}/tokens"
    )
    store.write(
        read_table(spark, input_dir, "documents"),
        vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        WORD_END_ID,
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document overlap ``benchmark`` passages, and which items they match."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, input_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout set."""
    scored_df = score_quality(
        read_table(spark, input_dir, "documents"),
        fit_corpus_quality_model(spark, input_dir),
    )
    return scored_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def word_piece_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    word_pieces = read_word_pieces(vocabulary_path(WORD_PIECES, tokenizer_dir))
    return count_tokens(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), word_pieces
    ).drop("text")


def embedding_neighbours(
    spark: SparkSession, input_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``embeddings`` for each vector whose id is divisible by ``query_every``."""
    vectors = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(vectors.where(f"vec_id % {query_every} = 0"), vectors, k)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text from each row of ``pages``."""
    pages = read_table(spark, input_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def corpus_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the languages of ``pages`` and ``documents``. Each row has either a ``page_id`` or a ``doc_id``.

    A document's source is used as its host. Its ``lang`` is the training label, so it is excluded from prediction.
    """
    model = fit_corpus_language_model(spark, input_dir)
    pages = read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    docs = read_table(spark, input_dir, "documents").selectExpr(
        "doc_id", "text", "'' AS declared", "source AS host"
    )
    return (
        identify_page_languages(pages, model)
        .unionByName(
            identify_languages(docs, model).drop("declared"), allowMissingColumns=True
        )
        .select(
            "page_id",
            "doc_id",
            "host",
            "declared",
            "text_language",
            "language",
            "confidence",
        )
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group id."""
    return near_duplicate_groups(read_table(spark, input_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
