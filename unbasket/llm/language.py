"""Bayesian language identification from a document's text, declared language and host.

The posterior P(language | text, declared, host) is proportional to

    P(text | language) * P(declared | language) * P(language | host)

The first factor is a naive Bayes model over words and character trigrams. The others are estimated from the corpus,
with each text contributing soft counts (``votes``) for its likely languages. Counts by declared language measure how
reliable declarations are. Counts by host give a prior that is smoothed hierarchically: host, domain, domain suffix,
then the whole corpus. Each level uses leave-one-out counts, so a text does not contribute to its own prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unbasket.functions.sql import identifier, literal, literal_list, map_lookup
from unbasket.llm import ragged
from unbasket.llm.frames import (
    FITTING_BYTES,
    SampleLimit,
    add_columns,
    broadcast_model,
    collect_training_sample,
)
from unbasket.llm.html_blocks import extract_visible_text
from unbasket.llm.words import Subwords, Words, softmax, split_words, word_rule
from unbasket.operators.lookups import join_lookup
from unbasket.storage import materialise

# Language code for text that matches none of the model's languages.
UNDETERMINED = "und"

TRAINING_SAMPLE_LIMIT = SampleLimit(n_rows=5000, n_bytes=16 * 2**20)
FEATURES = Subwords(bits=18, longest=3, word_pairs=False)
MIN_CONFIDENCE = 0.6

# Pseudocount, in texts, for the parent level's prior. Also caps the votes that a child contributes to its parent.
SMOOTHING = 10.0

# The dominant language of selected country-code TLDs, and the factor by which its prior is boosted there.
DOMAIN_SUFFIX_ODDS = 10.0
DOMAIN_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# A word's features overlap, so about this many of them amount to one independent observation.
_FEATURES_PER_OBSERVATION = 4.0

# Mixture weight of the average feature distribution across languages, to allow for foreign names and quotations.
_LOANWORD_RATE = 0.02

# Prior probability that a declared language is correct, before observing the corpus.
_DECLARED_LANGUAGE_RELIABILITY = 0.9

_TOKENIZATION_RULE = word_rule(rb"[^A-Za-z\x80-\xFF]", fold_case=False)
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)$"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of the feature buckets. The last entry is ``UNDETERMINED`` and is uniform."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, bound: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> LanguageModel:
    """Fit a naive Bayes model on a sample of rows with ``doc_id``, ``text`` and ``lang``, limited by ``bound``.

    Rows with nulls are ignored and duplicate IDs count once. With no training data, every text is undetermined.
    """
    training_docs = labelled_docs.selectExpr(
        "doc_id", "text", f"{_primary_tag('lang')} AS lang"
    ).where(f"lang != '{UNDETERMINED}'")
    sample = collect_training_sample(training_docs, "doc_id", "text", bound)
    languages = sorted(sample["lang"].unique().to_pylist())
    counts = np.full((len(languages), 2**FEATURES.bits), 0.02)
    for language_counts, language in zip(counts, languages):
        texts = sample["text"].filter(pc.equal(sample["lang"], language))
        for batch in ragged.text_slices(texts, FITTING_BYTES):
            for buckets, _ in FEATURES.features(_words(texts[batch])):
                language_counts += np.bincount(buckets, minlength=len(language_counts))
    probs = counts / counts.sum(axis=1, keepdims=True)
    probs = (1 - _LOANWORD_RATE) * probs + _LOANWORD_RATE * probs.sum(axis=0) / max(
        len(languages), 1
    )
    probs = np.vstack([probs, np.full(2**FEATURES.bits, 2.0**-FEATURES.bits)])
    return LanguageModel([*languages, UNDETERMINED], np.log(probs).astype(np.float32))


def identify_languages(
    df: DataFrame, model: LanguageModel, is_html: bool = False
) -> DataFrame:
    """Predict each row's language from its ``text``, ``declared`` language tag and ``host``, and drop ``text``.

    Adds ``language``, its posterior ``confidence``, ``text_language`` (predicted from the text alone) and ``n_words``.
    Any of the three inputs may be null, in which case it contributes no evidence. Text without letters has a null
    ``text_language``. Ties are broken alphabetically. Duplicate rows are each counted.
    The text is scanned once and is never persisted or shuffled.
    """
    languages = model.languages
    excluded_cols = ("text", "language", "confidence", "text_language", "n_words")
    declared_position = (
        f"array_position(array({literal_list(languages)}), {_primary_tag('declared')})"
    )
    inputs = df.selectExpr(
        f"struct({', '.join(identifier(name) for name in df.columns if name.lower() not in excluded_cols)}) AS row",
        "text",
        f"pmod({declared_position} - 1, {len(languages)}) AS claim",
        "nullif(trim(BOTH '. ' FROM lower(host)), '') AS host",
    )
    scored = _add_text_evidence(inputs, model, is_html).drop("text")
    scored = materialise(scored.withColumn("serial", F.monotonically_increasing_id()))

    # Safe to collect: at most one row per language, plus one for rows with no declared language.
    votes_by_declared = dict(
        scored.groupBy("claim").agg(_total_votes(languages)).collect()
    )
    corpus_votes = np.sum(
        [np.ones(len(languages)), *votes_by_declared.values()], axis=0
    )
    likelihood_rows_sql = ", ".join(
        map(
            _array_literal,
            _declared_language_likelihoods(votes_by_declared, len(languages)),
        )
    )

    declared_likelihood_sql = f"coalesce(get(array({likelihood_rows_sql}), claim), {_array_literal(np.ones(len(languages)))})"
    joint_sql = "transform(arrays_zip(likelihoods, prior, claimed), x -> x.likelihoods * x.prior * x.claimed)"

    def argmax_language(weights: str) -> str:
        return f"array({literal_list(languages)})[array_position({weights}, array_max({weights})) - 1]"

    return (
        join_lookup(
            scored,
            _host_language_weights(scored, languages, corpus_votes),
            ["host"],
            "left",
            spread_by="serial",
        )
        .withColumn("mass", F.expr(f"coalesce(mass, {_array_literal(corpus_votes)})"))
        .selectExpr(
            "*",
            f"{_leave_one_out_weights('votes')} AS prior",
            f"{declared_likelihood_sql} AS claimed",
        )
        .selectExpr("*", f"{joint_sql} AS joint")
        .selectExpr(
            "row.*",
            f"{argmax_language('joint')} AS language",
            f"array_max(joint) / {_array_sum_sql('joint')} AS confidence",
            f"IF(n_words > 0, {argmax_language('likelihoods')}, NULL) AS text_language",
            "n_words",
        )
    )


def identify_page_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Run :func:`identify_languages` on rows with ``url`` and ``html``, also adding ``declared`` and ``host``."""
    html_lang_regex = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z][\w-]*)"""
    meta_lang_regex = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z][\w-]*)"""
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in (html_lang_regex, meta_lang_regex)
        )
    )
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    inputs = pages.withColumns(
        {"text": F.col("html"), "declared": declared, "host": F.nullif(host, F.lit(""))}
    )
    return identify_languages(inputs.drop("html"), model, is_html=True)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the original rows whose ``text`` is confidently in one of ``languages`` (default: all model languages).

    Uses ``lang`` as the declared language and ``source`` as the host. Texts without letters are dropped. The join key
    includes a content hash, so a null or duplicate ``doc_id`` does not affect the result.
    """
    row_key = "concat_ws(' ', doc_id, xxhash64(text, 1, lang, 2, source)) AS row_key"
    predictions = identify_languages(
        docs.selectExpr(row_key, "text", "lang AS declared", "source AS host"), model
    )
    is_allowed = F.col("language").isin(
        list(model.languages[:-1] if languages is None else languages)
    )
    rejected = predictions.where(
        ~is_allowed | (F.col("confidence") < min_confidence) | (F.col("n_words") == 0)
    )
    keyed_docs = docs.selectExpr(row_key, "struct(*) AS row")
    return join_lookup(
        keyed_docs, rejected.select("row_key"), ["row_key"], "left_anti"
    ).select("row.*")


def _words(texts: pa.Array, is_html: bool = False) -> Words:
    lowercased = [
        (extract_visible_text(text) if is_html else text).lower()
        for text in ragged.as_strings(texts)
    ]
    return split_words(pa.array(lowercased, pa.string()), _TOKENIZATION_RULE)


def _add_text_evidence(df: DataFrame, model: LanguageModel, is_html: bool) -> DataFrame:
    """Add ``n_words``, ``likelihoods`` normalised to sum to 1, and ``votes`` (the likelihoods, or zeros if no words)."""
    broadcast_log_probs = broadcast_model(df.sparkSession, model.log_probabilities)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = _words(texts, is_html)
        likelihoods = softmax(
            FEATURES.sums(words, broadcast_log_probs.value)[0]
            / _FEATURES_PER_OBSERVATION
        )
        offsets = np.arange(len(texts) + 1) * likelihoods.shape[1]
        return ragged.as_struct(
            n_words=words.counts,
            likelihoods=ragged.as_lists(likelihoods.ravel(), offsets),
            votes=ragged.as_lists(
                (likelihoods * (words.counts > 0)[:, None]).ravel(), offsets
            ),
        )

    schema = "n_words bigint, likelihoods array<double>, votes array<double>"
    return add_columns(
        df, schema, lambda texts: ragged.map_slices(score_batch, texts), "text"
    )


def _declared_language_likelihoods(
    votes_by_declared: dict[int | None, list[float]], n_languages: int
) -> np.ndarray:
    """Estimate P(declared | language), with one row per declared language. Unknown languages count as undetermined."""
    pseudocounts = SMOOTHING * (
        _DECLARED_LANGUAGE_RELIABILITY * np.eye(n_languages)
        + (1 - _DECLARED_LANGUAGE_RELIABILITY) / n_languages
    )
    counts = pseudocounts + [
        votes_by_declared.get(index, [0.0] * n_languages)
        for index in range(n_languages)
    ]
    return counts / counts.sum(axis=0)


def _host_language_weights(
    scored: DataFrame, languages: list[str], corpus_votes: np.ndarray
) -> DataFrame:
    """Compute per-language weights (``mass``) for each ``host``: its votes plus the smoothed prior from parent levels."""
    capped_votes_sql = f"transform(votes, vote -> vote * {SMOOTHING} / greatest({_array_sum_sql('votes')}, {SMOOTHING}))"

    def roll_up_votes(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.selectExpr(*keys, f"{capped_votes_sql} AS votes")
            .groupBy(*keys)
            .agg(_total_votes(languages))
        )

    def smooth_votes(df: DataFrame, key: str, odds_sql: str = "1") -> DataFrame:
        """Compute each row's ``mass`` from its own ``votes`` and its parent's ``mass``."""
        prior_sql = f"transform({_leave_one_out_weights(capped_votes_sql)}, (x, i) -> x * {odds_sql})"
        mass_sql = f"zip_with(votes, above, (vote, x) -> vote + {SMOOTHING} * x / {_array_sum_sql('above')})"
        return df.selectExpr(key, "votes", f"{prior_sql} AS above").selectExpr(
            key, f"{mass_sql} AS mass"
        )

    hosts = materialise(
        scored.where("host IS NOT NULL")
        .groupBy("host")
        .agg(_total_votes(languages))
        .withColumn(
            "domain",
            F.coalesce(
                F.regexp_substr(
                    "host", F.lit(rf"(?<![^.])[^.]+\.{_DOMAIN_SUFFIX_PATTERN}")
                ),
                "host",
            ),
        )
        .withColumn(
            "suffix",
            F.regexp_extract("domain", rf"^[^.]+\.({_DOMAIN_SUFFIX_PATTERN})", 1),
        )
    )
    domains = roll_up_votes(hosts, "domain", "suffix")
    language_by_suffix = {
        suffix: index
        for index, code in enumerate(languages)
        for suffix in DOMAIN_SUFFIXES.get(code, "").split()
    }
    odds_sql = f"""IF(i = {map_lookup("substring_index(suffix, '.', -1)", language_by_suffix)}, {DOMAIN_SUFFIX_ODDS}, 1)"""
    suffix_weights = smooth_votes(
        roll_up_votes(domains, "suffix").withColumn(
            "mass", F.expr(_array_literal(corpus_votes))
        ),
        "suffix",
        odds_sql,
    )
    domain_weights = smooth_votes(
        join_lookup(domains, suffix_weights, ["suffix"], spread_by="domain"), "domain"
    )
    return smooth_votes(
        join_lookup(hosts, domain_weights, ["domain"], spread_by="host"), "host"
    )


def _leave_one_out_weights(own_votes: str) -> str:
    return f"zip_with(mass, {own_votes}, (whole, own) -> greatest(whole - own, 1e-9D))"


def _primary_tag(tag: str) -> str:
    """Build SQL that extracts the primary language subtag, e.g. ``en`` from ``en-GB``."""
    return f"nullif(regexp_extract(lower({tag}), '[a-z]+', 0), '')"


def _total_votes(languages: list[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'sum(votes[{index}])' for index in range(len(languages)))}) AS votes"
    )


def _array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(map(literal, values.tolist()))})"


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, term) -> total + term)"
