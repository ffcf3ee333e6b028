"""Identify the language of web pages by Bayesian fusion of text, markup and URL signals.

For each language the posterior is proportional to::

    P(text | language) * P(declared language | language) * P(language | host)

The text likelihood comes from a naive Bayes model of byte trigrams, trained on labelled documents.
The other two are estimated from the input pages by summing their text posteriors per group. Priors
are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards a mix of
the corpus prior and its national language. Group sums exclude the scored page (leave-one-out).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.frames import measured
from storeline.llm.html_text import main_text
from storeline.llm.markup import extract_declared_language
from storeline.llm.tasks import (
    Batches,
    map_batches,
    aggregate_counts,
    rebatch_by_text_size,
)
from storeline.operators.joins import lookup
from storeline.session import stored

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_GRAM_BITS = 16
# Trigrams overlap, so each byte would otherwise count three times.
_OVERLAP_SIZE = 3

# Country-code TLDs, grouped by the predominant language of their sites.
COUNTRY_TLDS = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_SUFFIX_PATTERN = r"\.((?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2})|[a-z][a-z0-9-]*)$"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte trigrams, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    """Parameters for combining the language signals.

    ``smoothing`` is the weight of a parent group's prior, as a pseudo-count of pages.
    ``declared_accuracy`` is the prior accuracy of the language declared in the markup, and
    ``national_share`` is the expected fraction of a country's pages in its national language.
    """

    smoothing: float = 10.0
    declared_accuracy: float = 0.9
    national_share: float = 0.7


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a trigram model on the full ``text`` of every row that has a ``lang`` label.

    With no labelled rows, the only language is "und". Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select("lang", "text").filter("lang != '' AND text IS NOT NULL")
    languages_df = (
        docs.select("lang").filter("lang != ''").distinct().limit(MAX_LANGUAGES + 1)
    )
    languages = sorted(row.lang for row in languages_df.collect()) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = aggregate_counts(
        labelled_df,
        partial(_count_trigrams, languages),
        (len(languages), 1 << _GRAM_BITS),
    )
    # Smooth towards the pooled distribution so rare trigrams do not favour low-resource languages.
    pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    probs = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 * pooled_probs
    )
    return LanguageModel(languages, np.log(probs).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each row of ``pages`` (page_id, url, html).

    The output also includes the signals text_lang, declared_lang, host and suffix. A missing signal
    (e.g. no main text or an unparseable URL) is null and has no effect; a page with no signals gets
    the most common language in the corpus. Ties are broken alphabetically. Duplicate rows are
    counted separately, extra columns are ignored, and empty input gives empty output.
    """
    languages = model.languages
    n_langs = len(model.languages)
    signals_df = stored(_extract_language_signals(pages, model))
    vote_sums = F.array(
        *[F.coalesce(F.sum(F.col("vote")[i]), F.lit(0.0)) for i in range(n_langs)]
    )
    corpus_counts = np.array(signals_df.agg(vote_sums).first()[0]) + 1
    corpus_prior = F.lit((corpus_counts / corpus_counts.sum()).tolist())

    df = signals_df
    for group in ("declared_lang", "suffix", "domain", "host"):
        keyed_df = signals_df.select(F.xxhash64(group).alias("key"), "vote").filter(
            F.isnotnull(group)
        )
        group_votes_df = stored(
            keyed_df.groupBy("key").agg(vote_sums.alias(f"{group}_votes"))
        )
        df = df.withColumn("key", F.xxhash64(group))
        df = lookup(df, measured(group_votes_df, 64 + 8 * n_langs), "key")

    def bias_prior(language: Column, weight: float) -> Column:
        def interpolate(name: Column, base_prob: Column) -> Column:
            return (1 - weight) * base_prob + weight * (name == language).cast("double")

        is_known = language.isin(languages)
        return F.when(
            is_known, F.zip_with(F.lit(languages), corpus_prior, interpolate)
        ).otherwise(corpus_prior)

    def with_smoothed_prior(
        df: DataFrame, group: str, parent_prior: Column
    ) -> DataFrame:
        other_votes = F.zip_with(
            f"{group}_votes", "vote", lambda n, vote: F.greatest(n - vote, F.lit(0))
        )
        other_votes = F.coalesce(other_votes, F.lit([0.0] * n_langs))
        counts = F.zip_with(
            other_votes, parent_prior, lambda n, prob: n + config.smoothing * prob
        )
        return _with_normalised_weights(df, f"{group}_prior", counts)

    tld = F.substring_index("suffix", ".", -1)
    national_lang = F.coalesce(
        *[F.when(tld.isin(*tlds), language) for language, tlds in COUNTRY_TLDS.items()]
    )
    df = with_smoothed_prior(
        df, "suffix", bias_prior(national_lang, config.national_share)
    )
    df = with_smoothed_prior(df, "domain", F.col("suffix_prior"))
    df = with_smoothed_prior(df, "host", F.col("domain_prior"))
    df = with_smoothed_prior(
        df,
        "declared_lang",
        bias_prior(F.col("declared_lang"), config.declared_accuracy),
    )

    def joint_probability(likelihood: Column, i: Column) -> Column:
        return (
            likelihood
            * (F.col("declared_lang_prior")[i] / corpus_prior[i])
            * F.col("host_prior")[i]
        )

    def argmax_language(probs_col: str) -> Column:
        return F.lit(languages)[F.array_position(probs_col, F.array_max(probs_col)) - 1]

    return _with_normalised_weights(
        df, "posterior", F.transform("likelihood", joint_probability)
    ).select(
        "page.*",
        argmax_language("posterior").alias("lang"),
        F.round(F.array_max("posterior"), 9).alias("confidence"),
        F.when(F.col("has_text"), argmax_language("likelihood")).alias("text_lang"),
        "declared_lang",
        "host",
        "suffix",
    )


def _with_normalised_weights(
    df: DataFrame, col_name: str, weights: Column
) -> DataFrame:
    total = F.aggregate(col_name, F.lit(0.0), lambda acc, weight: acc + weight)
    totals = F.array_repeat(total, F.size(col_name))
    return df.withColumn(col_name, weights).withColumn(
        col_name, F.zip_with(col_name, totals, F.try_divide)
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    source_df = pages.select(
        F.struct("page_id", "url").alias("page"), F.col("html").alias("text")
    )
    signal_schema = "declared_lang string, has_text boolean, likelihood array<double>"
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    signals_df = map_batches(
        source_df,
        partial(_read, broadcast_model),
        f"{source_df.schema[:1].toDDL()}, {signal_schema}",
    )
    labels_in_domain = "size(split(suffix, '[.]')) + 1"
    host = F.regexp_extract(F.lower("page.url"), _HOST_PATTERN, 1)
    return (
        signals_df.withColumn("host", F.nullif(host, F.lit("")))
        .withColumn(
            "suffix", F.nullif(F.regexp_extract("host", _SUFFIX_PATTERN, 1), F.lit(""))
        )
        .withColumn(
            "domain", F.expr(f"substring_index(host, '.', -({labels_in_domain}))")
        )
        .withColumn(
            "vote", F.expr("transform(likelihood, share -> if(has_text, share, 0))")
        )
    )


def _hash_trigrams(text: str) -> np.ndarray:
    text_bytes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    trigrams = text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
    return trigrams * np.uint32(0x9E3779B1) >> (32 - _GRAM_BITS)


def _count_trigrams(languages: list[str], batches: Batches) -> np.ndarray:
    counts = np.zeros((len(languages), 1 << _GRAM_BITS), np.int64)
    counts_by_language = dict(zip(languages, counts, strict=True))
    for batch in rebatch_by_text_size(batches):
        for language, text in zip(*batch.to_pydict().values(), strict=True):
            np.add.at(counts_by_language[language], _hash_trigrams(text), 1)
    return counts


def _read(model: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        pages = [page or "" for page in batch["text"].to_pylist()]
        texts = [main_text(page) for page in pages]
        log_probs = model.value.log_probabilities
        log_likelihoods = np.zeros((len(texts), len(log_probs)))
        for row, text in zip(log_likelihoods, texts, strict=True):
            trigrams, counts = np.unique(_hash_trigrams(text), return_counts=True)
            row += log_probs[:, trigrams] @ counts / _OVERLAP_SIZE
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        columns = {
            "page": batch["page"],
            "declared_lang": pa.array(
                map(extract_declared_language, pages), pa.string()
            ),
            "has_text": [bool(text) for text in texts],
            "likelihood": list(likelihoods / likelihoods.sum(axis=1, keepdims=True)),
        }
        yield pa.record_batch(columns)
