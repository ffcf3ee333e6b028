"""Filter out documents that are too short, repetitive, or outliers for their language and source.

Two fixed rules are applied first. Documents that pass are converted to feature vectors of text
statistics, and a robust mean and covariance are estimated per (language, source) group. A document
is rejected if its Mahalanobis distance exceeds a threshold. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm import robust
from storeline.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    measured,
    row_key,
    drop_rows_by_key,
)
from storeline.operators.joins import lookup
from storeline.session import stored

REPEAT_WINDOW = 8

# Feature name -> (SQL expression, scale), where the scale is a negligible difference. All features
# are nearly independent of text length, so length alone doesn't make a document an outlier.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.035),
    "capital_share": ("n_capitals / word_chars", 0.06),
    "dup_line_share": ("n_dup_lines / n_lines", 0.15),
    "repeat_share": ("n_repeat_words / n_words", 0.1),
    "richness": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.025),
}
_GRID = 32
_CONTENT_COLUMNS = ("text", "lang", "source")
_CORPUS_CELL = "corpus"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    ``support`` is the fraction of each (language, source) group assumed to be inliers.
    ``false_alarm`` is the false positive rate for normally distributed features. Groups with
    fewer than ``min_peers`` documents fall back to the corpus-wide estimate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    false_alarm: float = 1e-6
    min_peers: int = 30


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return statistics and rule results for each row of ``docs`` (doc_id, text, lang, source).

    The output has the ``compute_text_statistics`` columns plus ``base_failed`` (a fixed rule
    failed), ``distance`` (null if ``base_failed``) and ``kept``. Null or empty text has no words
    and fails. A null language or source is grouped as its own value. Duplicate rows are each
    counted and get the same result. Ids are only passed through, other columns are ignored, and
    empty input produces empty output.
    """
    return (
        _apply_quality_rules(docs, rules).select("row_key.doc_id", "*").drop("row_key")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_documents``, with all columns unchanged."""
    rejected_keys = stored(
        _apply_quality_rules(docs, rules).filter("NOT kept").select("row_key")
    )
    return drop_rows_by_key(docs, row_key(*_CONTENT_COLUMNS), rejected_keys)


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and counts computed over each document's full ``text``.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier one. ``n_repeat_words`` counts
    words covered by any n-gram of ``REPEAT_WINDOW`` words that occurs more than once.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        text.alias("text"),
        F.array_remove(F.split(text, WHITESPACE_PATTERN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return tokenized_df.select(
        "carried.*", *[n.cast("long").alias(name) for name, n in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams.

    Most texts short-circuit because all their n-gram hashes are distinct. For the rest, the
    n-grams are sorted to find exact duplicates.
    """
    num_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *[F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(sorted_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(sorted_starts, count_new_words),
            F.lit(0),
            lambda total, n: total + n,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    sorted_ngrams = F.sort_array(F.transform(starts, build_ngram_struct))
    # Wrap each array in a single-element transform so it is evaluated once, not once per element.
    exact_count = F.transform(
        F.transform(F.array(sorted_ngrams), find_duplicate_starts), count_covered_words
    )[0]
    all_distinct = F.size(F.array_distinct(hashes)) == num_ngrams
    return F.when(num_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    group_key = F.md5(F.to_json(F.struct("lang", "source"))).alias("cell")
    stats_df = stored(
        compute_text_statistics(docs, row_key(*_CONTENT_COLUMNS), group_key)
    )
    failure_condition = f"""n_words < {max(rules.min_words, 1)}
        OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"""
    features_df = stats_df.withColumn(
        "base_failed", F.expr(failure_condition)
    ).withColumns(
        {
            name: F.expr(
                f"if(base_failed, NULL, rint({expr} / {scale}D * {_GRID}) / {_GRID})"
            )
            for name, (expr, scale) in FEATURES.items()
        }
    )
    group_and_corpus_keys = F.explode(F.array("cell", F.lit(_CORPUS_CELL))).alias(
        "cell"
    )
    points = features_df.filter("NOT base_failed").select(
        group_and_corpus_keys, *FEATURES
    )
    estimates = robust.compute_mcd_estimates(points, list(FEATURES), rules.support)
    estimates = measured(estimates, robust.ESTIMATE_BYTES)
    estimate_key = F.when(F.col("members") >= rules.min_peers, F.col("cell")).otherwise(
        _CORPUS_CELL
    )
    with_group_size = lookup(features_df, estimates.select("cell", "members"), "cell")
    with_estimates = lookup(
        with_group_size.withColumn("cell", estimate_key),
        estimates.drop("members"),
        "cell",
    )
    max_distance = (
        robust.chi_square_quantile(1 - rules.false_alarm, len(FEATURES)) ** 0.5
    )
    distance = F.sqrt(robust.squared_distance(list(FEATURES))).alias("distance")
    return with_estimates.select(
        *stats_df.drop("cell").columns, "base_failed", distance
    ).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
