"""Tests for document losses against brute-force leave-one-out n-gram models."""

import math
from collections import Counter

import pytest

from storeline.llm import jobs
from storeline.llm.lm_scoring import NgramConfig, cross_entropy_difference
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, read_fixture_table, collect_tuples


def brute_force_scores(
    rows: list[tuple], target_ids: set[int], config: NgramConfig
) -> dict:
    word_counts = Counter(
        word
        for doc_id, text, *_ in rows
        if doc_id in target_ids
        for word in split_lowercase_words(text)
    )
    vocab = {word for word, n in word_counts.items() if n >= 2}

    def count_ngrams(text: str | None) -> Counter:
        words = [
            word if word in vocab else "unknown" for word in split_lowercase_words(text)
        ]
        padded = ["edge"] * (config.order - 1) + words + ["edge"]
        return Counter(
            tuple(padded[i : i + config.order]) for i in range(len(words) + 1)
        )

    def compute_loss(doc_ngrams: Counter, training_ngrams: list[Counter]) -> float:
        ngram_counts = Counter()
        context_counts = Counter()
        bits = 0
        for ngrams in training_ngrams:
            for ngram, n in ngrams.items():
                for order in range(1, config.order + 1):
                    ngram_counts[ngram[-order:]] += n
                    context_counts[ngram[-order:-1]] += n
        for ngram, n in doc_ngrams.items():
            probability = (ngram_counts[ngram[-1:]] + 1) / (
                context_counts[()] + len(vocab) + 2
            )
            for order in range(2, config.order + 1):
                probability = (
                    ngram_counts[ngram[-order:]] + config.prior_tokens * probability
                )
                probability /= context_counts[ngram[-order:-1]] + config.prior_tokens
            bits -= n * math.log2(probability)
        return bits / doc_ngrams.total()

    corpus_ngrams = [(doc_id, count_ngrams(text)) for doc_id, text, *_ in rows]
    return {
        doc_id: (
            doc_ngrams.total(),
            compute_loss(
                doc_ngrams,
                [
                    other
                    for other_id, other in corpus_ngrams
                    if other is not doc_ngrams and other_id in target_ids
                ],
            ),
            compute_loss(
                doc_ngrams,
                [other for _, other in corpus_ngrams if other is not doc_ngrams],
            ),
        )
        for doc_id, doc_ngrams in corpus_ngrams
    }


@pytest.mark.parametrize(
    "models",
    [
        NgramConfig(),
        NgramConfig(order=1, shared_words=300),
        NgramConfig(order=3, shared_words=10, chunk_bytes=3000, shard_grams=50_000),
        NgramConfig(order=3, prior_tokens=5, chunk_bytes=3000, shard_grams=50_000),
    ],
)
def test_losses_match_brute_force_including_edge_cases(spark, models):
    rows = [
        *[(n, generate_text(n, lang="de" if n < 6 else "en")) for n in range(12)],
        *make_edge_case_rows(),
    ]
    target_ids = [0, 1, 2, 3, 3, 7, 9002, 9006, 77777]
    target_df = create_documents_df(
        spark, [(doc_id, None) for doc_id in [*target_ids, None]]
    )
    scored_df = cross_entropy_difference(
        with_conflicting_columns(create_documents_df(spark, rows)), target_df, models
    )
    expected = brute_force_scores(rows, set(target_ids), models)
    actual = scored_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_tokens, row.target_loss, row.background_loss) == pytest.approx(
            expected[row.doc_id]
        )
        assert row.score == pytest.approx(row.target_loss - row.background_loss)
        assert row.in_target == (row.doc_id in target_ids)


def test_vocabulary_includes_word_seen_twice_in_large_target(spark):
    target_rows = [(n, "a " * 500_000) for n in range(9)] + [(9, "seldom seldom")]
    docs_df = create_documents_df(spark, [*target_rows, (10, "seldom"), (11, "never")])
    scored_df = cross_entropy_difference(docs_df, docs_df.where("doc_id < 10"))
    losses = dict(collect_tuples(scored_df, "doc_id", "target_loss"))
    assert losses[10] < losses[11]


def test_empty_input_and_empty_target(spark):
    empty_df = create_documents_df(spark, [])
    assert cross_entropy_difference(empty_df, empty_df).isEmpty()
    scored_df = cross_entropy_difference(
        create_documents_df(spark, [(1, "a b")]), empty_df
    )
    assert collect_tuples(scored_df, "n_tokens", "target_loss") == [(3, 1.0)]


def test_low_quality_documents_are_least_similar_to_target(spark):
    scores = jobs.target_likeness(spark, get_dataset_dir("sf0.01")).toPandas()
    scores = scores.merge(
        read_fixture_table("labels", "sf0.01").to_pandas(), how="left"
    )
    assert scores[scores.quality == 0].score.median() > scores[
        scores.quality.isna()
    ].score.quantile(0.75)
