"""Tests for the quality classifier's held-out accuracy, calibration and text-only scoring."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storeline.llm import jobs
from storeline.llm.network import fit_temperature, train_network
from storeline.llm.quality_classifier import (
    compute_pooled_features,
    score_quality,
    train_quality_model,
    train_word_vectors,
)
from storeline.sources.files import create_literal_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    get_dataset_dir,
    read_fixture_table,
    collect_tuples,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    scores = jobs.quality_scores(spark, get_dataset_dir("sf0.01")).toPandas()
    labels = read_fixture_table("labels", "sf0.01").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    test_set = scores[scores.held_out].merge(labels)
    assert set(test_set.doc_id) == set(labels[is_held_out].doc_id)
    assert (test_set.predicted == test_set.quality).mean() > 0.95
    assert (scores.predicted == (scores.score >= 0.7)).all()

    labels.loc[is_held_out, "quality"] = 1 - labels.quality
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        read_fixture_table("documents", "sf0.01"), tmp_path / "documents.parquet"
    )
    flipped_label_scores = jobs.quality_scores(spark, str(tmp_path))
    assert_rows(
        flipped_label_scores, zip(scores.doc_id, scores.score), "doc_id", "score"
    )


def test_scores_depend_only_on_text_including_edge_cases(spark):
    rows = [
        (n, generate_text(n) if n % 2 else generate_text(n).replace(" ", " | "))
        for n in range(200)
    ]
    labels = [
        *[(n, n % 2) for n in range(150)],
        (None, 1),
        (151, None),
        (152, 7),
        (2, 1),
        (9001, 0),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, *make_edge_case_rows(), (500, rows[199][1], "de", "x")]
        )
    )
    model = train_quality_model(
        docs, create_literal_df(spark, labels, LABEL_SCHEMA), max_examples=120
    )
    scored_rows = collect_tuples(score_quality(docs, model))
    scores = dict(scored_rows)
    assert len(scored_rows) == 201 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(round(scores[n]) == n % 2 for n in range(150, 200))
    assert scores[500] == scores[199] and scores[9001] == scores[9002] == scores[9003]


def test_handles_empty_input_and_no_labels(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
    assert_rows(
        score_quality(create_documents_df(spark, [(1, "a b")]), model), [(1, 0.5)]
    )


def test_words_in_similar_contexts_get_similar_vectors(spark):
    rng = random.Random(0)
    contexts = {"cat": "pet", "dog": "pet", "tax": "law", "fee": "law"}
    texts = [
        f"{contexts[word]}{rng.randrange(9)} {word} {contexts[word]}{rng.randrange(9)}"
        for word in list(contexts) * 200
    ]
    vectors = train_word_vectors(create_documents_df(spark, enumerate(texts)))
    cat, dog, tax, fee = compute_pooled_features(pa.array(list(contexts)), vectors)[
        :, : vectors.shape[1]
    ]
    assert min(cat @ dog, tax @ fee) > 0.8 > 0.4 > max(cat @ tax, dog @ fee)


def test_network_learns_a_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-4 * features.prod(axis=1)))
    labels = (rng.random(12_000) < true_probs).astype(int)
    network = train_network(features[:10_000], labels[:10_000], 32, 0)
    assert (
        np.abs(network.probabilities(features[10_000:]) - true_probs[10_000:]).mean()
        < 0.05
    )
    assert fit_temperature(12 * features.prod(axis=1), labels) == pytest.approx(
        3, rel=0.1
    )
