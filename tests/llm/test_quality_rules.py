"""Tests for text statistics against a brute-force reference and robust estimates against NumPy."""

import re
from collections import Counter

import numpy as np
import pytest

from storeline.llm import jobs, robust
from storeline.llm.frames import repartition_if_underutilized
from storeline.llm.quality_rules import (
    evaluate_documents,
    filter_by_quality,
    compute_text_statistics,
)
from storeline.sources.files import create_literal_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_rows,
    get_dataset_dir,
    get_final_plan,
    read_fixture_table,
    collect_tuples,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_low_quality_texts(seed: int) -> list[str]:
    words = generate_text(seed, 60).split()
    repetitive_text = " ".join(word for word in words[:9] for _ in range(7))
    return [
        "### ".join(words),
        " | ".join(words),
        repetitive_text,
        " ".join(words).upper(),
    ]


def test_statistics_match_brute_force_including_edge_cases(spark):
    ngram = "a b c d e f g h"
    texts = [
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        f"{ngram}\n{ngram}\r\n \n \n{ngram}\n",
        "<&>",
    ]
    at_threshold = " ".join(f"w{n}" for n in [*range(51), *range(9)])
    rows = [
        *enumerate([*texts, at_threshold, at_threshold + " w9"]),
        *make_edge_case_rows(),
    ]
    verdicts = evaluate_documents(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).toArrow()
    assert_rows(
        verdicts, [(row[0], *base_statistics(row[1])) for row in rows], *BASE_COLUMNS
    )
    assert set(collect_tuples(verdicts, "base_failed", "kept")) <= {
        (True, False),
        (False, True),
        (False, False),
    }


def test_filter_keeps_only_clean_documents_in_large_and_small_groups(spark):
    clean_rows = [(n, generate_text(n, 25 + n * 7)) for n in range(100)] + [
        (100, generate_text("long", 20_000))
    ]
    clean_rows += [(101, generate_text("alone", lang="de"), "de", None)] * 2
    bad_texts = [text for seed in range(8) for text in make_low_quality_texts(seed)]
    rows = [
        *clean_rows,
        *enumerate(bad_texts, 200),
        (300, bad_texts[0], "fr", "tiny"),
        (0, bad_texts[1]),
        (None, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_docs = filter_by_quality(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert_rows(filtered_docs.select("doc_id", "text"), [row[:2] for row in clean_rows])


def test_rejects_low_quality_text_duplicated_in_a_third_of_rows(spark):
    rows = [
        (n, generate_text(n, 30 + 3 * n) if n % 3 else make_low_quality_texts(0)[1])
        for n in range(150)
    ]
    accepted_docs = evaluate_documents(create_documents_df(spark, rows)).where("kept")
    assert_rows(accepted_docs, [(n,) for n in range(150) if n % 3], "doc_id")


def test_outliers_are_detected_per_source(spark):
    table_rows = [
        (n, " | ".join(generate_text(n).split()), "en", "tables") for n in range(40)
    ]
    web_rows = [(n, generate_text(n)) for n in range(40, 140)]
    swapped_rows = [
        (200, table_rows[0][1], "en", "web"),
        (201, web_rows[0][1], "en", "tables"),
    ]
    verdicts = evaluate_documents(
        create_documents_df(spark, [*table_rows, *web_rows, *swapped_rows])
    )
    assert_rows(verdicts.where("NOT kept"), [(200,), (201,)], "doc_id")


def test_mcd_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300, 0], [300, 400, -50], [0, -50, 100]])
    inliers = rng.multivariate_normal([10, -20, 5], covariance, 8000)
    points = np.vstack([inliers, rng.normal([60, -70, 5], 15, (4000, 3))]).round()
    df = create_literal_df(spark, points.tolist(), "x double, y double, z double")
    (fit,) = robust.compute_mcd_estimates(
        df.selectExpr("*", "1 AS cell"), "xyz", 0.6
    ).collect()
    assert fit.members == 12_000
    assert fit.center == pytest.approx([10, -20, 5], abs=1.5)
    estimated_covariance = np.linalg.inv(fit.precision)
    assert estimated_covariance / estimated_covariance[0, 0] == pytest.approx(
        covariance / 400, abs=0.06
    )


def test_chi_square_quantiles_match_reference_values():
    assert robust.chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-3)
    assert robust.chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-3)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert evaluate_documents(create_documents_df(spark, [])).isEmpty()
    docs = create_documents_df(spark, [(1, None)])
    for result in (compute_text_statistics(docs, "doc_id"), evaluate_documents(docs)):
        assert not re.search("Python|Pandas|Arrow", get_final_plan(result))


def test_verdicts_agree_with_fixture_labels(spark):
    labels = dict(
        collect_tuples(read_fixture_table("labels", "sf0.01"), "doc_id", "quality")
    )
    verdicts = jobs.quality_verdicts(spark, get_dataset_dir("sf0.01")).where(
        "NOT base_failed"
    )
    matches = [
        kept == labels[doc_id]
        for doc_id, kept in collect_tuples(verdicts, "doc_id", "kept")
        if doc_id in labels
    ]
    assert np.mean(matches) > 0.99


def test_repartitions_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    parallel_df, single_partition_df = (
        spark.range(0, 100 * cores, 1, num_partitions) for num_partitions in (cores, 1)
    )
    assert repartition_if_underutilized(parallel_df) is parallel_df
    assert (
        repartition_if_underutilized(single_partition_df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == cores
    )
