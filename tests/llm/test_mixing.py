"""Tests for data mixing against hand-computed targets and sampling invariants."""

from collections import Counter

import numpy as np
import pytest

from storeline.llm.mixing import MixConfig, compute_mix_allocation, mix_documents
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, collect_tuples


def make_sized_documents(sizes_by_source: dict[str | None, list[int]]) -> list[tuple]:
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(doc_specs)
    ]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # The weights are 5, 2, 1, 5. "B" hits its cap immediately; the null source only does so after
    # the excess is redistributed.
    rows = make_sized_documents(
        {"B": [10], "a": [5] * 100, "b": [5] * 68, None: [5] * 30}
    )
    allocation = (
        compute_mix_allocation(create_documents_df(spark, rows), MixConfig((5, 2, 1)))
        .toPandas()
        .fillna("null")
    )
    source_totals = allocation.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    expected = {"B": 30, "a": 520 * 2 / 3, "b": 520 / 3, "null": 450}
    assert source_totals.target.to_dict() == pytest.approx(expected)
    assert source_totals.taken.to_dict() == {"B": 30, "a": 345, "b": 175, "null": 450}


def test_allocates_guaranteed_copies_and_meets_target_within_half_a_document(spark):
    sizes = np.random.default_rng(0).integers(1, 400, 3000).tolist()
    docs_df = create_documents_df(
        spark,
        make_sized_documents(
            {"hot": sizes[:2000], "rare": sizes[2000:], "unlisted": [9]}
        ),
    )
    config = MixConfig({"hot": 1, "rare": 4})
    allocation = compute_mix_allocation(docs_df, config).toPandas()
    for source, expected_copies in {
        "hot": {0, 1},
        "rare": {2, 3},
        "unlisted": {0},
    }.items():
        source_allocation = allocation[allocation.source == source]
        assert set(source_allocation.copies) == expected_copies
        assert (
            abs(source_allocation.taken.sum() - source_allocation.target.max()) <= 200
        )
    recomputed_df = compute_mix_allocation(docs_df.repartition(7), config)
    assert_rows(
        recomputed_df, zip(allocation.doc_id, allocation.taken), "doc_id", "taken"
    )


def test_fixed_size_sample_matches_unequal_inclusion_probabilities(spark):
    docs_df = create_documents_df(spark, make_sized_documents({"web": [3] * 6000}))
    config = MixConfig(
        [1], budget=0.4, preference="doc.doc_id % 2", fixed_in="documents"
    )
    allocation = compute_mix_allocation(docs_df, config).toPandas()
    assert allocation.copies.sum() == 2400
    sampling_rates = allocation.groupby(allocation.inclusion.round(6)).copies.mean()
    assert sampling_rates.to_dict() == pytest.approx({0.2: 0.2, 0.6: 0.6}, abs=0.02)


def test_edge_case_rows_are_replicated_as_allocated(spark):
    rows = [*make_edge_case_rows(), (1, "", "en", "wordless")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    config = MixConfig((5, 2, 1))
    allocation = compute_mix_allocation(docs_df, config).toArrow()
    assert_rows(
        allocation, [(row[0], len(words_of(row[1]))) for row in rows], "doc_id", "size"
    )
    assert (1, 0.0, 0) in collect_tuples(allocation, "doc_id", "target", "taken")
    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id,)
        for doc_id, copies in collect_tuples(allocation, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert Counter(expected)[-5,] == 3
    assert_rows(mixed_df.select("doc_id"), expected)


def test_empty_input(spark):
    assert compute_mix_allocation(
        create_documents_df(spark, []), MixConfig([1])
    ).isEmpty()
