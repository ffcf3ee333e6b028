"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from storeline.llm import jobs
from storeline.llm.components import connected_components
from storeline.llm.minhash import SimilarityConfig
from storeline.llm.near_dedup import (
    BLOCK_WEIGHT,
    find_near_duplicate_groups,
    unique_documents,
)
from storeline.sources.files import create_literal_df
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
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


def shingles(text: str | None, size: int) -> set:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def least_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text, *_ in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(
            [
                doc_id
                for doc_id in shingle_sets
                if doc_id is not None and shingle_sets[doc_id]
            ],
            2,
        )
        if 180 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    component_ids = least_reachable(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id, *_ in rows
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_weight", [BLOCK_WEIGHT, 10_000, 500])
def test_matches_brute_force_on_sparse_cluster_chain_and_shared_passages(
    spark, block_weight
):
    rng = random.Random(3)
    base_text = generate_text("base", 150)
    texts = [apply_random_edits(base_text, rng.randrange(9), rng) for _ in range(150)]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:30]]
    words = generate_text("story", 900).split()
    texts += [" ".join(words[start : start + 200]) for start in range(0, 700, 15)]
    texts += [
        f"{generate_text(n, 40)} {generate_text('shared', 100)}" for n in range(40)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(4), block_weight
    )
    assert_rows(groups_df, brute_force_dedup(rows, 4))


def test_edge_case_rows_short_texts_and_threshold_boundary(spark):
    def make_numbered_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 80),
        make_numbered_text("b", 100),
        make_numbered_text("b", 79),
    ]
    texts += [
        "One two",
        "one\nTWO ",
        "two one",
        "É",
        "é",
        "x " * 5,
        "x " * 50,
        "x " * 4,
        "",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (50, generate_text("long", 190_000)),
        (51, generate_text("nameless")),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = brute_force_dedup(rows, 5)
    assert {doc_id for doc_id, *_, is_kept in expected if not is_kept} == {
        1,
        5,
        10,
        9005,
    }
    assert_rows(find_near_duplicate_groups(docs_df), expected)
    deduplicated_df = unique_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id"),
        {(doc_id,) for doc_id, *_, is_kept in expected if is_kept},
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (5, generate_text(1)),
        (5, generate_text(2)),
        (1, generate_text(1) + " more"),
        (9, generate_text(2) + " more"),
    ]
    assert_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)),
        [(1,)] * 4,
        "component_id",
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_matches_brute_force_on_fixture_documents(spark):
    rows = collect_tuples(read_fixture_table("documents", "sf0.01"), "doc_id", "text")
    assert_rows(
        jobs.near_duplicates(spark, get_dataset_dir("sf0.01")),
        brute_force_dedup(rows, 4),
    )


def test_false_negative_rate_is_bounded_and_dissimilar_pairs_are_pruned():
    config = SimilarityConfig(shingle_words=1, miss_probability=0.02)
    num_pairs = 3000

    def compute_pass_rates(num_shared_words: int) -> tuple[float, float]:
        texts = [
            " ".join(f"{p}-{n}" for n in range(k))
            for k in (100, num_shared_words)
            for p in range(num_pairs)
        ]
        signatures = config.signatures(config.shingle_sets(pa.array(texts)))
        band_keys = config.band_keys(signatures)
        candidates = np.flatnonzero(
            (band_keys[:, :num_pairs] == band_keys[:, num_pairs:]).any(axis=0)
        )
        return (
            len(candidates) / num_pairs,
            len(config.plausible(signatures, candidates, candidates + num_pairs)[0])
            / num_pairs,
        )

    assert compute_pass_rates(80)[1] >= 0.98
    candidate_rate, rate_after_pruning = compute_pass_rates(45)
    assert rate_after_pruning < 0.15 * candidate_rate


@pytest.mark.parametrize("task_links", [0, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, task_links):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(200)] + [(500, n) for n in range(300, 600)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long"), task_links
    )
    assert_rows(
        components_df,
        least_reachable({node for edge in edges for node in edge}, edges).items(),
    )
