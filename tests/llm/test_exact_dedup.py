"""Tests for exact deduplication against a dict-based reference, including hash collisions."""

import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from storeline.equivalent_sql import equivalent_sql
from storeline.llm import jobs
from storeline.llm.exact_dedup import (
    deduplicate_documents,
    find_duplicate_groups,
    sha256,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    get_dataset_dir,
    read_fixture_table,
    collect_tuples,
)

ROWS = [
    *[(n, "copied") for n in range(300)],
    *enumerate(["Copied", "copied ", "é", "e\u0301", "twice", "twice"], 400),
    (None, "twice"),
    *make_edge_case_rows(),
]
PARAMETRIZE_DIGESTS = pytest.mark.parametrize(
    "digest", [sha256, lambda text: F.length(text) % 3]
)


def ids_by_text() -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[text or ""].append(doc_id)
    return groups


def max_id(ids: list) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@PARAMETRIZE_DIGESTS
def test_keep_id_is_max_id_in_duplicate_group(spark, digest):
    expected = [
        (doc_id, max_id(ids), len(ids), doc_id == max_id(ids))
        for ids in ids_by_text().values()
        for doc_id in ids
    ]
    groups_df = find_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, ROWS)), digest
    )
    assert_rows(groups_df, expected, "doc_id", "keep_id", "group_size", "kept")


@PARAMETRIZE_DIGESTS
def test_keeps_one_row_per_text_and_preserves_schema(spark, digest):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduplicated_df = deduplicate_documents(docs_df, digest)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(max_id(ids), text, "x") for text, ids in ids_by_text().items()]
    assert_rows(deduplicated_df.select("doc_id", "text", "row"), expected)


def test_null_text_matches_empty_string_but_stays_null(spark):
    docs_df = create_documents_df(spark, [(1, ""), (2, None)])
    assert_rows(deduplicate_documents(docs_df), [(2, None, "en", "web")])
    assert_rows(
        find_duplicate_groups(docs_df), [(hashlib.sha256().digest(),)] * 2, "digest"
    )


def test_matches_equivalent_sql_on_fixture_documents(spark):
    with duckdb.connect() as conn:
        conn.register("documents", read_fixture_table("documents", "sf0.01"))
        expected = conn.sql(equivalent_sql("exact_duplicates")).to_arrow_table()
    groups_df = jobs.exact_duplicates(spark, get_dataset_dir("sf0.01"))
    assert_rows(groups_df, collect_tuples(expected), *expected.column_names)


def test_empty_input(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert deduplicate_documents(create_documents_df(spark, [])).isEmpty()
