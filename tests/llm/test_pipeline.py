"""Tests for the pipeline end to end, and for each stage on edge-case and empty input."""

import pytest

import corpus_pipeline
from storeline.session import stored
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_dataset_dir, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_the_previous_stage_output(spark):
    clean_rows = [(n, generate_text(n), "en", "ab"[n % 2]) for n in range(70)]
    dirty_rows = [(100, "too short"), (101, generate_text(101).replace(" ", " ### "))]
    dirty_rows += [
        (102, generate_text(0), "en", "a"),
        (103, generate_text(1) + " and more", "en", "b"),
    ]
    docs, ids_by_stage = create_documents_df(spark, [*clean_rows, *dirty_rows]), {}
    for name, stage in STAGES.items():
        docs = stored(stage(spark, docs, "not needed"))
        ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        )
    assert ids_by_stage["quality_rules"] == [*range(70), 102, 103]
    assert ids_by_stage["exact_dedup"] == [*range(1, 70), 102, 103]
    assert ids_by_stage["near_dedup"] == [*range(1, 70), 102]
    assert [
        sum(doc_id % 2 == parity for doc_id in ids_by_stage["source_mix"])
        for parity in (0, 1)
    ] == [50, 20]
    assert (
        sorted(row.doc_id for row in docs.filter("start = 0").collect())
        == ids_by_stage["source_mix"]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    result = STAGES[name](spark, docs, "not needed")
    assert name == "packing" or result.dtypes == docs.dtypes
    assert (-5,) in collect_tuples(result.select("doc_id"))
    assert STAGES[name](spark, docs.limit(0), "not needed").isEmpty()


def test_pipeline_packs_fixture_documents_into_full_sequences(spark):
    pieces = corpus_pipeline.run(spark, get_dataset_dir("sf0.001"))
    lengths = sorted(
        n for _, n in collect_tuples(pieces.groupBy("sequence_id").sum("length"))
    )
    assert set(lengths[1:]) == {2048}
