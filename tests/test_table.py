"""Tests for output tables: atomic writes, idempotent replays, compaction and retention."""

import os
from functools import partial

import pytest
from pyspark.errors import PySparkException

from storeline.operators.keyed import last_per_key
from storeline.sources import table as tables
from storeline.sources.filesystem import FileSystem
from storeline.sources.table import Table
from tests.support import assert_rows


def test_reading_unwritten_table_requires_schema(spark, out):
    assert Table(spark, out, schema="id bigint").read().dtypes == [("id", "bigint")]
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()


def test_failed_write_preserves_existing_data(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stop')) AS id")
        )
    assert_rows(Table(spark, out).read(), [(0,), (1,)])


def test_batch_replay_is_idempotent_after_compaction(spark, out):
    for _ in range(2):
        table = Table(spark, out)
        table.append(spark.range(2), "query/0")
        table.compact()
    assert_rows(table.read(), [(0,), (1,)])


def test_staged_rows_are_committed_only_if_block_succeeds(spark, out):
    table = Table(spark, out, schema="id bigint")
    with pytest.raises(OSError), table.appending(spark.range(5), "query/0"):
        raise OSError("stopped before the commit")
    with table.appending(spark.range(2), "query/0") as staged_df:
        assert (staged_df.count(), table.read().count()) == (2, 0)
    assert_rows(table.read(), [(0,), (1,)])


def test_new_columns_are_null_in_older_rows(spark, out):
    table = Table(spark, out)
    table.append(spark.sql("SELECT 1 AS id, 'x' AS old"))
    table.append(spark.sql("SELECT 2 AS id, true AS new"))
    assert_rows(table.read(), [(1, "x", None), (2, None, True)])


def test_parts_are_compacted_as_they_accumulate(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    table = Table(spark, out, fold=lambda df: last_per_key(df, ["id"], "version"))
    for version in (3, 1, 4, 2, 0):
        table.append(spark.range(2).selectExpr("id", f"{version} AS version"))
    assert_rows(table.read(), [(0, 4), (1, 4)])
    assert_rows(table.read_parts(), [(0, 4), (1, 4), (0, 0), (1, 0)])


def test_cleanup_deletes_only_parts_written_by_current_run(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", 0)
    Table(spark, out).replace(spark.range(1))
    (previous_run_part,) = os.listdir(f"{out}/parts")
    table = Table(spark, out)
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    assert len(os.listdir(f"{out}/parts")) == 2
    assert table.unused_parts() == [f"{out}/parts/{previous_run_part}"]
    assert table.read().count() == 4


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out):
    table = Table(spark, out)
    snapshot_df = table.replace(spark.range(1))
    table.replace(spark.range(5))
    assert snapshot_df.count() == 1


def test_second_writer_cannot_overwrite_commit(spark, out):
    fs = FileSystem(spark, out)
    commit = partial(fs.create_text, f"{out}/1.json")
    commit("first")
    with pytest.raises(FileExistsError):
        commit("second")
    assert fs.read_text(f"{out}/1.json") == "first"


def test_lookup_of_distant_keys_reads_only_matching_buckets(spark, out):
    table = Table(spark, out, sort_by="id", bucketed=True)
    bucket_width = 1 << tables.BUCKET_BITS
    table.append(spark.range(0, 20 * bucket_width, 64))
    matched_df = table.lookup(
        spark.sql(f"VALUES (64L), ({19 * bucket_width}), (65), (NULL)")
    )
    assert_rows(matched_df, [(64,), (19 * bucket_width,)])
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "_bucket=0",
        "_bucket=19",
    }
    assert table.lookup(spark.range(-5, 0)).isEmpty()
    Table(spark, out).append(spark.range(65, 66))
    assert_rows(table.lookup(spark.range(64, 66)), [(64,), (65,)])


def test_writer_lists_commit_history_only_once(spark, out, monkeypatch):
    list_calls = []
    original_last_name = FileSystem.last_name
    monkeypatch.setattr(
        FileSystem,
        "last_name",
        lambda *args: list_calls.append(args) or original_last_name(*args),
    )
    table = Table(spark, out, keep_history=True)
    for batch_id in range(3):
        table.append(spark.range(1), f"query/{batch_id}")
    assert (table.read().count(), len(list_calls)) == (3, 1)


@pytest.mark.parametrize("retention", [0, 3600])
def test_reader_sees_latest_commit_even_if_earlier_commits_expired(
    spark, out, monkeypatch, retention
):
    monkeypatch.setattr(tables, "RETENTION_SECONDS", retention)
    Table(spark, out).replace(spark.range(1))
    reader = Table(spark, out)
    writer = Table(spark, out)
    assert reader.read().count() == 1
    for row_count in (2, 3):
        writer.replace(spark.range(row_count))
    assert reader.read().count() == 3
