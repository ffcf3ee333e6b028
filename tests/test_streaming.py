"""Tests that streaming jobs match batch results regardless of batching, ordering and restarts."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException
from storeline.plans import jobs as plans
from storeline.settings import KAFKA_SERVERS_KEY, STATE_DIR_KEY
from storeline.sources import files
from storeline.sources import table as tables
from storeline.sources.schemas import ORDERS, STORE_TABLES
from storeline.sources.table import Table
from storeline.streaming import feed, jobs, landing, runner
from storeline.streaming.runner import (
    ChangeFeeds,
    TriggerConfig,
    run,
    start_foreach_batch,
)
from tests.rows import (
    make_campaign,
    make_change,
    make_order_item_change,
    order,
    make_raw_record,
    make_record,
)
from tests.support import assert_rows, read_fixture_table, run_sql, collect_tuples

FEEDS = [table.feed for table in STORE_TABLES]
ONE_FILE_PER_BATCH = TriggerConfig(max_files=1)

# Maps each job to its streaming inputs and the last table it writes in a micro-batch.
STREAMS = {
    "change_stream_ingest": (FEEDS, "out/orders"),
    "current_state_upsert": (FEEDS, "out/orders"),
    "stream_campaign_enrichment": (["order_changes"], "tagged_changes"),
    "stream_orders_timeseries": (["order_changes"], "orders"),
    "stream_recent_by_region": (["order_changes"], "orders"),
    "stream_live_feed": (["order_changes", "customer_changes"], "entries"),
    "changes_to_campaign_revenue": (FEEDS[1:], "order_items"),
    "record_validation": (["topic_records"], "passed"),
    "staging_sink_replication": (["topic_records"], "orders"),
    "two_stage_replication": (["topic_records"], "warehouse/tables/orders"),
    "catalog_aspect_upsert": (["aspect_proposals"], "aspects"),
}


def split_shuffled_with_duplicates(table_name: str) -> list:
    """Duplicate 10% of a fixture table's rows, then shuffle it and split it in two."""
    rows = read_fixture_table(table_name)
    rng = random.Random(table_name)
    indices = [*range(len(rows)), *rng.sample(range(len(rows)), len(rows) // 10)]
    rng.shuffle(indices)
    return [rows.take(indices[start::2]) for start in range(2)]


def fail_before_committing(patch, path_suffix: str) -> None:
    original_commit = Table._commit

    def failing_commit(table, state):
        if table.path.endswith(path_suffix):
            raise OSError("stopped in mid-write")
        original_commit(table, state)

    patch.setattr(Table, "_commit", failing_commit)


def test_deduplicates_redeliveries_across_batches_and_restarts(spark, inputs, out):
    for chunk in split_shuffled_with_duplicates("order_changes"):
        inputs.add("order_changes", chunk)
        inputs.add("order_changes", [order(1, total=None), order(1, total="0.00")])
        deduplicated_df = jobs.stream_redelivery_dedup(
            spark, inputs.folder, out=out, pace=ONE_FILE_PER_BATCH
        )
    input_rows = collect_tuples(run_sql("FROM order_changes", inputs.folder))
    assert set(collect_tuples(deduplicated_df)) <= set(input_rows)
    assert_rows(deduplicated_df.drop("log_offset"), {row[1:] for row in input_rows})


def test_backlog_is_processed_in_bounded_batches(spark, inputs, out, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES_PER_CORE", 1)
    inputs.add("order_changes", [order(1), order(2)]).add("order_changes", [order(3)])
    batch_sizes = []
    changes_df = ChangeFeeds(spark, inputs.folder, TriggerConfig()).of(ORDERS)
    run(
        [
            start_foreach_batch(
                changes_df,
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
                out,
                TriggerConfig(),
            )
        ]
    )
    assert batch_sizes == [0, 2, 1]


def test_ingest_nulls_unparseable_values_and_preserves_raw_rows(spark, inputs, out):
    invalid_order = order(1, total="12,50", updated_at="soon")
    inputs.add("order_changes", [invalid_order, invalid_order, order(2, total=None)])
    ingested_df = jobs.change_stream_ingest(spark, inputs.folder, out=out)
    assert_rows(ingested_df, [(1, None, 2), (2, None, 0)], "id", "amount", "bad_values")
    unparseable_df = landing.unparseable_changes_table(spark, out, ORDERS).read()
    assert_rows(unparseable_df, [(1, "12,50", "soon")], "id", "total", "updated_at")


def test_compaction_rerun_includes_new_changes(spark, inputs, out):
    inputs.add(
        "product_changes", [make_change(1, name="Mug"), make_change(2, 5, name="Pen")]
    )
    plans.version_table_compaction(spark, inputs.folder, out=out)
    new_changes = [
        make_change(1, 2, "u", name="Cup"),
        make_change(2, 4, name="late"),
        make_change(3, name="Hat"),
    ]
    compacted_df = plans.version_table_compaction(
        spark, inputs.add("product_changes", new_changes).folder, out=out
    )
    assert_rows(compacted_df, [(1, "Cup"), (2, "Pen"), (3, "Hat")], "id", "name")


def test_invalid_kafka_change_records_are_quarantined(spark, inputs, out, monkeypatch):
    change_without_op = {
        name: value for name, value in order(2).items() if name != "__op"
    }
    invalid_records = [make_record("t", change_without_op), make_raw_record("t", "{")]
    inputs.add(
        "topic_records",
        [make_record("t", order(1)), make_raw_record("t", None), *invalid_records],
    )
    records_df = files.stream_input(spark, inputs.folder, "topic_records")
    monkeypatch.setattr(runner, "stream_topics", lambda *_: records_df)
    monkeypatch.setattr(runner, "setting", lambda _, name: name == KAFKA_SERVERS_KEY)
    assert_rows(
        jobs.stream_redelivery_dedup(spark, "not needed", out=out), [(1,)], "id"
    )
    quarantined_df = spark.read.parquet(f"{out}/unusable/orders")
    assert_rows(
        quarantined_df,
        [(row["record_value"],) for row in invalid_records],
        "record_value",
    )


def test_feed_refills_from_reserve_then_full_scan_after_deletes(
    spark, inputs, out, monkeypatch
):
    monkeypatch.setattr(feed, "RESERVE", 2)
    original_read, full_scan_paths = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: full_scan_paths.append(table.path) or original_read(table),
    )

    def update_feed(*changes: dict) -> tuple[list, int]:
        feed_df = jobs.stream_live_feed(
            spark, inputs.add("order_changes", changes).folder, size=2, out=out
        )
        return sorted(collect_tuples(feed_df, "order_id")), full_scan_paths.count(
            f"{out}/feed/orders"
        )

    assert update_feed(*map(order, range(10))) == ([(8,), (9,)], 1)
    assert update_feed(order(9, 2, "d"), order(8, 2, "d")) == ([(6,), (7,)], 1)
    assert update_feed(order(7, 2, "d")) == ([(5,), (6,)], 2)


def test_upsert_restores_deleted_row_only_for_newer_change(spark, inputs, out):
    inputs.add("order_changes", [order(1, 5, "d"), order(2, 5, "d")])
    jobs.current_state_upsert(spark, inputs.folder, out=out)
    inputs.add("order_changes", [order(1, 4, "u"), order(2, 6, "u", status=None)])
    state_df = jobs.current_state_upsert(spark, inputs.folder, out=out)
    assert_rows(state_df, [(2, None)], "id", "status")

    spark.conf.set(STATE_DIR_KEY, out)
    try:
        assert_rows(plans.table_totals(spark, "not needed"), [(0, 0, 1, 0)])
    finally:
        spark.conf.unset(STATE_DIR_KEY)


def test_timeseries_retracts_moved_and_deleted_orders(spark, inputs, out):
    original_ts = "2025-06-30T10:00:30Z"
    updated_ts = "2025-06-30T11:00:30Z"
    inputs.add(
        "order_changes",
        [order(1, created_at=original_ts), order(2, created_at=original_ts)],
    )
    inputs.add(
        "order_changes",
        [order(1, 2, "d"), order(2, 2, "u", created_at=updated_ts, total=None)],
    )
    result_df = jobs.stream_orders_timeseries(
        spark, inputs.folder, out=out, pace=ONE_FILE_PER_BATCH
    )
    assert [
        (bucket_at.hour, orders, revenue)
        for bucket_at, orders, revenue in collect_tuples(result_df)
    ] == [(11, 1, None)]


def test_feed_refills_with_orders_from_earlier_batches(spark, inputs, out):
    def update_feed(*changes) -> list[int]:
        inputs.add("order_changes", changes)
        feed_df = jobs.stream_live_feed(spark, inputs.folder, size=2, out=out)
        return [
            order_id
            for _, order_id in sorted(collect_tuples(feed_df, "position", "order_id"))
        ]

    assert update_feed(order(2), order(3), order(4), order(9, created_at=None)) == [
        4,
        3,
    ]
    assert update_feed(order(5)) == [5, 4]
    assert update_feed(order(5, 2, "d"), order(1)) == [4, 3]


@pytest.mark.parametrize("interrupted", ["revenue/totals", "revenue/baskets"])
def test_revenue_counts_interrupted_batch_exactly_once(
    spark, inputs, out, monkeypatch, interrupted
):
    inputs.add("product_changes", [make_change(1, category="Toys")]).add(
        "order_changes", [order(1)]
    )
    inputs.add(
        "order_item_changes",
        [make_order_item_change(1), make_order_item_change(2, order_id=None)],
    )
    jobs.changes_to_campaign_revenue(spark, inputs.folder, out=out)
    inputs.add("product_changes", [make_change(1, 2, "u", category="Books")])
    inputs.add("order_item_changes", [make_order_item_change(3)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_before_committing(patch, interrupted)
        jobs.changes_to_campaign_revenue(spark, inputs.folder, out=out)
    inputs.add("order_changes", [order(1, 2, "d")])
    result_df = jobs.changes_to_campaign_revenue(spark, inputs.folder, out=out)
    assert_rows(result_df, [(None, None, "Books", 3, 1, 3, 30.0)])


def test_campaign_updates_apply_to_later_changes_without_restart(spark, inputs, out):
    trigger = TriggerConfig(every_seconds=1)
    changes_df = ChangeFeeds(
        spark, inputs.add("order_changes", [order(1)]).folder, trigger
    ).of(ORDERS)
    query = landing.tag_with_campaign(
        changes_df,
        lambda: spark.read.parquet(f"{inputs.folder}/campaigns.parquet"),
        out,
        trigger,
    )
    try:
        query.processAllAvailable()
        inputs.add("campaigns", [make_campaign(7, "EMEA", "2025-06-01", "2025-06-30")])
        inputs.add("order_changes", [order(2)])
        deadline = time.monotonic() + 120
        while (
            landing.tagged_changes(spark, out).read().count() < 2
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    tagged_df = landing.tagged_changes(spark, out).read()
    assert_rows(tagged_df, [(1, None), (2, 7)], "order_id", "campaign_id")
