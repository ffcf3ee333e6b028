"""Entry points for the streaming jobs.

Each job stores its tables and checkpoints under ``out`` and resumes from them on the next run.
By default a job processes all available data, stops and returns its output. Pass
``TriggerConfig(every_seconds=5)`` to keep it running.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storeline.operators.keyed import union_all
from storeline.plans.store import VERSION_ORDER, live, get_state_table
from storeline.session import resolve_output_dir
from storeline.sources.federated import read_campaigns
from storeline.sources.schemas import CUSTOMERS, ORDERS, STORE_TABLES, get_store_table
from storeline.streaming import feed, landing, replication, revenue, series, validation
from storeline.streaming.replication import Database, TopicRouting
from storeline.streaming.runner import (
    AVAILABLE_NOW,
    ChangeFeeds,
    TriggerConfig,
    run,
    stream_records,
)


def change_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the four change feeds into typed, append-only version tables.

    Each log offset is written once. Unparseable decimals and timestamps become null without failing
    the stream, and the raw change is saved under ``unreadable``. Returns the union of the tables.
    """
    output_dir = resolve_output_dir(spark, out)
    feeds = ChangeFeeds(spark, data_dir, pace)
    queries = (
        landing.ingest_versions(feeds.of(table), table, output_dir, pace)
        for table in STORE_TABLES
    )
    feeds.run(queries, output_dir)
    return landing.read_ingested_versions(spark, output_dir)


def current_state_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each change feed into a current-state table and return the non-deleted orders.

    The latest version per id is kept regardless of arrival order. Set ``spark.storeline.state.dir``
    to ``out`` to have reports read these tables instead of the full change logs.
    """
    output_dir = resolve_output_dir(spark, out)
    feeds = ChangeFeeds(spark, data_dir, pace)
    queries = (
        landing.upsert_state(feeds.of(table), table, output_dir, pace)
        for table in STORE_TABLES
    )
    feeds.run(queries, output_dir)
    orders_df = live(get_state_table(spark, output_dir, ORDERS).read())
    return orders_df.select("id", *ORDERS.columns, *VERSION_ORDER)


def stream_redelivery_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "orders",
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate a change feed, regardless of how often or how late changes are redelivered.

    A restarted connector redelivers changes with new offsets. Rows that differ only in their
    offset are duplicates, and the first delivery is kept.
    """
    source_table = get_store_table(table)
    output_dir = resolve_output_dir(spark, out)
    feeds = ChangeFeeds(spark, data_dir, pace)
    feeds.run(
        [
            landing.deduplicate_changes(
                feeds.of(source_table), source_table, output_dir, pace
            )
        ],
        output_dir,
    )
    return landing.deduplicated_changes_table(spark, output_dir, source_table).read()


def stream_campaign_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Tag each order change with its matching campaign, as defined at processing time.

    Campaigns are reloaded for each micro-batch, so edits apply to later changes without a restart.
    Deletes are skipped, and existing tags are never updated.
    """
    output_dir = resolve_output_dir(spark, out)
    feeds = ChangeFeeds(spark, data_dir, pace)
    load_campaigns = partial(read_campaigns, spark, data_dir)
    feeds.run(
        [landing.tag_with_campaign(feeds.of(ORDERS), load_campaigns, output_dir, pace)],
        output_dir,
    )
    return landing.tagged_changes(spark, output_dir).read()


def stream_orders_timeseries(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_seconds: int = 60,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order counts and revenue per time bucket, applying updates and deletes.

    Each non-deleted order is counted once, using its latest version. Late changes always correct
    their bucket, and empty buckets are removed.
    """
    totals_df = _run_series_job(
        spark, data_dir, series.revenue_per_bucket(bucket_seconds), out, pace
    )
    return totals_df.selectExpr(
        "bucket_at", "orders", "IF(priced > 0, revenue, NULL) AS revenue_eur"
    )


def stream_recent_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = 5,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain order counts per region over a sliding window with a one-minute slide.

    A window counts the non-deleted orders in the ``minutes`` up to and including ``window_end``.
    An order's previous contribution is retracted when it changes region or is deleted.
    """
    return _run_series_job(
        spark, data_dir, series.sliding_region_counts(minutes), out, pace
    )


def stream_live_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 25,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a ranked feed of the latest orders, enriched with customer details.

    When an order in the feed is deleted, the next most recent order is added regardless of its age.
    """
    output_dir = resolve_output_dir(spark, out)
    feeds = ChangeFeeds(spark, data_dir, pace)
    orders_df = feeds.of(ORDERS)
    customers_df = feeds.of(CUSTOMERS)
    feeds.run(
        [feed.maintain_feed(orders_df, customers_df, size, output_dir, pace)],
        output_dir,
    )
    return feed.feed_table(spark, output_dir).read()


def changes_to_campaign_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate row changes into revenue by day, campaign and product category.

    A single query handles current state, joins, attribution and aggregation. Line items may arrive
    before their order, and updates and deletes retract a row's previous contribution.
    """
    output_dir = resolve_output_dir(spark, out)
    feeds = ChangeFeeds(spark, data_dir, pace)
    change_streams = {table: feeds.of(table) for table in revenue.SOURCE_TABLES}
    load_campaigns = partial(read_campaigns, spark, data_dir)
    feeds.run(
        [
            revenue.maintain_campaign_revenue(
                change_streams, load_campaigns, output_dir, pace
            )
        ],
        output_dir,
    )
    return revenue.revenue_table(spark, output_dir).read()


def record_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate Kafka records, quarantine invalid ones, and count both groups per topic.

    Every record is written unchanged to ``passed`` or ``quarantine``, so invalid records neither
    fail the stream nor get lost. See ``topics.records.classify_records`` for the record kinds.
    """
    output_dir = resolve_output_dir(spark, out)
    run(
        [
            validation.validate_records(
                stream_records(spark, data_dir, pace), output_dir, pace
            )
        ]
    )
    return validation.validation_summary(spark, output_dir)


def staging_sink_replication(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = TopicRouting.topics,
    pattern: str = TopicRouting.pattern,
    replacement: str = TopicRouting.replacement,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Replicate CDC topics to append-only tables and return their rows in a common schema.

    A topic matching ``pattern`` is routed to the table named by ``replacement``. Each create or
    update appends a typed row, new fields become new columns, and invalid records are quarantined.
    """
    staging_db = Database(
        spark,
        resolve_output_dir(spark, out),
        TopicRouting(topics, pattern, replacement),
    )
    run(
        [
            replication.replicate_topics(
                stream_records(spark, data_dir, pace), staging_db, pace
            )
        ]
    )
    return union_all(
        [staging_db.row_digest(table_name) for table_name in staging_db.tables]
    )


def two_stage_replication(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Replicate shop topics to staging and search, then staging to the warehouse, and reconcile.

    Each database has its own query and checkpoint, so each can resume independently.
    """
    output_dir = resolve_output_dir(spark, out)
    routing = TopicRouting()
    staging_db = Database(
        spark, f"{output_dir}/analytics_staging", routing, followed=True
    )
    search_db = Database(spark, f"{output_dir}/search_index", routing)
    warehouse_db = Database(spark, f"{output_dir}/warehouse", routing)

    def start_queries():
        staging_query = replication.replicate_topics(
            stream_records(spark, data_dir, pace), staging_db, pace
        )
        yield staging_query
        yield replication.replicate_topics(
            stream_records(spark, data_dir, pace), search_db, pace
        )
        if pace.every_seconds is None:
            staging_query.awaitTermination()
        yield replication.replicate_database(spark, staging_db, warehouse_db, pace)

    run(start_queries())
    return replication.reconcile(
        {
            "analytics_staging": staging_db,
            "search_index": search_db,
            "warehouse": warehouse_db,
        }
    )


def _run_series_job(
    spark: SparkSession,
    data_dir: str,
    series_spec: series.Series,
    out: str | None,
    pace: TriggerConfig,
) -> DataFrame:
    output_dir = resolve_output_dir(spark, out)
    feeds = ChangeFeeds(spark, data_dir, pace)
    feeds.run(
        [series.maintain_series(feeds.of(ORDERS), series_spec, output_dir, pace)],
        output_dir,
    )
    return series_spec.table(spark, output_dir).read()
