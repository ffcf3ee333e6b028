"""Incrementally maintain the latest-orders feed from the order and customer change streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.operators.ranking import sort_rows, rank_top_n
from storeline.plans.dashboard import NEWEST_ORDER_FIRST, feed_entries, with_customer
from storeline.plans.store import live, get_state_table
from storeline.session import run_concurrently
from storeline.sources.schemas import CUSTOMERS, ORDERS
from storeline.sources.table import Table
from storeline.streaming.runner import (
    TriggerConfig,
    multiplex,
    demultiplex_latest_versions,
    start_foreach_batch,
)

# Number of orders buffered beyond the feed size, to replace entries that drop out of the feed.
RESERVE = 1000


def feed_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that stores the feed entries."""
    schema = """position int, order_id bigint, region string, status string, total decimal(12,2),
        created_at timestamp, customer_name string, country string"""
    return Table(spark, f"{output_dir}/feed/entries", schema=schema)


def maintain_feed(
    order_changes_df: DataFrame,
    customer_changes_df: DataFrame,
    size: int,
    output_dir: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Overwrite the feed table with the latest ``size`` orders after every micro-batch."""
    spark = order_changes_df.sparkSession
    state = {
        table: get_state_table(spark, f"{output_dir}/feed", table)
        for table in (ORDERS, CUSTOMERS)
    }
    output_table = feed_table(spark, output_dir)
    buffer_table = Table(spark, f"{output_dir}/feed/reserve")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with demultiplex_latest_versions(batch_df, state) as updates:
            run_concurrently(
                spark,
                *[
                    partial(state[table].append, updates[table], batch_id)
                    for table in state
                ],
            )
            candidates_df = _select_feed_candidates(
                state[ORDERS], buffer_table, updates[ORDERS].select("id"), size
            )
            latest_df = buffer_table.replace(
                sort_rows(candidates_df, NEWEST_ORDER_FIRST, size + RESERVE)
            )
            entries_df = rank_top_n(latest_df, NEWEST_ORDER_FIRST, size)
            customers_df = state[CUSTOMERS].lookup(entries_df.select("customer_id"))
            output_table.replace(with_customer(entries_df, customers_df))

    multiplexed_df = multiplex(
        {ORDERS: order_changes_df, CUSTOMERS: customer_changes_df}
    )
    return start_foreach_batch(
        multiplexed_df, process_batch, f"{output_dir}/checkpoints/feed", pace
    )


def _select_feed_candidates(
    orders: Table, buffer_table: Table, changed_ids_df: DataFrame, size: int
) -> DataFrame:
    """Return a set of non-deleted orders guaranteed to include the latest ``size``.

    An order that is neither buffered nor changed still ranks below the buffer's last entry. If at
    least ``size`` buffered or changed orders rank at or above that entry, they are sufficient. A
    full scan is needed only when deletes have exhausted the buffer.
    """
    if buffer_table.exists():
        buffer_df = buffer_table.read()
        current_df = feed_entries(
            live(orders.lookup(changed_ids_df.union(buffer_df.select("order_id"))))
        )
        sort_key = F.struct("created_at", "order_id")
        candidates_df = current_df.filter(
            sort_key >= buffer_df.agg(F.min(sort_key)).scalar()
        )
        if candidates_df.count() >= size:
            return candidates_df
    return feed_entries(live(orders.read()))
