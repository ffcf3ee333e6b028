"""Version histories, status transitions and replays derived from the CDC logs."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.money import exact_ratio
from storeline.functions.times import from_millis
from storeline.operators.joins import skew_join
from storeline.operators.keyed import diff_pairs, union_all
from storeline.operators.sequences import (
    compute_floored_balance,
    split_hot_keys,
    with_neighbours,
    with_running_max,
)
from storeline.plans.store import (
    VERSION_ORDER,
    Store,
    to_versions,
    deduplicate_versions,
    live,
    parse_columns,
    cast_columns,
)
from storeline.session import materialize
from storeline.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, StoreTable

# The expected sequence of order statuses, and the terminal statuses an order should never leave.
LIFE_CYCLE = ("pending", "processing", "shipped", "delivered")
TERMINAL_STATUSES = ("delivered", "cancelled")


def order_version_history(order_changes_df: DataFrame) -> DataFrame:
    """Return every order version with its validity interval (SCD Type 2) and previous values."""

    def sequence_versions(changes_df: DataFrame, is_hot: bool) -> DataFrame:
        versions_df = cast_columns(deduplicate_versions(changes_df), ORDERS)
        return _with_neighbours(
            versions_df, is_hot, "status", "total", "version_ms", number_as="number"
        )

    return split_hot_keys(order_changes_df, "id", sequence_versions).select(
        F.expr("id AS order_id"),
        F.expr("number AS version_no"),
        "op",
        "status",
        "total",
        F.expr("previous.status AS previous_status"),
        F.expr("previous.total AS previous_total"),
        from_millis("version_ms").alias("valid_from"),
        from_millis("next.version_ms").alias("valid_to"),
        F.expr("next IS NULL AND NOT deleted AS is_current"),
    )


def status_transitions(order_changes_df: DataFrame) -> DataFrame:
    """Count order status transitions and flag whether each follows the expected life cycle."""

    def count_order_transitions(changes_df: DataFrame, is_hot: bool) -> DataFrame:
        versions_df = live(deduplicate_versions(changes_df)).filter(
            "status IS NOT NULL"
        )
        return (
            _with_neighbours(versions_df, is_hot, "status")
            .filter("status != previous.status")
            .groupBy(
                "id",
                F.expr("previous.status AS from_status"),
                F.expr("status AS to_status"),
            )
            .count()
        )

    life_cycle = F.lit(list(LIFE_CYCLE))
    from_pos, to_pos = (
        F.array_position(life_cycle, F.col(c)) for c in ("from_status", "to_status")
    )
    return (
        split_hot_keys(order_changes_df, "id", count_order_transitions)
        .groupBy("from_status", "to_status")
        .agg(F.sum("count").alias("transitions"), F.count("*").alias("orders"))
        .withColumn("regular", (from_pos > 0) & (to_pos == from_pos + 1))
        .withColumn("leaves_terminal", F.col("from_status").isin(*TERMINAL_STATUSES))
    )


def price_history(product_changes_df: DataFrame) -> DataFrame:
    """Return each product's initial price and every price change, with the relative change."""

    def find_price_changes(changes_df: DataFrame, is_hot: bool) -> DataFrame:
        prices_df = cast_columns(
            live(deduplicate_versions(changes_df)), PRODUCTS
        ).filter("price IS NOT NULL")
        price_changes_df = _with_neighbours(prices_df, is_hot, "price").filter(
            "NOT price <=> previous.price"
        )
        price_changes_df = price_changes_df.select("id", *VERSION_ORDER, "price")
        return _with_neighbours(
            price_changes_df, is_hot, "price", "version_ms", number_as="step_no"
        )

    return split_hot_keys(product_changes_df, "id", find_price_changes).select(
        F.expr("id AS product_id"),
        "step_no",
        from_millis("version_ms").alias("valid_from"),
        from_millis("next.version_ms").alias("valid_to"),
        "price",
        F.expr("previous.price AS previous_price"),
        exact_ratio("price - previous.price", "previous.price", 18, 4).alias(
            "change_ratio"
        ),
    )


def inventory_replay(product_changes_df: DataFrame, store: Store) -> DataFrame:
    """Replay each product's restocks and sales, and return the replayed and recorded stock.

    A restock is an increase in recorded inventory. A sale is applied at order creation time. The
    balance is floored at zero, and any shortfall is reported in ``short_units``.
    """

    def extract_stock_events(changes_df: DataFrame, is_hot: bool) -> DataFrame:
        stock_df = deduplicate_versions(changes_df).withColumn(
            "stock", F.expr("bigint(inventory)")
        )
        return (
            _with_neighbours(stock_df, is_hot, "stock")
            .filter("previous IS NULL OR next IS NULL OR stock > previous.stock")
            .selectExpr(
                "id",
                "version_ms AS at_ms",
                "greatest(stock - coalesce(previous.stock, 0), 0) AS units",
                "previous IS NULL AS is_opening",
                "IF(next IS NULL, stock, NULL) AS closing",
            )
        )

    def compute_balances(movements_df: DataFrame, is_hot: bool) -> DataFrame:
        return compute_floored_balance(movements_df, "id", "at_ms", is_hot, "units")

    inventory_df = product_changes_df.filter("inventory IS NOT NULL")
    stock_events_df = materialize(
        split_hot_keys(inventory_df, "id", extract_stock_events)
    )
    opening_stock_df = stock_events_df.filter("is_opening").selectExpr(
        "id", "at_ms AS start_ms", "units start_units"
    )
    sales_df = skew_join(_sales_movements(store), opening_stock_df, ["id"]).filter(
        "at_ms > start_ms"
    )
    movements_df = union_all(
        [df.select("id", "at_ms", "units") for df in (stock_events_df, sales_df)]
    )
    return (
        split_hot_keys(materialize(movements_df), "id", compute_balances)
        .join(opening_stock_df, "id")
        .join(
            stock_events_df.filter("closing IS NOT NULL").select("id", "closing"), "id"
        )
        .selectExpr(
            "id AS product_id",
            "start_units",
            "added - start_units AS restocked_units",
            "taken AS sold_units",
            "shortfall AS short_units",
            "balance AS replayed_units",
            "closing AS recorded_units",
        )
    )


def diff_between_times(
    changes_df: DataFrame, table: StoreTable, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the net creates, updates and deletes between two point-in-time table snapshots.

    A single pass finds each id's latest version as of ``start_time`` and its latest version in
    ``(start_time, end_time]``. Ids with no version in that interval are unchanged and are filtered
    out before parsing.
    """
    if start_time > end_time:
        raise ValueError("the earlier snapshot can't be after the later one")
    start_ms, end_ms = (F.unix_millis(F.lit(ts)) for ts in (start_time, end_time))
    version_ms = F.col("version_ms")
    version = F.struct(*VERSION_ORDER, "deleted", *table.columns)

    def parse_live_row(side: str) -> Column:
        parsed_cols = parse_columns(table, f"{side}.")
        fields = [
            parsed_cols.get(name, F.col(side)[name]).alias(name)
            for name in table.columns
        ]
        return F.when(~F.col(side)["deleted"], F.struct(*fields)).alias(side)

    before_after_df = (
        to_versions(changes_df)
        .filter(version_ms <= end_ms)
        .groupBy("id")
        .agg(
            F.max(F.when(version_ms <= start_ms, version)).alias("before"),
            F.max(F.when(version_ms > start_ms, version)).alias("after"),
        )
        .filter("after IS NOT NULL")
    )
    return diff_pairs(
        before_after_df.select("id", parse_live_row("before"), parse_live_row("after")),
        "id",
    )


def change_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count delivered records, distinct changes and late changes per table and operation.

    A change is late if it arrives after a change to the same row with a later commit time.
    """

    def count_changes_per_key(records_df: DataFrame, is_hot: bool) -> DataFrame:
        changes_df = records_df.groupBy(records_df.columns).count()
        key_cols = ["id", "table_name"]
        return (
            with_running_max(
                changes_df, key_cols, ["log_offset"], is_hot, "version_ms", "latest_ms"
            )
            .groupBy(*key_cols, "op")
            .agg(
                F.expr("sum(count) AS records"),
                F.expr("count(*) AS changes"),
                F.expr("count_if(latest_ms > version_ms) AS late_changes"),
                F.expr("min(version_ms) AS first_ms"),
                F.expr("max(version_ms) AS last_ms"),
            )
        )

    columns = ("id", "log_offset", "__op AS op", "__source_ts_ms AS version_ms")
    feed_dfs = [
        df.selectExpr(*columns, f"'{name}' AS table_name") for name, df in feeds.items()
    ]
    return (
        split_hot_keys(union_all(feed_dfs), "id", count_changes_per_key)
        .groupBy("table_name", "op")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(changes) AS changes"),
            F.expr("count(*) AS distinct_ids"),
            F.expr("sum(late_changes) AS late_changes"),
            from_millis("min(first_ms)").alias("first_commit_at"),
            from_millis("max(last_ms)").alias("last_commit_at"),
        )
    )


def _with_neighbours(
    versions_df: DataFrame, is_hot: bool, *columns: str, number_as: str | None = None
) -> DataFrame:
    return with_neighbours(versions_df, "id", VERSION_ORDER, is_hot, columns, number_as)


def _sales_movements(store: Store) -> DataFrame:
    lines_df = store.live(ORDER_ITEMS).filter("quantity > 0")
    orders_df = store.live(ORDERS).selectExpr(
        "id AS order_id", "unix_millis(created_at) AS at_ms"
    )
    return skew_join(lines_df, orders_df, ["order_id"]).selectExpr(
        "product_id AS id", "at_ms", "-bigint(quantity) AS units"
    )
