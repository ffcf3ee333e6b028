"""The operational dashboard: recent sales by product, time, region and status.

These reports exclude deleted orders only. A deleted line, product or customer still counts with its
last known values, so removing a product from the catalog doesn't change historical sales. Time
windows have no upper bound.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.money import MONEY_SUM_TYPE, exact_ratio
from storeline.functions.times import bucket_start
from storeline.operators.joins import lookup, skew_join
from storeline.operators.keyed import union_all
from storeline.operators.ranking import SortKey, sort_rows
from storeline.plans.store import Store
from storeline.session import run_concurrently, materialize
from storeline.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORE_TABLES,
)

BY_UNITS = (
    SortKey("units_sold", descending=True),
    SortKey("product"),
    SortKey("category"),
)
BY_REVENUE = (
    SortKey("revenue_eur", descending=True),
    SortKey("product"),
    SortKey("category"),
)
BY_BUCKET = (SortKey("bucket_at"),)
BY_REGION_ORDER_COUNT = (SortKey("orders", descending=True), SortKey("region"))
NEWEST_ORDER_FIRST = (
    SortKey("created_at", descending=True),
    SortKey("order_id", descending=True),
)

OPEN_STATUSES = ("pending", "processing", "shipped")
# The time ranges that the dashboard offers.
WINDOW_DAYS = (1, 7, 30, 90)
# 2^14 registers: a standard error of 0.8 percent in 16 KB per sketch.
_SKETCH_BITS = 14
# Versions to scan per requested row on each successive attempt to find the latest orders.
_VERSION_SCAN_FACTORS = (16, 512)
_MAX_VERSIONS_SCANNED = 200_000


def recent_orders(store: Store, since: datetime, region: str = "") -> DataFrame:
    """Return live orders created at or after ``since`` whose region starts with ``region``."""
    return _filter_to_window(store, since, region)[1]


def product_sales(store: Store, since: datetime, region: str) -> DataFrame:
    """Return units and revenue per product name and category, merging products that share both.

    Lines are pre-aggregated by product id, so a best seller doesn't skew the join.
    """
    sales = (
        _recent_order_lines(store, since, region)
        .groupBy("product_id")
        .agg(*_sales_aggregates())
    )
    enriched_sales = sales.join(_product_names(store), "product_id")
    return enriched_sales.groupBy("product", "category").agg(*_sales_aggregates())


def category_revenue(store: Store, since: datetime, region: str) -> DataFrame:
    """Return distinct orders, units and revenue per product category."""
    lines = _recent_order_lines(store, since, region)
    return (
        skew_join(lines, _product_names(store), ["product_id"])
        .groupBy("category")
        .agg(F.count_distinct("order_id").alias("orders"), *_sales_aggregates())
    )


def orders_timeseries(
    orders: DataFrame, bucket_seconds: int, *group_cols: str
) -> DataFrame:
    """Return orders and revenue per epoch-aligned creation time bucket, omitting empty buckets."""
    bucket = bucket_start("created_at", bucket_seconds).alias("bucket_at")
    return orders.groupBy(bucket, *group_cols).agg(*_order_aggregates())


def regions_summary(orders: DataFrame) -> DataFrame:
    """Return orders, revenue, exact distinct customers and the mean non-null total per region."""
    return orders.groupBy("region").agg(
        *_order_aggregates(),
        F.count_distinct("customer_id").alias("unique_customers"),
        exact_ratio("sum(total)", "count(total)", 12, 2).alias("avg_order_value"),
    )


def order_counts(orders: DataFrame, group_col: str) -> DataFrame:
    """Count orders per value of ``group_col``."""
    return orders.groupBy(group_col).agg(F.count("*").alias("orders"))


def macro_region_totals(orders: DataFrame) -> DataFrame:
    """Roll up regional totals into EMEA, AMER, APAC and OTHER, always including an ALL row."""
    region = F.col("region")
    macro_region = (
        F.when(region.startswith("EMEA"), "EMEA")
        .when(region.isin("AMER", "APAC"), region)
        .otherwise("OTHER")
    )
    region_totals = (
        orders.groupBy("region")
        .agg(*_order_aggregates())
        .withColumn("macro_region", F.explode(F.array(macro_region, F.lit("ALL"))))
    )
    total_placeholder = orders.sparkSession.sql("SELECT 'ALL' AS macro_region")
    return (
        union_all([region_totals, total_placeholder])
        .groupBy("macro_region")
        .agg(
            F.zeroifnull(F.sum("orders")).alias("orders"),
            F.count("orders").alias("region_count"),
            F.zeroifnull(F.sum("revenue_eur")).alias("revenue_eur"),
        )
        .withColumn("revenue_rounded", F.expr("bigint(floor(revenue_eur + 0.5))"))
    )


def feed_entries(orders: DataFrame) -> DataFrame:
    """Project live orders to the order feed schema, before the customer lookup."""
    return orders.selectExpr(
        "id AS order_id", "region", "status", "total", "created_at", "customer_id"
    )


def with_customer(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace the feed's customer id with the customer's name and country."""
    customer_dim = customers.selectExpr(
        "id AS customer_id", "name AS customer_name", "country"
    )
    return lookup(feed, customer_dim, "customer_id").drop("customer_id")


def live_orders(store: Store, limit: int) -> DataFrame:
    """Return the latest orders with customer details. The limit is applied before the join."""

    def build_report(source_store: Store) -> DataFrame:
        feed = sort_rows(
            feed_entries(source_store.live(ORDERS)), NEWEST_ORDER_FIRST, limit
        )
        return with_customer(feed, source_store.newest(CUSTOMERS))

    return get_latest_report_rows(store, build_report, NEWEST_ORDER_FIRST, limit)


def get_latest_report_rows(
    store: Store,
    build_report: Callable[[Store], DataFrame],
    sort_keys: Sequence[SortKey],
    limit: int,
) -> DataFrame:
    """Return the top rows of an order report; ``sort_keys`` are its creation time and order id.

    The report first runs on only the orders in the latest few versions. No other order can rank
    above the last of those versions, so if enough rows meet that cutoff, the result is exact.
    Otherwise it retries with more versions, and finally falls back to the whole store.
    """
    versions = (
        feed_entries(store.versions(ORDERS)).select("created_at", "order_id").dropna()
    )
    sort_expr = f"array(unix_micros({sort_keys[0].field}), {sort_keys[1].field})"
    for scan_limit in [
        min(max(limit, 1) * factor, _MAX_VERSIONS_SCANNED)
        for factor in _VERSION_SCAN_FACTORS
    ]:
        latest = sort_rows(versions, NEWEST_ORDER_FIRST, scan_limit).toArrow()
        if len(latest) < scan_limit:
            break
        cutoff = ", ".join(f"{column[-1].cast('int64')}L" for column in latest.columns)
        pruned_store = store.around_orders(
            store.spark.createDataFrame(latest.select(["order_id"]))
        )
        top_rows = materialize(
            sort_rows(
                build_report(pruned_store).filter(f"{sort_expr} >= array({cutoff})"),
                sort_keys,
                limit,
            )
        )
        if top_rows.count() == limit:
            return top_rows
    return sort_rows(build_report(store), sort_keys, limit)


def table_totals(store: Store) -> DataFrame:
    """Return a single row with the live row count of each table."""
    names = [table.name for table in STORE_TABLES]
    counts = run_concurrently(
        store.spark, *[partial(store.live_count, t) for t in STORE_TABLES]
    )
    tagged_counts = [
        df.withColumn("of", F.lit(name)) for name, df in zip(names, counts, strict=True)
    ]
    sums = [
        F.expr(f"coalesce(sum(n) FILTER (WHERE of = '{name}'), 0) AS {name}")
        for name in names
    ]
    return union_all(tagged_counts).agg(*sums)


def open_orders_sample(store: Store, size: int, seed: int) -> DataFrame:
    """Sample open orders uniformly by id hash, so the result doesn't depend on partitioning."""
    return (
        store.live(ORDERS)
        .filter(F.col("status").isin(*OPEN_STATUSES))
        .selectExpr("id AS order_id", "status", "region", "total")
        .orderBy(F.xxhash64(F.lit(seed), "order_id"), "order_id")
        .limit(size)
    )


def unique_customers_approx(store: Store, as_of: datetime) -> DataFrame:
    """Estimate distinct customers per time window and region, and per window overall.

    Each order is added to one HyperLogLog sketch, keyed by its region and the shortest window that
    contains it. Longer windows and totals are unions of those sketches.
    """
    created = F.col("created_at")
    shortest_window = F.coalesce(
        *[
            F.when(created >= F.lit(as_of - timedelta(days=days)), days)
            for days in WINDOW_DAYS
        ]
    )
    sketches = (
        recent_orders(store, as_of - timedelta(days=max(WINDOW_DAYS)))
        .groupBy(shortest_window.alias("shortest"), "region")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("seen"),
        )
    )
    return (
        sketches.withColumn("window_days", F.explode(F.lit(list(WINDOW_DAYS))))
        .filter("window_days >= shortest")
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .groupBy(
            "window_days", "is_total", F.expr("IF(is_total, NULL, region) AS region")
        )
        .agg(
            F.sum("n").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("approx_customers"),
        )
    )


def _filter_to_window(
    store: Store, since: datetime, region: str
) -> tuple[Store, DataFrame]:
    """Return the store pruned to a time window and region, along with the matching live orders."""
    in_window = F.col("created_at") >= F.lit(since)
    if region:
        in_window = F.col("region").startswith(region) & in_window
    pruned_store = store.around_orders(
        store.versions(ORDERS).filter(in_window).select("id")
    )
    return pruned_store, pruned_store.live(ORDERS).filter(in_window)


def _recent_order_lines(store: Store, since: datetime, region: str) -> DataFrame:
    pruned_store, orders = _filter_to_window(store, since, region)
    lines = pruned_store.newest(ORDER_ITEMS).selectExpr(
        "order_id",
        "product_id",
        "quantity AS units_sold",
        "quantity * unit_price AS revenue_eur",
    )
    return skew_join(
        lines, orders.selectExpr("id AS order_id"), ["order_id"], "left_semi"
    )


def _product_names(store: Store) -> DataFrame:
    return store.newest(PRODUCTS).selectExpr(
        "id AS product_id", "name AS product", "category"
    )


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue_eur").cast(MONEY_SUM_TYPE).alias("revenue_eur"),
    ]


def _order_aggregates() -> list[Column]:
    return [
        F.count("*").alias("orders"),
        F.sum("total").cast(MONEY_SUM_TYPE).alias("revenue_eur"),
    ]
