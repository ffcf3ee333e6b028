"""Entry points for the store's batch jobs.

Each job takes a SparkSession and the input directory. Jobs that persist output write under ``out``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from storeline.functions.times import DEFAULT_AS_OF, parse_instant
from storeline.operators.keyed import find_new_rows
from storeline.operators.ranking import sort_rows
from storeline.plans import (
    charts,
    dashboard,
    export,
    history,
    loading,
    marts,
    quality,
    saved_charts,
)
from storeline.plans.metrics import MetricQuery
from storeline.plans.store import Store, to_versions, newest, cast_with_error_count
from storeline.session import resolve_output_dir
from storeline.sources.files import read_input
from storeline.sources.schemas import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    STORE_TABLES,
    get_store_table,
)

Moment = datetime | str


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalised fact view of live order lines with order, product and customer.

    Sales charts query this view to avoid repeating the joins. Lines whose order, product or
    customer is missing or deleted are kept, with nulls in those columns.
    """
    return marts.publish_view(Store(spark, data_dir), "orders_enriched")


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension with lifetime order metrics.

    One row per live customer, with the count and total of their live orders and the first and
    latest order timestamps. Customers with no orders are kept, with a count and total of zero.
    """
    return marts.publish_view(Store(spark, data_dir), "customers_clean")


def products_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension with lifetime sales metrics.

    One row per live product, with its list price, stock, and the units, revenue and count of its
    live order lines. Products with no sales are kept, with sales metrics of zero.
    """
    return marts.publish_view(Store(spark, data_dir), "products_catalog")


def orders_with_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order-line fact view with each line attributed to at most one campaign.

    A line is attributed to the most recently started campaign active in the order's market on the
    order date, so overlapping campaigns never double-count revenue. Campaigns are read directly
    from the source rather than through CDC, so edits are visible in the next query.
    """
    return marts.publish_view(Store(spark, data_dir), "orders_with_campaign")


def campaign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the campaign dimension, with one row per campaign and target region.

    A GLOBAL campaign expands to one row for each of the four markets, so orders can be joined on
    ``match_region``. The view reads the campaign source on every query.
    """
    return marts.publish_view(Store(spark, data_dir), "campaign_regions")


def warehouse_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four views and report the row count or error for each.

    Used as a post-deployment smoke test. The job is idempotent, and a failing view doesn't block
    the others.
    """
    return marts.refresh_views(spark, Store(spark, data_dir))


def top_products_by_units(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = "EMEA",
    days: int = 30,
    limit: int = 10,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a region's top products by units sold over the last ``days`` days.

    ``region`` is a literal prefix: ``EMEA`` matches ``EMEA-WEST``, and an empty string matches all
    regions. Products are grouped by name and category, and ties are broken by name.
    """
    sales_df = dashboard.product_sales(
        Store(spark, data_dir), _lookback_start(as_of, days=days), region
    )
    return sort_rows(sales_df, dashboard.BY_UNITS, limit)


def top_products_by_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = "EMEA",
    days: int = 30,
    limit: int = 10,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a region's top products by revenue over the last ``days`` days.

    Revenue is quantity times the line's unit price, not the current list price. An empty ``region``
    matches all regions. Otherwise behaves like ``top_products_by_units``.
    """
    sales_df = dashboard.product_sales(
        Store(spark, data_dir), _lookback_start(as_of, days=days), region
    )
    return sort_rows(sales_df, dashboard.BY_REVENUE, limit)


def category_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = "EMEA",
    days: int = 30,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a region's orders, units and revenue per category over the last ``days`` days.

    An order is counted once in each category where it has a line, so order counts are not additive.
    """
    since = _lookback_start(as_of, days=days)
    return dashboard.category_revenue(Store(spark, data_dir), since, region)


def orders_timeseries(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    bucket_seconds: int = 60,
    region: str = "",
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return orders and revenue per time bucket over the last ``hours`` hours, oldest first.

    Buckets are epoch-aligned, so their boundaries are stable across refreshes. Empty buckets are
    omitted.
    """
    orders_df = _load_recent_orders(spark, data_dir, hours, as_of, region)
    return sort_rows(
        dashboard.orders_timeseries(orders_df, bucket_seconds), dashboard.BY_BUCKET
    )


def orders_timeseries_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    bucket_seconds: int = 60,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return orders and revenue per time bucket and region over the last ``hours`` hours.

    Breaks down ``orders_timeseries`` for a chart with one series per region.
    """
    orders_df = _load_recent_orders(spark, data_dir, hours, as_of)
    return dashboard.orders_timeseries(orders_df, bucket_seconds, "region")


def regions_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return orders, revenue, customers and average order value per region.

    Covers the last ``hours`` hours, sorted by order count descending. Distinct customer counts are
    exact. The average excludes orders with a null total.
    """
    orders_df = _load_recent_orders(spark, data_dir, hours, as_of)
    return sort_rows(
        dashboard.regions_summary(orders_df), dashboard.BY_REGION_ORDER_COUNT
    )


def status_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Count orders from the last ``hours`` hours by current status.

    Shows the fulfilment progress of recent orders. Unrecognised and null statuses get their own
    rows.
    """
    return dashboard.order_counts(
        _load_recent_orders(spark, data_dir, hours, as_of), "status"
    )


def macro_region_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return orders and revenue per macro region and overall for the last ``hours`` hours.

    Regions roll up to EMEA, AMER, APAC and OTHER. The ALL row is the dashboard's grand total and
    is present even when there are no orders.
    """
    return dashboard.macro_region_totals(
        _load_recent_orders(spark, data_dir, hours, as_of)
    )


def recent_orders_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = 5,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Count orders per region over the last ``minutes`` minutes.

    A quick data freshness check. Orders exactly ``minutes`` minutes old are excluded.
    """
    since = _lookback_start(as_of, minutes=minutes) + timedelta.resolution
    orders_df = dashboard.recent_orders(Store(spark, data_dir), since)
    return dashboard.order_counts(orders_df, "region")


def live_orders(spark: SparkSession, data_dir: str, *, limit: int = 25) -> DataFrame:
    """Return the latest orders with the customer's name and country.

    Used for the dashboard's order feed. Deleted customers appear under their last known name.
    """
    return dashboard.live_orders(Store(spark, data_dir), limit)


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live customers, products, orders and order lines.

    Returns a single row for reconciliation against the source database.
    """
    return dashboard.table_totals(Store(spark, data_dir))


def open_orders_sample(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of undelivered orders for spot checks.

    Sampling is uniform over open orders and deterministic for a given seed, regardless of input
    partitioning or row order.
    """
    return dashboard.open_orders_sample(Store(spark, data_dir), size, seed)


def unique_customers_approx(
    spark: SparkSession, data_dir: str, *, as_of: Moment = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate distinct buyers per region over the last 1, 7, 30 and 90 days.

    Order counts are exact; buyer counts are accurate to about 2%. Unlike an exact distinct count,
    this avoids shuffling customer ids. ``is_total`` marks each window's total across all regions.
    """
    return dashboard.unique_customers_approx(
        Store(spark, data_dir), parse_instant(as_of)
    )


def dashboard_refresh_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    as_of: Moment = DEFAULT_AS_OF,
    **request: object,
) -> DataFrame:
    """Export the dashboard's six panels as JSON documents and return one row per cell.

    All panels are computed from the same store snapshot and atomically replace the previous export
    under ``panels``. ``request`` holds raw client values for the ``export.Refresh`` fields. Invalid
    values fall back to their defaults, and numbers are clamped to ``export.PARAMETER_RANGES``.
    """
    refresh = export.Refresh.from_request(parse_instant(as_of), request)
    path = f"{resolve_output_dir(spark, out)}/panels"
    documents_df = export.export_panels(Store(spark, data_dir), refresh, path)
    return export.flatten_documents(documents_df)


def metric_query(
    spark: SparkSession, data_dir: str, *, spec: Mapping = charts.FULFILLED_SALES_SPEC
) -> DataFrame:
    """Run the query for a chart specification and name the result columns by field id.

    ``spec`` defines the view, dimensions, metrics, filters, sorts and limit, plus an optional pivot
    and total row. Metrics come from ``metrics.METRICS``, so their definitions are consistent across
    charts. Unknown names raise ``ValueError``.
    """
    query = MetricQuery.from_spec(spec)
    result_df = charts.run_chart_query(Store(spark, data_dir), query)
    fields = [*query.dimensions, *query.metrics]
    return result_df.withColumnsRenamed({name: query.field_id(name) for name in fields})


def bi_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    specs: Mapping[str, Sequence[Mapping]] = saved_charts.SAVED_CHARTS,
    out: str | None = None,
) -> DataFrame:
    """Compute the BI dashboard's saved charts from one store snapshot and return their cells.

    ``specs`` holds the chart definitions; see ``saved_charts``. Each result overwrites
    ``charts/<name>``. Failures are recorded under ``failed_charts`` and don't block other charts.
    """
    return saved_charts.refresh(
        Store(spark, data_dir), specs, resolve_output_dir(spark, out)
    )


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time customer, product, order and revenue totals in a single row.

    As in every chart, orders and revenue are derived from order lines, so orders without lines are
    excluded.
    """
    return charts.kpi_tiles(Store(spark, data_dir))


def daily_orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per day.

    Days are UTC order creation dates. Lines whose order is missing or deleted are grouped under a
    null date, so the rows sum to total revenue.
    """
    return charts.daily_orders_revenue(Store(spark, data_dir))


def daily_orders_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts pivoted by region.

    Each region in ``charts.REGION_SERIES`` gets its own chart series, and the rest are grouped into
    ``other_regions``.
    """
    return charts.daily_orders_region_pivot(Store(spark, data_dir))


def revenue_by_region(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the top regions by revenue, with order and distinct customer counts.

    Intended for a bar chart; see ``region_metrics_with_total`` for the full table.
    """
    return charts.revenue_by_region(Store(spark, data_dir), limit)


def region_metrics_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, revenue, customers and order value per region and overall.

    The ``is_total`` row counts each customer once, even if they ordered in several regions.
    """
    return charts.region_metrics_with_total(Store(spark, data_dir))


def lifetime_top_products(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the all-time top products, ranked by units and by revenue.

    ``ranking`` identifies the list and ``position`` is the rank within it. Lines for deleted
    products are grouped under a null name.
    """
    return charts.lifetime_top_products(Store(spark, data_dir), limit)


def order_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of orders per status.

    Intended for a pie chart. Only orders with live lines are included.
    """
    return charts.order_status_share(Store(spark, data_dir))


def lifetime_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue, units and orders per product category.

    Lines for missing or deleted products are grouped under a null category, so no revenue is lost.
    """
    return charts.lifetime_category_revenue(Store(spark, data_dir))


def latest_orders_table(
    spark: SparkSession, data_dir: str, *, limit: int = 25
) -> DataFrame:
    """Return the latest orders from the order-line fact view, one row per order.

    Unlike ``live_orders``, this queries the metric layer, so it includes only orders with live
    lines and omits the details of deleted customers.
    """
    return charts.latest_orders_table(Store(spark, data_dir), limit)


def revenue_by_campaign(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top campaigns by revenue, with unattributed revenue included in the ranking.

    The unattributed row has a null name and helps gauge the campaigns' share of total sales.
    """
    return charts.revenue_by_campaign(Store(spark, data_dir), limit)


def attributed_vs_organic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign-attributed and organic revenue per region.

    Each line is counted once even if campaigns overlap, so the two sum to the region's revenue.
    """
    return charts.attributed_vs_organic(Store(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders and return on budget per campaign.

    Return on budget is attributed revenue divided by budget, or null if the budget is zero.
    Unattributed orders are reported in an additional row.
    """
    return charts.campaign_performance(Store(spark, data_dir))


def campaign_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per set of eligible campaigns, exposing overlaps that attribution hides.

    ``campaign_ids`` lists the set and is empty for sales with no eligible campaign. Large sets mean
    that ``campaign_performance`` is sensitive to the attribution rule.
    """
    return quality.campaign_overlaps(Store(spark, data_dir))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order version with its validity interval (SCD Type 2) and previous values.

    An audit trail with one row per version, including deletes. Redelivered changes are
    deduplicated.
    """
    return history.order_version_history(read_input(spark, data_dir, ORDERS.feed))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions, flagging those outside the expected life cycle.

    One row per status pair. Skipped statuses suggest lost change events, and transitions out of
    delivered or cancelled suggest bugs in the source system.
    """
    return history.status_transitions(read_input(spark, data_dir, ORDERS.feed))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history, with the relative size of each change.

    One row per price and validity interval. Inventory updates that leave the price unchanged are
    ignored.
    """
    return history.price_history(read_input(spark, data_dir, PRODUCTS.feed))


def inventory_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each product's restocks and sales, and return the replayed and recorded stock.

    A discrepancy suggests lost change events. ``short_units`` counts the units sold while the
    replayed stock was zero.
    """
    product_changes_df = read_input(spark, data_dir, PRODUCTS.feed)
    return history.inventory_replay(product_changes_df, Store(spark, data_dir))


def snapshot_diff_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "orders",
    days: int = 7,
    as_of: Moment = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a table's net creates, updates and deletes over the last ``days`` days.

    Provides CDC for consumers that sync periodically: applying the rows to the earlier snapshot
    produces the later one. ``changed_columns`` lists the columns modified by an update.
    """
    source = get_store_table(table)
    changes_df = read_input(spark, data_dir, source.feed)
    return history.diff_between_times(
        changes_df, source, _lookback_start(as_of, days=days), parse_instant(as_of)
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duplicates and late arrivals per operation for the four change feeds.

    Used for CDC monitoring: ``records`` exceeding ``changes`` indicates duplicate deliveries, and
    ``late_changes`` counts changes that arrived after a newer change to the same row.
    """
    feeds = {
        table.name: read_input(spark, data_dir, table.feed) for table in STORE_TABLES
    }
    return history.change_counts(feeds)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total doesn't reconcile with their lines.

    ``problem`` is the first match among ``no_total``, ``no_lines``, ``bad_line`` and ``mismatch``.
    Amounts are compared exactly, so even a one-cent difference is reported.
    """
    return quality.order_total_reconciliation(Store(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and order lines whose foreign key matches no live customer, order or product.

    The source enforces referential integrity, so an orphan suggests a lost or late change event.
    ``reason`` is ``null_reference``, ``deleted`` or ``missing``.
    """
    return quality.orphan_rows(Store(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails, SKUs and campaign names.

    The sources enforce uniqueness, so a duplicate among live rows suggests a lost update or delete.
    Values are compared exactly.
    """
    return quality.duplicate_keys(Store(spark, data_dir))


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values in each required column.

    Checks live rows and returns one row per column. Unparseable amounts or timestamps and unknown
    order statuses are invalid. ``first_bad_id`` identifies a failing row for debugging.
    """
    feeds = {table: read_input(spark, data_dir, table.feed) for table in STORE_TABLES}
    return quality.required_value_violations(feeds)


def order_region_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose region differs from the customer's region at order time.

    An order should inherit its customer's region when it is placed. A later change to the
    customer's region is not a mismatch and is reflected only in ``region_now``.
    """
    customer_changes_df = read_input(spark, data_dir, CUSTOMERS.feed)
    return quality.order_region_mismatches(Store(spark, data_dir), customer_changes_df)


def version_table_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "products",
    out: str | None = None,
) -> DataFrame:
    """Compact a version table under ``out`` to the latest version per id.

    Readers then don't need to deduplicate. Tombstones are retained so a late change can't restore
    a deleted row, and the old table stays readable until the rewrite completes. Latest versions in
    the log that are missing from the table are appended first. Tables support a single writer, so
    stop ``change_stream_ingest`` while this job runs.
    """
    source = get_store_table(table)
    output_dir = resolve_output_dir(spark, out)
    version_table = loading.get_version_table(spark, output_dir, source)
    latest_df = newest(to_versions(read_input(spark, data_dir, source.feed)))
    version_table.append(
        cast_with_error_count(
            find_new_rows(latest_df, version_table.read(), ["id", "log_offset"]), source
        )
    )
    return loading.compact_versions(spark, output_dir, source)


def customer_insert_if_absent(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Insert newly created customers whose email is not already in the target table.

    The table is seeded from the feed's initial snapshot, and existing rows are never updated. New
    customers are deduplicated by email, keeping the first, so the load is idempotent.
    """
    customer_changes_df = read_input(spark, data_dir, CUSTOMERS.feed)
    return loading.load_customers(
        spark, customer_changes_df, resolve_output_dir(spark, out)
    )


def _lookback_start(as_of: Moment, **duration: int) -> datetime:
    return parse_instant(as_of) - timedelta(**duration)


def _load_recent_orders(
    spark: SparkSession, data_dir: str, hours: int, as_of: Moment, region: str = ""
) -> DataFrame:
    return dashboard.recent_orders(
        Store(spark, data_dir), _lookback_start(as_of, hours=hours), region
    )
