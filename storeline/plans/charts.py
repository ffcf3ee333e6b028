"""The BI dashboard's saved charts, each defined as a query against the metric layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.keyed import union_all
from storeline.operators.ranking import SortKey, rank_top_n
from storeline.plans.dashboard import get_latest_report_rows
from storeline.plans.marts import with_double_money
from storeline.plans.metrics import MetricQuery, run_query, pivot, with_share
from storeline.plans.store import Store

LINES_EXPLORE = "orders_enriched"
ATTRIBUTED_LINES_EXPLORE = "orders_with_campaign"

# Sales regions plotted as separate series in the daily chart, mapped to their column names.
REGION_SERIES = {
    "EMEA-WEST": "emea_west",
    "EMEA-NORTH": "emea_north",
    "EMEA-SOUTH": "emea_south",
    "EMEA-EAST": "emea_east",
    "EMEA-GULF": "emea_gulf",
    "AMER": "amer",
    "APAC": "apac",
}

FULFILLED_SALES_SPEC = {
    "exploreName": LINES_EXPLORE,
    "dimensions": [
        "orders_enriched_customer_country",
        "orders_enriched_product_category",
    ],
    "metrics": [
        "orders_enriched_order_count",
        "orders_enriched_unique_customers",
        "orders_enriched_units_sold",
        "orders_enriched_total_revenue",
        "orders_enriched_average_order_value",
    ],
    "filters": [
        {
            "fieldId": "orders_enriched_order_status",
            "operator": "equals",
            "values": ["shipped", "delivered"],
        }
    ],
    "sorts": [{"fieldId": "orders_enriched_total_revenue", "descending": True}],
    "limit": 500,
}


def run_chart_query(store: Store, query: MetricQuery) -> DataFrame:
    """Run a metric query and cast its money columns to double for plotting."""
    return with_double_money(run_query(store, query))


def kpi_tiles(store: Store) -> DataFrame:
    """Return the four headline KPIs from three explores as a single row."""
    queries = [
        MetricQuery("customers_clean", metrics=["customer_count"]),
        MetricQuery("products_catalog", metrics=["product_count"]),
        MetricQuery(LINES_EXPLORE, metrics=["order_count", "total_revenue"]),
    ]
    tiles = union_all([run_chart_query(store, query) for query in queries])
    return tiles.agg(*[F.max(name).alias(name) for name in tiles.columns])


def daily_orders_revenue(store: Store) -> DataFrame:
    """Return order count and revenue per UTC day of order creation."""
    query = MetricQuery(
        LINES_EXPLORE, ["order_created_date"], ["order_count", "total_revenue"]
    )
    return run_chart_query(store, query).withColumnRenamed(
        "order_created_date", "order_day"
    )


def daily_orders_region_pivot(store: Store) -> DataFrame:
    """Pivot daily order counts by region. Each order has one region, so the counts are additive."""
    query = MetricQuery(
        LINES_EXPLORE, ["order_created_date", "order_region"], ["order_count"]
    )
    counts = run_chart_query(store, query).withColumnRenamed(
        "order_created_date", "order_day"
    )
    return pivot(
        counts,
        "order_day",
        "order_region",
        "order_count",
        REGION_SERIES,
        "other_regions",
    )


def revenue_by_region(store: Store, limit: int) -> DataFrame:
    """Return the top regions by lifetime revenue, with order and distinct customer counts."""
    metrics = ["total_revenue", "order_count", "unique_customers"]
    sorts = [SortKey("total_revenue", descending=True)]
    return run_chart_query(
        store,
        MetricQuery(LINES_EXPLORE, ["order_region"], metrics, sorts=sorts, limit=limit),
    )


def region_metrics_with_total(store: Store) -> DataFrame:
    """Return lifetime metrics per region, plus a grand total."""
    metrics = [
        "order_count",
        "total_revenue",
        "unique_customers",
        "average_order_value",
    ]
    return run_chart_query(
        store, MetricQuery(LINES_EXPLORE, ["order_region"], metrics, total=True)
    )


def lifetime_top_products(store: Store, limit: int) -> DataFrame:
    """Rank product names by units and by revenue, using one aggregation for both rankings."""
    dimensions = ["product_name", "product_category"]
    sales = run_query(
        store, MetricQuery(LINES_EXPLORE, dimensions, ["units_sold", "total_revenue"])
    )

    def rank_products(name: str, metric: str) -> DataFrame:
        top_products = rank_top_n(
            sales, [SortKey(metric, descending=True), *map(SortKey, dimensions)], limit
        )
        return top_products.select(F.lit(name).alias("ranking"), "*")

    rankings = rank_products("units", "units_sold").unionByName(
        rank_products("revenue", "total_revenue")
    )
    return with_double_money(rankings)


def order_status_share(store: Store) -> DataFrame:
    """Return the order count and share of orders per current status."""
    query = MetricQuery(LINES_EXPLORE, ["order_status"], ["order_count"])
    return with_share(run_chart_query(store, query), "order_count")


def lifetime_category_revenue(store: Store) -> DataFrame:
    """Return lifetime revenue, units and distinct orders per product category."""
    metrics = ["total_revenue", "units_sold", "order_count"]
    return run_chart_query(
        store, MetricQuery(LINES_EXPLORE, ["product_category"], metrics)
    )


def latest_orders_table(store: Store, limit: int) -> DataFrame:
    """Return the latest orders that have line items.

    Selecting only order-level dimensions groups the lines into one row per order.
    """
    dimensions = [
        "order_created_at",
        "order_id",
        "order_region",
        "customer_country",
        "customer_name",
        "order_status",
        "order_total_eur",
    ]
    sorts = [
        SortKey("order_created_at", descending=True),
        SortKey("order_id", descending=True),
    ]
    return get_latest_report_rows(
        store,
        partial(run_chart_query, query=MetricQuery(LINES_EXPLORE, dimensions)),
        sorts,
        limit,
    )


def revenue_by_campaign(store: Store, limit: int) -> DataFrame:
    """Return the top campaigns by revenue. Unattributed revenue ranks as a null campaign."""
    query = MetricQuery(
        ATTRIBUTED_LINES_EXPLORE,
        ["campaign_name", "campaign_channel"],
        ["total_revenue"],
        sorts=[SortKey("total_revenue", descending=True)],
        limit=limit,
    )
    return run_chart_query(store, query)


def attributed_vs_organic(store: Store) -> DataFrame:
    """Return campaign-attributed and organic revenue per region."""
    metrics = ["attributed_revenue_eur", "organic_revenue_eur"]
    return run_chart_query(
        store, MetricQuery(ATTRIBUTED_LINES_EXPLORE, ["order_region"], metrics)
    )


def campaign_performance(store: Store) -> DataFrame:
    """Return attributed revenue, order count and ROI per campaign."""
    fields = [
        "name",
        "region",
        "channel",
        "status",
        "start_date",
        "end_date",
        "budget_eur",
    ]
    dimensions = [f"campaign_{field}" for field in fields]
    metrics = ["attributed_revenue_eur", "order_count", "campaign_roi"]
    return run_chart_query(
        store, MetricQuery(ATTRIBUTED_LINES_EXPLORE, dimensions, metrics)
    )
