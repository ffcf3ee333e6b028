"""Warehouse views that back the charts.

Monetary columns stay decimal so that sums and rankings over the views are exact. They are cast to
double only when a view is published.
"""

from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storeline.functions.times import utc_date
from storeline.plans.campaigns import CAMPAIGN_COLUMNS, attribution_sql, regions_sql
from storeline.plans.sales import CUSTOMER, ENRICHED_COLUMNS, PRODUCT, enrich_lines
from storeline.plans.store import Store
from storeline.session import run_concurrently
from storeline.sources.federated import campaigns_sql
from storeline.sources.files import create_literal_df
from storeline.sources.schemas import ORDER_ITEMS, ORDERS

QUERY_FAILURES = (PySparkException, Py4JJavaError, OSError)


def orders_enriched(store: Store) -> DataFrame:
    """Return each live order line left-joined to its live order, product and customer."""
    return enrich_lines(store, ENRICHED_COLUMNS).selectExpr(*ENRICHED_COLUMNS)


def customers_clean(store: Store) -> DataFrame:
    """Return one row per live customer, with lifetime metrics from their live orders."""
    customers_df = CUSTOMER.rows(store, "created_at AS account_created_at").withColumn(
        "account_created_date", utc_date("account_created_at")
    )
    order_metrics_df = (
        store.live(ORDERS)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total").alias("revenue"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("latest_order_at"),
        )
    )
    return customers_df.join(order_metrics_df, "customer_id", "left").selectExpr(
        *customers_df.columns,
        "coalesce(orders, 0) AS lifetime_orders",
        "coalesce(revenue, 0) AS lifetime_revenue_eur",
        "first_order_at",
        "latest_order_at",
        "IF(orders > 0, 1, 0) AS has_ordered",
    )


def products_catalog(store: Store) -> DataFrame:
    """Return one row per live product, with lifetime sales from its live order lines."""
    products_df = PRODUCT.rows(store, "inventory AS inventory_units").withColumnRenamed(
        "product_list_price_eur", "list_price_eur"
    )
    sales_df = (
        store.live(ORDER_ITEMS)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.expr("sum(quantity * unit_price) AS revenue"),
            F.count("*").alias("lines"),
        )
    )
    return products_df.join(sales_df, "product_id", "left").selectExpr(
        *products_df.columns,
        "coalesce(units, 0) AS units_sold",
        "coalesce(revenue, 0) AS gross_revenue_eur",
        "coalesce(lines, 0) AS line_count",
    )


def orders_with_campaign(store: Store) -> DataFrame:
    """Return ``orders_enriched`` with each line attributed to at most one campaign."""
    columns = (*ENRICHED_COLUMNS, *CAMPAIGN_COLUMNS)
    return enrich_lines(store, columns).selectExpr(*columns)


# In dependency order.
VIEWS: dict[str, Callable[[Store], DataFrame]] = {
    "orders_enriched": orders_enriched,
    "customers_clean": customers_clean,
    "products_catalog": products_catalog,
    "orders_with_campaign": orders_with_campaign,
}


def with_double_money(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double so that BI tools can chart them."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double(`{name}`)") for name in decimal_cols})


def publish_view(store: Store, name: str) -> DataFrame:
    """Create or replace a temporary view and its dependencies, and return the view.

    Campaign views are defined in SQL, which Spark re-resolves on every query, so campaign edits
    are visible immediately.
    """
    spark = store.spark
    if name == "campaign_regions":
        _create_sql_view(spark, name, regions_sql(campaigns_sql(spark, store.data_dir)))
    elif name == "orders_with_campaign":
        dependencies = ("orders_enriched", "campaign_regions")
        for view in dependencies:
            publish_view(store, view)
        _create_sql_view(
            spark,
            name,
            attribution_sql(*dependencies, "order_region", "order_created_date"),
        )
    else:
        with_double_money(VIEWS[name](store)).createOrReplaceTempView(name)
    return spark.table(name)


def _create_sql_view(spark: SparkSession, name: str, query: str) -> None:
    columns = [
        f"double({column}) AS {column}" if data_type.startswith("decimal") else column
        for column, data_type in spark.sql(query).dtypes
    ]
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {', '.join(columns)} FROM ({query})"
    )


def refresh_views(spark: SparkSession, store: Store) -> DataFrame:
    """Publish every view and count its rows. Failures are reported and don't block other views."""
    errors: dict[str, str] = {}

    def try_action(name: str, action: Callable[[str], object]):
        try:
            return None if name in errors else action(name)
        except QUERY_FAILURES as exc:
            errors[name] = str(exc)
            return None

    def count_rows(name: str) -> int:
        return spark.table(name).count()

    for name in VIEWS:
        try_action(name, partial(publish_view, store))
    row_counts = run_concurrently(
        spark, *[partial(try_action, name, count_rows) for name in VIEWS]
    )
    report_rows = [
        (name, name not in errors, count, errors.get(name))
        for name, count in zip(VIEWS, row_counts, strict=True)
    ]
    schema = "view_name string, ok boolean, row_count bigint, error string"
    return create_literal_df(spark, report_rows, schema)
