"""Entry points for batch jobs over Kafka records. Views are written under ``out``."""

from pyspark.sql import DataFrame, SparkSession

from storeline.session import resolve_output_dir
from storeline.sources.files import read_input
from storeline.sources.table import publish_table
from storeline.topics import schemas, shop
from storeline.topics.records import unwrap_envelopes


def envelope_unwrap(
    spark: SparkSession, data_dir: str, *, table: str = "orders"
) -> DataFrame:
    """Flatten a shop table's change envelopes into typed rows.

    Returns one row per log offset: the after image, or the before image for a delete, with ``__op``,
    ``__source_ts_ms`` and ``__deleted``. This is the format used by warehouse tables.
    """
    source = shop.get_shop_table(table)
    return unwrap_envelopes(
        _read_topic_records(spark, data_dir), source.topic, source.all_columns
    )


def topic_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and type labels of each topic's first schema.

    Envelopes are unwrapped, so a CDC topic reports its table's columns. A logical type, such as a
    decimal, takes precedence over its physical type.
    """
    return schemas.schema_fields(
        schemas.first_schemas(_read_topic_records(spark, data_dir))
    )


def sink_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each topic's sink table were added later or are no longer sent.

    A sink adds columns but never drops them. The ``added_later`` and ``missing_now`` flags explain
    why a column is null in older or newer rows.
    """
    return schemas.schema_evolution(_read_topic_records(spark, data_dir))


def customer_360(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish order, spend and item totals for each shop user.

    Returns one row per current user, from the replicated topics. Each order's amount is counted once
    regardless of its number of items.
    """
    tables = _read_current_tables(
        spark, data_dir, shop.USERS, shop.ORDERS, shop.ORDER_ITEMS
    )
    return _publish_view(shop.customer_360(*tables), "customer_360", out)


def product_performance(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish units sold and revenue for each shop product.

    Returns one row per current product, with zeros if it has no sales. Revenue is before discounts.
    """
    tables = _read_current_tables(spark, data_dir, shop.PRODUCTS, shop.ORDER_ITEMS)
    return _publish_view(shop.product_performance(*tables), "product_performance", out)


def fulfillment_metrics(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish the shop's orders with their shipments and days to delivery.

    Returns one row per order and shipment, or one with nulls if unshipped. Days are UTC calendar days.
    """
    tables = _read_current_tables(spark, data_dir, shop.ORDERS, shop.SHIPMENTS)
    return _publish_view(shop.fulfillment_metrics(*tables), "fulfillment_metrics", out)


def revenue_summary(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish the shop's customer count, order count and revenue per country.

    Groups by customer country rather than shipping country. Customers without orders are included.
    """
    tables = _read_current_tables(spark, data_dir, shop.USERS, shop.ORDERS)
    return _publish_view(shop.revenue_summary(*tables), "revenue_summary", out)


def executive_dashboard(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish the shop's KPIs, computed from a single snapshot of its topics.

    Returns one row, derived from the four views above for consistency: customers, revenue, average
    order value, top-selling category, delivery time and fulfillment rate.
    """
    tables = _read_current_tables(spark, data_dir, *shop.SHOP_TABLES)
    views = shop.build_derived_views(dict(zip(shop.SHOP_TABLES, tables, strict=True)))
    return _publish_view(views["executive_dashboard"], "executive_dashboard", out)


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "topic_records")


def _read_current_tables(
    spark: SparkSession, data_dir: str, *tables: shop.ShopTable
) -> list[DataFrame]:
    return shop.build_current_tables(_read_topic_records(spark, data_dir), tables)


def _publish_view(view: DataFrame, name: str, out: str | None) -> DataFrame:
    return publish_table(view, f"{resolve_output_dir(view.sparkSession, out)}/{name}")
