"""Order lines enriched with order, product, customer and campaign attributes.

Callers specify the columns they need. Only the tables that provide those columns are read, and
lines are pre-aggregated before the joins where the requested columns allow it.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.times import utc_date_sql
from storeline.operators.joins import lookup
from storeline.plans.campaigns import CAMPAIGN_COLUMNS, with_campaign
from storeline.plans.store import Store
from storeline.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    StoreTable,
)


@dataclass(frozen=True)
class Entity:
    """A store table's projection in the views: its id alias and column expressions."""

    table: StoreTable
    key: str
    columns: Mapping[str, str]

    def rows(self, store: Store, *extra_exprs: str) -> DataFrame:
        """Select the live rows using the view column names, plus any extra expressions."""
        column_exprs = [f"{expr} AS {name}" for name, expr in self.columns.items()]
        return store.live(self.table).selectExpr(
            f"id AS {self.key}", *column_exprs, *extra_exprs
        )


LINE = Entity(
    ORDER_ITEMS,
    "order_item_id",
    {
        "order_id": "order_id",
        "product_id": "product_id",
        "quantity": "quantity",
        "unit_price_eur": "unit_price",
        "line_total_eur": "unit_price * quantity",
    },
)
ORDER = Entity(
    ORDERS,
    "order_id",
    {
        "customer_id": "customer_id",
        "order_status": "status",
        "order_region": "region",
        "order_total_eur": "total",
        "order_created_at": "created_at",
        "order_created_date": utc_date_sql("created_at"),
    },
)
PRODUCT = Entity(
    PRODUCTS,
    "product_id",
    {
        "product_sku": "sku",
        "product_name": "name",
        "product_category": "category",
        "product_list_price_eur": "price",
    },
)
CUSTOMER = Entity(
    CUSTOMERS,
    "customer_id",
    {
        "customer_email": "email",
        "customer_name": "name",
        "customer_region": "region",
        "customer_country": "country",
    },
)

ENRICHED_COLUMNS = (
    LINE.key,
    *LINE.columns,
    *ORDER.columns,
    *PRODUCT.columns,
    *CUSTOMER.columns,
)

_ORDER_DEPENDENT_COLUMNS = {*ORDER.columns, *CUSTOMER.columns, *CAMPAIGN_COLUMNS}
# SQL expression for each additive measure of an order line.
_ADDITIVE_MEASURES = {"_lines": "1", "_units": "quantity", "_revenue": "line_total_eur"}


def enrich_lines(store: Store, columns: Collection[str]) -> DataFrame:
    """Return one row per live order line, with at least the requested columns.

    Columns from a missing or deleted order, product or customer are null.
    """
    lines = LINE.rows(store)
    if _contains_any(columns, PRODUCT.columns):
        lines = lookup(lines, PRODUCT.rows(store), PRODUCT.key)
    if _contains_any(columns, _ORDER_DEPENDENT_COLUMNS):
        # Join customers to orders first to avoid another shuffle of the wide line rows.
        lines = lookup(
            lines, _with_customer(ORDER.rows(store), store, columns), ORDER.key
        )
    return _with_campaign(lines, store, columns)


def aggregate_lines(store: Store, columns: Collection[str]) -> DataFrame:
    """Return the requested columns with additive measures ``_lines``, ``_units`` and ``_revenue``.

    The result has one row per order if the columns depend only on the order, or one per product
    if they depend only on the product. Pre-aggregating reduces each hot key to a single row, and
    the join needs no shuffle because both sides are already partitioned by the join key.
    Otherwise the result has one row per line.
    """
    if is_order_grain(columns):
        orders = _aggregate_lines_by(store, ORDER.key)
        if _contains_any(columns, _ORDER_DEPENDENT_COLUMNS):
            orders = orders.join(ORDER.rows(store), ORDER.key, "left")
        return _with_campaign(_with_customer(orders, store, columns), store, columns)
    if columns and set(columns) <= {PRODUCT.key, *PRODUCT.columns}:
        return _aggregate_lines_by(store, PRODUCT.key).join(
            PRODUCT.rows(store), PRODUCT.key, "left"
        )
    measures = [f"{expr} AS {name}" for name, expr in _ADDITIVE_MEASURES.items()]
    return enrich_lines(store, columns).selectExpr("*", *measures)


def is_order_grain(columns: Collection[str]) -> bool:
    """Return whether ``aggregate_lines`` yields exactly one row per order id for these columns."""
    return bool(columns) and set(columns) <= {ORDER.key, *_ORDER_DEPENDENT_COLUMNS}


def _contains_any(requested: Collection[str], available: Collection[str]) -> bool:
    return any(name in available for name in requested)


def _aggregate_lines_by(store: Store, key: str) -> DataFrame:
    sums = [
        F.expr(f"sum({expr}) AS {name}") for name, expr in _ADDITIVE_MEASURES.items()
    ]
    return LINE.rows(store).groupBy(key).agg(*sums)


def _with_customer(
    orders: DataFrame, store: Store, columns: Collection[str]
) -> DataFrame:
    if not _contains_any(columns, CUSTOMER.columns):
        return orders
    return lookup(orders, CUSTOMER.rows(store), CUSTOMER.key)


def _with_campaign(df: DataFrame, store: Store, columns: Collection[str]) -> DataFrame:
    if not _contains_any(columns, CAMPAIGN_COLUMNS):
        return df
    return with_campaign(df, store.campaigns(), "order_region", "order_created_date")
