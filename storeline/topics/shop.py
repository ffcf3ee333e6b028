"""Shop tables replicated through Kafka, and the views derived from them.

Child tables are pre-aggregated by parent key before joining. This avoids join fan-out, so each
order's amount is counted once, and reduces a hot customer or product key to a single row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.money import MONEY_SUM_TYPE, exact_ratio
from storeline.functions.text import map_value
from storeline.functions.times import utc_date
from storeline.operators.joins import skew_join
from storeline.operators.keyed import find_new_rows, last_per_key, union_all
from storeline.session import materialize
from storeline.topics.records import extract_changes, decode_value, decode_image_columns

TOPIC_PREFIX = "ecommerce.public."
_MONEY_TYPE = "decimal(12,2)"


@dataclass(frozen=True, eq=False)
class ShopTable:
    """A shop table's original columns (primary key first) and those added by schema evolution."""

    name: str
    columns: Mapping[str, str]
    added_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.name

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def all_columns(self) -> dict[str, str]:
        return {**self.columns, **self.added_columns}


USERS = ShopTable(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "country": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    {"locale": "string"},
)
PRODUCTS = ShopTable(
    "products",
    {
        "product_id": "bigint",
        "sku": "string",
        "name": "string",
        "category": "string",
        "brand": "string",
        "unit_price": _MONEY_TYPE,
        "currency": "string",
        "in_stock": "boolean",
        "created_at": "timestamp",
    },
)
ORDERS = ShopTable(
    "orders",
    {
        "order_id": "bigint",
        "user_id": "bigint",
        "total_amount": _MONEY_TYPE,
        "currency": "string",
        "status": "string",
        "shipping_country": "string",
        "created_at": "timestamp",
    },
    {"channel": "string", "gift": "boolean"},
)
ORDER_ITEMS = ShopTable(
    "order_items",
    {
        "item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": _MONEY_TYPE,
        "discount": _MONEY_TYPE,
    },
)
SHIPMENTS = ShopTable(
    "shipments",
    {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "carrier": "string",
        "tracking_number": "string",
        "status": "string",
        "shipped_at": "timestamp",
        "delivered_at": "timestamp",
    },
    {"weight_grams": "int"},
)
SHOP_TABLES = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS, SHIPMENTS)


def get_shop_table(name: str) -> ShopTable:
    """Return the shop table with the given name."""
    tables_by_name = {table.name: table for table in SHOP_TABLES}
    if name not in tables_by_name:
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(tables_by_name)}"
        )
    return tables_by_name[name]


def build_current_tables(
    records: DataFrame, tables: Sequence[ShopTable]
) -> list[DataFrame]:
    """Return each table's current rows: the latest row image per key, excluding deleted keys.

    The records are scanned and parsed in a single pass and the latest images are checkpointed, so
    all tables share one snapshot and only the columns that a view uses are decoded.
    """
    keys_by_topic = {table.topic: table.key for table in tables}
    versions = (
        extract_changes(records, *keys_by_topic)
        .withColumn("key_member", map_value(F.col("topic"), keys_by_topic))
        .withColumn("key", decode_value("image[key_member]", "bigint"))
        .filter("key IS NOT NULL")
    )
    latest = last_per_key(versions, ["key", "topic"], "version_ms", "log_offset")
    images = materialize(latest.filter("op != 'd'").select("topic", "image"))
    return [
        images.filter(F.col("topic") == table.topic).select(
            decode_image_columns(table.all_columns)
        )
        for table in tables
    ]


def customer_360(users: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each user with their order count, spend, average order value and items purchased."""
    per_order = items.groupBy("order_id").agg(F.sum("quantity").alias("items"))
    per_user = (
        orders.join(per_order, "order_id", "left")
        .groupBy("user_id")
        .agg(*_order_aggregates(), F.sum("items").alias("items"))
    )
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        "first_name",
        "last_name",
        "email",
        "country",
        "is_active",
        F.zeroifnull("orders").alias("total_orders"),
        _money_or_zero("spent").alias("total_spent"),
        _avg_order_value("spent", "orders"),
        F.zeroifnull("items").alias("total_items"),
    )


def product_performance(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product with its units sold and revenue before discounts."""
    sales = items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.expr("sum(quantity * unit_price) AS revenue"),
    )
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "sku",
        "name",
        "category",
        "brand",
        "unit_price",
        F.zeroifnull("units").alias("total_units_sold"),
        _money_or_zero("revenue").alias("total_revenue"),
    )


def fulfillment_metrics(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Left join orders to their shipments and compute the days to delivery.

    Spark can split a hot key on either side of an inner join but not on the right of a left join,
    so orders with and without shipments are computed separately.
    """
    order_headers = orders.selectExpr(
        "order_id", "status AS order_status", "shipping_country"
    )
    delivery_days = F.datediff(utc_date("delivered_at"), utc_date("shipped_at")).alias(
        "delivery_days"
    )
    shipment_details = shipments.select(
        "order_id",
        "carrier",
        "tracking_number",
        "shipped_at",
        "delivered_at",
        delivery_days,
    )
    shipped = skew_join(order_headers, shipment_details, ["order_id"])
    return union_all(
        [shipped, find_new_rows(order_headers, shipment_details, ["order_id"])]
    )


def revenue_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customers, orders, revenue and average order value by customer country."""
    per_user = orders.groupBy("user_id").agg(*_order_aggregates())
    return (
        users.join(per_user, "user_id", "left")
        .groupBy("country")
        .agg(
            F.count("user_id").alias("total_customers"),
            F.zeroifnull(F.sum("orders")).alias("total_orders"),
            _money_or_zero("sum(spent)").alias("total_revenue"),
            _avg_order_value("sum(spent)", "sum(orders)"),
        )
    )


def executive_dashboard(
    customers: DataFrame,
    products: DataFrame,
    fulfillment: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Return one row of KPIs from the four views above, passed in the order they are defined."""
    revenue = _money_or_zero("sum(total_revenue)").alias("total_revenue")
    delivery_days = exact_ratio("sum(delivery_days)", "count(delivery_days)", 12, 2)
    fulfillment_rate = exact_ratio("count(delivered_at)", "count(*)", 5, 4)
    top_category = (
        products.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(F.sum("total_units_sold").alias("units"))
        .agg(
            F.expr("min_by(category, struct(-units, category)) AS top_selling_category")
        )
    )
    kpis = union_all(
        [
            customers.agg(F.count("user_id").alias("total_customers")),
            countries.agg(
                revenue, _avg_order_value("sum(total_revenue)", "sum(total_orders)")
            ),
            top_category,
            fulfillment.agg(
                delivery_days.alias("avg_delivery_days"),
                fulfillment_rate.alias("fulfillment_rate"),
            ),
        ]
    )
    return kpis.agg(*[F.max(name).alias(name) for name in kpis.columns])


def build_derived_views(tables: Mapping[ShopTable, DataFrame]) -> dict[str, DataFrame]:
    """Build all five views, keyed by name, from one snapshot of the shop's tables."""
    views = {
        "customer_360": customer_360(
            tables[USERS], tables[ORDERS], tables[ORDER_ITEMS]
        ),
        "product_performance": product_performance(
            tables[PRODUCTS], tables[ORDER_ITEMS]
        ),
        "fulfillment_metrics": fulfillment_metrics(tables[ORDERS], tables[SHIPMENTS]),
        "revenue_summary": revenue_summary(tables[USERS], tables[ORDERS]),
    }
    return {**views, "executive_dashboard": executive_dashboard(*views.values())}


def _order_aggregates() -> list[Column]:
    return [F.count("order_id").alias("orders"), F.sum("total_amount").alias("spent")]


def _money_or_zero(amount: str) -> Column:
    return F.expr(f"CAST(coalesce({amount}, 0) AS {MONEY_SUM_TYPE})")


def _avg_order_value(amount: str, order_count: str) -> Column:
    return exact_ratio(f"coalesce({amount}, 0)", order_count, 12, 2).alias(
        "avg_order_value"
    )
