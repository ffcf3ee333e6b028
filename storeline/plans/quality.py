"""Data quality checks that revalidate source constraints downstream, where changes can be lost."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.money import MONEY_SUM_TYPE
from storeline.operators.joins import lookup
from storeline.operators.keyed import last_per_key, union_all
from storeline.operators.sequences import split_hot_keys, with_running_max
from storeline.plans.campaigns import with_covering_campaigns
from storeline.plans.history import LIFE_CYCLE, TERMINAL_STATUSES
from storeline.plans.sales import aggregate_lines
from storeline.plans.store import Store, to_versions, live, newest, parse_columns
from storeline.session import materialize
from storeline.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    StoreTable,
)

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    ORDERS: {"customer_id": CUSTOMERS},
    ORDER_ITEMS: {"order_id": ORDERS, "product_id": PRODUCTS},
}


def order_total_reconciliation(store: Store) -> DataFrame:
    """Return live orders whose total doesn't reconcile with their lines, with the reason."""
    line_totals = (
        store.live(ORDER_ITEMS)
        .selectExpr("order_id", "quantity * unit_price AS amount")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("amount").alias("priced_lines"),
            F.sum("amount").alias("amount"),
        )
    )
    expected_total = F.zeroifnull("amount")
    difference = F.col("total") - expected_total
    problem = (
        F.when(F.isnull("total"), "no_total")
        .when(F.isnull("lines"), "no_lines")
        .when(F.col("priced_lines") < F.col("lines"), "bad_line")
        .when(difference != 0, "mismatch")
    )
    return (
        store.live(ORDERS)
        .selectExpr("id AS order_id", "total")
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            problem.alias("problem"),
            "total",
            expected_total.cast(MONEY_SUM_TYPE).alias("lines_total"),
            difference.cast(MONEY_SUM_TYPE).alias("difference"),
            F.zeroifnull("lines").alias("line_count"),
        )
        .filter("problem IS NOT NULL")
    )


def orphan_rows(store: Store) -> DataFrame:
    """Return live rows whose foreign key is null or references a deleted or missing row."""
    reason = (
        F.when(F.isnull("parent_id"), "null_reference")
        .when(F.col("deleted"), "deleted")
        .otherwise("missing")
    )
    children, parents = [], []
    for child, foreign_keys in FOREIGN_KEYS.items():
        labels = {column: f"'{child.name}.{column}'" for column in foreign_keys}
        stack_args = ", ".join(f"{label}, {column}" for column, label in labels.items())
        stack_expr = (
            f"stack({len(foreign_keys)}, {stack_args}) AS (reference, parent_id)"
        )
        children.append(store.live(child).selectExpr("id AS child_id", stack_expr))
        parents += [
            store.newest(parent).selectExpr(
                f"{labels[column]} reference", "id parent_id", "deleted"
            )
            for column, parent in foreign_keys.items()
        ]
    return (
        lookup(union_all(children), union_all(parents), "parent_id", "reference")
        .filter("deleted IS NOT FALSE")
        .select("reference", "child_id", "parent_id", reason.alias("reason"))
    )


def duplicate_keys(store: Store) -> DataFrame:
    """Return emails, SKUs and campaign names that violate their uniqueness constraints."""
    key_dfs = [
        store.live(CUSTOMERS).selectExpr("'customers.email'", "email", "id"),
        store.live(PRODUCTS).selectExpr("'products.sku'", "sku", "id"),
        store.campaigns().selectExpr("'campaigns.name'", "name", "id"),
    ]
    return (
        union_all([df.toDF("key_name", "key_value", "id") for df in key_dfs])
        .filter("key_value IS NOT NULL")
        .groupBy("key_name", "key_value")
        .agg(
            F.count("*").alias("id_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("id_count > 1")
    )


def required_value_violations(feeds: Mapping[StoreTable, DataFrame]) -> DataFrame:
    """Count null and invalid values per required column of live rows, in one pass per table."""
    return union_all(
        [_count_violations(changes, table) for table, changes in feeds.items()]
    )


def order_region_mismatches(store: Store, customer_changes: DataFrame) -> DataFrame:
    """Return live orders whose region differs from the customer's region at order time.

    This as-of join unions orders and customer versions into one timeline per customer and forward
    fills the latest version, which avoids joining each order to every version of its customer.
    """
    region_history = last_per_key(
        to_versions(customer_changes), ["id", "version_ms"], "log_offset"
    )
    region_history = region_history.selectExpr(
        "id AS customer_id",
        "version_ms AS at_ms",
        "struct(version_ms, region) AS residence",
    )
    orders = (
        store.live(ORDERS)
        .filter("customer_id IS NOT NULL AND created_at IS NOT NULL")
        .selectExpr(
            "id AS order_id",
            "customer_id",
            "created_at",
            "region AS order_region",
            "unix_millis(created_at) AS at_ms",
        )
    )

    def forward_fill(events: DataFrame, is_hot: bool) -> DataFrame:
        # Customer versions have a null order_id, so they sort before orders with the same at_ms.
        order_by = ["at_ms", "order_id"]
        return with_running_max(
            events, ["customer_id"], order_by, is_hot, "residence", "in_force"
        )

    timeline = split_hot_keys(
        materialize(union_all([orders, region_history])), "customer_id", forward_fill
    )
    mismatches = timeline.filter(
        "order_id IS NOT NULL AND in_force IS NOT NULL AND NOT order_region <=> in_force.region"
    ).selectExpr(
        "order_id",
        "customer_id",
        "created_at",
        "order_region",
        "in_force.region AS region_then",
    )
    latest_regions = store.newest(CUSTOMERS).selectExpr(
        "id AS customer_id", "region AS region_now"
    )
    return lookup(mismatches, latest_regions, "customer_id")


def campaign_overlaps(store: Store) -> DataFrame:
    """Aggregate lines, orders and revenue by set of matching campaigns, including the empty set."""
    join_keys = ("order_region", "order_created_date")
    orders = with_covering_campaigns(
        aggregate_lines(store, join_keys), store.campaigns(), *join_keys
    )
    return (
        orders.groupBy("covering")
        .agg(
            F.array_join(F.col("covering").cast("array<string>"), ",").alias(
                "campaign_ids"
            ),
            F.size("covering").alias("campaign_count"),
            F.sum("_lines").alias("line_count"),
            F.count("order_id").alias("order_count"),
            F.zeroifnull(F.sum("_revenue")).cast(MONEY_SUM_TYPE).alias("revenue_eur"),
        )
        .drop("covering")
    )


def _count_violations(changes: DataFrame, table: StoreTable) -> DataFrame:
    parsed = parse_columns(table)

    def is_invalid(name: str) -> Column:
        if name in parsed:
            return F.isnotnull(name) & parsed[name].isNull()
        if table is ORDERS and name == "status":
            return ~F.col(name).isin(*LIFE_CYCLE, *TERMINAL_STATUSES)
        return F.lit(False)

    counters = [
        f"""struct(
            '{table.name}' AS table_name,
            '{name}' AS column_name,
            count(*) AS live_rows,
            count_if({name} IS NULL) AS null_values,
            count_if(invalid_{name}) AS invalid_values,
            min(id) FILTER (WHERE {name} IS NULL OR invalid_{name}) AS first_bad_id)"""
        for name in table.columns
    ]
    return (
        live(newest(to_versions(changes)))
        .withColumns({f"invalid_{name}": is_invalid(name) for name in table.columns})
        .agg(F.array(*map(F.expr, counters)).alias("counters"))
        .select(F.inline("counters"))
    )
