"""Incrementally maintain revenue per day, campaign and product category from three CDC streams.

In addition to the state of orders, line items and products, the job maintains two levels of running
aggregates. Each micro-batch appends only its delta to them:

- *Baskets* aggregate line items by order and product. A changed line item updates them without
  reading any other line items, regardless of the order's size.
- *Totals* aggregate baskets by day, market and category. Affected orders are aggregated before and
  after the change. Each order has one day and market, so even the distinct order count is
  additive.

The campaign is determined by day and market and is joined last, onto the small totals table, so
campaign edits are reflected in the next result.
"""

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.functions.money import MONEY_SUM_TYPE
from storeline.functions.times import utc_date
from storeline.operators.joins import lookup
from storeline.operators.keyed import (
    diff_snapshots,
    compute_net_change,
    compute_net_totals,
    union_all,
)
from storeline.plans.campaigns import region_to_market, with_campaign
from storeline.plans.store import (
    live,
    get_state_table,
    compute_state_transition,
    upsert_versions,
)
from storeline.session import run_concurrently
from storeline.sources.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, StoreTable
from storeline.sources.table import Table
from storeline.streaming.runner import (
    TriggerConfig,
    multiplex,
    demultiplex_latest_versions,
    start_foreach_batch,
)

SOURCE_TABLES = (ORDERS, ORDER_ITEMS, PRODUCTS)

Versions = Mapping[StoreTable, DataFrame]

_BASKET_KEYS = ("order_id", "product_id")
# Replaces a null order id so that those baskets can still be looked up by key.
_NULL_ORDER_SENTINEL = -(2**63) + 1
_TOTAL_KEYS = ("order_date", "market", "product_category")
# A line item's contribution to its basket. Non-null counts distinguish a null sum from zero.
_MEASURES = {
    "lines": "1L",
    "counted_lines": "bigint(quantity IS NOT NULL)",
    "units": "coalesce(quantity, 0L)",
    "priced_lines": "bigint(quantity * unit_price IS NOT NULL)",
    "revenue": f"CAST(coalesce(quantity * unit_price, 0) AS {MONEY_SUM_TYPE})",
}


def revenue_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the campaign revenue result table."""
    schema = """order_date date, campaign_id bigint, product_category string, line_count bigint,
        order_count bigint, units_sold bigint, total_revenue double"""
    return Table(spark, f"{output_dir}/campaign_revenue/result", schema=schema)


def maintain_campaign_revenue(
    feeds: Mapping[StoreTable, DataFrame],
    load_campaigns: Callable[[], DataFrame],
    output_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Update the state, running aggregates and result under ``output_dir`` on each micro-batch."""
    spark = feeds[ORDERS].sparkSession
    revenue_state = _RevenueState(spark, f"{output_dir}/campaign_revenue")
    result = revenue_table(spark, output_dir)

    def publish() -> None:
        result.replace(
            _aggregate_by_campaign(revenue_state.totals.read(), load_campaigns())
        )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        with demultiplex_latest_versions(batch, SOURCE_TABLES) as updates:
            revenue_state.add_to_sums(updates, batch_id)
            state_writes = [
                partial(revenue_state.state[table].append, updates[table], batch_id)
                for table in SOURCE_TABLES
            ]
            run_concurrently(spark, publish, *state_writes)

    return start_foreach_batch(
        multiplex(feeds),
        process_batch,
        f"{output_dir}/checkpoints/campaign_revenue",
        trigger,
    )


class _RevenueState:
    """State and aggregate tables for the campaign revenue job.

    Each level's delta is computed against the pre-batch contents of the level below. Totals are
    therefore committed first, then baskets, then state, so a replayed batch still finds its inputs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.state = {
            table: get_state_table(spark, base_dir, table) for table in SOURCE_TABLES
        }
        self.totals = Table(
            spark,
            f"{base_dir}/totals",
            fold=partial(compute_net_totals, keys=_TOTAL_KEYS),
        )
        bucketed_table = partial(Table, spark, bucketed=True)
        self._baskets = bucketed_table(
            f"{base_dir}/baskets",
            fold=partial(compute_net_totals, keys=_BASKET_KEYS),
            sort_by="order_id",
        )
        self._orders_by_product = bucketed_table(
            f"{base_dir}/orders_by_product",
            fold=lambda df: df.distinct(),
            sort_by="product_id",
        )
        self._scratch = cache(lambda name: Table(spark, f"{base_dir}/scratch/{name}"))

    def add_to_sums(self, updates: Versions, batch_id: str) -> None:
        """Apply a batch to baskets and totals. Must run before the batch is written to state."""
        if self._baskets.holds(batch_id):
            return
        before, after = map(
            _line_item_measures,
            compute_state_transition(self.state[ORDER_ITEMS], updates[ORDER_ITEMS]),
        )
        with self._baskets.appending(
            compute_net_change(before, after, _BASKET_KEYS), batch_id
        ) as basket_deltas:
            run_concurrently(
                basket_deltas.sparkSession,
                partial(self._add_to_totals, basket_deltas, updates, batch_id),
                partial(
                    self._orders_by_product.append,
                    basket_deltas.select(*_BASKET_KEYS),
                    batch_id,
                ),
            )

    def _add_to_totals(
        self, basket_deltas: DataFrame, updates: Versions, batch_id: str
    ) -> None:
        if not self.totals.exists():
            self.totals.append(_aggregate_totals(basket_deltas, updates), batch_id)
        elif not self.totals.holds(batch_id):
            self.totals.append(self._difference(basket_deltas, updates), batch_id)

    def _difference(self, basket_deltas: DataFrame, updates: Versions) -> DataFrame:
        """Compute the totals delta from basket deltas and new order and product versions."""
        before = self._scratch("baskets").replace(
            self._affected_baskets(basket_deltas, updates)
        )
        combined = before.unionByName(basket_deltas)

        def lookup_state(table: StoreTable, key: str) -> DataFrame:
            versions = self.state[table].lookup(combined.select(key))
            return self._scratch(table.name).replace(versions)

        orders, products = run_concurrently(
            basket_deltas.sparkSession,
            partial(lookup_state, ORDERS, "order_id"),
            partial(lookup_state, PRODUCTS, "product_id"),
        )
        old = {ORDERS: orders, PRODUCTS: products}
        new = {table: upsert_versions(old[table], updates[table]) for table in old}
        return compute_net_change(
            _aggregate_totals(before, old),
            _aggregate_totals(compute_net_totals(combined, _BASKET_KEYS), new),
            _TOTAL_KEYS,
        )

    def _affected_baskets(
        self, basket_deltas: DataFrame, updates: Versions
    ) -> DataFrame:
        """Return all stored baskets for orders whose contribution to the totals may change.

        Most product updates affect stock or price, so only category changes are considered. Line
        items without an order don't affect the distinct order count, so they need no basket lookup.
        """
        before, after = map(
            _product_categories,
            compute_state_transition(self.state[PRODUCTS], updates[PRODUCTS]),
        )
        recategorized = diff_snapshots(before, after, "product_id").select("product_id")
        affected_orders = [
            basket_deltas.filter(f"order_id != {_NULL_ORDER_SENTINEL}"),
            updates[ORDERS].selectExpr("id AS order_id"),
            self._orders_by_product.lookup(recategorized),
        ]
        return self._baskets.lookup(
            union_all([df.select("order_id") for df in affected_orders])
        )


def _line_item_measures(lines: DataFrame) -> DataFrame:
    measures = [f"{expr} AS {name}" for name, expr in _MEASURES.items()]
    order_id_expr = f"coalesce(order_id, {_NULL_ORDER_SENTINEL}) AS order_id"
    return live(lines).selectExpr(order_id_expr, "product_id", *measures)


def _order_dimensions(orders: DataFrame) -> DataFrame:
    return live(orders).select(
        F.col("id").alias("order_id"),
        utc_date("created_at").alias("order_date"),
        region_to_market("region").alias("market"),
    )


def _product_categories(products: DataFrame) -> DataFrame:
    return live(products).selectExpr("id AS product_id", "category AS product_category")


def _aggregate_totals(baskets: DataFrame, versions: Versions) -> DataFrame:
    baskets_with_orders = lookup(
        baskets, _order_dimensions(versions[ORDERS]), "order_id"
    )
    sums = [F.expr(f"sum({name}) AS {name}") for name in _MEASURES]
    return (
        lookup(
            baskets_with_orders, _product_categories(versions[PRODUCTS]), "product_id"
        )
        .groupBy(*_TOTAL_KEYS)
        .agg(
            F.expr(
                f"count(DISTINCT nullif(order_id, {_NULL_ORDER_SENTINEL})) AS orders"
            ),
            *sums,
        )
    )


def _aggregate_by_campaign(totals: DataFrame, campaigns: DataFrame) -> DataFrame:
    return (
        with_campaign(totals, campaigns, "market", "order_date")
        .groupBy("order_date", "campaign_id", "product_category")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(orders) AS order_count"),
            F.expr("IF(sum(counted_lines) > 0, sum(units), NULL) AS units_sold"),
            F.expr(
                "IF(sum(priced_lines) > 0, double(sum(revenue)), NULL) AS total_revenue"
            ),
        )
    )
