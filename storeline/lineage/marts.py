"""Column lineage for the views defined in this library.

The lineage of the warehouse views is declared explicitly for readability, and validated against the
views' query plans before it is published.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.catalog.proposals import column_lineage, lineage_proposal, lines
from storeline.functions import urns
from storeline.lineage.outline import DEFAULT_SCHEMA
from storeline.lineage.views import WAREHOUSE
from storeline.plans.campaigns import CAMPAIGN_FIELDS
from storeline.plans.marts import VIEWS
from storeline.plans.store import Store
from storeline.sources.files import create_literal_df

# Maps each view column to the base columns ("table.column") it is derived from.
Lineage = Mapping[str, set[str]]

_ORDER_LINE_LINEAGE: Lineage = {
    "order_item_id": {"order_items.id"},
    "order_id": {"order_items.order_id"},
    "product_id": {"order_items.product_id"},
    "quantity": {"order_items.quantity"},
    "unit_price_eur": {"order_items.unit_price"},
    "line_total_eur": {"order_items.unit_price", "order_items.quantity"},
    "customer_id": {"orders.customer_id"},
    "order_status": {"orders.status"},
    "order_region": {"orders.region"},
    "order_total_eur": {"orders.total"},
    "order_created_at": {"orders.created_at"},
    "order_created_date": {"orders.created_at"},
    "product_sku": {"products.sku"},
    "product_name": {"products.name"},
    "product_category": {"products.category"},
    "product_list_price_eur": {"products.price"},
    "customer_email": {"customers.email"},
    "customer_name": {"customers.name"},
    "customer_region": {"customers.region"},
    "customer_country": {"customers.country"},
}
DECLARED_LINEAGE: dict[str, Lineage] = {
    "orders_enriched": _ORDER_LINE_LINEAGE,
    "customers_clean": {
        "customer_id": {"customers.id"},
        "customer_email": {"customers.email"},
        "customer_name": {"customers.name"},
        "customer_region": {"customers.region"},
        "customer_country": {"customers.country"},
        "account_created_at": {"customers.created_at"},
        "account_created_date": {"customers.created_at"},
        "lifetime_revenue_eur": {"orders.total"},
        "first_order_at": {"orders.created_at"},
        "latest_order_at": {"orders.created_at"},
    },
    "products_catalog": {
        "product_id": {"products.id"},
        "product_sku": {"products.sku"},
        "product_name": {"products.name"},
        "product_category": {"products.category"},
        "list_price_eur": {"products.price"},
        "inventory_units": {"products.inventory"},
        "units_sold": {"order_items.quantity"},
        "gross_revenue_eur": {"order_items.quantity", "order_items.unit_price"},
    },
    "orders_with_campaign": {
        **_ORDER_LINE_LINEAGE,
        **{f"campaign_{name}": {f"campaigns.{name}"} for name in CAMPAIGN_FIELDS},
        "in_campaign": {"campaigns.id"},
    },
}
# Calculated view columns. All others have identity lineage and inherit glossary terms.
CALCULATED_COLUMNS = (
    "line_total_eur",
    "order_created_date",
    "account_created_date",
    "lifetime_revenue_eur",
    "first_order_at",
    "latest_order_at",
    "units_sold",
    "gross_revenue_eur",
    "in_campaign",
)

_BASE_COLUMN_MARKER = "base column "


class LineageDriftError(Exception):
    """Raised when a view's definition no longer matches its declared lineage."""


def mark_base_table(rows: DataFrame, table: str) -> DataFrame:
    """Mark base columns in the query plan for ``trace_columns``, leaving the data unchanged."""
    marker_aliases = [f"{_BASE_COLUMN_MARKER}{table}.{name}" for name in rows.columns]
    return rows.toDF(*marker_aliases).toDF(*rows.columns)


def trace_columns(view: DataFrame) -> dict[str, set[str]]:
    """Trace each view column to its marked base columns using the analyzed plan.

    Only named expressions are followed, so columns used only to filter, join or group are excluded.
    """
    plan = json.loads(view.select("*")._jdf.queryExecution().analyzed().toJSON())
    base_columns: dict[int, str] = {}
    dependencies: dict[int, set[int]] = defaultdict(set)
    for alias, *operands in _iter_named_expressions(plan):
        if alias["class"].endswith(".Alias") and alias["name"].startswith(
            _BASE_COLUMN_MARKER
        ):
            base_columns[_get_expr_id(alias)] = alias["name"].removeprefix(
                _BASE_COLUMN_MARKER
            )
        elif alias["class"].endswith(".Alias"):
            dependencies[_get_expr_id(alias)] |= {
                _get_expr_id(node) for node in operands if "exprId" in node
            }

    @cache
    def resolve_sources(expr_id: int) -> frozenset[str]:
        if expr_id in base_columns:
            return frozenset([base_columns[expr_id]])
        return frozenset().union(
            *map(resolve_sources, dependencies[expr_id] - {expr_id})
        )

    outputs = [column for column, *_ in plan[0]["projectList"]]
    return {
        column["name"]: set(sources)
        for column in outputs
        if (sources := resolve_sources(_get_expr_id(column)))
    }


def verify_lineage(
    store: Store, declared: Mapping[str, Lineage]
) -> Mapping[str, Lineage]:
    """Return the declared lineage, raising if it differs from the warehouse view definitions."""
    marked_store = store.through(mark_base_table)
    for name, build_view in VIEWS.items():
        actual, expected = trace_columns(build_view(marked_store)), declared.get(
            name, {}
        )
        mismatched = sorted(
            c for c in {*actual, *expected} if actual.get(c) != expected.get(c)
        )
        if mismatched:
            raise LineageDriftError(
                f"the lineage of {name} is out of date for {', '.join(mismatched)}"
            )
    return declared


def lineage_edges(spark: SparkSession, views: Mapping[str, Lineage]) -> DataFrame:
    """Convert lineage to a DataFrame with one row per view column and base column."""
    edges = [
        (view, column, *source.split("."))
        for view, lineage in views.items()
        for column, sources in lineage.items()
        for source in sorted(sources)
    ]
    schema = "view_name string, view_column string, source_table string, source_column string"
    return create_literal_df(spark, edges, schema)


def edge_proposals(edges: DataFrame) -> DataFrame:
    """Build one lineage proposal per view."""
    view_urn = urns.dataset_urn(WAREHOUSE, f"{DEFAULT_SCHEMA}.", F.col("view_name"))
    table_urn = urns.dataset_urn(WAREHOUSE, f"{DEFAULT_SCHEMA}.", F.col("source_table"))
    sources = F.sort_array(
        F.collect_set(urns.field_urn(table_urn, F.col("source_column")))
    )
    column = F.col("view_column")
    operation = F.when(column.isin(*CALCULATED_COLUMNS), "TRANSFORM").otherwise(
        "IDENTITY"
    )
    entry = column_lineage(sources, urns.field_urn(view_urn, column), operation)
    views = (
        edges.groupBy("view_name", "view_column")
        .agg(entry.alias("entry"), F.collect_set(table_urn).alias("tables"))
        .groupBy("view_name")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(tables)))) AS tables"
            ),
            F.expr("sort_array(collect_list(entry)) AS entries"),
        )
    )
    return lines(
        views, lineage_proposal(view_urn, F.col("tables"), "VIEW", F.col("entries"))
    )


def _iter_named_expressions(plan: list[dict]) -> Iterator[list[dict]]:
    """Yield the named expressions of all operators, each as a list of nodes with the root first."""
    for operator in plan:
        for key in ("projectList", "aggregateExpressions", "windowExpressions"):
            yield from operator.get(key) or ()


def _get_expr_id(node: dict) -> int:
    return node["exprId"]["id"]
