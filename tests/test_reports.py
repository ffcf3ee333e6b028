"""Tests comparing reports, charts and data quality checks with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from storeline.plans import jobs
from storeline.sources.table import Table
from tests.rows import (
    NOON,
    make_campaign,
    make_change,
    make_order_item_change,
    to_epoch_millis,
    order,
)
from tests.support import Inputs, assert_rows, collect_tuples

D = Decimal
TODAY = date(2025, 6, 30)
MAY = date(2025, 5, 1)
WEST, AMER = "EMEA-WEST", "AMER"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Create a small shop dataset and return its directory.

    Orders 1-3 are dated TODAY and order 4 is from May. Order 3 has no line items, total or
    matching customer.
    """
    noon_ms = to_epoch_millis(NOON)
    orders = [
        order(1, noon_ms, total="30.00"),
        order(2, noon_ms, total="5.50", customer_id=2, status="shipped"),
        order(3, noon_ms, total=None, customer_id=9, region=AMER),
        order(4, 1, total="40.00", region=AMER, created_at="2025-05-01 08:00:00"),
        order(
            4,
            noon_ms,
            total="40.00",
            region=AMER,
            created_at="2025-05-01 08:00:00",
            status="lost",
        ),
    ]
    order_items = [
        make_order_item_change(1, quantity=2),
        make_order_item_change(2, product_id=2, quantity=2, unit_price="5.00"),
        make_order_item_change(3, order_id=2, product_id=2, unit_price="5.00"),
        make_order_item_change(4, order_id=4, quantity=4),
    ]
    customers = [
        make_change(1, name="Ada", email="a", country="FI"),
        make_change(2, name="Bo", email="a"),
    ]
    products = [
        make_change(1, name="Mug", category="Home"),
        make_change(2, name="Pen", category="Office"),
    ]
    inputs = Inputs(tmp_path_factory.mktemp("shop")).add("order_changes", orders)
    inputs.add("order_item_changes", order_items).add("customer_changes", customers)
    inputs.add("campaigns", [make_campaign(7, "EMEA", "2025-06-01", "2025-06-30")])
    return inputs.add("product_changes", products).folder


# Job name -> (columns to compare, expected rows). An empty string compares all columns.
EXPECTED = {
    "regions_summary": (
        "",
        [(WEST, 2, D("35.50"), 2, D("17.75")), (AMER, 1, None, 1, None)],
    ),
    "macro_region_totals": (
        "",
        [
            ("EMEA", 2, 1, D("35.5"), 36),
            (AMER, 1, 1, 0, 0),
            ("ALL", 3, 2, D("35.5"), 36),
        ],
    ),
    "status_breakdown": ("", [("pending", 2), ("shipped", 1)]),
    "category_revenue": ("", [("Home", 1, 2, 20), ("Office", 2, 3, 15)]),
    "orders_timeseries_by_region": (
        "",
        [
            (datetime(2025, 6, 30, 12), WEST, 2, D("35.5")),
            (datetime(2025, 6, 30, 12), AMER, 1, None),
        ],
    ),
    "kpi_tiles": ("", [(2, 2, 3, 75.0)]),
    "daily_orders_revenue": ("", [(TODAY, 2, 35.0), (MAY, 1, 40.0)]),
    "daily_orders_region_pivot": (
        "order_day emea_west amer apac",
        [(TODAY, 2, 0, 0), (MAY, 0, 1, 0)],
    ),
    "revenue_by_region": ("", [(AMER, 40.0, 1, 1), (WEST, 35.0, 2, 2)]),
    "region_metrics_with_total": (
        "",
        [
            (False, WEST, 2, 35, 2, 17.5),
            (False, AMER, 1, 40, 1, 40),
            (True, None, 3, 75, 2, 25),
        ],
    ),
    "lifetime_top_products": (
        "ranking position product_name",
        [
            (ranking, position, name)
            for ranking in ("units", "revenue")
            for position, name in [(1, "Mug"), (2, "Pen")]
        ],
    ),
    "order_status_share": (
        "",
        [(status, 1, 100 / 3) for status in ("pending", "shipped", "lost")],
    ),
    "lifetime_category_revenue": ("", [("Home", 60.0, 6, 2), ("Office", 15.0, 3, 2)]),
    "latest_orders_table": (
        "order_id customer_name customer_country order_total_eur",
        [(2, "Bo", None, 5.5), (1, "Ada", "FI", 30.0), (4, "Ada", "FI", 40.0)],
    ),
    "revenue_by_campaign": ("", [(None, None, 40.0), ("campaign 7", "email", 35.0)]),
    "attributed_vs_organic": ("", [(WEST, 35.0, 0.0), (AMER, 0.0, 40.0)]),
    "campaign_performance": (
        "campaign_name campaign_roi",
        [("campaign 7", 0.35), (None, None)],
    ),
    "customers_clean": (
        "customer_id lifetime_orders lifetime_revenue_eur",
        [(1, 2, 70), (2, 1, 5.5)],
    ),
    "products_catalog": (
        "product_id units_sold gross_revenue_eur",
        [(1, 6, 60), (2, 3, 15)],
    ),
    "snapshot_diff_changes": (
        "id op changed_columns",
        [(1, "c", []), (2, "c", []), (3, "c", []), (4, "u", ["status"])],
    ),
    "order_total_reconciliation": (
        "order_id problem",
        [(2, "mismatch"), (3, "no_total")],
    ),
    "orphan_rows": ("child_id parent_id reason", [(3, 9, "missing")]),
    "duplicate_keys": ("key_value id_count first_id last_id", [("a", 2, 1, 2)]),
}


def test_missing_and_invalid_values_are_counted_separately(spark, shop):
    violations_df = jobs.required_value_violations(spark, shop)
    order_violations_df = violations_df.filter(
        "table_name = 'orders' AND column_name IN ('status', 'total', 'region')"
    )
    expected = [
        ("status", 4, 0, 1, 4),
        ("total", 4, 1, 0, 3),
        ("region", 4, 0, 0, None),
    ]
    assert_rows(order_violations_df.drop("table_name"), expected)


def test_metric_query_supports_pivot_and_grand_total(spark, shop):
    category, region, order_count = (
        f"orders_enriched_{name}"
        for name in ("product_category", "order_region", "order_count")
    )
    spec = {
        "exploreName": "orders_enriched",
        "dimensions": [category, region],
        "metrics": [order_count],
    }
    pivoted_df = jobs.metric_query(spark, shop, spec={**spec, "pivot": region})
    assert_rows(pivoted_df, [("Home", [(AMER, 1), (WEST, 1)]), ("Office", [(WEST, 2)])])
    top_one_options = {
        "total": True,
        "limit": 1,
        "sorts": [{"fieldId": order_count, "descending": True}],
    }
    with_total_df = jobs.metric_query(spark, shop, spec=spec | top_one_options)
    assert collect_tuples(with_total_df) == [
        (False, "Office", WEST, 2),
        (True, None, None, 3),
    ]
