"""Tests for the metric layer using ad hoc query specs rather than the saved charts."""

from datetime import date

import pytest
from storeline.plans import jobs
from tests.rows import make_campaign, make_change, make_order_item_change, order
from tests.support import Inputs, collect_tuples


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    inputs = Inputs(tmp_path_factory.mktemp("metrics"))
    may_order = order(2, region="APAC", created_at="2025-05-31T23:30:00Z", status=None)
    inputs.add("order_changes", [order(1), may_order])
    order_items = [
        make_order_item_change(1),
        make_order_item_change(2, quantity=2),
        make_order_item_change(3, order_id=2, quantity=7),
    ]
    inputs.add("order_item_changes", order_items)
    inputs.add(
        "customer_changes", [make_change(1, country="FI"), make_change(2, country="FI")]
    )
    inputs.add("product_changes", [make_change(1, category="Toys", inventory=3)])
    date_range = ("2025-01-01", "2025-12-31")
    inputs.add(
        "campaigns",
        [
            make_campaign(1, "EMEA", *date_range, 25),
            make_campaign(2, "APAC", *date_range, 25),
        ],
    )

    def run_query(
        explore, dimensions="", metrics="", filters=(), sort=None, **overrides
    ):
        spec = {
            "exploreName": explore,
            "dimensions": [f"{explore}_{name}" for name in dimensions.split()],
            "metrics": [f"{explore}_{name}" for name in metrics.split()],
            "filters": [
                {"fieldId": f"{explore}_{name}", "operator": operator, "values": values}
                for name, operator, *values in filters
            ],
            "sorts": (
                [{"fieldId": f"{explore}_{sort}", "descending": True}] if sort else []
            ),
        }
        return collect_tuples(
            jobs.metric_query(spark, inputs.folder, spec=spec | overrides)
        )

    return run_query


def test_query_without_dimensions_returns_one_row(ask):
    assert ask("customers_clean", metrics="customer_count buying_customers") == [(2, 1)]
    assert ask("products_catalog", metrics="total_gross_revenue") == [(100.0,)]
    no_match_filters = [("quantity", "greaterThan", 99)]
    assert ask(
        "orders_enriched", "", "order_count total_revenue", no_match_filters
    ) == [(0, None)]


def test_query_without_metrics_returns_distinct_rows(ask):
    assert ask("orders_enriched", "order_status") == [("pending",), (None,)]


def test_query_applies_utc_time_grain_sort_and_limit(ask):
    top_one_options = {"sort": "units_sold", "limit": 1}
    monthly_rows = ask(
        "orders_enriched", "order_created_at_month", "units_sold", **top_one_options
    )
    assert monthly_rows == [(date(2025, 5, 1), 7)]


@pytest.mark.parametrize(
    ("rule", "orders"),
    [
        (("order_status", "notEquals", "pending"), [2]),
        (("order_region", "startsWith", "EM", "XX"), [1]),
        (("order_created_date", "inBetween", "2025-05-01", "2025-05-31"), [2]),
        (("order_created_at", "greaterThan", "2025-06-30 12:00:00"), []),
        (("total_revenue", "lessThan", 50), [1]),
    ],
)
def test_filters(ask, rule, orders):
    assert ask("orders_enriched", "order_id", filters=[rule]) == [
        (order_id,) for order_id in orders
    ]


def test_campaign_budget_is_counted_once_at_any_grain(ask):
    assert ask("orders_with_campaign", "campaign_id", "campaign_roi") == [
        (1, 1.2),
        (2, 2.8),
    ]
    assert ask("orders_with_campaign", "campaign_channel", "campaign_roi") == [
        ("email", 2.0)
    ]


@pytest.mark.parametrize(
    "spec",
    [
        {"explore": "nowhere", "metrics": "order_count"},
        {"explore": "orders_enriched"},
        {"explore": "orders_enriched", "dimensions": "colour"},
        {"explore": "orders_enriched", "dimensions": "quantity_month"},
        {"explore": "orders_enriched", "dimensions": "campaign_name"},
        {"explore": "orders_enriched", "dimensions": "_revenue"},
        {"explore": "orders_enriched", "metrics": "campaign_roi"},
        {"explore": "orders_enriched", "metrics": "order_count", "sort": "units_sold"},
        {
            "explore": "orders_enriched",
            "dimensions": "order_id",
            "filters": [("colour", "isNull")],
        },
        {
            "explore": "orders_enriched",
            "dimensions": "order_id",
            "filters": [("order_id", "near")],
        },
        {
            "explore": "orders_enriched",
            "dimensions": "order_id",
            "sorts": [{"fieldId": "order_id"}],
        },
    ],
)
def test_rejects_invalid_specs(ask, spec):
    with pytest.raises(ValueError):
        ask(**spec)
