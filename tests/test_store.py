"""Tests for views, dashboards, history and checks using small, hand-verifiable store data."""

import itertools
import json
import random
import statistics
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from storeline.equivalent_sql import equivalent_sql
from storeline.functions.times import parse_instant
from storeline.plans import jobs, marts
from storeline.plans.campaigns import with_covering_campaigns
from storeline.plans.export import Refresh
from storeline.plans.store import Store
from storeline.sources.files import create_literal_df
from storeline.sources.table import Table
from tests.rows import (
    NOON,
    make_campaign,
    make_change,
    make_order_item_change,
    to_epoch_millis,
    order,
)
from tests.support import (
    assert_rows,
    get_dataset_dir,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def shop(inputs) -> str:
    """Build inputs with order 2, item 3, product 2 and customer 2 deleted. Item 4 has no order."""
    customers = [
        make_change(1, name="Ada"),
        make_change(2, name="Bo"),
        make_change(2, 2, "d", name="Bo"),
    ]
    products = [
        make_change(1, name="Mug"),
        make_change(2, name="Mug"),
        make_change(2, 2, "d", name="Mug"),
    ]
    orders = [
        order(1, total="0.00"),
        order(1, customer_id=2),
        order(2, 9, "d"),
        order(2, 1),
    ]
    order_items = [
        make_order_item_change(1),
        make_order_item_change(2, product_id=2, quantity=2),
        make_order_item_change(3, 1, "d", quantity=4),
    ]
    inputs.add("customer_changes", customers).add("product_changes", products)
    inputs.add(
        "order_item_changes",
        [
            *order_items,
            make_order_item_change(4, order_id=None),
            make_order_item_change(5, order_id=2),
        ],
    )
    return inputs.add("order_changes", orders).folder


def test_views_exclude_deleted_rows_and_keep_unmatched_order_items(spark, shop):
    jobs.orders_enriched(spark, shop)
    expected = [(1, 10.0, "Mug", None), (2, 10.0, None, None), (4, None, "Mug", None)]
    columns = ("order_item_id", "order_total_eur", "product_name", "customer_name")
    assert_rows(
        spark.table("orders_enriched"), [*expected, (5, None, "Mug", None)], *columns
    )


def test_dashboard_excludes_only_deleted_orders_and_groups_products_by_name(
    spark, shop
):
    assert_rows(
        jobs.top_products_by_units(spark, shop), [("Mug", None, 7, Decimal(70))]
    )
    assert_rows(jobs.live_orders(spark, shop), [(1, "Bo")], "order_id", "customer_name")
    assert_rows(jobs.table_totals(spark, shop), [(1, 1, 1, 4)])


def test_filters_by_literal_region_prefix_and_relative_time_window(spark, shop):
    assert jobs.top_products_by_units(spark, shop, region="E_EA").isEmpty()
    assert jobs.top_products_by_revenue(spark, shop, region="", limit=1).count() == 1
    assert jobs.orders_timeseries(spark, shop, hours=3).count() == 1
    assert jobs.orders_timeseries(
        spark, shop, hours=3, as_of="2025-06-30 15:00:01"
    ).isEmpty()
    assert jobs.recent_orders_by_region(spark, shop, minutes=180).isEmpty()


def test_failed_view_refresh_does_not_block_other_views(spark, shop):
    # Deliberately corrupt the campaigns file.
    next(Path(shop, "campaigns.parquet").iterdir()).write_text("no table")
    store = Store(spark, shop)
    report_df = marts.refresh_views(spark, store).selectExpr(
        "* EXCEPT (error)", "error IS NOT NULL"
    )
    expected = [
        ("orders_enriched", True, 4, False),
        ("customers_clean", True, 1, False),
        ("products_catalog", True, 1, False),
        ("orders_with_campaign", False, None, True),
    ]
    assert_rows(report_df, expected)


def test_campaign_attribution_prefers_latest_start_then_lowest_id(spark, inputs):
    campaigns = [
        make_campaign(1, "GLOBAL", "2020-01-01", "9999-12-31"),
        make_campaign(10, "EMEA", "2025-06-30", "2025-06-30"),
        make_campaign(9, "EMEA", "2025-06-30", "2025-07-30"),
        make_campaign(4, "APAC", "2025-06-30", "2025-06-29"),
        make_campaign(5, "EMEA-WEST", "2025-06-30", "2025-06-30"),
    ]
    regions = dict(enumerate(["EMEA-WEST", "APAC", "MARS", "GLOBAL", None]))
    inputs.add("campaigns", campaigns)
    inputs.add(
        "order_changes",
        [order(order_id, region=region) for order_id, region in regions.items()],
    )
    inputs.add(
        "order_item_changes",
        [make_order_item_change(order_id, order_id=order_id) for order_id in regions],
    )
    attributed_df = jobs.orders_with_campaign(spark, inputs.folder)
    assert_rows(
        attributed_df, enumerate([9, 1, None, None, None]), "order_id", "campaign_id"
    )
    overlaps_df = jobs.campaign_overlaps(spark, inputs.folder)
    assert_rows(
        overlaps_df, [("1,9,10", 1), ("1", 1), ("", 3)], "campaign_ids", "line_count"
    )


def test_published_view_reflects_campaign_updates(spark, inputs):
    inputs.add("order_changes", [order(1)]).add(
        "order_item_changes", [make_order_item_change(1)]
    )
    assert_rows(
        jobs.orders_with_campaign(spark, inputs.folder), [(None,)], "campaign_id"
    )
    inputs.add("campaigns", [make_campaign(7, "EMEA", "2025-06-01", "2025-06-30")])
    assert_rows(spark.table("orders_with_campaign"), [(7,)], "campaign_id")


def test_campaign_regions_expands_only_global_and_reflects_updates(spark, inputs):
    inputs.add("campaigns", [make_campaign(1, "global", "2025-06-09", "2025-06-01")])
    assert_rows(
        jobs.campaign_regions(spark, inputs.folder), [("global",)], "match_region"
    )
    inputs.add("campaigns", [make_campaign(2, "GLOBAL", "2025-06-01", "2025-06-30")])
    expected = [
        (2, market, "GLOBAL", 100.0) for market in ("EMEA", "AMER", "APAC", "LATAM")
    ]
    columns = ("campaign_id", "match_region", "campaign_region", "campaign_budget_eur")
    assert_rows(
        spark.table("campaign_regions"),
        [(1, "global", "global", 100.0), *expected],
        *columns,
    )


def test_campaign_interval_join_matches_brute_force(spark):
    rng = random.Random(8)
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in (1970, 2025, 2100)
        for n in range(-40, 40)
    ]
    campaigns = [
        (
            campaign_id,
            rng.choice(["GLOBAL", "EMEA", "MARS"]),
            rng.choice(days),
            rng.choice(days),
        )
        for campaign_id in range(40)
    ]
    orders = list(itertools.product(["EMEA-WEST", "APAC", "MARS", None], [*days, None]))

    def get_matching_campaign_ids(region: str | None, day: date | None) -> list[int]:
        match_regions = {"EMEA-WEST": ["EMEA", "GLOBAL"], "APAC": ["GLOBAL"]}.get(
            region, [region]
        )
        return [
            campaign_id
            for campaign_id, campaign_region, start, end in campaigns
            if campaign_region in match_regions and day and start <= day <= end
        ]

    orders_df = create_literal_df(spark, orders, "region string, day date")
    campaigns_df = create_literal_df(
        spark, campaigns, "id int, region string, start_date date, end_date date"
    )
    result_df = with_covering_campaigns(orders_df, campaigns_df, "region", "day")
    assert_rows(result_df, [(*row, get_matching_campaign_ids(*row)) for row in orders])


def test_request_parameters_are_defaulted_and_clamped():
    request = {
        "days": "9000",
        "limit": "ten",
        "hours": 0,
        "bucket_seconds": "nan",
        "region": 5,
    }
    as_of = parse_instant(NOON)
    assert Refresh.from_request(as_of, request) == Refresh(as_of, days=365, hours=1)
    assert Refresh.from_request(as_of, {"region": "", "feed_limit": "inf"}) == Refresh(
        as_of, ""
    )


def test_export_overwrites_previous_refresh_and_keeps_empty_panels(spark, shop, out):
    jobs.dashboard_refresh_export(spark, shop, out=out)
    jobs.dashboard_refresh_export(spark, shop, out=out, region="APAC", limit="999")
    panel_rows = collect_tuples(
        Table(spark, f"{out}/panels", file_format="text").read(), "panel", "value"
    )
    documents = {panel: json.loads(text) for panel, text in panel_rows}
    assert len(panel_rows) == len(documents) == 6
    ranking = documents["top_products_by_units"]
    assert ranking["parameters"] == {"region": "APAC", "days": 30, "limit": 100}
    assert ranking["rows"] == []
    expected_row = {
        "bucket_at": "2025-06-30 12:00:00",
        "orders": "1",
        "revenue_eur": "10.00",
    }
    assert documents["orders_timeseries"]["rows"] == [expected_row]


def test_inventory_replay_clamps_at_zero_and_applies_restocks_first(spark, inputs):
    start_ms = to_epoch_millis(NOON)
    stock_by_second = {0: 2, 2: 0, 3: 10, 9: 5}
    sales_by_second = {0: 50, 1: 3, 3: 4, 4: 9}
    stock_changes = [
        make_change(1, start_ms + s * 1000, inventory=n)
        for s, n in stock_by_second.items()
    ]
    inputs.add("product_changes", stock_changes)
    inputs.add(
        "order_changes",
        [order(s, created_at=f"2025-06-30T12:00:0{s}Z") for s in sales_by_second],
    )
    inputs.add(
        "order_item_changes",
        [
            make_order_item_change(s, order_id=s, quantity=n)
            for s, n in sales_by_second.items()
        ],
    )
    assert_rows(jobs.inventory_replay(spark, inputs.folder), [(1, 2, 10, 16, 4, 0, 5)])


def test_price_history_ignores_duplicates_and_unchanged_prices(spark, inputs):
    prices = [(1, "0"), (2, "8.00"), (3, "8"), (4, "oops"), (5, "7.99"), (2, "8.00")]
    inputs.add(
        "product_changes",
        [make_change(1, ts_ms, "u", price=price) for ts_ms, price in prices],
    )
    history_df = jobs.price_history(spark, inputs.folder)
    expected = [(1, 0, None), (2, 8, None), (3, Decimal("7.99"), Decimal("-0.0013"))]
    assert_rows(history_df, expected, "step_no", "price", "change_ratio")


def test_region_mismatches_use_customer_version_as_of_order_time(spark, inputs):
    noon_ms = to_epoch_millis(NOON)
    region_changes = [
        (noon_ms - 10**9, "AMER"),
        (noon_ms, "APAC"),
        (noon_ms + 1, "EMEA-WEST"),
    ]
    inputs.add(
        "customer_changes",
        [make_change(1, ts_ms, "u", region=region) for ts_ms, region in region_changes],
    )
    order_before_history = order(4, created_at="2020-01-01T00:00:00Z")
    order_before_update = order(
        3, region=None, created_at="2025-06-30T11:59:59.999999Z"
    )
    inputs.add(
        "order_changes",
        [order(1), order(2, region="APAC"), order_before_update, order_before_history],
    )
    expected = [(1, "APAC", "EMEA-WEST"), (3, "AMER", "EMEA-WEST")]
    result_df = jobs.order_region_mismatches(spark, inputs.folder)
    assert_rows(result_df, expected, "order_id", "region_then", "region_now")


def test_customer_insert_if_absent_is_idempotent(spark, inputs, out):
    events = [
        ("r", "a@x.test"),
        ("r", "a@x.test"),
        ("c", "a@x.test"),
        ("c", "A@x.test"),
    ]
    events += [("c", "A@x.test"), ("c", None)]
    changes = [
        make_change(n, 1, op, email=email) for n, (op, email) in enumerate(events)
    ]
    inputs.add("customer_changes", changes)
    for _ in range(2):
        customers_df = jobs.customer_insert_if_absent(spark, inputs.folder, out=out)
        assert_rows(customers_df, [(0, False), (1, False), (3, True)], "id", "inserted")
    assert_rows(Table(spark, f"{out}/customers_without_email").read(), [(5,)], "id")


def live_orders(size: str) -> list[dict]:
    orders = run_sql(equivalent_sql("newest_orders"), get_dataset_dir(size)).to_pylist()
    return [row for row in orders if not row["deleted"]]
