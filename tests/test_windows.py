"""Tests that recent-order reports filter change logs before deduplication and remain exact."""

from decimal import Decimal

import pytest

from storeline.plans import jobs
from tests.rows import NOON, make_change, make_order_item_change, order
from tests.support import Inputs, assert_rows, count_shuffled_rows

OLD_TIMESTAMP = "2020-01-01T00:00:00Z"


def add_change_history(inputs, ids: range) -> None:
    inputs.add(
        "order_changes",
        [order(n, customer_id=n, created_at=OLD_TIMESTAMP) for n in ids],
    )
    inputs.add(
        "order_item_changes", [make_order_item_change(n, order_id=n) for n in ids]
    )
    inputs.add("customer_changes", [make_change(n) for n in ids])


def test_reports_handle_orders_and_items_entering_and_leaving_window(spark, inputs):
    entering_orders = [order(1, created_at=OLD_TIMESTAMP), order(1, 2, created_at=NOON)]
    leaving_orders = [
        order(2),
        order(2, 2, created_at=OLD_TIMESTAMP),
        order(3),
        order(3, 2, region="APAC"),
    ]
    entering_items = [
        make_order_item_change(1, order_id=2),
        make_order_item_change(1, 2, order_id=1, quantity=2),
    ]
    leaving_items = [
        make_order_item_change(2, quantity=10),
        make_order_item_change(2, 2, order_id=9),
        make_order_item_change(3, order_id=3, quantity=100),
    ]
    inputs.add("order_changes", entering_orders + leaving_orders).add(
        "order_item_changes", entering_items + leaving_items
    )
    inputs.add("product_changes", [make_change(1, name="Mug")])
    assert_rows(
        jobs.top_products_by_units(spark, inputs.folder),
        [("Mug", None, 2, Decimal(20))],
    )
    regions_df = jobs.regions_summary(spark, inputs.folder)
    assert_rows(regions_df, [("EMEA-WEST", 1), ("APAC", 1)], "region", "orders")


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_products_by_units,
        jobs.regions_summary,
        jobs.live_orders,
        jobs.latest_orders_table,
    ],
)
def test_shuffle_size_does_not_grow_with_history(spark, tmp_path, job):
    def measure_shuffled_rows(old_order_count: int) -> int:
        inputs = Inputs(tmp_path / str(old_order_count))
        recent_ids = range(0, 8000, 16)
        inputs.add("order_changes", map(order, recent_ids)).add(
            "customer_changes", [make_change(1)]
        )
        inputs.add(
            "order_item_changes",
            [make_order_item_change(n, order_id=n) for n in recent_ids],
        )
        add_change_history(
            inputs.add("product_changes", [make_change(1)]),
            range(3, 2 * old_order_count, 2),
        )
        return count_shuffled_rows(spark, lambda: job(spark, inputs.folder).collect())

    assert 0 < measure_shuffled_rows(500) == measure_shuffled_rows(4000)


def test_totals_handle_deletes_and_restores_without_full_shuffle(spark, inputs):
    add_change_history(inputs, range(-3200, 3200))
    deleted_orders = [
        order(-64, 2, "d"),
        order(63, 2, "d"),
        order(63, 2, "d"),
        order(1 << 62, 1, "d"),
    ]
    restored_orders = [
        order(5, 2, "d"),
        order(5, 3),
        order(6, 0, "d"),
        order(7, 2, "d"),
        order(7, 2),
    ]
    inputs.add("order_changes", deleted_orders + restored_orders).add(
        "product_changes", []
    )
    assert_rows(jobs.table_totals(spark, inputs.folder), [(6400, 0, 6398, 6400)])
    assert (
        count_shuffled_rows(
            spark, lambda: jobs.table_totals(spark, inputs.folder).collect()
        )
        < 400
    )
