"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from storeline.plans import jobs
from storeline.topics import jobs as topic_jobs
from tests.rows import make_change, make_order_item_change
from tests.support import get_dataset_dir, get_final_plan


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {column for scan in scans for column in re.findall(r"(\w+)#", scan)}


@pytest.fixture
def eager_to_split(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


def test_deduplicates_versions_before_shuffle_and_prunes_columns(spark):
    plan = get_final_plan(jobs.status_breakdown(spark, get_dataset_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    dedup_columns = {"id", "log_offset", "__source_ts_ms", "__deleted"}
    assert get_scanned_columns(plan) == dedup_columns | {"status", "created_at"}


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.kpi_tiles, 3),
        (jobs.daily_orders_revenue, 2),
        (jobs.lifetime_category_revenue, 2),
    ],
)
def test_charts_scan_only_required_tables(spark, job, tables):
    assert (
        get_final_plan(job(spark, get_dataset_dir("sf0.001"))).count("FileScan")
        == tables
    )


def test_orders_are_shuffled_only_for_deduplication(eager_to_split):
    plan = get_final_plan(
        jobs.daily_orders_revenue(eager_to_split, get_dataset_dir("sf0.001"))
    )
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))
    assert shuffle_keys == ["id", "id", "order_created_date", "order_id"]


def test_topic_filter_is_pushed_down_and_records_are_parsed_once(spark):
    plan = get_final_plan(topic_jobs.envelope_unwrap(spark, get_dataset_dir("sf0.001")))
    assert "EqualTo(topic,ecommerce.public.orders)" in plan
    assert plan.count("parseJson") == 1


def test_skew_join_splits_hot_product_key(eager_to_split, inputs):
    inputs.add(
        "product_changes", [make_change(key, category="Toys") for key in range(300)]
    )
    order_items = [
        make_order_item_change(n, order_id=n, product_id=n % 299 if n % 3 else 0)
        for n in range(30_000)
    ]
    inputs.add("order_item_changes", order_items)
    result_df = jobs.lifetime_category_revenue(eager_to_split, inputs.folder)
    assert "skew=true" in get_final_plan(result_df)
    assert result_df.first().units_sold == 30_000
