"""Tests for BI ingestion on a handwritten crawl. The users and failed responses are synthetic."""

import pytest

from storeline.bi import jobs
from storeline.governance.jobs import chart_term_exposure
from storeline.sources.table import Table
from tests.rows import (
    make_aspect_proposal,
    make_db_object,
    make_lineage_proposal,
    make_response,
    make_dataset_urn,
)
from tests.support import Inputs, assert_rows, collect_tuples

SALES = "urn:li:chart:(bi,sales)"
BOARD = "urn:li:dashboard:(bi,board)"


def make_crawl_responses(crawl_no: int, exclude_key: str = "") -> list[dict]:
    def make_field_definitions(**fields: str | None) -> dict:
        return {
            name: {"name": f"{name}_column", "sql": sql} for name, sql in fields.items()
        }

    tables = {
        "orders": {
            "schema": "dw",
            "dimensions": make_field_definitions(
                id="${TABLE}.id", plain=None, items_id="${TABLE}.wrong"
            ),
            "metrics": make_field_definitions(
                rows="count(*)", net='${ TABLE } . "größe" - ${TABLE}.`id`'
            ),
        },
        "orders_items": {
            "schema": "",
            "dimensions": make_field_definitions(id="${TABLE}.item"),
        },
    }
    query = {
        "exploreName": "",
        "dimensions": [
            "orders_id",
            None,
            "orders_items_id",
            "orders_plain",
            "orders_unknown",
        ],
        "metrics": ["orders_rows", "orders_net"],
    }
    editor = {"userUuid": "u1", "firstName": "", "lastName": "Example", "email": ""}
    sales_chart = {
        "name": "Sales",
        "spaceUuid": "team",
        "chartKind": "pie",
        "updatedByUser": editor,
    }
    charts = [
        {"uuid": "sales", "name": "Sales", "spaceUuid": "team", "chartType": "treemap"},
        {"uuid": "sales", "name": "a draft listed second"},
        {"uuid": "wip", "name": "Q3 DRAFT"},
        {"uuid": "secret", "spaceUuid": "mine"},
        {"uuid": "loose", "spaceUuid": ""},
        {"uuid": "broken"},
        None,
    ]
    tile_specs = [
        ("markdown", "loose"),
        ("saved_chart", "sales"),
        ("saved_chart", "gone"),
    ] * 2
    tiles = [
        {"type": tile_type, "properties": {"savedChartUuid": uuid}}
        for tile_type, uuid in tile_specs
    ]
    responses = [
        (
            "project",
            "p",
            {"organizationUuid": "org", "warehouseConnection": {"type": "trino"}},
        ),
        (
            "spaces",
            "p",
            [{"uuid": "team", "name": "Team"}, {"uuid": "mine", "name": "Private"}],
        ),
        ("charts", "p", charts),
        ("dashboards", "p", [{"uuid": "board", "spaceUuid": "team"}]),
        (
            "chart",
            "sales",
            {**sales_chart, "tableName": "orders", "metricQuery": query},
        ),
        ("chart", "secret", {}),
        ("chart", "loose", {"name": "Loose", "spaceUuid": "mine", "tableName": "lost"}),
        ("chart", "broken", {"name": "fetched once, then failed"}),
        ("dashboard", "board", {"name": "Board", "tiles": tiles}),
        ("explore", "orders", {"tables": tables}),
    ]
    sandbox_project = {
        "name": "Sandbox 1",
        "organizationUuid": "org",
        "warehouseConnection": {"type": "abacus"},
    }
    return [
        *[
            make_response(*response, crawl=crawl_no)
            for response in responses
            if response[1] != exclude_key
        ],
        make_response("chart", "broken", None, crawl=crawl_no, http_status=503),
        make_response("project", "q", sandbox_project, project="q", crawl=crawl_no),
    ]


@pytest.fixture(scope="module")
def crawled(spark, tmp_path_factory) -> str:
    return (
        Inputs(tmp_path_factory.mktemp("bi"))
        .add("bi_responses", make_crawl_responses(1))
        .folder
    )


def test_only_the_latest_response_is_validated(spark, inputs, out):
    cases = {
        "no_response": {"http_status": None},
        "unauthorized": {"http_status": 401},
        "http_error": {"http_status": 400},
        "not_json": {"body": '{"status":"ok"} trailing'},
        "not_ok": {"body": '["ok"]'},
        "ok": {},
    }
    for verdict, overrides in cases.items():
        attempts = [
            make_response("charts", verdict, []),
            make_response("charts", verdict, [1, None], **overrides),
        ]
        inputs.add("bi_responses", attempts)
    result = jobs.bi_response_validation(spark, inputs.folder, out=out)
    expected = [
        (verdict, verdict, 2, 2 if verdict == "ok" else None) for verdict in cases
    ]
    assert_rows(result, expected, "object_key", "verdict", "attempts", "result_count")
    rejected = dict(
        collect_tuples(
            Table(spark, f"{out}/rejected_responses").read(), "verdict", "body"
        )
    )
    assert len(rejected) == 5 and rejected["not_ok"] == '["ok"]'


def test_fields_resolve_by_longest_table_prefix_in_first_use_order(spark, crawled):
    orders_urn = make_dataset_urn("dw.orders", "trino")
    items_urn = make_dataset_urn("default.orders_items", "trino")
    columns = [
        (orders_urn, "id"),
        (items_urn, "item"),
        (orders_urn, "plain_column"),
        (orders_urn, "größe"),
    ]
    expected = [(position, *column) for position, column in enumerate(columns, 1)]
    edges = jobs.bi_chart_column_edges(spark, crawled)
    assert_rows(edges, expected, "position", "dataset_urn", "column_name")


def test_chart_exposes_glossary_terms_inherited_by_its_columns(spark, inputs):
    pii_proposal = make_aspect_proposal(
        "raw", "editableSchemaMetadata", fields=[{"name": "key", "terms": ["PII"]}]
    )
    field_lineage = {
        "id": ("IDENTITY", "raw", "key"),
        "größe": ("TRANSFORM", "raw", "key"),
    }
    inputs.add(
        "aspect_proposals",
        [pii_proposal, make_lineage_proposal("dw.orders", **field_lineage)],
    )
    inputs.add("bi_responses", make_crawl_responses(1))
    exposure = chart_term_exposure(spark, inputs.folder, platform="clickhouse")
    assert_rows(
        exposure,
        [
            (
                "p",
                "sales",
                make_dataset_urn("dw.orders"),
                "id",
                "PII",
                True,
                make_dataset_urn("raw"),
                "key",
            )
        ],
    )


def test_source_column_impact_follows_feed_and_catalog_lineage_to_charts(spark, inputs):
    table = make_db_object("shop.sales", "key unused", platform="postgres", feed="cdc")
    field_lineage = {
        "id": ("IDENTITY", "shop.sales", "key"),
        "größe": ("TRANSFORM", "dw.orders", "id"),
    }
    inputs.add("db_objects", [table]).add(
        "aspect_proposals", [make_lineage_proposal("dw.orders", **field_lineage)]
    )
    data_dir = inputs.add("bi_responses", make_crawl_responses(1)).folder
    impact = jobs.source_column_impact(spark, data_dir, platform="clickhouse")
    expected = [
        ("key", "p", "sales", 5, 2, ["board"]),
        ("unused", None, None, None, 0, []),
    ]
    assert_rows(impact, [("shop", "sales", *row) for row in expected])


def test_dashboard_reports_tile_count_and_upstream_datasets(spark, inputs):
    inputs.add("bi_responses", make_crawl_responses(1)).add(
        "aspect_proposals", [make_lineage_proposal("dw.orders", "raw")]
    )
    dashboards = jobs.bi_dashboard_nodes(spark, inputs.folder)
    assert_rows(
        dashboards,
        [("Board", "", 6, None)],
        "name",
        "description",
        "tile_count",
        "owner_urn",
    )
    sources = jobs.dashboard_source_datasets(
        spark, inputs.folder, platform="clickhouse"
    )
    expected = [
        ("dw.orders", 0, False),
        ("default.orders_items", 0, True),
        ("raw", 1, True),
    ]
    assert_rows(
        sources,
        [
            ("p", "board", make_dataset_urn(name), hops, 1, is_root)
            for name, hops, is_root in expected
        ],
    )


def test_dataset_names_can_be_overridden(spark, crawled):
    overrides = {
        "platform": "eu",
        "schema": "s",
        "platform_instance": "i",
        "environment": "DEV",
    }
    edges = jobs.bi_chart_dataset_edges(spark, crawled, **overrides).filter(
        "NOT from_explore"
    )
    expected = [("loose", "urn:li:dataset:(urn:li:dataPlatform:eu,i.s.lost,DEV)")]
    assert_rows(edges, expected, "chart_uuid", "dataset_urn")


def test_chart_type_comes_from_listing_and_owner_falls_back_to_user_id(spark, crawled):
    sales_chart = jobs.bi_chart_nodes(spark, crawled).filter("chart_uuid = 'sales'")
    expected = [("TABLE", "urn:li:corpuser:u1", "Example")]
    assert_rows(sales_chart, expected, "chart_type", "owner_urn", "owner_name")


def test_organization_and_platform_override(spark, crawled):
    columns = ("container_id", "parent_id", "platform", "platform_fallback")
    default_tree = jobs.bi_container_tree(spark, crawled).filter("subtype != 'Folder'")
    assert_rows(
        default_tree, [("p", None, "trino", False), ("q", None, "bi", True)], *columns
    )
    tree = jobs.bi_container_tree(
        spark, crawled, include_organization=True, platform="eu"
    )
    expected = [
        ("org", None, None, None),
        ("p", "org", "eu", False),
        ("q", "org", "eu", False),
    ]
    assert_rows(tree.filter("subtype != 'Folder'"), expected, *columns)
