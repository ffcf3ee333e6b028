"""Tests for Kafka record parsing, schemas and replication. Malformed records are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from storeline.operators import joins
from storeline.sources.files import create_literal_df
from storeline.sources.kafka import to_topic_records
from storeline.sources.schemas import ORDERS
from storeline.sources.table import Table
from storeline.streaming import jobs as streaming
from storeline.streaming.replication import column_name
from storeline.streaming.runner import TriggerConfig
from storeline.streaming.validation import passed_table, quarantine_table
from storeline.topics import jobs, schemas
from storeline.topics.records import parse_flat_changes
from tests.rows import (
    DEFAULT_TIMESTAMP,
    encode_cents,
    make_envelope,
    order,
    make_raw_record,
    make_record,
    make_shop_change,
    make_struct_schema,
)
from tests.support import assert_matches_sql, assert_rows, collect_tuples

MICROS_PER_DAY = 86_400_000_000


def wrap_with_schema(schema: object, payload: object = 1) -> dict:
    return {"schema": schema, "payload": payload}


def test_validation_classifies_each_record_once_and_preserves_raw_value(
    spark, inputs, out
):
    row_image = {"id": 1}
    values_by_kind = {
        "change": [
            make_envelope(row_image),
            make_envelope({}, "d"),
            wrap_with_schema(None, make_envelope(row_image, "u")),
        ],
        "tombstone": [None, wrap_with_schema({}, None)],
        "plain": [
            7,
            "text",
            [],
            {"payload": make_envelope(row_image)},
            {"after": row_image, "op": "c"},
        ],
        "bad_envelope": [
            make_envelope(row_image, "x"),
            make_envelope(None),
            make_envelope([1]),
            make_envelope(row_image, at="1"),
            make_envelope(row_image, at=1.5),
            dict.fromkeys(["before", "after", "source", "op"]),
        ],
    }
    cases = [
        (json.dumps(value), kind)
        for kind in values_by_kind
        for value in values_by_kind[kind]
    ]
    cases += [
        (text, "malformed")
        for text in ("", json.dumps(make_envelope(row_image))[:-1], "{} {}")
    ]
    cases.append((None, "tombstone"))
    inputs.add("topic_records", [make_raw_record("t", text) for text, _ in cases])
    summary_df = streaming.record_validation(spark, inputs.folder, out=out)
    assert_matches_sql(summary_df, "record_validation", inputs.folder)
    invalid_cases = [row for row in cases if row[1] in ("malformed", "bad_envelope")]
    assert_rows(
        quarantine_table(spark, out).read(), invalid_cases, "record_value", "kind"
    )
    assert_rows(
        passed_table(spark, out).read(),
        set(cases) - set(invalid_cases),
        "record_value",
        "kind",
    )


def test_classified_records_are_read_from_compressed_temp_files(
    spark, inputs, out, monkeypatch
):
    raw_values = [
        json.dumps(wrap_with_schema({"doc": "same " * 2000}, n)) for n in range(300)
    ]
    inputs.add("topic_records", [make_raw_record("t", text) for text in raw_values])
    original_append = Table.append
    input_file_sizes = []

    def spy_append(table, df, batch_id):
        paths = [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]
        input_file_sizes.append({path: path.stat().st_size for path in paths})
        original_append(table, df, batch_id)

    monkeypatch.setattr(Table, "append", spy_append)
    summary_df = streaming.record_validation(spark, inputs.folder, out=out)
    assert_rows(summary_df, [("plain", 300)], "kind", "records")
    passed_input_sizes, quarantine_input_sizes = input_file_sizes
    assert passed_input_sizes == quarantine_input_sizes
    assert 0 < sum(passed_input_sizes.values()) < sum(map(len, raw_values)) / 5
    assert not any(path.exists() for path in passed_input_sizes)


def test_undecodable_fields_are_null(spark, inputs):
    valid_change = make_shop_change(
        "orders",
        order_id=1,
        total_amount=encode_cents(-250),
        created_at=MICROS_PER_DAY,
        gift=True,
    )
    invalid_change = make_shop_change(
        "orders", "d", order_id=2**63, total_amount=1234, created_at=2**62, gift=1
    )
    inputs.add(
        "topic_records",
        [
            valid_change,
            valid_change,
            invalid_change,
            make_shop_change("orders_old", order_id=3),
        ],
    )
    expected = [
        (1, Decimal("-2.50"), datetime(1970, 1, 2), True, "false"),
        (*[None] * 4, "true"),
    ]
    columns = ("order_id", "total_amount", "created_at", "gift", "__deleted")
    assert_rows(jobs.envelope_unwrap(spark, inputs.folder), expected, *columns)


def test_derived_views_count_each_order_once(spark, inputs):
    changes = [
        make_shop_change("users", user_id=1, country="FI"),
        make_shop_change("users", user_id=2, country="FI"),
        make_shop_change("users", "d", 5, user_id=3),
        make_shop_change("users", "u", 4, user_id=3),
        make_shop_change("products", product_id=1, category="Toys"),
        make_shop_change("products", product_id=2, category="Books"),
        make_shop_change(
            "orders", order_id=1, user_id=1, total_amount=encode_cents(1001)
        ),
        make_shop_change("orders", order_id=2, user_id=1),
        make_shop_change(
            "orders", order_id=3, user_id=3, total_amount=encode_cents(999)
        ),
        make_shop_change(
            "order_items", item_id=1, order_id=1, product_id=1, quantity=2
        ),
        make_shop_change(
            "order_items", item_id=2, order_id=1, product_id=2, quantity=2
        ),
        make_shop_change(
            "shipments",
            shipment_id=1,
            order_id=1,
            shipped_at=MICROS_PER_DAY - 1,
            delivered_at=MICROS_PER_DAY,
        ),
        make_shop_change("shipments", shipment_id=2, order_id=1, shipped_at=0),
    ]
    input_dir = inputs.add("topic_records", changes).folder
    total_spent = Decimal("10.01")
    avg_order_value = Decimal("5.01")
    columns = (
        "user_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "total_items",
    )
    expected = [(1, 2, total_spent, avg_order_value, 4), (2, 0, 0, None, 0)]
    assert_rows(jobs.customer_360(spark, input_dir), expected, *columns)
    expected_kpis = (2, total_spent, avg_order_value, "Books", 1, Decimal("0.25"))
    assert_rows(jobs.executive_dashboard(spark, input_dir), [expected_kpis])


def test_extracts_first_schema_and_tracks_schema_evolution(spark, inputs):
    row_schema = make_struct_schema(id="int32", price="bytes", odd="Int8")
    row_schema["fields"][1]["name"] = "org.apache.kafka.connect.data.Decimal"
    row_schema["fields"].insert(1, None)
    envelope_schema = {
        "type": "struct",
        "fields": [{"field": "before"}, {"field": "after", **row_schema}],
    }
    base_json = json.dumps(wrap_with_schema(make_struct_schema(ignored="int8")))
    records = [
        make_raw_record("t", base_json[:-1]),
        make_raw_record("t", base_json + "}"),
        make_raw_record("t", base_json.replace(": 1}", ": tru}")),
        make_raw_record("t", base_json.replace('"', "'")),
        make_record("t", {"schema": make_struct_schema(ignored="int8")}),
        make_record("t", wrap_with_schema(None)),
        make_record("t", wrap_with_schema(envelope_schema, None)),
        make_record("t", wrap_with_schema(make_struct_schema(id="int64", ID="string"))),
        make_record("single", wrap_with_schema({"type": "double"})),
        make_record("empty", wrap_with_schema(make_struct_schema())),
    ]
    input_dir = inputs.add("topic_records", records + records).folder
    expected_fields = [
        ("t", 1, "id", "INT32"),
        ("t", 2, "price", "DECIMAL"),
        ("t", 3, "odd", "UNKNOWN"),
    ]
    expected_fields.append(("single", 1, "value", "FLOAT64"))
    assert_rows(jobs.topic_schema_fields(spark, input_dir), expected_fields)
    expected_evolution = [
        ("id", "int32", 2, False, False),
        ("price", "bytes", 1, False, True),
        ("odd", "Int8", 1, False, True),
        ("ID", "string", 1, True, False),
    ]
    columns = ("field", "wire_type", "records", "added_later", "missing_now")
    assert_rows(
        jobs.sink_schema_evolution(spark, input_dir), expected_evolution, *columns
    )


@pytest.mark.parametrize("most_keys", [0, 100])
def test_finds_schemas_beyond_probe_limit_in_large_input(
    spark, inputs, monkeypatch, most_keys
):
    monkeypatch.setattr(schemas, "has_few_splits", lambda df: False)
    monkeypatch.setattr(schemas, "PROBED_RECORDS", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_keys)
    first, second = (
        wrap_with_schema(make_struct_schema(**{name: "int8"}))
        for name in ("first", "second")
    )
    values_by_topic = {
        f"after_{n}": [7] * n + [first, second] for n in (0, 1, 2, 9)
    } | {"never": [7] * 9}
    records = [
        make_record(topic, value)
        for topic in values_by_topic
        for value in values_by_topic[topic]
    ]
    fields_df = jobs.topic_schema_fields(
        spark, inputs.add("topic_records", records[::-1] * 2).folder
    )
    assert_rows(
        fields_df,
        [(topic, "first") for topic in values_by_topic.keys() - {"never"}],
        "topic",
        "field",
    )


def test_new_columns_propagate_to_warehouse(spark, inputs, out):
    inputs.add("topic_records", [make_shop_change("orders", order_id=1, coupon=None)])
    streaming.two_stage_replication(spark, inputs.folder, out=out)
    warehouse_table = Table(spark, f"{out}/warehouse/tables/orders")
    assert "gift" not in warehouse_table.read().columns
    extra_fields = {
        "gift": True,
        "coupon": 5,
        "created_at": "soon",
        "STATUS": "x",
        "a.b": 1,
    }
    truncated_record = make_raw_record("ecommerce.public.orders", '{"before":')
    inputs.add(
        "topic_records",
        [make_shop_change("orders", order_id=2, **extra_fields), truncated_record],
    )
    streaming.two_stage_replication(spark, inputs.folder, out=out)
    expected = [(1, *[None] * 5), (2, True, "5", '"x"', "1", '{"created_at":"soon"}')]
    new_column_exprs = [
        f"to_json(`{column_name(field)}`)" for field in ("coupon", "STATUS", "a.b")
    ]
    assert_rows(
        warehouse_table.read().selectExpr(
            "order_id", "gift", *new_column_exprs, "_undecoded"
        ),
        expected,
    )
    quarantined_df = quarantine_table(spark, f"{out}/analytics_staging").read()
    assert_rows(quarantined_df, [("malformed",)], "kind")


def test_routes_custom_topics_by_regex(spark, inputs, out):
    topics = ["crm.eu.leads", "crm.us.leads"]
    inputs.add(
        "topic_records",
        [make_record(topic, make_envelope({"score": 1.5})) for topic in topics],
    )
    routing = {
        "topics": topics,
        "pattern": r"crm\.\w+\.(\w+)",
        "replacement": r"all_\1",
    }
    streaming.staging_sink_replication(spark, inputs.folder, out=out, **routing)
    leads_df = Table(spark, f"{out}/tables/all_leads").read()
    assert_rows(leads_df.selectExpr("double(score)"), [(1.5,), (1.5,)])


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_replicates_all_fields_regardless_of_batch_size(
    spark, inputs, out, files_per_batch
):
    edge_case_names = [
        "n" * 200,
        "a-b c",
        "__op",
        "Tax",
        "TAX",
        "",
        "`",
        "_log_offset",
        "${x}",
    ]
    row_images = [
        {"tax": 5, **{f"m{n}": n for n in range(1001)}},
        {"tax": 5.5},
        {"tax": "x"},
    ]
    row_images[1] |= {name: [index] for index, name in enumerate(edge_case_names)}
    for order_id, row_image in enumerate(row_images):
        inputs.add(
            "topic_records",
            [make_shop_change("orders", order_id=order_id, **row_image)],
        )
    options = {
        "topics": ["ecommerce.public.orders"],
        "pace": TriggerConfig(max_files=files_per_batch),
    }
    streaming.staging_sink_replication(spark, inputs.folder, out=out, **options)
    replicated_df = Table(spark, f"{out}/tables/orders").read().orderBy("order_id")
    json_df = replicated_df.drop(
        "order_id", "_log_offset", "_filled_columns"
    ).selectExpr("to_json(struct(*))")
    expected = [
        {column_name(name): value for name, value in row_image.items()}
        for row_image in row_images
    ]
    assert [json.loads(row_json) for (row_json,) in collect_tuples(json_df)] == expected
    assert {"n" * 200, "a-b c", "__op"} <= set(replicated_df.columns)


def test_json_with_trailing_content_is_malformed(spark, inputs):
    # Deliberately corrupt a valid record by appending trailing content.
    valid_json = json.dumps(
        wrap_with_schema(make_struct_schema(a="int8"), make_envelope({"order_id": 1}))
    )
    suffixes = [',"x":1', ",1", ",{}", "}", "]", '],"x":[{}', ',{}],"x":[{}', " x"]
    inputs.add(
        "topic_records",
        [
            make_raw_record("ecommerce.public.orders", valid_json + suffix)
            for suffix in suffixes
        ],
    )
    summary_df = streaming.record_validation(spark, inputs.folder)
    assert_rows(summary_df, [("malformed", len(suffixes))], "kind", "records")
    for job in (
        jobs.envelope_unwrap,
        jobs.topic_schema_fields,
        jobs.sink_schema_evolution,
    ):
        assert job(spark, inputs.folder).isEmpty()


def test_parses_kafka_messages_into_change_rows(spark):
    payload = {
        name: value for name, value in order(7, 5).items() if name != "log_offset"
    }
    raw_values = [
        json.dumps(payload),
        json.dumps(wrap_with_schema({}, payload)),
        json.dumps({"id": 8}),
        "{",
        None,
    ]
    messages_df = create_literal_df(
        spark,
        [
            (None, text and text.encode(), "t", n % 2, n // 2, DEFAULT_TIMESTAMP)
            for n, text in enumerate(raw_values)
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    changes_df = parse_flat_changes(to_topic_records(messages_df), ORDERS)
    assert (
        changes_df.dtypes == create_literal_df(spark, [], ORDERS.change_schema).dtypes
    )
    assert_rows(
        changes_df, [(0, 7, "10.00"), (1, 7, "10.00")], "log_offset", "id", "total"
    )
