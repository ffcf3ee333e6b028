"""Factories for input rows. All names, addresses and texts in the tests are synthetic."""

import base64
import itertools
import json
from datetime import UTC, datetime

NOON = "2025-06-30T12:00:00Z"
AUDIT_STAMP = {"time": 1_751_295_600_000, "actor": "urn:li:corpuser:catalog"}
DEFAULT_TIMESTAMP = datetime(2025, 6, 30, 12, tzinfo=UTC)

_offset_counter = itertools.count(1)


def to_epoch_millis(timestamp: str) -> int:
    return int(datetime.fromisoformat(timestamp).timestamp() * 1000)


def make_change(key: int, at: int = 1, op: str = "c", **values) -> dict:
    """Build a flattened CDC event. Log offsets increase in the order rows are built."""
    metadata = {"__op": op, "__source_ts_ms": at, "__deleted": str(op == "d").lower()}
    return {"log_offset": next(_offset_counter), "id": key, **metadata, **values}


def order(key: int, at: int = 1, op: str = "c", **values) -> dict:
    defaults = {
        "status": "pending",
        "total": "10.00",
        "region": "EMEA-WEST",
        "created_at": NOON,
    }
    return make_change(key, at, op, **{"customer_id": 1, **defaults, **values})


def make_order_item_change(key: int, at: int = 1, op: str = "c", **values) -> dict:
    defaults = {"order_id": 1, "product_id": 1, "quantity": 1, "unit_price": "10.00"}
    return make_change(key, at, op, **{**defaults, **values})


def make_campaign(
    key: int, region: str, start_date: str, end_date: str, budget: int = 100
) -> dict:
    return {
        "id": key,
        "name": f"campaign {key}",
        "region": region,
        "channel": "email",
        "status": "active",
        "start_date": datetime.fromisoformat(start_date).date(),
        "end_date": datetime.fromisoformat(end_date).date(),
        "discount_pct": 5,
        "budget_eur": budget,
        "target_revenue_eur": 1000,
        "created_at": DEFAULT_TIMESTAMP,
        "updated_at": DEFAULT_TIMESTAMP,
    }


def encode_cents(amount: int, num_bytes: int | None = None) -> str:
    """Encode cents in the broker's wire format: a signed big-endian integer in base64."""
    num_bytes = num_bytes or amount.bit_length() // 8 + 1
    return base64.b64encode(amount.to_bytes(num_bytes, "big", signed=True)).decode()


def make_raw_record(topic: str, payload: str | None) -> dict:
    offset = next(_offset_counter)
    return {
        "log_offset": offset,
        "topic": topic,
        "received_at": DEFAULT_TIMESTAMP,
        "record_value": payload,
    }


def make_record(topic: str, value: object) -> dict:
    return make_raw_record(topic, json.dumps(value))


def make_envelope(image: dict | None, op: str = "c", at: object = 1) -> dict:
    before, after = (image, None) if op == "d" else (None, image)
    return {"before": before, "after": after, "source": {"ts_ms": at}, "op": op}


def make_shop_change(table: str, op: str = "c", at: int = 1, **image) -> dict:
    return make_record(f"ecommerce.public.{table}", make_envelope(image, op, at))


def make_struct_schema(**field_types: str) -> dict:
    fields = [
        {"field": name, "type": wire_type} for name, wire_type in field_types.items()
    ]
    return {"type": "struct", "fields": fields}


def make_dataset_urn(name: str, platform: str = "clickhouse") -> str:
    return f"urn:li:dataset:(urn:li:dataPlatform:{platform},{name},PROD)"


def make_aspect_proposal(name: str, aspect_name: str, **payload) -> dict:
    return {
        "proposal_id": next(_offset_counter),
        "entity_urn": make_dataset_urn(name),
        "aspect": aspect_name,
        **payload,
    }


def make_lineage_proposal(
    name: str, *upstreams: str, **fields: tuple[str | None, str, str]
) -> dict:
    """Build a lineage proposal. Each field maps to (operation, source dataset, source field)."""
    edges = [
        {"dataset": make_dataset_urn(upstream), "type": "VIEW"}
        for upstream in upstreams
    ]
    field_lineage = [
        {
            "field": field,
            "operation": operation,
            "sources": [{"dataset": make_dataset_urn(dataset), "field": source_field}],
        }
        for field, (operation, dataset, source_field) in fields.items()
    ]
    return make_aspect_proposal(
        name, "upstreamLineage", upstreams=edges, field_lineage=field_lineage
    )


def make_db_object(name: str, columns: str = "", **values) -> dict:
    schema, table = name.split(".")
    fields = [{"name": column, "type": "bigint"} for column in columns.split()]
    defaults = {"platform": "clickhouse", "engine": "MergeTree", "fields": fields}
    return {"schema_name": schema, "table_name": table, **defaults, **values}


def make_response(
    endpoint: str, key: str, results: object, project="p", crawl=1, **values
) -> dict:
    return {
        "response_id": next(_offset_counter),
        "crawl_no": crawl,
        "endpoint": endpoint,
        "project_uuid": project,
        "object_key": key,
        "fetched_at": DEFAULT_TIMESTAMP,
        "http_status": 200,
        "body": json.dumps({"status": "ok", "results": results}),
        **values,
    }
