"""Explicit schemas for all inputs. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class StoreTable:
    """A table in the web store's database and its change data capture (CDC) feed."""

    name: str
    feed: str
    columns: Mapping[str, str]

    @property
    def text_coded(self) -> dict[str, str]:
        """Target types of the decimal and timestamp columns, which are serialized as strings."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type == "timestamp" or data_type.startswith("decimal")
        }

    @property
    def change_schema(self) -> str:
        """Schema of a raw, flattened change record."""
        raw_columns = {**self.columns, **dict.fromkeys(self.text_coded, "string")}
        return _change_schema(
            raw_columns, "__op string, __source_ts_ms bigint, __deleted string"
        )

    @property
    def version_schema(self) -> str:
        """Schema of a typed row version."""
        return _change_schema(
            self.columns, "op string, version_ms bigint, deleted boolean"
        )


def _change_schema(columns: Mapping[str, str], metadata_ddl: str) -> str:
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in columns.items()
    )
    return f"log_offset bigint, id bigint, {columns_ddl}, {metadata_ddl}"


_AUDIT_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}

CUSTOMERS = StoreTable(
    "customers",
    "customer_changes",
    {
        "email": "string",
        "name": "string",
        "region": "string",
        "country": "string",
        **_AUDIT_COLUMNS,
    },
)
PRODUCTS = StoreTable(
    "products",
    "product_changes",
    {
        "sku": "string",
        "name": "string",
        "category": "string",
        "price": "decimal(10,2)",
        "inventory": "int",
        **_AUDIT_COLUMNS,
    },
)
ORDERS = StoreTable(
    "orders",
    "order_changes",
    {
        "customer_id": "bigint",
        "status": "string",
        "total": "decimal(12,2)",
        "region": "string",
        **_AUDIT_COLUMNS,
    },
)
ORDER_ITEMS = StoreTable(
    "order_items",
    "order_item_changes",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
    },
)
STORE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

SCHEMAS = {
    **{table.feed: table.change_schema for table in STORE_TABLES},
    "campaigns": """
        id bigint, name string, region string, country string, channel string,
        start_date date, end_date date, discount_pct decimal(5,2), budget_eur decimal(12,2),
        target_revenue_eur decimal(12,2), status string, description string,
        created_at timestamp, updated_at timestamp""",
    "topic_records": """
        log_offset bigint, topic string, received_at timestamp,
        record_key string, record_value string""",
    "connectors": """
        connector_name string, connector_class string, topics array<string>,
        job_namespace string, bootstrap_servers string,
        source_namespace string, source_prefix string, source_database string,
        sink_namespace string, sink_database string""",
    "db_objects": """
        schema_name string, table_name string, platform string, engine string, feed string,
        description string,
        fields array<struct<name: string, type: string, description: string>>, ddl string""",
    "aspect_proposals": """
        proposal_id bigint, entity_urn string, aspect string, producer string,
        proposed_at timestamp, upstreams array<struct<dataset: string, type: string>>,
        field_lineage array<struct<
            field: string, operation: string,
            sources: array<struct<dataset: string, field: string>>>>,
        fields array<struct<name: string, type: string, description: string, terms: array<string>>>,
        description string, removed boolean""",
    "model_nodes": """
        node_id string, resource_type string, name string, schema_name string,
        database_name string, description string, raw_code string, depends_on array<string>""",
    "glossary_entries": """
        entry_id string, kind string, name string, definition string, parent_id string,
        links array<struct<table_name: string, column_name: string>>""",
    "bi_responses": """
        response_id bigint, crawl_no int, endpoint string, project_uuid string,
        object_key string, fetched_at timestamp, http_status int, body string""",
}
# Later catalog writes and hand-written models reuse the proposal and model node schemas.
SCHEMAS |= {
    "feed_proposals": SCHEMAS["aspect_proposals"],
    "mart_nodes": SCHEMAS["model_nodes"],
}


def get_store_table(name: str) -> StoreTable:
    """Return the store table with the given name."""
    tables_by_name = {table.name: table for table in STORE_TABLES}
    if name not in tables_by_name:
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(tables_by_name)}"
        )
    return tables_by_name[name]
