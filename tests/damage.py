"""Generate a corrupted copy of the fixture tables for the tests.

Values are nulled, emptied, swapped between rows or replaced with edge cases. This includes values
nested in lists and JSON strings; JSON values may also change type. Rows are duplicated and
shuffled. Only the constraints that each input guarantees are preserved.
"""

import json
import random
from collections.abc import Sequence
from pathlib import Path

from storeline.sources.schemas import SCHEMAS, STORE_TABLES
from tests.support import Inputs, read_fixture_table

# Key columns and additional non-nullable columns for each input table.
IDENTITY = {
    **{table.feed: "log_offset" for table in STORE_TABLES},
    "campaigns": "id name",
    "topic_records": "log_offset",
    "connectors": "connector_name",
    "db_objects": "platform schema_name table_name fields",
    "aspect_proposals": "proposal_id",
    "feed_proposals": "proposal_id",
    "model_nodes": "node_id",
    "mart_nodes": "node_id",
    "glossary_entries": "entry_id",
    "bi_responses": "response_id endpoint project_uuid object_key",
}
NON_NULL_COLUMNS = {
    **{table.feed: "id __op __source_ts_ms __deleted" for table in STORE_TABLES},
    "campaigns": """region channel start_date end_date discount_pct budget_eur target_revenue_eur
        status created_at updated_at""",
    "topic_records": "topic received_at",
    "db_objects": "engine",
    "aspect_proposals": "entity_urn aspect",
    "feed_proposals": "entity_urn aspect",
    "model_nodes": "resource_type name",
    "mart_nodes": "resource_type name",
    "glossary_entries": "kind name",
    "bi_responses": "crawl_no fetched_at",
}
TABLES_ALLOWING_DUPLICATES = [
    *[table.feed for table in STORE_TABLES],
    "topic_records",
    "aspect_proposals",
]
JSON_COLUMNS = ("record_value", "body")

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a.b",
    "a,b)",
    "'`\"\\",
    "${x}%s{0}",
    "Äß\n𝒳",
    "FALSE",
    "EMEA",
    "-",
]
EDGE_CASE_AMOUNTS = [
    "-0",
    "007.5",
    "1.",
    "1.234",
    "1e3",
    "+1",
    "99999999.99",
    "100000000",
    "١٢",
    "5\n",
]
EDGE_CASE_TIMESTAMPS = [
    "2025-06-30 14:59:59.9-01:30",
    "2025-06-30T14:55:00Z",
    "2025-02-30T00:00:00Z",
    "2025-06-30",
    "1751295599",
    "1969-12-31T23:59:59.999999Z",
    "1500-03-01T00:00:00Z",
    "9000-01-01 00:00:00",
]
EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(["total", "price", "unit_price"], EDGE_CASE_AMOUNTS),
    **dict.fromkeys(["created_at", "updated_at", "updatedAt"], EDGE_CASE_TIMESTAMPS),
}
EDGE_CASE_INTEGERS = [0, -1, 1, 2**31 - 1, -(2**31)]
EDGE_CASE_JSON = [5, 1.5, True, "x", [1], {"a": 1}]


def write_corrupted_tables(folder: Path, seed: int = 0, rate: float = 0.04) -> str:
    """Write a copy of the fixture tables with about ``rate`` of all values corrupted."""
    rng = random.Random(seed)

    def corrupt_value(
        value, name: str, probability: float, invalid_values: Sequence = (None,)
    ):
        if rng.random() < probability:
            edge_cases = {
                str: EDGE_CASES_BY_COLUMN.get(name, EDGE_CASE_STRINGS),
                int: EDGE_CASE_INTEGERS,
                list: [[]],
            }
            return rng.choice(
                rng.choice(
                    [[None], edge_cases.get(type(value), [None]), invalid_values]
                )
            )
        if isinstance(value, list):
            duplicates = value[:1] if rng.random() < probability else []
            return [
                corrupt_value(item, name, probability, invalid_values)
                for item in value + duplicates
            ]
        if isinstance(value, dict):
            retained_keys = [key for key in value if rng.random() > probability / 2]
            return {
                key: corrupt_value(value[key], key, probability, invalid_values)
                for key in retained_keys
            }
        return value

    def corrupt_json(text: str | None) -> str | None:
        try:
            return json.dumps(
                corrupt_value(json.loads(text), "", rate / 2, EDGE_CASE_JSON)
            )
        except (TypeError, ValueError):
            return text

    def corrupt_row(row: dict, other_row: dict, table: str) -> dict:
        row = dict(row)
        for name in [name for name in row if name not in IDENTITY[table].split()]:
            if rng.random() < rate:
                row[name] = other_row[name]
            elif name in JSON_COLUMNS:
                row[name] = corrupt_json(row[name])
            elif name not in NON_NULL_COLUMNS.get(table, "").split():
                row[name] = corrupt_value(row[name], name, rate)
        return row

    inputs = Inputs(folder)
    for table in SCHEMAS:
        key_columns = IDENTITY[table].split()
        fixture_rows = read_fixture_table(table).to_pylist()
        unique_rows = list(
            {
                repr([row[name] for name in key_columns]): row for row in fixture_rows
            }.values()
        )
        rows = [corrupt_row(row, rng.choice(unique_rows), table) for row in unique_rows]
        rows += (
            rng.sample(rows, len(rows) // 10)
            if table in TABLES_ALLOWING_DUPLICATES
            else []
        )
        inputs.add(table, rng.sample(rows, len(rows)))
    return inputs.folder
