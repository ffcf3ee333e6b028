"""Decode Kafka records.

A value is *wrapped* if it is an object with ``schema`` and ``payload``; otherwise it is itself the
payload. A payload with ``before``, ``after``, ``source`` and ``op`` is a change *envelope*.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeline.functions.documents import (
    IS_VALID_JSON,
    has_json_field,
    cast_if_json_type,
    get_json_field,
    with_columns_evaluated_once,
    with_parsed_json,
    with_json_fields,
)
from storeline.functions.money import decode_cents
from storeline.functions.text import quote_sql_literal
from storeline.session import repartition_for_parallelism
from storeline.sources.schemas import StoreTable

# Snapshot read, create, update and delete.
OPERATIONS = ("r", "c", "u", "d")
BAD_KINDS = ("malformed", "bad_envelope")

_IS_WRAPPED = f"({IS_VALID_JSON} AND {has_json_field('.payload')} AND {has_json_field('.schema')})"
_ENVELOPE = "struct<before: variant, after: variant, source: variant, op: variant>"
# Valid timestamp range (years 1 to 9999) in epoch microseconds.
_FIRST_MICROS = -62_135_596_800_000_000
_LAST_MICROS = 253_402_300_799_999_999


def with_payload(records: DataFrame) -> DataFrame:
    """Add the ``wrapped`` and ``payload`` columns. The payload is null unless the value is valid JSON.

    The schema makes up most of a typical record, so the fast path skips it. A record is fully parsed
    only if it isn't an object containing a schema object and a payload.
    """
    is_fast_path = "(members.schema IS NOT NULL AND members.payload IS NOT NULL)"
    partially_parsed = with_json_fields(
        records, "record_value", "schema: struct<>, payload: variant"
    )
    payload = f"""CASE
        WHEN {is_fast_path} THEN members.payload
        WHEN {_IS_WRAPPED} THEN {get_json_field(".payload")}
        WHEN {IS_VALID_JSON} THEN {get_json_field("")}
    END"""
    parsed = with_parsed_json(
        partially_parsed, f"IF({is_fast_path}, NULL, record_value)"
    )
    unwrapped = with_columns_evaluated_once(
        parsed, wrapped=f"{is_fast_path} OR {_IS_WRAPPED}", payload=payload
    )
    return unwrapped.drop("members", "document")


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``kind`` and ``wrapped`` to each record, plus ``op``, ``version_ms`` and ``image`` for changes.

    The kinds are ``tombstone`` (a null value or payload), ``malformed`` (invalid JSON), ``change``,
    ``bad_envelope`` (unknown operation, no commit time or no row image) and ``plain``. ``image``
    is the after image, or the before image for a delete, as a map of JSON values.
    """
    op = "try_cast(envelope.op AS string)"
    unwrapped = with_columns_evaluated_once(
        with_columns_evaluated_once(
            with_payload(repartition_for_parallelism(records, "log_offset")),
            envelope=f"try_cast(payload AS {_ENVELOPE})",
        ),
        op=op,
        version_ms=cast_if_json_type(
            "try_variant_get(envelope.source, '$.ts_ms')", "BIGINT", "bigint"
        ),
        image=f"try_cast(IF({op} = 'd', envelope.before, envelope.after) AS map<string, variant>)",
    )
    kind = F.expr(f"""CASE
            WHEN record_value IS NULL OR is_variant_null(payload) THEN 'tombstone'
            WHEN payload IS NULL THEN 'malformed'
            WHEN envelope.before IS NULL OR envelope.after IS NULL THEN 'plain'
            WHEN envelope.source IS NULL OR envelope.op IS NULL THEN 'plain'
            WHEN op IN {OPERATIONS} AND version_ms IS NOT NULL AND image IS NOT NULL THEN 'change'
            ELSE 'bad_envelope'
        END""")
    return unwrapped.withColumn("kind", kind).drop("payload", "envelope")


def extract_changes(records: DataFrame, *topics: str) -> DataFrame:
    """Return the valid changes for the given topics. Other topics are filtered out before parsing."""
    return classify_records(records.filter(F.col("topic").isin(*topics))).filter(
        "kind = 'change'"
    )


def decode_value(value: str, data_type: str) -> Column:
    """Decode a JSON value to ``data_type``, returning null if it is missing, invalid or out of range.

    Monetary amounts are encoded as base64 cents and timestamps as epoch microseconds.
    """
    if data_type.startswith("decimal"):
        return decode_cents(cast_if_json_type(value, "STRING", "string"), data_type)
    if data_type == "timestamp":
        micros = cast_if_json_type(value, "BIGINT", "bigint")
        in_range = f"{micros} >= {_FIRST_MICROS} AND {micros} <= {_LAST_MICROS}"
        return F.expr(f"IF({in_range}, timestamp_micros({micros}), NULL)")
    if json_type := {"bigint": "BIGINT", "int": "BIGINT", "boolean": "BOOLEAN"}.get(
        data_type
    ):
        return F.expr(cast_if_json_type(value, json_type, data_type))
    return F.expr(f"try_cast({value} AS {data_type})")


def decode_image_columns(columns: Mapping[str, str]) -> list[Column]:
    """Decode the given fields of a change's ``image`` into typed columns."""
    return [
        decode_value(f"image[{quote_sql_literal(name)}]", data_type).alias(name)
        for name, data_type in columns.items()
    ]


def unwrap_envelopes(
    records: DataFrame, topic: str, columns: Mapping[str, str]
) -> DataFrame:
    """Flatten a topic's changes into typed rows with operation, commit time and delete flag."""
    flattened = extract_changes(records, topic).select(
        "log_offset",
        *decode_image_columns(columns),
        F.expr("op AS __op"),
        F.expr("version_ms AS __source_ts_ms"),
        F.expr("string(op = 'd') AS __deleted"),
    )
    return flattened.distinct()


def parse_flat_changes(records: DataFrame, table: StoreTable) -> DataFrame:
    """Parse a store topic's records, already flattened by the connector, into change rows.

    Only tombstones and the records returned by ``filter_invalid_changes`` are excluded.
    """
    return (
        _with_parsed_change(records, table)
        .filter("usable")
        .select("log_offset", "row.*")
    )


def filter_invalid_changes(records: DataFrame, table: StoreTable) -> DataFrame:
    """Return a store topic's raw records that are invalid JSON or lack the key or CDC metadata."""
    is_tombstone = "record_value IS NULL OR is_variant_null(payload)"
    return (
        _with_parsed_change(records, table)
        .filter(f"NOT (usable OR {is_tombstone})")
        .select(records.columns)
    )


def _with_parsed_change(records: DataFrame, table: StoreTable) -> DataFrame:
    change_schema = StructType.fromDDL(table.change_schema)
    payload_schema = StructType(
        [field for field in change_schema if field.name != "log_offset"]
    )
    decoded = with_columns_evaluated_once(
        with_payload(records),
        row=f"try_cast(payload AS {payload_schema.simpleString()})",
    )
    not_null_checks = [
        f"row.{name} IS NOT NULL"
        for name in ("id", "__op", "__source_ts_ms", "__deleted")
    ]
    return decoded.withColumn("usable", F.expr(" AND ".join(not_null_checks)))
