"""Extract each topic's fields and schema evolution from the schemas embedded in its records.

Records are grouped by schema text first, so only the few distinct schemas are parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.documents import with_columns_evaluated_once, with_json_fields
from storeline.functions.text import compact_array, map_value
from storeline.operators.joins import BYTES_PER_KEY, broadcast_if_small, skew_join
from storeline.operators.keyed import find_new_rows, first_per_key
from storeline.session import has_few_splits, materialize, repartition_for_parallelism

# Catalog labels for the wire format's logical and physical types.
LOGICAL_TYPE_LABELS = {
    "org.apache.kafka.connect.data.Decimal": "DECIMAL",
    "org.apache.kafka.connect.data.Date": "DATE",
    "org.apache.kafka.connect.data.Time": "TIME",
    "org.apache.kafka.connect.data.Timestamp": "TIMESTAMP",
    "io.debezium.data.VariableScaleDecimal": "DECIMAL",
}
PHYSICAL_TYPE_LABELS = {
    "int8": "INT8",
    "int16": "INT16",
    "int32": "INT32",
    "int64": "INT64",
    "float": "FLOAT32",
    "double": "FLOAT64",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "bytes": "BYTES",
    "array": "ARRAY",
    "map": "MAP",
    "struct": "STRUCT",
}

# Number of records per topic to probe for a schema before falling back to a full scan.
PROBED_RECORDS = 64

_CONNECT_FIELD_DDL = "field: string, type: string, name: string"
_CONNECT_SCHEMA_DDL = f"struct<{_CONNECT_FIELD_DDL}, fields: array<struct<{_CONNECT_FIELD_DDL}, fields: array<struct<{_CONNECT_FIELD_DDL}>>>>>"


def first_schemas(records: DataFrame, in_one_pass: bool = False) -> DataFrame:
    """Return the ``fields`` (name and type label) and arrival time of each topic's first schema.

    Envelopes are unwrapped, and a non-struct schema has the single field ``value``. Large inputs
    are scanned several times to reduce parsing, unless ``in_one_pass`` is set.
    """
    if in_one_pass or has_few_splits(records):
        earliest = _with_parsed_schema(
            _get_first_schema_texts(repartition_for_parallelism(records, "log_offset"))
        )
    else:
        earliest = _with_parsed_schema(_probe_first_schema_texts(records))
    non_struct_fields = F.expr(
        "array(struct('value' AS field, schema.type, schema.name))"
    )
    fields = F.when(F.col("schema.type") == "struct", _row_fields()).otherwise(
        non_struct_fields
    )
    labelled_fields = F.transform(
        fields,
        lambda field: F.struct(
            field["field"].alias("name"), _type_label(field).alias("type")
        ),
    )
    return earliest.select("topic", "received_at", labelled_fields.alias("fields"))


def schema_fields(schemas: DataFrame) -> DataFrame:
    """Explode the output of ``first_schemas`` into one row per field."""
    return schemas.select("topic", F.posexplode("fields")).selectExpr(
        "topic", "pos + 1 AS position", "col.name AS field", "col.type AS type_label"
    )


def schema_evolution(records: DataFrame) -> DataFrame:
    """Return each topic's sink columns under additive schema evolution, with first and last offsets.

    An empty schema is kept as a null field because it still affects the topic's offset range. The
    per-topic window processes one row per field, regardless of the number of records and schemas.
    """
    field_occurrences = (
        _distinct_schemas(records)
        .filter("schema.type = 'struct'")
        .withColumn("fields", _row_fields())
        .select("*", F.posexplode_outer("fields"))
        .filter("pos IS NULL OR array_position(fields.field, col.field) = pos + 1")
    )
    fields = field_occurrences.groupBy("topic", F.expr("col.field AS field")).agg(
        F.min_by("col.type", "first_offset").alias("wire_type"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("records").alias("records"),
    )
    return fields.selectExpr(
        "*",
        "first_offset > min(first_offset) OVER (PARTITION BY topic) AS added_later",
        "last_offset < max(last_offset) OVER (PARTITION BY topic) AS missing_now",
    ).filter("field IS NOT NULL")


def _extract_schema_texts(records: DataFrame) -> DataFrame:
    """Extract the schema as ``text`` from each wrapped record that has one."""
    fields_ddl = "schema: string, payload: variant"
    return (
        with_json_fields(records, "record_value", fields_ddl)
        .filter("members.schema IS NOT NULL AND members.payload IS NOT NULL")
        .selectExpr("topic", "log_offset", "received_at", "members.schema AS text")
    )


def _get_first_schema_texts(records: DataFrame) -> DataFrame:
    schema_texts = (
        _extract_schema_texts(records)
        .groupBy("topic", "text")
        .agg(
            F.expr("min(log_offset) AS first_offset"),
            F.expr("min_by(received_at, log_offset) AS received_at"),
        )
    )
    return first_per_key(schema_texts, ["topic"], "first_offset")


def _probe_first_schema_texts(records: DataFrame) -> DataFrame:
    """Compute ``_get_first_schema_texts`` for a large input without parsing most of it.

    A topic's first schema is nearly always in its first few records, so those are probed first.
    The remaining records are parsed only if the probe finds no schema.
    """
    rank = F.expr("row_number() OVER (PARTITION BY topic ORDER BY log_offset)")
    probe_bounds = materialize(
        records.withColumn("rank", rank)
        .filter(f"rank <= {PROBED_RECORDS}")
        .groupBy("topic")
        .agg(F.expr("max(log_offset) AS probed_until"))
    )
    size_bytes = (
        probe_bounds.agg(F.sum(F.octet_length("topic") + 2 * BYTES_PER_KEY)).first()[0]
        or 0
    )

    def find_first_schemas(topics: DataFrame, offset_condition: str) -> DataFrame:
        topic_filter = broadcast_if_small(topics, size_bytes)
        return _get_first_schema_texts(
            skew_join(
                records, topic_filter, ["topic"], "left_semi", also=offset_condition
            )
        )

    probed_schemas = materialize(
        find_first_schemas(probe_bounds, "log_offset <= probed_until")
    )
    unresolved_topics = find_new_rows(probe_bounds, probed_schemas, ["topic"])
    return probed_schemas.unionByName(
        find_first_schemas(unresolved_topics, "log_offset > probed_until")
    )


def _with_parsed_schema(schema_texts: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        schema_texts, schema=f"try_cast(try_parse_json(text) AS {_CONNECT_SCHEMA_DDL})"
    )


def _distinct_schemas(records: DataFrame) -> DataFrame:
    """Return each topic's distinct schemas with their offset range and distinct offset count.

    Offsets are shuffled with a digest of their schema. The full text is shuffled only once per task.
    """
    schema_keys = ["topic", "digest"]
    texts_and_offsets = (
        _extract_schema_texts(repartition_for_parallelism(records, "log_offset"))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .selectExpr(
            *schema_keys, "stack(2, text, NULL, NULL, log_offset) AS (text, log_offset)"
        )
        .distinct()
    )
    offset_ranges = texts_and_offsets.groupBy(*schema_keys).agg(
        F.expr("max(text) AS text"),
        F.expr("min(log_offset) AS first_offset"),
        F.expr("max(log_offset) AS last_offset"),
        F.expr("count(log_offset) AS records"),
    )
    return _with_parsed_schema(offset_ranges)


def _row_fields() -> Column:
    """Return the fields of a struct ``schema``, or of its ``after`` struct for an envelope."""
    after = "get(filter(schema.fields, f -> f.field = 'after'), 0)"
    fields = f"""IF({after}.type = 'struct' AND array_contains(schema.fields.field, 'before'),
        {after}.fields,
        transform(schema.fields, f -> struct(f.field, f.type, f.name)))"""
    return compact_array(fields, "field")


def _type_label(field: Column) -> Column:
    return F.coalesce(
        map_value(field["name"], LOGICAL_TYPE_LABELS),
        map_value(field["type"], PHYSICAL_TYPE_LABELS),
        F.lit("UNKNOWN"),
    )
