"""Lineage for source connectors (table to topic) and sink connectors (topic to table)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions.text import first_non_empty
from storeline.functions.urns import concat_parts
from storeline.operators.joins import skew_join

# Defaults for connector settings that are null.
DEFAULT_JOB_NAMESPACE = "kafka-connect"
DEFAULT_SERVERS = "kafka:9092"
# Connectors from this package name their topics ``prefix.schema.table``.
LOG_CAPTURE_PACKAGE = "io.debezium."

ENDPOINT_COLUMNS = ("input_namespace", "input_name", "output_namespace", "output_name")


def connector_flows(connectors: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the job, endpoints and fields for each connector and topic that has a schema."""
    connector_topics = connectors.withColumn(
        "topic", F.explode(F.array_distinct("topics"))
    ).withColumns(
        {
            "is_sink": F.expr(
                "coalesce(contains(lower(connector_class), 'sink'), false)"
            ),
            "job_namespace": F.coalesce("job_namespace", F.lit(DEFAULT_JOB_NAMESPACE)),
        }
    )
    topic, is_sink = F.col("topic"), F.col("is_sink")
    broker = concat_parts(
        "kafka://", F.coalesce("bootstrap_servers", F.lit(DEFAULT_SERVERS))
    )
    database = F.coalesce(_get_connector_setting("namespace"), "job_namespace")
    table = F.concat_ws(".", _get_connector_setting("database"), _table_name())
    sink_endpoints = (broker, topic, database, table)
    source_endpoints = (database, table, broker, topic)
    class_name = F.substring_index(
        first_non_empty("connector_class", "'connect'"), ".", -1
    )
    flows = connector_topics.select(
        "connector_name",
        "topic",
        "is_sink",
        *[
            F.when(is_sink, sink).otherwise(source).alias(name)
            for name, sink, source in zip(
                ENDPOINT_COLUMNS, sink_endpoints, source_endpoints, strict=True
            )
        ],
        "job_namespace",
        concat_parts(class_name, ".", topic).alias("job_name"),
    )
    return skew_join(flows, schemas, ["topic"])


def dataset_edges(flows: DataFrame) -> DataFrame:
    """Return the input and output dataset of each flow."""
    return flows.select("connector_name", "topic", "is_sink", *ENDPOINT_COLUMNS)


def column_edges(flows: DataFrame) -> DataFrame:
    """Return one identity edge per flow and field, since connectors don't transform data."""
    return flows.selectExpr(
        "connector_name",
        "topic",
        "explode(array_distinct(fields.name)) AS field",
        *ENDPOINT_COLUMNS,
        "'DIRECT' AS transformation_type",
        "'IDENTITY' AS transformation_subtype",
    )


def _get_connector_setting(name: str) -> Column:
    """Return the sink or source variant of a setting by connector type, or null if unset."""
    return F.expr(f"nullif(IF(is_sink, sink_{name}, source_{name}), '')")


def _table_name() -> Column:
    """Derive the table name from the topic using the connector type's naming convention."""
    return F.expr(f"""CASE
            WHEN is_sink OR startswith(connector_class, '{LOG_CAPTURE_PACKAGE}')
                THEN substring_index(topic, '.', -2)
            WHEN coalesce(source_prefix, '') = '' THEN topic
            WHEN contains(topic, '.') THEN substr(topic, instr(topic, '.') + 1)
            ELSE source_prefix || '.' || topic
        END""")
