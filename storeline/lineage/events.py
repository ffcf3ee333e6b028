"""OpenLineage run events for connectors, emitted once per connector and topic from the stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.catalog.proposals import record
from storeline.lineage.connectors import connector_flows
from storeline.operators.joins import BYTES_PER_KEY, broadcast_if_small, skew_join
from storeline.operators.keyed import find_new_rows
from storeline.sources.table import Table
from storeline.streaming.runner import TriggerConfig, start_foreach_batch
from storeline.topics.schemas import first_schemas

EVENT_TYPES = ("START", "RUNNING", "COMPLETE")
PRODUCER = "urn:storeline:connector-lineage"

# OpenLineage schema URLs for the run event and the two facets used here.
EVENT_SPEC = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent"
SCHEMA_FACET_SPEC = "https://openlineage.io/spec/facets/1-1-1/SchemaDatasetFacet.json"
COLUMN_FACET_SPEC = (
    "https://openlineage.io/spec/facets/1-2-0/ColumnLineageDatasetFacet.json"
)

_FLOW_KEYS = ["connector_name", "topic"]


def build_run_events(flows: DataFrame) -> DataFrame:
    """Build three events per flow. Only RUNNING and COMPLETE include the datasets and facets.

    The run ID is derived from the connector and topic, and the event time is when the topic's first
    schema arrived, so retries produce identical events.
    """
    has_datasets = F.col("event_type") != "START"
    schema_facet = _build_facet(SCHEMA_FACET_SPEC, fields=F.col("fields"))
    lineage_facet = _build_facet(COLUMN_FACET_SPEC, fields=_identity_column_lineage())

    def build_datasets(endpoint: str, **facets: Column) -> Column:
        namespace = F.col(f"{endpoint}_namespace")
        name = F.col(f"{endpoint}_name")
        dataset = record(namespace=namespace, name=name, facets=record(**facets))
        return F.when(has_datasets, F.array(dataset)).otherwise(F.array())

    event = record(
        eventType=F.col("event_type"),
        eventTime=F.col("received_at"),
        producer=PRODUCER,
        schemaURL=EVENT_SPEC,
        run=record(runId=F.col("run_id")),
        job=record(namespace=F.col("job_namespace"), name=F.col("job_name")),
        inputs=build_datasets("input", schema=schema_facet),
        outputs=build_datasets(
            "output", schema=schema_facet, columnLineage=lineage_facet
        ),
    )
    return (
        flows.withColumn(
            "run_id", _uuid5(F.to_json(F.array("connector_name", "topic")))
        )
        .withColumn("event_type", F.explode(F.lit(list(EVENT_TYPES))))
        .select(
            "connector_name",
            "topic",
            "event_type",
            "job_namespace",
            "job_name",
            "run_id",
            F.when(has_datasets, F.col("input_name")).alias("input_name"),
            F.when(has_datasets, F.col("output_name")).alias("output_name"),
            F.to_json(event, {"timeZone": "UTC"}).alias("event_json"),
        )
    )


def events_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of emitted events."""
    schema = """connector_name string, topic string, event_type string, job_namespace string,
        job_name string, run_id string, input_name string, output_name string, event_json string"""
    return Table(spark, f"{output_dir}/lineage_events", schema=schema)


def event_lines_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of events exported as JSON lines for a lineage service to ingest."""
    return Table(spark, f"{output_dir}/lineage_event_lines", file_format="text")


def emit_events(
    records: DataFrame,
    load_connectors: Callable[[], DataFrame],
    output_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Emit events for each connector and topic once both the connector and a schema are available.

    Each topic's first schema is persisted, so connectors added later use that schema, either at
    startup or in the next micro-batch.
    """
    spark = records.sparkSession
    emitted = events_table(spark, output_dir)
    event_lines = event_lines_table(spark, output_dir)
    schemas = Table(spark, f"{output_dir}/first_schemas")

    def emit_new_events() -> None:
        new_flows = find_new_rows(
            connector_flows(load_connectors(), schemas.read()),
            emitted.read(),
            _FLOW_KEYS,
        )
        if not emitted.exists() or not new_flows.isEmpty():
            emitted.append(build_run_events(new_flows))
            export_pending_events()

    def export_pending_events() -> None:
        lines = emitted.read().selectExpr("event_json AS value")
        event_lines.append(
            lines.exceptAll(event_lines.read()) if event_lines.exists() else lines
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not schemas.holds(batch_name):
            schemas.append(
                first_schemas(_filter_new_topics(batch_df, schemas), in_one_pass=True),
                batch_name,
            )
        emit_new_events()

    if schemas.exists():
        # A previous run may have stopped between writing its events and exporting them.
        export_pending_events()
        emit_new_events()
    return start_foreach_batch(
        records, process_batch, f"{output_dir}/checkpoints/lineage_events", trigger
    )


def _filter_new_topics(records: DataFrame, schemas: Table) -> DataFrame:
    """Filter out topics with a known schema to minimize parsing in steady state."""
    if not schemas.exists():
        return records
    known_topics = schemas.read().select("topic")
    size_bytes = known_topics.selectExpr(
        f"coalesce(sum(octet_length(topic) + {BYTES_PER_KEY}), 0)"
    ).first()[0]
    return skew_join(
        records, broadcast_if_small(known_topics, size_bytes), ["topic"], "left_anti"
    )


def _build_facet(schema_url: str, **properties: Column) -> Column:
    return record(_producer=PRODUCER, _schemaURL=schema_url, **properties)


def _identity_column_lineage() -> Column:
    return F.expr(
        """map_from_entries(transform(array_distinct(fields.name), field -> struct(
            field,
            struct(array(struct(
                input_namespace AS namespace,
                input_name AS name,
                field AS field,
                array(struct('DIRECT' AS type, 'IDENTITY' AS subtype)) AS transformations
            )) AS inputFields))))"""
    )


def _uuid5(name: Column) -> Column:
    """Build a version 5 UUID from the name's SHA-1 by setting the version and variant digits."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha1(name), pattern, "$1-$2-5$3-8$4-$5")
