"""Lineage and schemas for the feeds from source tables to the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.catalog.aspects import SCHEMA
from storeline.catalog.proposals import (
    AuditStamp,
    column_lineage,
    lineage_proposal,
    lines,
    proposal,
    record,
)
from storeline.functions import urns
from storeline.functions.text import compact_array
from storeline.operators.keyed import union_all

# Per feed, a source table's copies in lineage order: (platform, name template for schema and table).
FEED_DATASETS = {
    "cdc": (
        ("postgres", "defaultdb.%s.%s"),
        ("kafka", "store.%s.%s"),
        ("clickhouse", "queue_%s.%s"),
        ("clickhouse", "%s.%s_mv"),
        ("clickhouse", "%s.%s"),
    ),
    "federated": (
        ("postgres", "defaultdb.%s.%s"),
        ("clickhouse", "remote_%s.%s"),
    ),
}
EDGE_TYPES = {"cdc": "TRANSFORMED", "federated": "COPY"}
# Metadata fields that CDC adds to every record, with their types.
META_FIELDS = {"__op": "text", "__source_ts_ms": "bigint", "__deleted": "text"}
# Source types serialized as JSON numbers; decimal and temporal types are serialized as strings.
NUMBER_TYPES = ("bigint", "integer", "smallint", "double precision")


def source_tables(db_objects: DataFrame, feed: str) -> DataFrame:
    """Return the source tables of a feed."""
    feed_tables = db_objects.filter(
        (F.col("platform") == "postgres") & (F.col("feed") == feed)
    )
    fields = compact_array("fields", "name").alias("fields")
    return feed_tables.select("schema_name", "table_name", "description", fields)


def explode_copies(tables: DataFrame, feed: str) -> DataFrame:
    """Explode each row into one per table copy, adding a 1-based ``copy_no`` and ``dataset_urn``."""
    copies = tables.select(
        "*", F.posexplode(_copy_urns(feed)).alias("copy_no", "dataset_urn")
    )
    return copies.withColumn("copy_no", F.col("copy_no") + 1)


def meta_fields() -> Column:
    """Return the CDC metadata fields as an array with the same schema as a table's ``fields``."""
    fields = [
        f"struct('{name}' AS name, '{data_type}' AS type, string(NULL) AS description)"
        for name, data_type in META_FIELDS.items()
    ]
    return F.expr(f"array({', '.join(fields)})")


def feed_copies(db_objects: DataFrame) -> DataFrame:
    """Return every copy of each source table, with the preceding copy as ``upstream_urn``.

    ``held`` lists all of the copy's fields and ``carried`` those inherited from upstream. CDC adds
    its metadata fields on the first hop, so they only appear in ``carried`` from the second hop on.
    """

    def build_copies(feed: str) -> DataFrame:
        source_fields = "fields.name"
        all_fields = (
            f"array_union({source_fields}, array{tuple(META_FIELDS)})"
            if feed == "cdc"
            else source_fields
        )
        return (
            explode_copies(source_tables(db_objects, feed), feed)
            .withColumn("upstream_urn", F.get(_copy_urns(feed), F.col("copy_no") - 2))
            .selectExpr(
                "* EXCEPT (description, fields)",
                f"'{EDGE_TYPES[feed]}' AS edge_type",
                f"IF(copy_no = 1, {source_fields}, {all_fields}) AS held",
                f"CASE copy_no WHEN 1 THEN array() WHEN 2 THEN {source_fields} ELSE {all_fields} END carried",
            )
        )

    return union_all([build_copies(feed) for feed in FEED_DATASETS])


def feed_hops(db_objects: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive copies, with the inherited fields in ``carried``."""
    hops = feed_copies(db_objects).filter("copy_no > 1")
    return hops.selectExpr(
        "upstream_urn", "dataset_urn AS downstream_urn", "edge_type", "carried"
    )


def hop_edges(hops: DataFrame) -> DataFrame:
    """Explode each hop into a dataset edge (null ``field``) and one edge per ``carried`` field.

    Hops of tables whose names collide are merged first to avoid shuffling the exploded edges.
    """
    return (
        hops.groupBy("upstream_urn", "downstream_urn", "edge_type")
        .agg(F.expr("array_distinct(flatten(collect_list(carried))) AS carried"))
        .selectExpr(
            "* EXCEPT (carried)", "explode(array_prepend(carried, NULL)) AS field"
        )
        .withColumn("operation", F.when(F.isnotnull("field"), "IDENTITY"))
    )


def hop_proposals(hops: DataFrame, stamp: AuditStamp = AuditStamp()) -> DataFrame:
    """Build one lineage proposal per downstream dataset. Hops share one only if names collide."""
    downstream = F.col("downstream_urn")

    def build_identity_lineage(hop: Column, field: Column) -> Column:
        source = urns.field_urn(hop["upstream_urn"], field)
        return column_lineage(
            F.array(source), urns.field_urn(downstream, field), "IDENTITY"
        )

    field_lineage = F.transform(
        "hops",
        lambda hop: F.transform(
            hop["carried"], lambda field: build_identity_lineage(hop, field)
        ),
    )
    datasets = hops.groupBy(downstream).agg(
        F.min("edge_type").alias("edge_type"),
        F.sort_array(F.collect_list(F.struct("upstream_urn", "carried"))).alias("hops"),
    )
    upstreams = F.array_distinct("hops.upstream_urn")
    lineage = lineage_proposal(
        downstream, upstreams, F.col("edge_type"), F.flatten(field_lineage), stamp
    )
    return lines(datasets, lineage)


def topic_schemas(db_objects: DataFrame) -> DataFrame:
    """Return each CDC topic with its record ``fields``, derived from the source table."""
    platform, name_template = FEED_DATASETS["cdc"][1]
    topic = F.format_string(name_template, "schema_name", "table_name")

    def to_topic_field(field: Column) -> Column:
        native_type = field["type"]
        is_number = native_type.isin(*NUMBER_TYPES)
        json_type = F.when(is_number, "Number").when(
            native_type == "boolean", "Boolean"
        )
        return record(
            field=field["name"],
            field_type=json_type.otherwise("String"),
            nullable=field["name"].startswith("__"),
            native_type=F.coalesce(native_type, F.lit("unknown")),
            description=field["description"],
        )

    return source_tables(db_objects, "cdc").select(
        topic.alias("topic"),
        urns.dataset_urn(platform, topic).alias("topic_urn"),
        F.transform(F.concat("fields", meta_fields()), to_topic_field).alias("fields"),
    )


def topic_fields(schemas: DataFrame) -> DataFrame:
    """Explode the output of ``topic_schemas`` into one row per field."""
    fields_df = schemas.select("topic_urn", F.posexplode("fields"))
    return fields_df.selectExpr("topic_urn", "pos + 1 AS position", "col.*").drop(
        "description"
    )


def schema_proposals(schemas: DataFrame, stamp: AuditStamp = AuditStamp()) -> DataFrame:
    """Build one schema proposal per topic."""

    def to_schema_field(field: Column) -> Column:
        type_class = urns.concat_parts(
            "com.linkedin.schema.", field["field_type"], "Type"
        )
        return record(
            fieldPath=field["field"],
            nativeDataType=field["native_type"],
            type=record(type=F.create_map(type_class, F.struct())),
            description=field["description"],
            nullable=field["nullable"],
        )

    value = record(
        schemaName=F.col("topic"),
        platform=f"{urns.PLATFORM}kafka",
        version=0,
        created=stamp.value,
        lastModified=stamp.value,
        hash=F.sha1(F.to_json("fields")),
        platformSchema=record(**{"com.linkedin.schema.Schemaless": F.struct()}),
        fields=F.transform("fields", to_schema_field),
    )
    return lines(schemas, proposal("dataset", F.col("topic_urn"), SCHEMA, value))


def _copy_urns(feed: str) -> Column:
    return F.array(
        *[
            urns.dataset_urn(
                platform, F.format_string(name_template, "schema_name", "table_name")
            )
            for platform, name_template in FEED_DATASETS[feed]
        ]
    )
