"""Derive the current catalog state from the proposal log.

Each proposal holds the full value of one aspect of one dataset, with last-write-wins semantics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions.text import compact_array
from storeline.operators.keyed import last_per_key, union_all

LINEAGE = "upstreamLineage"
SCHEMA = "schemaMetadata"
EDITABLE_SCHEMA = "editableSchemaMetadata"
PROPERTIES = "editableDatasetProperties"
STATUS = "status"
TERMS = "glossaryTerms"


def get_latest_aspect(proposals: DataFrame, aspect: str) -> DataFrame:
    """Return each dataset's latest proposal for the given aspect."""
    return last_per_key(
        proposals.filter(F.col("aspect") == aspect), ["entity_urn"], "proposal_id"
    )


def merge_proposal_logs(*logs: DataFrame) -> DataFrame:
    """Return the latest proposal per dataset and aspect. Later logs take precedence."""
    combined_df = union_all(
        [log.withColumn("_log", F.lit(index)) for index, log in enumerate(logs)]
    )
    return last_per_key(
        combined_df, ["entity_urn", "aspect"], "_log", "proposal_id"
    ).drop("_log")


def removed_datasets(proposals: DataFrame) -> DataFrame:
    """Return the ``dataset_urn`` of every soft-deleted dataset."""
    return (
        get_latest_aspect(proposals, STATUS)
        .filter("removed")
        .selectExpr("entity_urn AS dataset_urn")
    )


def field_entries(proposals: DataFrame, aspect: str) -> DataFrame:
    """Explode the latest schema aspect into one row per field, with a zero-based ``position``."""
    fields = F.posexplode(compact_array("fields", "name"))
    exploded_df = get_latest_aspect(proposals, aspect).select("entity_urn", fields)
    return exploded_df.selectExpr(
        "entity_urn AS dataset_urn",
        "col.name AS field",
        "pos AS position",
        "col.type",
        "col.description",
        "coalesce(array_compact(col.terms), array()) AS terms",
    )


def dataset_edges(proposals: DataFrame) -> DataFrame:
    """Return one row per distinct lineage edge from ``upstream_urn`` to ``dataset_urn``."""
    upstreams = F.array_distinct(F.array_compact("upstreams.dataset"))
    return get_latest_aspect(proposals, LINEAGE).select(
        F.col("entity_urn").alias("dataset_urn"),
        F.explode(upstreams).alias("upstream_urn"),
    )


def column_links(proposals: DataFrame) -> DataFrame:
    """Return one row per source column of each lineage entry, including duplicates.

    ``source`` and ``target`` are structs of dataset and field. ``is_copy`` marks identity
    transformations. ``edge_type`` is the type of the dataset-level edge, if one is declared.
    """
    targets = get_latest_aspect(proposals, LINEAGE).select(
        "entity_urn", "upstreams", F.inline(compact_array("field_lineage", "field"))
    )
    sources = F.explode(compact_array("sources", "dataset", "field"))
    return targets.withColumn("source", sources).selectExpr(
        "source",
        "struct(entity_urn AS dataset, field) AS target",
        "operation <=> 'IDENTITY' AS is_copy",
        "get(filter(upstreams, edge -> edge.dataset = source.dataset), 0).type AS edge_type",
    )
