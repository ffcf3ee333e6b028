"""Ingest dbt project manifests into the catalog.

Each model or source becomes a separate catalog entity, linked as a *sibling* to the warehouse
dataset with the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.catalog import aspects
from storeline.catalog.proposals import (
    lineage_proposal,
    lines,
    proposal,
    publish_proposals,
    record,
    status_proposal,
    track_removals,
)
from storeline.functions.text import first_non_empty
from storeline.functions.urns import dataset_urn
from storeline.operators.joins import lookup, skew_join
from storeline.sources.table import Table

MODEL_PLATFORM = "dbt"
WAREHOUSE_PLATFORM = "clickhouse"
INGESTED_KINDS = ("model", "source")


def node_schema() -> Column:
    """Return a node's warehouse schema, falling back to ``database_name``, then ``'default'``."""
    return first_non_empty("schema_name", "database_name", "'default'")


def describe_nodes(nodes: DataFrame, proposals: DataFrame) -> DataFrame:
    """Enrich models and sources with siblings and upstreams, preferring catalog descriptions."""
    name_parts = (node_schema(), ".", F.col("name"))
    ingested_nodes = nodes.filter(
        F.col("resource_type").isin(*INGESTED_KINDS)
    ).withColumns(
        {
            "node_urn": dataset_urn(MODEL_PLATFORM, *name_parts),
            "sibling_urn": dataset_urn(WAREHOUSE_PLATFORM, *name_parts),
        }
    )
    dependencies = ingested_nodes.select(
        "node_id", F.explode("depends_on").alias("needed")
    )
    upstreams = (
        skew_join(
            dependencies,
            ingested_nodes.selectExpr("node_id AS needed", "node_urn"),
            ["needed"],
        )
        .groupBy("node_id")
        .agg(F.sort_array(F.collect_set("node_urn")).alias("upstreams"))
    )
    edit_proposal_id = F.when(
        F.col("aspect") == aspects.PROPERTIES, F.col("proposal_id")
    )
    catalog = proposals.groupBy(F.col("entity_urn").alias("sibling_urn")).agg(
        F.max_by("description", edit_proposal_id).alias("edited"),
        F.lit(True).alias("known"),
    )
    return lookup(
        ingested_nodes.join(upstreams, "node_id", "left"), catalog, "sibling_urn"
    ).select(
        "node_id",
        "resource_type",
        "node_urn",
        "sibling_urn",
        F.isnotnull("known").alias("sibling_known"),
        first_non_empty("edited", "description").alias("description"),
        F.expr("resource_type = 'model' AND coalesce(raw_code, '') != ''").alias(
            "has_sql"
        ),
        F.coalesce("upstreams", F.array()).alias("upstream_urns"),
    )


def ingest_manifest(
    nodes: DataFrame, proposals: DataFrame, output_dir: str
) -> DataFrame:
    """Persist nodes and publish their proposals, soft-deleting nodes no longer in the manifest.

    Descriptions are written only to the node's own entity, never to the warehouse dataset.
    """
    nodes_table = Table(nodes.sparkSession, f"{output_dir}/nodes")
    tracked_nodes = track_removals(
        nodes_table, describe_nodes(nodes, proposals), ["node_id"]
    )
    publish_proposals(output_dir, _build_node_proposals(tracked_nodes))
    return tracked_nodes.filter("NOT removed").drop("removed")


def _build_node_proposals(tracked_nodes: DataFrame) -> DataFrame:
    """Build proposals for one entity per dataset name, soft-deleted only if all its nodes are."""
    active_filter = "FILTER (WHERE NOT removed)"
    entities = (
        tracked_nodes.withColumn("upstream", F.explode_outer("upstream_urns"))
        .groupBy("node_urn", "sibling_urn")
        .agg(
            F.bool_and("removed").alias("gone"),
            F.expr(
                f"min(struct(node_id, resource_type, description)) {active_filter} AS node"
            ),
            F.expr(f"sort_array(collect_set(upstream) {active_filter}) AS upstreams"),
        )
    )
    urn = F.col("node_urn")
    sibling_urn = F.col("sibling_urn")
    properties = record(
        description=F.col("node.description"),
        customProperties=record(
            node_id=F.col("node.node_id"), kind=F.col("node.resource_type")
        ),
    )
    aspect_proposals = [
        proposal("dataset", urn, "datasetProperties", properties),
        lineage_proposal(urn, F.col("upstreams"), "TRANSFORMED"),
        proposal(
            "dataset",
            urn,
            "siblings",
            record(siblings=F.array(sibling_urn), primary=True),
        ),
        proposal(
            "dataset",
            sibling_urn,
            "siblings",
            record(siblings=F.array(urn), primary=False),
        ),
    ]
    is_removed = F.col("gone")
    active_proposals = [
        F.when(~is_removed, proposal_col) for proposal_col in aspect_proposals
    ]
    return lines(
        entities, status_proposal("dataset", urn, is_removed), *active_proposals
    )
