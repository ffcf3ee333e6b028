"""Diagnostic reports and search over the current catalog state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.catalog import aspects
from storeline.functions import urns
from storeline.functions.text import ascii_lower, compact_array
from storeline.operators.joins import skew_join
from storeline.operators.keyed import find_new_rows, first_per_key, union_all
from storeline.session import materialize


def lineage_health(proposals: DataFrame) -> DataFrame:
    """Count each known dataset's upstreams, downstreams and fields, plus its platform's datasets.

    All dataset references are unioned as rows of partial counts, so a single aggregation replaces
    four outer joins.
    """
    edge_endpoints = aspects.dataset_edges(proposals).selectExpr(
        "stack(2, dataset_urn, 1, 0, upstream_urn, 0, 1) AS (dataset_urn, upstream, downstream)"
    )
    field_counts = aspects.get_latest_aspect(proposals, aspects.SCHEMA).select(
        F.col("entity_urn").alias("dataset_urn"),
        F.size(F.array_distinct(compact_array("fields.name"))).alias("field"),
    )
    urn = F.col("dataset_urn")
    metrics = ("upstream", "downstream", "field")
    datasets = materialize(
        union_all(
            [
                proposals.selectExpr("entity_urn AS dataset_urn"),
                edge_endpoints,
                field_counts,
            ]
        )
        .groupBy(urn)
        .agg(
            urns.dataset_platform(urn).alias("platform"),
            urns.dataset_name(urn).alias("name"),
            *[
                F.zeroifnull(F.sum(metric)).alias(f"{metric}_count")
                for metric in metrics
            ],
        )
    )
    # Wrap the join key in a struct for a null-safe join, since malformed URNs have a null platform.
    keyed_df = datasets.withColumn("_platform", F.struct("platform"))
    platform_counts = keyed_df.groupBy("_platform").agg(
        F.count("*").alias("platform_datasets")
    )
    return skew_join(keyed_df, platform_counts, ["_platform"]).drop("_platform")


def dataset_search(proposals: DataFrame, text: str) -> DataFrame:
    """Return fields of non-removed datasets whose name contains ``text``, ignoring ASCII case."""
    name = urns.dataset_name(F.col("entity_urn"))
    matched_proposals = proposals.filter(
        ascii_lower(name).contains(ascii_lower(F.lit(text)))
    )
    matched_datasets = matched_proposals.selectExpr(
        "entity_urn AS dataset_urn"
    ).distinct()
    fields = aspects.field_entries(matched_proposals, aspects.SCHEMA)
    urn = F.col("dataset_urn")
    return (
        find_new_rows(
            matched_datasets,
            aspects.removed_datasets(matched_proposals),
            ["dataset_urn"],
        )
        .join(
            first_per_key(fields, ["dataset_urn", "field"], "position"),
            "dataset_urn",
            "left",
        )
        .select(
            urn,
            urns.dataset_platform(urn).alias("platform"),
            urns.dataset_name(urn).alias("name"),
            "field",
            F.col("type").alias("field_type"),
        )
    )


def column_edges(proposals: DataFrame) -> DataFrame:
    """Return one row per declared source and target column pair.

    A pair is ``IDENTITY`` only if all of its lineage entries are. All inputs of a column come from
    a single proposal, which bounds the size of the window partition used to count them.
    """
    target_window = Window.partitionBy("downstream_urn", "downstream_field")
    return (
        aspects.column_links(proposals)
        .groupBy(
            F.expr("target.dataset AS downstream_urn"),
            F.expr("target.field AS downstream_field"),
            F.expr("source.dataset AS upstream_urn"),
            F.expr("source.field AS upstream_field"),
        )
        .agg(
            F.expr("IF(bool_and(is_copy), 'IDENTITY', 'TRANSFORM') AS operation"),
            F.max("edge_type").alias("edge_type"),
        )
        .withColumn("input_count", F.count("*").over(target_window))
        .selectExpr("* EXCEPT (edge_type)", "edge_type AS dataset_edge_type")
    )
