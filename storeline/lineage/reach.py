"""Multi-hop queries over the catalog's lineage graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.catalog.aspects import column_links, dataset_edges
from storeline.operators.graph import propagate_labels, transitive_closure
from storeline.operators.joins import skew_join
from storeline.operators.keyed import find_new_rows


def get_upstream_edges(proposals: DataFrame) -> DataFrame:
    """Return edges from each dataset to its direct upstreams, excluding self-loops."""
    return dataset_edges(proposals).toDF("src", "dst").filter("src != dst")


def with_origin_flag(df: DataFrame, urn_col: str, edges: DataFrame) -> DataFrame:
    """Add ``is_origin``, which is true if the dataset in ``urn_col`` has no upstream."""
    has_upstream_df = edges.selectExpr(f"src AS {urn_col}", "true AS _fed").distinct()
    flagged_df = skew_join(df, has_upstream_df, [urn_col], "left")
    return flagged_df.withColumn("is_origin", F.isnull("_fed")).drop("_fed")


def upstream_closure(proposals: DataFrame) -> DataFrame:
    """Return each dataset's direct and indirect upstreams. ``mutual`` marks pairs in a cycle."""
    closure_df = transitive_closure(get_upstream_edges(proposals))
    reversed_df = closure_df.selectExpr("dst AS src", "src AS dst", "true AS _back")
    joined_df = closure_df.join(reversed_df, ["src", "dst"], "left")
    return with_origin_flag(joined_df, "dst", closure_df.filter("hops = 1")).selectExpr(
        "src AS dataset_urn",
        "dst AS upstream_urn",
        "hops",
        "is_origin",
        "_back IS NOT NULL AS mutual",
    )


def downstream_impact(
    proposals: DataFrame, urn_suffix: str, max_hops: int
) -> DataFrame:
    """Return datasets up to ``max_hops`` downstream of those whose URN ends in ``urn_suffix``."""
    edges = dataset_edges(proposals).selectExpr(
        "upstream_urn AS src", "dataset_urn AS dst"
    )
    seeds = edges.filter(F.col("src").endswith(urn_suffix)).selectExpr(
        "src node", "src label"
    )
    return (
        propagate_labels(seeds, edges, max_hops)
        .filter("hops > 0")
        .groupBy(F.col("node").alias("dataset_urn"))
        .agg(
            F.min("hops").alias("hops"),
            F.min_by("label", F.struct("hops", "label")).alias("nearest_start"),
            F.count("*").alias("starts"),
        )
    )


def column_origins(proposals: DataFrame) -> DataFrame:
    """Trace each derived column back to its root source columns.

    Each column has two nodes: one for copy-only paths and one for all other paths. A single
    traversal then finds the distance and whether any path, not just the shortest, is a pure copy.
    """
    links = column_links(proposals).filter("source != target")
    edges = links.withColumn("pure", F.explode(F.lit([True, False]))).select(
        _column_node("source", F.col("pure")).alias("src"),
        _column_node("target", F.expr("pure AND is_copy")).alias("dst"),
    )
    sources = links.select("source").distinct()
    origins = find_new_rows(sources, links.selectExpr("target AS source"), ["source"])
    seeds = origins.select(
        _column_node("source", F.lit(True)).alias("node"), F.expr("source AS label")
    )
    return (
        propagate_labels(seeds, edges)
        .filter("hops > 0")
        .groupBy(
            F.expr("node.dataset AS dataset_urn"),
            F.expr("node.field AS field"),
            F.expr("label.dataset AS origin_urn"),
            F.expr("label.field AS origin_field"),
        )
        .agg(F.min("hops").alias("hops"), F.bool_or("node.pure").alias("pure_copy"))
    )


def _column_node(col_name: str, is_pure_copy: Column) -> Column:
    return F.col(col_name).withField("pure", is_pure_copy)
