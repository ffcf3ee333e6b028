"""Impact analysis from source database columns to downstream charts and dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.bi.config import IngestConfig
from storeline.bi.crawl import Crawl
from storeline.bi.edges import CHART_KEYS, chart_column_edges, dashboard_tiles
from storeline.catalog.aspects import column_links
from storeline.lineage.feeds import feed_copies, feed_hops
from storeline.operators.graph import propagate_labels
from storeline.operators.joins import lookup, skew_join
from storeline.session import materialize

_SOURCE_COLUMN_KEYS = ["schema_name", "table_name", "field"]


def source_column_impact(
    db_objects: DataFrame, proposals: DataFrame, crawl: Crawl, config: IngestConfig
) -> DataFrame:
    """Return one row per source column and downstream chart, with a null chart for unused columns.

    Lineage is traversed upstream, once per chart input column, which skips the many columns that
    have no downstream chart.
    """
    chart_inputs = materialize(
        chart_column_edges(crawl, config).selectExpr(
            *CHART_KEYS, "struct(dataset_urn AS dataset, column_name AS field) AS label"
        )
    )
    feed_edges = (
        feed_hops(db_objects)
        .withColumn("field", F.explode("carried"))
        .selectExpr(
            "struct(downstream_urn AS dataset, field) AS src",
            "struct(upstream_urn AS dataset, field) AS dst",
        )
    )
    upstream_edges = feed_edges.union(
        column_links(proposals).select("target", "source")
    )
    source_columns = (
        feed_copies(db_objects)
        .filter("copy_no = 1")
        .withColumn("field", F.explode("held"))
        .selectExpr(
            *_SOURCE_COLUMN_KEYS, "struct(dataset_urn AS dataset, field) AS node"
        )
    )
    reachable_sources = skew_join(
        propagate_labels(
            chart_inputs.selectExpr("label AS node", "label"), upstream_edges
        ),
        source_columns,
        ["node"],
    )
    charts = materialize(
        skew_join(chart_inputs, reachable_sources, ["label"])
        .groupBy(*_SOURCE_COLUMN_KEYS, *CHART_KEYS)
        .agg(
            F.expr("min(hops) AS hops"),
            F.expr("int(count(DISTINCT label)) AS chart_columns"),
        )
    )
    dashboards_by_chart = (
        dashboard_tiles(crawl)
        .groupBy(*CHART_KEYS)
        .agg(F.sort_array(F.collect_set("dashboard_uuid")).alias("dashboards"))
    )
    unused_columns = source_columns.select(*_SOURCE_COLUMN_KEYS).subtract(
        charts.select(*_SOURCE_COLUMN_KEYS).distinct()
    )
    used_columns = lookup(charts, dashboards_by_chart, *CHART_KEYS)
    return used_columns.unionByName(
        unused_columns, allowMissingColumns=True
    ).selectExpr(
        *_SOURCE_COLUMN_KEYS,
        *CHART_KEYS,
        "hops",
        "coalesce(chart_columns, 0) AS chart_columns",
        "coalesce(dashboards, array()) AS dashboard_uuids",
    )
