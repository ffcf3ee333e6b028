"""Lineage edges from dashboards to charts, and from charts to warehouse tables and columns.

Many charts share an explore, so its fields are resolved to columns once and joined to the charts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.bi.config import BI_PLATFORM, IngestConfig
from storeline.bi.crawl import Crawl
from storeline.bi.nodes import owner_urn, projects
from storeline.functions.text import compact_array, first_non_empty
from storeline.functions.urns import dataset_urn
from storeline.lineage.reach import get_upstream_edges, with_origin_flag
from storeline.operators.graph import propagate_labels
from storeline.operators.joins import lookup, skew_join
from storeline.operators.keyed import first_per_key
from storeline.session import materialize

CHART_KEYS = ["project_uuid", "chart_uuid"]
_EXPLORE_KEYS = ["project_uuid", "explore"]

# Matches ${TABLE}.column references in a field's SQL. The column name may be quoted.
_TABLE_COLUMN_PATTERN = r"""\$\{\s*TABLE\s*\}\s*\.\s*(["`]?)([\p{L}\p{N}_]+)\1"""


def explore_name() -> Column:
    """Return the explore name from a chart's ``results``, falling back to the table name."""
    return first_non_empty("results.metricQuery.exploreName", "results.tableName")


def chart_dataset_edges(crawl: Crawl, config: IngestConfig) -> DataFrame:
    """Link each chart to every table in its explore, falling back to the chart's own table."""
    explore_tables = _explore_tables(crawl).select(*_EXPLORE_KEYS, "table", "schema")
    table = F.coalesce("table", first_non_empty("own_table"))
    return (
        skew_join(_chart_queries(crawl, config), explore_tables, _EXPLORE_KEYS, "left")
        .filter(table.isNotNull())
        .select(
            *CHART_KEYS,
            _build_dataset_urn(config, table).alias("dataset_urn"),
            F.isnotnull("table").alias("from_explore"),
        )
        .distinct()
    )


def chart_column_edges(crawl: Crawl, config: IngestConfig) -> DataFrame:
    """Resolve each chart's fields to warehouse columns, numbered in order of first use."""
    field_ids = F.concat(
        compact_array("query.dimensions"), compact_array("query.metrics")
    )
    fields = _chart_queries(crawl, config).select(
        *CHART_KEYS,
        "explore",
        "platform",
        F.posexplode(field_ids).alias("field_no", "field_id"),
    )
    column_refs = skew_join(
        fields, _explore_fields(crawl), [*_EXPLORE_KEYS, "field_id"]
    ).select(
        *CHART_KEYS,
        _build_dataset_urn(config, F.col("table")).alias("dataset_urn"),
        F.posexplode("columns").alias("column_no", "column_name"),
        "field_id",
        "field_no",
    )
    sort_keys = ["field_no", "column_no"]
    return (
        first_per_key(
            column_refs.repartition(*CHART_KEYS),
            [*CHART_KEYS, "dataset_urn", "column_name"],
            *sort_keys,
        )
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*CHART_KEYS).orderBy(*sort_keys)),
        )
        .drop(*sort_keys)
    )


def dashboard_tiles(crawl: Crawl) -> DataFrame:
    """Return one row per dashboard and saved chart, with its tile count and first tile position."""
    tiles = crawl.accepted("dashboard").select(
        "project_uuid",
        F.col("object_key").alias("dashboard_uuid"),
        owner_urn().alias("owner_urn"),
        F.posexplode(compact_array("results.tiles")),
    )
    return (
        tiles.withColumn("chart_uuid", F.col("col.properties.savedChartUuid"))
        .filter("col.type = 'saved_chart' AND chart_uuid != ''")
        .groupBy("project_uuid", "dashboard_uuid", "chart_uuid", "owner_urn")
        .agg(F.expr("int(count(*)) AS tiles"), F.expr("min(pos) + 1 AS first_tile"))
    )


def dashboard_chart_edges(crawl: Crawl) -> DataFrame:
    """Return ``dashboard_tiles`` with fetched charts flagged. Edges to unknown charts are kept."""
    fetched_charts = crawl.accepted("chart").selectExpr(
        "project_uuid", "object_key chart_uuid", "1 found"
    )
    return skew_join(
        dashboard_tiles(crawl), fetched_charts, CHART_KEYS, "left"
    ).selectExpr(
        "* EXCEPT (found, owner_urn)", "found IS NOT NULL AS chart_known", "owner_urn"
    )


def dashboard_source_datasets(
    crawl: Crawl, config: IngestConfig, proposals: DataFrame
) -> DataFrame:
    """Return each dashboard's upstream datasets, traced through its charts and catalog lineage.

    Lineage is traversed once per chart input dataset, regardless of how many dashboards share it.
    """
    direct_inputs = materialize(
        skew_join(
            dashboard_tiles(crawl), chart_dataset_edges(crawl, config), CHART_KEYS
        ).selectExpr(*CHART_KEYS, "dashboard_uuid", "dataset_urn AS label")
    )
    edges = get_upstream_edges(proposals)
    reachable_datasets = propagate_labels(
        direct_inputs.selectExpr("label AS node", "label"), edges
    )
    return (
        skew_join(
            direct_inputs,
            with_origin_flag(reachable_datasets, "node", edges),
            ["label"],
        )
        .groupBy("project_uuid", "dashboard_uuid", F.col("node").alias("dataset_urn"))
        .agg(
            F.min("hops").alias("hops"),
            F.count_distinct("chart_uuid").alias("charts"),
            F.bool_and("is_origin").alias("is_origin"),
        )
    )


def _chart_queries(crawl: Crawl, config: IngestConfig) -> DataFrame:
    charts = crawl.accepted("chart").select(
        "project_uuid",
        F.expr("object_key AS chart_uuid"),
        F.expr("results.tableName AS own_table"),
        F.expr("results.metricQuery AS query"),
        explore_name().alias("explore"),
    )
    platforms = projects(crawl, config).select("project_uuid", "platform")
    return lookup(charts, platforms, "project_uuid")


def _explore_tables(crawl: Crawl) -> DataFrame:
    """Return one row per explore table. ``longer`` lists table names prefixed with ``<table>_``."""
    tables = crawl.accepted("explore").selectExpr(
        "project_uuid",
        "object_key AS explore",
        "map_keys(results.tables) AS names",
        "explode(results.tables) AS (table, definition)",
    )
    prefix_matches_sql = (
        "filter(names, name -> startswith(name, table || '_')) AS longer"
    )
    return tables.selectExpr(
        *_EXPLORE_KEYS, "table", "definition.*", prefix_matches_sql
    )


def _explore_fields(crawl: Crawl) -> DataFrame:
    """Return one row per explore field ID, with its table and the ``columns`` it references.

    Field IDs have the form ``<table>_<field>``. Table names can also contain underscores, so IDs
    are resolved by longest prefix match. A dimension takes precedence over a metric of the same
    name. If its SQL references no columns, the dimension's name is used as the column name.
    """
    field_names = F.array_union(
        compact_array("map_keys(dimensions)"), compact_array("map_keys(metrics)")
    )
    field_sql = F.expr("coalesce(dimensions[field], metrics[field]).sql")
    sql_columns = F.regexp_extract_all(field_sql, F.lit(_TABLE_COLUMN_PATTERN), 2)
    fallback_columns = compact_array("array(dimensions[field].name)")
    columns = F.when(F.array_size(sql_columns) > 0, sql_columns).otherwise(
        fallback_columns
    )
    return (
        _explore_tables(crawl)
        .withColumn("field", F.explode(field_names))
        .withColumn("field_id", F.expr("table || '_' || field"))
        .filter("NOT exists(longer, name -> startswith(field_id, name || '_'))")
        .select(*_EXPLORE_KEYS, "field_id", "table", "schema", columns.alias("columns"))
    )


def _build_dataset_urn(config: IngestConfig, table: Column) -> Column:
    platform = F.coalesce("platform", F.lit(config.platform or BI_PLATFORM))
    instance_prefix = f"{config.platform_instance}." if config.platform_instance else ""
    schema = config.schema or first_non_empty("schema", "'default'")
    return dataset_urn(
        platform, instance_prefix, schema, ".", table, env=config.environment
    )
