"""Map crawled projects, containers, charts and dashboards to catalog entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.bi.config import BI_PLATFORM, WAREHOUSE_PLATFORMS, IngestConfig
from storeline.bi.crawl import Crawl
from storeline.functions import urns
from storeline.functions.text import compact_array, first_non_empty, map_value
from storeline.functions.times import parse_timestamp
from storeline.operators.joins import skew_join
from storeline.operators.keyed import union_all

# Maps the BI tool's chart kinds to catalog chart types.
CHART_TYPES = {
    "area": "AREA",
    "big_number": "TEXT",
    "cartesian": "BAR",
    "funnel": "BAR",
    "horizontal_bar": "BAR",
    "line": "LINE",
    "mixed": "BAR",
    "pie": "PIE",
    "scatter": "SCATTER",
    "table": "TABLE",
    "treemap": "TABLE",
    "vertical_bar": "BAR",
}

_WAREHOUSE_TYPE_FIELD = "results.warehouseConnection.type"
_UPDATED_BY_FIELD = "results.updatedByUser"


def projects(crawl: Crawl, config: IngestConfig) -> DataFrame:
    """Return accepted projects with their warehouse platform.

    ``platform_fallback`` flags a warehouse type that is set but not recognized.
    """
    warehouse_type = F.col(_WAREHOUSE_TYPE_FIELD)
    mapped_platform = map_value(
        warehouse_type, {name: name for name in WAREHOUSE_PLATFORMS}
    )
    platform = F.lit(config.platform) if config.platform else mapped_platform
    return crawl.accepted("project").select(
        "project_uuid",
        "results.name",
        F.col("results.organizationUuid").alias("organization_uuid"),
        F.col("results.type").alias("project_type"),
        warehouse_type.alias("warehouse_type"),
        F.coalesce(platform, F.lit(BI_PLATFORM)).alias("platform"),
        (platform.isNull() & first_non_empty(_WAREHOUSE_TYPE_FIELD).isNotNull()).alias(
            "platform_fallback"
        ),
    )


def container_tree(crawl: Crawl, config: IngestConfig) -> DataFrame:
    """Build the hierarchy of projects, spaces and, optionally, organizations. Spaces never nest."""
    accepted_projects = projects(crawl, config)
    warehouse_columns = ["warehouse_type", "platform", "platform_fallback"]
    organization_id = F.when(
        F.lit(config.include_organization), F.col("organization_uuid")
    )

    def to_containers(
        df: DataFrame, subtype: str, uuid_column: str, parent_id: Column, url: Column
    ):
        return df.select(
            "project_uuid",
            F.lit(subtype).alias("subtype"),
            F.col(uuid_column).alias("container_id"),
            "name",
            parent_id.alias("parent_id"),
            url.alias("url"),
            *warehouse_columns,
        )

    spaces = skew_join(
        crawl.listed("spaces"), accepted_projects.drop("name"), ["project_uuid"]
    )
    space_url = _build_url(config, "/spaces/", F.col("uuid"))
    levels = [
        to_containers(
            accepted_projects,
            "Project",
            "project_uuid",
            organization_id,
            _build_url(config),
        ),
        to_containers(spaces, "Folder", "uuid", F.col("project_uuid"), space_url),
    ]
    if config.include_organization:
        organizations = accepted_projects.filter(
            "organization_uuid IS NOT NULL"
        ).selectExpr(
            "'Organization' AS subtype",
            "organization_uuid container_id",
            "organization_uuid name",
        )
        levels.append(organizations.distinct())
    return union_all(levels)


def chart_nodes(crawl: Crawl, config: IngestConfig) -> DataFrame:
    """Return all accepted charts, using the chart kind from the list endpoint when available."""
    listed_charts = crawl.listed("charts").select(
        "project_uuid",
        F.col("uuid").alias("object_key"),
        first_non_empty("chartKind", "chartType").alias("listed_kind"),
    )
    chart_kind = first_non_empty(
        "listed_kind", "results.chartKind", "results.chartType"
    )
    return (
        crawl.accepted("chart")
        .join(listed_charts, ["project_uuid", "object_key"], "left")
        .select(
            *_common_columns("chart_uuid"),
            chart_kind.alias("chart_kind"),
            map_value(chart_kind, CHART_TYPES).alias("chart_type"),
            _build_url(config, "/saved/", F.col("object_key"), "/view").alias("url"),
            *_owner_columns(),
        )
    )


def chart_properties(crawl: Crawl) -> DataFrame:
    """Return each accepted chart's custom ``properties``. Missing values become empty strings."""
    listed_charts = crawl.listed("charts").selectExpr(
        "project_uuid", "uuid object_key", "struct(*) entry"
    )
    property_sources = {
        "projectUuid": ["project_uuid"],
        "chartUuid": ["object_key"],
        "chartKind": [
            "entry.chartKind",
            "entry.chartType",
            "results.chartKind",
            "results.chartType",
        ],
        "chartType": ["entry.chartType", "results.chartType"],
        "tableName": ["results.tableName"],
        "spaceName": ["results.spaceName", "entry.spaceName"],
        "slug": ["results.slug", "entry.slug"],
    }
    properties = [
        F.coalesce(first_non_empty(*columns), F.lit("")).alias(name)
        for name, columns in property_sources.items()
    ]
    charts = crawl.accepted("chart").join(
        listed_charts, ["project_uuid", "object_key"], "left"
    )
    return charts.select(
        *_common_columns("chart_uuid")[:2], F.struct(*properties).alias("properties")
    )


def dashboard_nodes(crawl: Crawl, config: IngestConfig) -> DataFrame:
    """Return all accepted dashboards, including those with no charts."""
    return crawl.accepted("dashboard").select(
        *_common_columns("dashboard_uuid"),
        F.size(compact_array("results.tiles")).alias("tile_count"),
        _build_url(config, "/dashboards/", F.col("object_key"), "/view").alias("url"),
        *_owner_columns(),
    )


def owner_urn() -> Column:
    """Build the owner URN from the user who last modified the chart or dashboard."""
    return F.expr(
        f"'{urns.USER}' || coalesce(nullif({_UPDATED_BY_FIELD}.email, ''), {_UPDATED_BY_FIELD}.userUuid)"
    )


def _owner_columns() -> list[Column]:
    full_name = f"concat_ws(' ', nullif({_UPDATED_BY_FIELD}.firstName, ''), nullif({_UPDATED_BY_FIELD}.lastName, ''))"
    owner_name = F.expr(
        f"coalesce(nullif({full_name}, ''), {_UPDATED_BY_FIELD}.userUuid)"
    )
    return [owner_urn().alias("owner_urn"), owner_name.alias("owner_name")]


def _common_columns(uuid_column: str) -> list[Column]:
    return [
        F.col("project_uuid"),
        F.col("object_key").alias(uuid_column),
        F.col("results.name"),
        F.expr("coalesce(results.description, '') AS description"),
        parse_timestamp("results.updatedAt").alias("updated_at"),
    ]


def _build_url(config: IngestConfig, *path_parts: Column | str) -> Column:
    project_url_parts = (
        config.base_url.rstrip("/"),
        "/projects/",
        F.col("project_uuid"),
    )
    return urns.concat_parts(*project_url_parts, *path_parts)
