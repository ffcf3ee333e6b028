"""Entity filtering and run statistics for BI ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.bi.config import IngestConfig
from storeline.bi.crawl import Crawl
from storeline.bi.edges import explore_name
from storeline.bi.nodes import projects
from storeline.functions.text import NameFilter
from storeline.operators.joins import skew_join
from storeline.operators.keyed import union_all

ENTITY_KEYS = ["project_uuid", "entity_type", "entity_id"]
ENTITY_TYPES = ("project", "space", "chart", "dashboard")


def scan_entities(crawl: Crawl, config: IngestConfig) -> DataFrame:
    """Return one row per scanned entity, with ``filtered`` and ``emitted`` flags.

    Scans every requested project and the listings of emitted projects. Entities are filtered by
    name; charts and dashboards are also filtered if they are listed in a space that isn't emitted.
    An entity that passes the filters is emitted if it was fetched successfully.
    """
    fetched_projects = projects(crawl, config).withColumn(
        "emitted", config.projects.allows(F.col("name"))
    )
    requested_projects = crawl.answers.filter("endpoint = 'project'").select(
        "project_uuid"
    )
    scanned_projects = requested_projects.join(
        fetched_projects, "project_uuid", "left"
    ).selectExpr(
        "project_uuid",
        "'project' AS entity_type",
        "project_uuid AS entity_id",
        "name",
        "emitted IS FALSE AS filtered",
        "emitted IS TRUE AS emitted",
        "IF(platform_fallback, warehouse_type, NULL) AS unknown_warehouse",
    )
    spaces = _get_listing_entries(crawl, "space", config.spaces).selectExpr(
        *ENTITY_KEYS,
        "name",
        "project_uuid AS parent_id",
        "denied AS filtered",
        "NOT denied AS emitted",
    )
    listed_entities = union_all(
        [spaces, _scan_charts_and_dashboards(crawl, config, spaces.filter("emitted"))]
    )
    emitted_projects = fetched_projects.filter("emitted").select("project_uuid")
    return union_all(
        [
            scanned_projects,
            skew_join(listed_entities, emitted_projects, ["project_uuid"]),
        ]
    )


def emitted_entities(scanned_df: DataFrame) -> DataFrame:
    """Return the emitted entities with their name and parent container."""
    return scanned_df.filter("emitted").select(*ENTITY_KEYS, "name", "parent_id")


def get_required_explores(crawl: Crawl, scanned_df: DataFrame) -> DataFrame:
    """Return the distinct explores used by emitted charts, with a ``resolved`` flag."""
    join_keys = ["project_uuid", "explore"]
    required_df = (
        scanned_df.filter("emitted AND explore IS NOT NULL")
        .select(*join_keys)
        .distinct()
    )
    fetched_df = crawl.accepted("explore").selectExpr(
        "project_uuid", "object_key explore", "1 found"
    )
    return required_df.join(fetched_df, join_keys, "left").selectExpr(
        *join_keys, "found IS NOT NULL AS resolved"
    )


def build_run_report(scanned_df: DataFrame, explores_df: DataFrame) -> DataFrame:
    """Return a single row of run counters and the warehouse types with no known platform."""
    counters = [
        f"count_if(entity_type = '{entity_type}' AND {condition}) AS {entity_type}s_{outcome}"
        for entity_type in ENTITY_TYPES
        for outcome, condition in (("scanned", "true"), ("filtered", "filtered"))
    ]
    return union_all([scanned_df, explores_df.select("resolved")]).selectExpr(
        *counters,
        "count_if(resolved) AS explores_resolved",
        "count_if(NOT resolved) AS explores_failed",
        "sort_array(collect_set(unknown_warehouse) FILTER (WHERE emitted)) AS platform_fallbacks",
    )


def _get_listing_entries(
    crawl: Crawl, entity_type: str, name_filter: NameFilter
) -> DataFrame:
    listing_df = crawl.listed(f"{entity_type}s").withColumn(
        "denied", ~name_filter.allows(F.col("name"))
    )
    return listing_df.selectExpr(
        "project_uuid",
        f"'{entity_type}' AS entity_type",
        "uuid AS entity_id",
        "name",
        "nullif(spaceUuid, '') AS listed_in",
        "denied",
    )


def _scan_charts_and_dashboards(
    crawl: Crawl, config: IngestConfig, emitted_spaces: DataFrame
) -> DataFrame:
    """Scan charts and dashboards, using listings for scope and details for name and container."""

    def get_details(entity_type: str) -> DataFrame:
        return crawl.accepted(entity_type).selectExpr(
            "project_uuid",
            f"'{entity_type}' AS entity_type",
            "object_key AS entity_id",
            "results.name",
            "results.spaceUuid AS saved_in",
            "true AS fetched",
            "results",
        )

    def join_emitted_spaces(
        df: DataFrame, space_col: str, output_col: str
    ) -> DataFrame:
        spaces = emitted_spaces.select("project_uuid", "entity_id", "entity_id")
        join_keys = ["project_uuid", space_col]
        return skew_join(df, spaces.toDF(*join_keys, output_col), join_keys, "left")

    listing_df = _get_listing_entries(crawl, "chart", config.charts).unionByName(
        _get_listing_entries(crawl, "dashboard", config.dashboards)
    )
    charts_df = get_details("chart").withColumn("explore", explore_name())
    details_df = union_all(
        [charts_df.drop("results"), get_details("dashboard").drop("results")]
    )
    entities_df = listing_df.drop("name").join(details_df, ENTITY_KEYS, "left")
    entities_df = join_emitted_spaces(entities_df, "listed_in", "open_listing")
    entities_df = join_emitted_spaces(entities_df, "saved_in", "parent_id")
    is_filtered = "denied OR (listed_in IS NOT NULL AND open_listing IS NULL)"
    return entities_df.selectExpr(
        *ENTITY_KEYS,
        "name",
        "parent_id",
        "explore",
        f"{is_filtered} AS filtered",
        f"fetched IS TRUE AND NOT ({is_filtered}) AS emitted",
    )
