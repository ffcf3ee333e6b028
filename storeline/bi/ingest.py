"""End-to-end BI ingestion: turn a crawl into catalog proposals, soft deletes and a run report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.bi import edges, nodes, scope
from storeline.bi.config import BI_PLATFORM, IngestConfig
from storeline.bi.crawl import Crawl, get_latest_crawl_numbers, get_rejected_responses
from storeline.bi.scope import ENTITY_KEYS
from storeline.catalog.proposals import (
    lines,
    proposal,
    publish_proposals,
    read_proposals,
    record,
    status_proposal,
    track_removals,
)
from storeline.functions import urns
from storeline.functions.text import compact_array
from storeline.operators.joins import lookup
from storeline.operators.keyed import find_new_rows
from storeline.session import run_concurrently, materialize
from storeline.sources.files import create_empty_df
from storeline.sources.table import Table, publish_table


def ingest(crawl: Crawl, config: IngestConfig, output_dir: str) -> DataFrame:
    """Ingest a crawl and return the emitted entities.

    Overwrites ``proposals``, ``rejected``, ``report`` and ``failed_explores`` in ``output_dir``.
    Also maintains the ``entities`` state table, which the next run uses to detect removals.
    """
    spark = crawl.answers.sparkSession
    crawl = crawl.parsed_once()
    scanned = materialize(scope.scan_entities(crawl, config))
    emitted = scope.emitted_entities(scanned)

    def write_proposals() -> None:
        entity_state = track_removals(
            Table(spark, f"{output_dir}/entities"), emitted, ENTITY_KEYS
        )
        publish_proposals(
            output_dir,
            _status_proposals(entity_state, F.col("removed")),
            _container_proposals(crawl, config, emitted),
            _chart_proposals(crawl, config, emitted),
            _dashboard_proposals(crawl, config, emitted),
        )

    run_concurrently(
        spark,
        write_proposals,
        lambda: publish_table(
            get_rejected_responses(crawl.answers), f"{output_dir}/rejected"
        ),
        lambda: publish_table(
            build_ingest_report(crawl, scanned, output_dir), f"{output_dir}/report"
        ),
    )
    return emitted


def write_chart_proposals(
    crawl: Crawl, config: IngestConfig, output_dir: str
) -> DataFrame:
    """Overwrite ``proposals`` with chart and container proposals, then read the charts back."""
    crawl = crawl.parsed_once()
    emitted = materialize(scope.emitted_entities(scope.scan_entities(crawl, config)))
    proposals = [
        builder(crawl, config, emitted)
        for builder in (_container_proposals, _chart_proposals)
    ]
    published_proposals = read_proposals(publish_proposals(output_dir, *proposals))

    def parse_aspect(aspect_name: str, schema_suffix: str) -> DataFrame:
        parsed_fields = F.inline(
            F.array(
                F.from_json(
                    "value", f"customProperties map<string, string>{schema_suffix}"
                )
            )
        )
        project_uuid = F.expr(
            "coalesce(customProperties.projectUuid, origin.projectUuid)"
        )
        return (
            published_proposals.filter(F.col("aspect") == aspect_name)
            .select("*", parsed_fields)
            .withColumn("project_uuid", project_uuid)
        )

    charts = parse_aspect(
        "chartInfo",
        ", inputs array<string>, inputEdges array<struct<destinationUrn: string>>",
    )
    fields = parse_aspect(
        "inputFields",
        ", fields array<struct<schemaFieldUrn: string, schemaField: struct<fieldPath: string>>>",
    ).select("project_uuid", "entity_urn", "fields")
    projects = parse_aspect("containerProperties", "").selectExpr(
        "project_uuid", "customProperties.projectType"
    )
    charts = charts.join(fields, ["project_uuid", "entity_urn"], "left")
    return lookup(charts, projects.dropna(), "project_uuid").selectExpr(
        "project_uuid",
        "customProperties.chartUuid AS chart_uuid",
        "entity_urn AS chart_urn",
        "inputs",
        "inputEdges.destinationUrn AS input_edges",
        "coalesce(fields.schemaFieldUrn, array()) AS field_urns",
        "coalesce(fields.schemaField.fieldPath, array()) AS field_paths",
        "customProperties.chartKind AS chart_kind",
        "customProperties.chartType AS source_chart_type",
        "customProperties.tableName AS table_name",
        "customProperties.spaceName AS space_name",
        "customProperties.slug AS slug",
        "projectType AS project_type",
    )


def build_ingest_report(crawl: Crawl, scanned: DataFrame, output_dir: str) -> DataFrame:
    """Write unresolved explores to ``failed_explores`` and return the run report."""
    explores = scope.get_required_explores(crawl, scanned)
    publish_table(
        explores.filter("NOT resolved").drop("resolved"),
        f"{output_dir}/failed_explores",
    )
    return scope.build_run_report(scanned, explores)


def soft_delete_stale_entities(responses: DataFrame, output_dir: str) -> DataFrame:
    """Propose soft deletes for entities emitted by the previous crawl but not the latest.

    Returns the stale entities. Each crawl's emitted entities are persisted; those of the previous
    crawl are computed only if no earlier run saved them.
    """
    spark = responses.sparkSession
    crawl_numbers = get_latest_crawl_numbers(responses, 2)

    def load_or_compute_emitted(crawl_no: int) -> DataFrame:
        emitted_table = Table(spark, f"{output_dir}/emitted/crawl_{crawl_no}")
        if emitted_table.exists() and crawl_no != crawl_numbers[0]:
            return emitted_table.read()
        crawl = Crawl.numbered(responses, crawl_no).parsed_once()
        return emitted_table.replace(
            scope.emitted_entities(scope.scan_entities(crawl, IngestConfig()))
        )

    emitted = run_concurrently(
        spark,
        *[
            lambda crawl_no=crawl_no: load_or_compute_emitted(crawl_no)
            for crawl_no in crawl_numbers
        ],
    )
    if len(emitted) == 2:
        stale = find_new_rows(emitted[1], emitted[0], ENTITY_KEYS)
    else:
        stale = create_empty_df(
            spark, ", ".join(f"{name} string" for name in (*ENTITY_KEYS, "name"))
        )
    stale = stale.selectExpr(*ENTITY_KEYS, "name AS last_name")
    publish_proposals(output_dir, _status_proposals(stale, True))
    return stale


def _container_urn(*path: Column | str) -> Column:
    return urns.concat_parts(
        urns.CONTAINER, F.md5(F.concat_ws("/", F.lit(BI_PLATFORM), *path))
    )


def _content_urn(prefix: str, uuid: Column) -> Column:
    return urns.concat_parts(f"{prefix}({BI_PLATFORM},", uuid, ")")


def _with_urn(entities: DataFrame) -> DataFrame:
    entity_type = F.col("entity_type")
    uuid = F.col("entity_id")
    urn = (
        F.when(entity_type == "project", _container_urn("project_uuid"))
        .when(entity_type == "space", _container_urn("project_uuid", uuid))
        .when(entity_type == "chart", _content_urn(urns.CHART, uuid))
        .otherwise(_content_urn(urns.DASHBOARD, uuid))
    )
    return entities.withColumn("urn", urn)


def _status_proposals(entities: DataFrame, removed: Column | bool) -> DataFrame:
    kind = F.expr("IF(entity_type IN ('project', 'space'), 'container', entity_type)")
    return lines(_with_urn(entities), status_proposal(kind, F.col("urn"), removed))


def _container_proposals(
    crawl: Crawl, config: IngestConfig, emitted: DataFrame
) -> DataFrame:
    tree = nodes.container_tree(crawl, config)
    in_scope = emitted.filter("entity_type IN ('project', 'space')").selectExpr(
        "project_uuid",
        "IF(entity_type = 'project', 'Project', 'Folder') AS subtype",
        "entity_id AS container_id",
    )
    containers = tree.join(in_scope, in_scope.columns)
    if config.include_organization:
        parents = containers.filter("subtype = 'Project'").selectExpr(
            "parent_id AS container_id"
        )
        organizations = tree.filter("subtype = 'Organization'")
        containers = containers.unionByName(
            organizations.join(parents.distinct(), "container_id")
        )
    project_prefix = F.expr("IF(subtype = 'Folder', project_uuid, NULL)")
    urn = _container_urn(project_prefix, "container_id")
    properties = record(
        name=F.col("name"),
        externalUrl=F.col("url"),
        customProperties=record(
            projectUuid=F.col("project_uuid"),
            projectType=F.expr(
                "IF(subtype = 'Project', coalesce(project_type, ''), NULL)"
            ),
            warehouseType=F.expr(
                "coalesce(warehouse_type, IF(subtype = 'Project', '', NULL))"
            ),
            platform=F.col("platform"),
        ),
    )
    project_types = nodes.projects(crawl, config).select("project_uuid", "project_type")
    return lines(
        lookup(containers, project_types, "project_uuid"),
        proposal("container", urn, "containerProperties", properties),
        proposal("container", urn, "subTypes", record(typeNames=F.array("subtype"))),
        _parent_container_aspect("container", urn, _container_urn("parent_id")),
    )


def _chart_proposals(
    crawl: Crawl, config: IngestConfig, emitted: DataFrame
) -> DataFrame:
    charts = nodes.chart_nodes(crawl, config).join(
        nodes.chart_properties(crawl), edges.CHART_KEYS
    )
    charts = _filter_in_scope(charts, emitted, "chart")
    urn = _content_urn(urns.CHART, F.col("chart_uuid"))
    chart_info = {"type": F.col("chart_type"), "customProperties": F.col("properties")}
    if not config.lineage:
        return lines(charts, *_content_aspects("chart", urn, config, **chart_info))

    def build_input_field(column_ref: Column) -> Column:
        string_type = record(
            type=F.create_map(F.lit("com.linkedin.schema.StringType"), F.struct())
        )
        return record(
            schemaFieldUrn=urns.field_urn(
                column_ref["dataset_urn"], column_ref["column_name"]
            ),
            schemaField=record(
                fieldPath=column_ref["column_name"], type=string_type, nativeDataType=""
            ),
        )

    datasets = (
        edges.chart_dataset_edges(crawl, config)
        .groupBy(*edges.CHART_KEYS)
        .agg(F.sort_array(F.collect_list("dataset_urn")).alias("datasets"))
    )
    fields = (
        edges.chart_column_edges(crawl, config)
        .groupBy(*edges.CHART_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list((position, dataset_urn, column_name))) AS fields"
            )
        )
    )
    chart_info |= {
        "inputs": compact_array("datasets"),
        "inputEdges": _to_edge_structs("datasets"),
    }
    input_fields = record(fields=F.transform("fields", build_input_field))
    return lines(
        charts.join(datasets, edges.CHART_KEYS, "left").join(
            fields, edges.CHART_KEYS, "left"
        ),
        *_content_aspects("chart", urn, config, **chart_info),
        F.when(
            F.isnotnull("fields"),
            proposal(
                "chart",
                urn,
                "inputFields",
                input_fields,
                projectUuid=F.col("project_uuid"),
            ),
        ),
    )


def _dashboard_proposals(
    crawl: Crawl, config: IngestConfig, emitted: DataFrame
) -> DataFrame:
    join_keys = ["project_uuid", "dashboard_uuid"]
    tile = F.struct(
        "first_tile", _content_urn(urns.CHART, F.col("chart_uuid")).alias("urn")
    )
    ordered_chart_urns = F.sort_array(F.collect_list(tile))["urn"]
    charts_by_dashboard = (
        edges.dashboard_tiles(crawl)
        .groupBy(*join_keys)
        .agg(ordered_chart_urns.alias("charts"))
    )
    dashboards = _filter_in_scope(
        nodes.dashboard_nodes(crawl, config), emitted, "dashboard"
    )
    urn = _content_urn(urns.DASHBOARD, F.col("dashboard_uuid"))
    properties = record(tileCount=F.col("tile_count").cast("string"))
    aspects = _content_aspects(
        "dashboard",
        urn,
        config,
        chartEdges=_to_edge_structs("charts"),
        customProperties=properties,
    )
    return lines(dashboards.join(charts_by_dashboard, join_keys, "left"), *aspects)


def _filter_in_scope(
    entities: DataFrame, emitted: DataFrame, entity_type: str
) -> DataFrame:
    in_scope = emitted.filter(F.col("entity_type") == entity_type).selectExpr(
        "project_uuid", f"entity_id AS {entity_type}_uuid", "parent_id"
    )
    return entities.join(in_scope, in_scope.columns[:2])


def _content_aspects(
    kind: str, urn: Column, config: IngestConfig, **extra_fields: Column
) -> list[Column]:
    """Build the aspects common to charts and dashboards: info, container and optional ownership."""
    info = record(
        title=F.col("name"),
        description=F.col("description"),
        externalUrl=F.col("url"),
        lastModified=record(time=F.unix_millis("updated_at")),
        **extra_fields,
    )
    aspects = [
        proposal(kind, urn, f"{kind}Info", info),
        _parent_container_aspect(
            kind, urn, _container_urn("project_uuid", "parent_id")
        ),
    ]
    if config.owners:
        owners = record(
            owners=F.array(record(owner=F.col("owner_urn"), type="TECHNICAL_OWNER"))
        )
        aspects.append(
            F.when(F.isnotnull("owner_urn"), proposal(kind, urn, "ownership", owners))
        )
    return aspects


def _parent_container_aspect(kind: str, urn: Column, parent_urn: Column) -> Column:
    container_proposal = proposal(kind, urn, "container", record(container=parent_urn))
    return F.when(F.isnotnull("parent_id"), container_proposal)


def _to_edge_structs(urns_column: str) -> Column:
    return F.transform(
        compact_array(urns_column), lambda urn: record(destinationUrn=urn)
    )
