"""Entry points for the BI jobs.

All jobs except response validation process the latest crawl. ``options`` are the fields of
``config.IngestConfig``. Jobs that write output do so under ``out``.
"""

from pyspark.sql import DataFrame, SparkSession

from storeline.bi import edges, impact, ingest, nodes, scope
from storeline.bi.config import IngestConfig
from storeline.bi.crawl import (
    REQUEST_KEYS,
    Crawl,
    get_rejected_responses,
    validate_responses,
)
from storeline.session import materialize, resolve_output_dir
from storeline.sources.files import read_input
from storeline.sources.table import publish_table

# By default, ingestion excludes work-in-progress content.
DEFAULT_SCOPE = {
    "projects": {"deny": ["sandbox"]},
    "spaces": {"deny": ["private"]},
    "charts": {"deny": [".*draft"]},
    "dashboards": {"deny": ["tmp"]},
}


def bi_catalog_ingest(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **options: object
) -> DataFrame:
    """Publish catalog proposals for BI content and soft deletes, and return the emitted entities.

    Projects, spaces, charts and dashboards that pass the name filters are emitted with their owners
    and lineage. Also writes the rejected responses and a run report; see ``ingest.ingest``.
    """
    config = IngestConfig.from_options({**DEFAULT_SCOPE, **options})
    return ingest.ingest(
        _read_latest_crawl(spark, data_dir),
        config,
        f"{resolve_output_dir(spark, out)}/bi_ingest",
    )


def bi_chart_proposals(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **options: object
) -> DataFrame:
    """Publish only the chart and container proposals, and return each chart as written.

    The proposals match those of ``bi_catalog_ingest``: properties, input datasets (as both
    ``inputs`` and ``inputEdges``) and input fields. Field paths are included because the catalog
    drops input fields that lack one.
    """
    config = IngestConfig.from_options({**DEFAULT_SCOPE, **options})
    output_dir = f"{resolve_output_dir(spark, out)}/bi_charts"
    return ingest.write_chart_proposals(
        _read_latest_crawl(spark, data_dir), config, output_dir
    )


def bi_ingest_report(
    spark: SparkSession, data_dir: str, *, out: str | None = None, **options: object
) -> DataFrame:
    """Report scanned, filtered and resolved counts without publishing any proposals.

    Use this as a dry run to test name filters. Explores that couldn't be fetched are written to
    ``failed_explores``.
    """
    config = IngestConfig.from_options({**DEFAULT_SCOPE, **options})
    crawl = _read_latest_crawl(spark, data_dir).parsed_once()
    scanned = materialize(scope.scan_entities(crawl, config))
    return ingest.build_ingest_report(
        crawl, scanned, f"{resolve_output_dir(spark, out)}/bi_report"
    )


def bi_stale_entities(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Propose soft deletes for entities that have become stale since the previous crawl.

    An entity is stale if the latest crawl doesn't list it or failed to fetch it. Nothing is
    hard-deleted, so an entity's annotations are preserved if it reappears.
    """
    output_dir = f"{resolve_output_dir(spark, out)}/bi_stale"
    return ingest.soft_delete_stale_entities(
        read_input(spark, data_dir, "bi_responses"), output_dir
    )


def bi_response_validation(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate the latest response to each request in every crawl, and quarantine rejected ones.

    Returns one row per request, with its attempt count and verdict: ``ok``, ``no_response``,
    ``unauthorized``, ``http_error``, ``not_json`` or ``not_ok``.
    """
    classified_responses = materialize(
        validate_responses(read_input(spark, data_dir, "bi_responses"))
    )
    publish_table(
        get_rejected_responses(classified_responses),
        f"{resolve_output_dir(spark, out)}/rejected_responses",
    )
    return classified_responses.select(
        *REQUEST_KEYS, "attempts", "response_id", "verdict", "result_count"
    )


def bi_container_tree(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Return projects and spaces with their parent, URL and warehouse platform.

    These are the catalog containers for charts and dashboards. ``platform_fallback`` flags an
    unrecognized warehouse type, whose tables won't match the catalog's datasets.
    """
    return nodes.container_tree(
        _read_latest_crawl(spark, data_dir), IngestConfig.from_options(options)
    )


def bi_chart_nodes(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
    """Return saved charts with their kind, URL, owner and last modified time.

    The BI tool's chart kinds are mapped to the catalog's chart types. The owner is the user who
    last modified the chart.
    """
    return nodes.chart_nodes(
        _read_latest_crawl(spark, data_dir), IngestConfig.from_options(options)
    )


def bi_dashboard_nodes(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Return dashboards with their tile count, URL, owner and last modified time.

    Unlike ``bi_dashboard_chart_edges``, this includes dashboards with no charts.
    """
    return nodes.dashboard_nodes(
        _read_latest_crawl(spark, data_dir), IngestConfig.from_options(options)
    )


def bi_chart_dataset_edges(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Return the warehouse datasets that each chart queries.

    A chart depends on every table in its explore. If the explore couldn't be fetched, the chart's
    own table is used as a fallback and ``from_explore`` is false.
    """
    return edges.chart_dataset_edges(
        _read_latest_crawl(spark, data_dir), IngestConfig.from_options(options)
    )


def bi_chart_column_edges(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Return the warehouse columns referenced by each chart's dimensions and metrics.

    Each field is looked up in the chart's explore, and its columns are extracted from its SQL. This
    extends column-level lineage to the chart.
    """
    return edges.chart_column_edges(
        _read_latest_crawl(spark, data_dir), IngestConfig.from_options(options)
    )


def bi_dashboard_chart_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved charts referenced by each dashboard's tiles.

    The result has one row per dashboard and chart. Edges to charts that couldn't be fetched are
    kept, with ``chart_known`` set to false.
    """
    return edges.dashboard_chart_edges(_read_latest_crawl(spark, data_dir))


def dashboard_source_datasets(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Return the direct and transitive upstream datasets of each dashboard.

    Use this to find the dashboards affected by a broken dataset. ``hops`` is 0 for datasets that a
    chart reads directly, and ``charts`` counts the charts that depend on the dataset.
    """
    config = IngestConfig.from_options(options)
    proposals = read_input(spark, data_dir, "aspect_proposals")
    return edges.dashboard_source_datasets(
        _read_latest_crawl(spark, data_dir), config, proposals
    )


def source_column_impact(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Return the charts and dashboards that depend on each source database column.

    Run this before altering or dropping a column. Each column is traced through its feed and the
    catalog's column-level lineage. Columns with no downstream chart get one row with a null chart.
    """
    tables = [
        read_input(spark, data_dir, name) for name in ("db_objects", "aspect_proposals")
    ]
    crawl = _read_latest_crawl(spark, data_dir).parsed_once()
    return impact.source_column_impact(
        *tables, crawl, IngestConfig.from_options(options)
    )


def _read_latest_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    return Crawl.newest(read_input(spark, data_dir, "bi_responses"))
