"""Catalog job entry points. Jobs that persist data write it under ``out``."""

from pyspark.sql import DataFrame, SparkSession

from storeline.catalog import deployment, models, reports, store, templates
from storeline.session import materialize, resolve_output_dir
from storeline.sources.files import read_input, stream_input
from storeline.sources.table import Table
from storeline.streaming.runner import AVAILABLE_NOW, TriggerConfig, run


def catalog_aspect_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the proposal stream into the stored catalog with last-write-wins semantics.

    A proposal replaces its aspect's entire value. Proposals are ordered by ID because producer
    clocks are unreliable. Returns one row per entity and aspect.
    """
    output_dir = resolve_output_dir(spark, out)
    proposals = stream_input(spark, data_dir, "aspect_proposals", pace.max_files)
    run([store.upsert_aspects(proposals, output_dir, pace)])
    return store.summarize_aspects(store.aspect_table(spark, output_dir).read())


def catalog_aspect_patch(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Apply proposals as add-only patches so that manual edits are preserved.

    Returns one row per entity with its first description and every upstream and term ever proposed.
    ``rescued_upstreams`` counts the upstreams that last-write-wins would have dropped.
    """
    return store.apply_patches(
        _read_proposals(spark, data_dir), resolve_output_dir(spark, out)
    )


def model_manifest_ingest(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish proposals for models and sources, linking each to its sibling warehouse dataset.

    The sibling link connects lineage between a model and the table it builds. Catalog descriptions
    take precedence over the manifest's, and nodes no longer in the manifest are soft-deleted.
    """
    nodes = read_input(spark, data_dir, "model_nodes")
    output_dir = f"{resolve_output_dir(spark, out)}/model_manifest"
    return models.ingest_manifest(nodes, _read_proposals(spark, data_dir), output_dir)


def model_compiled_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each transformation model's templated SQL without a warehouse connection.

    Lineage extraction requires plain SQL. ``undeclared`` lists tables that a model reads without
    declaring a dependency, and ``unresolved`` lists the template code that prevented rendering.
    """
    return templates.compile_models(_read_manifest(spark, data_dir))


def model_deploy_plan(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Generate view DDL for the models, grouped into waves whose statements can run in parallel.

    Models that can't be rendered are skipped, as is anything downstream of them or of a cycle. The
    remaining statements overwrite ``deploy_script`` in dependency order.
    """
    plan = materialize(deployment.build_deploy_plan(_read_manifest(spark, data_dir)))
    path = f"{resolve_output_dir(spark, out)}/deploy_script"
    Table(spark, path, file_format="text").replace(
        deployment.render_deploy_script(plan)
    )
    return plan


def lineage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lineage edges and fields per dataset to identify gaps in the catalog.

    Datasets referenced only as upstreams are included. Zero counts indicate missing lineage or a
    missing schema.
    """
    return reports.lineage_health(_read_proposals(spark, data_dir))


def dataset_search(
    spark: SparkSession, data_dir: str, *, text: str = "customers"
) -> DataFrame:
    """Return datasets whose name contains ``text``, along with their fields.

    Matching is literal and ASCII case-insensitive. Soft-deleted datasets are excluded, and a match
    with no fields produces one row with null field columns.
    """
    return reports.dataset_search(_read_proposals(spark, data_dir), text)


def catalog_column_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's column-level lineage as a flat edge table.

    Each row is a source and target column pair, with whether values are copied unchanged and the
    target's input count.
    """
    return reports.column_edges(_read_proposals(spark, data_dir))


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    manifests = [
        read_input(spark, data_dir, name) for name in ("model_nodes", "mart_nodes")
    ]
    return deployment.merge_manifests(*manifests)


def _read_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "aspect_proposals")
