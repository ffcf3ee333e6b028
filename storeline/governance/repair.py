"""Restore feed metadata that a crawl has overwritten in the catalog.

Crawlers overwrite entire aspects and have no access to a feed's lineage or glossary terms. This
metadata can be derived from the system catalogs and the glossary, so it is regenerated and upserted
into the catalog. Other aspects are unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.catalog import aspects
from storeline.catalog.proposals import AuditStamp, publish_proposals, read_proposals
from storeline.catalog.reports import lineage_health
from storeline.functions import urns
from storeline.governance import terms
from storeline.governance.glossary import glossary_proposals, glossary_tree
from storeline.lineage import feeds
from storeline.operators.keyed import first_per_key, union_all
from storeline.session import run_concurrently
from storeline.sources.table import publish_table

_ASPECT_KEYS = ["entity_urn", "aspect"]
_CONTENT_COLUMNS = (
    "upstreams",
    "field_lineage",
    "fields",
    "description",
    "removed",
    "terms",
    "stamps",
    "value",
)

_AUDIT_STAMP_SCHEMA = "struct<time: bigint, actor: string>"
_TERMS_FIELDS = f"terms: array<struct<urn: string>>, auditStamp: {_AUDIT_STAMP_SCHEMA}"
# Combined schema of all aspects that a repair writes.
_ASPECT_SCHEMA = f"""struct<
    upstreams: array<struct<dataset: string, type: string, auditStamp: {_AUDIT_STAMP_SCHEMA}>>,
    fineGrainedLineages: array<struct<
        upstreams: array<string>, downstreams: array<string>, transformOperation: string>>,
    fields: array<struct<fieldPath: string, nativeDataType: string, description: string>>,
    editableSchemaFieldInfo: array<struct<
        fieldPath: string, description: string, glossaryTerms: struct<{_TERMS_FIELDS}>>>,
    description: string, created: {_AUDIT_STAMP_SCHEMA}, lastModified: {_AUDIT_STAMP_SCHEMA}, {_TERMS_FIELDS}>"""


def repair_catalog(
    current_aspects: DataFrame,
    db_objects: DataFrame,
    glossary: DataFrame,
    stamp: AuditStamp,
    output_dir: str,
) -> DataFrame:
    """Upsert the feeds' aspects into ``current_aspects`` and return the repaired catalog.

    Overwrites ``proposals``, ``glossary/proposals``, ``catalog`` and ``health`` under
    ``output_dir``.
    """
    published_proposals, _ = run_concurrently(
        current_aspects.sparkSession,
        lambda: publish_proposals(
            output_dir, _feed_proposals(db_objects, glossary, stamp)
        ),
        lambda: publish_proposals(
            f"{output_dir}/glossary", glossary_proposals(glossary_tree(glossary))
        ),
    )
    all_aspects = union_all(
        [current_aspects, _to_log_schema(read_proposals(published_proposals))]
    )
    outcome = "IF(count(value) = 0, 'kept', IF(count(*) = 2, 'replaced', 'added'))"
    latest_content = F.max_by(F.struct(*_CONTENT_COLUMNS), F.isnotnull("value")).alias(
        "newer"
    )
    repaired = all_aspects.groupBy(*_ASPECT_KEYS).agg(
        F.expr(f"{outcome} AS outcome"), latest_content
    )
    catalog = publish_table(
        repaired.select(*_ASPECT_KEYS, "outcome", "newer.*"), f"{output_dir}/catalog"
    )
    publish_table(
        lineage_health(catalog.withColumn("proposal_id", F.lit(0))),
        f"{output_dir}/health",
    )
    return catalog


def summarize_catalog(catalog: DataFrame) -> DataFrame:
    """Return the repair outcome, entry counts and audit details for each entity and aspect."""
    entries = f"""CASE WHEN aspect = '{aspects.LINEAGE}' THEN upstreams.dataset
        WHEN aspect IN ('{aspects.SCHEMA}', '{aspects.EDITABLE_SCHEMA}') THEN fields.name
        WHEN aspect = '{aspects.TERMS}' THEN terms END"""
    edges = """flatten(array_compact(transform(field_lineage, entry -> transform(entry.sources,
        source -> IF(entry.field || source.dataset || source.field IS NULL,
            NULL, (entry.field, source))))))"""

    def count_distinct(array_expr: str) -> str:
        return f"coalesce(array_size(array_distinct(array_compact({array_expr}))), 0)"

    return catalog.selectExpr(
        *_ASPECT_KEYS,
        "outcome",
        f"{count_distinct(entries)} AS entries",
        f"IF(aspect = '{aspects.LINEAGE}', {count_distinct(edges)}, 0) AS column_edges",
        "coalesce(array_size(stamps), 0) AS stamps",
        "timestamp_millis(get(stamps, 0).time) AS stamped_at",
        "get(stamps, 0).actor AS stamped_by",
    )


def _feed_proposals(
    db_objects: DataFrame, glossary: DataFrame, stamp: AuditStamp
) -> DataFrame:
    """Build one proposal per copy and aspect. On name collisions, keep one copy without merging."""
    hops = first_per_key(
        feeds.feed_hops(db_objects), ["downstream_urn"], "upstream_urn", "carried"
    )
    copy_rank = F.expr(
        "rank() OVER (PARTITION BY dataset_urn ORDER BY schema_name, table_name, copy_no)"
    )
    ranked_links = terms.column_term_links(db_objects, glossary).withColumn(
        "place", copy_rank
    )
    proposal_dfs = [
        feeds.hop_proposals(hops, stamp),
        feeds.schema_proposals(feeds.topic_schemas(db_objects), stamp),
        terms.dataset_proposals(terms.dataset_term_links(db_objects, glossary), stamp),
        terms.column_proposals(db_objects, ranked_links.filter("place = 1"), stamp),
    ]
    key = F.json_tuple("value", "entityUrn", "aspectName").alias(*_ASPECT_KEYS)
    return first_per_key(
        union_all(proposal_dfs).select(key, "value"), _ASPECT_KEYS, "value"
    ).select("value")


def _to_log_schema(proposals: DataFrame) -> DataFrame:
    """Convert published proposals to the catalog log schema, including terms and audit stamps."""

    def extract_field_name(urn: str, dataset: str) -> str:
        return f"substr(left({urn}, length({urn}) - 1), length('{urns.FIELD}(' || {dataset}) + 2)"

    def extract_term_ids(links: str) -> str:
        return (
            f"transform({links}.urn, urn -> substr(urn, {len(urns.GLOSSARY_TERM) + 1}))"
        )

    upstream = "v.upstreams[0].dataset"
    stamps = """array(v.upstreams.auditStamp, v.editableSchemaFieldInfo.glossaryTerms.auditStamp,
        array(v.auditStamp, v.created, v.lastModified))"""
    return proposals.select(
        "*", F.from_json("value", _ASPECT_SCHEMA).alias("v")
    ).selectExpr(
        *_ASPECT_KEYS,
        "transform(v.upstreams, edge -> struct(edge.dataset, edge.type)) AS upstreams",
        f"""transform(v.fineGrainedLineages, entry -> struct(
            {extract_field_name("entry.downstreams[0]", "entity_urn")} AS field,
            entry.transformOperation AS operation,
            transform(entry.upstreams, urn -> struct(
                {upstream} AS dataset, {extract_field_name("urn", upstream)} AS field)) AS sources
        )) AS field_lineage""",
        f"""coalesce(
            transform(v.fields, f -> struct(
                f.fieldPath AS name, f.nativeDataType AS type, f.description, NULL AS terms)),
            transform(v.editableSchemaFieldInfo, f -> struct(
                f.fieldPath AS name, NULL AS type, f.description,
                {extract_term_ids("f.glossaryTerms.terms")} AS terms))) AS fields""",
        "v.description",
        f"{extract_term_ids('v.terms')} AS terms",
        f"array_compact(flatten(array_compact({stamps}))) AS stamps",
        "value",
    )
