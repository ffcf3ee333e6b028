"""Audit the catalog for missing feed lineage and schemas.

Crawlers replace entire aspects, so any crawl can overwrite what ``feeds`` published.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.catalog import aspects
from storeline.lineage.feeds import feed_copies

_LINKED_FIELDS = """filter(field_lineage, entry -> exists(entry.sources,
    source -> source.dataset = upstream_urn AND source.field = entry.field)).field"""


def audit_feeds(db_objects: DataFrame, proposals: DataFrame) -> DataFrame:
    """Report missing catalog metadata, with one row per copy of a source table.

    ``missing_fields`` are absent from the copy's schema, ``missing_edge`` means the preceding copy
    is not listed as an upstream, and ``unlinked_fields`` have no column lineage from that copy.
    """
    schemas = aspects.get_latest_aspect(proposals, aspects.SCHEMA).selectExpr(
        "entity_urn AS dataset_urn", "fields.name AS listed"
    )
    lineage = aspects.get_latest_aspect(proposals, aspects.LINEAGE).selectExpr(
        "entity_urn AS dataset_urn", "upstreams.dataset AS fed_by", "field_lineage"
    )
    gaps = (
        feed_copies(db_objects)
        .join(schemas, "dataset_urn", "left")
        .join(lineage, "dataset_urn", "left")
        .selectExpr(
            "schema_name",
            "table_name",
            "copy_no",
            "dataset_urn",
            "sort_array(array_except(held, coalesce(listed, array()))) AS missing_fields",
            "copy_no > 1 AND array_contains(fed_by, upstream_urn) IS NOT TRUE AS missing_edge",
            f"""sort_array(array_except(carried, coalesce({_LINKED_FIELDS}, array())))
                AS unlinked_fields""",
        )
    )
    is_complete = (
        "NOT missing_edge AND size(missing_fields) + size(unlinked_fields) = 0"
    )
    return gaps.withColumn("complete", F.expr(is_complete))
