"""Catalog storage with two write modes: last-write-wins upserts and add-only patches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeline.catalog.aspects import LINEAGE, PROPERTIES, EDITABLE_SCHEMA
from storeline.functions.text import compact_array
from storeline.operators.keyed import last_per_key
from storeline.sources.schemas import SCHEMAS
from storeline.sources.table import Table
from storeline.streaming.runner import TriggerConfig, start_foreach_batch

# Values extracted from a proposal when it is applied as a patch.
_PATCH_VALUES = f"""
    CASE aspect
        WHEN '{PROPERTIES}' THEN array(nullif(description, ''))
        WHEN '{LINEAGE}' THEN upstreams.dataset
        WHEN '{EDITABLE_SCHEMA}' THEN flatten(array_compact(
            transform(fields, field -> transform(field.terms, term -> field.name || '=' || term))))
    END"""


def aspect_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that holds the latest proposal per entity and aspect."""
    return Table(
        spark,
        f"{output_dir}/aspects",
        schema=SCHEMAS["aspect_proposals"],
        fold=_get_latest_proposals,
    )


def upsert_aspects(
    proposals: DataFrame, output_dir: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Upsert streamed proposals into ``aspect_table``; each replaces the aspect's entire value."""
    target_table = aspect_table(proposals.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        target_table.append(_get_latest_proposals(batch_df), batch_name)

    return start_foreach_batch(
        proposals, upsert_batch, f"{output_dir}/checkpoints/aspects", trigger_config
    )


def summarize_aspects(aspects: DataFrame) -> DataFrame:
    """Return stored aspects with nested values reduced to upstream URNs and field names."""
    return aspects.select(
        "entity_urn",
        "aspect",
        "proposal_id",
        "producer",
        compact_array("upstreams.dataset").alias("upstream_urns"),
        compact_array("fields.name").alias("field_names"),
        "description",
        "removed",
    )


def apply_patches(proposals: DataFrame, output_dir: str) -> DataFrame:
    """Merge proposals into the stored catalog as patches and return one row per entity.

    The catalog is stored as (entity, aspect, value) facts, each with its first and last proposal
    ID. Facts are merged with ``min`` and ``max``, so patching is order-independent and idempotent.
    """
    target_table = Table(
        proposals.sparkSession, f"{output_dir}/patched_aspects", fold=_merge_facts
    )
    # A null-valued fact records that the aspect was proposed, even if it had no values.
    values = F.array_append(compact_array(_PATCH_VALUES), F.lit(None).cast("string"))
    facts = proposals.withColumn("value", F.explode(values)).selectExpr(
        "entity_urn",
        "aspect",
        "value",
        "proposal_id AS first_id",
        "proposal_id AS last_id",
    )
    merged_facts = _merge_facts(facts)
    target_table.append(
        merged_facts.subtract(target_table.read())
        if target_table.exists()
        else merged_facts
    )
    return _aggregate_facts_by_entity(target_table.read())


def _get_latest_proposals(proposals: DataFrame) -> DataFrame:
    return last_per_key(proposals, ["entity_urn", "aspect"], "proposal_id")


def _merge_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("entity_urn", "aspect", "value").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
    )


def _aggregate_facts_by_entity(facts: DataFrame) -> DataFrame:
    """Aggregate facts into one row per entity.

    ``rescued_upstreams`` counts upstreams missing from the entity's latest lineage proposal.
    """

    def when_aspect(aspect: str, column: str) -> Column:
        return F.expr(f"IF(aspect = '{aspect}' AND value IS NOT NULL, {column}, NULL)")

    return (
        facts.groupBy("entity_urn")
        .agg(
            F.min_by("value", when_aspect(PROPERTIES, "first_id")).alias("description"),
            F.sort_array(F.collect_list(when_aspect(LINEAGE, "value"))).alias(
                "upstream_urns"
            ),
            F.sort_array(F.collect_list(when_aspect(EDITABLE_SCHEMA, "value"))).alias(
                "field_terms"
            ),
            F.collect_list(when_aspect(LINEAGE, "last_id")).alias("last_named"),
            F.expr(f"max(last_id) FILTER (WHERE aspect = '{LINEAGE}') AS last_lineage"),
        )
        .selectExpr(
            "* EXCEPT (last_named, last_lineage)",
            "size(filter(last_named, id -> id < last_lineage)) AS rescued_upstreams",
        )
    )
