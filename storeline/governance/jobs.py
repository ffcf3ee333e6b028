"""Entry points for the governance jobs. Proposals and tables are written under ``out``."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storeline.bi import jobs as bi
from storeline.catalog.aspects import merge_proposal_logs
from storeline.catalog.proposals import AuditStamp, publish_proposals
from storeline.functions.times import parse_instant
from storeline.governance import glossary, masking, repair, terms
from storeline.plans.store import Store
from storeline.session import resolve_output_dir
from storeline.sources.files import read_input
from storeline.sources.schemas import CUSTOMERS
from storeline.sources.table import publish_table


def glossary_publish(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish proposals for the glossary's folders and terms, and return the glossary tree.

    ``path`` lists the names from the root down to the entry. It is truncated at an unknown parent
    or a cycle.
    """
    tree = glossary.glossary_tree(_read_glossary(spark, data_dir))
    publish_proposals(
        f"{resolve_output_dir(spark, out)}/glossary", glossary.glossary_proposals(tree)
    )
    return tree


def dataset_term_links(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish description and term proposals for all five copies of each source table.

    This gives the topic and the warehouse tables the same documentation as the source.
    """
    db_objects = read_input(spark, data_dir, "db_objects")
    links = terms.dataset_term_links(db_objects, _read_glossary(spark, data_dir))
    publish_proposals(
        f"{resolve_output_dir(spark, out)}/dataset_terms",
        terms.dataset_proposals(links),
    )
    return links


def column_term_links(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish column description and term proposals for every copy of each source table.

    Returns one row per copy and column, including CDC metadata columns and columns without terms.
    """
    db_objects = read_input(spark, data_dir, "db_objects")
    links = terms.column_term_links(db_objects, _read_glossary(spark, data_dir))
    proposals = terms.column_proposals(db_objects, links)
    publish_proposals(f"{resolve_output_dir(spark, out)}/column_terms", proposals)
    return links


def feed_catalog_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    stamped_at: datetime | str = AuditStamp.time,
    actor: str = AuditStamp.actor,
    out: str | None = None,
) -> DataFrame:
    """Restore every feed's lineage, topic schema, descriptions and terms after a crawl.

    These aspects are upserted with audit stamps; all others are unchanged. Returns one row per
    dataset and aspect with its outcome: ``kept``, ``replaced`` or ``added``.
    """
    read = partial(read_input, spark, data_dir)
    current_aspects = merge_proposal_logs(
        read("aspect_proposals"), read("feed_proposals")
    )
    stamp = AuditStamp(parse_instant(stamped_at), actor)
    output_dir = f"{resolve_output_dir(spark, out)}/repair"
    glossary_entries = _read_glossary(spark, data_dir)
    return repair.summarize_catalog(
        repair.repair_catalog(
            current_aspects, read("db_objects"), glossary_entries, stamp, output_dir
        )
    )


def term_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's directly assigned and inherited glossary terms, such as PII tags.

    A column only needs to be tagged once: its terms propagate to every unchanged copy downstream,
    over any number of hops. Calculated columns do not inherit terms.
    """
    return terms.propagate_terms(read_input(spark, data_dir, "aspect_proposals"))


def chart_term_exposure(
    spark: SparkSession, data_dir: str, **options: object
) -> DataFrame:
    """Return the glossary terms on each BI chart's columns, e.g. to find charts that expose PII.

    One row per chart, column and term, with the column where the term was assigned. ``options``
    control how the charts' datasets are named; see ``bi.config.IngestConfig``.
    """
    chart_columns = bi.bi_chart_column_edges(spark, data_dir, **options)
    return terms.term_exposure(
        chart_columns, read_input(spark, data_dir, "aspect_proposals")
    )


def undocumented_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog columns that are missing a description or a glossary term.

    Intended as a work list for data stewards. Both crawled and manually edited metadata count.
    Blank descriptions are treated as missing, and removed datasets are excluded.
    """
    return terms.undocumented_columns(read_input(spark, data_dir, "aspect_proposals"))


def pii_masking(
    spark: SparkSession,
    data_dir: str,
    *,
    term: str = masking.PERSONAL_DATA_TERM,
    out: str | None = None,
) -> DataFrame:
    """Publish the live customers, masking every string column tagged with the glossary term.

    Tokens are deterministic, so joins and counts still work. Writing to ``out`` requires
    ``spark.storeline.masking.secret``; a trial run with neither set logs a warning. Tagging a new
    column requires a new output directory, since the old one contains its unmasked values.
    """
    masking.require_secret(spark, is_kept=bool(out))
    string_columns = [
        name for name, data_type in CUSTOMERS.columns.items() if data_type == "string"
    ]
    tagged_columns = masking.get_tagged_columns(
        _read_glossary(spark, data_dir), term, CUSTOMERS.name, string_columns
    )
    customers = (
        Store(spark, data_dir)
        .live(CUSTOMERS)
        .select("id", *string_columns, "created_at")
    )
    path = f"{resolve_output_dir(spark, out)}/masked_customers"
    masking.require_no_unmasked_files(spark, path, tagged_columns)
    return publish_table(masking.mask_columns(customers, tagged_columns), path)


def _read_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "glossary_entries")
