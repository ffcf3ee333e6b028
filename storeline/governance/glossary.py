"""Business glossary: the hierarchy of folders and terms, and links from terms to source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.catalog.proposals import lines, proposal, record
from storeline.functions import urns
from storeline.functions.text import first_non_empty
from storeline.operators.graph import transitive_closure
from storeline.operators.joins import skew_join


def glossary_tree(glossary: DataFrame) -> DataFrame:
    """Return each glossary entry with its URNs, ``depth`` and root-to-entry ``path`` of names.

    Ancestor traversal stops at an unknown parent, or when a cycle would revisit an entry.
    """
    parent_edges = glossary.filter("parent_id != ''").selectExpr(
        "entry_id AS src", "parent_id AS dst"
    )
    names = glossary.selectExpr("entry_id AS dst", "name")
    ancestors = (
        skew_join(transitive_closure(parent_edges), names, ["dst"])
        .groupBy(F.col("src").alias("entry_id"))
        .agg(F.expr("sort_array(collect_list((hops, name)), false).name AS above"))
    )
    ancestor_names = F.coalesce("above", F.array())
    prefix = F.when(F.col("kind") == "term", urns.GLOSSARY_TERM).otherwise(
        urns.GLOSSARY_NODE
    )
    return glossary.join(ancestors, "entry_id", "left").select(
        "entry_id",
        "kind",
        "name",
        "definition",
        F.concat(prefix, "entry_id").alias("urn"),
        urns.concat_parts(urns.GLOSSARY_NODE, first_non_empty("parent_id")).alias(
            "parent_urn"
        ),
        F.size(ancestor_names).alias("depth"),
        F.concat(ancestor_names, F.array("name")).alias("path"),
    )


def glossary_proposals(tree: DataFrame) -> DataFrame:
    """Build one proposal for each glossary folder and term."""
    is_term = F.col("kind") == "term"
    entity_type = F.when(is_term, "glossaryTerm").otherwise("glossaryNode")
    info = record(
        name=F.col("name"),
        definition=F.coalesce("definition", F.lit("")),
        termSource=F.when(is_term, "INTERNAL"),
        parentNode=F.col("parent_urn"),
    )
    return lines(
        tree,
        proposal(
            entity_type, F.col("urn"), urns.concat_parts(entity_type, "Info"), info
        ),
    )


def term_targets(glossary: DataFrame) -> DataFrame:
    """Return one row per link of each ``term``.

    A null table matches every table, and a null column targets the table itself.
    """
    terms = glossary.filter("kind = 'term'")
    return terms.select(
        F.col("entry_id").alias("term"), F.inline(F.array_compact("links"))
    )
