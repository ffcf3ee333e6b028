"""Assign descriptions and glossary terms to datasets and columns, and find undocumented columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.catalog import aspects
from storeline.catalog.proposals import AuditStamp, lines, proposal, record, term_links
from storeline.governance.glossary import term_targets
from storeline.lineage.feeds import meta_fields, source_tables, explode_copies
from storeline.operators.graph import propagate_labels
from storeline.operators.joins import skew_join
from storeline.operators.keyed import union_all

_TABLE_KEYS = ("schema_name", "table_name")


def dataset_term_links(db_objects: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return each CDC source table's description and terms, with one row per copy."""
    links = term_targets(glossary).filter("column_name IS NULL")
    global_terms = (
        links.filter("table_name IS NULL").agg(F.collect_set("term")).scalar()
    )
    tables = _with_terms(source_tables(db_objects, "cdc"), links, ["table_name"], "own")
    tables = tables.withColumn("terms", _sorted_array_union(F.col("own"), global_terms))
    copies = explode_copies(tables, "cdc")
    return copies.select(*_TABLE_KEYS, "copy_no", "dataset_urn", "description", "terms")


def dataset_proposals(links: DataFrame, stamp: AuditStamp = AuditStamp()) -> DataFrame:
    """Build a description proposal and a terms proposal for each copy."""
    urn = F.col("dataset_urn")
    return lines(
        links,
        proposal(
            "dataset", urn, aspects.PROPERTIES, record(description=F.col("description"))
        ),
        proposal("dataset", urn, aspects.TERMS, term_links(F.col("terms"), stamp)),
    )


def column_term_links(db_objects: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return each CDC column's description and terms for every table copy that contains it.

    Terms are joined once per source column, before exploding to one row per copy.
    """
    links = term_targets(glossary).withColumnRenamed("column_name", "field")
    source_fields = F.col("fields")
    cdc_fields = F.filter(
        meta_fields(),
        lambda field: ~F.array_contains(source_fields["name"], field["name"]),
    )
    columns = (
        source_tables(db_objects, "cdc")
        .select(
            *_TABLE_KEYS,
            F.size(source_fields).alias("own_count"),
            F.posexplode(F.concat(source_fields, cdc_fields))
        )
        .selectExpr(
            *_TABLE_KEYS,
            "col.name AS field",
            "col.description",
            "pos >= own_count AS is_added"
        )
    )
    columns = _with_terms(columns, links, ["table_name", "field"], "own")
    columns = _with_terms(
        columns, links.filter("table_name IS NULL"), ["field"], "everywhere"
    )
    columns = columns.withColumn(
        "terms", _sorted_array_union(F.col("own"), F.col("everywhere"))
    )
    return (
        explode_copies(columns, "cdc")
        .filter("copy_no > 1 OR NOT is_added")
        .select(*_TABLE_KEYS, "copy_no", "field", "dataset_urn", "description", "terms")
    )


def column_proposals(
    db_objects: DataFrame, links: DataFrame, stamp: AuditStamp = AuditStamp()
) -> DataFrame:
    """Build one proposal per copy with the descriptions and terms of all its columns.

    A copy with no columns gets an empty list, which clears the metadata of dropped columns.
    """
    field_info = record(
        fieldPath=F.col("field"),
        description=F.col("description"),
        glossaryTerms=F.when(F.size("terms") > 0, term_links(F.col("terms"), stamp)),
    )
    columnless_copies = explode_copies(
        source_tables(db_objects, "cdc").filter("size(fields) = 0"), "cdc"
    )
    copies = (
        union_all(
            [
                links.select("dataset_urn", field_info.alias("note")),
                columnless_copies.select("dataset_urn"),
            ]
        )
        .groupBy("dataset_urn")
        .agg(F.sort_array(F.collect_list("note")).alias("notes"))
    )
    value = record(
        editableSchemaFieldInfo=F.col("notes"),
        created=stamp.value,
        lastModified=stamp.value,
    )
    return lines(
        copies,
        proposal("dataset", F.col("dataset_urn"), aspects.EDITABLE_SCHEMA, value),
    )


def propagate_terms(proposals: DataFrame) -> DataFrame:
    """Return one row per column and term, directly assigned or inherited via identity lineage.

    The origin is the nearest column to which the term is directly assigned.
    """
    tagged_columns = aspects.field_entries(
        proposals, aspects.EDITABLE_SCHEMA
    ).selectExpr(
        "struct(dataset_urn AS dataset, field) AS node",
        "explode(terms) AS label",
        "dataset_urn AS origin_urn",
        "field AS origin_field",
    )
    identity_edges = (
        aspects.column_links(proposals)
        .filter("is_copy")
        .selectExpr("source src", "target dst")
    )
    return propagate_labels(tagged_columns, identity_edges).selectExpr(
        "node.dataset AS dataset_urn",
        "node.field",
        "label AS term",
        "hops",
        "origin_urn",
        "origin_field",
    )


def term_exposure(chart_columns: DataFrame, proposals: DataFrame) -> DataFrame:
    """Join each chart's input columns to their directly assigned and inherited terms."""
    column_terms = propagate_terms(proposals).withColumnRenamed("field", "column_name")
    return skew_join(
        chart_columns, column_terms, ["dataset_urn", "column_name"]
    ).selectExpr(
        "project_uuid",
        "chart_uuid",
        "dataset_urn",
        "column_name",
        "term",
        "hops > 0 AS inherited",
        "origin_urn",
        "origin_field",
    )


def undocumented_columns(proposals: DataFrame) -> DataFrame:
    """Return crawled columns with no description or no term across crawled and editable schemas."""
    field_dfs = [
        aspects.field_entries(proposals, aspect).withColumn(
            "crawled", F.lit(is_crawled)
        )
        for aspect, is_crawled in (
            (aspects.SCHEMA, True),
            (aspects.EDITABLE_SCHEMA, False),
        )
    ]
    has_description = F.coalesce(
        F.col("description").rlike(r"[^ \t\r\n]"), F.lit(False)
    )
    return (
        union_all(field_dfs)
        .groupBy("dataset_urn", "field")
        .agg(
            F.bool_or("crawled").alias("crawled"),
            (~F.bool_or(has_description)).alias("lacks_description"),
            F.bool_and(F.size("terms") == 0).alias("lacks_term"),
        )
        .filter("crawled AND (lacks_description OR lacks_term)")
        .join(aspects.removed_datasets(proposals), "dataset_urn", "left_anti")
        .drop("crawled")
    )


def _with_terms(
    df: DataFrame, links: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    terms = links.groupBy(*keys).agg(F.collect_set("term").alias(output_column))
    return skew_join(df, terms, keys, "left")


def _sorted_array_union(left: Column, right: Column) -> Column:
    return F.sort_array(
        F.array_union(F.coalesce(left, F.array()), F.coalesce(right, F.array()))
    )
