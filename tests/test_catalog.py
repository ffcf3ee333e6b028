"""Tests for the catalog, lineage graph and glossary using handcrafted metadata."""

import hashlib

import pytest

from storeline.catalog import jobs as catalog
from storeline.governance import jobs as governance
from storeline.governance.masking import mask_columns
from storeline.settings import MASKING_SECRET_KEY
from storeline.sources.table import Table
from tests.rows import (
    make_aspect_proposal,
    make_change,
    make_db_object,
    make_lineage_proposal,
    make_dataset_urn,
)
from tests.support import assert_rows, get_final_plan, collect_tuples


def make_glossary_entry(
    entry_id: str, *links: tuple, parent: str | None = None, kind: str = "term"
) -> dict:
    targets = [{"table_name": table, "column_name": column} for table, column in links]
    base_fields = {"entry_id": entry_id, "kind": kind, "name": entry_id.upper()}
    return {**base_fields, "parent_id": parent, "links": [*targets, None]}


def make_field_terms_proposal(name: str, **terms: list) -> dict:
    fields = [{"name": field, "terms": ids} for field, ids in terms.items()]
    return make_aspect_proposal(name, "editableSchemaMetadata", fields=[None, *fields])


def test_aspect_patches_are_additive_and_idempotent(spark, inputs, out):
    descriptions = ("", "1st", "2nd")
    proposals = [
        make_aspect_proposal("t", "editableDatasetProperties", description=text)
        for text in descriptions
    ]
    inputs.add(
        "aspect_proposals",
        [
            *proposals,
            make_lineage_proposal("t", "a", "b"),
            make_field_terms_proposal("t", id=["Key", None]),
        ],
    )
    catalog.catalog_aspect_patch(spark, inputs.folder, out=out)
    inputs.add(
        "aspect_proposals",
        [make_lineage_proposal("t", "b"), make_field_terms_proposal("t", id=None)],
    )
    expected = [
        (
            make_dataset_urn("t"),
            "1st",
            [make_dataset_urn("a"), make_dataset_urn("b")],
            ["id=Key"],
            1,
        )
    ]
    for _ in range(2):
        assert_rows(
            catalog.catalog_aspect_patch(spark, inputs.folder, out=out), expected
        )


@pytest.fixture
def sources(inputs) -> str:
    tables = [
        make_db_object("s.users", "id email", platform="postgres", feed="cdc"),
        make_db_object("s.bare", platform="postgres", feed="cdc"),
        make_db_object("s.ads", "id", platform="postgres", feed="federated"),
        make_db_object("s.other", "id", feed="cdc"),
    ]
    terms = [
        make_glossary_entry("Everywhere", (None, None)),
        make_glossary_entry(
            "Person", ("users", None), ("users", None), ("users", "email")
        ),
        make_glossary_entry("Capture", (None, "__op")),
        make_glossary_entry("Folder", ("users", None), kind="node"),
    ]
    return inputs.add("db_objects", tables).add("glossary_entries", terms).folder


def test_masks_columns_tagged_in_glossary(spark, inputs):
    values = ["ada", "ada", "Ada", "ada ", "", None]
    customers = [
        make_change(n, email=text, name=text, country=text)
        for n, text in enumerate(values)
    ]
    links = [
        ("customers", "email"),
        (None, "country"),
        ("staff", "name"),
        ("customers", "id"),
    ]
    inputs.add("customer_changes", customers).add(
        "glossary_entries", [make_glossary_entry("Shop.PII", *links)]
    )

    def run_masking() -> list[tuple]:
        masked_df = governance.pii_masking(spark, inputs.folder).orderBy("id")
        return list(
            zip(
                *collect_tuples(
                    masked_df, "email", "name", "country", "masked_columns"
                ),
                strict=True,
            )
        )

    emails, names, countries, masked_columns = run_masking()
    assert list(names) == values and set(masked_columns) == {("country", "email")}
    assert emails[0] == emails[1] and len(set(emails)) == 5
    assert set(emails) & set(values) == set(emails) & set(countries) == {None}
    assert run_masking()[0] == emails
    # Dummy secret for testing only.
    spark.conf.set(MASKING_SECRET_KEY, "not a real secret")
    try:
        assert set(run_masking()[0]) & set(emails) == {None}
    finally:
        spark.conf.unset(MASKING_SECRET_KEY)


def test_masking_dry_run_works_on_cluster_without_secret(
    spark, inputs, out, monkeypatch, caplog
):
    inputs.add("customer_changes", [make_change(1, email="e", name="Ada")])
    inputs.add(
        "glossary_entries", [make_glossary_entry("Shop.PII", ("customers", "email"))]
    )
    local_rows = collect_tuples(
        governance.pii_masking(spark, inputs.folder), "email", "name"
    )
    caplog.clear()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert (
        collect_tuples(governance.pii_masking(spark, inputs.folder), "email", "name")
        == local_rows
    )
    assert local_rows[0][0] != "e" and f"{MASKING_SECRET_KEY} is unset" in caplog.text
    with pytest.raises(ValueError, match="secret"):
        governance.pii_masking(spark, inputs.folder, out=out)


def test_persisted_masking_requires_secret_and_rejects_existing_unmasked_data(
    spark, inputs, out
):
    inputs.add("customer_changes", [make_change(1, email="e", name="Ada")])
    terms = [
        make_glossary_entry("Shop.PII", ("customers", "email")),
        make_glossary_entry("Wider", (None, "email"), (None, "name")),
    ]
    inputs.add("glossary_entries", terms)
    with pytest.raises(ValueError, match="secret"):
        governance.pii_masking(spark, inputs.folder, out=out)
    # Dummy secret for testing only.
    spark.conf.set(MASKING_SECRET_KEY, "hush")
    try:
        first_run_rows = collect_tuples(
            governance.pii_masking(spark, inputs.folder, out=out)
        )
        assert (
            collect_tuples(governance.pii_masking(spark, inputs.folder, out=out))
            == first_run_rows
        )
        with pytest.raises(ValueError, match="holds name unmasked"):
            governance.pii_masking(spark, inputs.folder, term="Wider", out=out)
        masked_df = mask_columns(
            spark.range(1).selectExpr("string(id) AS email"), ["email"]
        )
        plans = get_final_plan(masked_df) + masked_df._jdf.queryExecution().toString()
        assert (
            "hush" not in plans
            and hashlib.sha256(b"email:hush").hexdigest() not in plans
        )
    finally:
        spark.conf.unset(MASKING_SECRET_KEY)


def test_reports_on_small_catalog(spark, inputs):
    crawled_fields = [
        {"name": "id", "type": "int", "description": "Key"},
        {"name": "mail", "type": "text"},
    ]
    proposals = [
        make_aspect_proposal("dw.Customers", "schemaMetadata", fields=crawled_fields),
        make_field_terms_proposal("dw.Customers", id=["Key"]),
        make_lineage_proposal("dw.Customers", "outdated"),
        make_lineage_proposal(
            "dw.Customers", "raw", "raw", mail=("TRANSFORM", "raw", "address")
        ),
        make_aspect_proposal("old.customers", "status", removed=True),
    ]
    input_dir = inputs.add("aspect_proposals", proposals).folder
    dataset_urn = make_dataset_urn("dw.Customers")
    expected_counts = [
        ("dw.Customers", 1, 0, 2, 3),
        ("raw", 0, 1, 0, 3),
        ("old.customers", 0, 0, 0, 3),
    ]
    assert_rows(
        catalog.lineage_health(spark, input_dir).drop("dataset_urn", "platform"),
        expected_counts,
    )
    search_df = catalog.dataset_search(spark, input_dir)
    assert_rows(
        search_df, [(dataset_urn, "id"), (dataset_urn, "mail")], "dataset_urn", "field"
    )
    columns = (
        "upstream_urn",
        "upstream_field",
        "downstream_urn",
        "downstream_field",
        "operation",
    )
    edges_df = catalog.catalog_column_edges(spark, input_dir)
    assert_rows(
        edges_df,
        [(make_dataset_urn("raw"), "address", dataset_urn, "mail", "TRANSFORM")],
        *columns,
    )
    assert_rows(
        governance.undocumented_columns(spark, input_dir),
        [(dataset_urn, "mail", True, True)],
    )
