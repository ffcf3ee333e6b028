"""Tests for transformation model compilation and column lineage using synthetic models."""

import re
from pathlib import Path

import pytest

from storeline.catalog import jobs as catalog
from storeline.sources.table import Table
from tests.rows import make_aspect_proposal, make_db_object
from tests.support import (
    Inputs,
    assert_rows,
    get_dataset_dir,
    read_fixture_table,
    collect_tuples,
)

# Model name -> (raw code, (compiled SQL, undeclared tables, unresolved template code)).
CASES = {
    "staged": (
        "{{ config(tags=['a'], meta={'k': 1}) }}\n{# was {{ ref('x') }} #}"
        'select *, total * 2 as twice from {{source( "web" , "orders" )}}\n',
        ("select *, total * 2 as twice from raw.orders", [], []),
    ),
    "namesakes": (
        "select w.id, t.id as till from {{ source('web', 'orders') }} w "
        "join {{ source('till', 'orders') }} t on 1",
        (
            "select w.id, t.id as till from raw.orders w join `pos-1`.orders t on 1",
            [],
            [],
        ),
    ),
    "report": (
        "select * from {{ ref('staged') }} union all select * from {{ref( 'staged' )}}",
        ("select * from dw.staged union all select * from dw.staged", [], []),
    ),
    "sloppy": (
        "select * from {{ ref('lost') }}, {{ source('crm', 'leads') }} where m = '{a} {'",
        (
            "select * from dw.lost, crm.leads where m = '{a} {'",
            ["crm.leads", "dw.lost"],
            [],
        ),
    ),
    "branching": (
        "select {{ var('x') }} {% if full %} from {{ ref('a', 'b') }}, {{ ref('staged')",
        (
            None,
            [],
            [
                "{% if full %}",
                "{{ ref('a', 'b') }}",
                "{{ ref('staged')",
                "{{ var('x') }}",
            ],
        ),
    ),
}


def make_node(node_id: str, **fields) -> dict:
    resource_type, *_, name = node_id.split(".")
    return {"node_id": node_id, "resource_type": resource_type, "name": name, **fields}


def read_fixture_manifest() -> dict[str, dict]:
    tables = [
        read_fixture_table(name, "sf0.01").to_pylist()
        for name in ("model_nodes", "mart_nodes")
    ]
    return {row["node_id"]: row for table in tables for row in table}


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory) -> str:
    web_source = make_node(
        "source.shop.web.orders", schema_name="", database_name="raw"
    )
    pos_source = make_node("source.shop.till.orders", schema_name="pos-1")
    dependencies = [
        web_source["node_id"],
        pos_source["node_id"],
        "model.shop.staged",
        "model.shop.staged",
        None,
        "?",
    ]
    models = [
        make_node(
            f"model.shop.{name}",
            schema_name="dw",
            raw_code=code,
            depends_on=dependencies,
        )
        for name, (code, _) in CASES.items()
    ]
    empty_models = [
        make_node("model.shop.empty", raw_code=""),
        make_node("model.shop.null"),
    ]
    test_node = make_node("test.shop.check", raw_code="select 1")
    schema_proposals = [
        make_aspect_proposal(
            "dw.staged", "schemaMetadata", fields=[{"name": "id"}, None, {"name": "id"}]
        ),
        make_aspect_proposal(
            "raw.orders", "schemaMetadata", fields=[{"name": "outdated"}]
        ),
    ]
    inputs = Inputs(tmp_path_factory.mktemp("models"))
    inputs.add(
        "model_nodes", [web_source, pos_source, *models, *empty_models, test_node]
    )
    inputs.add("db_objects", [make_db_object("raw.orders", "id total")])
    return inputs.add("aspect_proposals", schema_proposals).folder


def test_ref_and_source_calls_resolve_to_dependency_tables(spark, project):
    expected = [(name, *result) for name, (_, result) in CASES.items()]
    columns = ("model_name", "compiled_sql", "undeclared", "unresolved")
    assert_rows(catalog.model_compiled_sql(spark, project), expected, *columns)


def test_compiled_fixture_models_match_regex_substitution(spark):
    nodes = read_fixture_manifest()

    def get_schema_name(node: dict) -> str:
        return node["schema_name"] or node["database_name"] or "default"

    def render_model(model: dict) -> str | None:
        def resolve_table(call: re.Match) -> str:
            *source, name = re.findall(r"""['"](.*?)['"]""", call[0])
            for dependency_id in sorted(nodes.keys() & set(model["depends_on"] or ())):
                dependency = nodes[dependency_id]
                name_matches = dependency_id.endswith(".".join(["", *source, name]))
                if name_matches and bool(source) == (
                    dependency["resource_type"] == "source"
                ):
                    return f"{get_schema_name(dependency)}.{name}"
            return f"{source[0] if source else get_schema_name(model)}.{name}"

        code = re.sub(r"{{\s*config\([^)]*\)\s*}}", "", model["raw_code"])
        code = re.sub(
            r"{{\s*(source\([^)]*|ref\([^,)]*)\)\s*}}", resolve_table, code
        ).strip()
        return None if re.search("{[{%]", code) else code

    models = [
        node
        for node in nodes.values()
        if node["resource_type"] == "model" and node["raw_code"]
    ]
    compiled_df = catalog.model_compiled_sql(spark, get_dataset_dir("sf0.01"))
    expected = [(model["node_id"], render_model(model)) for model in models]
    assert_rows(compiled_df, expected, "node_id", "compiled_sql")


def test_deploy_plan_orders_by_dependency_depth_and_blocks_on_invalid_upstreams(
    spark, inputs, out
):
    dependencies = {
        "a": "none ?",
        "b": "a",
        "c": "a b b",
        "self": "self",
        "p": "q",
        "q": "p",
        "r": "a q",
    }
    dependencies |= {"silent": "", "on_silent": "silent", "further": "on_silent"}
    models = [
        make_node(
            f"model.{name}",
            raw_code="x",
            depends_on=[f"model.{n}" for n in upstreams.split()],
        )
        for name, upstreams in dependencies.items()
    ]
    inputs.add(
        "model_nodes", [*models, make_node("model.none", depends_on=["model.p"])]
    )
    inputs.add("mart_nodes", [make_node("model.silent", raw_code="{{ config() }}")])
    blocked = [
        (f"default.{name}", "blocked", None)
        for name in "self p q r on_silent further".split()
    ]
    ready = [(f"default.{name}", "ready", wave) for wave, name in enumerate("abc", 1)]
    for _ in range(2):
        plan_df = catalog.model_deploy_plan(spark, inputs.folder, out=out)
    expected = [*ready, *blocked, ("default.silent", "unrendered", None)]
    assert_rows(plan_df, expected, "view_name", "state", "wave")
    files = sorted(
        Table(spark, f"{out}/deploy_script", file_format="text").read().inputFiles()
    )
    script = "".join(Path(uri.removeprefix("file://")).read_text() for uri in files)
    assert script == "".join(
        f"CREATE OR REPLACE VIEW default.{name} AS (\nx\n);\n" for name in "abc"
    )


def test_fixture_model_deploy_waves_match_topological_sort(spark):
    nodes = read_fixture_manifest()
    input_dir = get_dataset_dir("sf0.01")
    sql_by_id = dict(
        collect_tuples(
            catalog.model_compiled_sql(spark, input_dir), "node_id", "compiled_sql"
        )
    )
    dependencies = {
        key: sql_by_id.keys() & set(nodes[key]["depends_on"] or ())
        for key in sql_by_id
        if sql_by_id[key]
    }
    waves: dict[str, int] = {}
    while ready := [
        key
        for key in dependencies.keys() - waves.keys()
        if dependencies[key] <= waves.keys()
    ]:
        waves |= dict.fromkeys(ready, max(waves.values(), default=0) + 1)
    expected = [(key, waves.get(key)) for key in sql_by_id]
    assert_rows(
        catalog.model_deploy_plan(spark, input_dir), expected, "node_id", "wave"
    )
