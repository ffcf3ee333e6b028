"""Plan the deployment of transformation models as views, in dependency order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.catalog.templates import compile_models
from storeline.operators.graph import find_cycle_witnesses, propagate_labels
from storeline.operators.joins import skew_join
from storeline.operators.keyed import find_new_rows
from storeline.session import materialize


def merge_manifests(generated_nodes: DataFrame, manual_nodes: DataFrame) -> DataFrame:
    """Merge generated and manual manifest nodes by ``node_id``. Manual nodes take precedence."""
    return find_new_rows(generated_nodes, manual_nodes, ["node_id"]).unionByName(
        manual_nodes
    )


def build_deploy_plan(nodes: DataFrame) -> DataFrame:
    """Return the ``state`` of each model that has code, plus the wave and DDL of ready models.

    A model is ``unrendered`` if it has no compiled SQL, and ``blocked`` if it depends transitively
    on an unrendered model or a cycle. A ready model's wave is the number of models in the longest
    dependency path ending at it.
    """
    models = materialize(
        compile_models(nodes).selectExpr(
            "node_id",
            "model_schema || '.' || model_name AS view_name",
            "nullif(compiled_sql, '') AS query",
        )
    )
    dependency_edges = nodes.selectExpr("explode(depends_on) AS src", "node_id AS dst")
    model_edges = materialize(
        _filter_edges_by_models(dependency_edges, models, "left_semi").distinct()
    )
    invalid_models = (
        models.filter("query IS NULL")
        .select("node_id")
        .union(find_cycle_witnesses(model_edges))
    )
    blocked_models = _find_reachable_models(invalid_models, model_edges).select(
        "node_id"
    )
    ready_models = find_new_rows(models, blocked_models, ["node_id"])
    waves = _find_reachable_models(
        ready_models,
        _filter_edges_by_models(model_edges, blocked_models, "left_anti"),
        step=-1,
    )
    statement = (
        "'CREATE OR REPLACE VIEW ' || view_name || ' AS (\\n' || query || '\\n)'"
    )
    return models.join(waves, "node_id", "left").selectExpr(
        "node_id",
        "view_name",
        "IF(query IS NULL, 'unrendered', IF(hops IS NULL, 'blocked', 'ready')) AS state",
        "1 - hops AS wave",
        f"IF(hops IS NULL, NULL, {statement}) AS statement",
    )


def render_deploy_script(plan: DataFrame) -> DataFrame:
    """Return ready statements in wave order. Read the output files by name to keep that order."""
    ready_models = plan.filter("state = 'ready'").orderBy("wave", "node_id")
    return ready_models.select(F.concat("statement", F.lit(";")).alias("value"))


def _filter_edges_by_models(edges: DataFrame, models: DataFrame, how: str) -> DataFrame:
    for join_key in ("src", "dst"):
        edges = skew_join(
            edges, models.selectExpr(f"node_id AS {join_key}"), [join_key], how
        )
    return edges


def _find_reachable_models(
    models: DataFrame, edges: DataFrame, step: int = 1
) -> DataFrame:
    seeds = models.selectExpr("node_id AS node", "0 AS label")
    return propagate_labels(seeds, edges, step=step).selectExpr(
        "node AS node_id", "hops"
    )
