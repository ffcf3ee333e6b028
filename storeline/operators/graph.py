"""Reachability and shortest distances over an edge table with the columns ``src`` and ``dst``.

Only the shortest distance per pair is kept, never the paths, so traversal terminates on cycles and
parallel paths don't multiply rows. Each iteration is checkpointed to shared storage.
"""

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.operators.joins import skew_join
from storeline.operators.keyed import first_per_key, union_all
from storeline.session import run_concurrently, materialize, stored

# A table of jumps (shortcut edges) stops growing once it exceeds this multiple of the edge count.
_JUMP_BUDGET = 4
# A node's replacement as source and as destination after contraction. Null drops the edge.
_CONTRACTED_EDGE_SQL = """CASE
    WHEN ways_in = 0 OR ways_out = 0 THEN NULL
    WHEN drawn AND ways_in = 1 THEN struct(src, NULL AS dst)
    WHEN drawn AND ways_out = 1 THEN struct(NULL AS src, dst)
    ELSE struct(node AS src, node AS dst) END"""


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable (``src``, ``dst``) pair of distinct nodes with its minimum ``hops``.

    Each iteration joins the pairs at the greatest distance so far to all known pairs. This doubles
    the distance covered, so a chain of a thousand edges takes ten iterations.
    """
    closure = materialize(
        edges.filter("src != dst").selectExpr("src", "dst", "1 AS hops").distinct()
    )
    depth = 1
    while not (frontier := closure.filter(f"hops = {depth}")).isEmpty():
        extensions = closure.selectExpr("src AS via", "dst", f"hops + {depth} AS hops")
        candidates = skew_join(
            frontier.selectExpr("src", "dst AS via"), extensions, ["via"]
        )
        pairs = closure.unionByName(candidates.filter("src != dst").drop("via"))
        closure = materialize(
            pairs.groupBy("src", "dst").agg(F.expr("min(hops) AS hops"))
        )
        depth *= 2
    return closure


def find_cycle_witnesses(edges: DataFrame) -> DataFrame:
    """Return at least one ``node`` of every cycle, and only nodes reachable from a cycle.

    The graph is contracted until every node has an incoming edge. Each iteration drops source and
    sink nodes. It also merges a random independent set of nodes with in-degree or out-degree 1 into
    their only predecessor or successor. This shortens every chain by a third, and no table ever
    grows larger than the input.
    """
    edges = edges.select("src", "dst").dropna()
    for seed in itertools.count():
        endpoints = edges.selectExpr(
            "stack(2, dst, src, NULL, src, NULL, dst) AS (node, src, dst)"
        )
        degrees = endpoints.groupBy("node").agg(
            F.expr("count(src) AS ways_in"),
            F.expr("count(dst) AS ways_out"),
            F.expr("min(src) AS src"),
            F.expr("min(dst) AS dst"),
            F.expr(
                f"xxhash64({seed}, node) < min(xxhash64({seed}, nvl(src, dst))) AS drawn"
            ),
        )
        nodes = stored(
            degrees.selectExpr("node", "ways_in", f"{_CONTRACTED_EDGE_SQL} AS becomes")
        )
        if nodes.filter("ways_in = 0").isEmpty():
            return nodes.select("node")
        for side in ("src", "dst"):
            mapping = nodes.selectExpr(
                f"node AS {side}", f"becomes.{side} AS moved"
            ).dropna()
            edges = (
                skew_join(edges, mapping, [side])
                .withColumn(side, F.col("moved"))
                .drop("moved")
            )
        edges = stored(edges.distinct())


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, max_hops: int | None = None, step: int = 1
) -> DataFrame:
    """Propagate each seed's ``label`` from its ``node`` along the edges.

    Returns one row per node and label that reaches it, with the minimum ``hops`` (0 at the seed).
    Extra seed columns are taken from the nearest seed, with ties broken by the smallest values.
    Each edge counts as ``step`` hops, so -1 finds the longest paths in an acyclic graph.

    Each iteration expands only the frontier (the rows the previous one improved) and stores only
    improved rows. Labels follow edges and *jumps*, shortcut edges that double in length each
    iteration, so long chains converge quickly. Jumps never cross a hub node, which costs an extra
    iteration but doesn't delay other paths.
    """
    spark = seeds.sparkSession
    payload_cols = [name for name in seeds.columns if name not in ("node", "label")]
    rank = f"struct({', '.join(['hops', *payload_cols])})"

    def keep_min_hops(candidates: DataFrame) -> DataFrame:
        if payload_cols:
            return first_per_key(candidates, ["node", "label"], "hops", *payload_cols)
        return candidates.groupBy("node", "label").agg(F.expr("min(hops) AS hops"))

    def expand_frontier() -> DataFrame:
        candidates = skew_join(frontiers[-1], union_all(jumps), ["node"]).selectExpr(
            "dst AS node", "label", *payload_cols, "hops + length AS hops"
        )
        candidates = (
            candidates if max_hops is None else candidates.filter(f"hops <= {max_hops}")
        )
        visited = union_all(frontiers).selectExpr(
            "node AS _node", "label AS _label", f"{rank} AS _rank"
        )
        not_improved = F.expr(f"node = _node AND label = _label AND _rank <= {rank}")
        return materialize(
            keep_min_hops(candidates).join(visited, not_improved, "left_anti")
        )

    direct_edges = edges.filter("src != dst").selectExpr(
        "src AS node", "dst", f"{step} AS length"
    )
    initial_frontier, longest_jumps = run_concurrently(
        spark,
        partial(materialize, keep_min_hops(seeds.selectExpr("*", "0 AS hops"))),
        partial(materialize, direct_edges.distinct()),
    )
    frontiers, jumps, budget = (
        [initial_frontier],
        [longest_jumps],
        _JUMP_BUDGET * longest_jumps.count(),
    )
    while not frontiers[-1].isEmpty():
        frontier, longest_jumps = run_concurrently(
            spark, expand_frontier, partial(_doubled, longest_jumps, budget)
        )
        frontiers.append(frontier)
        jumps += [] if longest_jumps is None else [longest_jumps]
    return keep_min_hops(union_all(frontiers))


def _doubled(jumps: DataFrame | None, budget: int) -> DataFrame | None:
    """Self-join jumps to double their length, except through nodes with high in- and out-degree.

    Above ``budget`` rows, only nodes with out-degree 1 are joined on, so the table cannot grow.
    """
    if jumps is None or not (count := jumps.count()):
        return None
    endpoints = jumps.selectExpr(
        "stack(2, dst, 1, 0, node, 0, 1) AS (via, arriving, leaving)"
    )
    is_low_degree = f"least(sum(arriving), sum(leaving)) BETWEEN 1 AND {_JUMP_BUDGET}"
    eligibility = endpoints.groupBy("via").agg(
        F.expr(is_low_degree if count <= budget else "sum(leaving) = 1")
    )
    first_jumps = skew_join(
        jumps.toDF("node", "via", "length"),
        eligibility.toDF("via", "ok").filter("ok"),
        ["via"],
    )
    jump_pairs = skew_join(
        first_jumps, jumps.selectExpr("node AS via", "dst"), ["via"]
    ).filter("node != dst")
    return stored(
        jump_pairs.selectExpr("node", "dst", "2 * length AS length").distinct()
    )
