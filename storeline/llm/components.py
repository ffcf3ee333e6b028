"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.frames import measured
from storeline.llm.tasks import Batches, map_batches
from storeline.operators.joins import lookup
from storeline.session import stored

# Contraction continues until the remaining edge count fits comfortably in a single task.
MAX_EDGES_PER_TASK = 500_000
LABEL_BYTES = 48


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each node in edges (a, b).

    Each iteration merges every node into whichever of itself and its neighbours comes first in a
    random order. This removes a constant fraction of the nodes for any graph shape, so even long
    chains take a logarithmic number of iterations. The edges of high-degree nodes are only ever
    aggregated or joined.
    """
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > max_task_edges:
        adjacency_df = edges.selectExpr("stack(2, a, b, b, a) AS (id, other)")
        sort_keys = [
            f"struct(xxhash64({len(mappings)}, {c}), {c} AS node)"
            for c in ("id", "other")
        ]
        representative = F.expr(f"min(least({', '.join(sort_keys)})).node AS into")
        mappings.append(
            measured(
                stored(adjacency_df.groupBy("id").agg(representative)), LABEL_BYTES
            )
        )
        edges = stored(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            ).filter("a != b")
        )
    final_mapping = stored(
        map_batches(edges.coalesce(1), _merge_remaining, "id long, into long")
    )
    roots = mappings[0].toDF("id", "root")
    for mapping in [*mappings[1:], measured(final_mapping, LABEL_BYTES)]:
        roots = _relabel_nodes(roots, "root", mapping)
    roots = stored(roots)
    component_ids = roots.groupBy("root").agg(F.min("id").alias("component"))
    return stored(lookup(roots, component_ids, "root").select("id", "component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    joined_df = lookup(df, mapping.toDF(node_col, "into"), node_col)
    return joined_df.withColumn(node_col, F.coalesce("into", node_col)).drop("into")


def _merge_remaining(batches: Batches) -> Batches:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"id": nodes, "into": nodes[root]})
