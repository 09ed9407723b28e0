"""Find connected components and parent-chain roots in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.operators.joins import join_lookup
from lanelog.sources.scratch import checkpointed, checkpoint_with_count

# Maximum number of edges to process locally in a single task.
MAX_EDGES_PER_TASK = 200_000


def with_components(
    nodes: DataFrame, edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` with its connected `component` in the graph defined by `edges` (a, b).

    Each iteration merges every node into its lowest-ranked neighbour under a new pseudo-random
    ranking, which removes a constant fraction of the nodes in any graph (randomised contraction;
    Bögeholz, Brand and Todor, 2020). This repeats until the remaining edges fit in one task.
    """
    labelled = nodes.selectExpr("*", "node AS component")
    edges, edge_count = checkpoint_with_count(edges.where("a != b").select("a", "b"))
    mappings: list[DataFrame] = []
    while edge_count > (max_edges_per_task if mappings else 0):
        mappings.append(checkpointed(_min_rank_neighbours(edges, seed=len(mappings))))
        edges, edge_count = checkpoint_with_count(_contract_edges(edges, mappings[-1]))
    if edge_count:
        schema = mappings[0].schema
        mappings.append(
            checkpointed(
                edges.repartition(1).mapInArrow(_label_components_locally, schema)
            )
        )
    if not mappings:
        return labelled
    # Later mappings are smaller, so composing them in reverse order keeps the joins small.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel(mappings.pop(), final_mapping)
    return _relabel(labelled, final_mapping)


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = ", ".join(
        f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in ("a", "b")
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({ranked_endpoints}) AS first_end"
        )
        .groupBy("node")
        .agg(F.expr("min(first_end).node AS component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges.where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _relabel(labelled: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        labelled, mapping.toDF("component", "merged_into"), ["component"], "left"
    )
    relabelled = joined.withColumn(
        "component", F.expr("coalesce(merged_into, component)")
    )
    return relabelled.select(*labelled.columns)


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(list(batches))
    nodes = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks).dictionary_encode()
    roots = find_component_roots(
        *nodes.indices.to_numpy().reshape(2, -1), len(nodes.dictionary)
    )
    yield pa.record_batch(
        [nodes.dictionary, nodes.dictionary.take(roots)], ["node", "component"]
    )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable over the edges (a, b) from each node 0, 1, ...

    Vectorized union-find: repeatedly link larger roots to smaller ones and compress paths.
    """
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def resolve_roots(links: DataFrame) -> DataFrame:
    """Return the `root` and total path `length` for each `node`, given one `parent` per node.

    Pointer jumping doubles the hops covered in each iteration. A cycle has no root, so once the hop
    count exceeds the number of links, the smallest node in the cycle is used as its root.
    """
    state, link_count = checkpoint_with_count(
        links.selectExpr(
            "node",
            "named_struct('node', parent, 'length', length) AS reached",
            "named_struct('node', parent, 'length', length) AS smallest",
            "false AS at_root",
        )
    )
    unresolved_count, hops = link_count, 1
    while unresolved_count and hops <= link_count:
        state, unresolved_count = checkpoint_with_count(
            _jump_pointers(state), "NOT at_root"
        )
        hops *= 2
    return state.selectExpr(
        "node",
        "IF(at_root, reached.node, smallest.node) AS root",
        "CASE WHEN at_root THEN reached.length WHEN smallest.node = node THEN 0 "
        "ELSE smallest.length END AS length",
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    def extend_path(target: str) -> str:
        return f"named_struct('node', {target}.node, 'length', reached.length + {target}.length)"

    ancestors = state.toDF("via", "via_reached", "via_smallest", "via_at_root")
    updated = (
        state.where("NOT at_root")
        .join(ancestors, F.expr("reached.node = via"), "left")
        .selectExpr(
            "node",
            f"IF(via IS NULL, reached, {extend_path('via_reached')}) AS reached",
            f"IF(via IS NULL, smallest, least(smallest, {extend_path('via_smallest')})) AS smallest",
            "via IS NULL OR via_at_root AS at_root",
        )
    )
    return updated.unionByName(state.where("at_root"))
