"""Connected components and shortest paths, for many small graphs as well as for a few huge ones."""

from __future__ import annotations

import functools
import itertools
import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallygate.functions.sql import to_named_columns
from tallygate.operators.distributed.joins import fan_out_join, skew_join
from tallygate.operators.distributed.sizing import group_rows
from tallygate.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WALK_STEPS_PER_ROW = 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` labels for the nodes of undirected `(scope, a, b)` edges.

    Nodes must be integers that are unique across scopes, and edges must not cross scopes. The label is one
    of the component's nodes. While any scope exceeds the per-task edge limit, the graph is reduced
    by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The remaining graph is labelled locally within tasks, in batches of small scopes.
    """
    max_edges = group_rows(edges.sparkSession)
    edges = materialize(edges.filter("a <> b").distinct())
    contractions = []
    for seed in itertools.count():
        scope_sizes = edges.groupBy("scope").agg(*to_named_columns(size="count(*)"))
        max_scope_size, edge_count = scope_sizes.selectExpr(
            "coalesce(max(size), 0)", "coalesce(sum(size), 0)"
        ).first()
        if max_scope_size <= max_edges:
            break
        contractions.append(materialize(_select_representatives(edges, seed)))
        edges = materialize(_contract(edges, contractions[-1]))

    batched = edges.selectExpr(
        f"pmod(xxhash64(scope), {edge_count // max_edges + 1}) AS batch", "a", "b"
    )
    labels = batched.groupBy("batch").applyInArrow(
        _label_components, "node bigint, component bigint"
    )
    for representatives in reversed(contractions):
        representative_labels = labels.withColumnRenamed("node", "representative")
        labels = skew_join(
            representatives, representative_labels, "representative", "left"
        ).selectExpr("node", "coalesce(component, representative) AS component")
    return labels


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return `(source, target, hops)` from each `(scope, source)` start node to every other reachable node.

    The directed `(scope, source, target)` edges must not cross scopes. Only the frontier is expanded, so unreachable
    nodes are never traversed. Small scopes are searched locally within tasks, regardless of depth; larger ones
    take one join per hop.
    """
    edges_and_starts = materialize(
        edges.unionByName(start_nodes, allowMissingColumns=True).distinct()
    )
    costs = edges_and_starts.groupBy("scope").agg(
        *to_named_columns(steps="count(target) * count_if(target IS NULL)")
    )
    max_steps = _WALK_STEPS_PER_ROW * group_rows(edges.sparkSession)
    with_costs = materialize(
        skew_join(edges_and_starts, costs.filter("steps > 0"), "scope")
    )
    small = with_costs.filter(f"steps <= {max_steps}")
    large = with_costs.filter(f"steps > {max_steps}")

    large_edges = large.filter("target IS NOT NULL").selectExpr(
        "source AS via", "target"
    )
    levels = [
        large.filter("target IS NULL").selectExpr(
            "source", "source AS target", "0 AS hops"
        )
    ]
    while not levels[-1].isEmpty():
        reached = fan_out_join(
            levels[-1].withColumnRenamed("target", "via"), large_edges, ["via"]
        )
        visited = functools.reduce(DataFrame.union, levels)
        frontier = (
            reached.select("source", "target")
            .distinct()
            .join(visited, ["source", "target"], "left_anti")
        )
        levels.append(materialize(frontier.selectExpr("*", f"{len(levels)} AS hops")))
    return functools.reduce(
        DataFrame.union,
        levels[1:],
        small.groupBy("scope").applyInArrow(_walk, levels[0].schema),
    )


def merge_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges `a`-`b` to a flat union-find forest, linking higher roots to lower ones. Return each node's root."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the lowest seeded hash among itself and its neighbours."""
    pairs = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
    return pairs.groupBy("node").agg(
        *to_named_columns(
            representative=f"min_by(neighbour, xxhash64({seed}, neighbour))"
        )
    )


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, representatives.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    contracted = edges.selectExpr(
        "scope", "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    )
    return contracted.filter("a <> b").distinct()


def _label_components(edges: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    root = merge_trees(np.arange(len(nodes)), *np.split(endpoint_indices, 2))
    return pa.table({"node": nodes, "component": nodes[root]})


def _walk(scope: pa.Table) -> pa.Table:
    """Run a breadth-first search from each start node in one scope. Start nodes are rows with a null target."""
    start_nodes = []
    successors = defaultdict(list)
    paths = []
    for source, target in zip(scope["source"].to_pylist(), scope["target"].to_pylist()):
        if target is None:
            start_nodes.append(source)
        else:
            successors[source].append(target)
    for start in start_nodes:
        hops, queue = {start: 0}, [start]
        for node in queue:
            unvisited = [target for target in successors[node] if target not in hops]
            hops |= dict.fromkeys(unvisited, hops[node] + 1)
            queue += unvisited
        paths += (
            {"source": start, "target": node, "hops": hops[node]} for node in queue[1:]
        )
    node_type = scope["source"].type
    return pa.Table.from_pylist(
        paths, pa.schema({"source": node_type, "target": node_type, "hops": pa.int32()})
    )
