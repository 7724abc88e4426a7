"""Graph algorithms that converge in a logarithmic number of iterations, even on long paths."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from costmill.frames import add_columns, project, union_by_name, aggregate_by
from costmill.sources.scratch import materialize

# Pointer jumps per iteration; each iteration multiplies the distance covered by POINTER_JUMPS + 1.
POINTER_JUMPS = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ID of its connected ``component``.

    ``edges`` has columns ``node`` and ``other``. Each iteration merges every node into the minimum of its
    neighbourhood under a new pseudo-random ordering, which shrinks the graph by a constant factor
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    components = add_columns(nodes, component="node")
    for seed in count():
        edges = materialize(
            project(edges.filter("node != other"), "node", "other").distinct()
        )
        if edges.isEmpty():
            break
        neighbours = project(
            edges,
            "stack(4, node, other, other, node, node, node, other, other) AS (node, other)",
        )
        node_mapping = materialize(
            aggregate_by(
                neighbours,
                ["node"],
                merged=f"min(struct(xxhash64({seed}, other), other)).other",
            )
        )
        components = _relabel_nodes(components, "component", node_mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", node_mapping), "other", node_mapping
        )
    return components


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node's ``payload`` by pointer jumping along ``next``.

    Adds ``hops``, the number of nodes visited. A chain that references an unknown node ends with a null
    payload. ``next`` stays non-null only for nodes that reach a cycle. Each iteration multiplies the
    distance covered, so if no chain terminates in an iteration, only cyclic chains remain.
    """
    chains = materialize(project(links, "node", "next", "payload", hops="1L"))
    unresolved_count = chains.filter("next IS NOT NULL").count()
    while unresolved_count:
        successors = project(chains, next="node", ahead="struct(next, payload, hops)")
        active_chains = chains.filter("next IS NOT NULL")
        for _ in range(POINTER_JUMPS):
            active_chains = project(
                active_chains.join(successors, "next", "left"),
                "node",
                "ahead.next",
                payload="coalesce(payload, ahead.payload)",
                hops="hops + coalesce(ahead.hops, 0)",
            )
        chains = materialize(
            union_by_name(chains.filter("next IS NULL"), active_chains)
        )
        previous_count = unresolved_count
        unresolved_count = chains.filter("next IS NOT NULL").count()
        if unresolved_count == previous_count:
            break
    return chains


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    joined = df.join(node_mapping.withColumnRenamed("node", column), column, "left")
    return project(
        joined,
        f"* EXCEPT ({column}, merged)",
        **{column: f"coalesce(merged, {column})"},
    )
