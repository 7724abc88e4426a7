"""Compute connected components by graph contraction over bounded-size edge blocks."""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costmill.frames import add_columns, project, aggregate_by
from costmill.llm.arrays import splitmix64
from costmill.llm.corpus import store
from costmill.llm.tasks import Columns, map_groups


def merge_components(
    members: DataFrame, edges: DataFrame, block_edges: int = 2**20
) -> DataFrame:
    """Assign the same ``component`` to all ``members`` whose components are connected by ``edges`` (``node``, ``other``).

    Each iteration ranks the nodes in a new pseudo-random order, finds local components in blocks of about
    ``block_edges`` edges, and merges every node into the minimum-rank node it is connected to in any block.
    That rank is no greater than that of any direct neighbour, so the graph shrinks by a constant factor
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    Edges are hash-partitioned on both endpoints, so high-degree nodes do not cause skew.
    """
    for seed in count():
        edges = store(edges.filter("node != other"))
        num_blocks = math.ceil(edges.count() / block_edges)
        if not num_blocks:
            return members
        partitioned_edges = add_columns(
            edges, block=f"pmod(xxhash64(node, other), {num_blocks})"
        )
        schema = "node bigint, first bigint, place bigint"
        local_components = map_groups(
            partitioned_edges,
            ["block"],
            partial(_find_local_components, seed),
            schema,
            num_blocks,
        )
        node_to_root = store(
            aggregate_by(local_components, ["node"], first="min_by(first, place)")
        )
        members = store(_relabel_components(members, "component", node_to_root))
        if num_blocks == 1:
            return members
        edges = _relabel_components(
            _relabel_components(edges, "node", node_to_root), "other", node_to_root
        ).distinct()


def _find_local_components(seed: int, edges: pa.Table) -> Columns:
    endpoints = np.append(edges["node"].to_numpy(), edges["other"].to_numpy())
    hashes = splitmix64(splitmix64(endpoints) + np.uint64(seed)).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    root = np.arange(len(ranks))
    pairs = inverse.reshape(2, -1)
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return {
        "node": endpoints[first_indices],
        "first": endpoints[first_indices[root]],
        "place": ranks[root],
    }


def _relabel_components(
    df: DataFrame, column: str, node_to_root: DataFrame
) -> DataFrame:
    joined = df.join(node_to_root.withColumnRenamed("node", column), column, "left")
    return project(
        joined, f"* EXCEPT ({column}, first)", **{column: f"coalesce(first, {column})"}
    )
