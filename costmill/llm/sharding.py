"""Balance shards by bytes, tokens and row count simultaneously, using vector bin packing.

Each group is assigned to the shard whose remaining capacity has the highest dot product with the group's
load (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011). The heuristic is
sequential, so it runs per hash partition (``lane``), each with its own share of every shard's capacity.
Groups are assigned one size tier at a time, largest first, so that small groups fill the remaining gaps.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costmill.frames import add_columns, project, union_by_name, aggregate_by
from costmill.llm.corpus import (
    identified_texts,
    deduplicate_by_key,
    store,
    add_shuffled_prefix_sum,
)
from costmill.llm.tasks import Columns, map_groups, sanitize_text
from costmill.llm.tokenizing import token_count
from costmill.skew import lookup

# Dimensions of the load vector. The first determines which shards a group fits in; all are used to rank those shards.
LOAD_COLUMNS = ("size", "tokens", "documents")
# Maximum weight ratio between the largest and smallest groups in a tier.
TIER_RATIO = 64
# Ridge regularization, which keeps noise from dominating when load dimensions are nearly collinear.
_RIDGE = 1e-4


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    tokenizer_path: str,
    lane_groups: int = 16_384,
) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within it, numbered consecutively from 0 in shuffled order.

    Also returns ``size`` (UTF-8 bytes plus one for a separator), ``tokens`` and the checksum ``text_crc32``.
    Identical texts are grouped into the same shard. A group that exceeds the target shard load gets a dedicated
    shard, and the remaining shards are balanced among themselves. Each task assigns about ``lane_groups`` groups.

    Null text is treated as empty, rows are deduplicated with ``deduplicate_by_key``, ties go to the lowest
    shard id, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = sanitize_text(F.col("text"))
    doc_stats = store(
        identified_texts(documents).select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("content"),
            (F.octet_length(text).cast("bigint") + 1).alias("size"),
            token_count(F.col("text"), tokenizer_path).alias("tokens"),
            F.crc32(text).alias("text_crc32"),
        )
    )
    groups = aggregate_by(
        doc_stats,
        ["content"],
        size="sum(size)",
        tokens="sum(tokens)",
        documents="count(*)",
    )
    assigned = store(
        lookup(
            doc_stats,
            assign_groups_to_shards(groups, num_shards, lane_groups),
            ["content"],
        ).drop("content")
    )
    with_slots = add_shuffled_prefix_sum(
        assigned, ["shard"], "xxhash64(doc_id)", "1L", "slot"
    )
    return with_slots.select("doc_id", "shard", "slot", "size", "tokens", "text_crc32")


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` as Parquet, partitioned by shard and sorted by slot across files."""
    assigned = deduplicate_by_key(documents.select("doc_id", "text")).join(
        assignment.select("doc_id", "shard", "slot"), "doc_id"
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_groups_to_shards(
    groups: DataFrame, num_shards: int, lane_groups: int
) -> DataFrame:
    """Assign a ``shard`` to each ``content`` hash based on its ``LOAD_COLUMNS``."""
    groups = store(groups)
    agg_exprs = {
        "groups": "count(*)",
        **{name: f"coalesce(sum({name}), 0)" for name in LOAD_COLUMNS},
    }
    num_groups, *total_load = aggregate_by(groups, [], **agg_exprs).first()
    target_load = np.maximum(total_load, 1) / num_shards
    weights_sql = ", ".join(
        f"{name} * {num_groups / max(total, 1)}D"
        for name, total in zip(LOAD_COLUMNS, total_load)
    )
    groups = add_columns(
        groups, tier=f"floor(log({TIER_RATIO}, greatest(1D, {weights_sql})))"
    )

    assignments = [project(groups.limit(0), "content", shard="0")]
    shard_loads = np.zeros((num_shards, len(LOAD_COLUMNS)))
    for tier, num_tier_groups, *tier_load in sorted(
        aggregate_by(groups, ["tier"], **agg_exprs).collect(), reverse=True
    ):
        capacity = np.column_stack(
            [_compute_remaining_capacity(loads, num_shards) for loads in shard_loads.T]
        )
        num_partitions = math.ceil(num_tier_groups / lane_groups)
        assigned = _assign_per_partition(
            groups.filter(F.col("tier") == tier),
            num_partitions,
            target_load,
            capacity / tier_load[0],
        )
        for shard, _, *load in aggregate_by(assigned, ["shard"], **agg_exprs).collect():
            shard_loads[shard] += load / target_load
        assignments.append(assigned.select("content", "shard"))
    return union_by_name(*assignments)


def assign_by_dot_product(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each load to a shard, largest first.

    A load that fits in no shard goes to the one with the most remaining capacity in the first dimension.

    Bytes, tokens and row counts are strongly correlated, which would mask the differences between loads. Dot
    products are therefore computed in a space that decorrelates the unassigned loads. A shard that is low on
    row capacity then receives long texts instead of many short ones.
    """
    capacity = capacity.copy()
    shard_ids = np.empty(len(loads), np.int32)
    order = np.argsort(-loads.sum(axis=1), kind="stable")
    load_vectors = loads[order, :, None]
    remaining_gram = np.cumsum(
        (load_vectors * load_vectors.swapaxes(1, 2))[::-1], axis=0
    )[::-1]
    remaining_gram += (
        _RIDGE
        * np.trace(remaining_gram, axis1=1, axis2=2)[:, None, None]
        * np.eye(loads.shape[1])
    )
    for index, load, weighted_load in zip(
        order, loads[order], np.linalg.solve(remaining_gram, load_vectors)[:, :, 0]
    ):
        scores = capacity @ weighted_load
        shard = scores.argmax()
        if capacity[shard, 0] < load[0]:
            fits = capacity[:, 0] >= load[0]
            shard = (
                np.where(fits, scores, -np.inf).argmax()
                if fits.any()
                else capacity[:, 0].argmax()
            )
        capacity[shard] -= load
        shard_ids[index] = shard
    return shard_ids


def _assign_per_partition(
    groups: DataFrame,
    num_partitions: int,
    target_load: np.ndarray,
    capacity_per_byte: np.ndarray,
) -> DataFrame:
    def assign_partition(partition: pa.Table) -> Columns:
        partition = partition.sort_by("content")
        loads = np.column_stack([partition[name].to_numpy() for name in LOAD_COLUMNS])
        shard_ids = assign_by_dot_product(
            loads / target_load, capacity_per_byte * loads[:, 0].sum()
        )
        return {
            "shard": shard_ids,
            **{name: partition[name] for name in ("content", *LOAD_COLUMNS)},
        }

    schema = "content binary, shard int, " + ", ".join(
        f"{name} bigint" for name in LOAD_COLUMNS
    )
    return store(
        map_groups(
            add_columns(groups, lane=f"pmod(xxhash64(content), {num_partitions})"),
            ["lane"],
            assign_partition,
            schema,
            num_partitions,
        )
    )


def _compute_remaining_capacity(
    shard_loads: np.ndarray, total_load: float
) -> np.ndarray:
    """Return each shard's remaining capacity, distributing ``total_load`` as evenly as overloaded shards allow."""
    sorted_loads = np.sort(shard_loads)
    target_load = np.min(
        (total_load - shard_loads.sum() + np.cumsum(sorted_loads))
        / np.arange(1, len(shard_loads) + 1)
    )
    return np.maximum(target_load - shard_loads, 0)
