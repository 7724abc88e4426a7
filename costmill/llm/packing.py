"""Pack documents into training sequences with an island-model genetic algorithm.

Chunks are hash-partitioned into pools of a few thousand. Each pool is optimised on several islands, in
separate tasks; after every epoch an island's best packing migrates to the next island. The search uses only
lengths, so the token ids are shuffled once. Each pool's result is at least as good as best-fit decreasing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costmill.frames import add_columns, over, project, aggregate_by
from costmill.llm.arrays import sizes_to_offsets, parent_indices, to_binary
from costmill.llm.corpus import store
from costmill.llm.grouping_search import Island
from costmill.llm.tasks import Columns, map_groups, map_texts
from costmill.llm.tokenizing import broadcast_encoder

_PACKINGS = (
    "pool bigint, island int, lengths array<int>, bins array<int>, cost array<bigint>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. ``children`` is the number of offspring per island and epoch.

    Each pool wastes about half a sequence of capacity.
    """

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0

    def __post_init__(self):
        if min(self.pool_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "a search needs at least one piece per pool, island, packing and epoch"
            )


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity``; the first holds the remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` in the document, ``length`` and ``ids`` as
    little-endian 32-bit integers. A null or empty text yields only the end token. Every row is chunked, including
    duplicates and rows with a null id, because mixing upsamples a document by repeating it.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder().encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        doc_indices = parent_indices(chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(chunk_counts)[doc_indices]
        )
        ends = (
            token_counts[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": starts,
            "length": ends - starts,
            "ids": to_binary(
                np.insert(token_ids, offsets[1:], end_id),
                sizes_to_offsets(ends - starts),
            ),
        }

    texts = project(documents, "text", doc_id="bigint(doc_id)")
    return map_texts(
        texts,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, overwriting those columns if present.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns are passed through. Ties on length are broken by ``doc_id`` and ``piece``, and
    duplicate rows are each assigned their own position. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    chunks = store(
        project(
            chunks,
            "doc_id",
            "piece",
            "length",
            given="struct(*)",
            row_id="monotonically_increasing_id()",
        )
    )
    key_counts = aggregate_by(
        chunks,
        ["doc_id", "piece"],
        rows="count(*)",
        fitting=f"count_if(length BETWEEN 1 AND {capacity:d})",
    )
    stats = aggregate_by(
        key_counts,
        [],
        rows="sum(rows)",
        fitting="sum(fitting)",
        most_copies="max(rows)",
    ).first()
    if stats.rows != stats.fitting:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    # Hash the chunk key so the result is independent of input partitioning, unless a hot key would skew a pool.
    hash_key = (
        "row_id"
        if (stats.most_copies or 0) > search.pool_pieces // 16
        else "doc_id, piece"
    )
    num_pools = math.ceil((stats.rows or 1) / search.pool_pieces)
    pooled_chunks = add_columns(
        chunks, pool=f"pmod(xxhash64({search.seed:d}L, {hash_key}), {num_pools})"
    )

    ranked_chunks = add_columns(
        pooled_chunks,
        rank=f"row_number() {over(['pool'], 'length, doc_id, piece, row_id')} - 1",
    )
    packings = _find_best_packings(
        pooled_chunks.filter(f"length < {capacity:d}"), capacity, search
    )
    # Full-length chunks rank after those covered by the packing, and each gets its own sequence.
    assignments = add_columns(
        ranked_chunks.join(packings, "pool", "left"),
        bin="coalesce(get(bins, rank), rank)",
    ).drop("bins")
    return project(
        assignments,
        "given.*",
        sequence_id="shiftleft(pool, 32) + bin",
        offset=f"sum(length) {over(['pool', 'bin'], 'rank DESC')} - length",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length``, and its chunks' ``doc_ids`` and ``offsets``."""
    sequences = aggregate_by(
        packed_chunks,
        ["sequence_id"],
        length="sum(length)",
        pieces="array_sort(collect_list(struct(offset, doc_id, ids)))",
    )
    return project(
        sequences,
        "sequence_id",
        "length",
        ids="aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
    )


def _find_best_packings(
    pooled_chunks: DataFrame, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return the best bin assignments (``bins``) found for each ``pool``, in ascending order of chunk length."""
    pools = aggregate_by(
        pooled_chunks, ["pool"], lengths="sort_array(collect_list(int(length)))"
    )
    packings = add_columns(
        pools, island=f"explode(sequence(0, {search.islands - 1:d}))"
    )
    for epoch in range(search.epochs):
        packings = map_groups(
            packings,
            ["pool", "island"],
            partial(_run_epoch, capacity, search, epoch),
            _PACKINGS,
        )
    return aggregate_by(packings, ["pool"], bins="min(struct(cost, bins)).bins")


def _run_epoch(
    capacity: int, search: SearchConfig, epoch: int, arrived: pa.Table
) -> Columns:
    """Evolve one island, keeping its survivors and migrating a copy of the best to the next island in the ring."""
    pool_id = arrived["pool"][0].as_py()
    island_id = arrived["island"][0].as_py()
    lengths = arrived["lengths"].drop_null()[0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([search.seed % 2**64, pool_id, island_id, epoch]),
    )
    if epoch:
        previous_bins = sorted(
            (bins.values.to_numpy() for bins in arrived["bins"]), key=np.ndarray.tobytes
        )
        population = [island.packing(bins) for bins in previous_bins]
    else:
        population = island.founders(search.population)
    survivors = island.evolve(population, search.population, search.children)
    output_packings = [*survivors, survivors[0]]
    return {
        "pool": [pool_id] * len(output_packings),
        "island": [island_id] * len(survivors) + [(island_id + 1) % search.islands],
        "lengths": [lengths] + [None] * len(survivors),
        "bins": [packing.bins for packing in output_packings],
        "cost": [packing.cost for packing in output_packings],
    }
