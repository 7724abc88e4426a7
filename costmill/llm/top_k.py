"""Exact top-k maximum inner product search, with vectors bucketed by norm.

A score is ``|query| * |vector| * cosine``, so a query's score threshold translates to a cosine
threshold in each bucket. If that exceeds 1, the bucket is skipped. A high cosine threshold allows
pruning by the query's largest coordinates; a low one only allows pruning by norm. The remaining
pairs are scored in integer arithmetic (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costmill.frames import (
    add_columns,
    top_n_per_group,
    project,
    union_by_name,
    aggregate_by,
)
from costmill.llm.arrays import run_offsets
from costmill.llm.corpus import deduplicate_by_key, store
from costmill.llm.tasks import Columns, map_groups, ship_package

# Maximum ratio between the largest and smallest norm in a bucket. There are at most 230 buckets.
BUCKET_RATIO = 1.1
# Number of vectors and queries compared per batch; query thresholds are raised after each batch.
_BATCH_VECTORS = 1024
_BATCH_QUERIES = 256
_BATCH_VALUES = 2**20
# Fraction of the maximum possible score added to each bound to cover floating-point error.
_ROUNDING_TOLERANCE = 1e-6
_NO_THRESHOLD = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, mapping non-finite components to null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_values: int = 2**20,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties are broken by the smaller ``vec_id``. Each
    task holds a block of queries and a block from one bucket, each with about ``block_values`` values.

    Vectors that are null or contain a null are dropped, and those with fewer dimensions are zero-padded.
    Rows are deduplicated with ``deduplicate_by_key``. If either input is empty, so is the result.
    Raises ``ValueError`` if the norms are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _bucket_by_norm(queries)
    candidates = _bucket_by_norm(candidates)
    stats_exprs = {
        "vectors": "count(*)",
        "longest": "max(length)",
        "width": "max(size(vector))",
    }
    query_stats = aggregate_by(queries, [], **stats_exprs).first()
    buckets = aggregate_by(candidates, ["bucket"], **stats_exprs).collect()
    if not (query_stats.vectors and buckets):
        return queries.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    if (
        query_stats.longest
        * max(bucket.longest for bucket in buckets)
        * (1 + _ROUNDING_TOLERANCE)
        >= 2**63
    ):
        raise ValueError(
            "the vectors are too long for 64-bit scores; quantize them with a smaller scale"
        )
    dim = max(1, query_stats.width, *(bucket.width for bucket in buckets))
    rows_per_block = max(block_values // dim, k + 1)
    num_query_blocks = math.ceil(query_stats.vectors / rows_per_block)
    max_norms = _map_literal(
        {
            bucket.bucket: f"{bucket.longest * (1 + _ROUNDING_TOLERANCE)}D"
            for bucket in buckets
        }
    )
    block_counts = _map_literal(
        {
            bucket.bucket: f"{math.ceil(bucket.vectors / rows_per_block)}L"
            for bucket in buckets
        }
    )

    seeds = (
        candidates.orderBy(F.desc("length"), "vec_id")
        .limit(max(rows_per_block // 4, k + 1))
        .toArrow()
    )
    query_buckets = add_columns(
        _add_initial_thresholds(queries, _VectorBlock.of(seeds, dim), k, skip_own_id),
        bucket=f"explode(map_keys(map_filter({max_norms}, (bucket, reach) -> length * reach >= threshold)))",
        query_block=f"pmod(xxhash64(vec_id), {num_query_blocks})",
    )
    tiles = union_by_name(
        add_columns(
            query_buckets, block=f"explode(sequence(0L, {block_counts}[bucket] - 1))"
        ),
        add_columns(
            candidates,
            block=f"pmod(xxhash64(vec_id), {block_counts}[bucket])",
            query_block=f"explode(sequence(0L, {num_query_blocks - 1}L))",
        ),
    )

    def search_tile(tile: pa.Table) -> Columns:
        query_rows = tile.filter(tile["threshold"].is_valid())
        candidate_rows = tile.filter(tile["threshold"].is_null())
        return _search_top_k(
            _VectorBlock.of(query_rows, dim),
            _VectorBlock.of(candidate_rows, dim),
            k,
            skip_own_id,
        )

    hits = map_groups(
        tiles,
        ["bucket", "block", "query_block"],
        search_tile,
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_hits = top_n_per_group(hits, ["query_id"], "score DESC, vec_id", k)
    return project(top_hits, "query_id", "position AS rank", "vec_id", "score")


@dataclass(frozen=True)
class _VectorBlock:
    """Vectors sorted by descending norm. For queries, ``thresholds`` are lower bounds on the k-th best score."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> _VectorBlock:
        rows = rows.sort_by([("length", "descending")])
        vectors = np.zeros((len(rows), dim), np.int64)
        value_mask = (
            np.arange(dim) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        )
        vectors[value_mask] = pc.list_flatten(rows["vector"]).to_numpy()
        thresholds = rows["threshold"].fill_null(_NO_THRESHOLD).to_numpy().copy()
        return cls(
            rows["vec_id"].to_numpy(), vectors, rows["length"].to_numpy(), thresholds
        )

    def steps(self, batch_size: int) -> list[_VectorBlock]:
        """Split the block into consecutive views of at most ``batch_size`` rows."""
        slices = (
            slice(start, start + batch_size)
            for start in range(0, len(self.ids), batch_size)
        )
        return [
            _VectorBlock(
                self.ids[s], self.vectors[s], self.lengths[s], self.thresholds[s]
            )
            for s in slices
        ]


def _bucket_by_norm(df: DataFrame) -> DataFrame:
    df = deduplicate_by_key(
        project(df, vec_id="bigint(vec_id)", vector="CAST(vector AS array<bigint>)"),
        "vec_id",
    )
    valid_df = df.filter("forall(vector, x -> x IS NOT NULL)")
    with_norms = add_columns(
        valid_df,
        length="sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))",
    )
    return store(
        add_columns(
            with_norms,
            bucket=f"int(log({BUCKET_RATIO}, length + 1))",
            threshold="bigint(NULL)",
        )
    )


def _map_literal(entries: dict[int, str]) -> str:
    return f"map({', '.join(f'{key}, {value}' for key, value in entries.items())})"


def _add_initial_thresholds(
    queries: DataFrame, seeds: _VectorBlock, k: int, skip_own_id: bool
) -> DataFrame:
    """Initialize each query's threshold from one block of the candidates with the largest norms."""
    ship_package(queries.sparkSession)
    broadcast_seeds = queries.sparkSession.sparkContext.broadcast(seeds)

    def compute_thresholds(batches):
        for batch in batches:
            batch = batch.sort_by([("length", "descending")])
            block = _VectorBlock.of(batch, broadcast_seeds.value.vectors.shape[1])
            _search_top_k(block, broadcast_seeds.value, k, skip_own_id)
            yield batch.drop_columns("threshold").append_column(
                "threshold", pa.array(block.thresholds)
            )

    queries = queries.select("vec_id", "vector", "length", "threshold")
    return queries.mapInArrow(compute_thresholds, queries.schema)


def _search_top_k(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, skip_own_id: bool
) -> Columns:
    """Return the top ``k`` candidates that meet each query's threshold, raising the thresholds in place."""
    results = [np.empty((3, 0), np.int64)]
    for query_batch in queries.steps(_BATCH_QUERIES):
        top_hits = np.empty((3, 0), np.int64)
        focus_mask = _build_focus_mask(query_batch.vectors)
        for bucket in candidates.steps(_BATCH_VECTORS):
            query_idx, candidate_idx, scores = _verify_candidates(
                query_batch,
                bucket,
                _prune_candidates(query_batch, focus_mask, bucket),
                k + skip_own_id,
            )
            is_hit = scores >= query_batch.thresholds[query_idx]
            if skip_own_id:
                is_hit &= query_batch.ids[query_idx] != bucket.ids[candidate_idx]
            top_hits = np.hstack(
                [
                    top_hits,
                    np.stack([query_idx, bucket.ids[candidate_idx], scores])[:, is_hit],
                ]
            )
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            offsets = run_offsets(top_hits[0])
            rank = np.arange(1, offsets[-1] + 1) - np.repeat(
                offsets[:-1], np.diff(offsets)
            )
            query_batch.thresholds[top_hits[0, rank == k]] = top_hits[2, rank == k]
            top_hits = top_hits[:, rank <= k]
        results.append(
            np.stack([query_batch.ids[top_hits[0]], top_hits[1], top_hits[2]])
        )
    return dict(
        zip(("query_id", "vec_id", "score"), np.ascontiguousarray(np.hstack(results)))
    )


def _build_focus_mask(vectors: np.ndarray) -> np.ndarray:
    """Return 1 for coordinates above their vector's median magnitude and 0 for the rest."""
    magnitudes = np.abs(vectors)
    return (magnitudes > np.median(magnitudes, axis=1, keepdims=True)).astype(
        np.float64
    )


def _compute_error_margins(queries: _VectorBlock, bucket: _VectorBlock) -> np.ndarray:
    """Return an upper bound on the floating-point error of each query's scores in this bucket."""
    return _ROUNDING_TOLERANCE * queries.lengths * bucket.lengths[0]


def _prune_candidates(
    queries: _VectorBlock, focus_mask: np.ndarray, bucket: _VectorBlock
) -> np.ndarray:
    """Return a mask of the query-candidate pairs whose score could meet the query's threshold."""
    min_scores = queries.thresholds - _compute_error_margins(queries, bucket)
    min_cosines = min_scores / np.maximum(queries.lengths * bucket.lengths[0], 1)
    residual_norms = np.linalg.norm(queries.vectors * (1 - focus_mask), axis=1)
    # Pruning by focus coordinates only works if the other coordinates cannot meet the cosine threshold alone.
    is_selective = min_cosines * queries.lengths > residual_norms
    prune_by_norm = ~is_selective & (min_cosines <= 1)
    prune_by_coords = is_selective & (min_cosines <= 1)

    candidate_mask = np.zeros((len(queries.ids), len(bucket.ids)), bool)
    candidate_mask[prune_by_norm] = (
        np.outer(queries.lengths[prune_by_norm], bucket.lengths)
        >= min_scores[prune_by_norm, None]
    )
    coordinates = bucket.vectors.T.astype(np.float64)
    focus_mask = focus_mask[prune_by_coords]
    focus_scores = (queries.vectors[prune_by_coords] * focus_mask) @ coordinates
    residual_bounds = residual_norms[prune_by_coords, None] * np.sqrt(
        (1 - focus_mask) @ np.square(coordinates)
    )
    candidate_mask[prune_by_coords] = (
        focus_scores + residual_bounds >= min_scores[prune_by_coords, None]
    )
    return candidate_mask


def _verify_candidates(
    queries: _VectorBlock, bucket: _VectorBlock, candidate_mask: np.ndarray, top_n: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and exact score of unpruned pairs that may rank in the ``top_n``.

    Pruning is weak for vectors with similar norms and scattered directions. A single floating-point matrix
    product over the remaining rows and columns is far cheaper than scoring each pair separately.
    """
    rows = np.flatnonzero(candidate_mask.any(axis=1))
    columns = np.flatnonzero(candidate_mask.any(axis=0))
    approx_scores = queries.vectors[rows].astype(np.float64) @ bucket.vectors[
        columns
    ].T.astype(np.float64)
    min_scores = queries.thresholds[rows]
    if len(columns) > top_n:
        min_scores = np.maximum(
            min_scores, np.partition(approx_scores, -top_n, axis=1)[:, -top_n]
        )
    may_qualify = (
        approx_scores
        >= (min_scores - _compute_error_margins(queries, bucket)[rows])[:, None]
    )
    row_idx, column_idx = np.nonzero(may_qualify & candidate_mask[rows][:, columns])
    query_idx = rows[row_idx]
    candidate_idx = columns[column_idx]
    return (
        query_idx,
        candidate_idx,
        _compute_inner_products(
            queries.vectors, query_idx, bucket.vectors, candidate_idx
        ),
    )


def _compute_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_rows), np.int64)
    batch_size = max(_BATCH_VALUES // left.shape[1], 1)
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return scores
