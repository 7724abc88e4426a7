"""Candidate pairs from an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree sorts documents by their signature, starting at a different offset. Documents that share the first four
values form a bucket (the ``region`` column). A pair with similarity 0.75 shares no bucket in about 5 cases per million.
In a small bucket, all pairs are candidates. An oversized bucket is split on longer prefixes, with the depth
adapted to the local density, and only neighbours that share a prefix of that length are candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.llm.arrays import splitmix64
from costmill.skew import lookup

TREES = 32
# A signature stores 16 bits per MinHash value, packed four to a long. Each long is the root of one tree.
ROOT_DEPTH = 4
HASHES = TREES * ROOT_DEPTH
# The path below the root uses one byte from each of the next eight values.
PATH_DEPTH = 8
# Approximate limit on the number of documents from one bucket that are sorted together.
SORTED_RUN = 1024

_PERMUTATIONS = splitmix64(np.arange(1, HASHES + 1)).astype(np.uint32) | np.uint32(1)
_ALTERNATE_BYTES = 0x00FF00FF00FF00FF


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the MinHash signature of each shingle set as ``TREES`` longs. Empty sets get an all-zero signature."""
    values = shingles.astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes = np.zeros((len(offsets) - 1, HASHES), np.uint32)
    permuted = np.empty_like(values)
    for hash_index, multiplier in enumerate(_PERMUTATIONS):
        min_hashes[non_empty, hash_index] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[non_empty]
        )
    packed = splitmix64(min_hashes).astype(np.uint16).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(offsets), dtype=np.int32) * TREES, packed.ravel()
    )


def agreement(left: str, right: str) -> str:
    """Return a SQL expression that counts the matching values in two signatures."""
    matches_expr = " + ".join(
        f"int((shiftright(x ^ y, {16 * i}) & 65535) = 0)" for i in range(ROOT_DEPTH)
    )
    return f"aggregate(zip_with({left}, {right}, (x, y) -> {matches_expr}), 0, (total, n) -> total + n)"


def min_signature_agreement(similarity: float) -> int:
    """Return a lower bound on matching signature values at ``similarity``, six standard deviations below the mean."""
    return math.floor(
        HASHES * similarity - 6 * math.sqrt(HASHES * similarity * (1 - similarity))
    )


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton bucket, with ``doc_id``, ``region``, ``members`` and ``path``."""
    roots = project(
        signatures, "doc_id", "signature", "posexplode(signature) AS (tree, root)"
    )
    second_long, third_long = (
        f"signature[(tree + {offset}) % {TREES}]" for offset in (1, 2)
    )
    path_expr = (
        f"({second_long} & ~{_ALTERNATE_BYTES}L) | ({third_long} & {_ALTERNATE_BYTES}L)"
    )
    return _drop_singleton_buckets(
        project(roots, "doc_id", region="xxhash64(tree, root)", path=path_expr)
    )


def deduplicate_by_component(buckets: DataFrame) -> DataFrame:
    """Keep the lowest ``doc_id`` per bucket and ``component``, then drop singleton buckets as in ``find_shared_buckets``."""
    representatives = aggregate_by(
        buckets,
        ["region", "component"],
        doc_id="min(doc_id)",
        path="min_by(path, doc_id)",
    )
    return _drop_singleton_buckets(representatives.drop("component"))


def generate_initial_pairs(buckets: DataFrame, leaf_size: int) -> DataFrame:
    """Return the candidate pairs from small buckets, plus one pair per document across all its oversized buckets."""
    representative_pairs = _pair_with_representative(
        buckets.filter(f"members > {leaf_size:d}")
    )
    best_pairs = aggregate_by(
        representative_pairs,
        ["doc_id"],
        other_id="min(struct(-company, other_id)).other_id",
    )
    return _canonicalize_pairs(
        union_by_name(
            _pair_prefix_neighbours(
                buckets.filter(f"members <= {leaf_size:d}"), leaf_size
            ),
            best_pairs,
        )
    )


def generate_candidate_pairs(buckets: DataFrame, leaf_size: int) -> DataFrame:
    """Return distinct pairs with ``doc_id`` > ``other_id``, at most ``leaf_size`` per row of ``buckets``."""
    return _canonicalize_pairs(
        union_by_name(
            _pair_prefix_neighbours(buckets, leaf_size),
            _pair_with_representative(buckets.filter(f"members > {leaf_size:d}")),
        )
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    return lookup(
        entries,
        aggregate_by(entries, ["region"], members="count(*)").filter("members > 1"),
        ["region"],
        "inner",
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    ordered = project(
        pairs, doc_id="greatest(doc_id, other_id)", other_id="least(doc_id, other_id)"
    )
    return ordered.filter("doc_id != other_id").distinct()


def _pair_prefix_neighbours(buckets: DataFrame, leaf_size: int) -> DataFrame:
    """Pair each document with its predecessor in sort order and with all preceding documents in its leaf.

    A document's leaf is its shortest prefix shared by at most ``leaf_size`` documents: one level deeper than the
    longest common prefix of any ``leaf_size + 1`` consecutive documents that include it.
    """

    def over_run(frame: str = "") -> str:
        return over(["region", "run"], "path, doc_id", frame)

    entries = add_columns(
        buckets, run=f"pmod(xxhash64(region, doc_id), ceil(members / {SORTED_RUN}))"
    )
    entries = add_columns(entries, ahead=f"lead(path, {leaf_size:d}) {over_run()}")
    oversized_depth_expr = f"max({_common_prefix_length('path', 'ahead')}) {over_run(f'ROWS {leaf_size:d} PRECEDING')}"
    preceding_window = over_run(
        f"ROWS BETWEEN {leaf_size - 1:d} PRECEDING AND 1 PRECEDING"
    )
    entries = add_columns(
        entries,
        depth=f"coalesce({oversized_depth_expr} + 1, 0)",
        before=f"collect_list(struct(doc_id, path)) {preceding_window}",
    )
    neighbours_expr = f"filter(before, (other, at) -> at = size(before) - 1 OR {_common_prefix_length('path', 'other.path')} >= depth)"
    return project(entries, "doc_id", other_id=f"explode({neighbours_expr}.doc_id)")


def _pair_with_representative(oversized_buckets: DataFrame) -> DataFrame:
    """Pair each document with its bucket's representative.

    Variants may be more similar to their original than to each other. The original is assumed to be the
    document with the largest total size across its oversized buckets (``company``).
    """
    scored = add_columns(oversized_buckets, company=f"sum(members) {over(['doc_id'])}")
    representatives = aggregate_by(
        scored,
        ["region"],
        other_id="min(struct(-company, doc_id)).doc_id",
        company="max(company)",
    )
    return lookup(oversized_buckets, representatives, ["region"], "inner").select(
        "doc_id", "other_id", "company"
    )


def _common_prefix_length(left: str, right: str) -> str:
    match_exprs = (
        f"int(shiftrightunsigned({left} ^ {right}, {8 * byte}) = 0)"
        for byte in range(PATH_DEPTH)
    )
    return f"({' + '.join(match_exprs)})"
