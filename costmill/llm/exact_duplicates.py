"""Exact deduplication using counting quotient filters.

Each partition counts short fingerprints of its texts, using one filter per fingerprint range. A single task
merges the filters for each range. A text whose fingerprint occurs once is unique. Only the remaining texts
are compared byte for byte, so a hash collision costs an extra comparison but never causes a false match.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from costmill.frames import project, aggregate_by
from costmill.llm.arrays import run_offsets
from costmill.llm.corpus import (
    identified_texts,
    deduplicate_by_key,
    store,
    materialize_join_keys,
)
from costmill.llm.quotient_filter import QuotientFilter
from costmill.llm.tasks import Columns, map_groups, map_texts, get_shuffle_partitions
from costmill.skew import lookup

# Leading digest bits available to a fingerprint, and the number of rows a task buffers before flushing.
_DIGEST_BITS = 60
_BUFFER_ROWS = 2**22


def find_exact_duplicates(
    documents: DataFrame, spare_bits: int = 10, filter_rows: int = 2**20
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``digest`` (SHA-256 of the normalized text) per document.

    Texts are compared after ASCII lowercasing, and the largest ID in each duplicate group is kept.
    About one unique text in ``2 ** spare_bits`` is a false positive that needs a full comparison. A merged filter
    holds at most about ``filter_rows`` fingerprints, and a duplicate group uses one slot regardless of its size.

    Null text is treated as empty, input rows go through ``deduplicate_by_key``, and empty input returns no rows.
    """
    digests, duplicates = _compute_digests_and_duplicates(
        identified_texts(documents), spare_bits, filter_rows
    )
    return project(
        digests.join(duplicates, "doc_id", "left"),
        "doc_id",
        keep_id="coalesce(keep_id, doc_id)",
        group_size="coalesce(group_size, 1)",
        digest="digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, spare_bits: int = 10, filter_rows: int = 2**20
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns."""
    documents = deduplicate_by_key(documents)
    _, duplicates = _compute_digests_and_duplicates(
        project(documents, "text", doc_id="bigint(doc_id)"), spare_bits, filter_rows
    )
    ids_to_drop = materialize_join_keys(duplicates.filter("doc_id != keep_id"))
    return documents.join(
        ids_to_drop, documents["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )


def _compute_digests_and_duplicates(
    texts: DataFrame, spare_bits: int, filter_rows: int
) -> tuple[DataFrame, DataFrame]:
    digests = store(map_texts(texts, _hash_batch, "doc_id bigint, digest binary"))
    num_rows = digests.count()
    fingerprint_bits = min(max(num_rows.bit_length() + spare_bits, 1), _DIGEST_BITS)
    range_bits = min(
        (
            max(math.ceil(num_rows / filter_rows), get_shuffle_partitions(texts)) - 1
        ).bit_length(),
        fingerprint_bits,
    )
    prefix_expr = f"bigint(conv(left(hex(digest), {_DIGEST_BITS // 4}), 16, 10))"
    fingerprints = project(
        digests,
        "doc_id",
        fingerprint=f"shiftright({prefix_expr}, {_DIGEST_BITS - fingerprint_bits})",
    )
    duplicate_fingerprints = _find_duplicate_fingerprints(
        fingerprints.select("fingerprint"), range_bits, fingerprint_bits - range_bits
    )

    candidate_ids = materialize_join_keys(
        fingerprints.join(duplicate_fingerprints, "fingerprint", "left_semi")
    )
    candidate_texts = store(
        map_texts(
            texts.join(candidate_ids, "doc_id", "left_semi"),
            _normalize_batch,
            "doc_id bigint, text binary",
        )
    )
    groups = aggregate_by(
        candidate_texts, ["text"], keep_id="max(doc_id)", group_size="count(*)"
    )
    duplicates = lookup(
        candidate_texts, groups.filter("group_size > 1"), ["text"], "inner"
    )
    return digests, duplicates.select("doc_id", "keep_id", "group_size")


def _hash_batch(batch: pa.RecordBatch) -> Columns:
    texts = _to_normalized_bytes(batch).to_numpy(zero_copy_only=False)
    return {
        "doc_id": batch["doc_id"],
        "digest": [hashlib.sha256(text).digest() for text in texts],
    }


def _normalize_batch(batch: pa.RecordBatch) -> Columns:
    return {"doc_id": batch["doc_id"], "text": _to_normalized_bytes(batch)}


def _to_normalized_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(batch["text"]).cast(pa.binary())


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, range_bits: int, filter_bits: int
) -> DataFrame:
    """Return fingerprints that occur more than once. The ``range_bits`` above the low ``filter_bits`` are the range ID."""

    def build_filters(buffered: list[np.ndarray]) -> pa.RecordBatch:
        range_ids, suffixes = np.divmod(
            np.sort(np.concatenate(buffered)), 1 << filter_bits
        )
        offsets = run_offsets(range_ids)
        filters = [
            QuotientFilter.of(chunk, filter_bits).to_bytes()
            for chunk in np.split(suffixes, offsets[1:-1])
        ]
        return pa.record_batch({"range": range_ids[offsets[:-1]], "filter": filters})

    def build_partition_filters(batches):
        buffered = []
        for batch in batches:
            buffered.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffered)) >= _BUFFER_ROWS:
                yield build_filters(buffered)
                buffered = []
        if any(map(len, buffered)):
            yield build_filters(buffered)

    def find_duplicates_in_range(partial_filters: pa.Table) -> Columns:
        merged = QuotientFilter.merge(
            [
                QuotientFilter.from_bytes(data)
                for data in partial_filters["filter"].to_pylist()
            ]
        )
        suffixes, counts = merged.entries()
        return {
            "fingerprint": partial_filters["range"][0].as_py() << filter_bits
            | suffixes[counts > 1]
        }

    filters = fingerprints.mapInArrow(
        build_partition_filters, "range bigint, filter binary"
    )
    return map_groups(
        filters,
        ["range"],
        find_duplicates_in_range,
        "fingerprint bigint",
        1 << range_bits,
    )
