"""Near-duplicate detection using an LSH forest for candidate pairs and exact Jaccard similarity to verify them.

Documents with identical shingle sets are indexed once. Each document's best candidate is verified first, then
only pairs that would still merge two components, so a duplicate cluster costs about one comparison per member.
A document in oversized buckets is initially paired only with their most representative member. The forest then
searches those buckets for neighbours, using one document per component. If such a bucket still spans several
components at the end, an exact prefix filter finds any remaining matches between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.llm import lsh_forest
from costmill.llm.components import merge_components
from costmill.llm.corpus import (
    identified_texts,
    deduplicate_by_key,
    store,
    materialize_join_keys,
)
from costmill.llm.tasks import Columns, map_texts
from costmill.llm.words import compute_shingle_sets
from costmill.skew import semi_join, lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the shingle size in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the share must be from 1 to 100 percent"
            )

    def allows(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether sets of these sizes match when they share ``overlap`` shingles."""
        return f"{100 + self.percent:d} * {overlap} >= {self.percent:d} * ({size} + {other_size})"


def find_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    leaf_size: int = 8,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's lowest id).

    ASCII letters are lowercased, and a text shorter than the shingle size forms a single shingle. Null texts
    and texts without words never match. Buckets with more than ``leaf_size`` documents are treated as oversized.
    Rows are deduplicated with ``deduplicate_by_key``. Empty input returns no rows.
    """
    return _find_components(identified_texts(documents), likeness, leaf_size)


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    leaf_size: int = 8,
) -> DataFrame:
    """Keep the document with the lowest id in each ``find_near_duplicates`` component, with all its columns."""
    documents = deduplicate_by_key(documents)
    components = _find_components(
        project(documents, "text", doc_id="bigint(doc_id)"), likeness, leaf_size
    )
    duplicates = materialize_join_keys(components.filter("doc_id != component_id"))
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_components(
    texts: DataFrame, likeness: SimilarityConfig, leaf_size: int
) -> DataFrame:
    if leaf_size < 2:
        raise ValueError("a leaf must hold at least two documents")
    signatures = _compute_text_signatures(texts, likeness)
    representatives = store(
        aggregate_by(
            signatures.filter("n_shingles > 0"), ["content"], first_id="min(doc_id)"
        )
    )
    distinct_docs = signatures.join(
        project(representatives, doc_id="first_id"), "doc_id", "left_semi"
    )
    buckets = store(lsh_forest.find_shared_buckets(distinct_docs))
    oversized_buckets = buckets.filter(f"members > {leaf_size:d}")
    oversized_buckets = store(
        aggregate_by(
            oversized_buckets, ["doc_id"], regions="collect_list(struct(region, path))"
        )
    )
    pairs = store(
        _plausible(
            lsh_forest.generate_initial_pairs(buckets, leaf_size), signatures, likeness
        )
    )

    # Join the full corpus once; later steps read only the texts that may have a match.
    symmetric_pairs = project(
        pairs,
        "agreement",
        "stack(2, doc_id, other_id, other_id, doc_id) AS (doc_id, other_id)",
    )
    candidate_ids = store(
        union_by_name(symmetric_pairs, oversized_buckets).select("doc_id").distinct()
    )
    texts = store(
        texts.join(materialize_join_keys(candidate_ids), "doc_id", "left_semi")
    )

    best_pairs = aggregate_by(
        symmetric_pairs,
        ["doc_id"],
        other_id="min(struct(-agreement, other_id)).other_id",
    )
    best_pairs = project(
        best_pairs,
        doc_id="greatest(doc_id, other_id)",
        other_id="least(doc_id, other_id)",
    ).distinct()
    initial_edges = _verify_pairs(
        add_columns(best_pairs, component="doc_id", other_component="other_id"),
        texts,
        likeness,
    )
    members = merge_components(
        add_columns(candidate_ids, component="doc_id"), initial_edges
    )

    unverified_pairs = _join_pair_columns(
        pairs.join(best_pairs, ["doc_id", "other_id"], "left_anti"),
        members,
        "component",
    )
    members = merge_components(
        members,
        _verify_pairs(
            unverified_pairs.filter("component != other_component"), texts, likeness
        ),
    )

    component_representatives = store(
        lsh_forest.deduplicate_by_component(
            _join_components(oversized_buckets, members)
        )
    )
    if not component_representatives.isEmpty():
        neighbours = lsh_forest.generate_candidate_pairs(
            component_representatives, leaf_size
        ).join(pairs, ["doc_id", "other_id"], "left_anti")
        neighbours = _join_pair_columns(
            _plausible(neighbours, signatures, likeness), members, "component"
        )
        members = merge_components(members, _verify_pairs(neighbours, texts, likeness))

        unresolved_docs = _filter_unresolved_buckets(oversized_buckets, members)
        if not unresolved_docs.isEmpty():
            remaining_pairs = _prefix_filter_pairs(
                texts.join(unresolved_docs, "doc_id"), likeness
            )
            members = merge_components(
                members, _verify_pairs(remaining_pairs, texts, likeness)
            )

    min_ids = lookup(
        members,
        aggregate_by(members, ["component"], smallest="min(doc_id)"),
        ["component"],
    )
    content_components = representatives.join(
        project(min_ids, "smallest", first_id="doc_id"), "first_id", "left"
    )
    assignments = lookup(signatures.drop("signature"), content_components, ["content"])
    return project(
        assignments,
        "doc_id",
        "n_shingles",
        component_id="coalesce(smallest, first_id, doc_id)",
    )


def _compute_text_signatures(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], likeness.words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "content": [
                xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "signature": lsh_forest.compute_signatures(shingles, offsets),
        }

    return store(
        map_texts(
            texts,
            compute_batch_signatures,
            "doc_id bigint, n_shingles bigint, content binary, signature array<bigint>",
        )
    )


def _join_pair_columns(
    pairs: DataFrame, doc_attributes: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` onto both sides of each pair, prefixing those of ``other_id`` with ``other_``."""
    other_attributes = project(
        doc_attributes,
        other_id="doc_id",
        **{f"other_{column}": column for column in columns},
    )
    return pairs.join(doc_attributes.select("doc_id", *columns), "doc_id").join(
        other_attributes, "other_id"
    )


def _plausible(
    pairs: DataFrame, signed: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass the set size and signature filters, with their signature ``agreement``."""
    size_filtered = _join_pair_columns(pairs, signed, "n_shingles", "signature").filter(
        likeness.allows(
            "least(n_shingles, other_n_shingles)", "n_shingles", "other_n_shingles"
        )
    )
    scored_pairs = project(
        size_filtered,
        "doc_id",
        "other_id",
        agreement=lsh_forest.agreement("signature", "other_signature"),
    )
    return scored_pairs.filter(
        f"agreement >= {lsh_forest.min_signature_agreement(likeness.percent / 100)}"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return an edge from ``component`` to ``other_component`` for each pair matching on exact Jaccard similarity."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        encoded_texts = pa.concat_arrays(
            [batch["text"], batch["other_text"]]
        ).dictionary_encode()
        shingles, offsets = compute_shingle_sets(
            encoded_texts.dictionary, likeness.words
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        pair_indices = encoded_texts.indices.to_numpy().reshape(2, -1)
        overlap = np.array(
            [
                len(
                    np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
                )
                for i, j in pair_indices.T
            ]
        )
        matches = batch.filter(
            100 * overlap
            >= likeness.percent * (np.diff(offsets)[pair_indices].sum(axis=0) - overlap)
        )
        return {"node": matches["component"], "other": matches["other_component"]}

    return map_texts(
        _join_pair_columns(pairs, texts, "text"),
        verify_batch,
        "node bigint, other bigint",
        ("text", "other_text"),
    )


def _join_components(oversized_buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Return a row per document and oversized bucket, joining ``component`` once before exploding ``regions``."""
    return project(
        oversized_buckets.join(members, "doc_id"),
        "doc_id",
        "component",
        "inline(regions)",
    )


def _filter_unresolved_buckets(
    oversized_buckets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the members of oversized buckets that span more than one component."""
    bucket_members = _join_components(oversized_buckets, members)
    unresolved_buckets = aggregate_by(
        bucket_members, ["region"], divided="min(component) < max(component)"
    ).filter("divided")
    return store(
        semi_join(bucket_members, unresolved_buckets, ["region"])
        .select("doc_id", "component")
        .distinct()
    )


def _prefix_filter_pairs(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return candidate pairs covering every match between different components of ``documents``.

    With shingles sorted rarest first, the overlap of two sets is bounded by each suffix length (``left``) from the first
    common shingle (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    Only a set's rarest shingles are therefore used as join keys, which excludes boilerplate. Each document is
    checked against a component's best-case bounds before it is joined to that component's members.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = compute_shingle_sets(batch["text"], likeness.words)
        shingle_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )
        return {
            "doc_id": batch["doc_id"],
            "component": batch["component"],
            "size": np.diff(offsets),
            "shingles": shingle_lists,
        }

    schema = "doc_id bigint, component bigint, size bigint, shingles array<bigint>"
    shingle_sets = store(map_texts(documents, extract_shingles, schema))
    postings = project(
        shingle_sets, "doc_id", "component", "size", shingle="explode(shingles)"
    )
    shingle_stats = aggregate_by(
        postings,
        ["shingle"],
        holders="count(*)",
        spans="min(component) < max(component)",
    )
    postings = lookup(postings, shingle_stats.filter("spans"), ["shingle"], "inner")
    postings = add_columns(
        postings,
        left=f"bigint(row_number() {over(['doc_id'], 'holders DESC, shingle')})",
    )
    prefixes = store(
        postings.filter(f"100 * left >= {likeness.percent:d} * size").drop(
            "holders", "spans"
        )
    )

    # The "other" side is the smaller set of each pair, so a shorter prefix is enough.
    other_prefixes = project(
        prefixes.filter(likeness.allows("left", "size", "size")),
        "shingle",
        other_id="doc_id",
        **{f"other_{column}": column for column in ("component", "size", "left")},
    )
    join_keys = ["shingle", "other_component"]
    component_bounds = aggregate_by(
        other_prefixes,
        join_keys,
        other_size="min(other_size)",
        other_left="max(other_left)",
    )
    can_match = f"other_size <= size AND {likeness.allows('least(left, other_left)', 'size', 'other_size')}"
    candidates = lookup(prefixes, component_bounds, ["shingle"], "inner").filter(
        f"component != other_component AND {can_match}"
    )
    pairs = (
        candidates.drop("other_size", "other_left")
        .join(other_prefixes, join_keys)
        .filter(can_match)
    )
    return pairs.select("doc_id", "other_id", "component", "other_component").distinct()
