"""Substring deduplication with sharded Aho-Corasick automata.

1. Fingerprint every sliding window of words. Matching fingerprints identify the repeated passages, the
   document where each occurs earlier (its *source*), and the candidate spans that may contain them.
2. Compile the passages into automata, sharded by source.
3. Stream the documents through the automata to find exact matches in the text.
   Only exact matches are removed, so a fingerprint collision cannot cause a false removal.

The number of passages grows with the corpus, so scanning every text in every shard would be quadratic. Each
candidate span is routed only to the shard of its source; text with no shared fingerprint cannot match in any shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    concat_ranges,
    run_offsets,
    run_start_mask,
    splitmix64,
    to_binary,
)
from costmill.llm.corpus import identified_texts, store
from costmill.llm.tasks import Columns, map_groups, map_texts, get_shuffle_partitions
from costmill.llm.words import TokenizedTexts, fingerprint_spans
from costmill.skew import lookup

# One row per window would be too expensive, so windows are shuffled as packed binary columns of these dtypes.
_WINDOW_LAYOUT = {"fingerprint": np.uint64, "doc_id": np.int64, "start": np.int32}
_REPEAT_LAYOUT = {
    "doc_id": np.int64,
    "start": np.int32,
    "source_id": np.int64,
    "source_start": np.int32,
}
# Maximum number of buckets a task writes to at once. With more, each packed row would hold only a few windows.
FAN_OUT = 2**15


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    bucket_bytes: int = 6 * 2**20,
    automaton_words: int = 100_000,
    stream_words: int = 2_000_000,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Returns one row
    per document with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans (word offsets, end exclusive),
    and ``text``, the remaining words joined by single spaces.

    Each task holds the fingerprints for about ``bucket_bytes`` of text, or an automaton of about
    ``automaton_words`` plus ``stream_words`` to scan. These settings do not affect the result.
    Null text is treated as empty, rows are deduplicated with ``deduplicate_by_key``, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    texts = identified_texts(documents)
    corpus_bytes = (
        aggregate_by(texts, [], size="coalesce(sum(octet_length(text)), 0)")
        .first()
        .size
    )
    runs = _find_repeated_runs(
        texts,
        window,
        max(math.ceil(corpus_bytes / bucket_bytes), get_shuffle_partitions(texts)),
    )
    spans, num_shards = _assign_spans_to_shards(
        runs, window, automaton_words, stream_words
    )

    spans_by_doc = aggregate_by(
        spans,
        ["doc_id"],
        spans="collect_list(struct(start, end, is_passage, shard, blocks))",
    )
    excerpts = map_texts(
        texts.join(spans_by_doc, "doc_id"),
        _extract_excerpts,
        "doc_id bigint, start int, is_passage boolean, shard bigint, blocks bigint, text string",
    )
    # A passage found in a third of all documents skews its shard. Salt hot shards into blocks, replicating the passages to each.
    block_expr = "explode(if(is_passage, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id, start), blocks))))"
    excerpts = add_columns(excerpts, block=block_expr)
    matches = map_groups(
        excerpts,
        ["shard", "block"],
        _find_passage_matches,
        "doc_id bigint, start int, end int",
        num_shards,
    )

    matches_by_doc = aggregate_by(
        matches, ["doc_id"], matches="collect_list(array(start, end))"
    )
    return map_texts(
        texts.join(matches_by_doc, "doc_id", "left"),
        _remove_matches,
        "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string",
    )


def _find_repeated_runs(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Find runs of windows ``[start, end)`` that duplicate a source, plus the source runs, flagged ``is_passage``."""
    num_splits = math.ceil(buckets / FAN_OUT)
    buckets = math.ceil(buckets / num_splits)
    windows = map_texts(
        texts,
        partial(_fingerprint_windows, window, buckets),
        _packed_schema(_WINDOW_LAYOUT),
        slice_bytes=4 * 2**20,
    )
    windows = _split_buckets(windows, _WINDOW_LAYOUT, buckets, num_splits)
    num_groups = buckets * num_splits
    repeats = map_groups(
        windows,
        ["bucket"],
        partial(_link_to_earliest, buckets),
        _packed_schema(_REPEAT_LAYOUT),
        num_groups,
    )
    schema = "doc_id bigint, start int, end int, source_id bigint, is_passage boolean"
    repeats = _split_buckets(repeats, _REPEAT_LAYOUT, buckets, num_splits)
    return store(map_groups(repeats, ["bucket"], _merge_into_runs, schema, num_groups))


def _fingerprint_windows(window: int, buckets: int, batch: pa.RecordBatch) -> Columns:
    batch = batch.sort_by("doc_id")
    words = TokenizedTexts.of(batch["text"])
    hashes = words.hashes()
    window_counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    fingerprints = fingerprint_spans(hashes, starts, starts + window)
    # Mix a secondary hash into the bucket key to make collisions less likely.
    prefix_sums = sizes_to_offsets(splitmix64(hashes).view(np.int64))
    secondary_hashes = (prefix_sums[starts + window] - prefix_sums[starts]).view(
        np.uint64
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts)
    starts -= np.repeat(words.bounds[:-1], window_counts)
    indices, fingerprints = _salt_duplicate_windows(fingerprints, doc_ids, starts)
    return _pack_buckets(
        fingerprints + secondary_hashes[indices],
        buckets,
        _WINDOW_LAYOUT,
        (fingerprints, doc_ids[indices], starts[indices]),
    )


def _salt_duplicate_windows(
    fingerprints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows to shuffle and their fingerprints, salted to avoid hot keys.

    Among duplicates, only the earliest window keeps its original fingerprint. It is also emitted with
    the other duplicates under a fingerprint salted with its position.
    """
    duplicate_idx, earliest_idx = _find_duplicate_windows(fingerprints, doc_ids, starts)
    unsalted_idx = np.delete(np.arange(len(starts)), duplicate_idx)
    source_idx = np.unique(earliest_idx)
    earliest_idx = np.append(earliest_idx, source_idx)
    salts = splitmix64(
        splitmix64(doc_ids[earliest_idx]) + starts[earliest_idx].astype(np.uint64) + 1
    )
    return np.concatenate([unsalted_idx, duplicate_idx, source_idx]), np.append(
        fingerprints[unsalted_idx], fingerprints[earliest_idx] + salts
    )


def _split_buckets(
    packed: DataFrame, layout: dict[str, type], buckets: int, num_splits: int
) -> DataFrame:
    """Hash-partition each bucket into ``num_splits`` by its first column, spreading its rows over as many tasks."""

    def split_bucket(group: pa.Table) -> Columns:
        columns = _unpack_buckets(group, layout)
        if layout is _WINDOW_LAYOUT:
            indices, fingerprints = _salt_duplicate_windows(*columns)
            columns = fingerprints, columns[1][indices], columns[2][indices]
        sub_buckets = _pack_buckets(splitmix64(columns[0]), num_splits, layout, columns)
        return {
            **sub_buckets,
            "bucket": group["bucket"][0].as_py() * num_splits
            + sub_buckets["bucket"].astype(np.int64),
        }

    if num_splits == 1:
        return packed
    salted = add_columns(packed, part=f"pmod(xxhash64(doc_id, start), {num_splits})")
    return map_groups(
        salted,
        ["bucket", "part"],
        split_bucket,
        _packed_schema(layout),
        buckets * num_splits,
    )


def _link_to_earliest(buckets: int, bucket: pa.Table) -> Columns:
    fingerprints, doc_ids, starts = _unpack_buckets(bucket, _WINDOW_LAYOUT)
    duplicate_idx, earliest_idx = _find_duplicate_windows(fingerprints, doc_ids, starts)
    return _pack_buckets(
        doc_ids[duplicate_idx],
        buckets,
        _REPEAT_LAYOUT,
        (
            doc_ids[duplicate_idx],
            starts[duplicate_idx],
            doc_ids[earliest_idx],
            starts[earliest_idx],
        ),
    )


def _find_duplicate_windows(
    fingerprints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index of each duplicate window and of the earliest window with the same fingerprint."""
    order = np.argsort(fingerprints)
    group_sizes = np.diff(run_offsets(fingerprints[order]))
    non_unique_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    non_unique_idx = non_unique_idx[
        np.lexsort(
            (
                starts[non_unique_idx],
                doc_ids[non_unique_idx],
                fingerprints[non_unique_idx],
            )
        )
    ]
    is_earliest = run_start_mask(fingerprints[non_unique_idx])
    return non_unique_idx[~is_earliest], np.repeat(
        non_unique_idx[is_earliest], group_sizes[group_sizes > 1] - 1
    )


def _merge_into_runs(bucket: pa.Table) -> Columns:
    columns = _unpack_buckets(bucket, _REPEAT_LAYOUT)
    order = np.lexsort((columns[1], columns[0]))
    doc_ids, starts, source_ids, source_starts = (column[order] for column in columns)
    row_idx = np.arange(len(order))
    candidate_offsets = run_offsets(doc_ids, source_ids, starts - row_idx)
    passage_offsets = run_offsets(
        doc_ids, source_ids, starts - row_idx, source_starts - row_idx
    )
    candidate_runs = np.stack(
        [
            doc_ids[candidate_offsets[:-1]],
            starts[candidate_offsets[:-1]],
            starts[candidate_offsets[1:] - 1] + 1,
        ]
    )
    passage_runs = np.stack(
        [
            source_ids[passage_offsets[:-1]],
            source_starts[passage_offsets[:-1]],
            source_starts[passage_offsets[1:] - 1] + 1,
        ]
    )
    passage_runs = passage_runs[:, np.lexsort(passage_runs)]
    passage_runs = passage_runs[:, run_start_mask(*passage_runs)]
    return {
        **dict(
            zip(
                ("doc_id", "start", "end"),
                np.ascontiguousarray(np.hstack([candidate_runs, passage_runs])),
            )
        ),
        "source_id": np.append(source_ids[candidate_offsets[:-1]], passage_runs[0]),
        "is_passage": np.repeat(
            [False, True], [candidate_runs.shape[1], passage_runs.shape[1]]
        ),
    }


def _assign_spans_to_shards(
    runs: DataFrame, window: int, automaton_words: int, stream_words: int
) -> tuple[DataFrame, int]:
    """Return the passage and candidate word spans, with ``shard`` and ``blocks`` columns, and the shard count.

    Overlapping runs in a source are split at every endpoint so that each window belongs to only one passage.
    """
    endpoints = project(
        runs.filter("is_passage"),
        "doc_id",
        "stack(2, start, 1, end, -1) AS (start, opened)",
    )
    over_clause = over(["doc_id"], "start")
    passages = project(
        aggregate_by(endpoints, ["doc_id", "start"], opened="sum(opened)"),
        "doc_id",
        "start",
        end=f"lead(start) {over_clause}",
        source_id="doc_id",
        is_passage=f"sum(opened) {over_clause} > 0",
    )
    spans = union_by_name(passages.filter("is_passage"), runs.filter("NOT is_passage"))
    spans = store(project(spans, "* EXCEPT (end)", end=f"end + {window - 1}"))
    passage_words = (
        aggregate_by(
            spans.filter("is_passage"), [], words="coalesce(sum(end - start), 1)"
        )
        .first()
        .words
    )
    num_shards = math.ceil(passage_words / automaton_words)
    spans = add_columns(spans, shard=f"pmod(xxhash64(source_id), {num_shards})")
    block_counts = aggregate_by(
        spans.filter("NOT is_passage"),
        ["shard"],
        blocks=f"ceil(sum(end - start) / {stream_words:d})",
    )
    return lookup(spans, block_counts, ["shard"], "inner"), num_shards


def _extract_excerpts(batch: pa.RecordBatch) -> Columns:
    """Extract the text of each span, with a space around every word so that only whole words match."""
    spans = batch["spans"].flatten()
    offsets = sizes_to_offsets(batch["spans"].value_lengths().to_numpy())
    starts = spans.field("start").to_pylist()
    ends = spans.field("end").to_pylist()
    excerpts = []
    for words, lo, hi in zip(_split_words(batch), offsets[:-1], offsets[1:]):
        excerpts += [
            b" %b " % b" ".join(words[start:end])
            for start, end in zip(starts[lo:hi], ends[lo:hi])
        ]
    return {
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)),
        "text": excerpts,
        **{
            name: spans.field(name)
            for name in ("start", "is_passage", "shard", "blocks")
        },
    }


def _find_passage_matches(block: pa.Table) -> Columns:
    """Build an automaton from the block's passages and find their later occurrences in its candidate spans."""
    block = block.sort_by(
        [("is_passage", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    excerpts = list(
        zip(*(block[name].to_pylist() for name in ("doc_id", "start", "text")))
    )
    num_passages = np.count_nonzero(block["is_passage"].to_numpy())
    automaton = ahocorasick.Automaton()
    for doc_id, start, text in excerpts[:num_passages]:
        if text not in automaton:
            automaton.add_word(text, ((doc_id, start), text.count(" ") - 1))
    automaton.make_automaton()

    matches = []
    for doc_id, start, text in excerpts[num_passages:]:
        spans, end, char_offset = [], start, 1
        for last_char_idx, (first_occurrence, length) in automaton.iter(text):
            end = end + text.count(" ", char_offset, last_char_idx + 1)
            char_offset = last_char_idx + 1
            if first_occurrence < (doc_id, end - length):
                spans.append([end - length, end])
        matches += [(doc_id, *span) for span in _merge_spans(spans)]
    return dict(
        zip(
            ("doc_id", "start", "end"),
            np.array(matches, np.int64).reshape(-1, 3).T.copy(),
        )
    )


def _remove_matches(batch: pa.RecordBatch) -> Columns:
    result = {
        "doc_id": batch["doc_id"],
        "n_words": [],
        "n_removed": [],
        "removed": [],
        "text": [],
    }
    for words, matches in zip(_split_words(batch), batch["matches"].to_pylist()):
        removed_spans = _merge_spans(matches or [])
        remaining_words = []
        position = 0
        for start, end in [*removed_spans, (len(words), len(words))]:
            remaining_words += words[position:start]
            position = end
        result["n_words"].append(len(words))
        result["n_removed"].append(len(words) - len(remaining_words))
        result["removed"].append(list(map(tuple, removed_spans)))
        result["text"].append(b" ".join(remaining_words))
    return result


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _split_words(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return (
        text.split()
        for text in batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    )


def _packed_schema(layout: dict[str, type]) -> str:
    return ", ".join(["bucket bigint", *(f"{name} binary" for name in layout)])


def _pack_buckets(
    keys: np.ndarray,
    buckets: int,
    layout: dict[str, type],
    columns: tuple[np.ndarray, ...],
) -> Columns:
    """Hash-partition ``columns`` by ``keys`` and return one packed row per non-empty bucket."""
    bucket_ids = (splitmix64(keys) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    packed = {
        name: to_binary(column.astype(layout[name])[order], offsets)
        for name, column in zip(layout, columns)
    }
    return {"bucket": bucket_ids[order[offsets[:-1]]], **packed}


def _unpack_buckets(table: pa.Table, layout: dict[str, type]) -> list[np.ndarray]:
    return [from_binary(table[name], dtype)[0] for name, dtype in layout.items()]
