"""Count tokens per section or field from a single encoding of the whole document.

Encoding each part separately yields different tokens than the model sees, and the counts do not sum to the
document total. Instead, token character spans are joined to part spans. A token that overlaps multiple
parts is counted once, according to the attribution rule:

- ``first``: the first overlapping part;
- ``last``: the last overlapping part;
- ``largest``: the part with the largest character overlap, with ties going to the first.

Both functions return one row per part: ``doc_id``, ``part`` (zero-based), ``start`` and ``end`` (character offsets),
``tokens``, ``crossing_tokens`` (the subset that crosses the part's boundaries) and ``document_tokens``. Tokens
that overlap no part are reported in an extra row with a null ``part``. No shuffle is required. Duplicate rows
and rows with a null id are counted like any other, and empty input returns no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costmill.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from costmill.llm.tasks import Columns, map_texts, sanitize_text
from costmill.llm.tokenizing import broadcast_encoder

ATTRIBUTION_RULES = ("first", "last", "largest")

# Start and end character positions of sorted spans, relative to each text, and the offsets delimiting each text's spans.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]

_SCHEMA = """doc_id bigint, part int, start bigint, end bigint,
    tokens bigint, crossing_tokens bigint, document_tokens bigint"""


def count_section_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    section_end: str = r"\n\s*",
    rule: str = "largest",
) -> DataFrame:
    """Count the tokens in each section of ``text``. A section ends after each match of ``section_end``.

    Sections are paragraphs by default. Null or empty text yields one section with zero tokens.
    """
    pattern = re.compile(section_end)

    def get_section_spans(batch: pa.RecordBatch) -> Spans:
        starts, ends, counts = [], [], []
        for text in batch["text"].to_pylist():
            boundaries = sorted(
                {match.end() for match in pattern.finditer(text)} - {0, len(text)}
            )
            starts += [0, *boundaries]
            ends += [*boundaries, len(text)]
            counts.append(len(boundaries) + 1)
        return np.array(starts), np.array(ends), sizes_to_offsets(np.array(counts))

    return _count_part_tokens(
        documents.select(F.col("doc_id").cast("bigint"), "text"),
        tokenizer_path,
        get_section_spans,
        rule,
    )


def count_field_tokens(
    documents: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate the ``fields`` columns with ``separator`` and count the tokens attributed to each.

    The result includes the ``field`` name. Null fields are treated as empty, and separators belong to no field.
    """
    field_columns = [sanitize_text(documents[field]) for field in fields]
    concatenated = documents.select(
        F.col("doc_id").cast("bigint"),
        F.concat_ws(separator, *field_columns).alias("text"),
        F.array(*map(F.length, field_columns)).alias("lengths"),
    )

    def get_field_spans(batch: pa.RecordBatch) -> Spans:
        lengths = batch["lengths"].flatten().to_numpy().reshape(-1, len(fields))
        ends = np.cumsum(lengths + len(separator), axis=1) - len(separator)
        return (
            (ends - lengths).ravel(),
            ends.ravel(),
            np.arange(len(batch) + 1) * len(fields),
        )

    token_counts = _count_part_tokens(
        concatenated, tokenizer_path, get_field_spans, rule
    )
    return token_counts.withColumn("field", F.get(F.lit(list(fields)), "part"))


def _count_part_tokens(
    texts: DataFrame,
    tokenizer_path: str,
    get_part_spans: Callable[[pa.RecordBatch], Spans],
    rule: str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = broadcast_encoder(texts.sparkSession, tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        token_spans = get_encoder().spans(batch["text"])
        part_spans = get_part_spans(batch)
        text_starts = sizes_to_offsets(pc.utf8_length(batch["text"]).to_numpy() + 1)[
            :-1
        ]
        contained_counts, crossing_counts = _attribute_tokens(
            _to_global_offsets(token_spans, text_starts),
            _to_global_offsets(part_spans, text_starts),
            rule,
        )
        starts, ends, offsets = part_spans
        doc_totals = np.diff(token_spans[2])
        doc_idx = parent_indices(np.diff(offsets))
        unattributed_counts = doc_totals - segment_sums(
            contained_counts + crossing_counts, offsets
        )
        row_idx = np.append(doc_idx, np.flatnonzero(unattributed_counts))

        def pad_with_nulls(values: np.ndarray) -> pa.Array:
            return pa.concat_arrays(
                [
                    pa.array(values, pa.int64()),
                    pa.nulls(len(row_idx) - len(values), pa.int64()),
                ]
            )

        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "part": pad_with_nulls(np.arange(len(starts)) - offsets[doc_idx]).cast(
                pa.int32()
            ),
            "start": pad_with_nulls(starts),
            "end": pad_with_nulls(ends),
            "tokens": np.append(
                contained_counts + crossing_counts,
                unattributed_counts[unattributed_counts > 0],
            ),
            "crossing_tokens": pad_with_nulls(crossing_counts).fill_null(0),
            "document_tokens": doc_totals[row_idx],
        }

    return map_texts(texts, count_batch_tokens, _SCHEMA)


def _to_global_offsets(
    spans: Spans, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, offsets = spans
    shift = np.repeat(text_starts, np.diff(offsets))
    return starts + shift, ends + shift


def _attribute_tokens(
    token_spans: tuple[np.ndarray, ...], part_spans: tuple[np.ndarray, ...], rule: str
) -> tuple[np.ndarray, ...]:
    """Return per-part counts of fully contained tokens and of boundary-crossing tokens attributed by ``rule``."""
    (token_starts, token_ends), (part_starts, part_ends) = token_spans, part_spans
    # Each part overlaps tokens [overlap_lo, overlap_hi) and fully contains tokens [contained_lo, contained_hi).
    overlap_lo = np.searchsorted(token_ends, part_starts, side="right")
    overlap_hi = np.where(
        part_starts < part_ends,
        np.maximum(np.searchsorted(token_starts, part_ends), overlap_lo),
        overlap_lo,
    )
    contained_lo = np.clip(
        np.searchsorted(token_starts, part_starts), overlap_lo, overlap_hi
    )
    contained_hi = np.clip(
        np.searchsorted(token_ends, part_ends, side="right"), contained_lo, overlap_hi
    )

    token_idx = np.append(
        concat_ranges(overlap_lo, contained_lo - overlap_lo),
        concat_ranges(contained_hi, overlap_hi - contained_hi),
    )
    part_idx = np.append(
        parent_indices(contained_lo - overlap_lo),
        parent_indices(overlap_hi - contained_hi),
    )
    overlap_chars = np.minimum(token_ends[token_idx], part_ends[part_idx]) - np.maximum(
        token_starts[token_idx], part_starts[part_idx]
    )
    order = np.lexsort(
        (
            part_idx,
            {"first": part_idx, "last": -part_idx, "largest": -overlap_chars}[rule],
            token_idx,
        )
    )
    attributed_parts = part_idx[order][run_start_mask(token_idx[order])]
    return contained_hi - contained_lo, np.bincount(
        attributed_parts, minlength=len(part_starts)
    )
