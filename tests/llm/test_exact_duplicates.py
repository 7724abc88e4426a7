import hashlib
from collections import Counter

import numpy as np
import pytest

from costmill.llm import corpus
from costmill.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from costmill.llm.quotient_filter import QuotientFilter
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_null_ids_and_duplicates,
)

LONG_TEXT = "long " * 600_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["Hot"] * 150,
    *(f"text {n % 170}" for n in range(200)),
    LONG_TEXT,
    LONG_TEXT.upper(),
    LONG_TEXT + "!",
    "hot ",
]


def brute_force(texts: list) -> dict:
    normalized = [(text or "").encode().lower() for text in texts]
    keep_ids = {content: doc_id for doc_id, content in enumerate(normalized)}
    group_sizes = Counter(normalized)
    return {
        doc_id: (
            keep_ids[content],
            group_sizes[content],
            hashlib.sha256(content).digest(),
        )
        for doc_id, content in enumerate(normalized)
    }


@pytest.mark.parametrize("bits", [0, 3, 12, 40, 60])
def test_filters_of_different_sizes_merge_losslessly(bits):
    rng = np.random.default_rng(bits)
    batches = [rng.integers(1 << bits, size=size) for size in (0, 1, 7, 300, 5000)]
    batches += [
        np.full(70_000, (1 << bits) - 1),
        np.arange(50) % (1 << bits),
        batches[3],
    ]
    filters = [
        QuotientFilter.from_bytes(QuotientFilter.of(batch, bits).to_bytes())
        for batch in batches
    ]
    merged = QuotientFilter.merge([QuotientFilter.merge(filters[:4]), *filters[4:]])
    assert np.array_equal(
        merged.entries(), np.unique(np.concatenate(batches), return_counts=True)
    )
    assert (
        merged.to_bytes() == QuotientFilter.of(np.concatenate(batches), bits).to_bytes()
    )


def test_runs_shift_right_of_their_canonical_slots():
    quotient_filter = QuotientFilter.of(
        np.array([0b01_10, 0b01_01, 0b10_11, 0b01_10]), bits=4
    )
    assert quotient_filter.occupied.tolist() == [False, True, True, False]
    assert list(
        zip(
            quotient_filter.remainders, quotient_filter.counts, quotient_filter.run_ends
        )
    ) == [(0, 0, 0), (1, 1, 0), (2, 2, 1), (3, 1, 1)]


@pytest.mark.parametrize(
    "spare_bits", [10, pytest.param(-5, id="colliding fingerprints")]
)
def test_duplicate_groups_match_brute_force(spark, spare_bits):
    df = with_null_ids_and_duplicates(documents(spark, TEXTS))
    result_df = find_exact_duplicates(df, spare_bits, filter_rows=50)
    assert collect_by_id(result_df, "keep_id", "group_size", "digest") == brute_force(
        TEXTS
    )


@pytest.mark.parametrize("broadcast_ids", [0, corpus.MAX_BROADCAST_IDS])
def test_drop_exact_duplicates_preserves_all_columns(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", broadcast_ids)
    df = documents(spark, ["a", "A", None, "", "b"])
    deduplicated_df = drop_exact_duplicates(df.unionByName(documents(spark, {4: "c"})))
    assert deduplicated_df.columns == df.columns
    assert collect_by_id(deduplicated_df, "text") == {1: "A", 3: "", 4: "c"}


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
