import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from costmill.llm.grouping_search import Island
from costmill.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from costmill.llm.queries import get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    token_ids,
    with_null_ids_and_duplicates,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def make_triplet_lengths(num_bins: int) -> list[int]:
    """Generate triplets of lengths that each sum to 1000, a hard case for best-fit decreasing."""
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(num_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]


def sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that it is contiguous and within capacity."""
    lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_best_fit_selects_tightest_bin():
    island = Island(np.array([6, 7, 3, 4]), 10, np.random.default_rng(0))
    assert island.best_fit(np.array([0, 1, -1, -1]), noise=0).bins.tolist() == [
        0,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "lengths, bins", [([5, 5, 5], 2), ([6, 6, 6], 3), ([7, 7, 4, 4, 4], 4), ([1], 1)]
)
def test_bin_count_lower_bound(lengths, bins):
    assert Island(np.array(lengths), 10, np.random.default_rng(0)).fewest_bins == bins


def test_crossover_assigns_each_item_once_and_inherits_donor_bins():
    island = Island(np.array(make_triplet_lengths(60)), 1000, np.random.default_rng(0))
    receiver = island.founders(1)[0]
    donor = island.packing(np.arange(180) // 3)
    for _ in range(20):
        child = island.crossover(receiver, donor)
        assert (
            0 < child.loads.min()
            and child.loads.max() <= 1000
            and child.loads.sum() == 60_000
        )
        assert (np.ptp(child.bins.reshape(-1, 3), axis=1) == 0).any()


def test_island_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(60)
    baseline = Island(np.array(lengths), 1000, np.random.default_rng(0)).founders(1)[0]
    chunks_df = spark.createDataFrame(
        [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed_rows = sorted(pack_chunks(chunks_df, 1000).collect())
    assert 60 <= len(sequence_lengths(packed_rows, 1000)) < len(baseline.loads)
    assert sorted(pack_chunks(chunks_df.repartition(7), 1000).collect()) == packed_rows


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        " ".join(prose(0, 20_000)),
    ]
    texts += [" ".join(prose(n, n % 60)) for n in range(200)]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), get_tokenizer_path(), 64, end_id=0
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'mine' AS pool", "-1 AS offset"),
        64,
        SearchConfig(pool_pieces=300),
    ).cache()
    packed_rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(map(len, sequences.values())) == sorted(
        sequence_lengths(packed_rows, 64)
    )

    tokens_by_doc = defaultdict(list)
    for row in packed_rows:
        assert (
            row.start == len(tokens_by_doc[row.doc_id])
            and (row.piece == 0 or row.length == 64)
            and row.pool == "mine"
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert tokens_by_doc == {n: [*token_ids(text), 0] for n, text in enumerate(texts)}


def test_duplicate_rows_are_all_packed_without_pool_skew(spark):
    docs_df = with_null_ids_and_duplicates(documents(spark, ["a b c"]))
    duplicated_df = docs_df.selectExpr("*", "explode(sequence(1, 100)) AS copy")
    packed_rows = pack_chunks(
        tokenize_and_chunk(duplicated_df, get_tokenizer_path(), 16, 0),
        16,
        SearchConfig(pool_pieces=100),
    ).collect()
    assert Counter(row.doc_id for row in packed_rows) == {0: 200, None: 100}
    assert len(sequence_lengths(packed_rows, 16)) <= 75 + 2
    assert len({row.sequence_id >> 32 for row in packed_rows}) == 3


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack_chunks(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, []), get_tokenizer_path(), 16, 0), 16
        ).collect()
        == []
    )
