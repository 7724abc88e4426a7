import zlib
from collections import Counter

import numpy as np
import pytest

from costmill.llm.queries import get_tokenizer_path
from costmill.llm.sharding import assign_shards, assign_by_dot_product, write_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    token_ids,
    with_null_ids_and_duplicates,
)


def test_assigns_load_to_shard_with_best_aligned_capacity():
    remaining_capacity = np.array([[10.0, 1, 9], [10, 9, 1]])
    assert assign_by_dot_product(
        np.array([[1.0, 5, 1], [1, 1, 5]]), remaining_capacity
    ).tolist() == [1, 0]


def test_assignment_respects_byte_capacity():
    assert assign_by_dot_product(
        np.array([[2.0, 5, 5]]), np.array([[1.0, 9, 9], [2, 1, 1]])
    ).tolist() == [1]


def test_shards_balance_bytes_tokens_and_rows_with_multiple_lanes(spark):
    low_token_texts = [f"{n} " + " information" * (n % 40) for n in range(600)]
    high_token_texts = [f"{n} " + "語" * (n % 150) for n in range(600)]
    duplicates = [" ".join(prose(1, 30))] * 150
    assignment_df = assign_shards(
        documents(spark, low_token_texts + high_token_texts + duplicates),
        4,
        get_tokenizer_path(),
        lane_groups=300,
    )
    loads = (
        assignment_df.toPandas()
        .groupby("shard")
        .agg({"size": "sum", "tokens": "sum", "doc_id": "count"})
    )
    assert len(loads) == 4
    assert (loads.max() / loads.min() < [1.01, 1.05, 1.05]).all()


def test_oversized_duplicate_group_is_colocated_and_other_shards_are_balanced(spark):
    texts = ["x" * 100] * 300 + [f"{n:0100}" for n in range(600)]
    shards = collect_by_id(
        assign_shards(documents(spark, texts), 7, get_tokenizer_path()), "shard"
    )
    assert len({shards[n] for n in range(300)}) == 1
    assert sorted(Counter(shards.values()).values()) == [100] * 6 + [300]


def test_edge_case_rows_get_contiguous_slots_and_round_trip_through_parquet(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000]
    docs_df = with_null_ids_and_duplicates(documents(spark, texts))
    assignment_df = assign_shards(docs_df, 3, get_tokenizer_path())
    assignments = collect_by_id(
        assignment_df, "shard", "slot", "size", "tokens", "text_crc32"
    )
    encoded = [(text or "").encode() for text in texts]
    assert {n: row[2:] for n, row in assignments.items()} == {
        n: (len(data) + 1, len(token_ids(texts[n])), zlib.crc32(data))
        for n, data in enumerate(encoded)
    }
    assert assignments[0][0] == assignments[1][0]
    counts = Counter(row[0] for row in assignments.values())
    assert {row[:2] for row in assignments.values()} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }

    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written = collect_by_id(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "slot", "text"
    )
    assert written == {n: (*assignments[n][:2], text) for n, text in enumerate(texts)}


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4, get_tokenizer_path()).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0, get_tokenizer_path())
