import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from costmill.llm.top_k import quantize, top_inner_products
from tests.llm.samples import with_null_ids_and_duplicates


def table(spark, vectors: dict):
    return spark.createDataFrame(
        list(vectors.items()), "vec_id bigint, vector array<bigint>"
    )


def brute_force(
    queries: dict, candidates: dict, k: int, skip_own_id: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = [n for n in candidates if not (skip_own_id and n == query_id)]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, candidates[n])), n)
            for n in candidate_ids
        )[:k]
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("length_spread, offset", [(0, 0), (1.5, 0), (0.5, 4)])
def test_blocked_search_with_pruning_matches_brute_force(spark, length_spread, offset):
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(1500, 8)) + offset
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    vectors = np.floor(
        directions * 50 * rng.lognormal(0, length_spread, (1500, 1))
    ).astype(int)
    vectors[::3] = vectors[0]
    candidates = dict(enumerate(vectors.tolist()))
    queries = {n: (vectors[n] * (-1) ** n).tolist() for n in range(0, 1500, 35)}
    actual_df = top_inner_products(
        table(spark, queries), table(spark, candidates), 7, block_values=8 * 32
    )
    assert sorted(actual_df.collect()) == brute_force(queries, candidates, 7)


def test_matches_brute_force_when_thresholds_increase_within_a_block(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).choice([-9, -8, 8, 9], (3000, 12)).tolist())
    )
    queries = {n: vectors[n] for n in range(0, 3000, 10)}
    actual_df = top_inner_products(
        table(spark, queries), table(spark, vectors), 3, skip_own_id=False
    )
    assert sorted(actual_df.collect()) == brute_force(
        queries, vectors, 3, skip_own_id=False
    )


def test_edge_case_vectors_and_scores_beyond_double_precision(spark):
    large_value = 2**30
    valid_vectors = {
        0: [large_value, 1],
        1: [large_value, 2],
        2: [large_value, 3],
        3: [0, 0],
        4: [],
        5: [-1],
        -6: [1, 1, 1],
    }
    vectors_df = with_null_ids_and_duplicates(
        table(spark, {**valid_vectors, 7: None, 8: [1, None]}), "vec_id"
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["length", "bucket", "score", "threshold"], F.lit("clash"))
    )
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 10).collect()
    ) == brute_force(valid_vectors, valid_vectors, 10)


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    values_df = spark.createDataFrame(
        [([0.5, -0.0001, math.nan, math.inf, -math.inf, None],)], "v array<float>"
    )
    assert values_df.select(quantize(F.col("v"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_inputs_and_rejects_overflow(spark):
    nonempty_df = table(spark, {1: [1]})
    empty_df = table(spark, {})
    overflow_df = table(spark, {1: [2**32], 2: [2**32]})
    assert (
        top_inner_products(nonempty_df, empty_df, 3).collect()
        == top_inner_products(empty_df, nonempty_df, 3).collect()
        == []
    )
    with pytest.raises(ValueError):
        top_inner_products(overflow_df, overflow_df, 3)


def test_scores_tied_in_double_precision_are_ranked_exactly(spark):
    vectors = {n: [2**30, (n * 37) % 101 - 50] for n in range(200)}
    queries = {-1: [2**30, 1], -2: [2**30, -1], 5: vectors[5]}
    actual_df = top_inner_products(table(spark, queries), table(spark, vectors), 4)
    assert sorted(actual_df.collect()) == brute_force(queries, vectors, 4)
