from collections import Counter

import pytest
from pyspark.sql import functions as F

from costmill.llm.mixing import (
    MixLevel,
    MixConfig,
    allocate_leaf_budgets,
    mix_sources,
    get_mixed_documents,
)
from tests.llm.samples import documents, with_null_ids_and_duplicates

MIXTURE_LEVELS = (
    MixLevel("lang", {"en": 3, "de": 1}),
    MixLevel("source", {"b": 2, ("de", "b"): 1, "banned": 0}),
)
AVAILABLE_TOKENS = {
    ("en", "a"): 100,
    ("en", "b"): 1000,
    ("de", "a"): 5000,
    ("de", "b"): 50,
    ("de", "banned"): 9000,
}


def budgets(spark, available_tokens: dict, config: MixConfig) -> list[int]:
    leaves_df = spark.createDataFrame(
        [(list(path), n) for path, n in available_tokens.items()],
        "path array<string>, supply bigint",
    )
    budget_by_path = {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, config).collect()
    }
    return [budget_by_path.get(path, 0) for path in available_tokens]


@pytest.mark.parametrize(
    "tokens, epochs, expected",
    [
        pytest.param(
            400, 1, [100, 200, 50, 50, 0], id="weights multiply down the tree"
        ),
        pytest.param(
            1200, 1, [100, 800, 250, 50, 0], id="siblings cover a shortage first"
        ),
        pytest.param(2000, 1, [100, 1000, 850, 50, 0], id="then the parent's siblings"),
        pytest.param(2000, 2, [200, 1300, 400, 100, 0], id="epochs add supply"),
        pytest.param(10**15, 1, [100, 1000, 5000, 50, 0], id="the corpus runs out"),
    ],
)
def test_allocates_leaf_budgets(spark, tokens, epochs, expected):
    assert (
        budgets(
            spark,
            AVAILABLE_TOKENS,
            MixConfig(MIXTURE_LEVELS, tokens=tokens, max_epochs=epochs),
        )
        == expected
    )


def test_rounding_preserves_total_token_budget(spark):
    available_tokens = {(name,): 10**15 for name in ("a", "b", None)}
    leaf_budgets = budgets(
        spark, available_tokens, MixConfig([MixLevel("source")], tokens=10**14)
    )
    assert sorted(leaf_budgets) == [10**14 // 3] * 2 + [10**14 // 3 + 1]


def corpus(spark):
    sources = ["a"] * 200 + ["b"] * 10 + [None] * 10
    token_counts = [1 + n % 17 for n in range(217)] + [0, None, 500]
    return (
        documents(
            spark, [None] * 220, source=sources, lang=["en"] * 220, tokens=token_counts
        ),
        token_counts,
    )


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    df, token_counts = corpus(spark)
    config = MixConfig([MixLevel("source")], tokens=600, max_epochs=4, seed=7)
    actual = mix_sources(
        with_null_ids_and_duplicates(df), config, F.col("tokens")
    ).collect()

    expected = []
    for leaf_doc_ids in (range(200), range(200, 210), range(210, 220)):
        epochs_df = df.selectExpr("doc_id", "explode(sequence(0, 3)) AS epoch").filter(
            F.col("doc_id").isin(*leaf_doc_ids)
        )
        remaining_budget = 200
        for doc_id, epoch in epochs_df.orderBy(
            "epoch", F.expr("xxhash64(7L, epoch, doc_id)")
        ).collect():
            tokens_taken = min(token_counts[doc_id] or 0, remaining_budget)
            expected += [(doc_id, epoch, tokens_taken)] * (tokens_taken > 0)
            remaining_budget -= tokens_taken
    assert sorted(
        (row.doc_id, row.epoch, row.tokens_taken) for row in actual
    ) == sorted(expected)
    assert sum(row.tokens_taken for row in actual) == 600

    mixed_df = get_mixed_documents(df, config, F.col("tokens"))
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in actual
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_sources(
            corpus(spark)[0].limit(0), MixConfig(MIXTURE_LEVELS), F.col("tokens")
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        MixConfig([MixLevel("lang", {"en": -1})])
