import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from costmill.llm import lsh_forest, near_duplicates
from costmill.llm.components import merge_components
from costmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from costmill.llm.words import compute_shingle_sets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    near_duplicate_components,
    prose,
    with_null_ids_and_duplicates,
)

WORDS = [f"w{n}" for n in range(1000)]


def collect_components(df, **options) -> dict:
    return collect_by_id(
        find_near_duplicates(df, **options), "n_shingles", "component_id"
    )


def signatures(texts: list[str]) -> pa.Array:
    return lsh_forest.compute_signatures(*compute_shingle_sets(pa.array(texts), 5))


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(f"{n}{word}" for word in WORDS[start : start + 74])
        for n in range(300)
        for start in (0, 10)
    ]
    hashes = signatures(texts).flatten().to_numpy().view(np.uint16).reshape(300, 2, -1)
    agreement = (hashes[:, 0] == hashes[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.75 * 0.25 / lsh_forest.HASHES), rel=0.2
    )


def test_large_regions_split_deeper_than_small_regions(spark):
    paths = [
        0x01 << 56,
        0x0101 << 48,
        0x0102 << 48,
        0x02 << 56,
        0x0201 << 48,
        0x0202 << 48,
    ]
    large_region = [(n, 1, 6, path) for n, path in enumerate(paths)]
    small_region = [(10 + n, 2, 3, n << 56) for n in range(3)]
    regions_df = spark.createDataFrame(
        large_region + small_region,
        "doc_id bigint, region bigint, members bigint, path bigint",
    )
    leaf_pairs = {
        (1, 0),
        (2, 0),
        (2, 1),
        (4, 3),
        (5, 3),
        (5, 4),
        (11, 10),
        (12, 10),
        (12, 11),
    }
    adjacent_pairs = {(3, 2)}
    star_pairs = {(3, 0), (4, 0), (5, 0)}
    assert (
        set(lsh_forest.generate_candidate_pairs(regions_df, leaf_size=3).collect())
        == leaf_pairs | adjacent_pairs | star_pairs
    )


@pytest.mark.parametrize("block_edges", [40, 1000])
def test_connected_components_of_path_star_and_isolated_node(spark, block_edges):
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 500)]
    members_df = spark.createDataFrame(
        [(n, n) for n in (*range(301), *range(400, 501))], "doc_id long, component long"
    )
    merged_pdf = merge_components(
        members_df, spark.createDataFrame(edges, "node long, other long"), block_edges
    ).toPandas()
    components = sorted(
        sorted(ids) for _, ids in merged_pdf.groupby("component").doc_id
    )
    assert components == [list(range(301)), list(range(400, 500)), [500]]


def test_threshold_is_exact_and_matches_are_transitive(spark):
    at_threshold = [" ".join(WORDS[:74]), " ".join(WORDS[10:84]).upper()]
    below_threshold = [" ".join(WORDS[100:174]), " ".join(WORDS[111:185])]
    chain = [" ".join(WORDS[200 + 9 * n : 300 + 9 * n]) for n in range(60)]
    texts = {
        n * 37 % 64: text
        for n, text in enumerate([*at_threshold, *below_threshold, *chain])
    }
    actual = collect_components(documents(spark, texts))
    assert actual == near_duplicate_components(texts)
    assert len({component for _, component in actual.values()}) == 4


@pytest.mark.parametrize("leaf_size", [2, 8])
def test_dense_clusters_match_brute_force(spark, leaf_size):
    rng = random.Random(0)
    original = prose(-1, 160)
    template = prose(-2, 70)
    variants = [edited(original, n, rng.randint(3, 6)) for n in range(250)]
    templated = [
        " ".join(template + prose(1000 + n, rng.randint(9, 30))) for n in range(100)
    ]
    blocks = [WORDS[20 * n : 20 * n + 20] for n in range(16)]
    block_samples = [
        " ".join(word for block in blocks if rng.random() < 0.65 for word in block)
        for _ in range(200)
    ]
    texts = dict(
        enumerate(variants + templated + block_samples + [" ".join(prose(7, 50))] * 100)
    )
    assert collect_components(
        documents(spark, texts), leaf_size=leaf_size
    ) == near_duplicate_components(texts)


def test_candidate_count_is_linear_in_cluster_size(spark):
    original = prose(-1, 300)
    texts = {n: edited(original, n, 1) for n in range(300)}
    with patch.object(
        near_duplicates, "_plausible", wraps=near_duplicates._plausible
    ) as prefilter_spy:
        assert collect_components(documents(spark, texts)) == near_duplicate_components(
            texts
        )
    assert sum(call.args[0].count() for call in prefilter_spy.call_args_list) < 6 * len(
        texts
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = prose(1, 400_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                " ".join(long_doc_words),
                edited(long_doc_words, 1, 100),
                "a " * 9,
                "A " * 500,
            ]
        )
    )
    texts[-(2**63)] = "one"
    df = with_null_ids_and_duplicates(documents(spark, texts))
    expected = near_duplicate_components(texts)
    assert collect_components(df) == expected
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_by_id(deduplicated_df, "text") == {
        doc_id: text for doc_id, text in texts.items() if expected[doc_id][1] == doc_id
    }


def test_empty_input_and_empty_texts_have_no_matches(spark):
    assert collect_components(documents(spark, [])) == {}
    assert collect_components(documents(spark, [None, ""])) == {0: (0, 0), 1: (0, 1)}
