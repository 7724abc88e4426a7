"""Test the operators with production parameters on the provided datasets."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from costmill.llm import queries
from costmill.llm.corpus import SCHEMAS
from tests.comparison import assert_tables_equal
from tests.llm.samples import collect_by_id, near_duplicate_components, token_ids


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def tokens(texts) -> dict[int, int]:
    return {doc_id: len(token_ids(text)) for doc_id, text in texts.items()}


@pytest.mark.parametrize(
    "sql", sorted(Path(queries.__file__).parent.glob("*.sql")), ids=lambda sql: sql.stem
)
def test_query_matches_reference_sql(spark, tables, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        assert_tables_equal(
            getattr(queries, sql.stem)(spark, tables),
            connection.sql(sql.read_text()).to_arrow_table(),
        )


def test_near_duplicates_match_all_pairs_comparison(spark, tables, texts):
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, tables), "n_shingles", "component_id"
    )
    assert actual == near_duplicate_components(texts)


def test_shard_sizes_are_balanced(spark, tables):
    sizes = (
        queries.balanced_shards(spark, tables).toPandas().groupby("shard")["size"].sum()
    )
    assert list(sizes.index) == list(range(16)) and sizes.max() < 1.01 * sizes.min()


def test_paragraph_token_counts_sum_to_document_totals(spark, tables, tokens):
    assert (
        collect_by_id(
            queries.paragraph_tokens(spark, tables).groupBy("doc_id").sum("tokens"),
            "sum(tokens)",
        )
        == tokens
    )


def test_source_mix_matches_target_weights(spark, tables, tokens):
    tokens_by_domain = (
        queries.source_mix(spark, tables)
        .toPandas()
        .groupby("domain")
        .tokens_taken.sum()
    )
    assert tokens_by_domain.sum() == sum(tokens.values()) + len(tokens)
    assert dict(100 * tokens_by_domain / tokens_by_domain.sum()) == pytest.approx(
        queries.MIX[0].weights, abs=0.001
    )


def test_packed_sequence_count_is_near_lower_bound(spark, tables, tokens):
    lengths = (
        queries.packed_sequences(spark, tables)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert lengths.sum() == sum(tokens.values()) + len(tokens)
    assert lengths.max() <= 2048 and len(lengths) <= 1.005 * lengths.sum() / 2048


@pytest.mark.parametrize(
    "query, verdict, label",
    [
        (queries.quality_scores, "predicted", "quality"),
        (queries.toxicity_scores, "toxic", "toxic"),
    ],
)
def test_held_out_accuracy_per_class(spark, data_root, query, verdict, label):
    labels = (
        pq.read_table(data_root / "sf0.1" / "labels.parquet")
        .to_pandas()
        .set_index("doc_id")[label]
    )
    predictions = (
        query(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .toPandas()
        .set_index("doc_id")[verdict]
    )
    predictions, labels = predictions.align(labels, join="inner")
    assert (predictions == labels).groupby(labels).mean().min() > 0.85
