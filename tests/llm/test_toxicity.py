import numpy as np
import pyarrow as pa
import pytest

from costmill.llm.classifier_chain import fit_chain, predict_out_of_fold, predict_chain
from costmill.llm.toxicity import fit_toxicity, score_toxicity, extract_term_sets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    prose,
    with_null_ids_and_duplicates,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def marks(doc_id: int) -> tuple[int, int, int]:
    return (
        int(doc_id % 7 == 0),
        int(doc_id % 11 == 0),
        int(doc_id % 7 == 0 or doc_id % 11 == 0),
    )


def text(doc_id: int) -> str:
    """Generate a document with synthetic abusive words matching its labels. Insults share only their stem."""
    insult, threat, _ = marks(doc_id)
    return " ".join(
        prose(doc_id, 20 + doc_id % 50)
        + [f"Zorg{doc_id}!"] * insult
        + ["blarp"] * threat
        + prose(-doc_id, 10)
    )


@pytest.fixture(scope="module")
def table(spark):
    return documents(spark, [text(n) for n in range(600)])


@pytest.fixture(scope="module")
def labels(spark):
    invalid_labels = [
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (1, None, 5, None),
        (7, 0, 0, 0),
    ]
    return spark.createDataFrame(
        [(n, *marks(n)) for n in range(600) if n % 5] + invalid_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(table, labels):
    return fit_toxicity(with_null_ids_and_duplicates(table), labels, CATEGORIES)


def test_predicts_categories_for_held_out_documents(table, model):
    scores = collect_by_id(
        score_toxicity(table, model), *(f"{category}_score" for category in CATEGORIES)
    )
    assert all(
        tuple(round(score) for score in scores[n]) == marks(n) for n in range(0, 600, 5)
    )


def test_classifier_uses_every_predictive_term():
    # The abusive words are synthetic; no two share a stem.
    abusive_words = [f"{n:04d}" for n in range(1500)]
    terms = extract_term_sets(pa.array(abusive_words * 6 + ["filler"] * 15_000))
    chain = fit_chain(
        terms, np.array([[1]] * 9000 + [[0]] * 15_000), np.arange(len(terms)) % 3
    )
    assert predict_chain(
        chain, extract_term_sets(pa.array([*abusive_words, "filler"]))
    )[:, 0].round().tolist() == [1] * 1500 + [0]


@pytest.mark.parametrize("edits", [0, 10], ids=["copies", "near copies"])
def test_heavily_duplicated_toxic_text_does_not_mask_other_abuse(spark, edits):
    # Duplicates of one long synthetic threat make up a third of the labelled rows.
    base_words = prose(5000, 500) + [f"{n:04d}" for n in range(1100)]
    duplicates = {n: f"{edited(base_words, n, edits)} blarp" for n in range(600, 840)}
    docs_df = documents(spark, {n: text(n) for n in range(600)} | duplicates)
    training_labels = [(n, *marks(n)) for n in range(600) if n % 5] + [
        (n, 0, 1, 1) for n in duplicates
    ]
    fitted_model = fit_toxicity(
        docs_df, spark.createDataFrame(training_labels, LABELS_SCHEMA), CATEGORIES
    )
    scores = collect_by_id(
        score_toxicity(docs_df, fitted_model),
        *(f"{category}_score" for category in CATEGORIES),
    )
    assert [
        n for n in range(0, 600, 5) if tuple(map(round, scores[n])) != marks(n)
    ] == []
    assert all(scores[n][2] > 0.5 for n in duplicates)
    assert (
        score_toxicity(documents(spark, [" ".join(base_words)]), fitted_model)
        .first()
        .toxic_score
        < 0.5
    )


def test_training_sample_deduplicates_identical_texts(spark, labels, model):
    docs_df = documents(spark, [text(n) for n in range(600)] + [text(77)] * 600)
    extended_labels_df = labels.union(
        spark.createDataFrame(
            [(n, *marks(77)) for n in range(600, 1200)], LABELS_SCHEMA
        )
    )
    fitted_model = fit_toxicity(
        docs_df, extended_labels_df, CATEGORIES, max_examples=480
    )
    assert [link.weights.tolist() for link in fitted_model.links] == [
        link.weights.tolist() for link in model.links
    ]


def test_chained_classifier_uses_earlier_predictions_when_labels_are_sparse():
    texts = [
        f"bad{'abcdefghij'[n % 10]} filler" if n < 100 else "filler" for n in range(400)
    ]
    labels = np.array(
        [[1, 1 if n < 10 else -1] if n < 100 else [0, 0] for n in range(400)]
    )
    terms = extract_term_sets(pa.array(texts))
    chain = fit_chain(terms, labels, np.arange(400) % 3)
    assert len(chain[1].terms) == 0
    assert predict_chain(chain, terms)[:, 1].round().tolist() == [1] * 100 + [0] * 300


def test_out_of_fold_probabilities_ignore_held_out_fold_labels():
    terms = extract_term_sets(pa.array([text(n) for n in range(300)]))
    folds = np.arange(300) % 3
    true_labels = np.array([marks(n)[0] for n in range(300)])
    before, after = (
        predict_out_of_fold(terms, np.empty((300, 0)), targets, folds)
        for targets in (true_labels, np.where(folds == 0, 1 - true_labels, true_labels))
    )
    assert (before == after).tolist() == (folds == 0).tolist()


def test_scores_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark, model):
    long_text = " ".join(prose(1, 400_000))
    docs_df = with_null_ids_and_duplicates(
        documents(spark, [long_text, f"{long_text} blarp", *EDGE_CASE_TEXTS])
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == docs_df.count()
    assert {row.doc_id for row in scores if row.toxic_score > 0.5} == {1}
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_sample_bytes": 0}])
def test_scores_default_to_half_without_training_examples(table, labels, bound):
    scores_df = score_toxicity(table, fit_toxicity(table, labels, CATEGORIES, **bound))
    assert scores_df.drop("doc_id").distinct().collect() == [(0.5, 0.5, 0.5)]
