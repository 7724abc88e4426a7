import numpy as np
import pyarrow as pa
import pytest

from costmill.llm.quality import (
    STATISTICS,
    QualityModel,
    fit_quality,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_null_ids_and_duplicates,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
# Transformations that generate synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(20)),
)
TEXTS = [
    (
        TEXT_CORRUPTIONS[n % 3](prose(n, 60 + n))
        if n % 4 == 0
        else " ".join(prose(n, 5 + n))
    )
    for n in range(240)
]
TRAINING_LABELS = [(n, int(n % 4 != 0)) for n in range(240) if n % 5]


def test_statistics_are_computed_over_each_full_text():
    texts = pa.array(["b b", "b b b b A1 |\nend.", ""])
    actual = dict(zip(STATISTICS, compute_text_statistics(texts)[1]))
    word_count, char_count = 7 + 30, 11 + 150
    per_word = {"lines": 1, "sentence_ends": 1, "short_words": 5, "letterless_words": 1}
    per_word |= {"doubled_words": 3, "repeated_words": 3, "repeated_triples": 1}
    assert actual == pytest.approx(
        {
            "words": np.log(word_count),
            "word_length": np.log(char_count / word_count),
            **dict.fromkeys(["capitals", "digits", "symbols"], np.sqrt(1 / char_count)),
            **{name: np.sqrt(count / word_count) for name, count in per_word.items()},
        }
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(60, 3)) * [1, 3, 0.5],
        rng.normal(size=(140, 3)) @ rng.random((3, 3)) + 1,
    ]
    moments = np.stack(
        [
            np.insert(points, 0, 1, axis=1).T @ np.insert(points, 0, 1, axis=1)
            for points in classes
        ]
    )
    priors = np.array([61, 141]) / 202
    covariances = [np.cov(points.T, bias=True) for points in classes]
    pooled_cov = np.average(covariances, axis=0, weights=priors)
    variances = np.diag(np.vstack(classes).var(axis=0))
    test_points = rng.normal(size=(20, 3))
    densities = []
    for points, prior, class_cov in zip(classes, priors, covariances):
        covariance = 0.8 * (0.7 * class_cov + 0.3 * pooled_cov) + 0.2 * variances
        centered = test_points - points.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    model = QualityModel.from_moments(moments, pooling=0.3, shrinkage=0.2)
    assert model.probability(test_points) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_classifies_held_out_documents_despite_invalid_labels(spark):
    labels_df = spark.createDataFrame(
        [*TRAINING_LABELS, (1, None), (None, 0), (2, 7), (9999, 0), (4, 1)],
        LABELS_SCHEMA,
    )
    docs_df = documents(spark, TEXTS)
    scores = collect_by_id(score_quality(docs_df, labels_df), "score")
    assert all((scores[n] >= 0.3) == (n % 4 != 0) for n in range(0, 240, 5))
    filtered_df = filter_by_quality(docs_df, fit_quality(docs_df, labels_df), 0.3)
    assert filtered_df.columns == docs_df.columns
    assert set(collect_by_id(filtered_df, "text")) == {
        n for n, score in scores.items() if score >= 0.3
    }


def test_edge_case_rows_get_valid_probabilities(spark):
    docs_df = with_null_ids_and_duplicates(
        documents(spark, [*TEXTS, *EDGE_CASE_TEXTS, "long " * 500_000, "x" * 10**6])
    )
    scores = score_quality(
        docs_df, spark.createDataFrame(TRAINING_LABELS, LABELS_SCHEMA)
    ).collect()
    assert len(scores) == docs_df.count()
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (240, 241)}) == 1


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(0, 0)], 1 / 3)]
)
def test_falls_back_to_priors_when_a_class_is_missing(spark, labels, score):
    scores = score_quality(
        documents(spark, TEXTS[:9]), spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert [row.score for row in scores] == pytest.approx([score] * 9)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            documents(spark, []), spark.createDataFrame(TRAINING_LABELS, LABELS_SCHEMA)
        ).collect()
        == []
    )
