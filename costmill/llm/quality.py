"""Text quality classifier using regularised quadratic discriminant analysis on document-level features.

Each class is a Gaussian with its own covariance, shrunk towards the pooled covariance and then
towards the overall variances (Friedman, "Regularized Discriminant Analysis", 1989). Fitting needs
only sums, so it uses every labelled document and never shuffles the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costmill.frames import project, aggregate_by
from costmill.llm.arrays import (
    from_binary,
    parent_indices,
    run_start_mask,
    splitmix64,
    segment_sums,
)
from costmill.llm.corpus import store
from costmill.llm.tasks import map_text_column
from costmill.llm.words import TokenizedTexts
from costmill.skew import lookup

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "lines",
    "sentence_ends",
    "short_words",
    "letterless_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
# Smooth ratios with a pseudocount of ordinary words, so that one anomaly does not dominate a short text's score.
_PRIOR_WORDS = 30
_PRIOR_WORD_LENGTH = 5
# Variance floor for features that are constant across all examples.
_MIN_VARIANCE = 1e-4

_CAPITALS = list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = list(b"0123456789")
_SYMBOLS = list(b"!#$%&*+<=>@[\\]^_`{|}~")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text: log sizes and square roots of ratios, which are approximately normal."""
    words = TokenizedTexts.of(texts)
    vocab_bytes, word_offsets = from_binary(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    text_indices = parent_indices(words.counts)
    word_ids = words.ids.astype(np.int64)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[word_ids], words.bounds)

    def count_duplicates(keys: np.ndarray, key_text_indices: np.ndarray) -> np.ndarray:
        composite_keys = np.sort(key_text_indices << 40 | keys)
        return np.bincount(
            composite_keys[~run_start_mask(composite_keys)] >> 40, minlength=len(texts)
        )

    word_count = words.counts + _PRIOR_WORDS
    char_count = sum_per_text(lengths) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    within_text = text_indices[2:] == text_indices[:-2]
    trigram_hashes = (
        splitmix64((word_ids[:-2] << 42) + (word_ids[1:-1] << 21) + word_ids[2:])
        >> np.uint64(24)
    ).astype(np.int64)
    char_features = [
        sum_per_text(segment_sums(np.isin(vocab_bytes, char_class), word_offsets))
        for char_class in (_CAPITALS, _DIGITS, _SYMBOLS)
    ]
    word_features = [
        pc.count_substring(texts, "\n").to_numpy(),
        sum_per_text(vocab_bytes[word_offsets[1:] - 1] == ord(".")),
        sum_per_text(has_letter & (lengths <= 3)),
        sum_per_text(~has_letter),
        segment_sums(~run_start_mask(word_ids, text_indices), words.bounds),
        count_duplicates(word_ids, text_indices),
        count_duplicates(trigram_hashes[within_text], text_indices[2:][within_text]),
    ]
    log_sizes = np.log([word_count, char_count / word_count])
    return np.vstack(
        [
            log_sizes,
            np.sqrt(char_features / char_count),
            np.sqrt(word_features / word_count),
        ]
    ).T


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, its mean and the lower Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.factor).T

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the prior-weighted density, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self._whitening).sum(axis=1)
        return np.log(self.prior) - np.log(np.diag(self.factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from per-class moment matrices.

        ``moments[label]`` is the sum of the outer products of that class's feature vectors, each with a leading 1.
        """
        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        # A class without examples falls back to the overall distribution, so the classes differ only in their priors.
        means, covariances = zip(
            *(
                _mean_and_covariance(
                    class_moments if class_moments[0, 0] else total_moments
                )
                for class_moments in moments
            )
        )
        priors = (counts + 1) / (counts.sum() + 2)
        pooled_cov = np.average(covariances, axis=0, weights=priors)
        variances = np.diag(
            np.maximum(np.diag(_mean_and_covariance(total_moments)[1]), _MIN_VARIANCE)
        )
        classes = []
        for count, prior, mean, class_cov in zip(
            np.where(counts > 0, counts, counts.sum()), priors, means, covariances
        ):
            # Shrink more for small classes, whose covariance estimates are less reliable.
            weight = max(shrinkage, 1 / (count + 1))
            covariance = (1 - weight) * (
                (1 - pooling) * class_cov + pooling * pooled_cov
            ) + weight * variances
            classes.append(Gaussian(prior, mean, np.linalg.cholesky(covariance)))
        return cls(*classes)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, text: Column) -> Column:
        """Return a column with the probability of the good class, for any text column."""
        return map_text_column(
            text,
            lambda texts: pa.array(self.probability(compute_text_statistics(texts))),
            "double",
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on the documents labelled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``quality``).

    ``pooling`` and ``shrinkage`` are the weights of the pooled covariance and of the overall variances.
    Other label values and labels of unknown documents are ignored, and duplicate labels resolve to the minimum.
    With fewer than two classes all texts get the same score, which is 0.5 if there are no labels.
    """
    return _fit_from_features(_extract_features(documents), labels, pooling, shrinkage)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> DataFrame:
    """Fit a model as in ``fit_quality`` and return ``doc_id`` and ``score`` for every row, scanning the texts once.

    Null text is treated as empty. Duplicate rows and rows with a null id are scored like any other.
    """
    features = _extract_features(documents)
    model = _fit_from_features(features, labels, pooling, shrinkage)

    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(statistics)))

    return features.select(
        "doc_id",
        F.arrow_udf(predict_probability, "double")("statistics").alias("score"),
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose score is at least ``threshold``, with all their columns."""
    return documents.filter(model.score(F.col("text")) >= threshold)


def _extract_features(documents: DataFrame) -> DataFrame:
    def compute_batch_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, compute_text_statistics(texts).ravel())

    # Materialize so that no task runs two Python operators, each of which would need its own worker process.
    return store(
        documents.select(
            "doc_id",
            map_text_column(
                F.col("text"), compute_batch_features, "array<double>"
            ).alias("statistics"),
        )
    )


def _fit_from_features(
    features: DataFrame, labels: DataFrame, pooling: float, shrinkage: float
) -> QualityModel:
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def accumulate_moments(batches):
        moments = np.zeros(shape)
        for batch in batches:
            design_matrix = np.insert(
                _to_feature_matrix(batch["statistics"]), 0, 1, axis=1
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                moments[label] += class_rows.T @ class_rows
        nonzero_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": moments.ravel()[nonzero_indices]}
        )

    valid_labels = project(labels, "doc_id", "quality").filter("quality IN (0, 1)")
    examples = lookup(
        features,
        aggregate_by(valid_labels, ["doc_id"], label="int(min(quality))"),
        ["doc_id"],
        "inner",
    )
    partial_moments = examples.mapInArrow(
        accumulate_moments, "cell bigint, value double"
    )
    moments = np.zeros(shape)
    for index, value in aggregate_by(
        partial_moments, ["cell"], value="sum(value)"
    ).collect():
        moments.flat[index] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
