"""A chain of sparse logistic regression models (Read, Pfahringer, Holmes and Frank, "Classifier Chains", 2009).

Each classifier's features are a document's terms and the predicted probabilities of the preceding categories.
Training uses out-of-fold probabilities, so these features are as noisy as they will be at inference time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from costmill.llm.arrays import parent_indices, slice_by_size

TERM_SPACE = 2**22
# Minimum z-score for a term to be selected as a feature.
MIN_Z_SCORE = 3.0
# Regularization strengths, in units of one example's loss, and the number of optimizer steps.
L1_PENALTY = 0.3
L2_PENALTY = 0.01
TRAINING_STEPS = 200
_SLICE_TERMS = 2**20
# Sample weights that should sum to 1 can slightly exceed it due to floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TermSets:
    """The distinct terms of each document, stored as a flat array with offsets in ``bounds``."""

    terms: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def holders(self, sample_weights: np.ndarray) -> np.ndarray:
        """Return the document frequency of every possible term, weighted by ``sample_weights``."""
        counts = np.zeros(TERM_SPACE)
        for doc_indices, terms in self._slices():
            np.add.at(counts, terms, sample_weights[doc_indices])
        return counts

    def entries(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and vocabulary index of every term found in the sorted ``vocabulary``."""
        in_vocabulary = np.zeros(TERM_SPACE, bool)
        in_vocabulary[vocabulary] = True
        coordinates = [np.empty((2, 0), np.int64)]
        for doc_indices, terms in self._slices():
            matches = np.flatnonzero(in_vocabulary[terms])
            coordinates.append(
                np.stack(
                    [doc_indices[matches], np.searchsorted(vocabulary, terms[matches])]
                )
            )
        return tuple(np.hstack(coordinates))

    def _slices(self):
        sizes = np.diff(self.bounds)
        for chunk in slice_by_size(sizes, _SLICE_TERMS):
            yield chunk.start + parent_indices(sizes[chunk]), self.terms[
                self.bounds[chunk.start] : self.bounds[chunk.stop]
            ]


@dataclass(frozen=True)
class BinaryClassifier:
    """A logistic model for one category. Weights are ordered as ``terms``, preceding probabilities, then bias."""

    terms: np.ndarray
    weights: np.ndarray

    def probability(
        self, documents: TermSets, previous_probs: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(
            _DesignMatrix(
                *documents.entries(self.terms), len(self.terms), previous_probs
            ).times(self.weights)
        )


def fit_chain(
    documents: TermSets,
    labels: np.ndarray,
    folds: np.ndarray,
    groups: np.ndarray | None = None,
) -> list[BinaryClassifier]:
    """Fit one classifier per column of ``labels``, whose values are 0, 1 or -1 (unknown).

    Documents with the same ID in ``groups`` and the same label are weighted to count as a single example.
    """
    classifiers = []
    previous_probs = np.empty((len(documents), 0))
    for targets in labels.T:
        classifiers.append(_fit_classifier(documents, previous_probs, targets, groups))
        if len(classifiers) < labels.shape[1]:
            previous_probs = np.column_stack(
                [
                    previous_probs,
                    predict_out_of_fold(
                        documents, previous_probs, targets, folds, groups
                    ),
                ]
            )
    return classifiers


def predict_out_of_fold(
    documents: TermSets,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
    groups: np.ndarray | None = None,
) -> np.ndarray:
    """Predict each document's probability with a classifier trained without the labels of its fold."""
    probabilities = np.empty(len(documents))
    for fold in np.unique(folds):
        classifier = _fit_classifier(
            documents, previous_probs, np.where(folds == fold, -1, targets), groups
        )
        probabilities[folds == fold] = classifier.probability(
            documents, previous_probs
        )[folds == fold]
    return probabilities


def predict_chain(
    classifiers: Sequence[BinaryClassifier], documents: TermSets
) -> np.ndarray:
    """Return predicted probabilities with one row per document and one column per category."""
    probabilities = np.empty((len(documents), 0))
    for classifier in classifiers:
        probabilities = np.column_stack(
            [probabilities, classifier.probability(documents, probabilities)]
        )
    return probabilities


class _DesignMatrix:
    """A feature matrix of ``width`` sparse binary columns, followed by the ``dense`` columns and a bias column."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, width: int, dense: np.ndarray
    ):
        self.rows = rows
        self.columns = columns
        self.width = width
        self.dense = np.column_stack([dense, np.ones(len(dense))])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, weights[self.columns], len(self.dense))
            + self.dense @ weights[self.width :]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(self.columns, values[self.rows], self.width),
            values @ self.dense,
        )


def _fit_classifier(
    documents: TermSets,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    groups: np.ndarray | None,
) -> BinaryClassifier:
    """Minimize the regularized log loss with projected AdaGrad.

    Term weights are constrained to be non-negative, so adding benign text cannot mask a toxic sentence.
    """
    sample_weights = (
        np.ones(len(targets))
        if groups is None
        else _compute_sample_weights(groups, targets)
    )
    pos_weights = sample_weights * (targets == 1)
    neg_weights = sample_weights * (targets == 0)
    terms = _select_predictive_terms(documents, pos_weights, neg_weights)
    features = _DesignMatrix(*documents.entries(terms), len(terms), previous_probs)
    weights = np.zeros(len(terms) + previous_probs.shape[1] + 1)
    weights[-1] = np.log((pos_weights.sum() + 1) / (neg_weights.sum() + 1))
    is_term = np.arange(len(weights)) < len(terms)
    squared_grad_sum = np.ones_like(weights)
    for _ in range(TRAINING_STEPS):
        residuals = (pos_weights + neg_weights) * (
            _sigmoid(features.times(weights)) - targets
        )
        gradient = (
            features.transposed_times(residuals)
            + L2_PENALTY * weights
            + L1_PENALTY * is_term
        )
        squared_grad_sum += np.square(gradient)
        weights -= gradient / np.sqrt(squared_grad_sum)
        weights[is_term & (weights < 0)] = 0
    is_active = ~is_term | (weights > 0)
    return BinaryClassifier(terms[is_active[is_term]], weights[is_active])


def _compute_sample_weights(groups: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return document weights that sum to 1 for each combination of group and label."""
    _, inverse, counts = np.unique(
        np.column_stack([groups, targets]),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    return 1 / counts[inverse.ravel()]


def _select_predictive_terms(
    documents: TermSets, pos_weights: np.ndarray, neg_weights: np.ndarray
) -> np.ndarray:
    """Select terms significantly more frequent in positive than in negative examples, using a two-proportion z-test."""
    pos_total = pos_weights.sum()
    neg_total = neg_weights.sum()
    if not (pos_total and neg_total):
        return np.empty(0, np.int64)
    pos_counts = documents.holders(pos_weights)
    terms = np.flatnonzero(pos_counts > 1 + _ROUNDING_TOLERANCE)
    pos_counts = pos_counts[terms]
    neg_counts = documents.holders(neg_weights)[terms]
    pooled_rate = (pos_counts + neg_counts) / (pos_total + neg_total + 1)
    standard_error = np.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / pos_total + 1 / neg_total)
    )
    z_scores = (pos_counts / pos_total - neg_counts / neg_total) / standard_error
    return terms[z_scores >= MIN_Z_SCORE]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
