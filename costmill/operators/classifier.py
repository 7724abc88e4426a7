"""Question classification using character n-grams, with one logistic regression per target."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costmill.frames import add_columns, top_n_per_group, project
from costmill.functions.text import SPACE, fold, regexp_replace, sliding_windows
from costmill.session import run_concurrently
from costmill.sources.files import Folder
from costmill.sources.scratch import checkpoint

NGRAM_LENGTH = 4
# Minimum fraction of questions an n-gram must appear in, which bounds the model size.
MIN_NGRAM_FREQUENCY = 0.002
# Each optimizer iteration is a Spark job, so tasks need enough examples to justify the scheduling overhead.
EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class QuestionClassifier:
    """Holds each target's ``labels``, most frequent first, and a model for each target with multiple labels."""

    labels: Mapping[str, list[str]]
    vectorizer: CountVectorizerModel | None
    models: Mapping[str, LogisticRegressionModel]

    @classmethod
    def train(
        cls, examples: DataFrame, fallbacks: Mapping[str, str], max_labels: int = 1000
    ) -> QuestionClassifier:
        """Train on ``question`` to predict the non-null string columns named in ``fallbacks``.

        With no examples, each target always predicts its fallback. Model size grows with the label count,
        so a target with more than ``max_labels`` raises ``ValueError``; examples are never dropped.
        """
        examples = checkpoint(project(examples, *fallbacks, grams=_extract_ngrams()))
        label_counts = (
            examples.unpivot([], list(fallbacks), "target", "label")
            .groupBy("target", "label")
            .count()
        )
        ranked_labels = sorted(
            top_n_per_group(
                label_counts, ["target"], "count DESC, label", max_labels + 1
            ).collect(),
            key=lambda row: row.position,
        )
        if ranked_labels and ranked_labels[-1].position > max_labels:
            raise ValueError(
                f"{ranked_labels[-1].target} has more than {max_labels} labels"
            )
        labels = {
            target: [row.label for row in ranked_labels if row.target == target]
            or [fallbacks[target]]
            for target in fallbacks
        }
        trainable_targets = [target for target in labels if len(labels[target]) > 1]
        if not trainable_targets:
            return cls(labels, None, {})

        num_examples = sum(row["count"] for row in ranked_labels) / len(labels)
        min_doc_freq = max(2, round(num_examples * MIN_NGRAM_FREQUENCY))
        vectorizer = CountVectorizer(
            inputCol="grams", outputCol="features", binary=True, minDF=min_doc_freq
        ).fit(examples)
        vectors = checkpoint(vectorizer.transform(examples).drop("grams")).coalesce(
            math.ceil(num_examples / EXAMPLES_PER_TASK)
        )

        def fit_target(target: str) -> LogisticRegressionModel:
            indexed = vectors.withColumn(
                "label", F.array_position(F.lit(labels[target]), F.col(target)) - 1
            )
            regression = LogisticRegression(
                regParam=0.001,
                standardization=False,
                maxIter=30,
                probabilityCol=f"{target}_odds",
                predictionCol="",
                rawPredictionCol="",
            )
            return regression.fit(indexed.filter("label >= 0"))

        models = run_concurrently(
            examples.sparkSession,
            [partial(fit_target, target) for target in trainable_targets],
        )
        return cls(labels, vectorizer, dict(zip(trainable_targets, models)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a new folder. The labels file is written last as a completion marker."""
        stages = {"vectorizer": self.vectorizer, **self.models} if self.models else {}
        run_concurrently(
            spark,
            [partial(stage.save, f"{folder}/{name}") for name, stage in stages.items()],
        )
        Folder(spark, folder).write("labels.json", json.dumps(self.labels).encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QuestionClassifier:
        labels = json.loads(Folder(spark, folder).read("labels.json"))
        trained_targets = [target for target in labels if len(labels[target]) > 1]
        if not trained_targets:
            return cls(labels, None, {})
        loaders = [
            partial(LogisticRegressionModel.load, f"{folder}/{target}")
            for target in trained_targets
        ]
        vectorizer, *models = run_concurrently(
            spark,
            [partial(CountVectorizerModel.load, f"{folder}/vectorizer"), *loaders],
        )
        return cls(labels, vectorizer, dict(zip(trained_targets, models)))

    def predict(self, questions: DataFrame, key: str) -> DataFrame:
        """Predict each target's label and ``<target>_odds`` probability map per ``key``, using only ``question``."""
        df = project(questions, key, grams=_extract_ngrams())
        if self.vectorizer is not None:
            df = self.vectorizer.transform(df)
        for model in self.models.values():
            df = model.transform(df)
        columns = []
        for target, labels in self.labels.items():
            probabilities = (
                vector_to_array(F.col(f"{target}_odds"))
                if target in self.models
                else F.lit([1.0])
            )
            columns.append(
                F.map_from_arrays(F.lit(labels), probabilities).alias(f"{target}_odds")
            )
        # Round away floating-point noise from distributed sums so that predictions are reproducible.
        probabilities = {
            f"{target}_odds": f"transform_values({target}_odds, (label, p) -> round(p, 6))"
            for target in self.labels
        }
        argmax_template = "array_max(transform(map_entries({}_odds), entry -> struct(entry.value, entry.key AS label))).label"
        return add_columns(
            project(df.select(key, *columns), key, **probabilities),
            **{target: argmax_template.format(target) for target in self.labels},
        )


def _extract_ngrams() -> str:
    """Build SQL for the question's distinct n-grams. Digits become 0; separators and text boundaries become one space."""
    normalized = regexp_replace(
        f"' ' || {regexp_replace(fold('question'), '[0-9]', '0')} || ' '",
        f"[{SPACE}、。]+",
        " ",
    )
    prefixes = ", ".join(
        f"left(ahead, {length})" for length in range(1, NGRAM_LENGTH + 1)
    )
    return f"array_distinct(flatten(transform({sliding_windows(normalized, NGRAM_LENGTH)}, ahead -> array({prefixes}))))"
