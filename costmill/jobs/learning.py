"""Train, save and apply classifiers on labelled questions, using a time-based train/test split."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from costmill.frames import project, aggregate_by
from costmill.functions.sql import literal
from costmill.operators.classifier import QuestionClassifier
from costmill.operators.periods import DEFAULT_PERIOD
from costmill.sources.scratch import checkpoint
from costmill.sources.warehouse import Warehouse


class Target(NamedTuple):
    """The SQL expression for a case's label, and the fallback label used when there is no training data."""

    label: str
    fallback: str


CONDITION_TARGETS = {
    "metric": Target("expected.metric", "total_cost"),
    "period_kind": Target(
        f"coalesce(substring_index(expected.period, '(', 1), '{DEFAULT_PERIOD}')",
        DEFAULT_PERIOD,
    ),
    "group_by": Target(
        "to_json(sort_array(array_distinct(array_compact(coalesce(expected.group_by, array())))))",
        "[]",
    ),
    "compare": Target("coalesce(expected.compare, 'none')", "none"),
    "uses_default": Target(
        "string(coalesce(array_size(default_used), 0) > 0)", "false"
    ),
}
REFUSAL_TARGETS = {"unsupported": Target("string(status = 'unsupported')", "false")}


def train_and_predict_conditions(
    warehouse: Warehouse, cases: DataFrame, train_before: date
) -> DataFrame:
    """Predict the metric, period kind, grouping, comparison and use of defaults for answerable held-out cases."""
    answerable = cases.filter("status != 'unsupported' AND expected.metric IS NOT NULL")
    return project(
        _train_and_predict(
            warehouse, "condition_model", answerable, CONDITION_TARGETS, train_before
        ),
        "case_id",
        "metric",
        "period_kind",
        "from_json(group_by, 'array<string>') AS group_by",
        "compare",
        uses_default="boolean(uses_default)",
    )


def train_and_predict_refusals(
    warehouse: Warehouse, cases: DataFrame, train_before: date
) -> DataFrame:
    """Score held-out cases by the probability that the search must refuse them as unsupported."""
    predictions = _train_and_predict(
        warehouse, "refusal_model", cases, REFUSAL_TARGETS, train_before
    )
    score = "coalesce(try_element_at(unsupported_odds, 'true'), 0)"
    return project(predictions, "case_id", score=score, refuse=f"{score} >= 0.5")


def _train_and_predict(
    warehouse: Warehouse,
    model_name: str,
    cases: DataFrame,
    targets: Mapping[str, Target],
    train_before: date,
) -> DataFrame:
    """Train and save a model, predict with the saved copy, and append test accuracy to ``<model_name>_quality``."""
    labelled_df = project(
        cases,
        "case_id",
        "question",
        "asked_on",
        **{name: target.label for name, target in targets.items()},
    )
    train_df, test_df = (
        labelled_df.filter(f"asked_on {op} {literal(train_before)}")
        for op in ("<", ">=")
    )
    model_path = f"models/{model_name}-{uuid.uuid4().hex}"
    fallbacks = {name: target.fallback for name, target in targets.items()}
    QuestionClassifier.train(train_df, fallbacks).save(
        warehouse.spark, warehouse.path(model_path)
    )
    predictions = checkpoint(
        QuestionClassifier.load(warehouse.spark, warehouse.path(model_path)).predict(
            test_df, "case_id"
        )
    )

    joined_df = predictions.alias("predicted").join(test_df.alias("truth"), "case_id")
    match_flags = project(
        joined_df,
        model=literal(model_path),
        **{name: f"predicted.{name} = truth.{name}" for name in targets},
    )
    match_flags = match_flags.unpivot("model", list(targets), "target", "hit")
    quality_metrics = aggregate_by(
        match_flags, ["model", "target"], cases="count(*)", match_rate="avg(int(hit))"
    )
    warehouse.table(f"{model_name}_quality").append(quality_metrics)
    return predictions
