"""Queries that parse, classify and group questions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costmill.frames import union_by_name
from costmill.functions.sql import literal
from costmill.jobs import learning
from costmill.operators import interpretation, topics
from costmill.operators.search_log import INTERPRET, get_distinct_records
from costmill.plans.defaults import TRAIN_BEFORE
from costmill.plans.inputs import read_directory, read_log
from costmill.skew import anti_join
from costmill.sources.tables import read_table, read_texts
from costmill.sources.warehouse import Warehouse


def questions_to_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged question into a full search condition or a refusal with a reason."""
    log = read_log(spark, data_dir)
    terms = union_by_name(
        read_table(spark, data_dir, "search_terms"),
        interpretation.learn_metric_terms(log),
    )
    return interpretation.interpret(
        get_distinct_records(log, INTERPRET, "question", "ts"), terms
    )


def learn_question_conditions(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier labelled questions and predict metric, period kind, grouping and comparison for later ones."""
    return learning.train_and_predict_conditions(
        Warehouse.scratch(spark),
        read_texts(spark, data_dir, "question_cases"),
        train_before,
    )


def learn_unsupported_questions(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier labelled questions and predict the refusal probability for later ones."""
    return learning.train_and_predict_refusals(
        Warehouse.scratch(spark),
        read_texts(spark, data_dir, "question_cases"),
        train_before,
    )


def unsupported_question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group refused questions by topic to identify gaps in the catalog."""
    return topics.refused_topics(
        read_log(spark, data_dir), read_table(spark, data_dir, "search_terms")
    )
