"""Interpreting, validating, running and reviewing logged searches."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from costmill.operators import dictionary, search_log
from costmill.operators.mart import cost_view
from costmill.plans.inputs import read_directory, read_log
from costmill.sources.scratch import checkpoint
from costmill.sources.tables import read_costing_inputs, read_masters, read_table
from costmill.sources.warehouse import Warehouse

# Config key for the secret that keeps user codes stable across shared exports.
USER_CODE_SECRET_KEY = "spark.costmill.userCodeSecret"


def expand_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged period to months, relative to the date of the search."""
    return search_log.resolve_logged_periods(read_log(spark, data_dir))


def propose_metric_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer synonyms from searches that users switched to another metric, and store them for review."""
    proposals = dictionary.metric_synonyms(
        read_log(spark, data_dir), read_table(spark, data_dir, "search_terms")
    )
    return Warehouse.scratch(spark).table("synonym_proposals").publish(proposals)


def frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent questions as candidates for presets and test cases."""
    return search_log.frequent_questions(read_log(spark, data_dir))


def search_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate weekly latency percentiles and user counts for both search stages."""
    return search_log.weekly_latency(read_log(spark, data_dir))


def _read_questions_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    questions = search_log.get_distinct_records(
        read_log(spark, data_dir), search_log.INTERPRET, "question"
    )
    return questions, read_table(spark, data_dir, "search_terms")
