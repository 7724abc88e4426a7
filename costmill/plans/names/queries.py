"""Queries that resolve user-entered names and maintain the alias dictionary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costmill.frames import project
from costmill.functions.text import normalize
from costmill.operators import dictionary, similarity
from costmill.operators.search_log import mentions
from costmill.plans.defaults import TODAY
from costmill.plans.inputs import read_directory, read_log
from costmill.sources.tables import read_masters
from costmill.sources.warehouse import Warehouse


def normalize_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-entered name with the normalized form used to match its spelling variants."""
    return project(
        mentions(read_log(spark, data_dir)),
        "dim",
        "text",
        normalized=normalize("text"),
        mentions="mentions",
    )


def audit_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank, conflicting, dangling, duplicate and shadowed dictionary entries."""
    return dictionary.audit_aliases(read_directory(spark, data_dir))


def follow_renamed_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its current canonical name by following renames."""
    return dictionary.resolve_renames(read_directory(spark, data_dir))
