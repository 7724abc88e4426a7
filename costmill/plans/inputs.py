"""Input readers shared across query packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costmill.operators.names import Directory
from costmill.sources.tables import read_masters, read_table


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def read_directory(spark: SparkSession, data_dir: str) -> Directory:
    return Directory(
        read_masters(spark, data_dir), read_table(spark, data_dir, "search_terms")
    )
