"""Readers for the input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costmill.model import History, Masters
from costmill.sources.files import Folder
from costmill.sources.schemas import HISTORY_MONTH_COLUMNS, MASTER_TABLES, SCHEMAS

# Default Parquet row group size. A row group is the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_history(spark: SparkSession, data_dir: str) -> History:
    """Read the four history tables."""
    return History(*read_tables(spark, data_dir, *HISTORY_MONTH_COLUMNS))


def read_masters(spark: SparkSession, data_dir: str) -> Masters:
    """Read the three master data tables."""
    return Masters(*read_tables(spark, data_dir, *MASTER_TABLES))


def read_costing_inputs(spark: SparkSession, data_dir: str) -> tuple[History, Masters]:
    """Read the history and master data tables required for costing."""
    return read_history(spark, data_dir), read_masters(spark, data_dir)


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of documents that cost far more to parse than to scan. The first column must be a unique ID.

    Text compresses so well that a scan can have fewer input splits than there are cores. Only in
    that case is the table repartitioned to use all cores.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    too_few_splits = (
        Folder(spark, data_dir).size(f"{name}.parquet") < num_cores * ROW_GROUP_BYTES
    )
    return df.repartition(num_cores, df.columns[0]) if too_few_splits else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream, processing Parquet files added to its folder in micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob because the streaming file source rejects a plain path to a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_history(
    spark: SparkSession, data_dir: str, files_per_batch: int = 10_000
) -> History:
    """Read the four history tables as streams."""
    return History(
        *(
            stream_table(spark, data_dir, name, files_per_batch)
            for name in HISTORY_MONTH_COLUMNS
        )
    )
