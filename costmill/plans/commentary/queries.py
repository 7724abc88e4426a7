"""Queries that draft commentary and validate its numbers, layout and wording."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costmill.jobs.reporting import publish_reports
from costmill.jobs.verification import verify
from costmill.operators import commentary_rules, drafting, mart, reports
from costmill.operators.allocation import compute_product_costs
from costmill.plans.defaults import LAST_PUBLISHED
from costmill.session import run_concurrently
from costmill.sources.documents import read_documents, write_documents
from costmill.sources.scratch import checkpoint, scratch_folder
from costmill.sources.tables import (
    read_costing_inputs,
    read_history,
    read_table,
    read_texts,
)
from costmill.sources.warehouse import Warehouse


def write_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft each factory's monthly and alert commentary from the worst-product and factory-total tables."""
    mart_df = mart.variance_mart(*read_costing_inputs(spark, data_dir))
    worst_products = checkpoint(reports.worst_products(mart_df))
    return drafting.write_commentary(
        worst_products, reports.factory_totals(mart_df), reports.build_alerts(mart_df)
    )


def read_commentary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the commentary to Markdown files and read it back, parsing the month from each file name."""
    folder = scratch_folder(spark, "commentary")
    write_documents(read_texts(spark, data_dir, "report_comments"), folder)
    return read_documents(spark, folder).drop("path", "written_at")


def verify_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the numbers in each commentary file and return its checked and failed counts and pass status."""
    loaders = [
        lambda: checkpoint(read_commentary_files(spark, data_dir)),
        lambda: _load_mart_figures(spark, data_dir),
    ]
    return verify(Warehouse.scratch(spark), *run_concurrently(spark, loaders)).results


def publish_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's factory totals, worst products and latest commentary that passes every check."""

    def load_documents() -> DataFrame:
        timestamps = read_table(spark, data_dir, "report_comments").select(
            "doc_id", "written_at"
        )
        return checkpoint(
            read_commentary_files(spark, data_dir).join(timestamps, "doc_id")
        )

    loaders = [
        lambda: checkpoint(mart.variance_mart(*read_costing_inputs(spark, data_dir))),
        load_documents,
    ]
    return publish_reports(Warehouse.scratch(spark), *run_concurrently(spark, loaders))


def _load_mart_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.mart_figures(*read_costing_inputs(spark, data_dir))
