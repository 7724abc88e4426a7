"""Queries for the report tables, alerts, export pack and their underlying figures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from costmill.jobs import reporting
from costmill.model import WORST_PRODUCT_COUNT
from costmill.operators import mart, reports
from costmill.operators.allocation import compute_product_costs
from costmill.plans.defaults import LAST_CLOSED_MONTH, LAST_PUBLISHED
from costmill.session import run_concurrently
from costmill.sources.scratch import scratch_folder
from costmill.sources.tables import read_costing_inputs
from costmill.sources.warehouse import Warehouse


def report_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each factory's ten worst products per month, in display units."""
    mart_df = mart.variance_mart(
        *read_costing_inputs(spark, data_dir), worst=WORST_PRODUCT_COUNT
    )
    return reporting.publish_worst_products(Warehouse.scratch(spark), mart_df)


def report_factory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each factory's monthly product counts, cost, budget and variance, in display units."""
    history, masters = read_costing_inputs(spark, data_dir)
    variances = mart.with_names(
        mart.with_budget_variance(compute_product_costs(history)), masters
    )
    return reporting.publish_factory_totals(Warehouse.scratch(spark), variances)


def report_data_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the closing section of each month's commentary, which lists the data missing from the report."""
    mart_df = mart.variance_mart(
        *read_costing_inputs(spark, data_dir), worst=WORST_PRODUCT_COUNT
    )
    return reporting.write_data_needs(mart_df, scratch_folder(spark, "closing"))


def report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a long-format lookup table of every figure that commentary may cite."""
    return reports.build_facts(mart.mart_figures(*read_costing_inputs(spark, data_dir)))


def threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] | None = None,
    thresholds: reports.Thresholds = reports.Thresholds(),
    dry_run: bool = False,
) -> DataFrame:
    """Raise alerts for each factory's worst products whose overrun meets the thresholds."""
    mart_df = mart.variance_mart(
        *read_costing_inputs(spark, data_dir), months, thresholds.worst
    )
    return reporting.raise_alerts(
        Warehouse.scratch(spark), mart_df, months, thresholds, dry_run
    )


def withdraw_alerts(
    spark: SparkSession,
    data_dir: str,
    raised_as_of: datetime = LAST_PUBLISHED,
    dry_run: bool = False,
) -> DataFrame:
    """Issue notices for alerts raised at ``raised_as_of`` that late-arriving data has invalidated or changed."""
    (history, masters), warehouse = read_costing_inputs(
        spark, data_dir
    ), Warehouse.scratch(spark)
    previous_mart = mart.variance_mart(
        history.loaded_before(raised_as_of), masters, worst=WORST_PRODUCT_COUNT
    )
    tasks = [
        lambda: mart.with_variance_rank(
            mart.with_budget_variance(compute_product_costs(history))
        ),
        lambda: reporting.raise_alerts(warehouse, previous_mart),
    ]
    return reporting.withdraw_alerts(
        warehouse, run_concurrently(spark, tasks)[0], dry_run=dry_run
    )


def report_export_pack(
    spark: SparkSession, data_dir: str, month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Export one month's worst products and factory totals without personal names, and return the product rows."""
    history, masters = read_costing_inputs(spark, data_dir)
    mart_df = mart.variance_mart(
        history, masters, [reporting.parse_export_month(month)]
    )
    return reporting.export_pack(
        mart_df, masters.customers, month, scratch_folder(spark, "export")
    )
