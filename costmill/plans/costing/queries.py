"""Queries that allocate cost and budget to products and publish the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costmill.jobs import publishing
from costmill.model import PRODUCT_MONTH
from costmill.operators import allocation, mart
from costmill.plans.defaults import LAST_PUBLISHED
from costmill.session import run_concurrently
from costmill.sources.tables import read_costing_inputs, read_tables
from costmill.sources.warehouse import Warehouse


def material_cost_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate material cost to products by lot, booking it in the month of production."""
    return allocation.allocate_material(
        *read_tables(spark, data_dir, "cost_postings", "production_runs")
    )


def overhead_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each factory's monthly overhead to its products by production hours."""
    return allocation.allocate_overhead(
        *read_tables(spark, data_dir, "cost_postings", "production_runs")
    )


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each machine's monthly budget to its products by actual hours."""
    return allocation.allocate_budget(
        *read_tables(spark, data_dir, "budget_lines", "production_runs")
    )


def production_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the defect rate and productivity against standard per month, factory and product."""
    return mart.production_figures(
        *read_tables(spark, data_dir, "production_runs", "product_master")
    )


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly cost, sales and profit with its customer's sales budget."""
    history, masters = read_costing_inputs(spark, data_dir)
    profits = mart.with_profit(
        mart.with_names(allocation.compute_product_costs(history), masters),
        history.budgets,
    )
    return profits.select(
        *PRODUCT_MONTH,
        "customer_code",
        "total_cost",
        "sales_amount",
        "profit",
        "customer_sales_budget",
    )


def cost_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cost view that serves search queries and return the stored table."""
    return publishing.publish_cost_view(
        Warehouse.scratch(spark), *read_costing_inputs(spark, data_dir)
    )


def variance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart comparing product cost with budget and prior year, and return the stored table."""
    return publishing.publish_mart(
        Warehouse.scratch(spark), *read_costing_inputs(spark, data_dir)
    ).select(*mart.MART_COLUMNS)


def reconcile_cost_layers(
    spark: SparkSession, data_dir: str, view_as_of: datetime = LAST_PUBLISHED
) -> DataFrame:
    """Find the months in which the current mart differs from the cost view published at ``view_as_of``."""
    history, masters = read_costing_inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: publishing.publish_mart(warehouse, history, masters),
            lambda: publishing.publish_cost_view(
                warehouse, history.loaded_before(view_as_of), masters
            ),
        ],
    )
    return publishing.reconcile(warehouse)


def refresh_mart_late_rows(
    spark: SparkSession, data_dir: str, mart_as_of: datetime = LAST_PUBLISHED
) -> DataFrame:
    """Refresh the mart published at ``mart_as_of`` with late-arriving data and return the restated rows."""
    history, masters = read_costing_inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publishing.publish_mart(warehouse, history.loaded_before(mart_as_of), masters)
    return publishing.refresh_mart(
        warehouse, history, history.loaded_since(mart_as_of), masters
    )
