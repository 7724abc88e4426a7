"""Cost bridges, cumulative totals, subtotals and statistics over product costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costmill.operators import cost_analysis, cost_statistics, mart
from costmill.operators.allocation import compute_product_costs
from costmill.plans.defaults import TODAY
from costmill.sources.tables import (
    read_costing_inputs,
    read_history,
    read_table,
    read_tables,
)
from costmill.sources.warehouse import Warehouse


def year_on_year_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each factory's year-on-year cost change by new, discontinued and continuing products."""
    return cost_analysis.year_on_year_bridge(_load_product_costs(spark, data_dir))


def material_price_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's year-on-year change in material cost into volume and unit-cost effects."""
    return cost_analysis.price_volume_split(_load_product_costs(spark, data_dir))


def fiscal_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fiscal year-to-date cost, budget and variance for each product."""
    return cost_analysis.year_to_date(_load_product_costs(spark, data_dir))


def persistent_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were over budget for at least three consecutive months."""
    return cost_analysis.overrun_streaks(
        mart.ranked_variances(_load_product_costs(spark, data_dir))
    )


def fiscal_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard totals by fiscal year, half-year and factory, recomputing rates at every level."""
    return cost_analysis.dashboard_totals(_load_product_costs(spark, data_dir))


def customer_sales_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's monthly sales and profit with its sales budget."""
    history, masters = read_costing_inputs(spark, data_dir)
    costs = mart.with_names(compute_product_costs(history), masters)
    return cost_analysis.sales_against_budget(costs, history.budgets, masters.customers)


def variance_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the variance rate, for tuning alert thresholds."""
    return cost_statistics.variance_rate_percentiles(
        mart.with_budget_variance(_load_product_costs(spark, data_dir))
    )


def approx_distinct_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lot and product counts per fiscal year from stored monthly sketches."""
    sketches = cost_statistics.lot_sketches(
        read_table(spark, data_dir, "production_runs")
    )
    return cost_statistics.yearly_distinct_lots(
        Warehouse.scratch(spark).table("lot_sketches").publish(sketches)
    )


def overhead_rate_fit(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Fit each factory's fixed and hourly overhead to assess whether allocating by hours is justified."""
    return cost_statistics.fit_overhead_rates(
        *read_tables(spark, data_dir, "cost_postings", "production_runs"), today
    )


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a product's cost per kg is an outlier relative to its own history."""
    return cost_statistics.unit_cost_outliers(_load_product_costs(spark, data_dir))


def _load_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_product_costs(read_history(spark, data_dir))
