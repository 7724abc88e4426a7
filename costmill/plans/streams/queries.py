"""Each query streams its input tables into a new warehouse, stops, and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costmill.operators.mart import mart_figures
from costmill.sources.tables import read_costing_inputs, read_table, stream_table
from costmill.sources.warehouse import Warehouse
from costmill.streaming import commentary, ledger, search_activity


def stream_cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional monthly cost totals per factory and cost item."""
    warehouse = Warehouse.scratch(spark)
    ledger.start_cost_totals_stream(
        warehouse, stream_table(spark, data_dir, "cost_postings")
    ).awaitTermination()
    return warehouse.table("cost_totals").read()


def stream_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match material postings to production runs by lot."""
    warehouse = Warehouse.scratch(spark)
    postings, runs = (
        stream_table(spark, data_dir, name)
        for name in ("cost_postings", "production_runs")
    )
    ledger.start_lot_matches_stream(warehouse, postings, runs).awaitTermination()
    return warehouse.table("lot_matches").read()


def stream_budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for factory-months whose posted cost exceeded their total budget."""
    warehouse = Warehouse.scratch(spark)
    postings = stream_table(spark, data_dir, "cost_postings")
    budgets = read_table(spark, data_dir, "budget_lines")
    ledger.start_budget_breaches_stream(warehouse, postings, budgets).awaitTermination()
    return warehouse.table("budget_breaches").read()


def stream_search_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each interpreted question as executed or abandoned."""
    warehouse = Warehouse.scratch(spark)
    search_activity.start_confirmations_stream(
        warehouse, stream_table(spark, data_dir, "search_log")
    ).awaitTermination()
    return warehouse.table("search_confirmations").read()


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the search log and count the attempts in each user session."""
    warehouse = Warehouse.scratch(spark)
    search_activity.start_sessions_stream(
        warehouse, stream_table(spark, data_dir, "search_log")
    ).awaitTermination()
    return warehouse.table("search_sessions").read().drop("week")


def stream_commentary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate commentary files and return pass and failure counts per month."""
    warehouse = Warehouse.scratch(spark)
    comments = stream_table(spark, data_dir, "report_comments")
    mart = mart_figures(*read_costing_inputs(spark, data_dir))
    commentary.start_commentary_checks_stream(
        warehouse, comments, mart
    ).awaitTermination()
    return warehouse.table("commentary_months").read()
