"""Queries that detect unallocated amounts and suspicious records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costmill.operators import ledger_checks
from costmill.sources.tables import (
    read_costing_inputs,
    read_history,
    read_table,
    read_tables,
)


def allocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source totals against allocated amounts, known unallocated amounts and rounding differences."""
    return ledger_checks.allocation_balance(read_history(spark, data_dir))


def unallocated_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unallocated overhead of idle factories and budgets of idle machines."""
    return ledger_checks.unallocated_pools(read_history(spark, data_dir))


def unmatched_material_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots with cost but no production, or vice versa. Both cases distort product cost."""
    return ledger_checks.find_unmatched_lots(
        *read_tables(spark, data_dir, "cost_postings", "production_runs")
    )


def material_timing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare posted material cost with material consumed in production, with a running balance."""
    return ledger_checks.material_timing_gap(
        *read_tables(spark, data_dir, "cost_postings", "production_runs")
    )


def suspected_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger lines that are likely duplicates from repeated loads."""
    return ledger_checks.find_duplicate_postings(
        read_table(spark, data_dir, "cost_postings")
    )


def unknown_master_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced codes that do not resolve to a name in the master data."""
    return ledger_checks.find_unknown_codes(*read_costing_inputs(spark, data_dir))
