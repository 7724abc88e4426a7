"""Costing data model: history tables, master tables and shared constants."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from costmill.functions.sql import is_in, literal

FACTORY_MONTH = ["target_month", "factory_code"]
PRODUCT_MONTH = [*FACTORY_MONTH, "product_code"]
MACHINE_MONTH = [*FACTORY_MONTH, "machine_code"]

NAMED_DIMENSIONS = ("factory", "product", "customer")

# Ledger cost items: material is traced by lot, the other four are pooled as overhead.
MATERIAL = "material"
OVERHEAD_ITEMS = ("power", "labor", "depreciation", "rent")

OVER_BUDGET = "OVER_BUDGET"
WITHIN_BUDGET = "WITHIN_BUDGET"
NO_BUDGET = "NO_BUDGET"

# Number of worst-performing products per factory included in reports, alerts and exports.
WORST_PRODUCT_COUNT = 10


class History(NamedTuple):
    """Production runs, ledger postings, budget lines and sales."""

    runs: DataFrame
    postings: DataFrame
    budgets: DataFrame
    sales: DataFrame

    def loaded_before(self, cutoff: datetime) -> History:
        """Return a snapshot of the rows loaded before ``cutoff``."""
        return History(
            *(table.filter(f"loaded_at < {literal(cutoff)}") for table in self)
        )

    def loaded_since(self, cutoff: datetime) -> History:
        """Return the rows loaded at or after ``cutoff``."""
        return History(
            *(table.filter(f"loaded_at >= {literal(cutoff)}") for table in self)
        )


class Masters(NamedTuple):
    """Master tables with one row per factory, product and customer code."""

    factories: DataFrame
    products: DataFrame
    customers: DataFrame

    def entries(self) -> DataFrame:
        """Union the three master tables into rows of ``dim``, ``code`` and ``name``."""
        factories, products, customers = (
            master.selectExpr(
                f"'{dim}' AS dim", f"{dim}_code AS code", f"{dim}_name AS name"
            )
            for dim, master in zip(NAMED_DIMENSIONS, self)
        )
        return factories.union(products).union(customers)


def filter_material_postings(postings: DataFrame) -> DataFrame:
    """Return material postings, which are traced to products by lot."""
    return postings.filter(f"cost_item = '{MATERIAL}'")


def filter_overhead_postings(postings: DataFrame) -> DataFrame:
    """Return overhead postings. They are charged to the posting month, which is renamed to ``target_month``."""
    return postings.filter(is_in("cost_item", OVERHEAD_ITEMS)).withColumnRenamed(
        "posting_month", "target_month"
    )


def filter_cost_budgets(budgets: DataFrame) -> DataFrame:
    """Return the per-machine cost budget lines."""
    return budgets.filter("budget_kind = 'cost'")


def filter_sales_budgets(budgets: DataFrame) -> DataFrame:
    """Return the per-customer sales budget lines."""
    return budgets.filter("budget_kind = 'sales'")
