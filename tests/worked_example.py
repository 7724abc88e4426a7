"""Sample data for one factory in September 2025 and September 2026, small enough to verify by hand.

Product A's material cost is posted a month early, D is discontinued, and C has zero output and runs on a
machine without a budget. Machine MZ has a budget but no production runs. A and B are sold to the same customer.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from costmill.model import History, Masters
from costmill.sources.schemas import HISTORY_MONTH_COLUMNS, MASTER_TABLES
from tests.rows import (
    budget,
    history,
    masters,
    to_decimal,
    posting,
    run,
    sale,
    write_table,
)

RUNS = [
    run("2025-09", "A", 10, 100, "L1"),
    run("2025-09", "D", 10, 100, "L2"),
    run("2026-09", "A", 30, 300, "L3", defect=6),
    run("2026-09", "B", 10, 200, "L4"),
    run("2026-09", "C", 10, 0, "L5", machine="MB"),
]
POSTINGS = [
    posting("2025-09", "material", 400_000, "L1"),
    posting("2025-09", "material", 200_000, "L2"),
    posting("2026-08", "material", 600_000, "L3"),
    posting("2026-09", "material", 150_000, "L4"),
    posting("2026-09", "material", 22_500, "L5"),
    posting("2025-09", "labor", 200_000),
    posting("2026-09", "power", 300_000),
    posting("2026-09", "rent", 200_000),
]
BUDGETS = [
    budget("2025-09", 1_000_000),
    budget("2026-09", 1_100_000),
    budget("2026-09", 300_000, machine="MZ"),
    budget("2026-09", 1_500_000, machine=None, factory=None, customer="C1"),
]
SALES = [
    sale("2026-09", "A", 1_100_000),
    sale("2026-09", "A", -100_000),
    sale("2026-09", "B", 200_000),
]
FACTORIES = [("F1", "East")]
PRODUCTS = [
    ("A", "Alpha", "C1", to_decimal(10)),
    ("B", "Beta", "C1", to_decimal(25)),
    ("D", "Delta", None, None),
]
# The staff member's name is synthetic.
CUSTOMERS = [("C1", "Client", "Tesuto Taro")]


def books(spark: SparkSession) -> tuple[History, Masters]:
    return history(spark, RUNS, POSTINGS, BUDGETS, SALES), masters(
        spark, FACTORIES, PRODUCTS, CUSTOMERS
    )


def write_input_tables(data_dir: Path) -> list[str]:
    """Write the sample data as input tables and return their names."""
    table_rows = RUNS, POSTINGS, BUDGETS, SALES, FACTORIES, PRODUCTS, CUSTOMERS
    rows_by_table = dict(zip([*HISTORY_MONTH_COLUMNS, *MASTER_TABLES], table_rows))
    for name, rows in rows_by_table.items():
        write_table(data_dir, name, rows)
    return list(rows_by_table)
