"""Predefined searches: aggregates, breakdowns, comparisons, rankings and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costmill.catalog import CATALOG, MAX_RANKING, ORDER_COLUMNS, Metric, extend_catalog
from costmill.frames import project, union_by_name
from costmill.operators.mart import build_cost_view
from costmill.operators.periods import month_range
from costmill.plans.defaults import MAIN_CUSTOMER, MAIN_FACTORY, MAIN_PRODUCTS, TODAY
from costmill.sources.scratch import checkpoint
from costmill.sources.tables import read_history, read_masters

CUSTOM_METRICS = extend_catalog(
    {},
    Metric("material_share", "direct_material_cost", per="total_cost", worse=None),
    Metric("overhead_per_kg", "indirect_cost", per="production_qty_kg"),
    Metric("budget_after_material", "budget_cost - direct_material_cost", worse="down"),
)
