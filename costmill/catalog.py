"""The search catalog: supported metrics, dimensions, comparisons and limits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

# Cost view column for each dimension. Searches group by name, so codes that share a name are merged.
DIMENSIONS = {
    "factory": "factory_name",
    "product": "product_name",
    "customer": "customer_name",
    "month": "target_month",
}
# Lookback in months for each comparison.
COMPARISONS = {"prev_year": 12, "prev_month": 1}
ORDER_COLUMNS = ("value", "diff", "rate")

MAX_GROUP_BY = 2
MAX_ROWS = 200
MAX_RANKING = 50
MAX_MONTHS = 36


@dataclass(frozen=True)
class Metric:
    """A metric defined as the sum of ``amount``, optionally divided by the sum of ``per``.

    Both are SQL expressions that add and subtract cost view measures, so a rate is always a ratio
    of sums, never a mean of row-level rates. ``worse`` is the unfavorable direction, "up" or "down",
    if any. A plain sum has the data type ``kind``; a ratio is a double.
    """

    id: str
    amount: str
    per: str | None = None
    worse: str | None = "up"
    dimensions: tuple[str, ...] = tuple(DIMENSIONS)
    comparisons: tuple[str, ...] = tuple(COMPARISONS)
    kind: str = "decimal(28,2)"


Catalog = Mapping[str, Metric]


def extend_catalog(catalog: Catalog, *metrics: Metric) -> Catalog:
    """Return a read-only copy of ``catalog`` with ``metrics`` added, for use in any search."""
    return MappingProxyType({**catalog, **{metric.id: metric for metric in metrics}})


CATALOG = extend_catalog(
    {},
    Metric("total_cost", "total_cost"),
    Metric("direct_material_cost", "direct_material_cost"),
    Metric("indirect_cost", "indirect_cost"),
    Metric("budget_cost", "budget_cost", worse=None),
    Metric("cost_budget_variance", "total_cost - budget_cost"),
    Metric("cost_budget_variance_rate", "total_cost - budget_cost", per="budget_cost"),
    Metric("cost_per_kg", "total_cost", per="production_qty_kg"),
)
