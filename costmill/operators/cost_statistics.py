"""Statistics for setting thresholds, validating the allocation basis and detecting posting errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from costmill.frames import aggregate, add_columns, project, aggregate_by
from costmill.functions.decimals import ratio
from costmill.functions.fiscal import fiscal_year
from costmill.functions.sketches import distinct_sketch, approx_quantiles
from costmill.functions.sql import literal
from costmill.model import FACTORY_MONTH, PRODUCT_MONTH
from costmill.operators.allocation import build_overhead_pools
from costmill.skew import lookup, exact_medians
from costmill.sources.scratch import checkpoint

_LEVEL = "nvl2(factory_code, 'factory', 'all') AS level"
_FACTORY_OR_ALL = "coalesce(factory_code, '*') AS factory_code"


def variance_rate_percentiles(mart: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the variance rate, per factory and overall (``*``)."""
    grouped_rates = mart.filter("cost_budget_variance_rate IS NOT NULL").rollup(
        "factory_code"
    )
    quantiles = aggregate(
        grouped_rates,
        row_count="count(*)",
        cuts=approx_quantiles("cost_budget_variance_rate", 0.5, 0.9, 0.99),
    )
    return project(
        quantiles,
        _LEVEL,
        _FACTORY_OR_ALL,
        "row_count",
        p50="cuts[0]",
        p90="cuts[1]",
        p99="cuts[2]",
    )


def lot_sketches(runs: DataFrame) -> DataFrame:
    """Count runs and build mergeable sketches of distinct lots and products per month and factory."""
    return aggregate_by(
        runs,
        FACTORY_MONTH,
        runs="count(*)",
        lots=distinct_sketch("lot_id"),
        products=distinct_sketch("product_code"),
    )


def yearly_distinct_lots(sketches: DataFrame) -> DataFrame:
    """Merge ``lot_sketches`` to estimate distinct lots and products per fiscal year, by factory and overall."""
    grouping_sets = [["fiscal_year", "factory_code"], ["fiscal_year"]]
    yearly_counts = aggregate(
        add_columns(sketches, fiscal_year=fiscal_year("target_month")).groupingSets(
            grouping_sets, *grouping_sets[0]
        ),
        runs="sum(runs)",
        lots="hll_sketch_estimate(hll_union_agg(lots))",
        products="hll_sketch_estimate(hll_union_agg(products))",
    )
    return project(
        yearly_counts,
        _LEVEL,
        "fiscal_year",
        _FACTORY_OR_ALL,
        "runs",
        "lots",
        "products",
    )


def fit_overhead_rates(
    postings: DataFrame, runs: DataFrame, today: date, min_months: int = 6
) -> DataFrame:
    """Fit a least-squares regression of monthly overhead on production hours per factory, using closed months."""
    closed_pools = build_overhead_pools(postings, runs).filter(
        f"target_month < {literal(today.replace(day=1))}"
    )
    fits = aggregate_by(
        project(
            closed_pools, "factory_code", x="double(pool_weight)", y="double(pool)"
        ),
        ["factory_code"],
        months="count(*)",
        fixed_cost="regr_intercept(y, x)",
        cost_per_hour="regr_slope(y, x)",
        r_squared="if(min(y) < max(y), regr_r2(y, x), NULL)",
        hours_vary="min(x) < max(x)",
    )
    return fits.filter(f"hours_vary AND months >= {min_months:d}").drop("hours_vary")


def unit_cost_outliers(
    costs: DataFrame, min_rows: int = 12, max_score: float = 6.0
) -> DataFrame:
    """Return rows whose cost per kg is more than ``max_score`` median absolute deviations from the product's median."""
    keys = ["product_code"]
    with_production = costs.filter("production_qty_kg > 0")
    unit_costs = checkpoint(
        project(
            with_production,
            *PRODUCT_MONTH,
            cost_per_kg=ratio("total_cost", "production_qty_kg"),
        )
    )
    medians = exact_medians(
        unit_costs, keys, "cost_per_kg", "median_cost_per_kg"
    ).filter(f"group_rows >= {min_rows:d}")
    unit_costs = lookup(unit_costs, medians.drop("group_rows"), keys, "inner")
    unit_costs = checkpoint(
        add_columns(unit_costs, deviation="abs(cost_per_kg - median_cost_per_kg)")
    )
    scored = project(
        lookup(
            unit_costs,
            exact_medians(unit_costs, keys, "deviation", "spread"),
            keys,
            "inner",
        ),
        *PRODUCT_MONTH,
        "cost_per_kg",
        "median_cost_per_kg",
        "spread",
        score="try_divide(cost_per_kg - median_cost_per_kg, spread)",
    )
    return scored.filter(f"abs(score) > {literal(max_score)}")
