"""Product cost analysis over time: bridges, running totals, overrun streaks and subtotals.

``costs`` always has one row per month, factory and product, as in the cost view or the mart.
Windows are partitioned by factory and product, so each partition has at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from costmill.frames import (
    aggregate,
    add_columns,
    over,
    project,
    union_by_name,
    aggregate_by,
)
from costmill.functions.decimals import KG, ratio, rounded_quotient, total, yen
from costmill.functions.fiscal import fiscal_half, fiscal_year, month_number
from costmill.model import (
    FACTORY_MONTH,
    OVER_BUDGET,
    PRODUCT_MONTH,
    filter_sales_budgets,
)
from costmill.operators.mart import RANK, VARIANCE, with_prior_year_values
from costmill.sources.scratch import checkpoint

_PRODUCT_KEYS = ["factory_code", "product_code"]


def year_on_year_bridge(costs: DataFrame) -> DataFrame:
    """Break down each factory's year-on-year cost change by new, dropped and continuing products."""
    both_years = costs.selectExpr(
        *_PRODUCT_KEYS,
        "stack(2, target_month, total_cost, NULL, add_months(target_month, 12), NULL, total_cost)"
        " AS (target_month, later, earlier)",
    )
    bridge = aggregate_by(
        aggregate_by(
            both_years, PRODUCT_MONTH, later="max(later)", earlier="max(earlier)"
        ),
        FACTORY_MONTH,
        prior_total_cost=total("earlier"),
        new_products="count_if(earlier IS NULL)",
        new_cost=total("if(earlier IS NULL, later, 0)"),
        dropped_products="count_if(later IS NULL)",
        dropped_cost=total("if(later IS NULL, earlier, 0)"),
        continuing_change=total("later - earlier"),
        total_cost=total("later"),
        products="count(later)",
    ).transform(checkpoint)
    months_with_actuals = bridge.filter("products > 0")
    first_comparable_month = months_with_actuals.selectExpr(
        "add_months(min(target_month), 12)"
    ).scalar()
    latest_month = months_with_actuals.selectExpr("max(target_month)").scalar()
    return bridge.filter(
        bridge.target_month.between(first_comparable_month, latest_month)
    ).drop("products")


def price_volume_split(costs: DataFrame) -> DataFrame:
    """Split the year-on-year material cost change into volume and unit cost effects.

    The volume effect is valued at the prior-year unit cost; the unit cost effect is the residual.
    """
    with_prior_year = with_prior_year_values(
        costs, earlier_cost="direct_material_cost", earlier_kg="production_qty_kg"
    )
    qty_change_kg = f"cast(production_qty_kg - earlier_kg AS {KG})"
    changes = project(
        with_prior_year.filter("production_qty_kg > 0 AND earlier_kg > 0"),
        *PRODUCT_MONTH,
        material_change=yen("direct_material_cost - earlier_cost"),
        qty_change_kg=qty_change_kg,
        volume_effect=rounded_quotient(
            f"{qty_change_kg} * earlier_cost", "earlier_kg", 2
        ),
    )
    return add_columns(changes, unit_cost_effect=yen("material_change - volume_effect"))


def year_to_date(costs: DataFrame) -> DataFrame:
    """Compute each product's fiscal year-to-date cost, budget and variance."""
    ytd_window = over([*_PRODUCT_KEYS, "fiscal_year"], "target_month")
    ytd_totals = project(
        add_columns(costs, fiscal_year=fiscal_year("target_month")),
        *PRODUCT_MONTH,
        "fiscal_year",
        ytd_total_cost=yen(f"sum(total_cost) {ytd_window}"),
        ytd_budget_cost=yen(f"sum(budget_cost) {ytd_window}"),
    )
    variance = "ytd_total_cost - ytd_budget_cost"
    return add_columns(
        ytd_totals,
        ytd_variance=yen(variance),
        ytd_variance_rate=ratio(variance, "ytd_budget_cost"),
    )


def overrun_streaks(mart: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in which a product was over budget."""
    overruns = add_columns(
        mart.filter(f"cost_budget_status = '{OVER_BUDGET}'"),
        streak=f"{month_number('target_month')} - row_number() {over(_PRODUCT_KEYS, 'target_month')}",
    )
    streaks = aggregate_by(
        overruns,
        [*_PRODUCT_KEYS, "streak"],
        start_month="min(target_month)",
        end_month="max(target_month)",
        months="int(count(*))",
        variance_amount=total(VARIANCE),
        worst_rank=f"min({RANK})",
    )
    return streaks.filter(f"months >= {min_months:d}").drop("streak")


def dashboard_totals(costs: DataFrame) -> DataFrame:
    """Compute fiscal-year totals with subtotals by half-year, factory and both. ``*`` marks a rolled-up dimension."""
    half_year_totals = aggregate_by(
        add_columns(
            costs,
            fiscal_year=fiscal_year("target_month"),
            half=fiscal_half("target_month"),
        ),
        ["fiscal_year", "half", *_PRODUCT_KEYS],
        cost="sum(total_cost)",
        budget="sum(budget_cost)",
        kg="sum(production_qty_kg)",
    )
    grouping_sets = [
        ["fiscal_year", *dims]
        for dims in (["half", "factory_code"], ["half"], ["factory_code"], [])
    ]
    totals = aggregate(
        half_year_totals.groupingSets(grouping_sets, *grouping_sets[0]),
        products="count(DISTINCT product_code)",
        cost=total("cost"),
        budget=total("budget"),
        kg=total("kg", KG),
    )
    return project(
        totals,
        level="concat('year', nvl2(half, '_half', ''), nvl2(factory_code, '_factory', ''))",
        fiscal_year="fiscal_year",
        half="coalesce(half, '*')",
        factory_code="coalesce(factory_code, '*')",
        products="products",
        total_cost="cost",
        budget_cost="budget",
        variance=yen("cost - budget"),
        variance_rate=ratio("cost - budget", "budget"),
        cost_per_kg=ratio("cost", "kg"),
    )


def sales_against_budget(
    costs: DataFrame, budgets: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each customer's monthly sales, cost, profit and attainment without double-counting the sales budget."""
    keys = ["target_month", "customer_code"]
    combined = union_by_name(
        project(costs, *keys, "sales_amount", "total_cost"),
        project(filter_sales_budgets(budgets), *keys, "amount"),
    )
    totals = aggregate_by(
        combined.filter("customer_code IS NOT NULL"),
        keys,
        sold=total("sales_amount"),
        cost=total("total_cost"),
        planned=total("amount"),
    )
    return project(
        totals.join(customers, "customer_code", "left"),
        *keys,
        customer_name="coalesce(customer_name, customer_code)",
        sales_amount="sold",
        total_cost="cost",
        profit=yen("sold - cost"),
        sales_budget="planned",
        attainment=ratio("sold", "planned"),
    )
