"""Build the two published layers: the cost view for searches and the variance mart for reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from costmill.frames import add_columns, over, project, aggregate_by
from costmill.functions.decimals import HOURS, KG, coalesce_zero, ratio, total, yen
from costmill.functions.fiscal import month_number
from costmill.functions.sql import first_matching_label, literal
from costmill.model import (
    FACTORY_MONTH,
    NAMED_DIMENSIONS,
    NO_BUDGET,
    OVER_BUDGET,
    PRODUCT_MONTH,
    WITHIN_BUDGET,
    History,
    Masters,
    filter_sales_budgets,
)
from costmill.operators.allocation import compute_product_costs
from costmill.skew import lookup, with_rank

VARIANCE = "cost_budget_variance_amount"
RANK = "cost_budget_variance_rank"

MEASURES = [
    "direct_material_cost",
    "indirect_cost",
    "total_cost",
    "budget_cost",
    "production_qty_kg",
]
VIEW_COLUMNS = [
    "target_month",
    "factory_code",
    "factory_name",
    "product_code",
    "product_name",
    "customer_code",
    "customer_name",
    *MEASURES,
]
MART_COLUMNS = [
    *VIEW_COLUMNS,
    VARIANCE,
    "cost_budget_variance_rate",
    "cost_budget_status",
    RANK,
    "prior_year_total_cost",
    "cost_yoy_amount",
    "cost_yoy_rate",
    "cost_per_production_kg",
    "defect_rate",
    "productivity_vs_standard_rate",
    "sales_amount",
    "profit",
    "customer_sales_budget",
]
# Stored alongside the rates so that reports can round from exact values instead of doubles.
RATE_INPUTS = ["hours", "defect_kg", "standard_output_kg"]
# Output columns of ``compute_product_costs``. The mart stores them all, so a rebuild need not rerun allocation.
COST_COLUMNS = [*PRODUCT_MONTH, *MEASURES, "hours", "defect_kg", "sales_amount"]

_FACTORY_PRODUCT = ["factory_code", "product_code"]
# Null-safe join keys for the same columns, so that rows with a missing code still match.
_PRODUCT_FACTORY_KEY_EXPRS = {
    f"{dim}_key": f"coalesce({dim}_code || '=', '')" for dim in ("product", "factory")
}


def cost_view(history: History, masters: Masters) -> DataFrame:
    """Build the cost view from history; see ``build_cost_view``."""
    return build_cost_view(compute_product_costs(history), masters)


def build_cost_view(costs: DataFrame, masters: Masters) -> DataFrame:
    """Return names and measures per month, factory and product. Measures are additive across all dimensions."""
    return project(with_names(costs, masters), *VIEW_COLUMNS)


def variance_mart(
    history: History,
    masters: Masters,
    months: Iterable[date | str] | None = None,
    worst: int | None = None,
) -> DataFrame:
    """Build the variance mart from history; see ``build_mart``."""
    return build_mart(
        compute_product_costs(history), history.budgets, masters, months, worst
    )


def build_mart(
    costs: DataFrame,
    budgets: DataFrame,
    masters: Masters,
    months: Iterable[date | str] | None = None,
    worst: int | None = None,
) -> DataFrame:
    """Compare product costs with budget and prior year, adding status, rank, production metrics and profit.

    ``months`` filters the result, reading only those months of ``costs`` and the same months
    a year earlier. ``worst`` keeps only the top N ranks, which is much cheaper than ranking all rows.
    If it is omitted and ``costs`` already has ``RANK`` from a stored mart, that rank is reused.
    """
    month_filter = "true"
    if months is not None:
        months = list(months)
        month_filter = in_months(months)
        costs = costs.filter(f"{month_filter} OR {in_months(months, -12)}")
    if worst is None:
        # Look up names and sales plans once per factory and product; the join reuses the window's partitioning.
        ranked = costs if RANK in costs.columns else _with_rank_only(costs)
        products = _with_sales_plans(
            with_names(ranked.select(*_FACTORY_PRODUCT).distinct(), masters), budgets
        )
        rows = with_prior_year(
            add_columns(ranked, **_PRODUCT_FACTORY_KEY_EXPRS).drop(*_FACTORY_PRODUCT),
            list(_PRODUCT_FACTORY_KEY_EXPRS),
        ).filter(month_filter)
        rows = _with_profit_and_sales_budget(
            rows.join(
                add_columns(products, **_PRODUCT_FACTORY_KEY_EXPRS),
                list(_PRODUCT_FACTORY_KEY_EXPRS),
                "left",
            )
        )
    else:
        rows = with_profit(
            with_names(
                _with_rank_only(with_prior_year(costs).filter(month_filter), worst),
                masters,
            ),
            budgets,
        )
    rows = with_production_rates(with_budget_variance(rows))
    rows = add_columns(
        rows, cost_per_production_kg=ratio("total_cost", "production_qty_kg")
    )
    return project(rows, *MART_COLUMNS, *RATE_INPUTS)


def mart_figures(history: History, masters: Masters) -> DataFrame:
    """Build the mart without names and profit, which commentary validation does not need."""
    standards = project(masters.products, "product_code", "standard_kg_per_hour")
    rows = with_prior_year(
        _with_rank_only(compute_product_costs(history)).join(
            standards, "product_code", "left"
        )
    )
    return with_budget_variance(with_production_rates(rows))


def ranked_variances(costs: DataFrame) -> DataFrame:
    """Compute only the mart's key, variance, status and rank columns."""
    return with_variance_rank(
        project(
            with_budget_variance(costs), *PRODUCT_MONTH, VARIANCE, "cost_budget_status"
        )
    )


def in_months(months: Iterable[date | str], shift: int = 0) -> str:
    """Build a ``target_month`` predicate for ``months``, offset by ``shift`` months. Supports predicate pushdown."""
    month_list = ", ".join(
        f"add_months({literal(str(month))}, {shift:d})" for month in months
    )
    return f"target_month IN ({month_list})" if month_list else "false"


def with_names(rows: DataFrame, masters: Masters) -> DataFrame:
    """Add dimension names and the product's customer and standard rate. Missing names fall back to the code."""
    factories = project(masters.factories, "factory_code", factory="factory_name")
    products = project(
        masters.products,
        "product_code",
        "customer_code",
        "standard_kg_per_hour",
        product="product_name",
    )
    customers = project(masters.customers, "customer_code", customer="customer_name")
    # Join customers to the product master first to avoid an extra shuffle of the much larger input.
    products = products.join(customers, "customer_code", "left")
    rows = rows.join(factories, "factory_code", "left").join(
        products, "product_code", "left"
    )
    names = {f"{dim}_name": f"coalesce({dim}, {dim}_code)" for dim in NAMED_DIMENSIONS}
    return add_columns(rows, **names).drop(*NAMED_DIMENSIONS)


def with_budget_variance(rows: DataFrame) -> DataFrame:
    """Add the variance amount, variance rate and budget status. With no budget, variance equals total cost."""
    statuses = {NO_BUDGET: "budget_cost = 0", OVER_BUDGET: "total_cost > budget_cost"}
    return add_columns(
        rows,
        cost_budget_variance_amount=yen("total_cost - budget_cost"),
        cost_budget_variance_rate=ratio("total_cost - budget_cost", "budget_cost"),
        cost_budget_status=first_matching_label(statuses, WITHIN_BUDGET),
    )


def with_variance_rank(rows: DataFrame, worst: int | None = None) -> DataFrame:
    """Rank products within their factory and month, largest variance first; ties share a rank."""
    if worst is None:
        return project(
            with_rank(rows, FACTORY_MONTH, VARIANCE, "_rank"),
            "* EXCEPT (_rank)",
            **{RANK: "int(_rank)"},
        )
    # Spark also applies this limit before the shuffle, so each task shuffles only its top rows for a large factory.
    return add_columns(
        rows, **{RANK: f"rank() {over(FACTORY_MONTH, f'{VARIANCE} DESC')}"}
    ).filter(f"{RANK} <= {worst:d}")


def _with_rank_only(costs: DataFrame, worst: int | None = None) -> DataFrame:
    """Add only the rank from ``with_variance_rank``, to avoid shuffling other derived columns."""
    return with_variance_rank(
        with_budget_variance(costs).select(*costs.columns, VARIANCE), worst
    ).drop(VARIANCE)


def with_prior_year_values(
    rows: DataFrame, product: Sequence[str] = _FACTORY_PRODUCT, /, **sources: str
) -> DataFrame:
    """For each ``name=source``, add the source value for the same factory and product twelve months earlier.

    The value is null if no such row exists. Each window partition has one row per month, so it stays
    small regardless of the product's volume.
    """
    prior_year_window = over(
        product, "_month", "RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    prior_year_exprs = {
        name: f"first({source}) {prior_year_window}" for name, source in sources.items()
    }
    return project(
        add_columns(rows, _month=month_number("target_month")),
        "* EXCEPT (_month)",
        **prior_year_exprs,
    )


def with_prior_year(
    rows: DataFrame, product: Sequence[str] = _FACTORY_PRODUCT
) -> DataFrame:
    """Add the prior-year cost (0 if missing) and the year-over-year change."""
    return project(
        with_prior_year_values(rows, product, earlier="total_cost"),
        "* EXCEPT (earlier)",
        prior_year_total_cost=coalesce_zero("earlier"),
        cost_yoy_amount=yen("total_cost - coalesce(earlier, 0)"),
        cost_yoy_rate=ratio("total_cost - earlier", "earlier"),
    )


def with_production_rates(rows: DataFrame) -> DataFrame:
    """Add the defect rate and the ratio of actual to standard output (above 1 exceeds the standard)."""
    standard_output = "cast(hours * standard_kg_per_hour AS decimal(32,5))"
    return add_columns(
        rows,
        standard_output_kg=standard_output,
        defect_rate=ratio("defect_kg", "production_qty_kg"),
        productivity_vs_standard_rate=ratio("production_qty_kg", standard_output),
    )


def with_profit(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add profit and the customer's sales budget, which repeats on each of its rows and must not be summed."""
    return _with_profit_and_sales_budget(_with_sales_plans(rows, budgets))


def _with_sales_plans(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add the customer's ``plans``, a map from month to sales budget. Its size is bounded by the number of months."""
    sales_budgets = filter_sales_budgets(budgets).filter("target_month IS NOT NULL")
    monthly_budgets = aggregate_by(
        sales_budgets, ["customer_code", "target_month"], planned="sum(amount)"
    )
    plans = aggregate_by(
        monthly_budgets,
        ["customer_code"],
        plans="map_from_entries(collect_list(struct(target_month, planned)))",
    )
    return lookup(rows, plans, ["customer_code"])


def _with_profit_and_sales_budget(rows: DataFrame) -> DataFrame:
    return project(
        rows,
        "* EXCEPT (plans)",
        profit=yen("sales_amount - total_cost"),
        customer_sales_budget=coalesce_zero("try_element_at(plans, target_month)"),
    )


def production_figures(runs: DataFrame, products: DataFrame) -> DataFrame:
    """Compute run count, hours, output, defect rate and productivity for each product-month with production."""
    totals = aggregate_by(
        runs,
        PRODUCT_MONTH,
        runs="count(*)",
        hours=total("hours", HOURS),
        production_qty_kg=total("qty_kg", KG),
        defect_kg=total("defect_kg", KG),
    )
    totals_with_rates = with_production_rates(
        totals.join(products, "product_code", "left")
    )
    return project(
        totals_with_rates,
        *totals.columns,
        "defect_rate",
        "productivity_vs_standard_rate",
    )
