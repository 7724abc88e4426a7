"""Monthly report tables, alerts and the figures that commentary may cite."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from costmill.frames import add_columns, project, union_by_name, aggregate_by
from costmill.functions.decimals import (
    to_man_yen,
    percent,
    ratio,
    rounded_quotient,
    format_signed,
    total,
)
from costmill.functions.sql import all_matching_labels, first_matching_label, literal
from costmill.functions.text import initials
from costmill.model import (
    FACTORY_MONTH,
    NO_BUDGET,
    OVER_BUDGET,
    PRODUCT_MONTH,
    WORST_PRODUCT_COUNT,
)
from costmill.operators.mart import MART_COLUMNS, RANK, VARIANCE
from costmill.skew import lookup

# Placeholder product code for factory-level figures.
WHOLE_FACTORY = "*"
# Shown in place of the variance rate when there is no budget.
NO_BUDGET_TEXT = "予算なし"
# Format arguments: month, factory, product, variance, variance rate.
ALERT_MESSAGE = "【原価アラート】%s %s %s 予算差異 %s円（%s）"
# Format arguments: action, month, factory, product, old variance, new variance.
NOTICE_MESSAGE = "【原価アラート%s】%s %s %s 予算差異 %s円 → %s円"

# Figures that must be cited with an explicit sign.
SIGNED_FIGURES = ("variance_man", "variance_pct", "cost_yoy_man", "cost_yoy_pct")
# Decimal places for figures that do not use the default of one.
FIGURE_DECIMALS = {
    "productivity_vs_standard": 2,
    "rank": 0,
    "product_count": 0,
    "over_budget_count": 0,
    "no_budget_count": 0,
}
FIGURE_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds for budget overruns. The rate threshold does not apply to products without a budget."""

    worst: int = WORST_PRODUCT_COUNT
    min_amount: Decimal = Decimal(300_000)
    min_rate: Decimal = Decimal("0.10")

    @property
    def tests(self) -> dict[str, str]:
        """SQL predicates that a mart row must satisfy to trigger an alert.

        The rate check avoids division, so rows exactly at the threshold and rows without a budget both pass.
        """
        return {
            "amount": f"{VARIANCE} >= {self.min_amount}BD",
            "rank": f"{RANK} <= {self.worst:d}",
            "rate": f"({VARIANCE} - budget_cost * {self.min_rate}BD) * int(sign(budget_cost)) >= 0",
        }


def product_figures() -> dict[str, str]:
    """Return SQL expressions for a mart row's figures in display units, each rounded once from exact values."""
    return {
        **_budget_figures(),
        "direct_material_share_pct": percent("direct_material_cost", "total_cost"),
        "defect_rate_pct": percent("defect_kg", "production_qty_kg"),
        "productivity_vs_standard": rounded_quotient(
            "production_qty_kg", "standard_output_kg", 2
        ),
        "prior_year_cost_man": to_man_yen("prior_year_total_cost"),
        "cost_yoy_man": to_man_yen("cost_yoy_amount"),
        "cost_yoy_pct": percent("cost_yoy_amount", "prior_year_total_cost"),
        "rank": RANK,
    }


def factory_figures() -> dict[str, str]:
    """Return SQL expressions for the figures of a ``factory_sums`` row in display units."""
    counts = {
        name: name for name in ("product_count", "over_budget_count", "no_budget_count")
    }
    return {**counts, **_budget_figures()}


def factory_sums(mart: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate exact counts and sums by month, factory and any additional factory ``attributes``."""
    return aggregate_by(
        mart,
        [*FACTORY_MONTH, *attributes],
        product_count="count(*)",
        over_budget_count=f"count_if(cost_budget_status = '{OVER_BUDGET}')",
        no_budget_count=f"count_if(cost_budget_status = '{NO_BUDGET}')",
        **{name: total(name) for name in ("total_cost", "budget_cost", VARIANCE)},
    )


def factory_totals(mart: DataFrame) -> DataFrame:
    """Build the report's factory summary. The variance rate is computed from the sums, not from row-level rates."""
    return project(
        factory_sums(mart, "factory_name"),
        *FACTORY_MONTH,
        "factory_name",
        **factory_figures(),
    )


def worst_products(mart: DataFrame, max_rank: int = WORST_PRODUCT_COUNT) -> DataFrame:
    """Build the report table of each factory's worst products in display units, including ties."""
    figures = product_figures()
    return project(
        mart.filter(f"{RANK} <= {max_rank:d}"),
        *FACTORY_MONTH,
        "factory_name",
        f"{figures.pop('rank')} AS rank",
        "product_code",
        "product_name",
        "customer_name",
        "cost_budget_status",
        **figures,
        variance_pct_text=_variance_rate_text(),
    )


def fact_sheets(mart: DataFrame) -> DataFrame:
    """Return one row per product and per factory for each month, with a map of citable ``figures``."""

    def build_map_expr(figures: dict[str, str]) -> str:
        values = ", ".join(
            f"cast({value} AS {FIGURE_TYPE})" for value in figures.values()
        )
        return f"map_from_arrays({literal(figures.keys())}, array({values}))"

    return union_by_name(
        project(
            mart,
            *PRODUCT_MONTH,
            level="'product'",
            figures=build_map_expr(product_figures()),
        ),
        project(
            factory_sums(mart),
            *FACTORY_MONTH,
            product_code=literal(WHOLE_FACTORY),
            level="'factory'",
            figures=build_map_expr(factory_figures()),
        ),
    )


def build_facts(mart: DataFrame) -> DataFrame:
    """Explode ``fact_sheets`` into one row per figure, keeping null values."""
    return project(
        fact_sheets(mart),
        "level",
        *PRODUCT_MONTH,
        "explode(figures) AS (figure, value)",
    )


def build_alerts(mart: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return the mart rows that meet the rank, amount and rate thresholds, each with an alert message."""
    overruns = mart.filter(" AND ".join(thresholds.tests.values()))
    message = f"""format_string({literal(ALERT_MESSAGE)}, date_format(target_month, 'yyyy-MM'), factory_name,
                                product_name, {format_signed(VARIANCE)}, {_variance_rate_text()})"""
    columns = ["factory_name", "product_code", "product_name", "cost_budget_status"]
    return project(
        overruns,
        *FACTORY_MONTH,
        *columns,
        RANK,
        VARIANCE,
        "cost_budget_variance_rate",
        message=message,
    )


def alert_notices(
    alerts: DataFrame, mart: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build notices for previously raised ``alerts`` that no longer match the mart.

    The action is 'withdrawn' if the row now fails a threshold check, or 'corrected' if only the amount changed.
    ``reasons`` lists the failed checks; a row that is no longer in the mart fails all of them.
    """
    figures = {
        "variance_amount": VARIANCE,
        "variance_rate": "cost_budget_variance_rate",
        "rank": RANK,
    }
    old_figures = {f"old_{name}": source for name, source in figures.items()}
    joined = project(
        alerts, *PRODUCT_MONTH, "factory_name", "product_name", **old_figures
    ).join(
        mart.select(*PRODUCT_MONTH, "budget_cost", *figures.values()),
        PRODUCT_MONTH,
        "left",
    )
    joined = add_columns(
        joined,
        reasons=all_matching_labels(
            {name: f"({check}) IS NOT TRUE" for name, check in thresholds.tests.items()}
        ),
        **{f"new_{name}": source for name, source in figures.items()},
    )
    action = first_matching_label(
        {
            "withdrawn": "size(reasons) > 0",
            "corrected": "old_variance_amount != new_variance_amount",
        }
    )
    message = f"""format_string({literal(NOTICE_MESSAGE)}, if(action = 'withdrawn', '取り下げ', '訂正') || ' ' || action,
                                date_format(target_month, 'yyyy-MM'), factory_name, product_name,
                                {format_signed("old_variance_amount")},
                                {format_signed("coalesce(new_variance_amount, 0)")})"""
    comparison_columns = (
        f"{prefix}_{name}" for name in figures for prefix in ("old", "new")
    )
    stale_alerts = add_columns(joined, action=action).filter("action IS NOT NULL")
    return project(
        stale_alerts,
        *PRODUCT_MONTH,
        "action",
        "reasons",
        *comparison_columns,
        message=message,
    )


def build_export_rows(
    worst_rows: DataFrame, sums: DataFrame, customers: DataFrame
) -> DataFrame:
    """Prepare mart rows for external export, adding factory variance and masking staff names as initials."""
    variance_columns = {
        "factory_variance_amount": VARIANCE,
        "factory_variance_rate": ratio(VARIANCE, "budget_cost"),
    }
    staff = project(
        customers, "customer_code", sales_staff_initials=initials("sales_staff_name")
    )
    factories = project(sums, *FACTORY_MONTH, **variance_columns)
    enriched = lookup(worst_rows, factories, FACTORY_MONTH).join(
        staff, "customer_code", "left"
    )
    return project(enriched, *MART_COLUMNS, *variance_columns, "sales_staff_initials")


def build_close_summary(mart: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize totals, alert count and the worst product per month and factory."""
    worst_product = f"min(if({RANK} = 1, struct(product_code, product_name), NULL))"
    return aggregate_by(
        union_by_name(mart, project(alerts, *FACTORY_MONTH, alert="1")),
        FACTORY_MONTH,
        product_count="count(product_code)",
        total_cost=total("total_cost"),
        budget_cost=total("budget_cost"),
        variance_amount=total(VARIANCE),
        alert_count="count(alert)",
        worst_product_code=f"{worst_product}.product_code",
        worst_product_name=f"{worst_product}.product_name",
    )


def _variance_rate_text() -> str:
    return f"coalesce({format_signed(percent(VARIANCE, 'budget_cost'))} || '%', {literal(NO_BUDGET_TEXT)})"


def _budget_figures() -> dict[str, str]:
    return {
        "total_cost_man": to_man_yen("total_cost"),
        "budget_cost_man": to_man_yen("budget_cost"),
        "variance_man": to_man_yen(VARIANCE),
        "variance_pct": percent(VARIANCE, "budget_cost"),
    }
