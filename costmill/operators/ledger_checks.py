"""Reconciliation and data quality checks on the history tables: unallocated amounts and suspicious rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.functions.decimals import KG, total, yen
from costmill.functions.sql import first_matching_label, is_in, literal, named_struct
from costmill.model import (
    MATERIAL,
    OVERHEAD_ITEMS,
    History,
    Masters,
    filter_material_postings,
)
from costmill.operators.allocation import (
    build_budget_pools,
    build_material_pools,
    build_overhead_pools,
    compute_product_costs,
)
from costmill.skew import lookup

# The product cost column that each cost category is allocated to.
ALLOCATED_INTO = {
    "material": "direct_material_cost",
    "overhead": "indirect_cost",
    "other": "0",
    "budget": "budget_cost",
}


def allocation_balance(history: History) -> DataFrame:
    """Reconcile each cost category's source total against its allocated, unallocated and rounding amounts."""
    other_postings = history.postings.filter(
        f"{is_in('cost_item', (MATERIAL, *OVERHEAD_ITEMS))} IS NOT TRUE"
    )
    amounts = union_by_name(
        project(
            build_material_pools(history.postings, history.runs),
            "pool",
            kind="'material'",
            stuck="takers = 0",
        ),
        project(
            build_overhead_pools(history.postings, history.runs),
            "pool",
            kind="'overhead'",
            stuck="pool_weight = 0",
        ),
        project(
            build_budget_pools(history.budgets, history.runs),
            "pool",
            kind="'budget'",
            stuck="pool_weight = 0",
        ),
        project(other_postings, pool="amount", kind="'other'", stuck="true"),
        project(
            compute_product_costs(history),
            "direct_material_cost",
            "indirect_cost",
            "budget_cost",
        ),
    )
    category_totals = (
        named_struct(
            kind=literal(kind),
            source_total=total(f"if(kind = '{kind}', pool, NULL)"),
            allocated=total(target),
            unallocated=total(f"if(kind = '{kind}' AND stuck, pool, NULL)"),
        )
        for kind, target in ALLOCATED_INTO.items()
    )
    balance = project(amounts, kinds=f"array({', '.join(category_totals)})").selectExpr(
        "inline(kinds)"
    )
    return add_columns(balance, rounding=yen("source_total - allocated - unallocated"))


def unallocated_pools(history: History) -> DataFrame:
    """Return the pools not allocated to any product: overhead of idle factories and budgets of idle machines."""
    pools = union_by_name(
        add_columns(
            build_overhead_pools(history.postings, history.runs), kind="'overhead'"
        ),
        add_columns(build_budget_pools(history.budgets, history.runs), kind="'budget'"),
    )
    return project(
        pools.filter("lines > 0 AND pool_weight = 0"),
        "kind",
        "target_month AS month",
        "factory_code",
        "machine_code",
        reason="if(takers = 0, 'no_runs', 'no_hours')",
        amount="pool",
    )


def find_unmatched_lots(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """Find lots with material cost but no production, or with production but no material cost."""
    lot_records = union_by_name(
        project(
            filter_material_postings(postings),
            "lot_id",
            "factory_code",
            "amount",
            month="posting_month",
            posted="true",
        ),
        project(
            runs,
            "lot_id",
            "factory_code",
            "qty_kg",
            month="target_month",
            posted="false",
        ),
    )
    return aggregate_by(
        lot_records.filter("lot_id IS NOT NULL"),
        ["lot_id"],
        problem=first_matching_label(
            {"no_runs": "every(posted)", "no_cost": "NOT any(posted)"}
        ),
        factory_code="min(factory_code)",
        first_month="min(month)",
        last_month="max(month)",
        row_count="count(*)",
        amount=f"if(every(posted), {total('amount')}, NULL)",
        qty_kg=f"if(every(posted), NULL, {total('qty_kg', KG)})",
    ).filter("problem IS NOT NULL")


def material_timing_gap(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare posted material cost with the cost of lots entering production, per factory and month.

    A positive running balance means material was posted ahead of production.
    """
    posted = aggregate_by(
        filter_material_postings(postings),
        ["lot_id", "factory_code", "posting_month"],
        amount="sum(amount)",
    )
    matched = lookup(
        posted,
        aggregate_by(runs, ["lot_id"], start_month="min(target_month)"),
        ["lot_id"],
        "inner",
    )
    monthly_totals = aggregate_by(
        matched.unpivot(
            ["factory_code", "amount"],
            ["posting_month", "start_month"],
            "event",
            "month",
        ),
        ["factory_code", "month"],
        posted_amount=total("if(event = 'posting_month', amount, NULL)"),
        started_amount=total("if(event = 'start_month', amount, NULL)"),
    )
    return add_columns(
        monthly_totals,
        balance=yen(
            f"sum(posted_amount - started_amount) {over(['factory_code'], 'month')}"
        ),
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Find duplicate ledger lines with the same non-zero amount and compute the excess cost they add."""
    return aggregate_by(
        postings.filter("amount != 0"),
        ["posting_month", "factory_code", "cost_item", "lot_id", "amount"],
        copies="count(*)",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
        excess_amount=yen("amount * (count(*) - 1)"),
    ).filter("copies > 1")


def find_unknown_codes(history: History, masters: Masters) -> DataFrame:
    """Find codes that are missing or unnamed in their master table, and count the rows that reference them."""

    def extract_codes(table: str, df: DataFrame, *dims: str) -> DataFrame:
        pairs = ", ".join(
            named_struct(dim=literal(dim), code=f"{dim}_code") for dim in dims
        )
        return project(df, f"inline(array({pairs}))", source_table=literal(table))

    referenced_codes = union_by_name(
        extract_codes("production_runs", history.runs, "factory", "product"),
        extract_codes("cost_postings", history.postings, "factory"),
        extract_codes("budget_lines", history.budgets, "factory", "customer"),
        extract_codes("product_sales", history.sales, "factory", "product"),
        extract_codes("product_master", masters.products, "customer"),
    )
    group_keys = ["source_table", "dim", "code"]
    counts = aggregate_by(
        referenced_codes.filter("code IS NOT NULL"), group_keys, uses="count(*)"
    )
    unknown_codes = counts.join(
        add_columns(masters.entries(), listed="true"), ["dim", "code"], "left"
    ).filter("name IS NULL")
    return project(
        unknown_codes,
        *group_keys,
        problem="if(listed, 'unnamed', 'missing')",
        row_count="uses",
    )
