"""Allocate cost pools to products: material by lot, overhead and budget by production hours.

Each share is rounded once from its exact value, and remainders are not redistributed, so the
result does not depend on row order or partitioning. Pool totals are aggregated and joined back
instead of computed over a window, which would put a whole lot or factory into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from costmill.frames import add_columns, project, union_by_name, aggregate_by, update
from costmill.functions.decimals import (
    HOURS,
    KG,
    coalesce_zero,
    rounded_quotient,
    total,
    yen,
)
from costmill.model import (
    FACTORY_MONTH,
    MACHINE_MONTH,
    PRODUCT_MONTH,
    History,
    filter_cost_budgets,
    filter_material_postings,
    filter_overhead_postings,
)
from costmill.skew import lookup, summarize_with_lookup


def build_material_pools(postings: DataFrame, recipients: DataFrame) -> DataFrame:
    """Aggregate material cost and output per lot, across all posting months and factories."""
    return _build_pools(
        filter_material_postings(postings), recipients, ["lot_id"], "qty_kg", KG
    )


def build_overhead_pools(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate overhead and production hours per month and factory."""
    return _build_pools(
        filter_overhead_postings(postings), runs, FACTORY_MONTH, "hours", HOURS
    )


def build_budget_pools(budgets: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate cost budget and production hours per month, factory and machine."""
    return _build_pools(
        filter_cost_budgets(budgets), runs, MACHINE_MONTH, "hours", HOURS
    )


def allocate_lot_costs(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """Allocate each lot's material cost to the product-months that used it.

    Cost is prorated by output; a lot with zero output is split equally.
    """
    recipients = aggregate_by(
        runs.filter("lot_id IS NOT NULL"),
        ["lot_id", *PRODUCT_MONTH],
        qty_kg=total("qty_kg", KG),
    )
    share_expr = _prorate_pool(
        "if(pool_weight = 0, 1, qty_kg)", "if(pool_weight = 0, takers, pool_weight)"
    )
    # A lot's sole recipient gets the full cost, so null out the weight to avoid shuffling or dividing by it.
    pools = update(
        build_material_pools(postings, recipients),
        pool_weight="if(takers > 1, pool_weight, NULL)",
    )
    cost_expr = f"if(takers = 1, pool, {share_expr})"
    return project(
        lookup(recipients, pools, ["lot_id"]),
        "lot_id",
        *PRODUCT_MONTH,
        direct_material_cost=coalesce_zero(cost_expr),
    )


def allocate_material(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the material cost and lot count for every product-month with production."""
    allocations = union_by_name(
        allocate_lot_costs(postings, runs),
        project(runs.filter("lot_id IS NULL"), *PRODUCT_MONTH),
    )
    return aggregate_by(
        allocations,
        PRODUCT_MONTH,
        lot_count="count(lot_id)",
        direct_material_cost=total("direct_material_cost"),
    )


def allocate_overhead(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each product's share of its factory's monthly overhead, with the underlying hours and pool total."""
    product_hours = aggregate_by(runs, PRODUCT_MONTH, hours=total("hours", HOURS))
    with_pools = lookup(
        product_hours, build_overhead_pools(postings, runs), FACTORY_MONTH
    )
    return project(
        with_pools,
        *PRODUCT_MONTH,
        "hours",
        factory_hours="pool_weight",
        pool="pool",
        indirect_cost=_prorate_pool(),
    )


def allocate_budget(budgets: DataFrame, runs: DataFrame) -> DataFrame:
    """Allocate each machine's monthly budget to the products it made."""
    with_pools = _join_budget_pools(
        budgets, _aggregate_machine_runs(runs.filter("machine_code IS NOT NULL"))
    )
    return project(
        with_pools,
        *MACHINE_MONTH,
        "product_code",
        "hours",
        machine_budget="pool",
        budget_cost=_prorate_pool(),
    )


def compute_product_costs(
    history: History, lot_costs: DataFrame | None = None
) -> DataFrame:
    """Compute cost, budget, output and sales for every month, factory and product with production or sales.

    Filter the result, not the history: dropping runs first would change the other products'
    shares. Spark pushes a filter on the result as far down as is safe. Pass ``lot_costs`` to
    reuse a precomputed ``allocate_lot_costs`` result.
    """
    machine_totals = _aggregate_machine_runs(history.runs)
    with_budgets = _join_budget_pools(history.budgets, machine_totals)
    lot_costs = (
        allocate_lot_costs(history.postings, history.runs)
        if lot_costs is None
        else lot_costs
    )
    combined = union_by_name(
        project(
            with_budgets,
            *PRODUCT_MONTH,
            "hours",
            "qty_kg",
            "defect_kg",
            budget_cost=_prorate_pool(),
        ),
        project(lot_costs, *PRODUCT_MONTH, "direct_material_cost"),
        project(history.sales, *PRODUCT_MONTH, "amount"),
    )
    aggregates = {
        "direct_material_cost": total("direct_material_cost"),
        "budget_cost": total("budget_cost"),
        "production_qty_kg": total("qty_kg", KG),
        "defect_kg": total("defect_kg", KG),
        "hours": total("hours", HOURS),
        "sales_amount": total("amount"),
    }
    overhead = project(
        build_overhead_pools(history.postings, machine_totals),
        *FACTORY_MONTH,
        "pool",
        "pool_weight",
    )
    with_overhead = summarize_with_lookup(
        combined, PRODUCT_MONTH, overhead, FACTORY_MONTH, **aggregates
    )
    costs = project(
        with_overhead, *PRODUCT_MONTH, *aggregates, indirect_cost=_prorate_pool()
    )
    return add_columns(costs, total_cost=yen("direct_material_cost + indirect_cost"))


def _build_pools(
    cost_lines: DataFrame,
    recipients: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    weight_type: str,
) -> DataFrame:
    """Sum ``cost_lines`` amounts into ``pool`` and ``recipients`` weights into ``pool_weight`` for each key.

    Lines with a null key also form pools, but those have no recipients and stay unallocated.
    """
    valid_recipients = recipients.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    combined = union_by_name(
        project(cost_lines, *keys, "amount", line="1"),
        project(valid_recipients, *keys, weight_col, taker="1"),
    )
    return aggregate_by(
        combined,
        keys,
        pool=total("amount"),
        pool_weight=total(weight_col, weight_type),
        lines="count(line)",
        takers="count(taker)",
    )


def _aggregate_machine_runs(runs: DataFrame) -> DataFrame:
    """Sum hours, output and defects per machine and product in one scan shared by all downstream steps.

    Spark reuses a shuffle only when its consumers need the same rows and columns. The filters that joins
    would infer are therefore applied here, and the sums are packed into an array to prevent column pruning.
    """
    valid_runs = runs.filter("target_month IS NOT NULL AND factory_code IS NOT NULL")
    totals = aggregate_by(
        valid_runs,
        [*MACHINE_MONTH, "product_code"],
        sums="array(sum(hours), sum(qty_kg), sum(defect_kg))",
    )
    hours, qty_kg, defect_kg = (f"element_at(sums, {index})" for index in (1, 2, 3))
    return project(
        totals,
        "* EXCEPT (sums)",
        hours=coalesce_zero(hours, HOURS),
        qty_kg=qty_kg,
        defect_kg=defect_kg,
    )


def _join_budget_pools(budgets: DataFrame, machine_totals: DataFrame) -> DataFrame:
    """Join each machine's budget pool on a non-null key, so no filter is inferred. Runs without a machine get no budget."""
    join_keys = [*FACTORY_MONTH, "machine"]
    machine_key = "coalesce('=' || machine_code, '')"
    budget_lines = filter_cost_budgets(budgets).filter("machine_code IS NOT NULL")
    machine_totals = add_columns(machine_totals, machine=machine_key)
    return lookup(
        machine_totals,
        _build_pools(
            add_columns(budget_lines, machine=machine_key),
            machine_totals,
            join_keys,
            "hours",
            HOURS,
        ),
        join_keys,
    )


def _prorate_pool(weight: str = "hours", total_weight: str = "pool_weight") -> str:
    return coalesce_zero(rounded_quotient(f"pool * {weight}", total_weight, 2))
