"""Publish, incrementally refresh and reconcile the cost view and the variance mart."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from costmill.frames import project, union_by_name
from costmill.model import History, Masters, filter_sales_budgets
from costmill.operators import mart, restatement
from costmill.operators.allocation import compute_product_costs
from costmill.session import run_concurrently
from costmill.sources.schemas import HISTORY_MONTH_COLUMNS, MASTER_TABLES
from costmill.sources.scratch import checkpoint
from costmill.sources.store import StoredTable, distinct_dates
from costmill.sources.warehouse import Warehouse

# Commit marker for an import change log whose entries have all been published.
_PUBLISHED = "published"


class LayersDisagree(RuntimeError):
    """Raised when the stored cost view and mart differ in one or more months."""

    def __init__(self, months: list[str]):
        super().__init__(f"the cost view and the mart disagree in {', '.join(months)}")
        self.months = months


class _AffectedMonths(NamedTuple):
    """The months whose costs must be reallocated, and all months whose mart rows can change.

    ``rebuilt`` also includes months one year after a cost change, and months with a changed sales budget.
    """

    reallocated: list[str]
    rebuilt: list[str]


def publish_cost_view(
    warehouse: Warehouse, history: History, masters: Masters
) -> DataFrame:
    """Write the cost view partitioned by month, so that a search reads only the requested months."""
    return _write_layer(
        warehouse.table("cost_view"), mart.cost_view(history, masters)
    ).read()


def publish_mart(warehouse: Warehouse, history: History, masters: Masters) -> DataFrame:
    """Write the variance mart partitioned by month."""
    return _write_layer(
        warehouse.table("variance_mart"), mart.variance_mart(history, masters)
    ).read()


def refresh_mart(
    warehouse: Warehouse, history: History, new_history: History, masters: Masters
) -> DataFrame:
    """Incrementally refresh the stored mart from ``history``, of which ``new_history`` is the unprocessed part.

    Only months affected by the new rows are overwritten. Returns the restated rows.
    """
    table = warehouse.table("variance_mart")
    affected_months = _find_affected_months(history, new_history)
    old_mart = table.read(affected_months.rebuilt)
    if affected_months.rebuilt:
        costs = _merge_with_stored_costs(
            _reallocate_costs(history, affected_months), table.read(), affected_months
        )
        _write_layer(
            table,
            mart.build_mart(costs, history.budgets, masters, affected_months.rebuilt),
            affected_months.rebuilt,
        )
    return restatement.restated_rows(old_mart, table.read(affected_months.rebuilt))


def update_layers(warehouse: Warehouse) -> None:
    """Update both layers from the warehouse's history and masters, using a single cost allocation.

    Each layer records the source table versions it was built from. Only months affected by later
    imports are reallocated. A master data change updates the names on the stored costs of every
    month, but does not trigger reallocation.
    """
    view_table = warehouse.table("cost_view")
    mart_table = warehouse.table("variance_mart")
    versions = {
        name: warehouse.table(name).latest().version
        for name in (*HISTORY_MONTH_COLUMNS, *MASTER_TABLES)
    }
    published_versions = (
        mart_table.latest().mark
        if mart_table.latest().mark == view_table.latest().mark
        else None
    )
    if published_versions == versions:
        return

    history = warehouse.history()
    masters = warehouse.masters()
    change_logs = {name: warehouse.unpublished(name) for name in HISTORY_MONTH_COLUMNS}
    changed_tables = {
        name
        for name in versions
        if not published_versions or published_versions[name] != versions[name]
    }
    pending_tables = {
        name
        for name, table in change_logs.items()
        if table.exists() and table.latest().mark != _PUBLISHED
    }
    if not published_versions or changed_tables - pending_tables - set(MASTER_TABLES):
        publish_layers(
            warehouse,
            checkpoint(compute_product_costs(history)),
            history.budgets,
            masters,
            mark=versions,
        )
    elif changed_tables <= set(MASTER_TABLES):
        publish_layers(
            warehouse,
            _select_ranked_costs(mart_table.read()),
            history.budgets,
            masters,
            mark=versions,
        )
    else:
        affected_months = _find_affected_months(
            history, History(*(table.read() for table in change_logs.values()))
        )
        costs = _merge_with_stored_costs(
            checkpoint(_reallocate_costs(history, affected_months)),
            mart_table.read(),
            affected_months,
        )
        months = (
            (None, None) if changed_tables & set(MASTER_TABLES) else affected_months
        )
        publish_layers(
            warehouse, costs, history.budgets, masters, *months, mark=versions
        )
    for name in pending_tables:
        change_logs[name].overwrite(change_logs[name].read().limit(0), mark=_PUBLISHED)


def publish_layers(
    warehouse: Warehouse,
    costs: DataFrame,
    budgets: DataFrame,
    masters: Masters,
    view_months: list[str] | None = None,
    mart_months: list[str] | None = None,
    mark: dict | None = None,
) -> None:
    """Write both layers from the same product costs, overwriting the given months of each (default: all)."""

    def write_view() -> None:
        view_costs = (
            costs if view_months is None else costs.filter(mart.in_months(view_months))
        )
        _write_layer(
            warehouse.table("cost_view"),
            mart.build_cost_view(view_costs, masters),
            view_months,
            mark,
        )

    def write_mart() -> None:
        mart_df = mart.build_mart(costs, budgets, masters, mart_months)
        _write_layer(warehouse.table("variance_mart"), mart_df, mart_months, mark)

    run_concurrently(warehouse.spark, [write_view, write_mart])


def apply_masters(warehouse: Warehouse, budgets: DataFrame) -> DataFrame:
    """Rebuild both layers from their stored costs and the current masters, and return the changed mart rows."""
    table = warehouse.table("variance_mart")
    old_mart = table.read()
    publish_layers(
        warehouse,
        _select_ranked_costs(old_mart),
        budgets,
        warehouse.masters(),
        mark=table.latest().mark,
    )
    return restatement.renamed_rows(old_mart, table.read())


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Compare the two stored layers month by month."""
    return restatement.reconcile_layers(
        warehouse.table("variance_mart").read(), warehouse.table("cost_view").read()
    )


def assert_reconciled(warehouse: Warehouse) -> None:
    """Raise ``LayersDisagree`` unless every month reconciles."""
    months = distinct_dates(reconcile(warehouse).filter("NOT matches"), "target_month")
    if months:
        raise LayersDisagree(months)


def _write_layer(
    table: StoredTable,
    df: DataFrame,
    months: list[str] | None = None,
    mark: dict | None = None,
) -> StoredTable:
    """Write a layer without an extra shuffle, since its rows are already evenly distributed and at their widest."""
    table.overwrite(df, months, mark, shuffle=False)
    return table


def _find_affected_months(history: History, changes: History) -> _AffectedMonths:
    affected = restatement.affected_factory_months(history, changes)
    next_year_month = "if(cost_changed, add_months(target_month, 12), target_month)"
    months = union_by_name(
        project(
            affected,
            f"stack(2, target_month, true, {next_year_month}, false) AS (target_month, reallocate)",
        ),
        project(
            filter_sales_budgets(changes.budgets), "target_month", reallocate="false"
        ),
    )
    # Safe to collect: at most two rows per calendar month.
    rows = project(
        months.distinct(), "reallocate", month="string(target_month)"
    ).collect()
    return _AffectedMonths(
        sorted(row.month for row in rows if row.reallocate),
        sorted({row.month for row in rows}),
    )


def _reallocate_costs(history: History, affected_months: _AffectedMonths) -> DataFrame:
    return restatement.costs_in_months(
        history, mart.in_months(affected_months.reallocated)
    )


def _select_stored_costs(stored_mart: DataFrame) -> DataFrame:
    return project(stored_mart, *mart.COST_COLUMNS)


def _select_ranked_costs(stored_mart: DataFrame) -> DataFrame:
    return project(stored_mart, *mart.COST_COLUMNS, mart.RANK)


def _merge_with_stored_costs(
    reallocated_costs: DataFrame,
    stored_mart: DataFrame,
    affected_months: _AffectedMonths,
) -> DataFrame:
    """Union the reallocated costs with the stored costs of all other months."""
    return union_by_name(
        reallocated_costs,
        _select_stored_costs(
            stored_mart.filter(f"NOT {mart.in_months(affected_months.reallocated)}")
        ),
    )
