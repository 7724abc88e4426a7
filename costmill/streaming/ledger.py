"""Streaming jobs over the ledger. None uses a watermark, because late-arriving postings must always be counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costmill.operators import monitors
from costmill.operators.monitors import LEDGER_MONTH
from costmill.skew import semi_join
from costmill.sources.scratch import checkpoint
from costmill.sources.warehouse import Warehouse
from costmill.streaming.runner import maintain, receive, start


def start_cost_totals_stream(
    warehouse: Warehouse, postings: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the provisional totals in ``cost_totals``."""
    return maintain(
        warehouse,
        "cost_totals",
        monitors.cost_totals(postings),
        [*LEDGER_MONTH, "item"],
        trigger_interval,
    )


def start_lot_matches_stream(
    warehouse: Warehouse,
    postings: DataFrame,
    runs: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``lot_matches``. A lot's postings and runs may arrive in any order."""
    return maintain(
        warehouse,
        "lot_matches",
        monitors.lot_matches(postings, runs),
        ["lot_id"],
        trigger_interval,
    )


def start_budget_breaches_stream(
    warehouse: Warehouse,
    postings: DataFrame,
    budgets: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one warning per over-budget factory-month in ``budget_breaches``.

    ``budgets`` is a static DataFrame. An out-of-order posting can change or retract a warning,
    so the factory-months in each micro-batch are recomputed from their stored spending.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_spending = checkpoint(monitors.spending(batch_df))
        spending_history = semi_join(
            receive(warehouse.table("spending"), new_spending, batch_id),
            new_spending,
            LEDGER_MONTH,
        )
        breaches = monitors.budget_breaches(spending_history, budgets)
        warehouse.table("budget_breaches").replace(
            new_spending.select(*LEDGER_MONTH), breaches
        )

    return start(
        warehouse,
        "budget_breaches",
        postings.select(*LEDGER_MONTH, "loaded_at", "amount"),
        process_batch,
        trigger_interval,
    )
