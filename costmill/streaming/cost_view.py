"""Incremental maintenance of the cost view from streams of runs, postings, budgets and sales.

Cost shares are not additive: a new run changes other products' shares and can allocate costs posted
months ago. Received rows are therefore stored in two layouts: by lot, to reallocate the lots affected by a
micro-batch, and by month and factory, together with those shares, to recompute costs for the affected months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costmill.frames import add_columns, project, union_by_name
from costmill.model import (
    FACTORY_MONTH,
    History,
    Masters,
    filter_cost_budgets,
    filter_material_postings,
    filter_overhead_postings,
)
from costmill.operators.allocation import allocate_lot_costs, compute_product_costs
from costmill.operators.mart import build_cost_view
from costmill.skew import semi_join
from costmill.sources.scratch import checkpoint
from costmill.sources.warehouse import Warehouse
from costmill.streaming.runner import receive, sized_for, start


def start_cost_view_stream(
    warehouse: Warehouse,
    streams: History,
    masters: Masters,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``cost_view`` after each micro-batch to match the view over all received rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_table = sized_for(warehouse, batch_df, "received_by_month").table
        new_lot_rows = batch_df.filter(
            "source IN ('runs', 'material') AND lot_id IS NOT NULL"
        )
        lot_ids = checkpoint(new_lot_rows.select("lot_id").distinct())
        lot_history = semi_join(
            receive(get_table("received_by_lot"), new_lot_rows, batch_id),
            lot_ids,
            ["lot_id"],
        )
        shares = checkpoint(
            add_columns(
                allocate_lot_costs(
                    _filter_by_source(lot_history, "material"),
                    _filter_by_source(lot_history, "runs"),
                ),
                source="'shares'",
            )
        )

        new_rows = union_by_name(batch_df.filter("source != 'material'"), shares)
        stale_share_keys = add_columns(lot_ids, source="'shares'")
        affected_keys = checkpoint(new_rows.select(*FACTORY_MONTH).distinct())
        affected_rows = semi_join(
            receive(
                get_table("received_by_month"), new_rows, batch_id, stale_share_keys
            ),
            affected_keys,
            FACTORY_MONTH,
        )
        overhead = _filter_by_source(affected_rows, "overhead").withColumnRenamed(
            "target_month", "posting_month"
        )
        history = History(
            _filter_by_source(affected_rows, "runs"),
            overhead,
            _filter_by_source(affected_rows, "budgets"),
            _filter_by_source(affected_rows, "sales"),
        )
        costs = compute_product_costs(
            history, _filter_by_source(affected_rows, "shares")
        )
        get_table("cost_view").replace(affected_keys, build_cost_view(costs, masters))

    sources = {
        "runs": streams.runs,
        "material": filter_material_postings(streams.postings).select(
            "lot_id", "cost_item", "amount"
        ),
        "overhead": filter_overhead_postings(streams.postings).drop("lot_id"),
        "budgets": filter_cost_budgets(streams.budgets)
        .filter("factory_code IS NOT NULL")
        .drop("customer_code"),
        "sales": streams.sales,
    }
    tagged_streams = (
        add_columns(df.drop("memo", "loaded_at"), source=f"'{source}'")
        for source, df in sources.items()
    )
    return start(
        warehouse,
        "cost_view",
        union_by_name(*tagged_streams),
        process_batch,
        trigger_interval,
    )


def _filter_by_source(df: DataFrame, source: str) -> DataFrame:
    return project(df.filter(f"source = '{source}'"), "* EXCEPT (source)")
