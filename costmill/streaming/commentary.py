"""Streaming validation of commentary files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costmill.frames import union_by_name
from costmill.operators import claims
from costmill.operators.mart import in_months
from costmill.operators.reports import fact_sheets
from costmill.sources.scratch import checkpoint
from costmill.sources.warehouse import Warehouse
from costmill.streaming.runner import receive, start


def start_commentary_checks_stream(
    warehouse: Warehouse,
    comments: DataFrame,
    mart: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each file's result to ``commentary_results`` and updates ``commentary_months``.

    Files with invalid names go to ``misnamed_commentary`` instead. ``mart`` is a static DataFrame: its
    fact sheets are written at startup, and each micro-batch reads only the month partitions it needs.
    """
    sheets_table, results_table, totals_table = map(
        warehouse.table, ("fact_sheets", "commentary_results", "commentary_months")
    )
    sheets_table.overwrite(fact_sheets(mart))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receive(
            warehouse.table("misnamed_commentary"),
            batch_df.filter("target_month IS NULL"),
            batch_id,
        )
        documents = batch_df.filter("target_month IS NOT NULL")
        months = sheets_table.partitions_of(documents)
        sheets = sheets_table.read(months)
        results = claims.document_results(
            documents, claims.check_numbers(documents, sheets), sheets, ["written_at"]
        )
        counts = claims.monthly_results(
            receive(results_table, checkpoint(results), batch_id)
        )
        totals_table.overwrite(
            union_by_name(
                counts, totals_table.read().filter(f"NOT {in_months(months)}")
            )
            if totals_table.exists()
            else counts
        )

    return start(
        warehouse,
        "commentary_checks",
        claims.with_month(comments),
        process_batch,
        trigger_interval,
    )
