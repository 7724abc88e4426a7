"""Tests that streaming results match batch results despite out-of-order data and micro-batch replay."""

import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from costmill.operators.mart import variance_mart
from costmill.plans.sql import build_statement
from costmill.sources.schemas import HISTORY_MONTH_COLUMNS
from costmill.sources.scratch import checkpoint
from costmill.sources.tables import (
    read_costing_inputs,
    read_masters,
    read_table,
    stream_history,
    stream_table,
)
from costmill.streaming import commentary, cost_view, ledger, search_activity
from tests import worked_example
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    EARLY_LOAD_TIME,
    LATE_LOAD_TIME,
    arrow_table,
    budget,
    month,
    posting,
    log_record,
    run,
    table,
    collect_tuples,
)


def write_stream_batch(source_dir: Path, table_name: str, batch) -> None:
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def fail_before_batch_commit():
    """Patch foreachBatch to fail after a micro-batch is written but before it is committed, so Spark replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def write_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped for the test")

        return original_foreach_batch(writer, write_then_fail)

    return patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.fixture
def replay(data_dir, tmp_path):
    """Stream tables in two randomly split batches, failing and restarting the query during the second."""

    def stream_with_restart(table_names, start_query):
        tables = {
            name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names
        }
        batch_assignments = {
            name: random.Random(8).choices([0, 1], [4, 1], k=source.num_rows)
            for name, source in tables.items()
        }
        for batch_index in (0, 1):
            for name, source in tables.items():
                write_stream_batch(
                    tmp_path,
                    name,
                    source.filter(
                        [
                            assigned == batch_index
                            for assigned in batch_assignments[name]
                        ]
                    ),
                )
            if batch_index:
                with fail_before_batch_commit(), pytest.raises(
                    StreamingQueryException, match="stopped for the test"
                ):
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return stream_with_restart


@pytest.fixture
def stream(spark, tmp_path):
    return lambda name: stream_table(spark, str(tmp_path), name)


def test_cost_totals(warehouse, data_dir, replay, stream):
    replay(
        ["cost_postings"],
        lambda: ledger.start_cost_totals_stream(warehouse, stream("cost_postings")),
    )
    assert_tables_equal(
        warehouse.table("cost_totals").read(),
        run_sql(data_dir, build_statement("stream_cost_totals")),
    )


def test_lot_matches(warehouse, data_dir, replay, stream):
    table_names = ["cost_postings", "production_runs"]
    replay(
        table_names,
        lambda: ledger.start_lot_matches_stream(warehouse, *map(stream, table_names)),
    )
    assert_tables_equal(
        warehouse.table("lot_matches").read(),
        run_sql(data_dir, build_statement("stream_lot_matching")),
    )


def test_budget_breaches(spark, warehouse, data_dir, replay, stream):
    budgets_df = read_table(spark, data_dir, "budget_lines")
    replay(
        ["cost_postings"],
        lambda: ledger.start_budget_breaches_stream(
            warehouse, stream("cost_postings"), budgets_df
        ),
    )
    assert_tables_equal(
        warehouse.table("budget_breaches").read(),
        run_sql(data_dir, build_statement("stream_budget_breaches")),
    )


def test_confirmations(warehouse, data_dir, replay, stream):
    replay(
        ["search_log"],
        lambda: search_activity.start_confirmations_stream(
            warehouse, stream("search_log")
        ),
    )
    assert_tables_equal(
        warehouse.table("search_confirmations").read(),
        run_sql(data_dir, build_statement("stream_search_confirmations")),
    )


def test_sessions(warehouse, data_dir, replay, stream):
    replay(
        ["search_log"],
        lambda: search_activity.start_sessions_stream(warehouse, stream("search_log")),
    )
    sessions_df = warehouse.table("search_sessions").read().drop("week")
    assert_tables_equal(
        sessions_df, run_sql(data_dir, build_statement("stream_search_sessions"))
    )


def test_commentary_checks(spark, warehouse, data_dir, replay, stream):
    mart_df = checkpoint(variance_mart(*read_costing_inputs(spark, data_dir)))
    replay(
        ["report_comments"],
        lambda: commentary.start_commentary_checks_stream(
            warehouse, stream("report_comments"), mart_df
        ),
    )
    assert_tables_equal(
        warehouse.table("commentary_months").read(),
        run_sql(data_dir, build_statement("stream_commentary_checks")),
    )
    row_counts = [
        warehouse.table(name).read().count()
        for name in ("commentary_results", "misnamed_commentary")
    ]
    assert (
        all(row_counts)
        and sum(row_counts) == read_table(spark, data_dir, "report_comments").count()
    )


def test_cost_view(spark, warehouse, data_dir, replay, tmp_path):
    masters = read_masters(spark, data_dir)
    replay(
        HISTORY_MONTH_COLUMNS,
        lambda: cost_view.start_cost_view_stream(
            warehouse, stream_history(spark, str(tmp_path)), masters
        ),
    )
    assert_tables_equal(
        warehouse.table("cost_view").read(),
        run_sql(data_dir, build_statement("cost_view")),
    )


def test_late_arriving_credit_retracts_budget_breach(
    spark, warehouse, stream, tmp_path
):
    budgets_df = table(spark, "budget_lines", [budget("2026-09", 100)])
    for amount, loaded_at, expected_breaches in (
        (150, LATE_LOAD_TIME, [(LATE_LOAD_TIME, 150)]),
        (-60, EARLY_LOAD_TIME, []),
    ):
        write_stream_batch(
            tmp_path,
            "cost_postings",
            arrow_table(
                "cost_postings", [posting("2026-09", "rent", amount, loaded=loaded_at)]
            ),
        )
        ledger.start_budget_breaches_stream(
            warehouse, stream("cost_postings"), budgets_df
        ).awaitTermination()
        assert (
            collect_tuples(
                warehouse.table("budget_breaches").read(),
                "breached_at",
                "spent_at_breach",
            )
            == expected_breaches
        )


def test_late_record_merges_two_sessions(warehouse, stream, tmp_path):
    def make_record(log_id: int, timestamp: str) -> dict:
        return log_record(
            log_id, "interpret", at=timestamp, user="someone@example.test"
        )

    initial_records = [
        make_record(1, "2026-09-30 23:30"),
        make_record(2, "2026-10-01 00:30"),
        make_record(3, "2026-10-01 01:00:00.000001"),
    ]
    for records, expected_sizes in (
        (initial_records, [1, 1, 1]),
        ([make_record(4, "2026-10-01 00:00"), initial_records[0]], [3, 1]),
    ):
        write_stream_batch(tmp_path, "search_log", arrow_table("search_log", records))
        search_activity.start_sessions_stream(
            warehouse, stream("search_log")
        ).awaitTermination()
        sessions = collect_tuples(
            warehouse.table("search_sessions").read(), "started_at", "interpretations"
        )
        assert [size for _, size in sessions] == expected_sizes


def test_late_record_extends_multi_week_session(warehouse, stream, tmp_path):
    def make_record(step: int) -> dict:
        return log_record(
            step,
            "interpret",
            at=str(EARLY_LOAD_TIME + step * timedelta(minutes=30)),
            user="shared@example.test",
        )

    for steps, expected_sizes in (
        ([-9, *range(1000), 1001], [1, 1000, 1]),
        ([1000], [1, 1002]),
    ):
        write_stream_batch(
            tmp_path,
            "search_log",
            arrow_table("search_log", list(map(make_record, steps))),
        )
        search_activity.start_sessions_stream(
            warehouse, stream("search_log")
        ).awaitTermination()
        sessions = collect_tuples(
            warehouse.table("search_sessions").read(), "started_at", "interpretations"
        )
        assert [size for _, size in sessions] == expected_sizes


def test_small_late_batches_read_and_write_only_affected_partitions(
    spark, warehouse, tmp_path
):
    def ingest_batches(*batches: list) -> dict[str, set[str]]:
        for name, rows in zip(HISTORY_MONTH_COLUMNS, batches):
            write_stream_batch(tmp_path, name, arrow_table(name, rows))
        streams = stream_history(spark, str(tmp_path))
        cost_view.start_cost_view_stream(
            warehouse, streams, worked_example.books(spark)[1]
        ).awaitTermination()
        return {
            name: set(warehouse.table(name).latest().folders) for name in table_names
        }

    table_names = ["received_by_lot", "received_by_month", "cost_view"]
    dirs_before = ingest_batches(
        worked_example.RUNS, worked_example.POSTINGS, worked_example.BUDGETS, []
    )
    affected_df = table(spark, "production_runs", [run("2025-09", "A", 0, 0, "L1")])
    for stored_table in map(warehouse.table, table_names):
        # Corrupt the files in unaffected partitions so that reading them fails the test.
        for path in set(stored_table.read().inputFiles()) - set(
            stored_table.read(stored_table.partitions_of(affected_df)).inputFiles()
        ):
            Path(path.removeprefix("file://")).write_text("spoilt")
    for _ in range(2):
        dirs_after = ingest_batches([], [posting("2026-10", "material", 1, "L1")])
    assert all(
        len(dirs_after[name])
        == len(dirs_before[name])
        == len(dirs_after[name] & dirs_before[name]) + 1
        > 1
        for name in table_names
    )
    assert collect_tuples(
        warehouse.table("cost_view").read([month("2025-09")]), "total_cost"
    ) == [(300_000,), (500_002,)]
