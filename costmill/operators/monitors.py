"""Monitoring metrics maintained by the streaming jobs. Each is defined once here, over all rows to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.functions.decimals import KG, ratio, total, yen
from costmill.functions.sql import first_matching_label, is_in
from costmill.model import (
    MATERIAL,
    OVERHEAD_ITEMS,
    filter_cost_budgets,
    filter_material_postings,
)
from costmill.operators.search_log import EXECUTE, INTERPRET
from costmill.skew import lookup, with_running_total

LEDGER_MONTH = ["posting_month", "factory_code"]
# Time allowed for a user to confirm a search, and the maximum inactivity gap within a session.
CONFIRMATION_TIMEOUT = "INTERVAL 30 MINUTES"
SESSION_GAP = "INTERVAL 30 MINUTES"


def cost_totals(postings: DataFrame) -> DataFrame:
    """Count and sum postings per month, factory and item. Postings loaded two or more calendar months later are late."""
    is_late = "date(loaded_at) >= add_months(posting_month, 2)"
    return aggregate_by(
        add_columns(
            postings,
            item=f"if({is_in('cost_item', (MATERIAL, *OVERHEAD_ITEMS))}, cost_item, 'other')",
        ),
        [*LEDGER_MONTH, "item"],
        postings="count(*)",
        amount=total("amount"),
        late_postings=f"count_if({is_late})",
        late_amount=total(f"if({is_late}, amount, NULL)"),
        last_loaded_at="max(loaded_at)",
    )


def lot_matches(postings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each lot's material cost, its output, and when it first had both a posting and a run.

    Aggregating the union of both inputs keeps one small state row per lot, whereas a stream-stream
    join would keep every posting and run in state indefinitely.
    """
    lot_records = union_by_name(
        project(
            filter_material_postings(postings),
            "lot_id",
            "amount",
            posted_at="loaded_at",
        ),
        project(runs, "lot_id", "qty_kg", run_at="loaded_at"),
    )
    is_matched = "count(posted_at) > 0 AND count(run_at) > 0"
    return aggregate_by(
        lot_records.filter("lot_id IS NOT NULL"),
        ["lot_id"],
        state=first_matching_label(
            {"matched": is_matched, "cost_only": "count(posted_at) > 0"}, "runs_only"
        ),
        postings="count(posted_at)",
        runs="count(run_at)",
        material_cost=total("amount"),
        qty_kg=total("qty_kg", KG),
        cost_per_kg=f"if({is_matched}, {ratio(total('amount'), total('qty_kg', KG))}, NULL)",
        matched_at=f"if({is_matched}, greatest(min(posted_at), min(run_at)), NULL)",
    )


def spending(postings: DataFrame) -> DataFrame:
    """Sum posting amounts per month, factory and load timestamp."""
    return aggregate_by(postings, [*LEDGER_MONTH, "loaded_at"], amount=total("amount"))


def budget_breaches(postings: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find factory-months whose cumulative spending ever exceeded a positive budget, with the first breach time."""
    budget_lines = filter_cost_budgets(budgets).withColumnRenamed(
        "target_month", "posting_month"
    )
    budget_totals = aggregate_by(
        budget_lines, LEDGER_MONTH, budget=total("amount")
    ).filter("budget > 0")
    running_totals = with_running_total(
        spending(postings), LEDGER_MONTH, "loaded_at", "amount", "spent"
    )
    breach_time = "if(spent > budget, loaded_at, NULL)"
    return aggregate_by(
        lookup(running_totals, budget_totals, LEDGER_MONTH, "inner"),
        [*LEDGER_MONTH, "budget"],
        breached_at=f"min({breach_time})",
        spent_at_breach=yen(f"min_by(spent, {breach_time})"),
        spent_final=total("amount"),
        still_over="sum(amount) > budget",
    ).filter("breached_at IS NOT NULL")


def classify_confirmations(log: DataFrame) -> DataFrame:
    """Classify each request as confirmed, executed outside the window, abandoned or orphaned (no interpretation)."""
    events = project(
        log.filter(is_in("stage", (INTERPRET, EXECUTE))),
        "log_id",
        "request_id",
        "stage",
        "ts",
    )
    first_interpretations = aggregate_by(
        events.filter(f"stage = '{INTERPRET}'"),
        ["request_id"],
        interpreted_at="min(ts)",
    )
    within_timeout = (
        f"ts BETWEEN interpreted_at AND interpreted_at + {CONFIRMATION_TIMEOUT}"
    )
    requests = aggregate_by(
        lookup(events.distinct(), first_interpretations, ["request_id"]),
        ["request_id", "interpreted_at"],
        confirmed_at=f"min(if(stage = '{EXECUTE}' AND {within_timeout}, ts, NULL))",
        executions=f"count_if(stage = '{EXECUTE}')",
    )
    outcomes = {
        "orphan": "interpreted_at IS NULL",
        "confirmed": "confirmed_at IS NOT NULL",
        "outside_window": "executions > 0",
    }
    outcome = f"{first_matching_label(outcomes, 'abandoned')} AS outcome"
    return project(
        requests, "request_id", outcome, "interpreted_at", "confirmed_at", "executions"
    )


def sessionize(log: DataFrame) -> DataFrame:
    """Split each ``user_email``'s records into sessions wherever inactivity exceeds ``SESSION_GAP``.

    Records are pre-aggregated into gap-sized time buckets, so no bucket spans two sessions. Each window
    partition then has one row per bucket, which bounds its size by the time range even for a busy shared account.
    """
    bucket_keys = ["user_email", "slot"]
    bucket_index = f"(ts - TIMESTAMP_NTZ '0001-01-01 00:00:00') div {SESSION_GAP}"
    events = project(
        log, "log_id", "request_id", "user_email", "stage", "ts", slot=bucket_index
    )
    user_window = over(["user_email"], "slot")
    buckets = aggregate_by(events, bucket_keys, opened="min(ts)", closed="max(ts)")
    buckets = add_columns(
        buckets, continues=f"opened <= lag(closed) {user_window} + {SESSION_GAP}"
    )
    session_starts = project(
        buckets,
        *bucket_keys,
        started_at=f"max(if(continues, NULL, opened)) {user_window}",
    )
    return aggregate_by(
        lookup(events.distinct(), session_starts, bucket_keys, "inner"),
        ["user_email", "started_at"],
        ended_at="max(ts)",
        requests="count(DISTINCT request_id)",
        interpretations=f"count_if(stage = '{INTERPRET}')",
        executions=f"count_if(stage = '{EXECUTE}')",
    )
