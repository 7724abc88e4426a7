"""Streaming jobs over the search log.

An event can arrive days late and change an outcome or merge two sessions. The required event columns
are therefore stored, and each micro-batch recomputes only the affected requests or sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costmill.frames import add_columns, project, union_by_name
from costmill.functions.fiscal import week_start
from costmill.functions.text import lower_case
from costmill.operators import monitors
from costmill.operators.monitors import SESSION_GAP
from costmill.skew import semi_join, anti_join
from costmill.sources.scratch import checkpoint
from costmill.sources.store import StoredTable
from costmill.sources.warehouse import Warehouse
from costmill.streaming.runner import receive, start

_USER_WEEK = ["user_email", "week"]


def start_confirmations_stream(
    warehouse: Warehouse, search_log: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each request's outcome in ``search_confirmations``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_events = semi_join(
            receive(warehouse.table("request_events"), batch_df, batch_id),
            batch_df,
            ["request_id"],
        )
        warehouse.table("search_confirmations").replace(
            batch_df.select("request_id"),
            monitors.classify_confirmations(affected_events),
        )

    return start(
        warehouse,
        "search_confirmations",
        search_log.select("log_id", "request_id", "stage", "ts"),
        process_batch,
        trigger_interval,
    )


def start_sessions_stream(
    warehouse: Warehouse, search_log: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``search_sessions`` by start ``week``, merging sessions bridged by late events."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table = warehouse.table("session_events")
        sessions_table = warehouse.table("search_sessions")
        affected_events = receive(events_table, batch_df, batch_id)
        stale_sessions = []
        lookback_days = 0
        if sessions_table.exists():
            lookback_days = sessions_table.latest().mark["longest_days"]
            affected_events, *stale_sessions = _reached(
                events_table, sessions_table, batch_df, lookback_days
            )
        new_sessions = checkpoint(
            add_columns(
                monitors.sessionize(affected_events), week=week_start("started_at")
            )
        )
        longest_days = project(
            new_sessions,
            f"greatest(max(datediff(ended_at, started_at)), {lookback_days})",
        ).first()[0]
        sessions_table.replace(
            union_by_name(new_sessions, *stale_sessions).select(
                *_USER_WEEK, "started_at"
            ),
            new_sessions,
            {"longest_days": longest_days},
        )

    known_user_events = add_columns(
        search_log.filter("user_email IS NOT NULL"), week=week_start("ts")
    )
    events = project(
        known_user_events,
        "log_id",
        "request_id",
        "stage",
        "ts",
        "week",
        user_email=lower_case("user_email"),
    )
    return start(warehouse, "search_sessions", events, process_batch, trigger_interval)


def _reached(
    events_table: StoredTable,
    sessions_table: StoredTable,
    batch_df: DataFrame,
    lookback_days: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the events to re-sessionize and the stale sessions to replace.

    A session is stale if it overlaps a week in which the micro-batch can change any of that user's
    sessions. No such session started more than ``lookback_days`` days before that week.
    """
    affected_weeks = checkpoint(
        _explode_weeks(
            batch_df, f"ts - {SESSION_GAP}", f"ts + {SESSION_GAP}"
        ).distinct()
    )
    candidate_sessions = sessions_table.read(
        sessions_table.partitions_of(
            _explode_weeks(affected_weeks, f"week - {lookback_days:d}", "week")
        )
    )
    overlapping = semi_join(
        _explode_weeks(candidate_sessions, "started_at", "ended_at", "started_at"),
        affected_weeks,
        _USER_WEEK,
    )
    stale_sessions = checkpoint(
        semi_join(candidate_sessions, overlapping, ["user_email", "started_at"])
    )

    weeks_to_read = union_by_name(
        affected_weeks,
        _explode_weeks(
            stale_sessions, "started_at", "ended_at", "started_at", "ended_at"
        ),
    )
    extra_weeks = anti_join(weeks_to_read, affected_weeks, _USER_WEEK)
    stored_events = events_table.read(events_table.partitions_of(weeks_to_read))
    extra_events = (
        stored_events.join(extra_weeks, _USER_WEEK)
        .filter("ts BETWEEN started_at AND ended_at")
        .drop("started_at", "ended_at")
    )
    return (
        union_by_name(
            semi_join(stored_events, affected_weeks, _USER_WEEK), extra_events
        ),
        stale_sessions,
    )


def _explode_weeks(
    df: DataFrame, start_expr: str, end_expr: str, *extra_columns: str
) -> DataFrame:
    weeks_expr = f"explode(sequence({week_start(start_expr)}, {week_start(end_expr)}, INTERVAL 7 DAYS))"
    return project(df, "user_email", *extra_columns, each=weeks_expr).withColumnRenamed(
        "each", "week"
    )
