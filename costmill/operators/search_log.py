"""Basic queries over the search log, which may contain duplicate records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from costmill.frames import add_columns, project, aggregate_by
from costmill.functions.fiscal import week_start
from costmill.functions.sketches import distinct_sketch, approx_quantiles
from costmill.functions.sql import is_in
from costmill.functions.text import lower_case, normalize
from costmill.operators.conditions import is_mention, with_condition, with_period
from costmill.sources.scratch import checkpoint

INTERPRET = "interpret"
EXECUTE = "execute"


def get_distinct_records(log: DataFrame, stage: str | None, *columns: str) -> DataFrame:
    """Select ``log_id`` and ``columns`` for ``stage`` (all stages if None) and deduplicate the rows."""
    return project(
        log if stage is None else log.filter(f"stage = '{stage}'"), "log_id", *columns
    ).distinct()


def get_latest_records(log: DataFrame, **columns_by_stage: list[str]) -> DataFrame:
    """Return each given stage's latest record per ``request_id``.

    Each record is a struct of ``ts``, ``log_id`` and the columns listed for that stage.
    """
    aggregations = {
        stage: f"max(if(stage = '{stage}', struct(ts, log_id, {', '.join(columns)}), NULL))"
        for stage, columns in columns_by_stage.items()
    }
    return aggregate_by(
        log.filter(is_in("stage", columns_by_stage)), ["request_id"], **aggregations
    )


def mentions(log: DataFrame) -> DataFrame:
    """Count how often users entered each ``dim`` and ``text`` pair as a filter."""
    interpreted = with_condition(get_distinct_records(log, INTERPRET, "condition_json"))
    filters = project(
        interpreted,
        f"inline(filter(condition.filters, entry -> {is_mention('entry')}))",
    )
    return aggregate_by(filters, ["dim", "text"], mentions="count(*)")


def resolve_logged_periods(log: DataFrame) -> DataFrame:
    """Resolve each logged condition's period to months, relative to the date of the request."""
    conditions = with_condition(get_distinct_records(log, None, "ts", "condition_json"))
    supported = conditions.filter(
        "condition IS NOT NULL AND condition.type IS DISTINCT FROM 'unsupported'"
    )
    return project(
        with_period(supported, "ts"),
        "log_id",
        "months IS NOT NULL AS valid",
        "months.*",
    )


def prepare_for_analysis(log: DataFrame) -> DataFrame:
    """Deduplicate the log and add each record's date and main condition fields, leaving the raw values unchanged."""
    return project(
        with_condition(log.distinct()),
        "* EXCEPT (condition)",
        log_date="date(ts)",
        well_formed="condition IS NOT NULL",
        **{
            name: f"condition.{name}"
            for name in ("metric", "period", "compare", "group_by")
        },
        filter_count="array_size(condition.filters)",
    )


def frequent_questions(
    log: DataFrame, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Return the normalized questions that account for at least ``min_share`` of the total, with exact counts."""
    questions = project(
        get_distinct_records(log, INTERPRET, "question"),
        normalized=normalize("question"),
    )
    counts = checkpoint(
        aggregate_by(
            questions.filter("normalized != ''"), ["normalized"], asked="count(*)"
        )
    )
    return counts.withColumn("total", project(counts, "sum(asked)").scalar()).filter(
        f"asked >= total * {min_share}BD"
    )


def weekly_latency(log: DataFrame) -> DataFrame:
    """Compute call counts, approximate p50 and p95 latency and approximate distinct users per week and stage."""
    calls = get_distinct_records(log, None, "ts", "stage", "user_email", "elapsed_ms")
    quantiles = approx_quantiles("elapsed_ms", 0.5, 0.95)
    return aggregate_by(
        add_columns(
            calls, week_start=week_start("ts"), address=lower_case("user_email")
        ),
        ["week_start", "stage"],
        calls="count(*)",
        timed="count(elapsed_ms)",
        p50_ms=f"{quantiles}[0]",
        p95_ms=f"{quantiles}[1]",
        users=f"hll_sketch_estimate({distinct_sketch('address')})",
    )
