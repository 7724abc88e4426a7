"""Test that sketch-based queries match the exact results within their error bounds."""

import math

from costmill.plans.analysis.queries import (
    approx_distinct_lots,
    variance_rate_percentiles,
)
from costmill.plans.search_log.queries import search_latency_percentiles
from costmill.plans.sql import build_statement
from tests.comparison import run_sql
from tests.rows import collect_tuples


def query_exact_values(
    data_dir: str, sql: str, num_key_columns: int
) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def is_quantile(estimate, sorted_values: list, q: float, rank_error: float) -> bool:
    low = math.floor((q - rank_error) * len(sorted_values))
    high = math.ceil((q + rank_error) * len(sorted_values))
    return (
        sorted_values[max(low, 1) - 1] - 1e-9
        <= estimate
        <= sorted_values[min(high, len(sorted_values)) - 1] + 1e-9
    )


def is_near(estimate: int, count: int) -> bool:
    return abs(estimate - count) <= max(2, 0.05 * count)


def test_variance_rate_percentiles(spark, data_dir):
    rates_by_factory = query_exact_values(
        data_dir,
        f"""SELECT coalesce(factory_code, '*'), list_sort(list(cost_budget_variance_rate))
            FROM ({build_statement("variance_mart")}) WHERE budget_cost != 0 GROUP BY ROLLUP (factory_code)""",
        1,
    )
    actual = collect_tuples(variance_rate_percentiles(spark, data_dir))
    assert len(actual) == len(rates_by_factory)
    for level, factory, count, *estimates in actual:
        (sorted_rates,) = rates_by_factory[factory,]
        assert count == len(sorted_rates) and (level == "all") == (factory == "*")
        assert all(
            is_quantile(estimate, sorted_rates, q, 0.005)
            for estimate, q in zip(estimates, (0.5, 0.9, 0.99))
        )


def test_distinct_lots(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """SELECT year(target_month - INTERVAL 3 MONTH) AS fy, coalesce(factory_code, '*'),
                  count(*), count(DISTINCT lot_id), count(DISTINCT product_code)
           FROM production_runs GROUP BY fy, ROLLUP (factory_code)""",
        2,
    )
    actual = collect_tuples(approx_distinct_lots(spark, data_dir))
    assert len(actual) == len(exact_counts)
    for _, year, factory, runs, *estimates in actual:
        assert runs == exact_counts[year, factory][0] and all(
            map(is_near, estimates, exact_counts[year, factory][1:])
        )


def test_latency_percentiles(spark, data_dir):
    weekly_stats = query_exact_values(
        data_dir,
        """SELECT date_trunc('week', ts)::DATE, stage, count(*), count(DISTINCT lower(user_email)),
                  coalesce(list_sort(list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL)), [])
           FROM (SELECT DISTINCT * FROM search_log) GROUP BY 1, 2""",
        2,
    )
    actual = collect_tuples(search_latency_percentiles(spark, data_dir))
    assert len(actual) == len(weekly_stats)
    for week, stage, calls, timed_calls, p50, p95, approx_users in actual:
        exact_calls, exact_users, sorted_latencies = weekly_stats[week, stage]
        assert (calls, timed_calls) == (exact_calls, len(sorted_latencies)) and is_near(
            approx_users, exact_users
        )
        if sorted_latencies:
            assert is_quantile(p50, sorted_latencies, 0.5, 0.01) and is_quantile(
                p95, sorted_latencies, 0.95, 0.01
            )
        else:
            assert (p50, p95) == (None, None)
