"""Test built-in queries against hand-calculated results, using the worked example plus a few extra rows."""

from decimal import Decimal

import pytest
from pytest import approx

from costmill.plans import get_builtin_queries
from tests.rows import (
    EARLY_LOAD_TIME,
    LATE_LOAD_TIME,
    budget,
    month,
    posting,
    log_record,
    run,
    sale,
    term,
    collect_tuples,
    write_table,
)
from tests.worked_example import BUDGETS, POSTINGS, RUNS, SALES, write_input_tables

LAST_YEAR, AUGUST, SEPTEMBER, OCTOBER = map(
    month, ("2025-09", "2026-08", "2026-09", "2026-10")
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the worked example, optionally overriding or adding input tables."""

    def run_query(query: str, *columns: str, **tables: list) -> list[tuple]:
        write_input_tables(tmp_path)
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return collect_tuples(
            get_builtin_queries()[query](spark, str(tmp_path)), *columns
        )

    return run_query


def test_allocation_balance(result):
    equal_runs = [run("2026-10", product, 1, 1) for product in "ABC"]
    extra_postings = [
        posting("2026-10", "rent", 100),
        posting("2026-08", "rent", 7),
        posting("2026-09", None, 5),
    ]
    postings = [*POSTINGS, *extra_postings, posting("2026-09", "material", 9, "unused")]
    assert result(
        "allocation_balance", production_runs=RUNS + equal_runs, cost_postings=postings
    ) == [
        ("budget", 2_400_000, 2_100_000, 300_000, 0),
        ("material", 1_372_509, 1_372_500, 9, 0),
        ("other", 5, 0, 5, 0),
        ("overhead", 700_107, Decimal("700099.99"), 7, Decimal("0.01")),
    ]


def test_unallocated_pools(result):
    runs = [*RUNS, run("2026-10", "A", 0, 1)]
    postings = [*POSTINGS, posting("2026-10", "rent", 8)]
    assert result(
        "unallocated_pools", production_runs=runs, cost_postings=postings
    ) == [
        ("budget", SEPTEMBER, "F1", "MZ", "no_runs", 300_000),
        ("overhead", OCTOBER, "F1", None, "no_hours", 8),
    ]


def test_unmatched_material_lots(result):
    unmatched = [
        posting("2026-08", "material", 4, "X", factory="F2"),
        posting("2026-10", "material", None, "X"),
    ]
    assert result(
        "unmatched_material_lots", cost_postings=POSTINGS[1:] + unmatched
    ) == [
        ("L1", "no_cost", "F1", LAST_YEAR, LAST_YEAR, 1, None, 100),
        ("X", "no_runs", "F1", AUGUST, OCTOBER, 2, 4, None),
    ]


def test_material_timing_gap(result):
    assert result("material_timing_gap") == [
        ("F1", LAST_YEAR, 600_000, 600_000, 0),
        ("F1", AUGUST, 600_000, 0, 600_000),
        ("F1", SEPTEMBER, 172_500, 772_500, 0),
    ]


def test_suspected_double_postings(result):
    duplicates = [
        posting("2026-09", None, 5),
        posting("2026-09", None, 5),
        posting("2026-09", None, 5, loaded=LATE_LOAD_TIME),
    ]
    other_postings = [
        posting("2026-09", None, -5),
        posting("2026-09", "rent", 0),
        posting("2026-09", "rent", 0),
    ]
    assert result(
        "suspected_double_postings", cost_postings=duplicates + other_postings
    ) == [(SEPTEMBER, "F1", None, None, 5, 3, EARLY_LOAD_TIME, LATE_LOAD_TIME, 10)]


def test_unknown_master_codes(result):
    assert result("unknown_master_codes", customer_master=[("C1", None, None)]) == [
        ("budget_lines", "customer", "C1", "unnamed", 1),
        ("product_master", "customer", "C1", "unnamed", 2),
        ("production_runs", "product", "C", "missing", 1),
    ]


def test_product_profit(result):
    assert [
        row[2:]
        for row in result(
            "product_profit", product_sales=[*SALES, sale("2026-10", "D", 7)]
        )
    ] == [
        ("A", "C1", 500_000, 0, -500_000, 0),
        ("D", None, 300_000, 0, -300_000, 0),
        ("A", "C1", 900_000, 1_000_000, 100_000, 1_500_000),
        ("B", "C1", 250_000, 200_000, -50_000, 1_500_000),
        ("C", None, 122_500, 0, -122_500, 0),
        ("D", None, 0, 7, 7, 0),
    ]


def test_production_kpis(result):
    runs = [*RUNS[2:], run("2026-09", "A", 20, 100)]
    assert [row[2:] for row in result("production_kpis", production_runs=runs)] == [
        ("A", 2, 50, 400, 6, 0.015, 0.8),
        ("B", 1, 10, 200, 0, 0, 0.8),
        ("C", 1, 10, 0, 0, None, None),
    ]


def test_year_on_year_bridge(result):
    assert result("year_on_year_bridge") == [
        (SEPTEMBER, "F1", 800_000, 2, 372_500, 1, 300_000, 400_000, 1_272_500)
    ]


def test_material_price_volume_split(result):
    assert result("material_price_volume_split") == [
        (SEPTEMBER, "F1", "A", 200_000, 200, 800_000, -600_000)
    ]


def make_monthly_history(**costs: int) -> dict[str, list]:
    """Build input tables for product A from ``mYYYY_MM=cost`` arguments, with a budget of 10 per month."""
    monthly_costs = {name[1:].replace("_", "-"): cost for name, cost in costs.items()}
    return {
        "production_runs": [run(year_month, "A", 1, 2) for year_month in monthly_costs],
        "cost_postings": [
            posting(year_month, "rent", cost)
            for year_month, cost in monthly_costs.items()
        ],
        "budget_lines": [budget(year_month, 10) for year_month in monthly_costs],
        "product_sales": [],
    }


def test_fiscal_year_to_date(result):
    assert [
        row[3:]
        for row in result(
            "fiscal_year_to_date",
            **make_monthly_history(m2026_01=12, m2026_03=13, m2026_04=5),
        )
    ] == [
        (2025, 12, 10, 2, 0.2),
        (2025, 25, 20, 5, 0.25),
        (2026, 5, 10, -5, -0.5),
    ]


def test_persistent_overruns(result):
    tables = make_monthly_history(
        m2026_02=11,
        m2026_03=12,
        m2026_04=13,
        m2026_05=10,
        m2026_06=11,
        m2026_07=11,
        m2026_09=11,
    )
    assert result("persistent_overruns", **tables) == [
        ("F1", "A", month("2026-02"), month("2026-04"), 3, 6, 1)
    ]


def test_fiscal_dashboard_totals(result):
    half_year_totals = {"H1": (1, 12, 10, 2, 0.2, 6), "H2": (1, 18, 10, 8, 0.8, 9)}
    assert result(
        "fiscal_dashboard_totals", **make_monthly_history(m2025_09=12, m2026_03=18)
    ) == [
        ("year", 2025, "*", "*", 1, 30, 20, 10, 0.5, 7.5),
        ("year_factory", 2025, "*", "F1", 1, 30, 20, 10, 0.5, 7.5),
        *(
            ("year_half", 2025, half, "*", *metrics)
            for half, metrics in half_year_totals.items()
        ),
        *(
            ("year_half_factory", 2025, half, "F1", *metrics)
            for half, metrics in half_year_totals.items()
        ),
    ]


def test_customer_sales_vs_budget(result):
    assert result(
        "customer_sales_vs_budget",
        budget_lines=[*BUDGETS, budget("2026-10", 9, customer="C9")],
    ) == [
        (LAST_YEAR, "C1", "Client", 0, 500_000, -500_000, 0, None),
        (SEPTEMBER, "C1", "Client", 1_200_000, 1_150_000, 50_000, 1_500_000, 0.8),
        (OCTOBER, "C9", "C9", 0, 0, 0, 9, 0),
    ]


def test_overhead_rate_fit(result):
    hours_and_overhead = [(0, 4), (0, 6), (1, 6), (1, 8), (2, 8), (2, 10), (9, 0)]
    points = {f"2026-{n:02}": point for n, point in enumerate(hours_and_overhead, 4)}
    runs = [run(year_month, "A", hours, 1) for year_month, (hours, _) in points.items()]
    postings = [
        posting(year_month, "rent", amount)
        for year_month, (_, amount) in points.items()
    ]
    assert result(
        "overhead_rate_fit", production_runs=runs, cost_postings=postings
    ) == [("F1", 6, approx(5), approx(2), approx(16 / 22))]


def test_unit_cost_outliers(result):
    tables = make_monthly_history(
        **{
            f"m2025_{n:02}": cost
            for n, cost in enumerate([18] * 4 + [20] * 3 + [22] * 3 + [8, 34], 1)
        }
    )
    assert result("unit_cost_outliers", **tables) == [
        (month("2025-12"), "F1", "A", 17, 10, 1, 7)
    ]


def test_audit_dictionary(result):
    entries = [
        ("Alpha", "a"),
        ("Alpha", "Ａ"),
        ("Beta", "a"),
        ("Gone", "g"),
        ("Alpha", "BETA"),
        ("Alpha", " "),
    ]
    terms = [term("product", *pair) for pair in [*entries, ("Beta", "b")]]
    assert [row[1:] for row in result("audit_dictionary", search_terms=terms)] == [
        ("", ["blank"], ["Alpha"], 1),
        ("a", ["conflict", "repeated"], ["Alpha", "Beta"], 3),
        ("beta", ["shadowed"], ["Alpha"], 1),
        ("g", ["dangling"], ["Gone"], 1),
    ]


def test_frequent_questions(result):
    questions = ["ＡＢ", "a b", None, " ", *(f"q{n}" for n in range(398))]
    log = [
        log_record(n, "interpret", question=text) for n, text in enumerate(questions)
    ]
    assert result("frequent_questions", search_log=log + log[-1:]) == [("ab", 2, 400)]
