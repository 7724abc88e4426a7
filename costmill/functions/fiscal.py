"""Fiscal calendar expressions. A fiscal year begins in April and is named after the year in which it starts."""

from __future__ import annotations

FIRST_FISCAL_MONTH = 4


def fiscal_year(date_expr: str) -> str:
    return f"year(add_months({date_expr}, {1 - FIRST_FISCAL_MONTH}))"


def fiscal_half(date_expr: str) -> str:
    return (
        f"if(month(add_months({date_expr}, {1 - FIRST_FISCAL_MONTH})) <= 6, 'H1', 'H2')"
    )


def month_number(date_expr: str) -> str:
    """Return the number of months since year 0, so that consecutive months differ by 1."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_from_number(number: str) -> str:
    return f"add_months(DATE '0001-01-01', {number} - 12)"


def week_start(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc(date({timestamp}), 'week')"
