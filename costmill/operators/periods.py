"""Expand period tokens such as ``last_month`` or ``fiscal_half(2025,H2)`` into month ranges."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from costmill.catalog import MAX_MONTHS
from costmill.frames import create_literal_row, project
from costmill.functions.fiscal import (
    FIRST_FISCAL_MONTH,
    fiscal_year,
    month_from_number,
    month_number,
)
from costmill.functions.sql import case, literal, matches, evaluate_once, named_struct
from costmill.functions.text import regexp_extract_all

DEFAULT_PERIOD = "last_month"

_YEAR = "(?!9999)[1-9][0-9]{3}"
_MONTH = "(0?[1-9]|1[0-2])"


class MonthRange(NamedTuple):
    """An inclusive range of months, with each bound given as the first day of its month."""

    start: date
    end: date


class _PeriodFormat(NamedTuple):
    """A token pattern with SQL expressions for its first and last month numbers and its canonical form.

    The expressions can reference ``n`` (the token's numbers), ``now`` (current month) and ``fy`` (current fiscal year).
    """

    pattern: str
    first: str
    last: str
    canonical: str = "token"


def _fixed_length_format(
    pattern: str, first_month: str, num_months: int, canonical: str = "token"
) -> _PeriodFormat:
    return _PeriodFormat(
        pattern, first_month, f"{first_month} + {num_months - 1}", canonical
    )


def _fiscal_year_start(year: str) -> str:
    return f"({year}) * 12 + {FIRST_FISCAL_MONTH - 1}"


_PERIOD_FORMATS = (
    _fixed_length_format("last_month", "now - 1", 1),
    _fixed_length_format("this_month", "now", 1),
    _fixed_length_format(
        rf"month\({_YEAR}-{_MONTH}\)",
        "n[0] * 12 + n[1] - 1",
        1,
        "printf('month(%d-%02d)', n[0], n[1])",
    ),
    _fixed_length_format(
        rf"month\({_MONTH}\)",
        "now - (now + 1 - n[0]) % 12",
        1,
        "printf('month(%d-%02d)', (now + 1 - n[0]) div 12, n[0])",
    ),
    _PeriodFormat(
        r"last_n_months\([0-9]{1,2}\)",
        "now - n[0]",
        "now - 1",
        "printf('last_n_months(%d)', n[0])",
    ),
    _PeriodFormat(
        rf"range\({_YEAR}-{_MONTH},{_YEAR}-{_MONTH}\)",
        "n[0] * 12 + n[1] - 1",
        "n[2] * 12 + n[3] - 1",
        "printf('range(%d-%02d,%d-%02d)', n[0], n[1], n[2], n[3])",
    ),
    # Include only closed months, except in the first fiscal month, when none have closed yet.
    _PeriodFormat(
        "current_fiscal_year",
        _fiscal_year_start("fy"),
        f"greatest(now - 1, {_fiscal_year_start('fy')})",
    ),
    _fixed_length_format(
        "previous_fiscal_year",
        _fiscal_year_start("fy - 1"),
        12,
        "printf('fiscal_year(%d)', fy - 1)",
    ),
    _fixed_length_format(rf"fiscal_year\({_YEAR}\)", _fiscal_year_start("n[0]"), 12),
    _fixed_length_format(
        r"fiscal_half\(H[12]\)",
        f"{_fiscal_year_start('fy')} + (n[0] - 1) * 6",
        6,
        "printf('fiscal_half(%d,H%d)', fy, n[0])",
    ),
    _fixed_length_format(
        rf"fiscal_half\({_YEAR},H[12]\)",
        f"{_fiscal_year_start('n[0]')} + (n[1] - 1) * 6",
        6,
    ),
)


def with_months(df: DataFrame, token: str, today: str) -> DataFrame:
    """Add a struct of ``canonical``, ``start_month``, ``end_month`` and ``provisional`` for each token.

    A range is provisional if it includes the current month. The struct is null for an unknown token,
    an invalid month, or a range that is empty or longer than the catalog allows.
    """
    inputs = project(
        df,
        row="struct(*)",
        token=token,
        n=f"try_cast({regexp_extract_all(token, '[0-9]+')} AS array<int>)",
        now=month_number(today),
        fy=fiscal_year(today),
    )
    span = case(
        (
            matches("token", rf"\A{fmt.pattern}\z"),
            named_struct(first=fmt.first, last=fmt.last, canonical=fmt.canonical),
        )
        for fmt in _PERIOD_FORMATS
    )
    months = named_struct(
        canonical="span.canonical",
        start_month=month_from_number("span.first"),
        end_month=month_from_number("span.last"),
        provisional="now BETWEEN span.first AND span.last",
    )
    is_valid = f"span.last - span.first + 1 BETWEEN 1 AND {MAX_MONTHS}"
    return project(
        project(inputs, "row", "now", span=evaluate_once(span)),
        "row.*",
        months=f"if({is_valid}, {months}, NULL)",
    )


def month_range(spark: SparkSession, token: str, today: date) -> MonthRange:
    """Resolve a single period token to its month range."""
    months = (
        with_months(create_literal_row(spark, period=token), "period", literal(today))
        .first()
        .months
    )
    if months is None:
        raise ValueError(f"{token!r} is not a period of 1 to {MAX_MONTHS} months")
    return MonthRange(months.start_month, months.end_month)
