"""Exact decimal arithmetic on money, hours and weights."""

from __future__ import annotations

YEN = "decimal(28,2)"
HOURS = "decimal(28,2)"
KG = "decimal(28,3)"


def yen(value: str) -> str:
    return f"cast({value} AS {YEN})"


def coalesce_zero(value: str, data_type: str = YEN) -> str:
    return f"cast(coalesce({value}, 0) AS {data_type})"


def total(value: str, data_type: str = YEN) -> str:
    """Sum ``value``, treating nulls and empty input as 0."""
    return coalesce_zero(f"sum({value})", data_type)


def ratio(numerator: str, denominator: str) -> str:
    """Divide two decimals, returning a double, or null if the denominator is zero.

    Both are first scaled to integers, which doubles represent exactly, so that equal ratios
    compare equal and tie in a ranking.
    """
    return f"try_divide(double(({numerator}) * 1000), double(({denominator}) * 1000))"


def rounded_quotient(numerator: str, denominator: str, scale: int) -> str:
    """Divide two decimals exactly and round once, half away from zero; null if the denominator is zero.

    Spark rounds a high-precision quotient to six places, so 0.0049996 would be double-rounded to 0.005
    and then 0.01. Subtracting the remainder first truncates the quotient to ``scale + 1`` places.
    """
    remainder = f"try_mod({numerator}, ({denominator}) * 0.{'0' * scale}1)"
    return f"cast(round(try_divide(({numerator}) - {remainder}, {denominator}), {scale}) AS decimal(28,{scale}))"


def to_man_yen(amount: str) -> str:
    """Convert yen to the reporting unit of 10,000 yen (万円), rounded to one decimal place."""
    return f"cast(round(({amount}) * 0.0001, 1) AS decimal(28,1))"


def percent(part: str, whole: str) -> str:
    """Return ``part`` as a percentage of ``whole``, rounded to one decimal place; null if ``whole`` is 0."""
    return rounded_quotient(f"({part}) * 100", whole, 1)


def format_signed(value: str) -> str:
    """Format a decimal as a string, with a plus sign if it is positive."""
    return f"concat(if({value} > 0, '+', ''), string({value}))"
