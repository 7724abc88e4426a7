"""Marker syntax for citing a number in commentary: ``[[number|factory_code|product_code|figure]]``."""

from __future__ import annotations

from collections.abc import Sequence

from costmill.functions.sql import matches
from costmill.functions.text import regexp_replace

MARKER_PATTERN = r"\[\[([^|\]]*+)\|([^|\]]*+)\|([^|\]]*+)\|([^\]]*+)\]\]"
MARKER_FIELDS = ("token", "factory_code", "product_code", "figure")

# Patterns for digits that are not quantities, in removal order: months, product names,
# six-digit codes, ranks in two notations, and numbered customers.
NON_QUANTITY_PATTERNS = (
    r"\d{4}年\d{1,2}月",
    r"P\d+",
    r"\d{6}",
    r"rank\s*\d+",
    r"順位\d+(?:〜\d+)?",
    r"納入先\d+",
)
# Matches a number that is not the suffix of a word or of another number.
BARE_NUMBER_PATTERN = r"(?<![A-Za-z0-9_.])[+-]?\d+(?:\.\d+)?"

_MONTH_FILE_PATTERN = r"\A[1-9][0-9]{3}-(0[1-9]|1[0-2])(\.[^.]*)?\z"


def format_marker(token: str, factory_code: str, product_code: str, figure: str) -> str:
    """Format a number and its source reference as a marker; null if the number is null."""
    return f"concat('[[', {token}, '|', {factory_code}, '|', {product_code}, '|', {figure}, ']]')"


def render_markers(text: str) -> str:
    """Render text for display by replacing each marker with its number."""
    return regexp_replace(text, MARKER_PATTERN, "$1")


def remove_markers(text: str) -> str:
    return regexp_replace(text, MARKER_PATTERN)


def remove_non_quantities(
    text: str, patterns: Sequence[str] = NON_QUANTITY_PATTERNS
) -> str:
    """Remove dates, codes and ranks, whose digits are not quantities."""
    for pattern in patterns:
        text = regexp_replace(text, f"(?U){pattern}")
    return text


def parse_file_month(file_name: str) -> str:
    """Parse the month from a commentary file named ``YYYY-MM`` with at most one extension; null for other names."""
    return f"if({matches(file_name, _MONTH_FILE_PATTERN)}, try_cast(left({file_name}, 7) AS date), NULL)"
