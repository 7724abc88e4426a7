"""Builders for SQL literals and conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime


def literal(value: object) -> str:
    """Render a library or configuration constant as a SQL literal. Use ``lit`` for user input or data values."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def is_in(value: str, choices: Iterable) -> str:
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether a regular expression matches anywhere in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def named_struct(**fields: str) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def case(branches: Iterable[tuple[str, object]], otherwise: object = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching branch."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return (
        f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else str(otherwise)
    )


def first_matching_label(rules: Mapping[str, str], otherwise: str | None = None) -> str:
    """Return the first label whose condition is true."""
    return case(
        ((condition, literal(label)) for label, condition in rules.items()),
        literal(otherwise),
    )


def all_matching_labels(rules: Mapping[str, str]) -> str:
    """Return a sorted array of all labels whose conditions are true."""
    labels = ", ".join(
        f"if({rules[label]}, {literal(label)}, NULL)" for label in sorted(rules)
    )
    return f"array_compact(array({labels}))"


def evaluate_once(value: str) -> str:
    """Mark ``value`` as non-deterministic so it is evaluated once per row, however often its column is referenced.

    Predicate pushdown inlines the projected expression into the filter, so an expensive parse
    would run again for every reference. Spark does not inline non-deterministic expressions.
    """
    return f"if(spark_partition_id() >= 0, {value}, NULL)"
