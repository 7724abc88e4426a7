"""Common DataFrame helpers for the operators, with columns given as ``name=SQL expression``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F


def create_literal_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create one row of literals without embedding them in SQL text. Expressions on it need no Spark job."""
    return spark.sql("VALUES (0)").select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def project(rows: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the named expressions in ``exprs``."""
    return rows.selectExpr(
        *kept, *(f"{expr} AS `{name}`" for name, expr in exprs.items())
    )


def add_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add new columns."""
    return project(rows, "*", **exprs)


def update(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Replace existing columns, preserving column order."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return aggregate(rows.groupBy(*keys), **aggregates)


def aggregate(groups: GroupedData, /, **aggregates: str) -> DataFrame:
    """Like ``aggregate_by``, but for data that is already grouped, such as a rollup."""
    return groups.agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items())
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by an aggregation replaces a full outer join with a single shuffle, and
    map-side partial aggregation reduces hot keys before that shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def over(
    partition_by: Sequence[str], order_by: str | None = None, frame: str = ""
) -> str:
    """Build a SQL window clause."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def top_n_per_group(
    rows: DataFrame, partition_by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``position``.

    Spark applies the limit in each task before the shuffle, so large groups are not a bottleneck.
    """
    return add_columns(
        rows, position=f"row_number() {over(partition_by, order_by)}"
    ).filter(f"position <= {n:d}")
