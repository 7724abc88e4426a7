"""Skew-tolerant joins, ranks, running totals and medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from costmill.frames import add_columns, over, project, union_by_name, aggregate_by
from costmill.sources.scratch import checkpoint, materialize

# Config key for the largest group, in rows, that a single task may process.
MAX_GROUP_ROWS_KEY = "spark.costmill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an aggregate onto detail rows so that a hot key is spread over many tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
    which an aggregate on the join keys does not. Adding a derived join key forces a new shuffle
    after the aggregation. A side that is small at runtime is still broadcast.
    """
    return _routed_join(rows, per_key, keys, how).drop("_route")


def summarize_with_lookup(
    rows: DataFrame,
    group: Sequence[str],
    per_key: DataFrame,
    keys: Sequence[str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Combine ``aggregate_by`` on ``group`` and ``lookup`` on ``keys``, a subset of ``group``, in one shuffle.

    The aggregation reuses the join's partitioning and reshuffles only if a hot key was split. If
    ``forceOptimizeSkewedJoin`` is disabled, it always reshuffles so that AQE can still split hot keys.
    """
    lookup_df = project(
        per_key, *keys, _found=f"struct({', '.join(per_key.drop(*keys).columns)})"
    )
    force_skew_join = (
        rows.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin").lower()
        == "true"
    )
    group = [*group, "_found", "_route"] if force_skew_join else [*group, "_found"]
    aggregated = aggregate_by(
        _routed_join(rows, lookup_df, keys, "left"), group, **aggregates
    )
    return project(aggregated.drop("_route"), "* EXCEPT (_found)", "_found.*")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``other``. Handles skew on either side."""
    return lookup(rows, project(other, *keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``other``. Handles skew on either side."""
    return lookup(rows, project(other, *keys).distinct(), keys, "left_anti")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    block_rows: int = 128,
) -> DataFrame:
    """Perform a salted inner join for keys that are frequent on both sides.

    AQE detects skew in a join's inputs, but not in its output. For each key, the ``left`` rows
    are therefore split into blocks of about ``block_rows`` by the hash of ``salt_by``,
    and the ``right`` rows are replicated to every block.
    """
    block_counts = aggregate_by(
        left, keys, _blocks=f"int(ceil(count(*) / {block_rows:d}))"
    ).where("_blocks > 1")
    left = add_columns(
        lookup(left, block_counts, keys),
        _block=f"pmod(hash({salt_by}), coalesce(_blocks, 1))",
    )
    right = add_columns(
        lookup(right, block_counts, keys),
        _block="explode(sequence(0, coalesce(_blocks, 1) - 1))",
    )
    return left.join(right.hint("merge"), [*keys, "_block"]).drop("_block", "_blocks")


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: tuple[str, str],
    tile_shape: tuple[int, int],
) -> PandasCogroupedOps:
    """Cogroup by ``keys`` in tiles of about ``tile_shape`` (left, right) rows.

    Each pair of left and right rows with the same ``keys`` appears in exactly one tile.
    """
    all_keys = union_by_name(
        project(left, *keys, side="0"), project(right, *keys, side="1")
    )
    counts_sql = ", ".join(
        f"int(ceil(count_if(side = {side}) / {rows:d}))"
        for side, rows in enumerate(tile_shape)
    )
    block_counts = materialize(
        aggregate_by(all_keys, keys, _blocks=f"array({counts_sql})").where(
            "array_min(_blocks) > 0"
        )
    )

    def assign_tiles(rows: DataFrame, side: int) -> DataFrame:
        salt = f"pmod(hash({salt_by[side]}), _blocks[{side}])"
        other_salts = f"explode(sequence(0, _blocks[{1 - side}] - 1))"
        block_cols = {f"_block{side}": salt, f"_block{1 - side}": other_salts}
        return add_columns(rows.join(block_counts, list(keys)), **block_cols).drop(
            "_blocks"
        )

    tile_keys = [*keys, "_block0", "_block1"]
    # The output is much larger than the input, so fix the partition count to prevent AQE from coalescing by size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = assign_tiles(left, 0).repartition(num_partitions, *tile_keys)
    right = assign_tiles(right, 1).repartition(num_partitions, *tile_keys)
    # Disambiguate columns that both sides inherit from the same source.
    return (
        left.toDF(*left.columns)
        .groupBy(*tile_keys)
        .cogroup(right.toDF(*right.columns).groupBy(*tile_keys))
    )


def has_hot_group(rows: DataFrame, group: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit. Triggers a Spark action on ``rows``."""
    limit = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
    )
    return project(
        rows.groupBy(*group).count(), f"coalesce(max(count), 0) > {limit}"
    ).collect()[0][0]


def with_running_total(
    rows: DataFrame, group: Sequence[str], order_by: str, amount_col: str, name: str
) -> DataFrame:
    """Add a running total of ``amount_col`` per group, including the current row.

    ``order_by`` must be unique within a group. The group, order and amount columns must be non-null.
    """
    rows = checkpoint(rows)
    if has_hot_group(rows, group):
        return _range_partitioned_running_total(
            rows, group, F.asc(order_by), amount_col, name
        )
    return add_columns(rows, **{name: f"sum({amount_col}) {over(group, order_by)}"})


def with_rank(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each row's SQL ``rank()`` within its group by descending ``value``. Group and value must be non-null."""
    rows = checkpoint(rows)
    if has_hot_group(rows, group):
        return lookup(
            rows,
            _ranked_values(rows, group, value, name).drop("count"),
            [*group, value],
        )
    return add_columns(rows, **{name: f"rank() {over(group, f'{value} DESC')}"})


def exact_medians(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each group's exact median and row count (``group_rows``).

    ``value`` must be a non-null double column. Scans ``rows`` more than once.
    """
    if not has_hot_group(rows, group):
        return aggregate_by(
            rows, group, group_rows="count(*)", **{name: f"median({value})"}
        )
    ranked = lookup(
        _ranked_values(rows, group, value, "_rank"),
        aggregate_by(rows, group, group_rows="count(*)"),
        group,
    )
    middle_values = ranked.where(
        "_rank <= group_rows div 2 + 1 AND _rank + count > (group_rows + 1) div 2"
    )
    return aggregate_by(
        middle_values, [*group, "group_rows"], **{name: f"avg({value})"}
    )


def _routed_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # The derived join key is nearly always false, so it adds almost nothing to the compressed shuffle size.
    route_expr = f"hash({', '.join(keys)}) = 0"
    return add_columns(rows, _route=route_expr).join(
        add_columns(per_key, _route=route_expr), [*keys, "_route"], how
    )


def _ranked_values(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    running_counts = _range_partitioned_running_total(
        rows.groupBy(*group, value).count(), group, F.desc(value), "count", "_reached"
    )
    return project(
        running_counts, *group, value, "count", **{name: "_reached - count + 1"}
    )


def _range_partitioned_running_total(
    rows: DataFrame, group: Sequence[str], order_by: Column, amount_col: str, name: str
) -> DataFrame:
    """Compute a running total within each range partition, offset by the group's total in preceding partitions."""
    partitioned = checkpoint(
        add_columns(
            rows.repartitionByRange(*group, order_by), _band="spark_partition_id()"
        )
    )
    partition_keys = [*group, "_band"]
    offsets = project(
        aggregate_by(partitioned, partition_keys, _own=f"sum({amount_col})"),
        *partition_keys,
        _carried=f"sum(_own) {over(group, '_band')} - _own",
    )
    local_total = F.sum(amount_col).over(
        Window.partitionBy(*partition_keys).orderBy(order_by)
    )
    return (
        partitioned.join(offsets, partition_keys)
        .withColumn(name, F.col("_carried") + local_total)
        .drop("_band", "_carried")
    )
