"""Tests that skewed groups are split across tasks without changing the results."""

import random
import re
import statistics
from itertools import accumulate

import pytest

from costmill import skew
from costmill.frames import add_columns, project
from costmill.operators.allocation import allocate_lot_costs, compute_product_costs
from costmill.operators.mart import variance_mart
from tests.comparison import assert_tables_equal
from tests.rows import table, collect_tuples
from tests.worked_example import books

RNG = random.Random(3)
GROUPS = {
    "hot": [float(RNG.choice([0, 0, RNG.randint(-50, 50)])) for _ in range(300)],
    "even": [1.0, 2.0, 4.0, 8.0],
    "odd": [5.0, -1.0, 5.0, 3.0, 0.0],
    "single": [7.0],
}


@pytest.fixture(params=[3, 1000], ids=["split", "whole"])
def values(request, spark, configure):
    configure(
        {
            skew.MAX_GROUP_ROWS_KEY: request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [
        (name, step, value)
        for name, group in GROUPS.items()
        for step, value in enumerate(group)
    ]
    return table(spark, "name string, step int, value double", rows)


def test_rank(values):
    actual = collect_tuples(
        skew.with_rank(values, ["name"], "value", "rank"), "name", "value", "rank"
    )
    assert actual == sorted(
        (name, v, 1 + sum(w > v for w in group))
        for name, group in GROUPS.items()
        for v in group
    )


def test_running_total(values):
    actual = collect_tuples(
        skew.with_running_total(values, ["name"], "step", "value", "so_far"),
        "name",
        "step",
        "so_far",
    )
    assert actual == sorted(
        (name, *pair)
        for name, group in GROUPS.items()
        for pair in enumerate(accumulate(group))
    )


def test_median(values):
    actual = collect_tuples(
        skew.exact_medians(values, ["name"], "value", "middle"),
        "name",
        "group_rows",
        "middle",
    )
    assert actual == sorted(
        (name, len(group), statistics.median(group)) for name, group in GROUPS.items()
    )


def test_salted_join_returns_each_matching_pair_once(spark):
    left_rows = [("hot", n) for n in range(40)] + [("cold", 1), ("alone", 2), (None, 3)]
    right_rows = [("hot", n) for n in range(5)] + [("cold", 7), ("cold", 7), (None, 8)]
    joined_df = skew.salted_join(
        table(spark, "key string, a int", left_rows),
        table(spark, "key string, b int", right_rows),
        ["key"],
        "a",
        block_rows=4,
    )
    assert collect_tuples(joined_df) == sorted(
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    )


def test_null_keys_never_match_in_semi_and_anti_joins(spark):
    left_df = table(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    right_df = table(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_tuples(skew.semi_join(left_df, right_df, ["key"])) == [
        ("a",),
        ("a",),
    ]
    assert collect_tuples(skew.anti_join(left_df, right_df, ["key"])) == [
        ("b",),
        (None,),
    ]


def test_mart_is_unchanged_when_factories_exceed_skew_threshold(
    spark, configure, worked_mart
):
    configure({skew.MAX_GROUP_ROWS_KEY: 1})
    assert_tables_equal(variance_mart(*books(spark)), worked_mart)


def test_lot_cost_allocation_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    lots_df = project(
        spark.range(30_000),
        product_code="md5(string(id))",
        lot_id="if(id % 2 = 0, 'hot', string(id))",
    )
    runs_df = add_columns(
        lots_df, target_month="DATE '2026-09-01'", factory_code="'F1'", qty_kg="1.0"
    )
    allocated_df = allocate_lot_costs(
        add_columns(lots_df, cost_item="'material'", amount="3.00"), runs_df
    )
    assert [row.direct_material_cost for row in allocated_df.collect()] == [3] * 30_000
    assert "skew=true" in allocated_df._jdf.queryExecution().executedPlan().toString()


def test_product_cost_aggregation_reuses_factory_month_partitioning(
    spark, configure, worked_mart
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    costs_df = compute_product_costs(books(spark)[0])
    plan = costs_df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    shuffle_keys = {re.sub(r"#\d+", "", shuffle) for shuffle in shuffles}
    assert (
        "target_month, factory_code" in shuffle_keys
        and "target_month, factory_code, product_code" not in shuffle_keys
    )
    assert_tables_equal(costs_df, worked_mart.select(*costs_df.columns))


@pytest.mark.parametrize("forced", [True, False])
def test_summarize_with_lookup_uses_aqe_skew_join(spark, configure, forced):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": forced,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = project(
        spark.range(30_000), "id", key="if(id < 100, nullif(id, 0), -1)", part="id % 2"
    )
    lookup_df = table(spark, "key bigint, pool int", [(-1, 7), (1, 8), (None, 9)])
    totals_df = skew.summarize_with_lookup(
        skewed_df, ["key", "part"], lookup_df, ["key"], amount="sum(id)"
    )
    expected_skewed = [
        (-1, part, sum(range(100 + part, 30_000, 2)), 7) for part in (0, 1)
    ]
    expected_unskewed = [
        (n or None, n % 2, n, 8 if n == 1 else None) for n in range(100)
    ]
    assert (
        sorted(totals_df.collect(), key=lambda row: row.amount)
        == expected_unskewed + expected_skewed
    )
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()
