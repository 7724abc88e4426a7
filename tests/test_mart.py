"""Test the variance mart, its reports and its incremental refresh using the worked example."""

import re
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from costmill.jobs import publishing, reporting
from costmill.operators import mart, reports
from costmill.operators.allocation import compute_product_costs
from costmill.operators.mart import RANK, VARIANCE, cost_view, in_months, variance_mart
from costmill.sources.scratch import checkpoint
from tests.comparison import assert_tables_equal
from tests.rows import (
    LATE_LOAD_TIME,
    budget,
    history,
    month,
    to_decimal,
    posting,
    run,
    table,
    collect_tuples,
)
from tests.worked_example import BUDGETS, POSTINGS, RUNS, books

SEPTEMBER = month("2026-09")


def test_costs_budgets_and_ranks(worked_mart):
    columns = [
        "indirect_cost",
        "total_cost",
        "budget_cost",
        VARIANCE,
        "cost_budget_status",
        RANK,
        "cost_yoy_rate",
    ]
    assert [
        row[1:]
        for row in collect_tuples(worked_mart, "target_month", "product_code", *columns)
    ] == [
        ("A", 100_000, 500_000, 500_000, 0, "WITHIN_BUDGET", 1, None),
        ("D", 100_000, 300_000, 500_000, -200_000, "WITHIN_BUDGET", 2, None),
        ("A", 300_000, 900_000, 825_000, 75_000, "OVER_BUDGET", 2, 0.8),
        ("B", 100_000, 250_000, 275_000, -25_000, "WITHIN_BUDGET", 3, None),
        ("C", 100_000, 122_500, 0, 122_500, "NO_BUDGET", 1, None),
    ]


def test_report_tables(warehouse, worked_mart):
    totals = reporting.publish_factory_totals(warehouse, worked_mart, [SEPTEMBER])
    assert [tuple(map(str, row[3:])) for row in collect_tuples(totals)] == [
        ("3", "1", "1", "127.3", "110.0", "17.3", "15.7")
    ]
    worst_products = reporting.publish_worst_products(
        warehouse, worked_mart, [SEPTEMBER]
    )
    stored_rows = [
        (row.rank, row.product_name, row.variance_pct_text)
        for row in worst_products.collect()
    ]
    assert stored_rows == [
        (1, "C", "予算なし"),
        (2, "Alpha", "+9.1%"),
        (3, "Beta", "-9.1%"),
    ]


def test_raise_alerts_is_idempotent_and_respects_dry_run(warehouse, worked_mart):
    outbox = warehouse.table("alert_outbox")
    low_thresholds = reports.Thresholds(
        min_amount=Decimal(75_000), min_rate=Decimal("0.09")
    )
    alerts = collect_tuples(
        reporting.raise_alerts(
            warehouse, worked_mart, None, low_thresholds, dry_run=True
        ),
        "product_code",
    )
    assert alerts == [("A",), ("C",)]
    assert not outbox.exists()

    reporting.raise_alerts(
        warehouse,
        worked_mart,
        [SEPTEMBER],
        reports.Thresholds(min_amount=Decimal(75_000)),
    )
    assert collect_tuples(outbox.read(), "product_code") == [("C",)]
    reporting.raise_alerts(warehouse, worked_mart, [SEPTEMBER], low_thresholds)
    assert collect_tuples(outbox.read(), "product_code") == [("A",), ("C",)]


def test_export_covers_single_month_and_masks_personal_names(
    spark, worked_mart, tmp_path
):
    customers = books(spark)[1].customers
    with pytest.raises(ValueError):
        reporting.export_pack(worked_mart, customers, None, str(tmp_path))
    worst_products = reporting.export_pack(
        worked_mart, customers, SEPTEMBER, str(tmp_path)
    )
    assert collect_tuples(worst_products, "product_code", "sales_staff_initials") == [
        ("A", "T.T."),
        ("B", "T.T."),
        ("C", None),
    ]
    for export in ("worst_rows", "factory_totals"):
        rows = spark.read.parquet(str(tmp_path / export)).collect()
        assert {row.target_month for row in rows} == {SEPTEMBER} and "Taro" not in str(
            rows
        )


def test_refresh_rewrites_only_partitions_affected_by_late_data(spark, warehouse):
    masters = books(spark)[1]
    runs = [*RUNS, run("2026-01", "A", 1, 1, "L9"), run("2025-02", "E", 1, 100, "L1")]
    full_history = history(
        spark,
        runs,
        [
            *POSTINGS,
            posting("2026-10", "material", 50_000, "L1", loaded=LATE_LOAD_TIME),
        ],
        BUDGETS,
    )
    cutoff = datetime(2026, 10, 1)
    mart_table = warehouse.table("variance_mart")
    publishing.publish_mart(warehouse, full_history.loaded_before(cutoff), masters)
    initial_partitions = set(mart_table.latest().folders)

    restated = publishing.refresh_mart(
        warehouse, full_history, full_history.loaded_since(cutoff), masters
    )
    actual = collect_tuples(
        restated,
        "target_month",
        "product_code",
        "new_total_cost",
        "new_prior_year_total_cost",
        "new_rank",
    )
    assert actual == [
        (month("2025-02"), "E", 225_000, 0, 1),
        (month("2025-09"), "A", 325_000, 0, 1),
        (month("2025-09"), "D", 300_000, 0, 2),
        (SEPTEMBER, "A", 900_000, 325_000, 2),
    ]
    assert [
        name.split("=")[-1]
        for name in initial_partitions & set(mart_table.latest().folders)
    ] == ["2026-01-01"]

    assert publishing.refresh_mart(
        warehouse, full_history, full_history.loaded_since(cutoff), masters
    ).isEmpty()
    assert_tables_equal(mart_table.read(), variance_mart(full_history, masters))


def test_alert_withdrawals_and_corrections_are_idempotent_and_respect_dry_run(
    spark, warehouse, worked_mart
):
    thresholds = reports.Thresholds(1, Decimal(75_000), Decimal("0.09"))
    outbox = warehouse.table("alert_outbox")
    reporting.raise_alerts(
        warehouse,
        worked_mart,
        None,
        reports.Thresholds(2, thresholds.min_amount, thresholds.min_rate),
    )
    postings = [*POSTINGS, posting("2026-10", "material", "0.01", "L5")]
    updated_history = history(
        spark, RUNS, postings, [*BUDGETS, budget("2026-09", 40_000)]
    )
    restated = checkpoint(variance_mart(updated_history, books(spark)[1]))

    notices = reporting.withdraw_alerts(
        warehouse, restated, None, thresholds, dry_run=True
    )
    assert collect_tuples(
        notices,
        "product_code",
        "action",
        "reasons",
        "old_variance_amount",
        "new_variance_amount",
    ) == [
        ("A", "withdrawn", ["amount", "rank", "rate"], 75_000, 45_000),
        ("C", "corrected", [], 122_500, Decimal("122500.01")),
    ]
    assert (
        outbox.latest().version == 1 and not warehouse.table("alert_notices").exists()
    )
    for _ in range(2):
        reporting.withdraw_alerts(warehouse, restated, None, thresholds)
    assert_tables_equal(warehouse.table("alert_notices").read(), notices)
    assert collect_tuples(outbox.read(), VARIANCE, "state") == [
        (75_000, "withdrawn"),
        (122_500, "corrected"),
    ]


def test_master_changes_propagate_to_cost_view_and_mart(spark, warehouse):
    inputs, masters = books(spark)
    publishing.publish_layers(
        warehouse, compute_product_costs(inputs), inputs.budgets, masters
    )
    products = [
        ("A", "Alpha", "C2", to_decimal(10)),
        ("B", "Beta", "C1", to_decimal(20)),
        ("D", "Delta", None, to_decimal(0)),
    ]
    masters = masters._replace(products=table(spark, "product_master", products))
    for name, df in zip(
        ("factory_master", "product_master", "customer_master"), masters
    ):
        warehouse.table(name).overwrite(df)
    customer_columns = ["customer_code", "customer_name"]
    assert [
        row[2:]
        for row in collect_tuples(publishing.apply_masters(warehouse, inputs.budgets))
    ] == [
        ("A", customer_columns, "East", "Alpha", "C1", "C2", "C2", 0, 1, 500_000),
        (
            "A",
            [*customer_columns, "customer_sales_budget"],
            "East",
            "Alpha",
            "C1",
            "C2",
            "C2",
            0,
            1,
            900_000,
        ),
        (
            "B",
            ["productivity_vs_standard_rate"],
            "East",
            "Beta",
            "C1",
            "C1",
            "Client",
            1_500_000,
            1,
            250_000,
        ),
    ]
    assert_tables_equal(warehouse.table("cost_view").read(), cost_view(inputs, masters))
    assert_tables_equal(
        warehouse.table("variance_mart").read(), variance_mart(inputs, masters)
    )


def test_data_needs_section_lists_missing_data(spark, worked_mart, tmp_path):
    complete_month = worked_mart.filter("total_cost = 900000").withColumn(
        "target_month", F.lit(month("2026-10"))
    )
    data_needs = reporting.write_data_needs(
        worked_mart.filter(in_months([SEPTEMBER])).union(complete_month),
        str(tmp_path / "out"),
    )
    assert collect_tuples(data_needs, "rank", "product_code", "need") == [
        *(
            (1, "C", need)
            for need in ("budget", "defect_rate", "prior_year", "productivity")
        ),
        (3, "B", "prior_year"),
    ]
    september_lines, october_lines = (
        "".join(
            part.read_text(encoding="utf-8")
            for part in sorted(partition_dir.glob("part-*"))
        ).splitlines()
        for partition_dir in sorted((tmp_path / "out").glob("target_month=*"))
    )
    assert october_lines == ["【追加確認が必要なデータ】", "なし"]
    assert september_lines[0] == october_lines[0] and len(september_lines) == 6
    assert september_lines[-1] == "- EastのBetaについて、前年同月の原価を確認したい。"


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_refreshed_months_are_ranked_without_derived_metrics(spark, worked_mart):
    with patch.object(mart, "with_rank", wraps=mart.with_rank) as rank_spy:
        assert_tables_equal(
            variance_mart(*books(spark), [SEPTEMBER]),
            worked_mart.filter(in_months([SEPTEMBER])),
        )
    assert set(rank_spy.call_args.args[0].columns) == {*mart.COST_COLUMNS, VARIANCE}


def test_report_metrics_are_derived_after_ranking(spark, worked_mart):
    with patch.object(mart, "with_rank", wraps=mart.with_rank) as rank_spy:
        assert_tables_equal(
            reports.build_facts(mart.mart_figures(*books(spark))),
            reports.build_facts(worked_mart),
        )
    assert set(rank_spy.call_args.args[0].columns) == {*mart.COST_COLUMNS, VARIANCE}


def test_master_and_sales_budget_joins_do_not_shuffle_monthly_rows(
    spark, worked_mart, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    with patch.object(mart, "lookup", wraps=mart.lookup) as lookup_spy:
        assert_tables_equal(variance_mart(*books(spark)), worked_mart)
    enriched = lookup_spy.call_args.args[0]
    assert "customer_name" in enriched.columns and collect_tuples(
        enriched, "product_code"
    ) == [("A",), ("B",), ("C",), ("D",)]


def test_master_changes_reuse_stored_ranks(spark, warehouse):
    inputs, masters = books(spark)
    publishing.publish_layers(
        warehouse, compute_product_costs(inputs), inputs.budgets, masters
    )
    warehouse.table("product_master").overwrite(
        table(spark, "product_master", [("A", "Renamed", "C1", to_decimal(5))])
    )
    with patch.object(mart, "with_rank", side_effect=AssertionError("ranked again")):
        publishing.apply_masters(warehouse, inputs.budgets)
    assert_tables_equal(
        warehouse.table("variance_mart").read(),
        variance_mart(inputs, warehouse.masters()),
    )


def test_publish_layers_writes_without_extra_shuffle(
    spark, warehouse, worked_mart, write_plans
):
    inputs, masters = books(spark)
    publishing.publish_layers(
        warehouse, compute_product_costs(inputs), inputs.budgets, masters
    )
    assert "Rebalance" not in write_plans["cost_view"] + write_plans["variance_mart"]
    assert_tables_equal(
        warehouse.table("variance_mart").read([SEPTEMBER]),
        worked_mart.filter(in_months([SEPTEMBER])),
    )
