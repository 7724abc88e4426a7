"""Test that history table writes shuffle only when the rows are not already grouped."""

import pytest
from costmill.sources.warehouse import BUCKETS_KEY, Warehouse
from tests.rows import posting, collect_tuples, write_table

POSTINGS = [
    posting("2026-08", "rent", 1),
    posting("2026-09", "rent", 2),
    posting("2026-09", "rent", 3, factory="F2"),
]


@pytest.mark.parametrize("buckets", [1, 2])
def test_copy_in_shuffles_only_with_multiple_buckets(
    spark, tmp_path, configure, write_plans, buckets
):
    configure({BUCKETS_KEY: buckets})
    write_table(tmp_path, "cost_postings", POSTINGS)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).copy_in(
        str(tmp_path), ["cost_postings"]
    )
    assert ("Rebalance" in write_plans["cost_postings"]) == (buckets > 1)
    assert collect_tuples(
        warehouse.table("cost_postings").read(["2026-09-01"]), "amount"
    ) == [(2,), (3,)]
