import pytest
from pyspark.sql import functions as F

from costmill.llm import corpus
from costmill.llm.corpus import deduplicate_by_key, add_shuffled_prefix_sum
from costmill.llm.tasks import GROUPS_PER_TASK, map_groups, get_shuffle_partitions


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deduplicate_by_key_keeps_one_row_per_non_null_id(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", broadcast_limit)
    rows = [
        ("b", 1, 7),
        ("a", 1, 8),
        ("same", 2, 0),
        ("same", 2, 0),
        (None, 3, None),
        ("no id", None, 1),
    ]
    df = spark.createDataFrame(rows, "row string, doc_id bigint, count int")
    deduplicated_df = deduplicate_by_key(df)
    assert deduplicated_df.columns == df.columns
    assert deduplicated_df.orderBy("doc_id").collect() == [
        ("b", 1, 7),
        ("same", 2, 0),
        (None, 3, None),
    ]


def test_task_count_scales_with_group_count(spark):
    num_groups = 3 * GROUPS_PER_TASK * get_shuffle_partitions(spark.range(0))
    df = spark.range(2 * num_groups).withColumn("group", F.col("id") % num_groups)
    sizes_df = map_groups(
        df, ["group"], lambda group: {"size": [len(group)]}, "size int", num_groups
    )
    rows = sizes_df.select("size", F.spark_partition_id().alias("task")).collect()
    assert [row.size for row in rows] == [2] * num_groups
    assert len({row.task for row in rows}) == num_groups // GROUPS_PER_TASK


def test_prefix_sum_accumulates_across_bands(spark):
    df = spark.range(500).selectExpr(
        "id AS doc_id", "id % 3 = 0 AS hot", "id % 7 AS amount", "xxhash64(id) AS draw"
    )
    running_totals = {False: 0, True: 0}
    for row in (
        add_shuffled_prefix_sum(df, ["hot"], "draw", "amount", "before")
        .orderBy("draw")
        .collect()
    ):
        assert row.before == running_totals[row.hot]
        running_totals[row.hot] += row.amount
    assert sum(running_totals.values()) == sum(n % 7 for n in range(500))
