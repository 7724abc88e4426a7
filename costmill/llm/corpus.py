"""Corpus loading and DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costmill.frames import add_columns, over, project, aggregate_by
from costmill.llm.tasks import get_shuffle_partitions
from costmill.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

MAX_BROADCAST_IDS = 2_000_000

# Spark settings applied temporarily during materialization, unless already set on the session.
_MATERIALIZE_CONF = {
    # Once the result is in shared storage, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: both the JVM and the Python worker hold several batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory."""
    conf = rows.sparkSession.conf
    temporary_keys = [key for key in _MATERIALIZE_CONF if conf.get(key, None) is None]
    for key in temporary_keys:
        conf.set(key, _MATERIALIZE_CONF[key])
    try:
        return materialize(rows)
    finally:
        for key in temporary_keys:
            conf.unset(key)


def materialize_join_keys(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Materialize the ``key`` column and add a hint for joining it to the texts.

    Up to ``MAX_BROADCAST_IDS`` keys are broadcast to avoid shuffling the texts. Larger sets use a sort-merge join.
    """
    ids = store(rows.select(key))
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("merge")


def deduplicate_by_key(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key: the one whose JSON representation sorts last.

    Duplicate detection reads only the key column, and only rows with duplicate keys are grouped and compared.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_counts = rows.groupBy(key).count().filter("count > 1")
    if duplicate_counts.isEmpty():
        return rows
    duplicate_keys = materialize_join_keys(duplicate_counts, key)
    unique_rows, duplicate_rows = (
        rows.join(duplicate_keys, rows[key] == duplicate_keys[key], how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = aggregate_by(
        duplicate_rows.select(key, F.struct("*").alias("row")),
        [key],
        row="max_by(row, to_json(row))",
    )
    return store(unique_rows.union(deduplicated.select("row.*")))


def identified_texts(documents: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, then apply ``deduplicate_by_key``."""
    return deduplicate_by_key(
        project(documents, doc_id="bigint(doc_id)", text="string(text)")
    )


def add_shuffled_prefix_sum(
    rows: DataFrame, group_cols: Sequence[str], draw: str, amount: str, name: str
) -> DataFrame:
    """Add column ``name``: the exclusive prefix sum of ``amount`` per group, ordered by the 64-bit hash ``draw``.

    The hash's leading bits split each group into even buckets that are summed separately, so no task processes a
    whole group. Ties are broken by ``doc_id``. Group columns must not be null, and ``rows`` is read twice.
    """
    bucket_bits = (4 * get_shuffle_partitions(rows)).bit_length()
    bucketed = add_columns(rows, _band=f"shiftright({draw}, {64 - bucket_bits})")
    bucket_cols = [*group_cols, "_band"]
    bucket_offsets = project(
        aggregate_by(bucketed, bucket_cols, _own=f"sum({amount})"),
        *bucket_cols,
        _carried=f"sum(_own) {over(group_cols, '_band')} - _own",
    )
    prefix_sum_expr = f"_carried + sum({amount}) {over(bucket_cols, f'{draw}, doc_id', 'ROWS UNBOUNDED PRECEDING')} - {amount}"
    return add_columns(
        bucketed.join(bucket_offsets, bucket_cols), **{name: prefix_sum_expr}
    ).drop("_band", "_carried")
