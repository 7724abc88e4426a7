"""Helpers for running vectorized functions on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costmill.llm.arrays import slice_by_size
from costmill.sources.files import Folder
from costmill.sources.scratch import shared_root

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Bytes of text passed to a function per call. Its intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2 * 2**20
# A task sorts all its groups before processing any, and all must be recomputed if the executor is lost.
GROUPS_PER_TASK = 16

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors via a zip archive in the shared directory."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was loaded from an archive that spark-submit already shipped.
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, shared_root(spark))
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.write(archive_name, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{archive_name}")
    _shipped_contexts.add(sc)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_columns: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of whole rows. Nulls in ``text_columns`` are passed as empty strings."""
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def apply(batches):
        for batch in batches:
            for row_slice in slice_by_size(
                sum(_byte_lengths(batch[name]) for name in text_columns), slice_bytes
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.withColumns(
        {name: sanitize_text(F.col(name)) for name in text_columns}
    ).mapInArrow(apply, schema)


def map_text_column(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded batches of whole texts. Nulls are passed as empty strings."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_by_size(_byte_lengths(texts), SLICE_BYTES)
            ]
        )
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(apply, return_type)(sanitize_text(text))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
    num_groups: int = 0,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size.

    These groups are compute-heavy for their size, so an explicit repartition prevents size-based coalescing. Pass
    ``num_groups`` to scale the task count even when the session's shuffle partitions are tuned for less data.
    """
    ship_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)
    num_partitions = max(
        get_shuffle_partitions(df), math.ceil(num_groups / GROUPS_PER_TASK)
    )
    grouped = df.repartition(num_partitions, *keys).groupBy(*keys)
    return grouped.applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
