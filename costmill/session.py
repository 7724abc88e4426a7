"""Spark session setup and concurrent execution of actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings that can only be applied when a session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint in every micro-batch; let Spark clean up those files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single period close generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that the library's query plans rely on in every session.
SESSION_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decimals, text and partitioned writes are expensive per byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # The JVM does not JIT-compile methods above this size, so Spark should generate several smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Late rows are never dropped, so streaming state is never evicted. Store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Parallelism settings whose defaults are sized for a cluster. In local mode they are set to the core count.
PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)
# Without this cap, a micro-batch on a cluster launches one listing task per file.
CLUSTER_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "128"}

_configured_sessions: WeakSet[SparkSession] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("costmill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_DEFAULTS`` without overriding existing settings. ``Warehouse`` calls this automatically."""
    if spark not in _configured_sessions:
        sc = spark.sparkContext
        defaults = SESSION_DEFAULTS | CLUSTER_DEFAULTS
        if sc.master.startswith("local"):
            defaults |= dict.fromkeys(PARALLELISM_KEYS, str(sc.defaultParallelism))
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _configured_sessions.add(spark)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
