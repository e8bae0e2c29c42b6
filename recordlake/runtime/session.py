"""Spark session setup, with the settings that the jobs are tuned for."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an existing session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Even 1 MB of compressed records is expensive to process and may produce hundreds of files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM and Python each hold several copies of a batch, so the default is too large for text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one entry per id, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default would launch one listing task per folder of the record tree.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A run generates more classes than the default cache holds, so every run would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loading the ICU case mapping tables takes several seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for each expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("recordlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. The actions inherit the
    caller's job group, and all of them finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
