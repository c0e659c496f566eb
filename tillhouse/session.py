"""Spark session creation and tuning, and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 16

# These settings affect only performance and scalability, never results.
TUNING_CONFIG = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows that share a key compress far better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Tasks sort or aggregate their input, and sales data takes twenty times its on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Without a watermark, streaming state grows with the data, so it must be stored on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For small datasets in local mode. On a cluster these would cause small files and slow file listing.
LOCAL_MODE_CONFIG = {
    # Marts are small but may be partitioned by day; avoid writing all those files sequentially in one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Sales data compresses tenfold, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # By default, partition discovery starts one task per partition directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Settings for a session dedicated to these jobs.
_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this type has the statistics that let a scan skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let stages and micro-batches reuse generated code, which the JVM has already compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_spark_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned session. If `master` is omitted, use the one configured by `spark-submit`."""
    local_config = LOCAL_MODE_CONFIG if (master or "").startswith("local") else {}
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_SESSION_CONFIG, **local_config, **(extra_config or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_CONFIG` to a session without overriding explicitly set values."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tuned(query: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate an entry point to apply the tuning defaults to the session passed as its first argument."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        return query(apply_tuning_defaults(spark), *args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent actions concurrently, so that small writes use the cores that a large one leaves idle.

    Waits for all actions to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
