"""Spark session setup, default configuration and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Split join partitions over twice the median size, even if that requires an extra shuffle.
# Spark's default factor of five misses hot keys, whose rows compress much better than others.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Values set by the cluster or ``spark-submit`` take precedence over these defaults.
DEFAULT_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Each task writes several master table files, so the default 64 MB would produce small files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Without this, a cached micro-batch of ten rows keeps thousands of shuffle partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The legacy INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that only take effect when a session starts.
STARTUP_SETTINGS = {
    # Recording a Python call site per column expression makes wide plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default codegen cache holds, and per-session
    # class loaders force them to be recompiled for every session, including streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def apply_defaults(spark: SparkSession) -> None:
    """Apply any ``DEFAULT_SETTINGS`` that are unset. Operators never do this implicitly."""
    for key, value in get_unset_settings(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)


def build_session(
    app_name: str = "rollbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, which ``settings`` may override."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily default file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    setting = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    return temporary_settings(spark, get_unset_settings(spark, setting))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]
