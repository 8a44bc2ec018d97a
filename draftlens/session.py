"""SparkSession helpers and tuning configuration for the jobs."""

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_TUNING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # A run generates more classes than the default 100-entry cache holds, and retries and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # At the default of 64 MB, the JVM and Python copies of an Arrow batch use several hundred MB per core.
    ARROW_BATCH_BYTES: "4m",
    # Recording the Python call site of every Column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "draftlens", local_cores: int | None = None
) -> SparkSession:
    """Return a session for the master set by `spark-submit`, or a local session with `local_cores` threads."""
    return session_builder(local_cores).appName(app_name).getOrCreate()


def session_builder(local_cores: int | None = None) -> SparkSession.Builder:
    """Return the builder used by `build_session` so callers can add their own configuration."""
    builder = SparkSession.builder.config(map=_TUNING_CONF)
    if local_cores is None:
        return builder
    local_conf = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": local_cores,
        "spark.ui.showConsoleProgress": "false",
    }
    return builder.master(f"local[{local_cores}]").config(map=local_conf)


def apply_tuning_default(spark: SparkSession, key: str) -> None:
    """Apply the `build_session` default for `key` to an externally created session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, _TUNING_CONF[key])


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original)


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors can call it without this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
