"""Spark session configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Applied to every session that reads a table, because correctness or skew handling depends on them.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of rejecting the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for `build_session`.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default of 4,096 rows per batch would take gigabytes when the rows contain images.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single copy or comparison exceeds the default cache of 100 generated classes, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Reduce disk usage in jobs whose output takes up most of the available space.
DISK_SAVING_SETTINGS = {
    # Otherwise, Spark keeps the shuffle files of completed steps until the driver runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Snappy cannot compress hex digests.
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("shelfscan").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for actions and streaming queries started inside the block."""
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


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
