"""SparkSession setup, with default settings tuned for the spinbook jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One micro-batch of the quote stream generates more classes than fit in the default codegen cache (100 entries).
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Feed and quote files have one directory per book, and by default partition discovery runs one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Every sort, window and aggregate in a task first zeroes a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    "spark.ui.enabled": "false",
    # AQE regenerates the full plan description after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on the default settings, so any other session also works."""
    builder = SparkSession.builder.appName("spinbook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for jobs run inside the context, and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
