"""Scratch directories and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spinbook.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write."
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scratch_scope` or the application exits."""
    return f"{_scope.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so long-running streams do not accumulate it."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = files.resolve_path(spark, scope_dir)
        file_system.delete(path, True)


def materialize(
    rows: DataFrame, label: str, compression: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. Extra ``options`` are passed to the Parquet writer.

    The result survives executor loss and can be read repeatedly. Spark also gets accurate size statistics, so it
    broadcasts the table in a join only if it is small, and can otherwise split the join's skewed partitions.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**options).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_application_folder(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        app_dir = f"{root}/spinbook-{uuid.uuid4().hex}"
        file_system, path = files.resolve_path(spark, app_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_folders[key] = app_dir
    return _application_folders[key]
