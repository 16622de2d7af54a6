"""Replay a stored table through a streaming query, to backfill its outputs or backtest its behaviour."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinbook.frames import with_columns
from spinbook.sources import files
from spinbook.sources.manifest import register_files
from spinbook.streaming.batches import create_file_stream_reader, running
from spinbook.workspace import scratch_path

DEFAULT_NUM_BATCHES = 3


class StagingDirectory:
    """A scratch directory used as a file stream source. With ``has_manifest``, new data is registered in a manifest."""

    def __init__(self, spark: SparkSession, has_manifest: bool = False) -> None:
        self.spark = spark
        self.path = scratch_path(spark, "inbox")
        self._has_manifest = has_manifest
        files.make_folder(spark, self.path)
        if has_manifest:
            register_files(spark, self.path)

    def stream_like(self, df: DataFrame) -> DataFrame:
        """Return a stream over the Parquet files in this directory, using the schema of ``df``."""
        return (
            create_file_stream_reader(self.spark).schema(df.schema).parquet(self.path)
        )

    def deliver(self, batch_dirs: Sequence[str], query: StreamingQuery) -> None:
        """Move the directories into staging one at a time, waiting for ``query`` to process each."""
        for batch_dir in batch_dirs:
            name = uuid.uuid4().hex
            files.move(self.spark, batch_dir, f"{self.path}/{name}")
            if self._has_manifest:
                register_files(self.spark, self.path, [name])
            query.processAllAvailable()


def split_into_batches(
    df: DataFrame, order_by: str, batches: int = DEFAULT_NUM_BATCHES
) -> list[str]:
    """Write ``df`` to similarly sized directories by ascending ranges of a numeric column, without a shuffle.

    Always returns at least one directory, so a stream writes its outputs even for empty input.
    """
    sort_key = f"try_cast({order_by} AS BIGINT)"
    quantiles = ", ".join(f"{n / batches}D" for n in range(1, batches + 1))
    bounds = df.selectExpr(
        f"approx_percentile({sort_key}, array({quantiles}), 100)"
    ).first()[0]
    staging_path = scratch_path(df.sparkSession, "batches")
    if bounds is None:
        df.write.parquet(staging_path)
        return [staging_path]

    batch_expr = " + ".join(
        ["0", *(f"int(({sort_key} > {bound}) IS TRUE)" for bound in bounds[:-1])]
    )
    with_columns(df, batch=batch_expr).write.partitionBy("batch").parquet(staging_path)
    batch_dirs = (f"{staging_path}/batch={n}" for n in range(batches))
    return [
        batch_dir
        for batch_dir in batch_dirs
        if files.exists(df.sparkSession, batch_dir)
    ]


def replay(
    df: DataFrame,
    order_by: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Stream all of ``df`` through the query created by ``start_query``, then stop the query."""
    staging_dir = StagingDirectory(df.sparkSession)
    batch_dirs = split_into_batches(df, order_by, batches)
    with running(start_query(staging_dir.stream_like(df))) as query:
        staging_dir.deliver(batch_dirs, query)
