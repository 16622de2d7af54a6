"""Shared streaming helpers for checkpoints, state store settings, query startup and exactly-once batch writes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spinbook.session import temporary_setting
from spinbook.sources import files
from spinbook.sources.keyed_table import KeyedTable, Version
from spinbook.streaming.idle import IdlePeriodListener, await_idle_listener
from spinbook.workspace import scratch_scope

FLUSH_INTERVAL = 2.0
ROWS_PER_FILE = 250_000
SHARDS_SETTING = "spark.spinbook.stream.lanes"

_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    # Each batch uploads only the changed entries. Full snapshots are uploaded in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the total row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check protects chained stateful operators from dropping late rows, but no stream here uses a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    "spark.sql.streaming.pollingDelay": "25ms",
    # Each input row of a stateful step packs many events, so a row limit would not bound memory usage.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
# On a local disk, the default checkpoint file manager spawns several processes to write a file and its checksum.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for Spark's built-in file source. It lists all files on every poll, so it suits short replays.

    ``maxFileAge`` is raised because by default Spark ignores files over a week older than the newest one, which could
    drop a copied backfill.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def get_checkpoint_path(spark: SparkSession, output: str) -> str:
    """Return the checkpoint path for ``output``, which must be empty or already contain a checkpoint."""
    if (names := files.list_names(spark, output)) and "checkpoint" not in names:
        raise FileExistsError(
            f"{output} holds {names[0]}, but no checkpoint of a stream to resume"
        )
    return f"{output}/checkpoint"


def get_shard_labels(spark: SparkSession, output: str) -> list[int]:
    """Return a stream's shard labels (see :mod:`spinbook.streaming.state`), each hashing to a different partition.

    The shard count is fixed on the first run. It is read from :data:`SHARDS_SETTING` and defaults to the smaller of
    the number of cores and the number of shuffle partitions.
    """
    labels_path = f"{get_checkpoint_path(spark, output)}/lanes.json"
    if not (labels := files.read_json(spark, labels_path)):
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        num_shards = int(spark.conf.get(SHARDS_SETTING, str(parallelism)))
        candidates_df = spark.range(0, 32 * num_shards, numPartitions=1).selectExpr(
            f"pmod(hash(int(id)), {num_shards})", "id"
        )
        labels = sorted(dict(candidates_df.collect()).values())
        files.write_json(spark, labels_path, labels)
    return labels


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Version], None],
    output: str,
    flush_interval: float | None,
    is_paced: bool = False,
) -> StreamingQuery:
    """Start a query that passes a micro-batch to ``batch_handler`` every ``flush_interval`` seconds.

    If ``flush_interval`` is None, the query processes the backlog and stops. Otherwise, an interval with no batch is
    recorded as idle (see :mod:`spinbook.streaming.idle`).

    With ``is_paced``, the source controls batch timing, and a backlog-only run blocks until it finishes. After a
    crash Spark replays the uncommitted batch with the same version, so ``batch_handler`` must overwrite its earlier
    output for that version. It must also consume every batch fully, or the state is not committed. Its scratch data is
    removed after each batch.
    """
    spark = stream.sparkSession
    checkpoint = get_checkpoint_path(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = files.read_json(spark, f"{checkpoint}/metadata")["id"]
        with scratch_scope(batch.sparkSession):
            batch_handler(batch, Version(stream_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    if flush_interval is None and not is_paced:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{0 if is_paced else round(flush_interval * 1000)} milliseconds"
        )
    # The query copies the session settings at startup, so they can be restored afterwards.
    with ExitStack() as stack:
        for key, value in _build_stream_settings(
            spark, output, flush_interval or FLUSH_INTERVAL
        ).items():
            stack.enter_context(temporary_setting(spark, key, value))
        query = writer.start(checkpointLocation=checkpoint)

    if flush_interval:
        commits_dir = f"{checkpoint}/commits"
        spark.streams.addListener(
            IdlePeriodListener(
                spark,
                query,
                output,
                lambda: files.get_max_entry_number(spark, commits_dir),
            )
        )
    elif flush_interval is None and is_paced:
        with running(query):
            query.processAllAvailable()
    return query


def start_upserts(
    stream: DataFrame,
    table: KeyedTable,
    output: str,
    flush_interval: float | None,
    is_paced: bool = False,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into ``table``."""

    def upsert_batch(batch: DataFrame, version: Version) -> None:
        with cached(batch) as cached_df:
            table.upsert(coalesce_batch(cached_df, cached_df.count()), version)

    return start(stream, upsert_batch, output, flush_interval, is_paced)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` when the block exits, even on an exception."""
    try:
        yield query
    finally:
        query.stop()
        await_idle_listener(query)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for the block, so that multiple actions do not rerun its stateful steps and recommit state."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def coalesce_batch(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a cached batch based on ``row_count``, so that a small batch does not write one file per shard."""
    return df.coalesce(max(math.ceil(row_count / ROWS_PER_FILE), 1))


def get_batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def append_batch(
    df: DataFrame, path: str, batch_id: int, file_format: str = "parquet", **options
) -> None:
    """Write a batch to its own ``batch_id`` partition under ``path``. A retry overwrites that partition."""
    files.replace_output(
        df, get_batch_path(path, batch_id), "stream-batch", file_format, **options
    )


def _build_stream_settings(
    spark: SparkSession, output: str, poll_seconds: float
) -> dict[str, str]:
    on_local_disk = files.qualify_path(spark, output).startswith("file:")
    return {
        **_STATE_SETTINGS,
        **(_LOCAL_DISK_SETTINGS if on_local_disk else {}),
        "spark.sql.shuffle.partitions": str(len(get_shard_labels(spark, output))),
        # Slightly below the poll interval, so that an idle poll that fires early is still reported.
        "spark.sql.streaming.noDataProgressEventInterval": f"{round(poll_seconds * 950)}ms",
    }
