"""Queries that replay a stored table through a streaming job and return the job's output."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinbook.frames import with_columns, over, select_columns, aggregate_by
from spinbook.operators.market import with_positions, with_vwap
from spinbook.sources import files, landing
from spinbook.sources.datasets import SPINS
from spinbook.sources.feed_files import (
    PUBLISHED_QUOTE_SCHEMA,
    read_quote_files,
    restore_feed_files,
)
from spinbook.sources.manifest import register_files
from spinbook.sources.tables import SCHEMAS, read_table
from spinbook.streaming import books, players, trade_bars
from spinbook.streaming.batches import FLUSH_INTERVAL, running
from spinbook.streaming.feed import LiveFeed, read_progress
from spinbook.streaming.idle import await_idle, read_idle_periods
from spinbook.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    StagingDirectory,
    split_into_batches,
    replay,
)
from spinbook.workspace import scratch_path

# During a replay the next micro-batch is available immediately, so no delay is needed between batches.
NO_FLUSH_DELAY = 0.0


def bbo_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed through the quote stream and return its quotes, which match the batch job's."""
    output_dir = _replay_feed(
        spark, data_dir, books.start_quotes, read_table(spark, data_dir, "books")
    )
    return read_quote_files(spark, f"{output_dir}/quotes")


def bbo_stream_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed files in micro-batches that end mid-file and return the quotes with their ``position``."""
    lines_df = read_table(spark, data_dir, "feed_lines")
    work_dir = scratch_path(spark, "quote-files")
    restore_feed_files(lines_df, f"{work_dir}/feed")
    register_files(spark, f"{work_dir}/feed", ["."])
    batch_size = max(math.ceil(lines_df.count() / DEFAULT_NUM_BATCHES), 1)
    books_df = read_table(spark, data_dir, "books")
    query = books.start_quote_files(
        spark, f"{work_dir}/feed", f"{work_dir}/output", batch_size, None, books_df
    )
    with running(query):
        query.awaitTermination()
    files.make_folder(spark, f"{work_dir}/output/quotes")
    return with_positions(read_quote_files(spark, f"{work_dir}/output/quotes"))


def bbo_stream_unknown_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes without a books table, starting each book at the lowest sequence number in its first batch."""
    return read_quote_files(
        spark, f"{_replay_feed(spark, data_dir, books.start_quotes, None)}/quotes"
    )


def bbo_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the quote stream halfway through the feed and return its quotes, tagged with ``run_no``."""
    feed_df = read_table(spark, data_dir, "l3_feed")
    books_df = read_table(spark, data_dir, "books")
    min_arrival, max_arrival = feed_df.selectExpr(
        "coalesce(min(arrival_no), 0)", "coalesce(max(arrival_no), 0)"
    ).first()
    staging = StagingDirectory(spark)
    output_dir = scratch_path(spark, "quote-stream")

    def run_stream(events_df: DataFrame) -> None:
        with running(
            books.start_quotes(
                LiveFeed(staging.stream_like(feed_df), books_df),
                output_dir,
                NO_FLUSH_DELAY,
            )
        ) as query:
            staging.deliver(
                split_into_batches(events_df, "arrival_no", batches=1), query
            )

    run_stream(feed_df.where(feed_df.arrival_no <= (min_arrival + max_arrival) // 2))
    batches_before_stop = len(files.list_names(spark, f"{output_dir}/quotes"))
    run_stream(feed_df.where(feed_df.arrival_no > (min_arrival + max_arrival) // 2))
    quotes_df = _read_quotes_by_batch(spark, output_dir)
    return with_columns(
        quotes_df, run_no=f"if(batch_id < {batches_before_stop}, 1, 2)"
    ).drop("batch_id")


def stream_flush_report(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    flush_interval: float = FLUSH_INTERVAL,
) -> DataFrame:
    """Return one row per micro-batch of the quote stream and one per idle period (polls with no new data).

    The feed is split into ``num_batches`` batches, and the replay waits for the stream to go idle after each one.
    A batch is ``processed`` if it released events and ``stalled`` otherwise. ``kept_up`` is true if it finished within
    the flush interval. An ``idle`` row reports its ``idle_polls`` and the backlog left by the preceding batch.
    """
    feed_df = read_table(spark, data_dir, "l3_feed")
    books_df = read_table(spark, data_dir, "books")
    staging = StagingDirectory(spark)
    output_dir = scratch_path(spark, "quote-stream")
    batch_dirs = split_into_batches(feed_df, "arrival_no", num_batches)
    with running(
        books.start_quotes(
            LiveFeed(staging.stream_like(feed_df), books_df), output_dir, flush_interval
        )
    ) as query:
        for batch_id, batch_dir in enumerate(batch_dirs):
            staging.deliver([batch_dir], query)
            await_idle(spark, query, output_dir, after_batch=batch_id)

    progress_df = with_columns(
        read_progress(spark, output_dir), after_batch="batch_id", quotes="published"
    )
    batches_df = with_columns(
        progress_df,
        status="if(released = 0, 'stalled', 'processed')",
        kept_up=f"duration_ms <= {flush_interval * 1000}",
    )
    backlog_df = progress_df.select("after_batch", "waiting", "stalled_books")
    periods_df = read_idle_periods(spark, output_dir).join(
        backlog_df, "after_batch", "left"
    )
    idle_df = with_columns(
        periods_df, status="'idle'", idle_polls="polls", kept_up="true"
    )
    metric_cols = [
        "arrived",
        "released",
        "rejected",
        "quotes",
        "waiting",
        "stalled_books",
        "duration_ms",
        "idle_polls",
    ]
    polls_df = batches_df.unionByName(idle_df, allowMissingColumns=True).fillna(
        0, metric_cols
    )
    numbered_df = with_columns(
        polls_df, poll_no=f"row_number() {over([], 'after_batch, since')}"
    )
    return select_columns(
        numbered_df, "poll_no", "batch_id", "status", *metric_cols, "kept_up"
    )


def stream_resequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events released in gap-free sequence order, each with the arrival that triggered its release."""
    output_dir = _replay_feed(
        spark, data_dir, books.start_resequencing, read_table(spark, data_dir, "books")
    )
    return spark.read.parquet(f"{output_dir}/released").select(
        "book_id", "seq_num", "arrival_no", "released_by"
    )


def stream_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's final feed status: ``silent``, ``drained`` or ``stalled`` on a sequence gap."""
    books_df = read_table(spark, data_dir, "books")
    return books.read_book_status(
        spark, _replay_feed(spark, data_dir, books.start_status, books_df), books_df
    )


def stream_book_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resting orders table after replaying the full feed."""
    output_dir = _replay_feed(
        spark, data_dir, books.start_orders, read_table(spark, data_dir, "books")
    )
    return books.read_resting_orders(spark, output_dir)


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute OHLCV bars for the reported trades, after handling all duplicates and late arrivals."""
    output_dir = _replay_as_stream(
        read_table(spark, data_dir, "l3_feed"),
        "arrival_no",
        trade_bars.start_trade_bars,
    )
    return with_vwap(trade_bars.get_bar_table(spark, output_dir).read())


def stream_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the awards table after streaming all spins in file date order."""
    spins_df = read_table(spark, data_dir, "spin_events").select(
        "datafile_date", *players.AWARD_INPUT_COLUMNS
    )
    output_dir = _replay_as_stream(spins_df, "datafile_date", players.start_awards)
    return players.get_award_table(spark, output_dir).read()


def stream_cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort report after streaming all logins in file date order."""
    output_dir = _replay_as_stream(
        read_table(spark, data_dir, "player_logins"),
        "datafile_date",
        players.start_cohort_metrics,
    )
    return players.get_cohort_table(spark, output_dir).read()


def stream_spin_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the spin files, restarting before the last batch, and return daily load and quarantine metrics."""
    staging = StagingDirectory(spark, has_manifest=True)
    output_dir = scratch_path(spark, "ingest")
    batch_dirs = _stage_spin_file_batches(
        spark, read_table(spark, data_dir, "spin_lines")
    )
    for run_batch_dirs in (batch_dirs[:-1], batch_dirs[-1:]):
        with running(
            players.start_ingest(
                spark,
                replace(SPINS, folder=staging.path),
                output_dir,
                None,
                NO_FLUSH_DELAY,
            )
        ) as query:
            staging.deliver(run_batch_dirs, query)

    def read_output(name: str) -> DataFrame:
        files.make_folder(spark, f"{output_dir}/{name}")
        return (
            spark.read.schema(f"{SCHEMAS[SPINS.name]}, error string")
            .parquet(f"{output_dir}/{name}")
            .drop("batch_id")
        )

    return aggregate_by(
        read_output("table").unionByName(read_output("quarantine")),
        ["datafile_date"],
        loaded_rows="count_if(error IS NULL)",
        quarantined="count(error)",
        players="count(DISTINCT id)",
        total_win="CAST(coalesce(sum(play_win), 0) AS DECIMAL(38,5))",
        last_event_time="max(event_time)",
    )


def _replay_as_stream(
    df: DataFrame, order_by: str, start_query: Callable[..., StreamingQuery]
) -> str:
    output_dir = scratch_path(df.sparkSession, "stream")
    replay(
        df,
        order_by,
        lambda stream_df: start_query(stream_df, output_dir, NO_FLUSH_DELAY),
    )
    return output_dir


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    books_df: DataFrame | None,
) -> str:
    feed_df = read_table(spark, data_dir, "l3_feed")
    return _replay_as_stream(
        feed_df,
        "arrival_no",
        lambda stream_df, *args: start_query(LiveFeed(stream_df, books_df), *args),
    )


def _read_quotes_by_batch(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(f"{PUBLISHED_QUOTE_SCHEMA}, batch_id bigint").csv(
        f"{output_dir}/quotes", header=True
    )


def _stage_spin_file_batches(spark: SparkSession, lines_df: DataFrame) -> list[str]:
    """Restore the spin files and distribute them across batch directories in file name order."""
    landing_dir = scratch_path(spark, "landing")
    landing.restore(
        lines_df, lines_df.select("file_name").distinct(), SPINS, landing_dir
    )
    file_names = files.list_names(spark, landing_dir)
    batch_dirs = [scratch_path(spark, "delivery") for _ in range(DEFAULT_NUM_BATCHES)]
    for batch_dir in batch_dirs:
        files.make_folder(spark, batch_dir)
    for index, name in enumerate(file_names):
        files.move(
            spark,
            f"{landing_dir}/{name}",
            f"{batch_dirs[index * DEFAULT_NUM_BATCHES // len(file_names)]}/{name}",
        )
    return batch_dirs
