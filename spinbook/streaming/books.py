"""Streaming queries over a live feed: resequenced events, book status, resting orders and quotes.

Each query stores all its data, including its checkpoint, under one ``output`` directory and resumes from there on
restart. Each also keeps :func:`read_book_status` up to date, appends rejected events with their reasons to
``<output>/rejects`` and malformed lines to ``<output>/quarantine``, and records batch metrics in ``<output>/progress``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinbook.frames import with_columns, select_columns
from spinbook.operators.orders import ORDER_KEY, ORDER_SCHEMA
from spinbook.operators.quotes import as_published
from spinbook.operators.sequencing import EVENT_COLUMNS
from spinbook.sources import feed_files, files
from spinbook.sources.keyed_table import KeyedTable, Version
from spinbook.streaming.batches import FLUSH_INTERVAL, append_batch, get_batch_path
from spinbook.streaming.book_steps import OrderStateProcessor, QuoteProcessor
from spinbook.streaming.feed import (
    LiveFeed,
    get_book_table,
    start_feed_stream,
    rejection_note_sql,
)

BATCH_EVENTS = 5000

_EVENT_TIME = "CAST(event_time AS TIMESTAMP_NTZ)"


def start_resequencing(
    feed: LiveFeed, output: str, flush_interval: float | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Append events to ``<output>/released`` once all predecessors arrive, recording the arrival that released each."""

    def publish(events: DataFrame, version: Version) -> None:
        released_df = with_columns(events, event_time=_EVENT_TIME).select(
            *EVENT_COLUMNS, "valid", "released_by"
        )
        append_batch(released_df, f"{output}/released", version.number)

    return start_feed_stream(
        feed, output, flush_interval, lambda events, lanes: events, publish
    )


def start_status(
    feed: LiveFeed, output: str, flush_interval: float | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Start a query that keeps :func:`read_book_status` up to date without publishing events."""
    return start_feed_stream(
        feed,
        output,
        flush_interval,
        lambda events, lanes: events.where("note != ''"),
        lambda *batch: None,
    )


def read_book_status(
    spark: SparkSession, output: str, books: DataFrame | None = None
) -> DataFrame:
    """Return each book's status: drained, stalled on the missing ``next_seq``, or silent (``books`` without events)."""
    positions_df = get_book_table(spark, output).read()
    if books is not None:
        silent_df = books.select("book_id", "start_seq").join(
            positions_df, "book_id", "left_anti"
        )
        positions_df = positions_df.unionByName(
            with_columns(silent_df, released="0L", waiting="0L", rejected="0L")
        )
    return select_columns(
        positions_df,
        "book_id",
        next_seq="try_add(start_seq, released)",
        released="released",
        waiting="waiting",
        rejected="rejected",
        status="CASE WHEN waiting > 0 THEN 'stalled' WHEN released + rejected > 0 THEN 'drained' ELSE 'silent' END",
    )


def read_resting_orders(spark: SparkSession, output: str) -> DataFrame:
    """Return the orders with remaining quantity from the table written by :func:`start_orders`."""
    return _get_order_table(spark, output).read().where("qty != 0")


def start_orders(
    feed: LiveFeed, output: str, flush_interval: float | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Maintain the table behind :func:`read_resting_orders`. Each batch upserts only the affected orders."""
    table = _get_order_table(feed.spark, output)

    def publish(changes_df: DataFrame, version: Version) -> None:
        latest_df = with_columns(
            changes_df.where("is_latest"), qty="new_qty", last_seq="seq_num"
        )
        table.upsert(latest_df, version, delete_where="is_deleted")

    return start_feed_stream(
        feed, output, flush_interval, _compute_order_changes, publish
    )


def start_quotes(
    feed: LiveFeed,
    output: str,
    flush_interval: float | None = FLUSH_INTERVAL,
    per_book: bool = False,
) -> StreamingQuery:
    """Append every best bid or offer change to ``<output>/quotes`` as CSV, exactly once.

    By default the files include a ``book_id`` column. ``per_book`` writes one directory per book instead, matching the
    batch job, at the cost of one small file per book per batch.
    """

    def transform(events: DataFrame, lanes: Sequence[int]) -> DataFrame:
        return QuoteProcessor().apply(_compute_order_changes(events, lanes), lanes)

    def publish(quotes_df: DataFrame, version: Version) -> None:
        published_df = as_published(with_columns(quotes_df, event_time=_EVENT_TIME))
        if per_book:
            feed_files.write_quote_files(
                published_df, get_batch_path(f"{output}/quotes", version.number)
            )
        else:
            append_batch(
                published_df, f"{output}/quotes", version.number, "csv", header=True
            )

    return start_feed_stream(feed, output, flush_interval, transform, publish)


def start_quote_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    batch_events: int | None = BATCH_EVENTS,
    flush_interval: float | None = FLUSH_INTERVAL,
    books: DataFrame | None = None,
    batch_files: int | None = None,
    batch_bytes: int | None = None,
    growing: bool = False,
) -> StreamingQuery:
    """Start the live quote job, reading a feed CSV file or directory and writing CSV files per book.

    Each batch is limited to ``batch_events``, ``batch_files`` and approximately ``batch_bytes``. Batches run back to
    back while there is a backlog; otherwise the input is polled every ``flush_interval`` seconds.
    With ``growing``, files may still be appended to, and each line is read once its line terminator is written.
    """
    files.require_disjoint_paths(spark, output, [input_path])
    feed = LiveFeed.from_csv(
        spark, input_path, books, batch_events, batch_files, batch_bytes, growing
    )
    return start_quotes(feed, output, flush_interval, per_book=True)


def _compute_order_changes(events: DataFrame, lanes: Sequence[int]) -> DataFrame:
    return OrderStateProcessor().apply(
        with_columns(events, note=rejection_note_sql("invalid", "NOT valid")), lanes
    )


def _get_order_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/orders", ORDER_SCHEMA, ORDER_KEY)
