"""Batch queries on a complete order-level (L3) feed and the order books built from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spinbook.jobs import feed_tools
from spinbook.jobs import quotes as quote_jobs
from spinbook.operators import feed_audit, levels, market, models, sequencing
from spinbook.operators.chunked import with_row_numbers
from spinbook.operators.orders import Ledger, build_ledger
from spinbook.operators.quotes import best_quotes
from spinbook.sources import feed_files
from spinbook.sources.csv_records import parse_feed, drop_headers
from spinbook.sources.tables import read_table
from spinbook.workspace import materialize, scratch_path


def read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed lines into typed columns, with an error reason for malformed lines."""
    return parse_feed(
        drop_headers(read_table(spark, data_dir, "feed_lines"), "book_id")
    ).drop("raw_line")


def normalize_l3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed row into an event with an operation, order ID, side, price and quantity."""
    return sequencing.normalize_feed(read_table(spark, data_dir, "l3_feed"))


def bbo_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch quote job and return each book's best bid and offer, one row per change."""
    scratch_dir = scratch_path(spark, "quotes")
    quote_jobs.write_quote_table(
        *_read_feed_and_books(spark, data_dir),
        f"{scratch_dir}/quotes",
        f"{scratch_dir}/quarantine",
    )
    return spark.read.schema(feed_files.PUBLISHED_QUOTE_SCHEMA).parquet(
        f"{scratch_dir}/quotes"
    )


def bbo_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-CSV quote job and read each quote back with its ``position`` in its book."""
    scratch_dir = scratch_path(spark, "quote-files")
    feed_files.restore_feed_files(
        read_table(spark, data_dir, "feed_lines"), f"{scratch_dir}/feed"
    )
    books = read_table(spark, data_dir, "books")
    quote_jobs.compute_quotes_from_csv(
        spark,
        f"{scratch_dir}/feed",
        f"{scratch_dir}/quotes",
        f"{scratch_dir}/quarantine",
        books,
    )
    return market.with_positions(
        feed_files.read_quote_files(spark, f"{scratch_dir}/quotes")
    )


def sort_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw feed files in sequence order, and read each line back with its ``position`` in its book."""
    scratch_dir = scratch_path(spark, "sorted-feed")
    feed_files.restore_feed_files(
        read_table(spark, data_dir, "feed_lines"), f"{scratch_dir}/feed"
    )
    feed_tools.sort_feed(
        spark,
        f"{scratch_dir}/feed",
        f"{scratch_dir}/sorted",
        f"{scratch_dir}/quarantine",
    )
    sorted_records = feed_files.read_records(
        feed_files.scan_lines(spark.read, f"{scratch_dir}/sorted"), keep_text=True
    ).records
    numbered = with_row_numbers(
        sorted_records.select("book_id", "line_no", "seq_num", "raw_line"),
        ["book_id"],
        "line_no",
    )
    return numbered.select("book_id", "position", "seq_num", "raw_line")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected events and return them with their rejection reasons."""
    ledger = _load_ledger(spark, data_dir)
    path = scratch_path(spark, "quarantine")
    quote_jobs.quarantine_rejects(ledger, path)
    return spark.read.schema(ledger.rejected.schema).parquet(path)


def sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's sequence gaps, duplicate sequence numbers and numbers below its start sequence."""
    return feed_audit.find_sequence_errors(*_read_feed_and_books(spark, data_dir))


def feed_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's out-of-order arrival statistics and peak reorder buffer size."""
    return feed_audit.compute_out_of_order_stats(*_read_feed_and_books(spark, data_dir))


def quote_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that would change if retransmissions replaced the events first received."""
    return feed_audit.compute_retransmission_effects(
        *_read_feed_and_books(spark, data_dir)
    )


def book_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's overfills, off-price trades and price levels that do not reconcile with their orders."""
    return feed_audit.check_book_integrity(_load_ledger(spark, data_dir))


def order_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price and remaining size before and after every event applied to it."""
    return _load_ledger(spark, data_dir).applied.select(
        "book_id",
        "seq_num",
        "op",
        "side",
        "order_id",
        "prev_price",
        "prev_qty",
        "new_price",
        "new_qty",
    )


def order_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's lifecycle from placement to fill or cancellation."""
    return market.build_order_lifecycles(_load_ledger(spark, data_dir))


def level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by price level, returning every level change with its validity interval."""
    return levels.history(_load_ledger(spark, data_dir))


def book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resting size at each price level of each book at the close, ranked from the best price."""
    feed, books = _read_feed_and_books(spark, data_dir)
    depth_with_symbols = levels.depth(build_ledger(feed, books)).join(books, "book_id")
    return depth_with_symbols.select(
        "book_id", "symbol", "side", "level_no", "price", "size", "cumulative_size"
    )


def depth_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the top five price levels of each side every 100 events."""
    return levels.snapshots(_load_ledger(spark, data_dir))


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars of each book's mid price, with the time-weighted spread."""
    ledger = _load_ledger(spark, data_dir)
    return market.build_mid_bars(
        best_quotes(ledger), row_count=ledger.frontiers.count_released()
    )


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each applied trade to the latest quote published before it."""
    ledger = _load_ledger(spark, data_dir).stored()
    trades = ledger.applied.where("op = 'TRADE'")
    quotes = materialize(best_quotes(ledger), "quotes")
    return market.join_trades_to_quotes(
        trades, quotes, row_count=ledger.frontiers.count_released()
    )


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a book's quotes were locked or crossed."""
    ledger = _load_ledger(spark, data_dir)
    return market.find_crossed_episodes(
        best_quotes(ledger), row_count=ledger.frontiers.count_released()
    )


def predict_mid_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the mid price rises after each quote, training on the morning of 14 March 2024."""
    ledger = _load_ledger(spark, data_dir)
    test_start = datetime(2024, 3, 14, 12)
    return models.mid_move(
        best_quotes(ledger),
        test_from=test_start,
        row_count=ledger.frontiers.count_released(),
    )


def _read_feed_and_books(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "l3_feed"), read_table(spark, data_dir, "books")


def _load_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return build_ledger(*_read_feed_and_books(spark, data_dir))
