"""Batch jobs that compute quotes from a bounded order-level feed and quarantine rejected events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinbook.frames import aggregate_by
from spinbook.operators.orders import Ledger, build_ledger
from spinbook.operators.quotes import as_published, best_quotes
from spinbook.sources import feed_files, files
from spinbook.workspace import materialize, run_concurrently, scratch_scope


def write_quote_table(
    feed: DataFrame, books: DataFrame, output_path: str, quarantine_path: str
) -> None:
    """Overwrite ``output_path`` with the feed's quotes and ``quarantine_path`` with its rejected events, as Parquet."""
    spark = feed.sparkSession
    with scratch_scope(spark):
        ledger = build_ledger(feed, books).stored()
        run_concurrently(
            spark,
            lambda: files.replace_output(
                as_published(best_quotes(ledger)), output_path, "quotes"
            ),
            lambda: quarantine_rejects(ledger, quarantine_path),
        )


def compute_quotes_from_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    books: DataFrame | None = None,
) -> None:
    """Compute quotes from a CSV feed and write them as CSV, in the layout of :mod:`spinbook.sources.feed_files`.

    If ``books`` is omitted, each book starts at its minimum sequence number. Malformed lines are written to
    ``<quarantine_path>/lines`` and rejected events to ``<quarantine_path>/events``. A rerun overwrites all outputs.
    """
    for path in (output_path, quarantine_path):
        files.require_disjoint_paths(spark, path, [input_path])
    with scratch_scope(spark):
        with files.many_small_files(spark):
            parsed = feed_files.read_records(
                feed_files.scan_lines(spark.read, input_path)
            )
        feed = parsed.records.withColumnRenamed("line_no", "arrival_no")
        books = (
            aggregate_by(feed, ["book_id"], start_seq="min(seq_num)")
            if books is None
            else books
        )
        ledger = build_ledger(feed, books).stored()
        quotes, *_ = run_concurrently(
            spark,
            lambda: materialize(best_quotes(ledger), "quotes"),
            lambda: files.replace_output(
                parsed.bad_lines, f"{quarantine_path}/lines", "bad-lines"
            ),
            lambda: quarantine_rejects(ledger, f"{quarantine_path}/events"),
        )
        feed_files.write_quote_files(as_published(quotes), output_path)


def quarantine_rejects(ledger: Ledger, path: str) -> None:
    """Overwrite ``path`` with the rejected events and their rejection reasons."""
    files.replace_output(ledger.rejected, path, "rejected-events")
