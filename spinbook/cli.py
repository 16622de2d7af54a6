"""Command-line interface for running the recurring jobs from a scheduler or a shell."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spinbook.config import open_stores
from spinbook.functions.times import list_day_keys
from spinbook.jobs import daily_load
from spinbook.jobs.awards import (
    get_best_win_table,
    merge_daily_best_wins,
    compute_awards_from_csv,
    compute_awards_from_table,
)
from spinbook.jobs.export import export_tables
from spinbook.jobs.feed_tools import compare_quotes, sort_feed
from spinbook.jobs.logins import write_player_days
from spinbook.jobs.quotes import compute_quotes_from_csv
from spinbook.operators import cohorts, experiments
from spinbook.session import get_session
from spinbook.sources.datasets import LOGINS, SPINS
from spinbook.sources.day_table import read_stored
from spinbook.sources.experiment_csv import read_experiment
from spinbook.sources.files import replace_output, require_disjoint_paths
from spinbook.sources.manifest import register_files
from spinbook.streaming import players
from spinbook.streaming.batches import FLUSH_INTERVAL, running
from spinbook.streaming.books import BATCH_EVENTS, start_quote_files

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_DATASETS = {dataset.name: dataset for dataset in (SPINS, LOGINS)}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spinbook").setLevel(logging.INFO)
    return options.run(get_session(), options) or 0


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load dated JSON Lines files into their tables. Exits with 1 if any day fails to load."""
    config = json.loads(options.config.read_text())
    stores = open_stores(spark, config)
    report = daily_load.load_tables(
        spark,
        stores,
        options.table,
        options.start,
        options.end,
        config.get("quarantine"),
    )
    report.show(report.count(), truncate=False)
    return int(not report.where("status = 'failed'").isEmpty())


def _run_cohorts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute retention and revenue per install from a stored login table and write them as CSV."""
    build_report = (
        cohorts.install_weighted_report
        if options.per_install
        else cohorts.row_weighted_report
    )
    report = build_report(read_stored(spark, LOGINS, options.input)).orderBy(1)
    replace_output(
        report, options.output, "cohort-report", "csv", [options.input], header=True
    )


def _run_player_days(spark: SparkSession, options: argparse.Namespace) -> None:
    """Aggregate the stored login and spin tables by player and day, and write the result as Parquet."""
    require_disjoint_paths(spark, options.output, [options.logins, options.spins])
    logins = read_stored(spark, LOGINS, options.logins)
    spins = read_stored(spark, SPINS, options.spins)
    write_player_days(logins, spins, options.output)


def _run_awards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute free-spin awards from a headerless CSV of spins and write them as CSV."""
    compute_awards_from_csv(
        spark, options.input, options.output, options.quarantine, options.in_file_order
    )


def _run_table_awards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute awards and best closed sessions from the stored spin table and write them as CSV."""
    compute_awards_from_table(spark, options.input, options.output)


def _run_best_wins(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the best sessions in a date range of the stored spin table into the per-player best-win table."""
    spins = read_stored(spark, SPINS, options.input)
    spins_in_range = spins.where(
        spins.datafile_date.isin(list_day_keys(options.start, options.end))
    )
    merge_daily_best_wins(
        get_best_win_table(spark, options.output, options.buckets), spins_in_range
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the stored login and spin tables as plain Parquet for downstream consumers, with a summary."""
    export_tables(spark, {LOGINS: options.logins, SPINS: options.spins}, options.output)


def _run_experiment(spark: SparkSession, options: argparse.Namespace) -> None:
    """Summarize an experiment's CSV by group and by group and game."""
    summary = experiments.summarize_groups(
        read_experiment(spark, options.input, options.multi_line)
    )
    sorted_summary = summary.orderBy("level", "ab_group", "preferred_game")
    replace_output(
        sorted_summary,
        options.output,
        "experiment-summary",
        "csv",
        [options.input],
        header=True,
    )


def _run_sort_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite feed CSV files in sequence order."""
    sort_feed(spark, options.input, options.output, options.quarantine)


def _run_compare_quotes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare actual and expected quote CSV files. Exits with 1 if they differ or contain malformed lines."""
    comparison = compare_quotes(spark, options.actual, options.expected)
    if options.report:
        for name, df in vars(comparison).items():
            replace_output(
                df,
                f"{options.report}/{name}",
                "comparison",
                inputs=[options.actual, options.expected],
            )
    is_equal = comparison.is_equal()
    log.info("The quotes are %s", "equal" if is_equal else "not equal")
    return int(not is_equal)


def _run_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute best bids and offers from complete feed CSV files and write them as CSV."""
    quarantine_path = f"{options.output}/quarantine"
    books = _books(spark, options)
    compute_quotes_from_csv(
        spark, options.input, f"{options.output}/quotes", quarantine_path, books
    )


def _run_stream_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Watch a directory of feed CSV files and append best bids and offers, resuming where the last run stopped."""
    flush_interval = _get_flush_interval(options)
    books = _books(spark, options)
    read_options = {
        "batch_files": options.batch_files,
        "batch_bytes": options.batch_bytes,
        "growing": options.growing,
    }
    batch_events = options.batch_size or None
    _await_termination(
        start_quote_files(
            spark,
            options.input,
            options.output,
            batch_events,
            flush_interval,
            books,
            **read_options,
        )
    )


def _run_stream_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Watch a directory of dated JSON Lines files, ingest valid records and quarantine malformed lines."""
    require_disjoint_paths(spark, options.output, [options.input])
    dataset = replace(_DATASETS[options.table], folder=options.input)
    read_options = {
        "batch_files": options.batch_files,
        "batch_bytes": options.batch_bytes,
        "growing": options.growing,
    }
    _await_termination(
        players.start_ingest(
            spark,
            dataset,
            options.output,
            flush_interval=_get_flush_interval(options),
            **read_options,
        )
    )


def _run_stream_awards(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the spins that stream-ingest stores, and keep every player's free-spin award current."""
    spins = players.get_ingested_source(
        spark, SPINS, options.input, options.batch_bytes
    )
    _await_termination(
        players.start_awards(spins, options.output, _get_flush_interval(options))
    )


def _run_stream_cohorts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Follow the logins that stream-ingest stores, and keep retention and revenue per install current."""
    logins = players.get_ingested_source(
        spark, LOGINS, options.input, options.batch_bytes
    )
    _await_termination(
        players.start_cohort_metrics(
            logins, options.output, _get_flush_interval(options)
        )
    )


def _get_flush_interval(options: argparse.Namespace) -> float | None:
    return None if options.once else options.flush_interval


def _await_termination(query: StreamingQuery) -> None:
    with running(query), suppress(KeyboardInterrupt):
        query.awaitTermination()


def _run_announce(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register complete files in a landing directory's manifest, so streams never have to list the directory."""
    log.info("Announced %d files", register_files(spark, options.folder, options.names))


def _books(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(options.books) if options.books else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    load = add_command("load", _run_load)
    load.add_argument("config", type=Path, help="JSON file that lists the tables")
    load.add_argument("table", nargs="?", help="default: all tables")
    best_wins = add_command("best-wins", _run_best_wins, "input", "output")
    best_wins.add_argument(
        "--buckets",
        type=int,
        help="buckets of a new table (default: the shuffle partitions)",
    )
    for subparser in (load, best_wins):
        subparser.add_argument(
            "--start",
            type=date.fromisoformat,
            help="first day, yyyy-mm-dd (default: yesterday)",
        )
        subparser.add_argument(
            "--end",
            type=date.fromisoformat,
            help="last day, inclusive (default: yesterday)",
        )

    cohort = add_command("cohorts", _run_cohorts, "input", "output")
    cohort.add_argument(
        "--per-install",
        action="store_true",
        help="weigh installs instead of login rows",
    )

    award = add_command("awards", _run_awards, "input", "output")
    award.add_argument("--quarantine", help="folder for the lines that cannot be read")
    award.add_argument(
        "--in-file-order",
        action="store_true",
        help="take spins as they stand instead of by time",
    )

    add_command("table-awards", _run_table_awards, "input", "output")
    add_command("player-days", _run_player_days, "logins", "spins", "output")
    add_command("export", _run_export, "logins", "spins", "output")
    add_command("announce", _run_announce, "folder").add_argument(
        "names", nargs="*", help="files or subfolders within the folder"
    )

    experiment = add_command("experiment", _run_experiment, "input", "output")
    experiment.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted labels",
    )

    sort = add_command("sort-feed", _run_sort_feed, "input", "output")
    sort.add_argument("--quarantine", help="folder for the lines that cannot be read")
    compare = add_command("compare-quotes", _run_compare_quotes, "actual", "expected")
    compare.add_argument(
        "--report",
        help="folder for the counts per book, the differing rows and the bad lines",
    )

    quotes = add_command("quotes", _run_quotes, "input", "output")
    stream_quotes = add_command("stream-quotes", _run_stream_quotes, "input", "output")
    for subparser in (quotes, stream_quotes):
        subparser.add_argument(
            "--books",
            help="Parquet table of book_id and start_seq (default: the smallest number)",
        )
    stream_quotes.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_EVENTS,
        help="most events in one batch; 0 for any",
    )

    stream_ingest = add_command("stream-ingest", _run_stream_ingest, "input", "output")
    stream_ingest.add_argument(
        "--table", choices=_DATASETS, default=SPINS.name, help="what the files hold"
    )
    for subparser in (stream_quotes, stream_ingest):
        subparser.add_argument(
            "--batch-files",
            type=int,
            help="most files in one batch (default: all new ones)",
        )
        subparser.add_argument(
            "--growing",
            action="store_true",
            help="follow files that are still being appended to",
        )

    stream_awards = add_command("stream-awards", _run_stream_awards, "input", "output")
    stream_cohorts = add_command(
        "stream-cohorts", _run_stream_cohorts, "input", "output"
    )
    for subparser in (stream_quotes, stream_ingest, stream_awards, stream_cohorts):
        subparser.add_argument(
            "--batch-bytes",
            type=int,
            help="about the most bytes in one batch (default: any)",
        )
        subparser.add_argument(
            "--flush-interval",
            type=float,
            default=FLUSH_INTERVAL,
            help="seconds between polls",
        )
        subparser.add_argument(
            "--once",
            action="store_true",
            help="stop when the files that are there have been handled",
        )
    return parser
