"""Test that streaming results match batch results across micro-batch boundaries, restarts and replays.

The events and malformed lines are synthetic.
"""

from __future__ import annotations

import gzip
import os
from datetime import timedelta
from pathlib import Path

import pytest

from spinbook.operators.market import with_vwap
from spinbook.plans import books_sql, streams
from spinbook.sources.tables import SCHEMAS, read_table
from spinbook.streaming import books, players, trade_bars
from spinbook.streaming.batches import create_file_stream_reader, get_shard_labels
from spinbook.streaming.feed import LiveFeed
from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    START,
    EXAMPLE_FEED,
    EXAMPLE_QUOTES,
    feed_line,
    make_feed_row,
    table,
    write_table,
)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch wrote its output but before it committed to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (
        last_commit,
        commits_dir / f".{last_commit.name}.crc",
        *sorted(output_dir.glob("progress/*.json"))[-1:],
    ):
        path.unlink(missing_ok=True)


def run_with_crashes(
    tmp_path: Path, table_name: str, batches: list[list[dict]], start_stream
) -> str:
    """Restart the stream for each input batch, simulating a crash that replays the second batch."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for n, rows in enumerate(batches):
        write_table(input_dir / f"{n}.parquet", table_name, rows)
        start_stream(str(input_dir), str(output_dir)).awaitTermination()
        if n == 1:
            delete_last_commit(output_dir)
            start_stream(str(input_dir), str(output_dir)).awaitTermination()
    return str(output_dir)


def make_table_stream_starter(spark, table_name: str, start_stream):
    return lambda input_dir, output_dir: start_stream(
        create_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(input_dir),
        output_dir,
        None,
    )


def test_writes_one_sorted_quote_file_per_book_per_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for book_id in range(8):
        (input_dir / f"book_id={book_id}").mkdir(parents=True)
        (input_dir / f"book_id={book_id}" / "feed.csv").write_text(
            "\n".join(["", *map(feed_line, EXAMPLE_FEED[::-1])])
        )

    books.start_quote_files(
        spark, str(input_dir), str(output_dir), flush_interval=None
    ).awaitTermination()

    for book_id in range(8):
        (part_file,) = output_dir.glob(f"quotes/*/book_id={book_id}/*.csv")
        seq_nums = [
            int(line.rpartition(",")[2])
            for line in part_file.read_text().splitlines()[1:]
        ]
        assert seq_nums == sorted(quote[0] for quote in EXAMPLE_QUOTES)


@pytest.fixture
def stored_state(spark, settings):
    """Return a reader for checkpointed state variables. ``step`` is the operator ID, numbered back from the sink."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )

    def read_state(output_dir: str, step: int, name: str):
        settings("spark.sql.streaming.stateStore.providerClass", provider)
        return spark.read.load(
            f"{output_dir}/checkpoint", "statestore", operatorId=step, stateVarName=name
        )

    return read_state


def get_state_store_metrics(query, metric: str) -> list[list[int]]:
    """Return a RocksDB state store metric for each non-empty micro-batch and stateful operator."""
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    return [
        [op.customMetrics[f"rocksdb{metric}"] for op in progress.stateOperators]
        for progress in batches
    ]


def test_stalled_book_does_not_increase_state_io_per_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    books_df = table(spark, "books", [{"book_id": 1, "start_seq": 63}])

    def ingest_events(seq_nums: range):
        rows = [
            make_feed_row(n, "ADD", str(n), "BUY", 1, 1, arrival_no=(n - 64) % 10_000)
            for n in seq_nums
        ]
        write_table(input_dir / f"{seq_nums.start}.parquet", "l3_feed", rows)
        return books.start_orders(
            LiveFeed.from_parquet(spark, str(input_dir), books_df, batch_events=640),
            output_dir,
            None,
        )

    query = ingest_events(range(64, 2624))
    assert (
        get_state_store_metrics(query, "GetCount") == [[0, 1]] * 4
        and get_state_store_metrics(query, "PutCount") == [[0, 4]] * 4
    )
    assert max(map(sum, get_state_store_metrics(query, "TotalBytesRead"))) < 500
    assert_same_rows(
        books.read_book_status(spark, output_dir), [(1, 63, 0, 2560, 0, "stalled")]
    )

    ingest_events(range(63, 64))
    assert_same_rows(
        books.read_book_status(spark, output_dir), [(1, 2624, 2561, 0, 0, "drained")]
    )
    assert books.read_resting_orders(spark, output_dir).count() == 2561


def test_stream_rejects_non_empty_output_dir_without_checkpoint(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "tables" / "books").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        books.start_quote_files(spark, f"{tmp_path}/inbox", f"{tmp_path}/tables")


def test_flush_report_accounts_for_all_events_and_idle_periods(
    spark, data_root, settings
):
    settings("spark.sql.streaming.numRecentProgressUpdates", "2")
    data_dir = f"{data_root}/sf0.001"
    report = (
        streams.stream_flush_report(spark, data_dir, flush_interval=0.5)
        .orderBy("poll_no")
        .collect()[-6:]
    )
    batches = report[::2]
    idle_periods = report[1::2]
    last_idle_period = report[-1]
    assert [batch.batch_id for batch in batches] == [0, 1, 2]
    for batch, period in zip(batches, idle_periods, strict=True):
        assert (period.status, period.arrived, period.waiting) == (
            "idle",
            0,
            batch.waiting,
        ) and period.idle_polls >= 1
    assert all(period.duration_ms > 0 for period in idle_periods[:2])
    processed_count = sum(batch.released + batch.rejected for batch in batches)
    input_count = sum(batch.arrived for batch in batches)
    assert (
        processed_count + last_idle_period.waiting
        == input_count
        == read_table(spark, data_dir, "l3_feed").count()
    )
    assert sum(batch.quotes for batch in batches) == len(
        run_sql(books_sql.QUOTES, data_dir)[1]
    )


def test_late_paid_spin_reduces_award(spark, tmp_path):
    def make_spin(minute: int, bet: int, win: int) -> dict:
        return {
            "id": 1,
            "event_time": START + timedelta(minutes=minute),
            "play_bet": bet,
            "play_win": win,
        }

    batches = [
        [make_spin(0, 0, 10), make_spin(40, 0, 30)],
        [make_spin(41, 0, 5)],
        [make_spin(20, 100, 0)],
    ]
    start_stream = make_table_stream_starter(spark, "spin_events", players.start_awards)
    output_dir = run_with_crashes(tmp_path, "spin_events", batches, start_stream)
    award_table = players.get_award_table(spark, output_dir)
    assert [
        award_table.read(before=version).first().ChipsAwarded for version in (1, 2, 3)
    ] == [120, 135, 105]


def test_late_install_includes_earlier_logins_and_duplicate_login_counts_once_for_retention(
    spark, tmp_path
):
    day3_login = {"id": 1, "login_date": START + timedelta(days=3), "revenue": 2}
    batches = [[day3_login], [day3_login | {"install_date": START}]]
    start_stream = make_table_stream_starter(
        spark, "player_logins", players.start_cohort_metrics
    )
    output_dir = run_with_crashes(tmp_path, "player_logins", batches, start_stream)
    assert_same_rows(
        players.get_cohort_table(spark, output_dir).read(),
        [(START.date(), 1, 1, 100, 4, 4.0)],
    )


def test_late_trade_updates_bar_and_duplicates_are_ignored(
    spark, tmp_path, stored_state
):
    def make_trade(arrival_no: int, seq_num: int, price: float) -> dict:
        return make_feed_row(
            seq_num, "TRADE", "a", "BUY", price, 1, arrival_no=arrival_no
        )

    batches = [
        [
            make_trade(2, 5, 77.0),
            make_trade(1, 5, 10.0),
            make_feed_row(6, "ADD", "b", "BUY", 1.0, 1, arrival_no=3),
        ],
        [make_trade(4, 5, 88.0), make_trade(5, 6, 99.0), make_trade(6, 2, 12.0)],
    ]
    start_stream = make_table_stream_starter(
        spark, "l3_feed", trade_bars.start_trade_bars
    )
    output_dir = run_with_crashes(tmp_path, "l3_feed", batches, start_stream)
    bars_df = with_vwap(trade_bars.get_bar_table(spark, output_dir).read())
    assert_same_rows(
        bars_df, [(1, START + timedelta(hours=1), 2, 2, 12.0, 12.0, 10.0, 10.0, 11.0)]
    )
    dedup_state_df = stored_state(output_dir, step=1, name="seen")
    assert_same_rows(
        dedup_state_df.select("user_map_key.*", "user_map_value.*"),
        [(1, 0, f"{0b1100100:x}")],
    )


def test_deduplicates_trades_when_clock_moves_backward(spark, tmp_path):
    def start_with_clock_skew(input_dir: str, output_dir: str):
        offset_file = Path(output_dir, "checkpoint", "offsets", "0")
        if offset_file.exists():
            offset_file.write_text(
                offset_file.read_text().replace(
                    '"batchTimestampMs":1', '"batchTimestampMs":9'
                )
            )
            offset_file.with_name(".0.crc").unlink(missing_ok=True)
        return make_table_stream_starter(spark, "l3_feed", trade_bars.start_trade_bars)(
            input_dir, output_dir
        )

    batches = [
        [make_feed_row(5, "TRADE", "a", "BUY", 10.0, 1, arrival_no=n)] for n in range(2)
    ]
    output_dir = run_with_crashes(tmp_path, "l3_feed", batches, start_with_clock_skew)
    assert trade_bars.get_bar_table(spark, output_dir).read().first().trades == 1
