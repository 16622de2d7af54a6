"""Tests that shuffle partition counts for events and quotes scale with feed size. All events are synthetic."""

from __future__ import annotations

import math
import re

import pytest

from spinbook.operators import chunked, models
from spinbook.operators.orders import build_ledger
from spinbook.plans import books, books_sql
from spinbook.sources.tables import read_table
from spinbook.workspace import materialize
from tests.comparing import assert_matches_sql
from tests.samples import random_feed, write_tables

TASK_ROWS = 60


@pytest.fixture
def data_dir(tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(chunked, "TASK_ROWS", TASK_ROWS)
    feed, book_rows = random_feed(seed=11)
    return write_tables(tmp_path, l3_feed=feed, books=book_rows)


@pytest.fixture
def ledger(spark, data_dir):
    return build_ledger(
        read_table(spark, data_dir, "l3_feed"), read_table(spark, data_dir, "books"), 50
    )


@pytest.fixture
def tasks(spark, ledger) -> int:
    """Return the expected partition count for the released events, which must exceed the session default."""
    num_partitions = math.ceil(ledger.frontiers.count_released() / TASK_ROWS)
    assert num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    return num_partitions


def get_shuffle_partition_counts(df, capsys) -> dict[str, set[int]]:
    """Return the partition counts of the planned hash shuffles, grouped by partitioning keys."""
    df.explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )
    return {
        keys: {int(count) for other_keys, count in shuffles if other_keys == keys}
        for keys, _ in shuffles
    }


def test_ledger_partition_count_includes_unreleased_events(
    spark, data_dir, ledger, tasks, settings, capsys
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    feed_tasks = math.ceil(read_table(spark, data_dir, "l3_feed").count() / TASK_ROWS)
    counts = get_shuffle_partition_counts(ledger.rows, capsys)
    assert (
        counts["book_id, chunk"] == {feed_tasks}
        and counts["order_id, side, book_id"] == {tasks}
        and feed_tasks > tasks
    )
    assert_matches_sql(ledger.rejected, books_sql.REJECTED_EVENTS, data_dir)


def test_crossed_episodes_partitions_scale_with_feed_size(
    spark, data_dir, tasks, capsys
):
    episodes_df = books.crossed_book_episodes(spark, data_dir)
    counts = get_shuffle_partition_counts(episodes_df, capsys)
    assert counts["book_id, chunk"] == counts["book_id, _lane"] == {tasks}
    assert_matches_sql(episodes_df, books_sql.CROSSED_EPISODES, data_dir)


def test_trades_with_quotes_partitions_scale_with_feed_size(
    spark, data_dir, tasks, capsys
):
    trades_df = books.trades_with_quotes(spark, data_dir)
    assert get_shuffle_partition_counts(trades_df, capsys)["book_id, chunk"] == {tasks}
    assert_matches_sql(trades_df, books_sql.TRADES_WITH_QUOTES, data_dir)


def test_mid_move_labelling_partitions_scale_with_feed_size(
    spark, data_dir, tasks, monkeypatch, capsys
):
    captured = {}
    monkeypatch.setattr(
        models,
        "materialize",
        lambda df, label: materialize(captured.setdefault(label, df), label),
    )
    scored_df = books.predict_mid_move(spark, data_dir).select("book_id", "seq_num")
    counts = get_shuffle_partition_counts(captured["quote-examples"], capsys)
    assert counts["book_id, chunk"] == counts["book_id, _lane"] == {tasks}
    assert_matches_sql(
        scored_df, f"SELECT book_id, seq_num FROM ({books_sql.QUOTES})", data_dir
    )


def test_quote_bars_partitions_scale_with_feed_size(spark, data_dir, tasks, capsys):
    bars_df = books.quote_bars(spark, data_dir)
    counts = get_shuffle_partition_counts(bars_df, capsys)
    assert counts["book_id, chunk"] == counts["book_id, _lane"] == {tasks}
    assert_matches_sql(bars_df, books_sql.QUOTE_BARS, data_dir)
