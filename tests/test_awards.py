"""Tests for award rules (against hand-computed cases) and award jobs. Spins and malformed lines are synthetic."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spinbook.frames import create_small_dataframe
from spinbook.functions.money import Payout
from spinbook.jobs import awards as award_jobs
from spinbook.operators import awards, sessions
from spinbook.plans import spins as spin_queries
from spinbook.plans import spins_sql
from spinbook.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import START, random_spins, random_tables, table, write_tables

# Each player's (bet, win) in time order.
HISTORIES = {
    1: [(100, 5), (0, 10), (0, 20), (100, 0), (0, 25), (100, 0)],
    2: [(100, 0), (0, 10), (100, 0), (0, 40)],
    3: [(0, 10), (None, 7), (0, 20), (100, 0)],
    4: [(100, 50)],
    5: [(None, 9)],
    6: [(0, 15)],
    7: [(0, None), (100, 0)],
    8: [(0, -5), (100, 0)],
    9: [(100, 0), (0, -5)],
}


def create_spins_df(spark, histories: dict, seconds_apart: int = 500):
    rows = [
        {
            "datafile_date": "20240310",
            "id": player_id,
            "event_time": START + timedelta(seconds=i * seconds_apart),
            "play_bet": bet,
            "play_win": win,
        }
        for player_id, history in histories.items()
        for i, (bet, win) in enumerate(history)
    ]
    return table(spark, "spin_events", rows)


def test_null_bet_ends_run(spark):
    result = awards.best_runs(
        create_spins_df(spark, HISTORIES).selectExpr("*", "0 AS line_no")
    )
    assert dict(result.collect()) == {
        1: 30,
        2: 40,
        3: 20,
        4: 0,
        5: 0,
        6: 15,
        7: 0,
        8: -5,
        9: -5,
    }


def test_sessions_skip_null_bets_and_may_be_empty(spark):
    result = awards.find_best_sessions(create_spins_df(spark, HISTORIES))
    assert dict(result.collect()) == {
        1: 30,
        2: 40,
        3: 30,
        4: 0,
        6: 15,
        7: 0,
        8: 0,
        9: -5,
    }


def test_closed_sessions_require_subsequent_paid_spin(spark):
    result = awards.find_best_closed_sessions(create_spins_df(spark, HISTORIES))
    assert dict(result.collect()) == {1: 30, 2: 10, 3: 37, 6: None, 8: -5, 9: None}


def test_paid_spins_with_same_timestamp_create_empty_session(spark):
    tied_spins_df = create_spins_df(
        spark,
        {1: [(100, 0), (100, 0), (0, -5)], 2: [(100, 0), (0, -5)]},
        seconds_apart=0,
    )
    assert dict(awards.find_best_sessions(tied_spins_df).collect()) == {1: 0, 2: -5}


def test_dollars_are_rounded_once_half_away_from_zero(spark):
    dollars_by_chips = {
        "49999.99999": "0",
        "50000": "0.01",
        "-50000": "-0.01",
        "10050000": "1.01",
        "-49999.9": "0",
    }
    rows = [
        {"id": i, "best": Decimal(chips)} for i, chips in enumerate(dollars_by_chips)
    ]
    awards_df = awards.compute_rounded_awards(
        create_small_dataframe(spark, rows, "id bigint, best decimal(38,5)"),
        Payout(multiplier=1),
    )
    assert_same_rows(
        awards_df.drop("PlayerId"),
        [tuple(map(Decimal, pair)) for pair in dollars_by_chips.items()],
    )


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (sessions.label_runs, spins_sql.SPIN_RUN_LABELS),
        (sessions.running_free_wins, spins_sql.RUNNING_FREE_WIN),
    ],
    ids=["runs", "running wins"],
)
def test_duplicate_spins_split_across_chunks_match_sql(
    spark, tmp_path, many_partitions, operator, sql
):
    duplicates = [
        {
            "id": 1,
            "event_time": START + timedelta(hours=1),
            "play_bet": 0,
            "play_win": 2,
        }
    ] * 400
    data_dir = write_tables(tmp_path, spin_events=random_spins(seed=2) + duplicates)
    assert_matches_sql(
        operator(read_table(spark, data_dir, "spin_events"), max_chunk_rows=100),
        sql,
        data_dir,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (spin_queries.awards_runs, spins_sql.AWARDS_BY_RUNS),
        (spin_queries.awards_input_order, spins_sql.AWARDS_IN_FILE_ORDER),
    ],
    ids=["by time", "in file order"],
)
def test_line_order_is_preserved_across_files_and_splits(
    spark, tmp_path, many_partitions, settings, query, sql
):
    data_dir = write_tables(tmp_path, spin_csv=random_tables(seed=4)["spin_csv"])
    settings("spark.sql.files.maxPartitionBytes", "1500")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_with_next_paid_spreads_skewed_key_across_partitions(
    spark, many_partitions, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    spins_df = spark.range(0, 32_001, numPartitions=32).selectExpr(
        "1L AS id",
        "TIMESTAMP_NTZ '2024-03-01 12:00:00' + make_interval(0, 0, 0, 0, 0, 0, int(id = 0)) AS event_time",
        "if(id = 0, 100L, 0L) AS play_bet",
        "CAST(2 AS DECIMAL(20,5)) AS play_win",
    )
    counts = (
        sessions.with_next_paid(spins_df)
        .groupBy(F.spark_partition_id(), "spins", "total_win")
        .count()
        .collect()
    )
    assert {(row.spins, row.total_win) for row in counts} == {(32_000, 64_000)}
    assert sum(row["count"] for row in counts) == 32_000
    assert max(row["count"] for row in counts) < 32_000 / 3


def test_awards_job_overwrites_output_and_quarantines_malformed_lines(spark, tmp_path):
    source, output, quarantine = (
        tmp_path / name for name in ("spins.csv", "awards", "quarantine")
    )
    source.write_text("7,t,0,1\n")
    award_jobs.compute_awards_from_csv(spark, str(source), str(output))
    source.write_text("2,t1,0,100\n1,t1,50,3\nnot a spin\n2,t2,0,150\n")

    assert (
        award_jobs.compute_awards_from_csv(
            spark, str(source), str(output), str(quarantine)
        )
        == 1
    )
    (part_file,) = output.glob("*.csv")
    assert part_file.read_text().splitlines() == [
        "PlayerId,ChipsAwarded,DollarsAwarded",
        "1,0.0,0.0",
        "2,750.0,7.5E-5",
    ]
    assert_same_rows(
        spark.read.parquet(str(quarantine)).drop("file"),
        [("not a spin", "field_count")],
    )


def test_best_sessions_view_is_replaced_on_each_call(spark):
    for win in (1, 2):
        award_jobs.create_best_sessions_view(create_spins_df(spark, {win: [(0, win)]}))
    assert_same_rows(spark.sql("SELECT * FROM best_sessions"), [(2, 2)])


def test_merge_keeps_max_win_regardless_of_order(spark, tmp_path):
    best_win_table = award_jobs.get_best_win_table(spark, str(tmp_path))
    first_batch = {1: [(0, 5)], 2: [(0, 9)]}
    second_batch = {1: [(0, 7)], 2: [(0, 1)], 3: [(0, -2)]}
    for histories in (first_batch, second_batch, first_batch):
        award_jobs.merge_daily_best_wins(
            best_win_table, create_spins_df(spark, histories)
        )
    assert dict(best_win_table.read().collect()) == {1: 7, 2: 9, 3: -2}
