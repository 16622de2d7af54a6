"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from spinbook.operators import awards, cohorts, sessions
from spinbook.operators.orders import build_ledger
from spinbook.sources.datasets import SPINS
from spinbook.sources.json_records import flatten
from spinbook.sources.maxima_table import MaxValueTable
from spinbook.sources.tables import read_table


@pytest.fixture
def read(spark, data_root):
    return lambda table_name: read_table(spark, f"{data_root}/sf0.001", table_name)


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that executes a DataFrame with auto-broadcast disabled and returns its final plan."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return re.sub(
            r"#\d+L?", "", capsys.readouterr().out.partition("== Initial Plan ==")[0]
        )

    return get_final_plan


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each executed (not reused) hash shuffle, from the scan upwards."""
    return re.findall(r"- Exchange hashpartitioning\((.*), \d+\)", plan)[::-1]


def test_cohorts_aggregate_logins_by_player_day_without_join(read, plan_of):
    plan = plan_of(cohorts.row_weighted_report(read("player_logins")))
    assert get_shuffle_keys(plan) == ["id, day", "id", "install_day"]
    assert "Join" not in plan


def test_awards_prune_columns_and_shuffle_only_chunk_summaries_by_player(read, plan_of):
    plan = plan_of(awards.find_best_sessions(read("spin_events")))
    assert "FileScan parquet [id,event_time,play_bet,play_win]" in plan
    assert "IsNotNull(play_bet)" in plan
    assert get_shuffle_keys(plan) == ["id, event_time, kind", "id, chunk", "id"]


@pytest.mark.parametrize(
    "operator",
    [sessions.label_runs, sessions.running_free_wins, sessions.with_next_paid],
)
def test_rows_and_chunk_summaries_reuse_exchange(read, plan_of, operator):
    assert "ReusedExchange" in plan_of(operator(read("spin_events")))


def test_raw_events_are_scanned_and_shuffled_once_and_never_by_book_alone(
    read, plan_of
):
    plan = plan_of(build_ledger(read("l3_feed"), read("books"), chunk_events=50).rows)
    assert plan.count("l3_feed.parquet") == 1 and "ReusedExchange" in plan
    # Besides events, only frontiers and chunk-boundary orders are shuffled (the latter by order, then back by chunk).
    assert sorted(get_shuffle_keys(plan)) == ["book_id, chunk"] * 3 + [
        "order_id, side, book_id"
    ]


def test_large_book_is_spread_across_partitions(read, many_partitions):
    applied_df = build_ledger(read("l3_feed"), read("books"), chunk_events=10).applied
    counts_df = (
        applied_df.selectExpr("book_id", "spark_partition_id() AS task")
        .distinct()
        .groupBy("book_id")
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) >= 5


def test_filter_after_flatten_does_not_reparse_json(read, plan_of):
    plan = plan_of(flatten(read("spin_lines"), SPINS).where("error IS NULL AND id > 0"))
    fallback_parse_count = plan.count("misfit) THEN from_json(StructField(record")
    assert (
        plan.count("from_json(StructField(record") - fallback_parse_count
        == plan.count("lengthOfJsonArray")
        == 1
    )
    assert fallback_parse_count == 1


def test_max_value_merge_prunes_buckets_and_does_not_shuffle_target(
    spark, tmp_path, plan_of
):
    table = MaxValueTable(spark, str(tmp_path), "id bigint, win bigint", buckets=16)
    table.merge(spark.range(20_000).selectExpr("id", "id AS win"))

    multi_key_plan = plan_of(
        table.winners(spark.range(0, 30_000, 10).selectExpr("id", "500L AS win"))
    )
    source_side, _, target_side = multi_key_plan.partition("Range (")
    assert (
        source_side.count("Exchange") == 1
        and "Exchange" not in target_side
        and "Sort" not in multi_key_plan
    )
    assert "Bucketed: true" in target_side
    single_key_plan = plan_of(
        table.winners(spark.range(7, 8).selectExpr("id", "9L AS win"))
    )
    assert "SelectedBucketsCount: 1 out of 16" in single_key_plan
    assert "Exchange" not in plan_of(table.read())
