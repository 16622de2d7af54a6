"""Test that partition counts scale with input size for stages whose rows fan out after a shuffle."""

from __future__ import annotations

import re

from spinbook.operators import awards, chunked


def get_repartition_counts(partition_keys: str, df, capsys) -> set[int]:
    df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({partition_keys}, (\d+)\), REPARTITION_BY_NUM",
                plan,
            ),
        )
    )


def test_compare_session_rules_scales_partitions_with_spin_count(
    spark, monkeypatch, capsys
):
    spins_df = spark.range(1100).selectExpr(
        "id % 7 AS id",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + id * INTERVAL 1 MINUTE AS event_time",
        "array(0L, 0L, NULL, 0L, 5L)[int(id % 5)] AS play_bet",
        "CAST(id AS DECIMAL(20,5)) AS play_win",
    )
    expected = sorted(awards.compare_session_rules(spins_df).collect())
    monkeypatch.setattr(chunked, "TASK_ROWS", 100)
    comparison_df = awards.compare_session_rules(spins_df)
    assert get_repartition_counts("id, chunk", comparison_df, capsys) == {11}
    assert sorted(comparison_df.collect()) == expected and len(expected) == 7
