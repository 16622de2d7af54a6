"""Test pipelines from raw files through streaming ingestion to downstream streams. The truncated line is synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spinbook import cli
from spinbook.operators import awards, cohorts
from spinbook.operators.market import with_vwap
from spinbook.plans import streams_sql
from spinbook.sources.datasets import LOGINS, SPINS
from spinbook.sources.tables import SCHEMAS
from spinbook.streaming import players, trade_bars
from spinbook.streaming.landed import LandedFiles
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_streams import delete_last_commit


@pytest.fixture(autouse=True)
def in_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def read_sample_bytes(data_root: str, table_name: str) -> bytes:
    lines = pq.read_table(f"{data_root}/sf0.001/{table_name}.parquet")[
        "raw_line"
    ].to_pylist()
    return "".join(f"{line}\n" for line in lines).encode()


def write_landed_file(path: Path, data: bytes) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(data)


def test_awards_track_growing_spin_file_and_count_replayed_ingest_batch_once(
    spark, tmp_path, data_root
):
    spin_file = tmp_path / "landing" / "Events_20240301.jsn"
    ingest_dir = tmp_path / "spins"
    output_dir = str(tmp_path / "awards")
    content = read_sample_bytes(data_root, "spin_lines")
    dataset = replace(SPINS, folder=str(spin_file.parent))

    def run_pipeline() -> None:
        players.start_ingest(
            spark, dataset, str(ingest_dir), flush_interval=None, growing=True
        ).awaitTermination()
        cli.main(["stream-awards", str(ingest_dir), output_dir, "--once"])

    write_landed_file(spin_file, content[: len(content) // 2])
    run_pipeline()
    delete_last_commit(ingest_dir)
    write_landed_file(spin_file, content)
    run_pipeline()

    spins_df = spark.read.parquet(f"{ingest_dir}/table")
    assert (
        len(list(ingest_dir.glob("table/_manifest/[0-9]*")))
        == spins_df.select("batch_id").distinct().count()
        == 2
    )
    expected = awards.compute_rounded_awards(
        awards.find_best_sessions(spins_df)
    ).collect()
    assert any(row.ChipsAwarded for row in expected)
    assert_same_rows(players.get_award_table(spark, output_dir).read(), expected)


def test_cohort_stream_continues_after_batch_with_no_valid_records(
    spark, tmp_path, data_root
):
    landing_dir = tmp_path / "landing"
    ingest_dir = str(tmp_path / "logins")
    output_dir = str(tmp_path / "cohorts")
    write_landed_file(landing_dir / "Players_20240301.jsn", b'{"id": 1, "cut off')
    write_landed_file(
        landing_dir / "Players_20240302.jsn",
        read_sample_bytes(data_root, "login_lines"),
    )

    cli.main(
        [
            "stream-ingest",
            str(landing_dir),
            ingest_dir,
            "--table",
            LOGINS.name,
            "--batch-files",
            "1",
            "--once",
        ]
    )
    cli.main(
        ["stream-cohorts", ingest_dir, output_dir, "--batch-bytes", "2000", "--once"]
    )

    cohort_table = players.get_cohort_table(spark, output_dir)
    expected = cohorts.install_weighted_report(
        spark.read.parquet(f"{ingest_dir}/table")
    ).collect()
    assert expected and cohort_table.next_version() > 1
    assert_same_rows(cohort_table.read(), expected)


def test_trade_bars_process_single_file_in_multiple_batches(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    output_dir = str(tmp_path / "bars")
    feed = LandedFiles(
        spark, f"{data_dir}/l3_feed.parquet", SCHEMAS["l3_feed"], batch_rows=1000
    )
    trade_bars.start_trade_bars(feed, output_dir, None).awaitTermination()

    bar_table = trade_bars.get_bar_table(spark, output_dir)
    assert bar_table.next_version() > 1
    assert_matches_sql(with_vwap(bar_table.read()), streams_sql.TRADE_BARS, data_dir)
