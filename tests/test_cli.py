"""End-to-end tests for the CLI commands. All input is synthetic."""

from __future__ import annotations

import json
import uuid

import pytest

from spinbook import cli
from tests.samples import EXAMPLE_FEED, EXAMPLE_QUOTES, feed_line


@pytest.fixture(autouse=True)
def in_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def read_csv_data_lines(directory) -> list[str]:
    return [
        line
        for part_file in sorted(directory.rglob("*.csv"))
        for line in part_file.read_text().splitlines()[1:]
    ]


def test_partial_load_failure_sets_exit_code_and_cohorts_use_loaded_logins(tmp_path):
    login = {
        "id": 1,
        "LoginDate": "2024-03-04",
        "InstallDate": "2024-03-01T10:00:00",
        "Revenue": 1.5,
    }
    (tmp_path / "Players_20240305.jsn").write_text(json.dumps(login))
    (tmp_path / "Players_20240306.jsn").write_text("upload interrupted")
    tables = {"player_logins": {"folder": str(tmp_path)}}
    config = {
        "warehouse": f"{tmp_path}/tables",
        "table_prefix": f"t{uuid.uuid4().hex}_",
        "tables": tables,
    }
    (tmp_path / "config.json").write_text(json.dumps(config))

    assert (
        cli.main(
            [
                "load",
                f"{tmp_path}/config.json",
                "--start",
                "2024-03-05",
                "--end",
                "2024-03-06",
            ]
        )
        == 1
    )
    assert (
        cli.main(["cohorts", f"{tmp_path}/tables/player_logins", f"{tmp_path}/report"])
        == 0
    )
    assert read_csv_data_lines(tmp_path / "report") == ["2024-03-01,100.00,1.5"]


def test_awards(tmp_path):
    (tmp_path / "spins.txt").write_text("1,2024-03-01 10:00:00,0,1000000\n")
    assert cli.main(["awards", f"{tmp_path}/spins.txt", f"{tmp_path}/awards"]) == 0
    assert read_csv_data_lines(tmp_path / "awards") == ["1,3000000.0,0.3"]


def test_experiment(tmp_path):
    (tmp_path / "export.txt").write_text(
        "Group,PlayerId,PreferredGame,Spins,MeanWager,Spend\nA,1,,4,2.5,0\n"
    )
    assert (
        cli.main(["experiment", f"{tmp_path}/export.txt", f"{tmp_path}/summary"]) == 0
    )
    assert read_csv_data_lines(tmp_path / "summary") == [
        "group,A,,1,1,4,2.5,0.0,4.0,2.5,0.0"
    ]


@pytest.mark.parametrize(
    "command", [["quotes"], ["stream-quotes", "--once"]], ids=["batch", "stream"]
)
def test_quotes(tmp_path, command):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "day.csv").write_text(
        "\n".join(["a header", *map(feed_line, EXAMPLE_FEED)])
    )
    assert cli.main([*command, f"{tmp_path}/feed", f"{tmp_path}/output"]) == 0
    assert len(read_csv_data_lines(tmp_path / "output" / "quotes")) == len(
        EXAMPLE_QUOTES
    )


def test_downstream_commands_read_loaded_spins(spark, tmp_path):
    def make_spin_json(second: int, bet: int, win: int) -> str:
        play = {"bet": bet, "win": win}
        event_time = f"2024-03-05 10:00:0{second}"
        return json.dumps(
            {
                "id": 1,
                "EvtDatetime": event_time,
                "play": play,
                "altId": {},
                "device": {"type": {}},
            }
        )

    (tmp_path / "Events_20240305.jsn").write_text(
        "\n".join(
            [
                make_spin_json(0, 0, 7),
                make_spin_json(1, 5, 0),
                make_spin_json(2, 0, 1_000_000),
            ]
        )
    )
    tables = {
        name: {"folder": str(tmp_path)} for name in ("player_logins", "spin_events")
    }
    config = {
        "warehouse": f"{tmp_path}/tables",
        "table_prefix": f"t{uuid.uuid4().hex}_",
        "tables": tables,
    }
    (tmp_path / "config.json").write_text(json.dumps(config))
    logins_path, spins_path = (f"{tmp_path}/tables/{name}" for name in tables)

    for _ in range(2):
        assert (
            cli.main(
                [
                    "load",
                    f"{tmp_path}/config.json",
                    "--start",
                    "2024-03-05",
                    "--end",
                    "2024-03-05",
                ]
            )
            == 0
        )
        assert cli.main(["table-awards", spins_path, f"{tmp_path}/awards"]) == 0
    assert read_csv_data_lines(tmp_path / "awards") == ["1,3000000.00000,0.30,7.00000"]
    assert cli.main(["player-days", logins_path, spins_path, f"{tmp_path}/days"]) == 0
    assert spark.read.parquet(f"{tmp_path}/days").select(
        "logins", "spins", "free_spins"
    ).collect() == [(0, 3, 2)]
    assert cli.main(["export", logins_path, spins_path, f"{tmp_path}/export"]) == 0
    assert [
        spark.read.parquet(f"{tmp_path}/export/{name}").count() for name in tables
    ] == [0, 3]
    assert (
        cli.main(
            [
                "best-wins",
                spins_path,
                f"{tmp_path}/wins",
                "--start",
                "2024-03-05",
                "--end",
                "2024-03-05",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/wins").collect() == [(1, 1_000_000)]


def test_sort_feed_is_idempotent_and_preserves_quotes(tmp_path):
    conflicting_duplicate = feed_line(EXAMPLE_FEED[2] | {"add_qty": '"77"'}) + ",extra"
    lines = [feed_line(row) for row in EXAMPLE_FEED]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "day.csv").write_text(
        "\n".join(["", *lines[::-1], "3,cut off", " ", conflicting_duplicate])
    )

    for source, target in (("feed", "sorted"), ("sorted", "again")):
        assert (
            cli.main(["sort-feed", f"{tmp_path}/{source}", f"{tmp_path}/{target}"]) == 0
        )
        parts = [
            part.read_text().splitlines()
            for part in sorted((tmp_path / target).glob("book_id=0/part-*"))
        ]
        assert {part[0] for part in parts} == {""}
        assert [line for part in parts for line in part[1:]] == [
            *lines[:3],
            conflicting_duplicate,
            *lines[3:],
        ]
        assert (
            cli.main(["quotes", f"{tmp_path}/{source}", f"{tmp_path}/of-{source}"]) == 0
        )
    assert len(read_csv_data_lines(tmp_path / "of-feed" / "quotes")) == len(
        EXAMPLE_QUOTES
    )
    assert (
        cli.main(
            [
                "compare-quotes",
                f"{tmp_path}/of-sorted/quotes",
                f"{tmp_path}/of-feed/quotes",
            ]
        )
        == 0
    )


@pytest.mark.parametrize(
    ("actual", "exit_code", "counts"),
    [
        (["t,1e1,11.50,5.0,04,3", "t,10,11,5,4,2"], 0, (2, 2, 0, 0, 0, None, True)),
        (["t,10,11,5,4,2"] * 3 + ["t,10,11.5,5,9,3"], 1, (2, 4, 1, 3, 2, 2, False)),
        (
            ["t,10,11,5,4,2", "t,10,11.5,5,4,3", "t,10,cut off"],
            1,
            (2, 2, 0, 0, 0, None, True),
        ),
    ],
    ids=["respelled", "doubled and changed", "unreadable line"],
)
def test_compare_quotes(spark, tmp_path, actual, exit_code, counts):
    (tmp_path / "expected.csv").write_text(
        "header\nt,10.0,11.0,5,4,2\nt,10.0,11.5,5,4,3"
    )
    (tmp_path / "actual.csv").write_text("\n".join(["header", *actual]))
    args = [
        f"{tmp_path}/actual.csv",
        f"{tmp_path}/expected.csv",
        "--report",
        f"{tmp_path}/report",
    ]
    assert cli.main(["compare-quotes", *args]) == exit_code
    assert spark.read.parquet(f"{tmp_path}/report/books").collect() == [(0, *counts)]
