"""Test the built-in queries on small synthetic datasets against manually calculated expected results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import sqrt

import pytest

from spinbook.plans import books, cohorts, experiments, loading, spins, streams
from tests.comparing import assert_same_rows
from tests.result_schemas import assert_declared_schema
from tests.samples import NAN, make_feed_row, write_tables

MILLION = 1_000_000
LOGINS, SPINS = "player_logins", "spin_events"
D1, D2, D4, D5 = (date(2024, 3, day) for day in (1, 2, 4, 5))
M1, M2, M4, M5, EARLY, LOADED, LATE = (
    datetime(2024, 3, day) for day in (1, 2, 4, 5, 3, 6, 8)
)


def at(minutes: int, seconds: int = 0) -> datetime:
    return datetime(2024, 3, 1, 10) + timedelta(minutes=minutes, seconds=seconds)


STORED_LOGINS = [
    ("20240301", 1, M1, M1, 2),
    ("20240302", 1, M2, M1, 0),
    ("20240302", 2, M1, M2, None),
    ("20240302", None, M2, M1, -1),
    ("20240305", 1, M4, M1, 4),
    ("20240305", 1, M4, M1, 4),
]
LOGINS_FROM_FILES = [STORED_LOGINS[0], STORED_LOGINS[4], ("20240305", 2, M5, M2, 3)]
INPUT_FILES = {
    "Players_20240301.jsn": EARLY,
    "Players_20240305.jsn": LATE,
    "Players_20240307.jsn": LATE,
    "Events_20240301.jsn": LATE,
}
STORED_SPINS = [
    (1, at(0), 100, 5),
    (1, at(1), 0, MILLION),
    (1, at(2), None, 7),
    (1, at(32), 0, 2 * MILLION),
    (1, at(63), 100, 0),
    (3, at(0), 50, None),
]
EXPORTED_SPINS = ["1,t,0,5", "1,t,0,6", "2,t,0,-1", "1,t,0,9", "3,t,5,0"]
EXPERIMENT_ROWS = [
    (1, "A", "Reef", 2, 1.0, 0.0),
    (2, "A", "Reef", 4, NAN, 0.0),
    (2, "b", None, None, None, None),
    (3, "B", "Reef", 10, -1.0, None),
    (4, "B", "Dune", 20, 3.0, 6.0),
]
EXPECTED_SUMMARY = [
    ("group", "A", None, 2, 2, 6, 1.0, 0.0, 3.0, 1.0, 0.0),
    ("group", "B", None, 2, 2, 30, 2.0, 6.0, 15.0, 1.0, 6.0),
    ("group", "b", None, 1, 1, 0, 0.0, 0.0, None, None, None),
    ("group_game", "A", "Reef", 2, 2, 6, 1.0, 0.0, 3.0, 1.0, 0.0),
    ("group_game", "B", "Reef", 1, 1, 10, -1.0, 0.0, 10.0, -1.0, None),
    ("group_game", "B", "Dune", 1, 1, 20, 3.0, 6.0, 20.0, 3.0, 6.0),
]
# Listed in arrival order. The book's start_seq is 1, and sequence number n has an event time offset of 10 * n seconds.
EVENTS = [
    (2, "ADD", "x", "SELL", 11.0, 4),
    (1, "ADD", "a", "BUY", 10.0, 5),
    (3, "TRADE", "a", "BUY", 10.0, 2),
    (3, "TRADE", "a", "BUY", 10.0, 1),
    (4, "UPDATE", "a", "BUY", 12.0, 1),
    (7, "ADD", "b", "BUY", 1.0, 1),
    (5, "DELETE", "z", "SELL", 0.0, 0),
    (0, "ADD", "c", "BUY", 1.0, 1),
]
EXPECTED_QUOTES = [
    (1, "2024-03-01 10:00:20.000000 UTC", 10.0, 11.0, 5, 4, 2),
    (1, "2024-03-01 10:00:30.000000 UTC", 10.0, 11.0, 3, 4, 3),
    (1, "2024-03-01 10:00:40.000000 UTC", 12.0, 11.0, 1, 4, 4),
]

EXPECTED_BY_QUERY = {
    loading.daily_load_logins: [*STORED_LOGINS[1:4], *LOGINS_FROM_FILES],
    loading.stale_days: [
        (LOGINS, "20240301", EARLY, LOADED, 1, "current"),
        (LOGINS, "20240302", None, LOADED, 3, "no_file"),
        (LOGINS, "20240305", LATE, LOADED, 2, "stale"),
        (LOGINS, "20240307", LATE, None, 0, "not_loaded"),
        (SPINS, "20240301", LATE, LOADED, 6, "stale"),
    ],
    loading.reconcile_load: [
        (LOGINS, "20240301", 1, 0, 1, 0, 0),
        (LOGINS, "20240305", 2, 0, 2, 1, 1),
        (LOGINS, "20240307", 0, 1, 0, 0, 0),
        (SPINS, "20240301", 0, 0, 6, 0, 6),
    ],
    loading.reload_stale_days: [
        (LOGINS, "20240301", "skipped", 1, 2),
        (LOGINS, "20240302", "skipped", 3, -1),
        (LOGINS, "20240305", "loaded", 2, 7),
        (LOGINS, "20240307", "failed", 0, 0),
        (SPINS, "20240301", "cleared", 0, 0),
    ],
    loading.merge_login_days: [
        (1, D1, M1, 2, "20240301", "file"),
        (1, D2, M1, 0, "20240302", "stored"),
        (1, D4, M1, 4, "20240305", "file"),
        (2, D1, M2, None, "20240302", "stored"),
        (2, D5, M2, 3, "20240305", "file"),
    ],
    loading.files_to_awards: [(1, 0, 0, -9 * MILLION), (3, 0, 0, 0)],
    loading.late_arrival_profile: [
        (SPINS, 0, 6, 1.0),
        (LOGINS, 0, 3, 0.5),
        (LOGINS, 1, 3, 1.0),
    ],
    loading.login_quality: [
        ("20240301", 1, 0, 0, 0, 0, 0),
        ("20240302", 3, 1, 2, 1, 0, 0),
        ("20240305", 2, 0, 0, 0, 0, 1),
    ],
    loading.cohort_refresh_after_load: [
        (D1, 75, 18 / 4, Decimal("88.89"), 80 / 9),
        (D2, 100, 3.0, 0, 0.0),
    ],
    cohorts.install_facts: [(1, D1, 4, 2, 10), (2, D2, 1, 0, None)],
    cohorts.cohort_player_metrics: [(D1, 1, 1, 100, 10, 10.0), (D2, 1, 0, 0, 0, 0.0)],
    cohorts.cohort_curves: [
        (D1, 0, 1, 1, 100.0, 2, 2.0),
        (D1, 1, 1, 1, 100.0, 2, 2.0),
        (D1, 2, 1, 0, 0.0, 2, 2.0),
        (D1, 3, 1, 1, 100.0, 10, 10.0),
        *((D2, age, 1, 0, 0.0, 0, 0.0) for age in range(3)),
    ],
    cohorts.daily_activity: [
        (D1, 2, 1, 1, 2, 1.0, 2),
        (D2, 1, 0, 0, 0, 0.0, 2),
        (D4, 1, 0, 1, 8, 8.0, 2),
    ],
    cohorts.login_streaks: [
        (1, D1, D2, 2, 2, 1),
        (1, D4, D4, 1, 8, None),
        (2, D1, D1, 1, 0, None),
    ],
    spins.awards_runs: [(1, 60.0, 6e-6), (2, -3.0, -3e-7), (3, 0.0, 0.0)],
    spins.awards_input_order: [(1, 33.0, 3.3e-6), (2, -3.0, -3e-7)],
    spins.awards_rule_diff: [(1, 2 * MILLION, 3 * MILLION, 3_000_007, 3_000_021)],
    spins.awards_upsert_keep_max: [
        (1, 3 * MILLION, None, "inserted"),
        (3, 0, None, "inserted"),
    ],
    spins.award_cost_by_cohort: [
        (D1, 1, 1, Decimal("0.90"), 10, 0.09),
        (D2, 1, 0, 0, 0, None),
        (None, 1, 0, 0, 0, None),
    ],
    spins.players_without_free_spins: [(2, 0, None, 1), (3, 1, at(0), 0)],
    spins.spin_run_labels: [
        (1, 1, at(0), 100, 5, True, 1),
        (1, 2, at(1), 0, MILLION, True, 2),
        (1, 3, at(2), None, 7, True, 3),
        (1, 4, at(32), 0, 2 * MILLION, True, 4),
        (1, 5, at(63), 100, 0, True, 5),
        (3, 1, at(0), 50, None, True, 1),
    ],
    spins.running_free_win: [
        (1, 1, at(0), 100, 5, 0),
        (1, 2, at(1), 0, MILLION, MILLION),
        (1, 3, at(32), 0, 2 * MILLION, 3 * MILLION),
        (1, 4, at(63), 100, 0, 0),
        (3, 1, at(0), 50, None, 0),
    ],
    spins.free_spin_sessions: [
        (1, 1, at(1), at(1), 1, MILLION, 100, False),
        (1, 2, at(32), at(32), 1, 2 * MILLION, None, False),
    ],
    spins.play_sittings: [
        (1, 1, at(0), at(32), 32 * 60 * MILLION, 4, 2, 100, 3_000_012),
        (1, 2, at(63), at(63), 0, 1, 0, 100, 0),
        (3, 1, at(0), at(0), 0, 1, 0, 50, 0),
    ],
    spins.player_day_facts: [
        (1, D1, 1, 2, 5, 2, 200, 3_000_012, 2),
        (1, D2, 1, 0, 0, 0, 0, 0, 2),
        (1, D4, 2, 8, 0, 0, 0, 0, 10),
        (2, D1, 1, 0, 0, 0, 0, 0, 0),
        (3, D1, 0, 0, 1, 0, 50, 0, 0),
    ],
    spins.next_paid_spin: [
        (1, at(1), MILLION, at(63), 3, 3_000_007),
        (1, at(32), 2 * MILLION, at(63), 1, 2 * MILLION),
    ],
    spins.top_free_sessions: [(D1, 1, 1, at(32), 1, 2 * MILLION, 6 * MILLION)],
    spins.payout_by_device: [
        (D1, "phone", None, 6, 2, 2, 250, 3_000_012, 3 * MILLION, 12_000.048)
    ],
    spins.heavy_spinners: [
        ("player", "1", 5, 6),
        ("player", "3", 1, 6),
        ("device", "shared", 6, 6),
    ],
    spins.player_identity_clusters: [(1, 1, 2), (3, 1, 2)],
    experiments.read_experiment_csv: [
        ("PlayerId", 1, "integer", 5, 0),
        ("Group", 2, "text", 5, 0),
        ("PreferredGame", 3, "text", 5, 1),
        ("Spins", 4, "integer", 5, 1),
        ("MeanWager", 5, "float", 5, 1),
        ("Spend", 6, "float", 5, 2),
    ],
    experiments.ab_preview: [
        (position, *row) for position, row in enumerate(EXPERIMENT_ROWS, 1)
    ],
    experiments.ab_summary: EXPECTED_SUMMARY,
    experiments.ab_summary_csv: EXPECTED_SUMMARY,
    experiments.ab_describe: [
        ("spins", 4, 9.0, sqrt(196 / 3), 2.0, 3.5, 7.0, 12.5, 20.0),
        ("mean_wager", 3, 1.0, 2.0, -1.0, 0.0, 1.0, 2.0, 3.0),
        ("spend", 3, 2.0, sqrt(12), 0.0, 0.0, 0.0, 3.0, 6.0),
    ],
    experiments.ab_assignment_check: [
        ("all", None, 5, 0, 4, 1, 1, False),
        ("group", "A", 2, 0, 2, 0, 1, False),
        ("group", "B", 2, 0, 2, 0, 0, True),
        ("group", "b", 1, 0, 1, 0, 1, False),
    ],
    experiments.ab_metric_quality: [
        ("A", "spins", 2, 0, 0, 0, 2),
        ("A", "mean_wager", 2, 1, 0, 0, 1),
        ("A", "spend", 2, 0, 0, 2, 0),
        ("B", "spins", 2, 0, 0, 0, 2),
        ("B", "mean_wager", 2, 0, 1, 0, 1),
        ("B", "spend", 2, 1, 0, 0, 1),
        *(("b", metric, 1, 1, 0, 0, 0) for metric in ("spins", "mean_wager", "spend")),
    ],
    experiments.ab_lift: [
        ("all", None, "spins", 2, 2, 3.0, 15.0, 12.0, sqrt(2 / 2 + 50 / 2), True),
        ("all", None, "mean_wager", 1, 2, 1.0, 1.0, 0.0, None, None),
        ("all", None, "spend", 2, 1, 0.0, 6.0, 6.0, None, None),
        ("game", "Reef", "spins", 2, 1, 3.0, 10.0, 7.0, None, None),
        ("game", "Reef", "mean_wager", 1, 1, 1.0, -1.0, -2.0, None, None),
        ("game", "Reef", "spend", 2, 0, 0.0, None, None, None, None),
        ("game", "Dune", "spins", 0, 1, None, 20.0, None, None, None),
        ("game", "Dune", "mean_wager", 0, 1, None, 3.0, None, None, None),
        ("game", "Dune", "spend", 0, 1, None, 6.0, None, None, None),
    ],
    experiments.ab_game_mix: [
        ("A", "Reef", 2, 1.0, 1.5, 0.5 / sqrt(1.5), 4 / 3),
        ("A", "Dune", 0, 0.0, 0.5, -0.5 / sqrt(0.5), 4 / 3),
        ("B", "Reef", 1, 0.5, 1.5, -0.5 / sqrt(1.5), 4 / 3),
        ("B", "Dune", 1, 0.5, 0.5, 0.5 / sqrt(0.5), 4 / 3),
    ],
    experiments.ab_player_outcomes: [
        ("A", 1, 1, 1, 100.0, 10.0, 9 * MILLION),
        ("B", 2, 0, 0, None, None, 0),
    ],
    books.normalize_l3: [
        (n, 1, *event, at(0, 10 * event[0]), True) for n, event in enumerate(EVENTS, 1)
    ],
    books.bbo_batch: EXPECTED_QUOTES,
    books.feed_rejects: [
        (4, 1, 3, "repeat"),
        (6, 1, 7, "behind_gap"),
        (7, 1, 5, "unknown_order"),
        (8, 1, 0, "before_start"),
    ],
    books.sequence_audit: [
        (1, "gap", 6, 6, 1, False),
        (1, "repeat", 3, 3, 2, True),
        (1, "before_start", 0, 0, 1, False),
    ],
    books.feed_disorder: [(1, 6, 2, 2, 1)],
    books.quote_diff: [(1, 3, "changed", "bid_size")],
    books.book_integrity: [(1, 4, 0, 0, 0, 0)],
    books.order_state_history: [
        (1, 1, "ADD", "BUY", "a", None, None, 10.0, 5),
        (1, 2, "ADD", "SELL", "x", None, None, 11.0, 4),
        (1, 3, "TRADE", "BUY", "a", 10.0, 5, 10.0, 3),
        (1, 4, "UPDATE", "BUY", "a", 10.0, 3, 12.0, 1),
    ],
    books.order_lifecycles: [
        (1, 1, "BUY", "a", 4, 10.0, 5, 1, 1, 2, "resting", 30 * MILLION),
        (1, 2, "SELL", "x", 2, 11.0, 4, 0, 0, 0, "resting", 0),
    ],
    books.level_history: [
        (1, "BUY", 10.0, 1, 5, 5, 3),
        (1, "BUY", 10.0, 3, -2, 3, 4),
        (1, "BUY", 10.0, 4, -3, 0, None),
        (1, "BUY", 12.0, 4, 1, 1, None),
        (1, "SELL", 11.0, 2, 4, 4, None),
    ],
    books.book_depth: [(1, "S", "BUY", 1, 12.0, 1, 1), (1, "S", "SELL", 1, 11.0, 4, 4)],
    books.depth_snapshots: [(1, 5, "BUY", 1, 12.0, 1), (1, 5, "SELL", 1, 11.0, 4)],
    books.quote_bars: [(1, at(0), 3, 10.5, 11.5, 10.5, 11.5, (10 + 10 - 20) / 40)],
    books.trades_with_quotes: [
        (1, 3, "BUY", 10.0, 2, 2, 10.0, 11.0, 10 * MILLION, True)
    ],
    books.crossed_book_episodes: [(1, 4, 4, 1, 1.0, at(0, 40), None)],
    streams.stream_resequence: [
        (1, 1, 2, 2),
        (1, 2, 1, 2),
        (1, 3, 3, 3),
        (1, 4, 5, 5),
        (1, 5, 7, 7),
    ],
    streams.stream_feed_status: [(1, 6, 5, 1, 2, "stalled")],
    streams.stream_book_state: [
        (1, "BUY", "a", 12.0, 1, 4),
        (1, "SELL", "x", 11.0, 4, 2),
    ],
    streams.bbo_stream_restart: [
        (*EXPECTED_QUOTES[0], 1),
        (*EXPECTED_QUOTES[1], 1),
        (*EXPECTED_QUOTES[2], 2),
    ],
}


def rows_to_dicts(columns: str, rows: list[tuple], **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    records = rows_to_dicts(
        "id LoginDate InstallDate Revenue", [row[1:] for row in LOGINS_FROM_FILES]
    )
    lines = [
        (f"Players_{row[0]}.jsn", json.dumps(record, default=str))
        for row, record in zip(LOGINS_FROM_FILES, records)
    ]
    lines.append(("Players_20240307.jsn", "cut off"))
    common_spin_fields = {
        "datafile_date": "20240301",
        "device_id": "shared",
        "device_platform": "phone",
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        player_logins=rows_to_dicts(
            "datafile_date id login_date install_date revenue",
            STORED_LOGINS,
            processed_time=LOADED,
        ),
        spin_events=rows_to_dicts(
            "id event_time play_bet play_win",
            STORED_SPINS,
            processed_time=LOADED,
            **common_spin_fields,
        ),
        landing_files=rows_to_dicts(
            "file_name modified_time", list(INPUT_FILES.items())
        ),
        login_lines=rows_to_dicts(
            "line_no file_name raw_line", [(n, *line) for n, line in enumerate(lines)]
        ),
        spin_csv=rows_to_dicts("line_no raw_line", list(enumerate(EXPORTED_SPINS))),
        ab_players=rows_to_dicts(
            "player_id ab_group preferred_game spins mean_wager spend",
            EXPERIMENT_ROWS[::-1],
        ),
        books=[{"book_id": 1, "symbol": "S", "start_seq": 1}],
        l3_feed=[
            make_feed_row(
                *event, arrival_no=n, feed_time=f"{at(0, 10 * event[0])}.0 UTC"
            )
            for n, event in enumerate(EVENTS, 1)
        ],
    )


@pytest.mark.parametrize("query", EXPECTED_BY_QUERY, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_rows(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_declared_schema(query, result)
    assert_same_rows(result, EXPECTED_BY_QUERY[query])


def test_abnormal_values_flags_single_outlier_among_zeros(spark, tmp_path):
    rows = [
        {"player_id": n, "ab_group": "A", "spins": 7, "spend": 0.0 if n else 16.0}
        for n in range(16)
    ]
    result = experiments.ab_abnormal_values(
        spark, write_tables(tmp_path, ab_players=rows)
    )
    assert_same_rows(result, [(0, "A", "spend", 16.0, (16 - 1) / 4)])


def test_ingestion_keeps_duplicates_quarantines_malformed_lines_and_skips_invalid_file_names(
    spark, tmp_path
):
    def make_spin_json(player_id: int | None, minute: int, win: int | None) -> str:
        record = {
            "id": player_id,
            "EvtDatetime": at(minute),
            "play": {"bet": 0, "win": win},
        }
        return json.dumps(record | {"altId": {}, "device": {"type": {}}}, default=str)

    lines_by_file = {
        "Events_20240230.jsn": [make_spin_json(9, 0, 9)],
        "Events_20240301.jsn": [
            make_spin_json(1, 2, 5),
            make_spin_json(1, 2, 5),
            "",
            "cut off",
            make_spin_json(None, 7, None),
        ],
        "Events_20240302.jsn": ["cut off"],
        "events_20240303.jsn": [make_spin_json(9, 0, 9)],
    }
    lines = [
        (file_name, line)
        for file_name, file_lines in lines_by_file.items()
        for line in file_lines
    ]
    rows = rows_to_dicts(
        "line_no file_name raw_line", [(n, *line) for n, line in enumerate(lines)]
    )
    result = streams.stream_spin_ingest(spark, write_tables(tmp_path, spin_lines=rows))
    assert_same_rows(
        result, [("20240301", 3, 1, 1, 10, at(7)), ("20240302", 0, 1, 0, 0, None)]
    )
