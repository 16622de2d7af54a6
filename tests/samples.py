"""Small test datasets covering edge cases. All IDs, names and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinbook.frames import create_small_dataframe
from spinbook.sources.tables import FEED_COLUMNS, SCHEMAS

# Shortly before the daylight saving time (DST) gap in the test session's time zone.
START = datetime(2024, 3, 10, 1, 30)
FIRST_SEQ = 1_700_000_000_000_000_030
NAN, INF = float("nan"), float("inf")


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def make_feed_row(
    seq_num: int,
    op: str,
    order_id: str,
    side: str,
    price: float = 0,
    qty: int = 0,
    **overrides,
) -> dict:
    prefix = op.lower()
    amounts = {} if op == "DELETE" else {f"{prefix}_price": price, f"{prefix}_qty": qty}
    row = {
        "arrival_no": seq_num,
        "book_id": 1,
        "seq_num": seq_num,
        "feed_time": "2024-03-10 02:30:00.5 UTC",
    }
    return (
        row
        | {f"{prefix}_order_id": order_id, f"{prefix}_side": side}
        | amounts
        | overrides
    )


def feed_line(row: dict) -> str:
    return ",".join(
        "" if row.get(column) is None else str(row[column]) for column in FEED_COLUMNS
    )


def random_feed(seed: int) -> tuple[list[dict], list[dict]]:
    """Generate an out-of-order feed and its books, using few order IDs and prices to force every kind of conflict.

    Book 1 has many events. Book 2 stalls on a sequence gap and includes the maximum int64 sequence number. Book 3 ends
    just before a multiple of 64. Book 4 lacks its first sequence number. Book 5 is missing from the books table.
    Book 6 has no events.
    """
    rng = random.Random(seed)

    def generate_event(book_id: int, offset: int) -> dict:
        event_time = START + timedelta(
            seconds=offset % 1000 * 9
            + rng.randint(-20, 20)
            + rng.choice([0, 0.12, 0.000007])
        )
        is_resting = rng.random() < 0.06
        side = rng.choice(["BUY", "SELL"] * 20 + ["B"])
        tick_offset = rng.randint(4, 30) if is_resting else rng.randint(-1, 4)
        return make_feed_row(
            FIRST_SEQ + offset,
            (
                "ADD"
                if is_resting
                else rng.choice(
                    ["ADD", "ADD", "UPDATE", "DELETE", "DELETE", "DELETE", "TRADE"]
                )
            ),
            f"rests-{offset}" if is_resting else rng.choice("abcd"),
            side,
            rng.choice(
                [100 + tick_offset * (-0.25 if side == "BUY" else 0.25)] * 60
                + [NAN, INF]
            ),
            rng.choice([0, 1, 1, 1, 2, 5]),
            book_id=book_id,
            feed_time=rng.choice(
                [f"{event_time:%Y-%m-%d %H:%M:%S.%f} UTC"] * 40 + ["n/a", None]
            ),
        )

    offsets_with_gaps = [*range(40), *range(42, 60), 2**63 - 1 - FIRST_SEQ]
    offsets_by_book = {
        1: range(-2, 330),
        2: offsets_with_gaps,
        3: range(98),
        4: range(1, 9),
        5: [0, 1, 5],
    }
    rows = [
        generate_event(book_id, offset)
        for book_id, offsets in offsets_by_book.items()
        for offset in offsets
    ]
    rows += [
        generate_event(row["book_id"], row["seq_num"] - FIRST_SEQ)
        for row in rng.sample(rows, 25)
    ] + rng.sample(rows, 10)
    rows += [generate_event(1, 17) for _ in range(20)]
    rows.sort(
        key=lambda row: row["seq_num"]
        - FIRST_SEQ
        + rng.choice([0, 0, 0, 3, 10] * 10 + [150])
    )
    feed = [row | {"arrival_no": 10 * index} for index, row in enumerate(rows)]
    return feed, [
        {"book_id": book_id, "symbol": f"S{book_id}", "start_seq": FIRST_SEQ}
        for book_id in (1, 2, 3, 4, 6)
    ]


def random_spins(seed: int) -> list[dict]:
    """Generate spins with many timestamp ties and gaps long enough for runs and sessions to span multiple chunks."""
    rng = random.Random(seed)
    rows = []
    for player_id in [None, *range(1, 40)]:
        event_time = START
        bets = rng.choice(
            [
                [0, 0, 0, 100, 100, 200, -5, None],
                [0] * 9 + [100],
                [100],
                [0, None],
                [0],
                [None],
            ]
        )
        wins = rng.choice(
            [[None, "0", "12.5", "-7", "16666.66666", "50000"], ["-1", "-2.5"]]
        )
        for _ in range(200 if player_id == 1 else rng.randint(1, 25)):
            event_time += timedelta(
                seconds=rng.choice([0, 0, 1, 40, 500, 1000, 90_000])
            )
            win = rng.choice(wins)
            rows.append(
                {
                    "datafile_date": rng.choice(
                        [
                            "20240131",
                            "20240301",
                            "20240302",
                            "20240306",
                            "20240230",
                            "later",
                        ]
                    ),
                    "processed_time": START + timedelta(hours=rng.randint(0, 5)),
                    "id": player_id,
                    "event_time": event_time,
                    "play_bet": rng.choice(bets),
                    "play_win": win and Decimal(win),
                    "altid_socid": rng.choice(
                        [None] * 20 + ["", f"x{player_id and player_id // 2}"]
                    ),
                    "device_id": rng.choice(
                        [None] * 8 + ["", f"x{player_id and (player_id + 1) // 2}"]
                    ),
                    "device_id_type_os": rng.choice([None, "", "Os"]),
                    "device_platform": rng.choice(["phone", "Phone "]),
                }
            )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def random_logins(seed: int) -> list[dict]:
    """Generate logins around a month boundary, including nulls, duplicates, refunds and reinstalls."""
    rng = random.Random(seed)
    rows = []
    for player_id in [None, *range(1, 40)]:
        install_date = datetime(2024, 1, 27, 23) + timedelta(days=rng.randint(0, 6))
        for _ in range(rng.randint(1, 14)):
            revenue = rng.choice([None, "0", "0", "1.99", "-1.99", "0.000001"])
            rows.append(
                {
                    "datafile_date": rng.choice(
                        ["20240201", "20240301", "20240303", "2024-03-03"]
                    ),
                    "processed_time": START,
                    "id": player_id,
                    "login_date": rng.choice(
                        [install_date + timedelta(hours=rng.randint(-30, 220))] * 9
                        + [None]
                    ),
                    "install_date": rng.choice(
                        [install_date] * 8 + [install_date + timedelta(days=2), None]
                    ),
                    "revenue": revenue and Decimal(revenue),
                }
            )
    return rows + rng.sample(rows, 20)


def random_experiment(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        {
            "player_id": rng.choice([None, *range(150)]),
            "ab_group": rng.choice(["A", "B"] * 10 + ["a", "B ", "", None]),
            "preferred_game": rng.choice(
                ["Reef", "Dune", 'Say "hi", twice', "Two\nlines"] * 5 + [None]
            ),
            "spins": rng.choice([rng.randint(0, 50)] * 30 + [None, -1, 9000]),
            "mean_wager": rng.choice(
                [rng.lognormvariate(5, 1)] * 20 + [None, NAN, -INF]
            ),
            "spend": rng.choice([0.0] * 10 + [4.99, 99.5, None, NAN]),
        }
        for _ in range(200)
    ]
    return rows + [
        {"player_id": 0, "ab_group": "A", "preferred_game": "Only in A", "spins": 3}
    ]


def random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    feed, books = random_feed(seed)
    spins = random_spins(seed)
    logins = random_logins(seed)

    def make_line_rows(lines: list[str]) -> list[dict]:
        return [
            {"line_no": 3 * index, "raw_line": line} for index, line in enumerate(lines)
        ]

    def make_json_line_rows(prefix: str, records: list[dict]) -> list[dict]:
        file_names = [
            f"{prefix}_{day}.jsn"
            for day in ("20240301", "20240306", "20240307", "20240230", "20240309")
        ]
        json_rows = [
            row | {"file_name": rng.choice(file_names)}
            for row in make_line_rows([json.dumps(r, default=str) for r in records])
        ]
        malformed_rows = [
            {"line_no": -n, "file_name": file_names[2], "raw_line": line}
            for n, line in enumerate(['{"id":', " "], 1)
        ]
        return json_rows + malformed_rows

    spin_records = [
        {
            "id": row["id"],
            "EvtDatetime": row["event_time"],
            "play": {"bet": row["play_bet"], "win": row["play_win"]},
            "altId": {"socId": row["altid_socid"]},
            "device": {
                "id": row["device_id"],
                "type": {"Model": None},
                "platform": row["device_platform"],
            },
        }
        for row in spins[:150]
    ]
    spin_records[0] |= {
        "a.b": True,
        "a": {"b": False, "c": {"d": {"e": {"f": {"g": [{"h": 1}]}}}}},
    }
    login_records = [
        {
            "id": row["id"],
            "LoginDate": row["login_date"],
            "InstallDate": row["install_date"],
            "Revenue": row["revenue"],
        }
        for row in logins[:150]
    ]
    export_columns = ("id", "event_time", "play_bet", "play_win")
    nearly_sorted_spins = sorted(
        spins, key=lambda row: (row["id"] or 0) + rng.choice([0] * 9 + [1])
    )
    csv_lines = [
        ",".join(
            "" if row[column] is None else str(row[column]) for column in export_columns
        )
        for row in nearly_sorted_spins
    ]
    headers = [
        "",
        feed_line(make_feed_row(FIRST_SEQ, "ADD", "header", "BUY", 1, 1)),
        " ",
        "a header",
        "a header",
    ]
    feed_lines = [
        *enumerate(headers, 1),
        *((row["book_id"], feed_line(row)) for row in feed),
    ]
    feed_lines += [(1, "7,cut off"), (1, "")]
    days = ("20240301", "20240302", "20240303", "20240306", "20240307", "20240230")
    return {
        "spin_events": spins,
        "player_logins": logins,
        "landing_files": [
            {
                "file_name": f"{prefix}_{day}.jsn",
                "modified_time": START + timedelta(hours=rng.choice([0, 9])),
            }
            for prefix in ("Events", "Players", "events")
            for day in days
        ],
        "spin_lines": make_json_line_rows("Events", spin_records),
        "login_lines": make_json_line_rows("Players", login_records),
        "spin_csv": make_line_rows(
            [*csv_lines[:50], "", "1,,0,5", "1,x,0", "id,time,bet,win", *csv_lines[50:]]
        ),
        "ab_players": random_experiment(seed),
        "books": books,
        "l3_feed": feed,
        "feed_lines": [
            {"line_no": index, "book_id": book_id, "raw_line": line}
            for index, (book_id, line) in enumerate(feed_lines)
        ],
    }


# A single-book feed and its manually computed quotes as (seq_num, bid_price, ask_price, bid_size, ask_size).
EXAMPLE_FEED = [
    make_feed_row(1, "ADD", "a", "BUY", 10.0, 5),
    make_feed_row(2, "ADD", "x", "SELL", 11.0, 4),
    make_feed_row(3, "ADD", "b", "BUY", 10.0, 3),
    make_feed_row(4, "ADD", "y", "SELL", 12.0, 6),
    make_feed_row(5, "UPDATE", "b", "BUY", 9.0, 3),
    make_feed_row(6, "TRADE", "a", "BUY", 10.0, 2),
    make_feed_row(7, "TRADE", "x", "SELL", 11.0, 4),
    make_feed_row(8, "DELETE", "y", "SELL"),
    make_feed_row(9, "ADD", "z", "SELL", 12.0, 6),
    make_feed_row(10, "DELETE", "a", "BUY"),
    make_feed_row(11, "UPDATE", "c", "BUY", 12.5, 1),
]
EXAMPLE_QUOTES = [
    (2, 10.0, 11.0, 5, 4),
    (3, 10.0, 11.0, 8, 4),
    (5, 10.0, 11.0, 5, 4),
    (6, 10.0, 11.0, 3, 4),
    (7, 10.0, 12.0, 3, 6),
    (10, 9.0, 12.0, 3, 6),
    (11, 12.5, 12.0, 1, 6),
]
