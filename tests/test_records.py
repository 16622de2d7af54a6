"""Test raw line parsing. All records, valid and malformed, are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from spinbook.frames import create_small_dataframe
from spinbook.functions.text import BYTE_ORDER_MARK
from spinbook.operators.load_audit import profile_json_paths
from spinbook.sources.csv_records import parse_feed, parse_spin_export, drop_headers
from spinbook.sources.datasets import LOGINS, SPINS
from spinbook.sources.json_records import flatten, flatten_with_file_date
from tests.comparing import assert_same_rows
from tests.samples import table


def assert_parses_to(
    spark, parse, columns: list[str], expected: dict[str, tuple | None]
) -> None:
    """Assert that each line in ``expected`` parses to its column values, or yields no row if mapped to None."""
    lines_df = create_small_dataframe(
        spark, [{"raw_line": line} for line in expected], "raw_line string"
    )
    parsed = {
        row[0]: tuple(row[1:])
        for row in parse(lines_df).select("raw_line", *columns).collect()
    }
    assert parsed == {
        line: values for line, values in expected.items() if values is not None
    }


def make_spin_json(
    time: str = '"2024-03-10"', play: str = "{}", device: str = '{"type":{}}'
) -> str:
    return (
        f'{{"id":1,"EvtDatetime":{time},"play":{play},"altId":{{}},"device":{device}}}'
    )


def test_accepts_only_complete_strict_json_objects(spark):
    not_json = [
        '{"id":1',
        '{"id":1} rest',
        '{"id":1}{"id":2}',
        '{"id":1}}',
        '[{"id":1}]',
        "null",
        "7",
        '""',
        "\t",
    ]
    not_json += [
        "{'id':1}",
        '{"id":NaN}',
        '{"id":01}',
        '{"id":1,}',
        '{"id":1}]',
        '{"id":1},{"id":2}',
    ]
    not_json += [
        '{"id":1,"LoginDate":"2024-03-01"},"Revenue":4.99',
        '{"id":1},"record":{"id":2}',
    ]
    not_json += ['{"id":1},"complete":true}', '{"id":1}],"record":[{"id":2}']
    expected = {
        **dict.fromkeys(not_json, (None, "not_json")),
        **dict.fromkeys(["", "  ", BYTE_ORDER_MARK]),
        BYTE_ORDER_MARK + '{"id":1}': (1, None),
        ' { "other": [1, {"id": 3}], "id": 2 } ': (2, None),
        '{"id":1,"id":2}': (2, None),
        '{"ID":1}': (None, None),
        "{}": (None, None),
    }
    assert_parses_to(spark, lambda df: flatten(df, LOGINS), ["id", "error"], expected)


def test_numbers_preserve_precision_and_round_half_up(spark):
    invalid = [
        '"true"',
        '""',
        '"4,99"',
        "[1]",
        "{}",
        "9223372036854775808",
        "1e30",
        '{"a":1,"a":2}',
        '[{"a":1,"a":2},3]',
    ]
    expected = {
        **{
            f'{{"id":{text},"Revenue":1}}': (None, None, "bad_number")
            for text in invalid
        },
        '{"id":9223372036854775807}': (2**63 - 1, None, None),
        '{"Revenue":12345678901234.1234565}': (
            None,
            Decimal("12345678901234.123457"),
            None,
        ),
        '{"id":"2.5","Revenue":"-0.0000005"}': (3, Decimal("-0.000001"), None),
        '{"id":true,"Revenue":false}': (1, 0, None),
        '{"id":1e3,"Revenue":null}': (1000, None, None),
        '{"Revenue":99999999999999.9999995}': (None, None, "bad_number"),
    }
    assert_parses_to(
        spark, lambda df: flatten(df, LOGINS), ["id", "revenue", "error"], expected
    )


def test_timestamps_drop_fractional_seconds_and_utc_offsets(spark):
    same_local_time = [
        "2024-03-10 02:30:45.9250000",
        "2024-03-10T02:30:45+09:00",
        "2024-03-10T02:30:45.9Z",
    ]
    invalid = [
        '"2024-02-30"',
        '"2024-3-1"',
        '"2024-03-10 24:00:00"',
        '"2024-03-10 02:30"',
        '" 2024-03-10"',
    ]
    invalid += ["20240310", "null"]
    expected = {
        **{
            make_spin_json(f'"{text}"'): (datetime(2024, 3, 10, 2, 30, 45), None)
            for text in same_local_time
        },
        **{make_spin_json(text): (None, "bad_time") for text in invalid},
        make_spin_json(): (datetime(2024, 3, 10), None),
    }
    assert_parses_to(
        spark, lambda df: flatten(df, SPINS), ["event_time", "error"], expected
    )


def test_distinguishes_missing_from_null_and_applies_error_precedence(spark):
    expected = {
        make_spin_json(): (None, "", None),
        make_spin_json(device='{"type":{"OS":" É\\n","Model":null}}'): (
            " É\n",
            None,
            None,
        ),
        make_spin_json(device='{"type":null}'): (None, None, "no_parent"),
        make_spin_json(device="{}"): (None, None, "no_parent"),
        make_spin_json(time="null", play='"text"'): (None, None, "no_parent"),
        make_spin_json(play="[]"): (None, None, "no_parent"),
        '{"id":1,"id":2,"altId":{},"device":{"type":{}}}': (None, None, "no_parent"),
        make_spin_json(time="null", play='{"bet":"many"}'): (None, None, "bad_time"),
        make_spin_json(play='{"bet":"many"}'): (None, None, "bad_number"),
        make_spin_json(play='{"bet":{"a":1,"a":2}}'): (None, None, "bad_number"),
        make_spin_json(time="null", play='{"bet":{"a":1,"a":2}}'): (
            None,
            None,
            "bad_time",
        ),
        make_spin_json(play='{"bet":{"a":1,"a":2}}', device="7"): (
            None,
            None,
            "no_parent",
        ),
        make_spin_json(device='{"type":{"Model":{"a":1,"a":2}}}'): (
            None,
            '{"a":1,"a":2}',
            None,
        ),
    }
    assert_parses_to(
        spark,
        lambda df: flatten(df, SPINS),
        ["device_id_type_os", "device_id_type_model", "error"],
        expected,
    )


def test_path_profile_accepts_duplicate_keys_and_skips_malformed_lines(spark):
    lines = [
        '{"a":1,"a":"two","only_here":true}',
        '{"a":"x","b":{"c":null,"c":[1]}}',
        '{"a":1},"broken":2',
        "[1]",
    ]
    lines_df = table(
        spark,
        "spin_lines",
        [{"file_name": f"f{n}", "raw_line": line} for n, line in enumerate(lines)],
    )
    assert_same_rows(
        profile_json_paths(lines_df.selectExpr("*", "'s' AS source")).drop("source"),
        [
            ("a", "string", 2, "f0", "f1"),
            ("only_here", "boolean", 1, "f0", "f0"),
            ("b", "object", 1, "f1", "f1"),
            ("b.c", "array", 1, "f1", "f1"),
        ],
    )


def test_file_date_requires_exact_file_name_match(spark):
    invalid_names = [
        "Players_20230229.jsn",
        "players_20240229.jsn",
        "Players_20240229.json",
        "Players_20240229.jsn\n",
    ]
    expected = {"Players_20240229.jsn": "20240229", **dict.fromkeys(invalid_names)}
    lines_df = table(
        spark,
        "login_lines",
        [{"file_name": name, "raw_line": "{}"} for name in expected],
    )
    assert (
        dict(
            flatten_with_file_date(lines_df, LOGINS)
            .select("file_name", "datafile_date")
            .collect()
        )
        == expected
    )


def test_spin_export_fields_are_not_trimmed_or_unquoted(spark):
    bad_numbers = [
        " 1,t,0,0",
        '"1",t,0,0',
        "1,t,1.0,0",
        "1,t,+1,0",
        "1,t,0,1e3",
        "1,t,0,.5",
        "1,t,0,1000000000000000",
    ]
    expected = {
        **dict.fromkeys(bad_numbers, (None, None, None, None, "bad_number")),
        **dict.fromkeys(
            ["1,t,0", "x,t,0,1,250.0"], (None, None, None, None, "field_count")
        ),
        "-1, any text ,-5,0.123455": (-1, " any text ", -5, Decimal("0.12346"), None),
        ",,,": (None,) * 5,
        " ": None,
    }
    assert_parses_to(
        spark,
        parse_spin_export,
        ["id", "event_time", "play_bet", "play_win", "error"],
        expected,
    )


def test_feed_fields_are_parsed_by_position(spark):
    padding = "," * 12
    expected = {
        f"1700000000000000001, a ,BUY,1.5{padding}": (
            1700000000000000001,
            " a ",
            1.5,
            None,
        ),
        f'"2","say ""hi"", twice","",""{padding},extra': (
            2,
            'say "hi", twice',
            None,
            None,
        ),
        f"3,a,BUY,1.5{padding[1:]}": (None, None, None, "too_short"),
        f'4,"a,BUY",1.5{padding}': (None, None, None, "too_short"),
        **{
            f"{prefix}{padding}": (None, None, None, "bad_number")
            for prefix in (",a,BUY,1", "5.0,a,BUY,1", "6,a,BUY,NaN")
        },
        "": None,
    }
    assert_parses_to(
        spark, parse_feed, ["seq_num", "add_order_id", "add_price", "error"], expected
    )


def test_drop_headers_removes_first_line_of_each_file_even_if_blank(spark):
    rows = [(5, 1, "data"), (2, 1, ""), (3, 2, "1,2"), (4, 2, "seq_num")]
    lines_df = table(
        spark,
        "feed_lines",
        [dict(zip(("line_no", "book_id", "raw_line"), row)) for row in rows],
    )
    assert_same_rows(drop_headers(lines_df, "book_id"), [rows[0], rows[3]])
