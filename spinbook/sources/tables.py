"""Schemas and a reader for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The sixteen columns of the order-level (L3) feed, in CSV column order.
FEED_COLUMNS = {
    "seq_num": "bigint",
    "add_order_id": "string",
    "add_side": "string",
    "add_price": "double",
    "add_qty": "bigint",
    "update_order_id": "string",
    "update_side": "string",
    "update_price": "double",
    "update_qty": "bigint",
    "delete_order_id": "string",
    "delete_side": "string",
    "trade_order_id": "string",
    "trade_side": "string",
    "trade_price": "double",
    "trade_qty": "bigint",
    "feed_time": "string",
}

SCHEMAS = {
    "spin_events": """
        datafile_date string, processed_time timestamp_ntz, id bigint, event_time timestamp_ntz, play_bet bigint,
        play_win decimal(20,5), altid_supid string, altid_socid string, device_id string, device_id_type_os string,
        device_id_type_model string, device_platform string""",
    "player_logins": """
        datafile_date string, processed_time timestamp_ntz, id bigint, login_date timestamp_ntz,
        install_date timestamp_ntz, revenue decimal(20,6)""",
    "landing_files": "file_name string, modified_time timestamp_ntz",
    "spin_lines": "line_no bigint, file_name string, raw_line string",
    "login_lines": "line_no bigint, file_name string, raw_line string",
    "spin_csv": "line_no bigint, raw_line string",
    "ab_players": """
        player_id bigint, ab_group string, preferred_game string, spins bigint, mean_wager double, spend double""",
    "books": "book_id bigint, symbol string, start_seq bigint",
    "l3_feed": "arrival_no bigint, book_id bigint, "
    + ", ".join(map(" ".join, FEED_COLUMNS.items())),
    "feed_lines": "line_no bigint, book_id bigint, raw_line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
