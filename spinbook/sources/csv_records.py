"""Parse CSV lines into typed columns by position, keeping malformed lines with an error code."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinbook.frames import with_columns, select_without_pushdown, aggregate_by
from spinbook.functions.numbers import (
    ANY_DECIMAL_PATTERN,
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    WHOLE_DECIMAL_PATTERN,
    parse_number,
)
from spinbook.functions.text import split_csv_line, is_blank
from spinbook.sources.tables import FEED_COLUMNS
from spinbook.workspace import materialize

# The four columns of the headerless spin export. Timestamps are kept as raw strings.
SPIN_EXPORT_COLUMNS = {
    "id": "bigint",
    "event_time": "string",
    "play_bet": "bigint",
    "play_win": "decimal(20,5)",
}
# The six columns of a quote file, in order.
QUOTE_COLUMNS = {
    "time": "string",
    "bid_price": "double",
    "ask_price": "double",
    "bid_size": "bigint",
    "ask_size": "bigint",
    "seq_num": "bigint",
}

BLANK_LINE_ERROR = "blank"

_NUMBER_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "decimal(20,5)": PLAIN_DECIMAL_PATTERN,
    "double": ANY_DECIMAL_PATTERN,
}


def parse_spin_export(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line``, adding the spin columns and ``error`` (``field_count`` or ``bad_number``).

    The export has no header or quoting, and fields are not trimmed.
    """
    count_error_sql = (
        f"if(size(fields) = {len(SPIN_EXPORT_COLUMNS)}, NULL, 'field_count')"
    )
    return _cast_fields(
        lines, F.split("raw_line", ","), SPIN_EXPORT_COLUMNS, count_error_sql
    )


def parse_feed(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse each non-blank ``raw_line``, adding the feed columns and ``error`` (``too_short`` or ``bad_number``).

    Fields may be quoted, and any after the sixteenth are ignored. With ``keep_blank``, blank lines are kept and
    flagged with :data:`BLANK_LINE_ERROR`.
    """
    count_error_sql = f"if(size(fields) < {len(FEED_COLUMNS)}, 'too_short', NULL)"
    return _cast_fields(
        lines,
        split_csv_line(F.col("raw_line")),
        FEED_COLUMNS,
        count_error_sql,
        ["seq_num"],
        keep_blank,
    )


def parse_quotes(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse quotes like :func:`parse_feed`, requiring exactly six fields and every numeric value (in any notation)."""
    count_error_sql = f"if(size(fields) = {len(QUOTE_COLUMNS)}, NULL, 'field_count')"
    patterns = _NUMBER_PATTERNS | {"bigint": WHOLE_DECIMAL_PATTERN}
    return _cast_fields(
        lines,
        split_csv_line(F.col("raw_line")),
        QUOTE_COLUMNS,
        count_error_sql,
        QUOTE_COLUMNS,
        keep_blank,
        patterns,
    )


def drop_headers(lines: DataFrame, file_col: str) -> DataFrame:
    """Drop the row with the lowest ``line_no`` for each ``file_col`` value, regardless of its content."""
    headers_df = aggregate_by(lines, [file_col], line_no="min(line_no)").select(
        "line_no"
    )
    return lines.join(materialize(headers_df, "headers"), "line_no", "left_anti")


def _cast_fields(
    lines: DataFrame,
    fields: Column,
    column_types: Mapping[str, str],
    count_error_sql: str,
    required_cols: Collection[str] = (),
    keep_blank: bool = False,
    patterns: Mapping[str, str] = _NUMBER_PATTERNS,
) -> DataFrame:
    """Cast fields to their column types. Empty fields become null, and an error nulls all of a row's parsed columns."""
    split_df = with_columns(
        lines, fields=fields, is_blank=is_blank(F.col("raw_line"))
    ).where(f"{keep_blank} OR NOT is_blank")
    text_exprs = {
        name: f"nullif(get(fields, {index}), '')"
        for index, name in enumerate(column_types)
    }
    numeric_exprs = {
        name: parse_number(F.expr(text_exprs[name]), data_type, patterns[data_type])
        for name, data_type in column_types.items()
        if data_type != "string"
    }
    unparseable_sql = " OR ".join(
        f"{name} IS NULL"
        + ("" if name in required_cols else f" AND {text_exprs[name]} IS NOT NULL")
        for name in numeric_exprs
    )
    typed_df = with_columns(split_df, **(text_exprs | numeric_exprs))
    error_sql = f"coalesce(if(is_blank, '{BLANK_LINE_ERROR}', NULL), {count_error_sql}, if({unparseable_sql}, 'bad_number', NULL))"
    validated_df = with_columns(typed_df, error=error_sql)
    null_on_error_exprs = {
        name: f"if(error IS NULL, {name}, NULL)" for name in column_types
    }
    return select_without_pushdown(
        validated_df, *lines.columns, **null_on_error_exprs, error="error"
    )
