"""Column functions for cleaning text lines and splitting them into CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FIELD_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'^"(?:[^"]++|"")*+"\z'


def strip_byte_order_mark(line: Column) -> Column:
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_csv_line(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes.

    Unlike Spark's CSV parser, this distinguishes missing trailing fields from empty ones.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.rlike(_QUOTED_FIELD_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
