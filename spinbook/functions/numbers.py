"""Strict number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number formats, from strictest to most permissive.
INTEGER_PATTERN = r"^-?[0-9]+\z"
WHOLE_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
ANY_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"


def parse_number(
    text: Column, data_type: str, pattern: str = ANY_DECIMAL_PATTERN
) -> Column:
    """Parse ``text`` as ``data_type``, rounding half up. Return null on a ``pattern`` mismatch or overflow."""
    needs_integer_rounding = (
        data_type in ("bigint", "int") and pattern != INTEGER_PATTERN
    )
    number = text.try_cast("decimal(19,0)") if needs_integer_rounding else text
    return F.when(text.rlike(pattern), number.try_cast(data_type))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def rounded_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` (both integers), rounded half up to two decimal places.

    Integer division keeps the result exact: decimal division would cause double rounding.
    """
    count = count.cast("decimal(30,0)")
    total = total.cast("decimal(30,0)")
    basis_points = F.call_function("div", count * 20_000 + total, total * 2)
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
