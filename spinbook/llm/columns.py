"""Native Spark column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: str | Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[int]) -> Column:
    """Build a non-empty array of longs from a single string, which the optimizer constant-folds into one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive ``struct`` expression as columns, replacing any with the same names.

    Using a generator prevents Spark from duplicating the whole expression in downstream filters.
    """
    fields = F.inline(F.array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)
