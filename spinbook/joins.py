"""Joins of many rows to a table with one row per key, where a single key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 4096
BROADCAST_BYTES = 16 * 1024 * 1024


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, dealing the rows of each key out by a hash of ``spread_by``.

    A row of ``table`` is copied only for the salts that occur with its key, so a rare key costs no copies and a hot
    one meets its rows in up to ``SALTS`` tasks. Null keys match nothing. The keys of ``rows`` are read twice.
    """
    salt = unique_column_name("salt", rows, table)
    salted = rows.withColumn(salt, F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS)))
    copies = salted.select(*keys, salt).distinct().join(table, list(keys))
    return salted.join(copies, [*keys, salt], how).drop(salt)


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_spread`, but leave ``rows`` where they are if ``table`` is measured to be small."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark ``table`` for a broadcast if it is measured to be small, for a join that has no hot key to spread."""
    return F.broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the rows of ``table``, written out as JSON, take at most ``BROADCAST_BYTES``. This runs a job."""
    size = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def unique_column_name(stem: str, *frames: DataFrame) -> str:
    """A name for a working column that none of ``frames`` has."""
    taken = {name.lower() for frame in frames for name in frame.columns}
    while stem in taken:
        stem += "_"
    return stem
