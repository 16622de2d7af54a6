"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinbook.joins import unique_column_name

_HASH_RANGE = 1 << 52
_OVERSAMPLING_FACTOR = 1.5


def bounded_sample(
    df: DataFrame, limit: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hashing their values. Pass ``row_count``, if known, to avoid a scan."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    fraction = (
        _OVERSAMPLING_FACTOR
        * limit
        / max(df.count() if row_count is None else row_count, 1)
    )
    return (
        df.where(row_hash < fraction * _HASH_RANGE)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def balanced_sample(df: DataFrame, label_column: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, stratified by the non-null ``label_column`` with equal quotas."""
    label_counts = df.groupBy(label_column).count().limit(limit + 1).collect()
    if len(label_counts) > limit:
        raise ValueError(
            f"A sample of {limit} rows cannot hold every value of {label_column}"
        )
    if not label_counts:
        return df
    quota = limit // len(label_counts)
    fractions = F.create_map(
        *map(
            F.lit,
            chain.from_iterable(
                (label, (_OVERSAMPLING_FACTOR * quota + 20) / n)
                for label, n in label_counts
            ),
        )
    )
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    sampled_df = df.where(
        row_hash < fractions[F.col(label_column)] * _HASH_RANGE
    ).distinct()
    rank_column = unique_column_name("place", df)
    ranked_df = sampled_df.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(label_column).orderBy(row_hash)),
    )
    return ranked_df.where(F.col(rank_column) <= quota).drop(rank_column)
