"""Exact quantiles that, unlike Spark's ``percentile``, avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spinbook.frames import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    with_columns,
    select_columns,
    aggregate_by,
)
from spinbook.operators.chunked import Ordering, assign_balanced_chunks
from spinbook.workspace import materialize


def exact_quantiles(
    df: DataFrame, key: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of the non-null ``value`` column per ``key``, using linear interpolation.

    The distinct values are split into ranges. Per-range counts identify the ranges that contain a target rank, and
    only the values in those ranges are ranked.
    """
    ordering = Ordering((key,), "value")
    value_counts = aggregate_by(df, [key, "value"], copies="count(*)")
    value_counts = materialize(
        assign_balanced_chunks(value_counts, key, "value"), "distinct-values"
    )
    ranges = select_columns(
        aggregate_by(value_counts, ordering.chunk_keys, size="sum(copies)"),
        *ordering.chunk_keys,
        "size",
        below=f"sum(size) {ordering.across_chunks(CUMULATIVE_FRAME)} - size",
        last_rank=f"sum(size) {ordering.across_chunks(UNBOUNDED_FRAME)} - 1",
    )
    target_ranks = {
        name: f"(last_rank * {probability})"
        for name, probability in probabilities.items()
    }
    has_target_rank = " OR ".join(
        f"ceil({rank}) >= below AND floor({rank}) < below + size"
        for rank in target_ranks.values()
    )
    ranked = with_columns(
        value_counts.join(ranges.where(has_target_rank), ordering.chunk_keys),
        top_rank=f"below + sum(copies) {ordering.in_chunk(CUMULATIVE_FRAME)} - 1",
    )

    def interpolation_sql(rank: str) -> str:
        lower, upper = (
            f"min(value) FILTER (WHERE top_rank >= {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * double({rank} - floor({rank}))"

    quantiles = {name: interpolation_sql(rank) for name, rank in target_ranks.items()}
    return aggregate_by(ranked, [key, "last_rank"], **quantiles).drop("last_rank")
