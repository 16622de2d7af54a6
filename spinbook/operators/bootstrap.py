"""Bootstrap confidence intervals for a difference of means, in one pass over the rows instead of one per resample.

Sampling n rows with replacement is equivalent to drawing multinomial counts for the distinct values, which are
hash-partitioned into blocks. One multinomial allocates each resample's n draws across blocks, and another allocates
each block's draws across its values. The resampling is exact, and the number of values per task is on the order of
the square root of the distinct value count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from spinbook.frames import with_columns, aggregate_by
from spinbook.operators.experiments import (
    CONTROL,
    METRICS,
    TREATMENT,
    unpivot_finite_metrics,
    filter_experiment_arms,
    fill_missing_metrics,
)
from spinbook.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARM_KEYS = ["metric", "ab_group"]
_BLOCK_KEYS = [*_ARM_KEYS, "block"]


def bootstrap_difference_intervals(
    players: DataFrame,
    metrics: Sequence[str] = METRICS,
    num_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each metric's exact ``difference`` in means (treatment - control) and interval ``low`` to ``high``."""
    value_counts = aggregate_by(
        unpivot_finite_metrics(filter_experiment_arms(players), metrics),
        [*_ARM_KEYS, "value"],
        n="count(*)",
    )
    value_counts = materialize(value_counts, "distinct-values")
    num_blocks = math.isqrt(value_counts.count()) // 32 + 1
    value_counts = with_columns(
        value_counts, block=f"pmod(xxhash64(value), {num_blocks})"
    )

    def allocate_draws(arm_key: tuple, sizes_pdf: pd.DataFrame) -> pd.DataFrame:
        sizes_pdf, total = sizes_pdf.sort_values("block"), int(sizes_pdf.n.sum())
        draws = _create_rng(seed, arm_key).multinomial(
            total, sizes_pdf.n / total, num_resamples
        )
        return sizes_pdf[_BLOCK_KEYS].assign(total=total, draws=list(draws.T))

    def resample_block(
        block_key: tuple, counts_pdf: pd.DataFrame, allocation_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        counts_pdf = counts_pdf.sort_values("value")
        rng = _create_rng(seed, block_key)
        values = counts_pdf.value.to_numpy()
        probabilities = (counts_pdf.n / counts_pdf.n.sum()).to_numpy()
        sums = [
            counts_pdf.n.to_numpy() @ values,
            *(
                rng.multinomial(n, probabilities) @ values
                for n in allocation_pdf.draws[0]
            ),
        ]
        return allocation_pdf[[*_BLOCK_KEYS, "total"]].assign(sums=[sums])

    block_schema = "metric string, ab_group string, block bigint, total bigint"
    block_sizes = aggregate_by(value_counts, _BLOCK_KEYS, n="sum(n)")
    allocations = block_sizes.groupBy(*_ARM_KEYS).applyInPandas(
        allocate_draws, f"{block_schema}, draws array<bigint>"
    )
    cogrouped = value_counts.groupBy(*_BLOCK_KEYS).cogroup(
        allocations.groupBy(*_BLOCK_KEYS)
    )
    block_sums = cogrouped.applyInPandas(
        resample_block, f"{block_schema}, sums array<double>"
    )

    # Sample 0 is the original data. Sum in sorted order so floating-point results are deterministic.
    def mean_expr(arm: str) -> str:
        sum_expr = f"aggregate(sort_array(collect_list(if(ab_group = '{arm}', part, NULL))), 0D, (a, b) -> a + b)"
        return f"{sum_expr} / max(if(ab_group = '{arm}', total, NULL))"

    partial_sums = block_sums.selectExpr(
        *_ARM_KEYS, "total", "posexplode(sums) AS (sample, part)"
    )
    differences = aggregate_by(
        partial_sums,
        ["metric", "sample"],
        value=f"{mean_expr(TREATMENT)} - {mean_expr(CONTROL)}",
    )
    intervals = aggregate_by(
        with_columns(differences, resampled="if(sample > 0, value, NULL)"),
        ["metric"],
        difference="max(if(sample = 0, value, NULL))",
        low=f"percentile_disc({(1 - confidence) / 2}D) WITHIN GROUP (ORDER BY resampled)",
        high=f"percentile_disc({(1 + confidence) / 2}D) WITHIN GROUP (ORDER BY resampled)",
    )
    return fill_missing_metrics(intervals, metrics)


def _create_rng(seed: int, key: tuple) -> np.random.Generator:
    """Create an independent random number generator for an arm or block key."""
    return np.random.default_rng([seed, *"/".join(map(str, key)).encode()])
