"""Tests that chunked computations match their unchunked equivalents regardless of chunk boundaries."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from spinbook.frames import create_small_dataframe
from spinbook.operators import chunked
from spinbook.operators.chunked import Ordering
from spinbook.operators.quantiles import exact_quantiles
from tests.comparing import assert_same_rows


@pytest.fixture(params=[1, 4, None], ids=["single rows", "short chunks", "one chunk"])
def sample(request, spark):
    rng = random.Random(3)
    rows_by_key = {
        key: [
            {
                "key": key,
                "n": n,
                "chunk": n // request.param if request.param else 0,
                "amount": rng.choice([None, -4, 1, 2, 9]),
                "opens": rng.random() < start_probability,
            }
            for n in sorted(rng.sample(range(90), num_rows))
        ]
        for key, (num_rows, start_probability) in enumerate(
            [(60, 0.15), (40, 0.6), (12, 0), (1, 1)]
        )
    }
    schema = "key int, n int, chunk int, amount bigint, opens boolean"
    df = create_small_dataframe(spark, itertools.chain(*rows_by_key.values()), schema)
    return rows_by_key, df, Ordering(("key",), "n")


def split_into_segments(rows: list[dict]) -> list[list[dict]]:
    segment_ids = itertools.accumulate(int(row["opens"]) for row in rows)
    return [
        [row for _, row in group]
        for _, group in itertools.groupby(zip(segment_ids, rows), lambda pair: pair[0])
    ]


def get_non_null_amounts(rows: list[dict]) -> list[int]:
    return [row["amount"] for row in rows if row["amount"] is not None]


def test_running_sums_and_maxima(sample):
    rows_by_key, df, ordering = sample
    result = chunked.with_running_aggregates(
        df, ordering, sums={"total": "amount"}, maxima={"peak": "amount"}
    )
    expected = [
        (
            key,
            row["n"],
            sum(get_non_null_amounts(rows[:end])),
            max(get_non_null_amounts(rows[:end]), default=None),
        )
        for key, rows in rows_by_key.items()
        for end, row in enumerate(rows, 1)
    ]
    assert_same_rows(result.select("key", "n", "total", "peak"), expected)


def test_lag_and_lead(sample):
    rows_by_key, df, ordering = sample
    result = chunked.with_lag_lead(
        df, ordering, {"before": "amount"}, {"after": "amount"}
    )
    expected = [
        (key, row["n"], prev_row.get("amount"), next_row.get("amount"))
        for key, rows in rows_by_key.items()
        for prev_row, row, next_row in zip([{}, *rows], rows, [*rows[1:], {}])
    ]
    assert_same_rows(result.select("key", "n", "before", "after"), expected)


@pytest.mark.parametrize("sections", [(), (2, 6)], ids=["one level", "three levels"])
def test_collapse_runs(sample, sections):
    rows_by_key, df, ordering = sample
    agg_exprs = {"opens": "max(opens)", "n": "min(n)", "amount": "sum(amount)"}
    result = chunked.collapse_runs(
        df, ordering, lambda _: "opens", agg_exprs, keep="amount > 0", sections=sections
    )
    expected = [
        (
            key,
            run[0]["n"],
            run[0]["chunk"],
            sum(get_non_null_amounts(run)),
            run[-1] is rows[-1],
        )
        for key, rows in rows_by_key.items()
        for run in split_into_segments(rows)
        if sum(get_non_null_amounts(run)) > 0
    ]
    assert_same_rows(
        result.select("key", "n", "chunk", "amount", "is_last_run"), expected
    )


def test_max_segment_total(sample):
    rows_by_key, df, ordering = sample
    expected = [
        (
            key,
            max(
                (
                    sum(get_non_null_amounts(run))
                    for run in split_into_segments(rows)
                    if get_non_null_amounts(run)
                ),
                default=None,
            ),
        )
        for key, rows in rows_by_key.items()
    ]
    assert_same_rows(
        chunked.get_max_segment_total(
            chunked.summarize_chunk_segments(df, ordering), ["key"]
        ),
        expected,
    )


def test_exact_quantiles_interpolate_across_chunks(spark, many_partitions):
    rng = random.Random(5)
    random_values = [rng.random() for _ in range(22)]
    groups = {
        "one": [4.0],
        "two": [1.0, 3.0],
        "ties": [0.0] * 70 + [1.0] * 24,
        "many": random_values,
    }
    rows = (
        {"name": name, "value": value}
        for name, values in groups.items()
        for value in values
    )
    probabilities = {f"q{percent}": percent / 100 for percent in (0, 25, 50, 75, 100)}
    result = exact_quantiles(
        create_small_dataframe(spark, rows, "name string, value double"),
        "name",
        probabilities,
    )
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(result, expected)
