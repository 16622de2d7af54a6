"""Tests for the external sort applied to each lane (state group) of a stream. All rows are synthetic."""

from __future__ import annotations

import random
import tracemalloc

import pandas as pd
import pytest

from spinbook.streaming import sorting
from spinbook.streaming.state import StatefulStep


class SortedRowCounter(StatefulStep):
    key = ("number",)
    takes = {"number": "bigint", "text": "string"}
    gives = {"in_place": "bigint"}

    def init(self, handle):
        pass

    def fold(self, rows):
        yield (sum(index == row[0] for index, row in enumerate(rows)),)


@pytest.fixture(autouse=True)
def local_disk(monkeypatch, tmp_path):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))


def test_peak_memory_stays_bounded_with_4x_rows():
    def measure_peak_memory(num_rows: int) -> int:
        batches = (
            range(start, start + 1000) for start in range(num_rows - 1000, -1, -1000)
        )
        pdfs = (
            pd.DataFrame(
                {"note": "", "number": batch, "text": [f"{n:100}" for n in batch]}
            )
            for batch in batches
        )
        tracemalloc.start()
        try:
            (result,) = SortedRowCounter().handleInputRows((0,), pdfs, None)
            assert result.in_place.tolist() == [num_rows]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(240_000) < 1.2 * measure_peak_memory(60_000)


@pytest.mark.parametrize("count", [0, 1, 249, 250, 251, 500, 1234])
def test_external_sort_matches_in_memory_sort_and_removes_spill_files(
    monkeypatch, tmp_path, count
):
    monkeypatch.setattr(sorting, "RUN_ROWS", 250)
    rng = random.Random(count)
    rows = [(rng.choice(["", "é"]), 2**62 + rng.randrange(90)) for _ in range(count)]
    assert list(sorting.ExternalSorter().sorted(rows)) == sorted(rows)
    assert not any(path.is_file() for path in tmp_path.rglob("*"))
