"""Low-memory external merge sort for a shard's rows. Spark cannot sort within the groups of a streaming query."""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import batched, islice
from typing import BinaryIO

RUN_ROWS = 50_000
BLOCK_ROWS = 100


class ExternalSorter:
    """Spills sorted runs of ``RUN_ROWS`` rows to a temporary file and merges them, buffering ``BLOCK_ROWS`` per run.

    Runs are sized by row count, because a reused worker's memory footprint is a poor measure of its live data.
    """

    def sorted(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        rows = iter(rows)
        limit = max(self._next_limit(), BLOCK_ROWS)
        run = sorted(islice(rows, limit))
        if len(run) < limit:
            yield from run
            return
        with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
            spilled_runs = []
            while len(run) == limit:
                spilled_runs.append(_spill_run(run, file))
                run.clear()
                run = sorted(islice(rows, limit))
            yield from heapq.merge(*spilled_runs, run)

    def _next_limit(self) -> int:
        """Return the number of rows per run for the next sort."""
        return RUN_ROWS


def _get_spill_dir() -> str:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
    spill_dir = os.path.join(local_dirs[os.getpid() % len(local_dirs)], "sorted-runs")
    os.makedirs(spill_dir, exist_ok=True)
    return spill_dir


def _spill_run(run: list[tuple], file: BinaryIO) -> Iterator[tuple]:
    """Eagerly append a run to ``file`` and return a lazy reader. Consume it only after all runs are written."""
    start = file.tell()
    for block in batched(run, BLOCK_ROWS):
        pickle.dump(block, file)
    return _read_run(file, start, file.tell())


def _read_run(file: BinaryIO, position: int, end: int) -> Iterator[tuple]:
    while position < end:
        file.seek(position)
        block = pickle.load(file)
        position = file.tell()
        yield from block
