"""Stateful streaming steps backed by Spark's keyed state store.

A step hash-partitions its rows by key into *shards* (the ``lane`` column) and stores one entry per key in the shard's
map state. A micro-batch therefore reads state only for the keys it contains. Grouping directly by key would read the
same data, but each group costs about as much as ten map entries.

A streaming query has only one sink, so side outputs such as rejected events are carried alongside the data rows as
JSON in the ``note`` column. Downstream steps pass them through unchanged.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from spinbook.streaming.parcels import UnpackingProcessor, pack_rows_by_lane
from spinbook.streaming.sorting import ExternalSorter

FRAME_ROWS = 10_000

# Placeholders for the data columns of side outputs. Nulls would make pandas cast ints to doubles and lose precision.
_DEFAULTS_BY_TYPE = {"bigint": 0, "boolean": False, "double": 0.0, "string": ""}


class StatefulStep(StatefulProcessor):
    """Transforms rows from input schema ``takes`` to output schema ``gives``.

    Both schemas map column names to types, and values must not be null. Rows with the same ``key`` go to the same
    shard. ``takes`` lists the key columns first, followed by the sort columns. Large shards are sorted on disk (see
    :mod:`spinbook.streaming.sorting`). Setting ``takes_parcels`` shuffles the input as Arrow batches, which is faster
    for large inputs but needs a second Python worker per core (see :mod:`spinbook.streaming.parcels`).
    """

    key: Sequence[str]
    takes: dict[str, str]
    gives: dict[str, str]
    takes_parcels = False

    @abstractmethod
    def fold(self, rows: Iterator[tuple]) -> Iterator[tuple | dict]:
        """Process a shard's micro-batch in ascending order. Yield data rows as tuples and side outputs as dicts."""

    def apply(self, stream: DataFrame, shards: Sequence[int]) -> DataFrame:
        """Apply this step to a stream. The ``note`` column is empty except on side-output rows."""
        shard_index = f"pmod(xxhash64(note, {', '.join(self.key)}), {len(shards)})"
        typed_columns = {
            name: F.coalesce(F.col(name).cast(dtype), F.lit(_DEFAULTS_BY_TYPE[dtype]))
            for name, dtype in self.takes.items()
        }
        typed_df = stream.withColumns(typed_columns).selectExpr(
            "note" if "note" in stream.columns else "'' AS note", *typed_columns
        )
        sharded_df = typed_df.withColumn(
            "lane", F.expr(f"array({', '.join(map(str, shards))})[{shard_index}]")
        )
        schema = ", ".join(map(" ".join, {"note": "string", **self.gives}.items()))
        input_df, processor = (
            (pack_rows_by_lane(sharded_df), UnpackingProcessor(self))
            if self.takes_parcels
            else (sharded_df, self)
        )
        return input_df.groupBy("lane").transformWithStateInPandas(
            processor, schema, "Update", "None"
        )

    def handleInputRows(self, key, rows, timerValues):
        # Import lazily: on every query start, Spark loads each step in a new process just to get its state schema.
        import pandas as pd

        columns = ["note", *self.takes]
        tuples = (
            row
            for pdf in rows
            for row in zip(*(pdf[name].tolist() for name in columns))
        )
        for results in batched(
            self._results(ExternalSorter().sorted(tuples)), FRAME_ROWS
        ):
            yield pd.DataFrame(list(results), columns=["note", *self.gives])

    def _results(self, sorted_rows: Iterable[tuple]) -> Iterator[tuple]:
        """Process data rows, then forward upstream side outputs. Data rows sort first, as their ``note`` is empty."""
        placeholders = [_DEFAULTS_BY_TYPE[dtype] for dtype in self.gives.values()]
        remaining = iter(sorted_rows)
        first_side_output = []

        def iter_data_rows() -> Iterator[tuple]:
            for row in remaining:
                if row[0]:
                    first_side_output.append(row)
                    return
                yield row[1:]

        for result in self.fold(iter_data_rows()):
            yield (
                (json.dumps(result), *placeholders)
                if isinstance(result, dict)
                else ("", *result)
            )
        for side_outputs in (first_side_output, remaining):
            yield from ((row[0], *placeholders) for row in side_outputs)


def note(kind: str, *columns: str) -> str:
    """Return a SQL expression that serializes the given columns as a JSON side-output record."""
    return f"to_json(struct('{kind}' AS kind, {', '.join(columns)}))"
