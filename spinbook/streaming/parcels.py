"""Shuffle streaming rows to their shards as serialized Arrow batches in a binary ``parcel`` column.

Spark shuffles and sorts the input of a stateful step row by row, then splits it again in Python. For a hot order
book, a single task does all of that work. Arrow batches are instead serialized in parallel by the upstream tasks and
deserialized column by column.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


def pack_rows_by_lane(df: DataFrame) -> DataFrame:
    """Pack rows by shard into a few rows, each with a shard label (``lane``) and an Arrow payload (``parcel``)."""
    # Keep ``lane`` non-nullable so the state key schema is the same with and without packing.
    return df.mapInArrow(_pack_batches, "lane int, parcel binary").selectExpr(
        "coalesce(lane, 0) AS lane", "parcel"
    )


class UnpackingProcessor(StatefulProcessor):
    """Deserializes a shard's Arrow payloads and passes the rows to the wrapped ``processor``."""

    def __init__(self, processor: StatefulProcessor) -> None:
        self._processor = processor

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._processor.init(handle)

    def handleInputRows(self, key, rows, timerValues):
        import pyarrow as pa

        tables = (
            pa.concat_tables(
                pa.ipc.open_stream(payload).read_all() for payload in pdf.parcel
            )
            for pdf in rows
        )
        return self._processor.handleInputRows(
            key, (t.to_pandas(use_threads=False) for t in tables), timerValues
        )


def _pack_batches(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        sorted_batch = batch.sort_by("lane")
        shards, counts = sorted_batch["lane"].value_counts().flatten()
        remaining = sorted_batch.drop_columns("lane")
        payloads = []
        for count in counts.to_pylist():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, remaining.schema) as writer:
                writer.write_batch(remaining[:count])
            payloads.append(sink.getvalue().to_pybytes())
            remaining = remaining[count:]
        yield pa.record_batch(
            {"lane": shards, "parcel": pa.array(payloads, pa.binary())}
        )
