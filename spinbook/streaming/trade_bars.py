"""Streaming one-minute trade bars from a market data feed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessorHandle, StreamingQuery

from spinbook.frames import with_columns
from spinbook.operators import market
from spinbook.operators.sequencing import normalize_feed
from spinbook.sources.keyed_table import KeyedTable
from spinbook.streaming import batches
from spinbook.streaming.landed import LandedFiles, open_source
from spinbook.streaming.state import StatefulStep

BLOCK_BITS = 10


def get_bar_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/bars", market.TRADE_BAR_SCHEMA, market.TRADE_BAR_KEY
    )


def start_trade_bars(
    source: DataFrame | LandedFiles,
    output: str,
    flush_interval: float | None = batches.FLUSH_INTERVAL,
) -> StreamingQuery:
    """Aggregate valid trades with a positive quantity into bars and upsert them into :func:`get_bar_table`.

    Events are deduplicated by book and sequence number, keeping the first arrival. There is no watermark, so a late
    trade always updates its bar. The bars are a streaming aggregation, so a micro-batch reads and writes only the
    bars it updates.
    """
    feed, is_paced = open_source(source, output, flush_interval)
    spark = feed.sparkSession
    block_expr = f"shiftright(seq_num, {BLOCK_BITS})"
    events = with_columns(
        normalize_feed(feed), block=block_expr, qty="if(valid AND op = 'TRADE', qty, 0)"
    )
    trades = TradeDeduplicator().apply(events, batches.get_shard_labels(spark, output))
    bars = market.build_trade_bars(
        with_columns(trades, event_time="CAST(event_time AS TIMESTAMP_NTZ)")
    )
    return batches.start_upserts(
        bars, get_bar_table(spark, output), output, flush_interval, is_paced
    )


class TradeDeduplicator(StatefulStep):
    """Emits the first arrival of each sequence number if its ``qty`` is positive. State is one bitmap per block."""

    key = ("book_id", "block")
    _trade = {"price": "double", "qty": "bigint", "event_time": "string"}
    takes = {
        "book_id": "bigint",
        "block": "bigint",
        "seq_num": "bigint",
        "arrival_no": "bigint",
    } | _trade
    gives = {"book_id": "bigint", "seq_num": "bigint"} | _trade

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getMapState(
            "seen", "book_id bigint, block bigint", "hex_bits string"
        )

    def fold(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, events in groupby(rows, itemgetter(0, 1)):
            seen_bitmap = int((self._seen.getValue(key) or ["0"])[0], 16)
            for book_id, _, seq_num, _, price, qty, event_time in events:
                mask = 1 << seq_num % (1 << BLOCK_BITS)
                if qty > 0 and not seen_bitmap & mask:
                    yield book_id, seq_num, price, qty, event_time
                seen_bitmap |= mask
            self._seen.updateValue(key, (f"{seen_bitmap:x}",))
