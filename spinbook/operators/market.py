"""Order, trade and quote analytics. Quotes follow :data:`spinbook.operators.quotes.QUOTE_SCHEMA`.

The optional ``row_count`` is an estimate of the number of input rows, used to keep partition sizes bounded
(see :func:`spinbook.operators.chunked.repartition_chunks`). It does not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import with_columns, select_columns, aggregate_by
from spinbook.functions.times import microseconds_between, truncate_to_minute
from spinbook.operators.chunked import (
    Ordering,
    collapse_runs,
    repartition_chunks,
    with_lag_lead,
    with_running_aggregates,
)
from spinbook.operators.orders import Ledger
from spinbook.operators.sequencing import CHUNK_EVENTS, CHUNK_KEY, SEQUENCE_ORDERING

MID_PRICE_SQL = "(bid_price + ask_price) / 2"

TRADE_BAR_KEY = ["book_id", "bar_start"]
TRADE_BAR_SCHEMA = """
    book_id bigint, bar_start timestamp_ntz, trades bigint, volume bigint, open_price double, high_price double,
    low_price double, close_price double, turnover double, first_seq bigint, last_seq bigint"""


def with_sequence_chunks(
    df: DataFrame, chunk_events: int = CHUNK_EVENTS, row_count: int | None = None
) -> DataFrame:
    """Add the ``chunk`` column required by :data:`SEQUENCE_ORDERING`."""
    return repartition_chunks(
        with_columns(df, chunk=f"seq_num div {chunk_events}"), row_count, *CHUNK_KEY
    )


def with_positions(quotes: DataFrame) -> DataFrame:
    """Add ``position``, the 1-based row number within each book, ordered by ``seq_num``."""
    numbered = with_running_aggregates(
        with_sequence_chunks(quotes), SEQUENCE_ORDERING, sums={"position": "1"}
    )
    return numbered.select(*quotes.columns, "position")


def build_order_lifecycles(ledger: Ledger) -> DataFrame:
    """Return one row per order lifecycle, from the event that created the order through its DELETE, if any.

    The outcome is ``filled`` if the last event before any DELETE was a trade that left no remaining quantity, and
    otherwise ``cancelled`` or ``resting``. An order id reused after its DELETE starts a new lifecycle.
    """
    events = with_columns(
        ledger.applied,
        begins="prev_qty IS NULL",
        first_seq="seq_num",
        last_seq="seq_num",
        first_price="price",
        first_qty="qty",
        first_time="event_time",
        last_time="event_time",
        amendments="bigint(op IN ('ADD', 'UPDATE') AND prev_qty IS NOT NULL)",
        trades="bigint(op = 'TRADE')",
        traded_qty="if(op = 'TRADE', qty, 0)",
        last_live_seq="if(op = 'DELETE', NULL, seq_num)",
        last_filled_seq="if(op = 'TRADE' AND new_qty <= 0, seq_num, NULL)",
    )
    aggregations = {
        "first_seq": "min(first_seq)",
        "last_time": "max_by(last_time, last_seq)",
        **{
            name: f"min_by({name}, first_seq)"
            for name in ("first_price", "first_qty", "first_time")
        },
        **{name: f"sum({name})" for name in ("amendments", "trades", "traded_qty")},
        **{
            name: f"max({name})"
            for name in ("begins", "last_seq", "last_live_seq", "last_filled_seq")
        },
    }
    lifecycles = collapse_runs(
        events,
        Ordering(("order_id", "side", "book_id"), "seq_num"),
        lambda _: "begins",
        aggregations,
    )
    return select_columns(
        lifecycles,
        "book_id",
        "first_seq",
        "side",
        "order_id",
        "last_seq",
        "first_price",
        "first_qty",
        "amendments",
        "trades",
        "traded_qty",
        outcome="""CASE WHEN last_filled_seq = last_live_seq THEN 'filled'
                        WHEN last_seq > last_live_seq THEN 'cancelled' ELSE 'resting' END""",
        duration_us=microseconds_between(F.col("first_time"), F.col("last_time")),
    )


def build_mid_bars(
    quotes: DataFrame, chunk_events: int = CHUNK_EVENTS, row_count: int | None = None
) -> DataFrame:
    """Build one-minute OHLC bars of the mid price, weighting the spread by each quote's duration within its minute."""
    chunked = with_sequence_chunks(quotes, chunk_events, row_count)
    with_next_time = with_lag_lead(
        chunked,
        SEQUENCE_ORDERING,
        following={"until": "event_time"},
        row_count=row_count,
    )
    bucketed = with_columns(
        with_next_time,
        mid=MID_PRICE_SQL,
        bar_start=truncate_to_minute(F.col("event_time")),
    )
    duration_us = microseconds_between(
        F.col("event_time"), F.expr("least(until, bar_start + INTERVAL 1 MINUTE)")
    )
    return aggregate_by(
        with_columns(bucketed, weight=F.greatest(duration_us, F.lit(0))),
        ["book_id", "bar_start"],
        quotes="count(*)",
        open_mid="min_by(mid, seq_num)",
        high_mid="max(mid)",
        low_mid="min(mid)",
        close_mid="max_by(mid, seq_num)",
        mean_spread="try_divide(sum((ask_price - bid_price) * weight), sum(weight))",
    )


def join_trades_to_quotes(
    trades: DataFrame,
    quotes: DataFrame,
    chunk_events: int = CHUNK_EVENTS,
    row_count: int | None = None,
) -> DataFrame:
    """As-of join each trade to the latest quote in its book with a lower ``seq_num``, regardless of quote age.

    Trades and quotes are unioned into one timeline, where a running maximum gives the latest quote. A trade sorts
    before the quote it triggered.
    """
    timeline = trades.select(
        "book_id", "seq_num", "side", "price", "qty", "event_time"
    ).unionByName(
        select_columns(
            quotes,
            "book_id",
            "seq_num",
            quote="struct(seq_num, bid_price, ask_price, event_time)",
        ),
        allowMissingColumns=True,
    )
    ordering = Ordering(("book_id",), "seq_num, quote IS NOT NULL")
    matched = with_running_aggregates(
        with_sequence_chunks(timeline, chunk_events, row_count),
        ordering,
        maxima={"latest": "quote"},
    )
    return select_columns(
        matched.where("quote IS NULL"),
        "book_id",
        "seq_num",
        "side",
        "price",
        "qty",
        quote_seq="latest.seq_num",
        bid_price="latest.bid_price",
        ask_price="latest.ask_price",
        quote_age_us=microseconds_between(
            F.col("latest.event_time"), F.col("event_time")
        ),
        at_best="price = if(side = 'BUY', latest.bid_price, latest.ask_price)",
    )


def find_crossed_episodes(
    quotes: DataFrame, chunk_events: int = CHUNK_EVENTS, row_count: int | None = None
) -> DataFrame:
    """Find each run of consecutive locked or crossed quotes (bid >= ask) and the time of the quote that ended it.

    Quotes are scanned in reverse, so each uncrossed quote starts a group that includes the episode it ended.
    """
    is_crossed = "bid_price >= ask_price"
    episode_inputs = select_columns(
        quotes,
        "book_id",
        "seq_num",
        chunk=f"-(seq_num div {chunk_events})",
        first_seq=f"if({is_crossed}, seq_num, NULL)",
        last_seq=f"if({is_crossed}, seq_num, NULL)",
        quotes=f"bigint({is_crossed})",
        max_overlap="bid_price - ask_price",
        start_time="event_time",
        end_time=f"if({is_crossed}, NULL, event_time)",
    )
    aggregations = {
        "first_seq": "min(first_seq)",
        "last_seq": "max(last_seq)",
        "quotes": "sum(quotes)",
        "max_overlap": "max(max_overlap)",
        "start_time": "min_by(start_time, first_seq)",
        "end_time": "max(end_time)",
    }
    reverse_ordering = Ordering(("book_id",), "seq_num DESC")
    repartitioned = repartition_chunks(episode_inputs, row_count, *CHUNK_KEY)
    episodes = collapse_runs(
        repartitioned,
        reverse_ordering,
        lambda _: "end_time IS NOT NULL",
        aggregations,
        keep="quotes > 0",
        row_count=row_count,
    )
    return episodes.select("book_id", *aggregations)


def build_trade_bars(trades: DataFrame) -> DataFrame:
    """Build one-minute OHLCV bars in :data:`TRADE_BAR_SCHEMA`, which allows merging them with other bars."""
    single_trade_bars = select_columns(
        trades,
        "book_id",
        bar_start=truncate_to_minute(F.col("event_time")),
        trades="1L",
        volume="qty",
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), "price"
        ),
        turnover="price * qty",
        first_seq="seq_num",
        last_seq="seq_num",
    )
    return merge_trade_bars(single_trade_bars)


def merge_trade_bars(bars: DataFrame) -> DataFrame:
    """Merge bars for the same book and minute. Open and close prices are chosen by sequence number."""
    return aggregate_by(
        bars,
        TRADE_BAR_KEY,
        trades="sum(trades)",
        volume="sum(volume)",
        open_price="min_by(open_price, first_seq)",
        high_price="max(high_price)",
        low_price="min(low_price)",
        close_price="max_by(close_price, last_seq)",
        turnover="sum(turnover)",
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
    )


def with_vwap(bars: DataFrame) -> DataFrame:
    """Add the volume-weighted average price (VWAP) and drop the columns needed only for merging."""
    return with_columns(bars, vwap="turnover / volume").drop(
        "turnover", "first_seq", "last_seq"
    )
