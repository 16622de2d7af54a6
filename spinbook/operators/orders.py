"""Compute the state of every order before and after each event.

An order is keyed by book, side and id. ADD and UPDATE upsert its price and size. DELETE removes it. TRADE subtracts
its quantity from the size and sets the order's price to the trade price; a fully filled order remains in the state.
A DELETE or TRADE of an unknown order is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import PRECEDING_FRAME, with_columns, over, select_columns
from spinbook.operators.chunked import repartition_chunks
from spinbook.operators.sequencing import (
    CHUNK_EVENTS,
    Frontiers,
    repartition_by_chunk,
    find_frontiers,
    is_valid,
    normalize_feed,
    sequence_events,
)
from spinbook.workspace import materialize

ORDER_KEY = ["book_id", "side", "order_id"]
ORDER_SCHEMA = "book_id bigint, side string, order_id string, price double, qty bigint, last_seq bigint"

# Spark sorts by a prefix of the first key before comparing whole rows, so the highest-cardinality key goes first.
_ORDER_PARTITION_COLUMNS = ["order_id", "side", "book_id"]


@dataclass(frozen=True)
class Ledger:
    """Every event of a feed with its processing outcome. All other views of the books derive from this one.

    ``rows`` holds the normalized events with the columns added by sequencing. An event with a ``reason`` was
    rejected. Applied events carry their order's ``prev_price``, ``prev_qty``, ``new_price`` and ``new_qty``, which
    are null while the order is unknown.
    """

    rows: DataFrame
    frontiers: Frontiers
    is_stored: bool = False

    @property
    def applied(self) -> DataFrame:
        return self.rows.where("reason IS NULL")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where("reason IS NOT NULL").select(
            "arrival_no", "book_id", "seq_num", "reason"
        )

    def stored(self) -> Ledger:
        """Return the ledger with its rows materialized, so that repeated reads do not recompute them."""
        return (
            self
            if self.is_stored
            else replace(self, rows=materialize(self.rows, "ledger"), is_stored=True)
        )


def build_ledger(
    feed: DataFrame, books: DataFrame, chunk_events: int = CHUNK_EVENTS
) -> Ledger:
    """Apply each listed book's events from its ``start_seq`` up to its first sequence gap."""
    return apply_events(normalize_feed(feed), find_frontiers(feed, books, chunk_events))


def apply_events(
    events: DataFrame, frontiers: Frontiers, keep_last: bool = False
) -> Ledger:
    """Sequence and apply normalized events up to the frontiers. ``keep_last`` deduplicates to the last arrival."""
    # Validate after the shuffle so that both branches below need the same columns and can reuse the exchange.
    reason = F.coalesce("reason", F.when(~is_valid(), "invalid"))
    validated = with_columns(
        sequence_events(events.drop("valid"), frontiers, keep_last), reason=reason
    )

    # Seed the later chunks of a multi-chunk book with each order's state, as an ADD whose null seq_num sorts first.
    multi_chunk_events = validated.where(f"reason IS NULL AND {frontiers.in_long_book}")
    initial_states = with_columns(
        repartition_by_chunk(
            _compute_chunk_initial_states(
                multi_chunk_events, frontiers.count_released()
            ),
            frontiers,
        ),
        op="'ADD'",
    )
    # Partitioning the window by reason keeps rejected events from affecting order state.
    states = _with_order_states(
        validated.unionByName(initial_states, allowMissingColumns=True),
        [*_ORDER_PARTITION_COLUMNS, "chunk", "reason"],
    )
    is_unknown_order = "op IN ('DELETE', 'TRADE') AND prev_qty IS NULL"
    ledger_rows = with_columns(
        states,
        reason=f"coalesce(reason, if({is_unknown_order}, 'unknown_order', NULL))",
    )
    return Ledger(
        ledger_rows.where("seq_num IS NOT NULL").drop("traded", "was_reset"), frontiers
    )


def _with_order_states(
    events: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Add the order state before and after each event. A window partition must not span multiple orders.

    The size before an event is the last size set, minus the quantity traded since. Offsetting each size by the
    cumulative traded quantity at the time it is set allows computing this in two window passes, without recursion.
    """
    preceding_window = over(partition_columns, "seq_num", PRECEDING_FRAME)
    with_history = with_columns(
        events,
        traded=f"coalesce(sum(if(op = 'TRADE', qty, 0)) {preceding_window}, 0)",
        known=f"last(if(op = 'TRADE', NULL, op != 'DELETE'), true) {preceding_window}",
        last_price=f"last(price) {preceding_window}",
    )
    with_prev_state = with_columns(
        with_history,
        prev_price="if(known, last_price, NULL)",
        prev_qty=f"if(known, last(if(op = 'TRADE', NULL, qty + traded), true) {preceding_window} - traded, NULL)",
    )
    return with_columns(
        with_prev_state,
        new_price="if(op = 'DELETE' OR op = 'TRADE' AND prev_qty IS NULL, NULL, price)",
        new_qty="CASE op WHEN 'DELETE' THEN NULL WHEN 'TRADE' THEN prev_qty - qty ELSE qty END",
        traded="traded + if(op = 'TRADE', qty, 0)",
        was_reset="op != 'TRADE' OR known IS NOT NULL",
    ).drop("known", "last_price")


def _compute_chunk_initial_states(events: DataFrame, row_count: int) -> DataFrame:
    """Compute each order's state at the start of every chunk in which it has events.

    An order's events within a chunk reduce to one net event: a TRADE if they are all trades, and otherwise the ADD
    or DELETE with the same outcome. Applying these net events in sequence yields the state before each chunk.
    """
    keys = [*_ORDER_PARTITION_COLUMNS, "chunk"]
    flagged = with_columns(events, last=f"lead(op) {over(keys, 'seq_num')} IS NULL")
    net_events = select_columns(
        _with_order_states(flagged, keys).where("last"),
        *keys,
        "seq_num",
        "price",
        op="CASE WHEN NOT was_reset THEN 'TRADE' WHEN new_qty IS NULL THEN 'DELETE' ELSE 'ADD' END",
        qty="if(was_reset, new_qty, traded)",
    )
    chunk_states = _with_order_states(
        repartition_chunks(net_events, row_count, *_ORDER_PARTITION_COLUMNS),
        _ORDER_PARTITION_COLUMNS,
    )
    return select_columns(
        chunk_states.where("prev_qty IS NOT NULL"),
        *keys,
        price="prev_price",
        qty="prev_qty",
    )
