"""Stateful processors that apply sequenced events to orders, and order changes to price levels.

They follow the same rules as :mod:`spinbook.operators.orders` and :mod:`spinbook.operators.quotes`.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessorHandle

from spinbook.streaming.drawers import (
    ORDER_BUCKET_KEY,
    ORDER_BUCKET_SCHEMA,
    BucketedOrderStore,
)
from spinbook.streaming.pages import PagedSortedMap, page_schema
from spinbook.streaming.shelves import (
    BUCKET_KEY_SCHEMA,
    BUCKET_VALUE_SCHEMA,
    BucketedBookState,
)
from spinbook.streaming.state import StatefulStep

# Flush a book's levels after this many events, so that few pages stay in memory even when a backlog is released.
SAVE_EVERY = 16_384


class OrderStateProcessor(StatefulStep):
    """Maintains order state keyed by book and ID prefix (``stem``, the order ID without its last two characters).

    This key spreads a hot book across all shards. Exchanges mostly assign sequential IDs and trade their newest
    orders, so many orders in a batch share a prefix, which covers at most 100 decimal IDs. Multiple prefixes share a
    state store entry (see :mod:`spinbook.streaming.drawers`).

    Each applied event emits the order's resulting ``price`` and ``new_qty``, or sets ``is_deleted``. It changes the
    level at ``price`` by ``delta`` and the level at ``old_price`` by ``old_delta``. ``is_latest`` marks the order's
    last event in the batch. A DELETE or TRADE for an unknown order emits a record of kind ``reject``.
    """

    key = ("book_id", "stem")
    takes_parcels = True
    _event = {
        "side": "string",
        "order_id": "string",
        "seq_num": "bigint",
        "event_time": "string",
    }
    _content = {
        "arrival_no": "bigint",
        "op": "string",
        "price": "double",
        "qty": "bigint",
    }
    takes = {"book_id": "bigint", "stem": "string", **_event, **_content}
    gives = {
        "book_id": "bigint",
        **_event,
        "old_price": "double",
        "old_delta": "bigint",
        "price": "double",
        "delta": "bigint",
        "new_qty": "bigint",
        "is_deleted": "boolean",
        "is_latest": "boolean",
    }

    def apply(self, stream: DataFrame, shard_labels: Sequence[int]) -> DataFrame:
        return super().apply(
            stream.selectExpr("*", "left(order_id, length(order_id) - 2) AS stem"),
            shard_labels,
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._orders = handle.getMapState(
            "orders", ORDER_BUCKET_KEY, ORDER_BUCKET_SCHEMA
        )

    def fold(self, rows: Iterator[tuple]) -> Iterator[tuple | dict]:
        with BucketedOrderStore(self._orders) as order_store:
            for key, prefix_rows in groupby(rows, itemgetter(0, 1)):
                old_json = order_store.get(*key)
                orders = {
                    (side, order_id): (price, qty)
                    for side, order_id, price, qty in json.loads(old_json or "[]")
                }
                for _, events in groupby(prefix_rows, itemgetter(2, 3)):
                    yield from _apply_to_order(orders, events)
                new_json = (
                    json.dumps(
                        [order_key + order for order_key, order in orders.items()]
                    )
                    if orders
                    else ""
                )
                if new_json != old_json:
                    order_store.put(*key, new_json)


def _apply_to_order(
    orders: dict[tuple, tuple], events: Iterator[tuple]
) -> Iterator[tuple | dict]:
    pending_row = None
    for (
        book_id,
        _,
        side,
        order_id,
        seq_num,
        event_time,
        arrival_no,
        op,
        price,
        qty,
    ) in events:
        order = orders.pop((side, order_id), None)
        if order is None and op in ("DELETE", "TRADE"):
            yield dict(
                kind="reject",
                book_id=book_id,
                seq_num=seq_num,
                arrival_no=arrival_no,
                reason="unknown_order",
            )
            continue
        if pending_row:
            yield *pending_row, False
        old_price, old_qty = order or (price, 0)
        if op == "TRADE":
            old_delta, delta, new_qty = 0, -qty, old_qty - qty
        else:
            old_delta, delta, new_qty = (
                (-old_qty, 0, 0) if op == "DELETE" else (-old_qty, qty, qty)
            )
        if op != "DELETE":
            orders[side, order_id] = (price, new_qty)
        change = (old_price, old_delta, price, delta, new_qty, op == "DELETE")
        pending_row = (book_id, side, order_id, seq_num, event_time, *change)
    if pending_row:
        yield *pending_row, True


class QuoteProcessor(StatefulStep):
    """Maintains each book's price levels and last quote, and emits top-of-book changes while both sides exist.

    Each side is sorted best price first, with bids keyed by negated price. Regardless of book depth, a batch reads
    only the pages of the levels it changes and the page containing the best level.
    """

    key = ("book_id",)
    takes_parcels = True
    _event = {"book_id": "bigint", "seq_num": "bigint", "event_time": "string"}
    _top_of_book = {
        "bid_price": "double",
        "ask_price": "double",
        "bid_size": "bigint",
        "ask_size": "bigint",
    }
    takes = _event | {
        name: OrderStateProcessor.gives[name]
        for name in ("side", "old_price", "old_delta", "price", "delta")
    }
    gives = _event | _top_of_book

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._books = handle.getMapState(
            "books", BUCKET_KEY_SCHEMA, BUCKET_VALUE_SCHEMA
        )
        self._levels = handle.getMapState(
            "levels", "book_id bigint, side string, page bigint", page_schema("double")
        )

    def fold(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        with BucketedBookState(self._books) as books:
            for book_id, changes in groupby(rows, itemgetter(0)):
                yield from self._quote(books, book_id, changes)

    def _quote(
        self, books: BucketedBookState, book_id: int, changes: Iterator[tuple]
    ) -> Iterator[tuple]:
        bid_root, ask_root, last_quote = books.get(book_id) or (None, None, None)
        bids = PagedSortedMap(self._levels, (book_id, "BUY"), bid_root)
        asks = PagedSortedMap(self._levels, (book_id, "SELL"), ask_root)
        bid, ask = bids.first(), asks.first()
        for chunk in batched(changes, SAVE_EVERY):
            for (
                _,
                seq_num,
                event_time,
                side,
                old_price,
                old_delta,
                price,
                delta,
            ) in chunk:
                if side == "BUY":
                    bid = _update_levels(
                        bids, bid, -old_price, old_delta, -price, delta
                    )
                else:
                    ask = _update_levels(asks, ask, old_price, old_delta, price, delta)
                if (
                    bid
                    and ask
                    and (quote := [0.0 - bid[0], ask[0], bid[1], ask[1]]) != last_quote
                ):
                    last_quote = quote
                    yield book_id, seq_num, event_time, *quote
            books.put(book_id, (bids.save(), asks.save(), last_quote))


def _update_levels(
    levels: PagedSortedMap,
    best: tuple | None,
    old_key: float,
    old_delta: int,
    key: float,
    delta: int,
) -> tuple | None:
    """Apply deltas to two levels of one side and return its best level, reusing ``best`` if both are worse than it."""
    if old_delta:
        levels.add(old_key, old_delta)
    if delta:
        levels.add(key, delta)
    return best if best and best[0] < old_key and best[0] < key else levels.first()
