"""A stateful step that emits each order book's events in gap-free sequence order, regardless of their payload."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState

from spinbook.streaming.pages import PagedSortedMap, page_schema
from spinbook.streaming.shelves import (
    BUCKET_KEY_SCHEMA,
    BUCKET_VALUE_SCHEMA,
    BucketedBookState,
)
from spinbook.streaming.state import StatefulStep

RUN_EVENTS = 256
# Flush a book's cached intervals after this many lookups, to limit memory use on feeds with many gaps.
SAVE_EVERY = 16_384

_COUNTER_FIELDS = ("start_seq", "released", "waiting", "rejected")


class Resequencer(StatefulStep):
    """Buffers out-of-order events with no timeout. A missing sequence number blocks only its own book.

    Each book tracks its buffered sequence numbers as a set of intervals and stores the events separately, in runs of
    consecutive sequence numbers. A run is written once and read once, when it is next in sequence. A backlog of any
    size therefore adds no cost to a micro-batch unless that batch releases it.

    A book starts at the ``start_seq`` of the lowest-numbered event in its first batch. Duplicates and events before
    the start produce a ``reject`` side output, and each book in a batch produces one ``position`` side output.
    """

    key = ("book_id",)
    _arrival = {"book_id": "bigint", "seq_num": "bigint", "arrival_no": "bigint"}
    takes = _arrival | {"start_seq": "bigint", "event": "string"}
    gives = _arrival | {"released_by": "bigint", "event": "string"}

    def init(self, handle: StatefulProcessorHandle) -> None:
        run_schema = "arrivals array<bigint>, events array<string>"
        self._books = handle.getMapState(
            "books", BUCKET_KEY_SCHEMA, BUCKET_VALUE_SCHEMA
        )
        self._intervals = handle.getMapState(
            "intervals", "book_id bigint, page bigint", page_schema("bigint")
        )
        self._runs = handle.getMapState(
            "runs", "book_id bigint, first_seq bigint", run_schema
        )

    def fold(self, rows: Iterator[tuple]) -> Iterator[tuple | dict]:
        with BucketedBookState(self._books) as books:
            for book_id, book_rows in groupby(rows, itemgetter(0)):
                first_row = next(book_rows)
                *counters, intervals_root = books.get(book_id) or (
                    first_row[3],
                    0,
                    0,
                    0,
                    None,
                    None,
                )
                book = _BookSequenceState(
                    book_id,
                    self._runs,
                    PagedSortedMap(self._intervals, (book_id,), intervals_root),
                    *counters,
                )
                before = {
                    "released_before": book.released,
                    "waiting_before": book.waiting,
                }
                yield from book.receive(chain([first_row], book_rows))

                after = {name: getattr(book, name) for name in _COUNTER_FIELDS}
                books.put(
                    book_id, (*after.values(), book.latest_arrival, book.early.save())
                )
                yield {"kind": "position", "book_id": book_id, **before, **after}


class _BookSequenceState:
    """Sequencing state for one book. ``early`` maps each buffered interval's last sequence number to its first."""

    def __init__(
        self, book_id: int, runs: MapState, intervals: PagedSortedMap, *counters: int
    ) -> None:
        self.book_id = book_id
        self.runs = runs
        self.early = intervals
        (
            self.start_seq,
            self.released,
            self.waiting,
            self.rejected,
            self.latest_arrival,
        ) = counters
        self._lookups = 0

    @property
    def next_seq(self) -> int:
        return self.start_seq + self.released

    def receive(self, rows: Iterable[tuple]) -> Iterator[tuple | dict]:
        """Emit, reject or buffer each row. Rows are sorted, so none can unblock a row buffered earlier in this call."""
        run: list[tuple[int, int, str]] = []
        for book_id, seq_num, arrival_no, _, event in rows:
            if seq_num == self.next_seq:
                yield self._release(arrival_no, event)
                if self.waiting:
                    yield from self._release_waiting()
            elif (
                seq_num < self.next_seq
                or run
                and seq_num == run[-1][0]
                or self._waits(seq_num)
            ):
                self.rejected += 1
                reason = "before_start" if seq_num < self.start_seq else "repeat"
                yield dict(
                    kind="reject",
                    book_id=book_id,
                    seq_num=seq_num,
                    arrival_no=arrival_no,
                    reason=reason,
                )
            else:
                if run and (seq_num > run[-1][0] + 1 or len(run) == RUN_EVENTS):
                    self._hold(run)
                    run = []
                run.append((seq_num, arrival_no, event))
        if run:
            self._hold(run)

    def _waits(self, seq_num: int) -> bool:
        if not self.waiting:
            return False
        self._lookups += 1
        if self._lookups % SAVE_EVERY == 0:
            self.early.save()
        interval = self.early.first(seq_num)
        return interval is not None and interval[1] <= seq_num

    def _hold(self, run: list[tuple[int, int, str]]) -> None:
        seq_nums, arrival_nos, events = map(list, zip(*run))
        self.runs.updateValue((self.book_id, seq_nums[0]), (arrival_nos, events))
        self.early.insert(
            seq_nums[-1], self.early.pop(seq_nums[0] - 1, default=seq_nums[0])
        )
        self.waiting += len(run)

    def _release_waiting(self) -> Iterator[tuple]:
        while self._waits(self.next_seq):
            key = (self.book_id, self.next_seq)
            arrival_nos, events = self.runs.getValue(key)
            self.runs.removeKey(key)
            self.waiting -= len(events)
            yield from map(self._release, arrival_nos, events)
            self.early.pop(self.next_seq - 1, default=0)

    def _release(self, arrival_no: int, event: str) -> tuple:
        self.latest_arrival = (
            max(self.latest_arrival, arrival_no) if self.released else arrival_no
        )
        self.released += 1
        return self.book_id, self.next_seq - 1, arrival_no, self.latest_arrival, event
