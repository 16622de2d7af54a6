"""Sequencing, deduplication and gap detection for a market-by-order feed.

Within a book, ``seq_num`` increments by one from the book's ``start_seq``. Events may be out of order, duplicated or
missing. An event is *released* once every earlier sequence number has arrived.

A single book can make up the whole feed, so books are split into chunks of consecutive sequence numbers and no step
needs a whole book in one task (see :mod:`spinbook.operators.chunked`). An event's chunk depends only on its sequence
number, so one shuffle by book and chunk serves the frontier join, deduplication and all later per-chunk processing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spinbook.frames import (
    UNBOUNDED_FRAME,
    with_columns,
    over,
    select_columns,
    aggregate_by,
)
from spinbook.functions.bitmaps import (
    bit_mask,
    bit_mask_from,
    lowest_set_bit,
    word_index,
)
from spinbook.functions.numbers import is_finite
from spinbook.functions.times import parse_feed_time
from spinbook.operators.chunked import (
    Ordering,
    get_num_partitions,
    with_running_aggregates,
)
from spinbook.workspace import materialize

CHUNK_EVENTS = 16_384
CHUNK_KEY = ["book_id", "chunk"]
WORD_KEY = ["book_id", "chunk", "word"]
SEQUENCE_ORDERING = Ordering(("book_id",), "seq_num")

EVENT_COLUMNS = (
    "arrival_no",
    "book_id",
    "seq_num",
    "op",
    "order_id",
    "side",
    "price",
    "qty",
    "event_time",
)

# Maximum number of hot keys whose duplicates are salted before the shuffle. Other duplicates are detected after it.
MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class Frontiers:
    """The range of sequence numbers that can be released for each book.

    ``chunks`` has one row per observed ``book_id`` and ``chunk``. The range runs from the book's ``start_seq`` up to
    its first missing sequence number, ``next_seq``. Both are null for an unlisted book.
    """

    chunks: DataFrame
    chunk_events: int

    @property
    def rows(self) -> DataFrame:
        """One row per listed book, taken from its first chunk."""
        return self.chunks.where(f"chunk = {self.chunk_of('start_seq')}").drop(
            "arrived", "repeats"
        )

    @property
    def in_long_book(self) -> str:
        """SQL predicate that is true if the row's book has more than one chunk to release."""
        return f"next_seq - start_seq > {self.chunk_events} - pmod(start_seq, {self.chunk_events})"

    def chunk_of(self, seq_num: str) -> str:
        return chunk_of(seq_num, self.chunk_events)

    def count_arrived(self) -> int:
        """Count all events in the feed, released or not. The first count triggers a Spark job."""
        return self._totals.arrived or 0

    def count_released(self) -> int:
        """Count the released events across all books. The first count triggers a Spark job."""
        return self._totals.released or 0

    @cached_property
    def _totals(self) -> Row:
        released = (
            f"sum(if(chunk = {self.chunk_of('start_seq')}, next_seq - start_seq, 0))"
        )
        return aggregate_by(
            self.chunks, [], arrived="sum(arrived)", released=released
        ).first()


def chunk_of(seq_num: str, chunk_events: int) -> str:
    """Return SQL for a sequence number's chunk. Uses floor division, since ``div`` alone truncates toward zero."""
    return f"(({seq_num}) div {chunk_events} - int(({seq_num}) % {chunk_events} < 0))"


def normalize_feed(feed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Merge the feed's four sparse column groups into a single event schema with an ``op`` and a ``valid`` flag."""
    events = select_columns(
        feed,
        *passthrough_columns,
        "arrival_no",
        "book_id",
        "seq_num",
        op="""CASE WHEN add_order_id != '' THEN 'ADD' WHEN update_order_id != '' THEN 'UPDATE'
                   WHEN delete_order_id != '' THEN 'DELETE' ELSE 'TRADE' END""",
        order_id="concat_ws('', add_order_id, update_order_id, delete_order_id, trade_order_id)",
        side="concat_ws('', add_side, update_side, delete_side, trade_side)",
        price="coalesce(add_price, 0) + coalesce(update_price, 0) + coalesce(trade_price, 0)",
        qty="coalesce(add_qty, 0) + coalesce(update_qty, 0) + coalesce(trade_qty, 0)",
        event_time=parse_feed_time(F.col("feed_time")),
    )
    return with_columns(events, valid=is_valid())


def is_valid() -> Column:
    """Return whether a normalized event has a valid side, a non-null event time and a finite price."""
    return F.expr("side IN ('BUY', 'SELL') AND event_time IS NOT NULL") & is_finite(
        F.col("price")
    )


def with_bitmap_positions(df: DataFrame, chunk_events: int) -> DataFrame:
    """Add each row's ``chunk`` and its ``word`` and ``bit`` in the chunk (see :mod:`spinbook.functions.bitmaps`)."""
    offset = f"pmod(seq_num, {chunk_events})"
    return with_columns(
        df,
        chunk=chunk_of("seq_num", chunk_events),
        word=word_index(offset),
        bit=bit_mask(offset),
    )


def find_frontiers(
    feed: DataFrame, books: DataFrame, chunk_events: int = CHUNK_EVENTS
) -> Frontiers:
    """Find the first sequence gap for each of ``books``, using only the feed's ``book_id`` and ``seq_num``.

    Sequence numbers are packed into bitmaps map-side, and the per-book windows process only one row per chunk.
    """
    bit_positions = with_bitmap_positions(feed, chunk_events)
    words = aggregate_by(
        bit_positions, WORD_KEY, bits="bit_or(bit)", arrived="count(*)"
    )
    first_chunk = chunk_of("start_seq", chunk_events)
    chunks = aggregate_by(
        words.unionByName(
            select_columns(books, "book_id", "start_seq", chunk=first_chunk),
            allowMissingColumns=True,
        ),
        CHUNK_KEY,
        start_seq="max(start_seq)",
        repeats="sum(arrived - bit_count(bits))",
        arrived="sum(arrived)",
        words="sort_array(collect_list(if(word IS NULL, NULL, struct(word, bits))))",
    )
    gap_offsets = with_columns(
        chunks,
        reach=_first_missing_seq_sql(
            "words", f"coalesce(pmod(start_seq, {chunk_events}), 0)"
        ),
    )

    book_window = over(["book_id"], "chunk", UNBOUNDED_FRAME)
    is_contiguous = f"reach = {chunk_events} AND lead(chunk) {over(['book_id'], 'chunk')} - 1 = chunk"
    gaps = with_columns(
        gap_offsets.drop("words"),
        start_seq=f"max(start_seq) {book_window}",
        stop=f"if({is_contiguous}, NULL, try_add(try_multiply(chunk, {chunk_events}), reach))",
    )
    frontiers = with_columns(
        gaps, next_seq=f"min(if(chunk >= {first_chunk}, stop, NULL)) {book_window}"
    )
    return Frontiers(
        materialize(frontiers.drop("reach", "stop"), "frontiers"), chunk_events
    )


def sequence_events(
    events: DataFrame, frontiers: Frontiers, keep_last: bool = False
) -> DataFrame:
    """Add the frontier columns, ``chunk`` and a rejection ``reason``, which is null for released events.

    The reasons, in order of precedence, are ``unlisted_book``, ``before_start``, ``repeat`` and ``behind_gap``.
    Deduplication keeps the first arrival of each sequence number, or the last with ``keep_last``. The result is
    partitioned by :func:`repartition_by_chunk`.
    """
    exclusion_reason = "CASE WHEN start_seq IS NULL THEN 'unlisted_book' WHEN seq_num < start_seq THEN 'before_start' END"
    chunked = with_columns(events, chunk=frontiers.chunk_of("seq_num"))
    hot_keys = select_columns(
        _find_hot_keys(chunked, frontiers, keep_last),
        "book_id",
        "seq_num",
        "kept",
        reason=exclusion_reason,
    )
    salted = with_columns(
        chunked.join(F.broadcast(hot_keys), ["book_id", "seq_num"], "left"),
        reason="if(arrival_no != kept, coalesce(reason, 'repeat'), NULL)",
        chunk="if(arrival_no != kept, xxhash64(arrival_no), chunk)",
    )
    bounds = frontiers.chunks.select(*CHUNK_KEY, "start_seq", "next_seq")
    dedup_window = over(
        ["seq_num", *CHUNK_KEY], "reason, arrival_no" + (" DESC" if keep_last else "")
    )
    sequence_reason = f"CASE WHEN row_number() {dedup_window} > 1 THEN 'repeat' WHEN seq_num >= next_seq THEN 'behind_gap' END"
    with_bounds = repartition_by_chunk(salted.drop("kept"), frontiers).join(
        bounds, CHUNK_KEY, "left"
    )
    return with_columns(
        with_bounds, reason=f"coalesce(reason, {exclusion_reason}, {sequence_reason})"
    )


def repartition_by_chunk(df: DataFrame, frontiers: Frontiers) -> DataFrame:
    """Repartition by book and chunk, scaling the partition count to the feed size.

    A union of such DataFrames preserves the partitioning. The count is never below the session's shuffle partitions,
    since a join would otherwise reshuffle the rows.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        get_num_partitions(frontiers.count_arrived(), shuffle_partitions), *CHUNK_KEY
    )


def with_released_by(released_events: DataFrame) -> DataFrame:
    """Add ``released_by``, the arrival that released each event: the running maximum of ``arrival_no`` in sequence."""
    return with_running_aggregates(
        released_events, SEQUENCE_ORDERING, maxima={"released_by": "arrival_no"}
    )


def _first_missing_seq_sql(words: str, start: str) -> str:
    """Return SQL for the first unset bit position at or after ``start`` in a sorted array of bitmap words."""
    first_word = word_index(start)
    gap_in_word = lowest_set_bit(
        "w.word", f"if(w.word = {first_word}, {bit_mask_from(start)}, -1L) & ~w.bits"
    )
    gap_after_word = (
        f"if(get({words}, i + 1).word <=> w.word + 1, NULL, shiftleft(w.word + 1, 6))"
    )
    gaps = f"transform({words}, (w, i) -> if(w.word < {first_word}, NULL, coalesce({gap_in_word}, {gap_after_word})))"
    return f"if(array_contains({words}.word, {first_word}), array_min({gaps}), {start})"


def _find_hot_keys(
    chunked: DataFrame, frontiers: Frontiers, keep_last: bool
) -> DataFrame:
    """Find the most duplicated sequence numbers in skewed chunks, each with the arrival to retain (``kept``).

    Usually no chunk is skewed by duplicates, in which case adaptive query execution skips this scan of the events.
    """
    skewed_chunks = frontiers.chunks.where(f"repeats > {frontiers.chunk_events}")
    top_skewed_chunks = skewed_chunks.orderBy(F.desc("repeats"), *CHUNK_KEY).limit(
        MAX_HOT_KEYS
    )
    key_counts = aggregate_by(
        chunked.join(
            F.broadcast(top_skewed_chunks.select(*CHUNK_KEY, "start_seq")), CHUNK_KEY
        ),
        ["book_id", "seq_num", "start_seq"],
        copies="count(*)",
        kept="max(arrival_no)" if keep_last else "min(arrival_no)",
    )
    return (
        key_counts.where("copies > 1")
        .orderBy(F.desc("copies"), "book_id", "seq_num")
        .limit(MAX_HOT_KEYS)
    )
