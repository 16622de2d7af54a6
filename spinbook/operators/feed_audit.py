"""Data quality checks for a market-by-order feed and the order books built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spinbook.frames import with_columns, select_columns, aggregate_by, explode_variants
from spinbook.functions.bitmaps import (
    bit_mask,
    bit_mask_from,
    highest_set_bit,
    lowest_set_bit,
    bit_run_starts,
    word_index,
)
from spinbook.joins import broadcast_or_salted_join
from spinbook.operators.chunked import (
    Ordering,
    assign_balanced_chunks,
    with_lag_lead,
    with_running_aggregates,
)
from spinbook.operators.compare import differing_rows
from spinbook.operators.levels import LEVEL_KEY
from spinbook.operators.orders import Ledger, apply_events
from spinbook.operators.quotes import as_published, best_quotes
from spinbook.operators.sequencing import (
    CHUNK_EVENTS,
    find_frontiers,
    normalize_feed,
    sequence_events,
    with_released_by,
)
from spinbook.workspace import materialize, run_concurrently

_SEQUENCE_KEY = ["book_id", "seq_num"]


def find_sequence_errors(feed: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row per ``gap``, per duplicate (``repeat``) and per book with sequence numbers ``before_start``.

    An unlisted book starts at its lowest sequence number. ``n`` is the length for gaps and a row count otherwise.
    """
    start_seqs = books.select("book_id", "start_seq")
    before_start = select_columns(
        broadcast_or_salted_join(feed, start_seqs, ["book_id"], ["arrival_no"]).where(
            "seq_num < start_seq"
        ),
        "book_id",
        kind="'before_start'",
        first_seq="seq_num",
        last_seq="seq_num",
        n="1",
        conflicting="false",
    )
    duplicates = select_columns(
        find_duplicate_seq_nums(feed),
        "book_id",
        "n",
        "conflicting",
        kind="'repeat'",
        first_seq="seq_num",
        last_seq="seq_num",
    )
    gaps = with_columns(
        _find_gaps(feed, start_seqs),
        kind="'gap'",
        n="try_subtract(last_seq + 1, first_seq)",
        conflicting="false",
    )
    errors = with_columns(
        before_start.unionByName(duplicates).unionByName(gaps),
        fault="if(kind = 'before_start', NULL, first_seq)",
    )
    return aggregate_by(
        errors,
        ["book_id", "kind", "fault"],
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
        n="sum(n)",
        conflicting="bool_or(conflicting)",
    ).drop("fault")


def find_duplicate_seq_nums(feed: DataFrame) -> DataFrame:
    """Return sequence numbers received ``n`` > 1 times, flagged as ``conflicting`` if their payloads differ.

    Only the keys are shuffled to find duplicates; full rows are compared only for the duplicate keys.
    """
    duplicate_keys = materialize(
        aggregate_by(feed, _SEQUENCE_KEY, n="count(*)").where("n > 1"),
        "repeated-numbers",
    )
    versions = (
        broadcast_or_salted_join(feed, duplicate_keys, _SEQUENCE_KEY, ["arrival_no"])
        .drop("arrival_no")
        .distinct()
    )
    return aggregate_by(versions, [*_SEQUENCE_KEY, "n"], conflicting="count(*) > 1")


def compute_retransmission_effects(
    feed: DataFrame, books: DataFrame, events_per_chunk: int = CHUNK_EVENTS
) -> DataFrame:
    """Return the quotes that differ between keep-first and keep-last deduplication of sequence numbers.

    Only books with conflicting duplicates can differ, so only those are rebuilt.
    """
    conflicting_books = (
        find_duplicate_seq_nums(feed).where("conflicting").select("book_id").distinct()
    )
    books = materialize(books.join(conflicting_books, "book_id"), "contested-books")
    feed = broadcast_or_salted_join(
        feed, books.select("book_id"), ["book_id"], ["arrival_no"]
    )
    events = normalize_feed(feed)
    frontiers = find_frontiers(feed, books, events_per_chunk)

    def build_quotes(keep_last: bool) -> DataFrame:
        return as_published(
            best_quotes(apply_events(events, frontiers, keep_last=keep_last))
        )

    return differing_rows(
        *run_concurrently(
            feed.sparkSession, lambda: build_quotes(False), lambda: build_quotes(True)
        ),
        _SEQUENCE_KEY,
    )


def compute_out_of_order_stats(
    feed: DataFrame, books: DataFrame, events_per_chunk: int = CHUNK_EVENTS
) -> DataFrame:
    """Compute each book's out-of-order event count, maximum lateness in sequence numbers and peak reorder buffer size.

    Duplicates and sequence numbers before the start are excluded. In arrival order, an event that cannot be released
    immediately contributes +1 on arrival and -1 on release; the running sum is the buffer size.
    """
    frontiers = find_frontiers(feed, books, events_per_chunk)
    sequenced = sequence_events(feed.select("arrival_no", *_SEQUENCE_KEY), frontiers)
    first_arrivals = sequenced.where("reason IS NULL OR reason = 'behind_gap'")
    is_buffered = "(reason IS NOT NULL OR released_by != arrival_no)"
    timeline = explode_variants(
        with_released_by(first_arrivals),
        _SEQUENCE_KEY,
        {"moment": "arrival_no", "step": f"int({is_buffered})"},
        {
            "moment": f"if(reason IS NULL AND {is_buffered}, released_by, NULL)",
            "step": "-1",
        },
    ).where("moment IS NOT NULL")
    timeline = materialize(
        assign_balanced_chunks(timeline, "book_id", "moment", "seq_num"), "arrivals"
    )
    arrival_order = Ordering(("book_id",), "moment, seq_num")
    running = with_running_aggregates(
        timeline, arrival_order, sums={"waiting": "step"}, maxima={"highest": "seq_num"}
    )
    return aggregate_by(
        running.where("step >= 0"),
        ["book_id"],
        events="count(*)",
        late_events="count_if(highest > seq_num)",
        max_lateness="max(highest - seq_num)",
        peak_waiting="max(waiting)",
    )


def check_book_integrity(ledger: Ledger) -> DataFrame:
    """Count off-price trades, overfills and the resulting negative or mismatched price levels for each listed book.

    Order and level quantities change identically except on a trade, which moves the whole order to the trade price but
    only subtracts the traded quantity from that level. Both views are summed per price in one pass and reconciled.
    """
    counters = {
        "applied": "1",
        "off_price_trades": "int(op = 'TRADE' AND price != prev_price)",
        "overfills": "int(op = 'TRADE' AND new_qty < 0)",
    }
    old_price_delta = {
        "price": "coalesce(prev_price, new_price)",
        "in_orders": "-prev_qty",
        "in_level": "if(op = 'TRADE', 0, -prev_qty)",
        **dict.fromkeys(counters, "0"),
    }
    new_price_delta = {
        "price": "coalesce(new_price, prev_price)",
        "in_orders": "new_qty",
        "in_level": "if(op = 'TRADE', -qty, new_qty)",
        **counters,
    }
    deltas = explode_variants(
        ledger.applied, ["book_id", "side"], old_price_delta, new_price_delta
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("in_orders", "in_level", *counters)
    }
    per_book = aggregate_by(
        aggregate_by(deltas, LEVEL_KEY, **sum_exprs),
        ["book_id"],
        **{name: sum_exprs[name] for name in counters},
        negative_levels="count_if(in_level < 0)",
        mismatched_levels="count_if(in_level != in_orders)",
    )
    return (
        ledger.frontiers.rows.select("book_id")
        .join(per_book, "book_id", "left")
        .fillna(0)
    )


def _find_gaps(feed: DataFrame, start_seqs: DataFrame) -> DataFrame:
    """Find the missing range before each run of received sequence numbers, back to the previous run or ``start_seq``."""
    received_bitmap = aggregate_by(
        with_columns(feed, word=word_index("seq_num")),
        ["book_id", "word"],
        bits=f"bit_or({bit_mask('seq_num')})",
    )
    words = with_lag_lead(
        assign_balanced_chunks(received_bitmap, "book_id", "word"),
        Ordering(("book_id",), "place"),
        previous={"before_word": highest_set_bit("word", "bits")},
    )
    candidate_words = words.where(
        f"bits != -1 OR NOT before_word + 1 <=> {lowest_set_bit('word', 'bits')}"
    )
    prev_seq_in_word = highest_set_bit("word", f"bits & ~{bit_mask_from('begins')}")
    runs = with_columns(
        candidate_words.selectExpr(
            "*", f"explode({bit_run_starts('word', 'bits')}) AS begins"
        ),
        previous=f"coalesce({prev_seq_in_word}, before_word)",
    )
    gaps = select_columns(
        runs.join(start_seqs, "book_id", "left"),
        "book_id",
        first_seq="greatest(previous + 1, start_seq)",
        last_seq="try_subtract(begins, 1)",
    )
    return gaps.where("first_seq <= last_seq")
