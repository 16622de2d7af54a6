"""Sessionization and run detection over each player's spins. A free spin is a spin with a bet of 0.

Spins are ordered by time and, within one second, by descending bet with nulls last, so that a paid spin precedes
the free spins it triggered. The data can be heavily skewed toward one account, so windows over spins are
partitioned by player and 15-minute chunk instead of by player alone (see :mod:`spinbook.operators.chunked`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    with_columns,
    over,
    select_columns,
    aggregate_by,
)
from spinbook.functions.times import microseconds_between, time_bucket
from spinbook.joins import broadcast_or_salted_join, salted_join
from spinbook.operators.chunked import (
    Ordering,
    collapse_runs,
    assign_balanced_chunks,
    with_running_aggregates,
)
from spinbook.workspace import materialize

CHUNK_SECONDS = 900
MAX_CHUNK_ROWS = 250_000

WINNING_FREE_SPIN = "play_bet = 0 AND play_win != 0"
STEP_ORDER = "event_time, kind DESC NULLS LAST"
SPIN_TOTALS = {
    "spins": "count(*)",
    "free_spins": "count_if(play_bet = 0)",
    "total_bet": "sum(CAST(coalesce(play_bet, 0) AS DECIMAL(28,5)))",
    "total_win": "sum(CAST(coalesce(play_win, 0) AS DECIMAL(28,5)))",
}

_SPIN_COLUMNS = ("id", "event_time", "play_bet", "play_win")
_SPIN_ORDERING = Ordering(
    ("id",), "event_time, play_bet DESC NULLS LAST, play_win NULLS LAST"
)


def aggregate_spin_steps(spins: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Aggregate a player's spins into one step per second and ``kind`` (the sign of the bet).

    Partial aggregation runs before the shuffle and leaves at most four rows per second, regardless of spin volume.
    """
    steps = aggregate_by(
        with_columns(spins.where("id IS NOT NULL"), kind="int(sign(play_bet))"),
        [*keys, "event_time", "kind"],
        spins="count(*)",
        free_win="sum(if(kind = 0, coalesce(play_win, 0), NULL))",
        last_bet="min(play_bet)",
    )
    return _with_time_chunks(steps)


def build_free_sessions(spins: DataFrame) -> DataFrame:
    """Return one row per session of consecutive free spins. A non-zero or null bet ends the session.

    ``trigger_bet`` is the bet just before the session, and ``is_open`` is true if the player has no later spin.
    """
    return _build_free_sessions_by_chunk(spins).drop("chunk")


def build_numbered_free_sessions(spins: DataFrame) -> DataFrame:
    """Return the result of :func:`build_free_sessions` with a 1-based ``session_no`` per player."""
    sessions = materialize(_build_free_sessions_by_chunk(spins), "sessions")
    numbered = with_running_aggregates(
        sessions, Ordering(("id",), "start_time"), sums={"session_no": "1"}
    )
    return numbered.select(
        "id",
        "session_no",
        "start_time",
        "end_time",
        "spins",
        "total_win",
        "trigger_bet",
        "is_open",
    )


def sessionize_spins(spins: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per player session, splitting on inactivity gaps over ``gap_minutes`` regardless of bet.

    Spins are pre-aggregated into time buckets of half the gap, which are too short to contain a session boundary.
    The per-player window then processes only one row per bucket.
    """
    period = time_bucket(F.col("event_time"), 30 * gap_minutes)
    time_bounds = {"start_time": "min(event_time)", "end_time": "max(event_time)"}
    periods = aggregate_by(
        with_columns(spins.where("id IS NOT NULL"), period=period),
        ["id", "period"],
        **time_bounds,
        **SPIN_TOTALS,
    )
    exceeds_gap = f"start_time - lag(end_time) {over(['id'], 'period')} > INTERVAL {gap_minutes} MINUTES"
    session_no = f"1 + count_if(paused) {over(['id'], 'period', CUMULATIVE_FRAME)}"
    return aggregate_by(
        with_columns(with_columns(periods, paused=exceeds_gap), sitting_no=session_no),
        ["id", "sitting_no"],
        start_time="min(start_time)",
        end_time="max(end_time)",
        duration_us=microseconds_between(F.min("start_time"), F.max("end_time")),
        **{name: f"sum({name})" for name in SPIN_TOTALS},
    )


def label_runs(spins: DataFrame, max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Label each spin with its per-player ``position`` and the number of its run of consecutive equal bets.

    Null bets never compare equal, so each forms its own run.
    """
    chunked_spins = with_columns(
        _with_bounded_chunks(spins.where("id IS NOT NULL"), max_chunk_rows),
        place=f"row_number() {_SPIN_ORDERING.in_chunk()}",
        changes=f"coalesce(play_bet != lag(play_bet) {_SPIN_ORDERING.in_chunk()}, true)",
    )
    chunked_spins = with_columns(
        chunked_spins,
        run=f"count_if(changes) {_SPIN_ORDERING.in_chunk(CUMULATIVE_FRAME)}",
    )
    chunks = aggregate_by(
        chunked_spins,
        _SPIN_ORDERING.chunk_keys,
        spins="count(*)",
        runs="count_if(changes)",
        first_bet="min_by(play_bet, place)",
        last_bet="max_by(play_bet, place)",
    )
    chunks = with_columns(
        chunks,
        continues=f"coalesce(first_bet = lag(last_bet) {_SPIN_ORDERING.across_chunks()}, false)",
    )
    chunk_offsets = select_columns(
        chunks,
        *_SPIN_ORDERING.chunk_keys,
        "continues",
        earlier_spins=f"sum(spins) {_SPIN_ORDERING.across_chunks(CUMULATIVE_FRAME)} - spins",
        earlier_runs=f"sum(runs - int(continues)) {_SPIN_ORDERING.across_chunks(CUMULATIVE_FRAME)} - runs",
    )
    return chunked_spins.join(chunk_offsets, _SPIN_ORDERING.chunk_keys).selectExpr(
        "id",
        "earlier_spins + place AS position",
        "event_time",
        "play_bet",
        "play_win",
        "changes AND NOT (continues AND place = 1) AS starts_run",
        "earlier_runs + run AS run_no",
    )


def running_free_wins(
    spins: DataFrame, max_chunk_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """For each spin with a non-null bet, return the running total of free-spin wins since the player's last paid spin."""
    chunked_spins = with_columns(
        _with_bounded_chunks(
            spins.where("id IS NOT NULL AND play_bet IS NOT NULL"), max_chunk_rows
        ),
        place=f"row_number() {_SPIN_ORDERING.in_chunk()}",
        resets=f"count_if(play_bet != 0) {_SPIN_ORDERING.in_chunk(CUMULATIVE_FRAME)}",
        all_resets=f"count_if(play_bet != 0) {_SPIN_ORDERING.in_chunk(UNBOUNDED_FRAME)}",
        free_win="if(play_bet = 0, coalesce(play_win, 0), 0)",
    )
    chunks = aggregate_by(
        chunked_spins,
        _SPIN_ORDERING.chunk_keys,
        spins="count(*)",
        resets="max(resets)",
        tail="sum(free_win) FILTER (WHERE resets = all_resets)",
    )
    chunks = with_columns(
        chunks, stretch=f"sum(resets) {_SPIN_ORDERING.across_chunks(CUMULATIVE_FRAME)}"
    )
    chunks = with_columns(
        chunks,
        closing=f"sum(tail) {over(['id', 'stretch'], 'chunk', CUMULATIVE_FRAME)}",
    )
    chunk_offsets = select_columns(
        chunks,
        *_SPIN_ORDERING.chunk_keys,
        earlier_spins=f"sum(spins) {_SPIN_ORDERING.across_chunks(CUMULATIVE_FRAME)} - spins",
        opening=f"lag(closing, 1, 0) {_SPIN_ORDERING.across_chunks()}",
    )
    running_totals = with_columns(
        chunked_spins,
        gathered=f"sum(free_win) {over([*_SPIN_ORDERING.chunk_keys, 'resets'], 'place', CUMULATIVE_FRAME)}",
    )
    return running_totals.join(chunk_offsets, _SPIN_ORDERING.chunk_keys).selectExpr(
        "id",
        "earlier_spins + place AS position",
        "event_time",
        "play_bet",
        "play_win",
        "gathered + if(resets = 0, opening, 0) AS running_win",
    )


def with_next_paid(spins: DataFrame) -> DataFrame:
    """Return each winning free spin with the spin count and total win up to the player's next paid spin.

    ``next_paid_time`` is the first later second with a bet above 0. ``spins`` and ``total_win`` cover every spin
    in ``[event_time, next_paid_time)``. All three are null if no paid spin follows.
    """
    second_spans = _compute_intra_chunk_spans(spins)
    chunks = (
        _compute_cross_chunk_spans(second_spans, wanted="bool_or(wanted)")
        .where("wanted")
        .select("id", "chunk", "beyond")
    )
    spans = select_columns(
        second_spans.where("wanted").join(chunks, ["id", "chunk"]),
        "id",
        "event_time",
        next_paid_time="coalesce(paid_here, beyond.end_time)",
        spins="span_spins + if(paid_here IS NULL, beyond.spins, 0)",
        total_win="span_win + if(paid_here IS NULL, beyond.win, 0)",
    )
    # Salt by input partition ID to spread duplicate spins. Materialize it so the salt is stable across task retries.
    winning_spins = select_columns(
        spins.where(WINNING_FREE_SPIN),
        "id",
        "event_time",
        "play_win",
        split="spark_partition_id()",
    )
    return salted_join(
        materialize(winning_spins, "winners"),
        spans,
        ["id", "event_time"],
        ["split"],
        "left",
    ).drop("split")


def get_max_win_to_next_paid(spins: DataFrame) -> DataFrame:
    """Return each player's maximum :func:`with_next_paid` ``total_win`` as ``best``, without joining back to the spins."""
    chunks = _compute_cross_chunk_spans(
        _compute_intra_chunk_spans(spins),
        best_closed="max(span_win) FILTER (WHERE wanted AND paid_here IS NOT NULL)",
        best_open="max(span_win) FILTER (WHERE wanted AND paid_here IS NULL)",
    )
    winning_chunks = chunks.where("best_closed IS NOT NULL OR best_open IS NOT NULL")
    return aggregate_by(
        winning_chunks,
        ["id"],
        best="max(greatest(best_closed, best_open + beyond.win))",
    )


def _compute_intra_chunk_spans(spins: DataFrame) -> DataFrame:
    """Compute totals per player and second up to the chunk's next paid second (``paid_here``) or the chunk's end.

    The windows use descending time order because Spark recomputes an unbounded-following frame for every row.
    """
    second_totals = aggregate_by(
        spins.where("id IS NOT NULL"),
        ["id", "event_time"],
        spins="count(*)",
        win="sum(nullif(play_win, 0))",
        paid="bool_or(play_bet > 0)",
        wanted=f"bool_or({WINNING_FREE_SPIN})",
    )
    desc_ordering = Ordering(("id",), "event_time DESC")
    paid_time = "if(paid, event_time, NULL)"
    with_paid_times = with_columns(
        _with_time_chunks(second_totals),
        paid_here=f"min({paid_time}) {desc_ordering.in_chunk(PRECEDING_FRAME)}",
        first_paid=f"min({paid_time}) {desc_ordering.in_chunk(UNBOUNDED_FRAME)}",
    )
    span_window = over(
        [*desc_ordering.chunk_keys, "paid_here"], desc_ordering.order, CUMULATIVE_FRAME
    )
    return with_columns(
        with_paid_times,
        span_spins=f"sum(spins) {span_window}",
        span_win=f"sum(win) {span_window}",
    )


def _compute_cross_chunk_spans(second_spans: DataFrame, **aggregates: str) -> DataFrame:
    """Compute per-chunk ``aggregates`` and ``beyond``, the totals from the chunk's end to the next paid spin, if any."""
    before_first_paid = "FILTER (WHERE first_paid IS NULL OR event_time < first_paid)"
    prefix_totals = aggregate_by(
        second_spans,
        ["id", "chunk", "first_paid"],
        spins=f"coalesce(sum(spins) {before_first_paid}, 0)",
        win=f"coalesce(sum(win) {before_first_paid}, 0)",
        **aggregates,
    )
    prefix_totals = with_columns(
        prefix_totals,
        end_time=f"min(first_paid) {over(['id'], 'chunk DESC', CUMULATIVE_FRAME)}",
    )
    span_window = over(["id", "end_time"], "chunk DESC", CUMULATIVE_FRAME)
    prefix_totals = with_columns(
        prefix_totals, spins=f"sum(spins) {span_window}", win=f"sum(win) {span_window}"
    )
    span = "if(end_time IS NULL, NULL, struct(end_time, spins, win))"
    return with_columns(
        prefix_totals, beyond=f"lag({span}) {over(['id'], 'chunk DESC')}"
    )


def _build_free_sessions_by_chunk(spins: DataFrame) -> DataFrame:
    ordering = Ordering(("id",), STEP_ORDER)
    steps = with_columns(
        aggregate_spin_steps(spins),
        may_trigger=f"lead(kind <=> 0, 1, true) {ordering.in_chunk()}",
    )
    session_steps = with_columns(
        steps.where("kind = 0 OR may_trigger"),
        opens="NOT kind <=> 0",
        start_time="if(kind = 0, event_time, NULL)",
        end_time="if(kind = 0, event_time, NULL)",
        spins="if(kind = 0, spins, 0)",
        total_win="free_win",
        trigger_bet="nullif(last_bet, 0)",
    )
    aggregates = {
        "opens": "max(opens)",
        "start_time": "min(start_time)",
        "end_time": "max(end_time)",
        "spins": "sum(spins)",
        "total_win": "sum(total_win)",
        "trigger_bet": "max(trigger_bet)",
    }
    sessions = collapse_runs(
        session_steps, ordering, lambda _: "opens", aggregates, keep="spins > 0"
    )
    return sessions.withColumnRenamed("is_last_run", "is_open").drop("opens")


def _with_time_chunks(df: DataFrame) -> DataFrame:
    """Add a non-nullable ``chunk`` time bucket, with null timestamps sorting first. A nullable join key would add
    a null filter that prevents the two sides of a join from reusing the same shuffle.
    """
    return with_columns(
        df,
        chunk=F.coalesce(
            time_bucket(F.col("event_time"), CHUNK_SECONDS), F.lit(-(2**62))
        ),
    )


def _with_bounded_chunks(spins: DataFrame, max_chunk_rows: int) -> DataFrame:
    """Assign each spin to a time chunk, splitting chunks that exceed ``max_chunk_rows`` further by size."""
    bucketed_spins = _with_time_chunks(spins.select(*_SPIN_COLUMNS)).withColumnRenamed(
        "chunk", "period"
    )
    counts = aggregate_by(bucketed_spins, ["id", "period"], spins="count(*)")
    oversized_chunks = materialize(
        counts.where(f"spins > {max_chunk_rows}"), "overfull-chunks"
    )
    flagged_spins = broadcast_or_salted_join(
        bucketed_spins, oversized_chunks, ["id", "period"], _SPIN_COLUMNS, "left"
    )

    # Add a unique tie-breaker so that duplicate spins can be split across chunks.
    skewed_spins = materialize(
        with_columns(
            flagged_spins.where("spins IS NOT NULL"),
            copy="monotonically_increasing_id()",
        ),
        "bursts",
    )
    sort_keys = (
        "id",
        "event_time",
        F.desc_nulls_last("play_bet"),
        F.asc_nulls_last("play_win"),
        "copy",
    )
    rebalanced_spins = materialize(
        assign_balanced_chunks(skewed_spins, *sort_keys), "burst-chunks"
    )
    chunked_spins = with_columns(
        flagged_spins.where("spins IS NULL"), chunk="0L"
    ).unionByName(rebalanced_spins.drop("copy", "place"))
    return select_columns(
        chunked_spins, *_SPIN_COLUMNS, chunk="struct(period, chunk AS part)"
    )
