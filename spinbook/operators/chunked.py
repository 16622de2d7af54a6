"""Order-dependent computations for skewed keys that are too large for one task.

A window partitioned by player or by book sends all of a key's rows to one task. Here the rows also have a
``chunk`` number that is non-decreasing in the key's sort order. Windows run within each chunk, and only one or two
rows per chunk are shuffled by key to propagate state across boundaries. Results never depend on chunk boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from spinbook.frames import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    with_columns,
    over,
    select_columns,
    aggregate_by,
    explode_variants,
)
from spinbook.workspace import materialize

BALANCED_CHUNK_ROWS = 16_384
# Size of the range of chunk numbers that :func:`assign_balanced_chunks` reserves for each task.
CHUNKS_PER_TASK = 2**33 // BALANCED_CHUNK_ROWS
# Target number of rows per task for :func:`repartition_chunks`.
TASK_ROWS = 131_072

_LANE = "if(_first OR _last, NULL, chunk)"


@dataclass(frozen=True)
class Ordering:
    """Row ordering defined by the SQL sort list ``order`` within ``keys``, which must be non-null."""

    keys: tuple[str, ...]
    order: str

    @property
    def chunk_keys(self) -> list[str]:
        return [*self.keys, "chunk"]

    def in_chunk(self, frame: str = "") -> str:
        """Return the OVER clause for the rows within one chunk."""
        return over(self.chunk_keys, self.order, frame)

    def across_chunks(self, frame: str = "") -> str:
        """Return the OVER clause for a table with one row per chunk."""
        return over(self.keys, "chunk", frame)


def assign_balanced_chunks(rows: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Split rows into chunks of bounded size regardless of skew, ordered by ``sort_cols``, which must have no ties.

    Also adds ``place``, a compact numeric sort key equivalent to ``sort_cols``. Chunk boundaries are sampled and
    nondeterministic, so materialize the result before reading it twice (as :func:`with_running_aggregates` does).
    """
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return with_columns(
        with_columns(sorted_rows, place="monotonically_increasing_id()"),
        chunk=f"place div {BALANCED_CHUNK_ROWS}",
    )


def repartition_chunks(
    rows: DataFrame, row_count: int | None, *chunk_keys: str
) -> DataFrame:
    """Repartition by chunk, with one partition per ``TASK_ROWS`` of the estimated ``row_count`` and at least one per core.

    Spark sizes tasks by shuffle bytes and caps their number at the session's shuffle partitions, so each task's
    sorts and hash tables would grow with the input. If ``row_count`` is None, partitioning is left to Spark.
    """
    if row_count is None:
        return rows
    spark = rows.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(get_num_partitions(row_count, parallelism), *chunk_keys)


def get_num_partitions(row_count: int, min_partitions: int) -> int:
    """Return the partition count that limits each partition to roughly ``TASK_ROWS`` rows."""
    return max(math.ceil(row_count / TASK_ROWS), min_partitions)


def with_running_aggregates(
    rows: DataFrame,
    ordering: Ordering,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of expressions per key, including the current row. Sums start at 0."""
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: f"sum(coalesce({expr}, 0))" for name, expr in sums.items()}
    aggregates |= {name: f"max({expr})" for name, expr in maxima.items()}
    local_exprs = {
        name: f"{aggregate} {ordering.in_chunk(CUMULATIVE_FRAME)}"
        for name, aggregate in aggregates.items()
    }
    preceding_window = ordering.across_chunks(PRECEDING_FRAME)
    prefix_aggregates = select_columns(
        aggregate_by(rows, ordering.chunk_keys, **aggregates),
        *ordering.chunk_keys,
        **{
            f"_earlier_{name}": f"coalesce(sum({name}) {preceding_window}, 0)"
            for name in sums
        },
        **{f"_earlier_{name}": f"max({name}) {preceding_window}" for name in maxima},
    )
    running = with_columns(
        rows.join(prefix_aggregates, ordering.chunk_keys),
        **{name: f"_earlier_{name} + {local_exprs[name]}" for name in sums},
        **{name: f"greatest(_earlier_{name}, {local_exprs[name]})" for name in maxima},
    )
    return running.drop(*(f"_earlier_{name}" for name in aggregates))


def with_row_numbers(rows: DataFrame, keys: Sequence[str], sort_col: str) -> DataFrame:
    """Add a 1-based ``position`` within ``keys`` (global if empty), ordered by ``sort_col``, which must have no ties."""
    chunked = materialize(assign_balanced_chunks(rows, *keys, sort_col), "ordered")
    return with_running_aggregates(
        chunked, Ordering(tuple(keys), "place"), sums={"position": "1"}
    ).drop("chunk", "place")


def with_lag_lead(
    rows: DataFrame,
    ordering: Ordering,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the lag of ``previous`` and the lead of ``following`` expressions per key, or null if there is no such row.

    ``row_count`` sizes the shuffle that brings chunk boundary rows together (see :func:`repartition_chunks`).
    """
    offset_exprs = {
        name: (f"lag({expr})", "_first") for name, expr in (previous or {}).items()
    }
    offset_exprs |= {
        name: (f"lead({expr})", "_last") for name, expr in (following or {}).items()
    }
    local_results = with_columns(
        rows,
        **{
            name: f"{expr} {ordering.in_chunk()}"
            for name, (expr, _) in offset_exprs.items()
        },
    )
    shard_window = over([*ordering.keys, "_lane"], ordering.order)
    corrected_exprs = {
        name: f"if({is_boundary}, {expr} {shard_window}, {name})"
        for name, (expr, is_boundary) in offset_exprs.items()
    }
    sharded = repartition_chunks(
        _with_boundary_shards(local_results, ordering.in_chunk()),
        row_count,
        *ordering.keys,
        "_lane",
    )
    return with_columns(sharded, **corrected_exprs).drop("_first", "_last", "_lane")


def collapse_runs(
    rows: DataFrame,
    ordering: Ordering,
    starts: Callable[[str], str],
    measures: Mapping[str, str],
    keep: str = "true",
    sections: Sequence[int] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row with the keys, ``measures``, ``chunk`` and ``is_last_run``.

    ``starts`` takes an OVER clause and returns the predicate that marks the start of a run. Runs are first built
    within each chunk, then merged across chunks using the same logic. Measures must therefore be safe to
    re-aggregate, as in ``{"win": "sum(win)"}``, and ``starts`` may reference only measures.
    Runs that fail the ``keep`` predicate are filtered out as early as possible.

    For keys with very many chunks, ``sections`` lists widths in chunks, each a multiple of the previous one. Runs are
    merged hierarchically at each width, and only the boundary runs of the widest sections are merged per key.
    ``row_count`` sizes the shuffle for that final merge (see :func:`repartition_chunks`).
    """
    flagged = with_columns(rows, _starts=starts(ordering.in_chunk()))
    numbered = with_columns(
        flagged, _piece=f"count_if(_starts) {ordering.in_chunk(CUMULATIVE_FRAME)}"
    )
    partial_runs = aggregate_by(numbered, [*ordering.chunk_keys, "_piece"], **measures)
    partial_runs = _with_boundary_shards(
        partial_runs, over(ordering.chunk_keys, "_piece")
    )

    shard_keys = [*ordering.keys, "_section", "_lane"]
    shard_window = over(shard_keys, "chunk, _piece")
    for section_expr in [*(f"chunk div {width}" for width in sections), "0"]:
        candidate_runs = with_columns(
            partial_runs, _section=section_expr, _lane=_LANE
        ).where(f"_lane IS NULL OR ({keep})")
        flagged = with_columns(
            (
                repartition_chunks(candidate_runs, row_count, *ordering.keys, "_lane")
                if section_expr == "0"
                else candidate_runs
            ),
            _starts=f"NOT _first OR ({starts(shard_window)})",
            _opens_section=f"_first AND lag(chunk) {shard_window} IS NULL",
            _ends_section=f"_last AND lead(chunk) {shard_window} IS NULL",
        )
        partial_runs = aggregate_by(
            with_columns(
                flagged,
                _run=f"count_if(_starts) {over(shard_keys, 'chunk, _piece', CUMULATIVE_FRAME)}",
            ),
            [*shard_keys, "_run"],
            **measures,
            chunk="min(chunk)",
            _piece="min_by(_piece, chunk)",
            _first="max(_opens_section)",
            _last="max(_ends_section)",
        )
    return select_columns(
        partial_runs.where(keep),
        *ordering.keys,
        *measures,
        "chunk",
        is_last_run="_last",
    )


def summarize_chunk_segments(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Aggregate each chunk into one summary row for :func:`get_max_segment_total`.

    A row with ``opens`` set starts a new segment, whose total is the sum of ``amount``. ``head`` is the chunk's
    contribution to the segment already in progress, and ``breaks`` is true if it starts a new one. In that case,
    ``best_inside`` is the maximum total of its fully contained segments and ``tail`` is the partial total of its last.
    """
    numbered = with_columns(
        rows,
        _segment=f"count_if(opens) {ordering.in_chunk(CUMULATIVE_FRAME)}",
        _final=f"count_if(opens) {ordering.in_chunk(UNBOUNDED_FRAME)}",
    )
    totals = aggregate_by(
        numbered, [*ordering.chunk_keys, "_segment", "_final"], amount="sum(amount)"
    )
    return aggregate_by(
        totals,
        ordering.chunk_keys,
        breaks="max(_final) > 0",
        head="max(amount) FILTER (WHERE _segment = 0)",
        best_inside="max(amount) FILTER (WHERE _segment > 0 AND _segment < _final)",
        tail="max(amount) FILTER (WHERE _segment > 0 AND _segment = _final)",
    )


def get_max_segment_total(chunk_summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximum segment total as ``best``, or null if all its amounts are null."""
    numbered = with_columns(
        chunk_summaries,
        _open=f"count_if(breaks) {over(keys, 'chunk', CUMULATIVE_FRAME)}",
    )
    boundary_segments = explode_variants(
        numbered,
        [*keys, "best_inside"],
        {"_segment": "_open - int(breaks)", "amount": "head"},
        {"_segment": "_open", "amount": "tail"},
    )
    totals = aggregate_by(
        boundary_segments,
        [*keys, "_segment"],
        best="greatest(sum(amount), max(best_inside))",
    )
    return aggregate_by(totals, keys, best="max(best)")


def _with_boundary_shards(rows: DataFrame, chunk_window: str) -> DataFrame:
    """Assign each chunk's first and last row to one shard (``_lane``) per key, and shard the other rows by chunk."""
    flagged = with_columns(
        rows,
        _first=f"lag(chunk) {chunk_window} IS NULL",
        _last=f"lead(chunk) {chunk_window} IS NULL",
    )
    return with_columns(flagged, _lane=_LANE)
