"""Consume a live order-level feed, releasing each book's events in sequence and recording metrics for every batch.

All state carried between batches lives in Spark's keyed state store and is checkpointed together with the source
offsets. A stream never reads back its own output.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinbook.frames import with_columns, aggregate_by
from spinbook.operators.sequencing import normalize_feed
from spinbook.sources import feed_files, files
from spinbook.sources.csv_records import parse_feed
from spinbook.sources.keyed_table import KeyedTable, Version
from spinbook.sources.tables import SCHEMAS
from spinbook.streaming import batches
from spinbook.streaming.landed import LandedFiles, open_source
from spinbook.streaming.resequencer import Resequencer
from spinbook.streaming.state import note
from spinbook.workspace import run_concurrently

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = """
    batch_id bigint, arrived bigint, released bigint, rejected bigint, published bigint, bad_lines bigint,
    waiting bigint, stalled_books bigint, duration_ms bigint"""

# In a valid event only the last field can contain a comma. Splitting on commas is much cheaper than parsing JSON.
_SERIALIZE_EVENT_SQL = """if(valid, concat_ws(',', op, side, price, qty, event_time, order_id),
    to_json(struct(op, order_id, side, price, qty, valid, string(event_time) AS event_time)))"""
_PARSE_VALID_EVENT_SQL = """struct(fields[0] AS op, fields[5] AS order_id, fields[1] AS side, double(fields[2]) AS price,
    bigint(fields[3]) AS qty, true AS valid, fields[4] AS event_time)"""
_EVENT_SCHEMA = "op string, order_id string, side string, price double, qty bigint, valid boolean, event_time string"
_NOTE_SCHEMA = """
    kind string, book_id bigint, arrival_no bigint, seq_num bigint, reason string, start_seq bigint, released bigint,
    waiting bigint, rejected bigint, released_before bigint, waiting_before bigint, file string, raw_line string,
    error string"""


@dataclass(frozen=True)
class LiveFeed:
    """A ``source`` of feed rows, which may be any streaming DataFrame, and the ``books`` to track, one row per book.

    Without ``books``, every book is tracked, starting at its lowest sequence number in the first batch it appears in.
    """

    source: DataFrame | LandedFiles
    books: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return (
            self.source.spark
            if isinstance(self.source, LandedFiles)
            else self.source.sparkSession
        )

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        path: str,
        books: DataFrame | None = None,
        batch_events: int | None = None,
    ) -> LiveFeed:
        """Create a feed from Parquet files that contain the feed table in arrival order."""
        return cls(LandedFiles(spark, path, SCHEMAS["l3_feed"], batch_events), books)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        path: str,
        books: DataFrame | None = None,
        batch_events: int | None = None,
        batch_files: int | None = None,
        batch_bytes: int | None = None,
        growing: bool = False,
    ) -> LiveFeed:
        """Create a feed from CSV files (see :mod:`spinbook.sources.feed_files`). Each non-header line is one event."""
        limits = (batch_events, batch_files, batch_bytes)
        return cls(
            LandedFiles(spark, path, None, *limits, has_headers=True, growing=growing),
            books,
        )


def get_book_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of released, waiting and rejected (before-start or duplicate) event counts per book seen."""
    schema = "book_id bigint, start_seq bigint, released bigint, waiting bigint, rejected bigint"
    return KeyedTable(spark, f"{output}/books", schema, ["book_id"])


def read_progress(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per completed batch, with its input, output and buffered counts and its duration."""
    return spark.read.schema(PROGRESS_SCHEMA).json(f"{output}/progress")


def start_feed_stream(
    feed: LiveFeed,
    output: str,
    flush_interval: float | None,
    transform: Callable[[DataFrame, Sequence[int]], DataFrame],
    publish: Callable[[DataFrame, Version], None],
) -> StreamingQuery:
    """Start a streaming query over ``feed``, or resume it from the checkpoint in ``output``.

    ``transform`` receives the stream of released events, including note rows, and the shard labels. In each batch of
    its result, data rows go to ``publish``, while note rows update the rejects, the quarantine and the book positions.
    """
    source_df, is_self_paced = open_source(feed.source, output, flush_interval)
    spark = source_df.sparkSession
    is_text = "raw_line" in source_df.columns
    shard_labels = batches.get_shard_labels(spark, output)
    book_table = get_book_table(spark, output)

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        start_time = time.monotonic()
        batch_id = version.number
        with batches.cached(
            with_columns(
                batch_df, note=F.from_json(F.expr("nullif(note, '')"), _NOTE_SCHEMA)
            )
        ) as results_df:
            counts = _collect_batch_counts(results_df)
            coalesced_df = batches.coalesce_batch(results_df, counts.pop("rows"))

            def select_notes(kind: str, *fields: str) -> DataFrame:
                return coalesced_df.where(f"note.kind = '{kind}'").selectExpr(
                    *(f"note.{field}" for field in fields)
                )

            def append_notes(subdir: str, kind: str, *fields: str) -> None:
                batches.append_batch(
                    select_notes(kind, *fields), f"{output}/{subdir}", batch_id
                )

            run_concurrently(
                results_df.sparkSession,
                lambda: publish(
                    coalesced_df.where("note IS NULL").drop("note"), version
                ),
                lambda: book_table.upsert(select_notes("position", "*"), version),
                lambda: append_notes(
                    "rejects", "reject", "arrival_no", "book_id", "seq_num", "reason"
                ),
                lambda: is_text
                and append_notes(
                    "quarantine", "bad_line", "book_id", "file", "raw_line", "error"
                ),
            )
        _record_progress(spark, output, batch_id, counts, time.monotonic() - start_time)

    released_df = _release(
        _parse_feed_lines(source_df) if is_text else with_columns(source_df, note="''"),
        feed.books,
        shard_labels,
    )
    return batches.start(
        transform(released_df, shard_labels),
        process_batch,
        output,
        flush_interval,
        is_self_paced,
    )


def rejection_note_sql(reason: str, condition: str) -> str:
    """Build the SQL for the ``note`` column that rejects events matching ``condition``, preserving existing notes."""
    reject_note = note(
        "reject", f"'{reason}' AS reason", "arrival_no", "book_id", "seq_num"
    )
    return f"if(note = '' AND {condition}, {reject_note}, note)"


def _parse_feed_lines(lines_df: DataFrame) -> DataFrame:
    parsed_df = with_columns(
        parse_feed(lines_df), arrival_no="position", book_id=feed_files.book_of("file")
    )
    bad_line_note = note("bad_line", "book_id", "file", "raw_line", "error")
    return with_columns(parsed_df, note=f"if(error IS NULL, '', {bad_line_note})")


def _release(
    feed_df: DataFrame, books: DataFrame | None, shard_labels: Sequence[int]
) -> DataFrame:
    """Normalize and resequence events, buffering each payload as one string. ``event_time`` is returned as a string."""
    events_df = normalize_feed(feed_df, "note")
    if books is None:
        events_df = with_columns(events_df, start_seq="seq_num")
    else:
        joined_df = events_df.join(
            books.select("book_id", "start_seq"), "book_id", "left"
        )
        events_df = with_columns(
            joined_df, note=rejection_note_sql("unlisted_book", "start_seq IS NULL")
        )
    released_df = Resequencer().apply(
        with_columns(events_df, event=_SERIALIZE_EVENT_SQL), shard_labels
    )
    is_json = F.expr("event = '' OR startswith(event, '{')")
    event_struct = F.when(is_json, F.from_json("event", _EVENT_SCHEMA)).otherwise(
        F.expr(_PARSE_VALID_EVENT_SQL)
    )
    parsed_df = with_columns(
        with_columns(released_df, fields="split(event, ',', 6)"), event=event_struct
    )
    return parsed_df.select("*", "event.*").drop("event", "fields")


def _collect_batch_counts(results_df: DataFrame) -> dict:
    """Collect batch totals, with deltas for ``waiting`` and ``stalled_books``. This action materializes the batch."""
    metric_exprs = {
        "rows": "1",
        "published": "int(note IS NULL)",
        "bad_lines": "int(note.kind = 'bad_line')",
        "released": "note.released - note.released_before",
        "rejected": "int(note.reason IN ('unlisted_book', 'before_start', 'repeat'))",
        "waiting": "note.waiting - note.waiting_before",
        "stalled_books": "int(note.waiting > 0) - int(note.waiting_before > 0)",
    }
    totals_df = aggregate_by(
        results_df,
        [],
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in metric_exprs.items()},
    )
    counts = totals_df.collect()[0].asDict()
    return counts | {
        "arrived": counts["released"] + counts["rejected"] + counts["waiting"]
    }


def _record_progress(
    spark: SparkSession,
    output: str,
    batch_id: int,
    counts: dict,
    elapsed_seconds: float,
) -> None:
    if files.exists(spark, _get_progress_path(output, batch_id)):
        return
    previous_record = (
        files.read_json(spark, _get_progress_path(output, batch_id - 1)) or {}
    )
    totals = {
        name: previous_record.get(name, 0) + counts[name]
        for name in ("waiting", "stalled_books")
    }
    record = (
        counts
        | totals
        | {"batch_id": batch_id, "duration_ms": round(1000 * elapsed_seconds)}
    )
    files.write_json(spark, _get_progress_path(output, batch_id), record)
    if record["released"]:
        log.info(
            "Batch %d released %d events; %d are waiting",
            batch_id,
            record["released"],
            record["waiting"],
        )
    else:
        log.warning(
            "Batch %d processed nothing new; %d events are waiting",
            batch_id,
            record["waiting"],
        )


def _get_progress_path(output: str, batch_id: int) -> str:
    return f"{output}/progress/{batch_id:010d}.json"
