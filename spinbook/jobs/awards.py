"""Batch jobs that compute and store free-spin awards."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spinbook.frames import select_columns
from spinbook.functions.money import STANDARD_PAYOUT, Payout
from spinbook.operators import awards
from spinbook.sources import files
from spinbook.sources.csv_records import parse_spin_export
from spinbook.sources.datasets import SPINS
from spinbook.sources.day_table import read_stored
from spinbook.sources.maxima_table import MaxValueTable
from spinbook.sources.sifting import split_valid_invalid
from spinbook.workspace import run_concurrently, scratch_scope

log = logging.getLogger(__name__)

EXPORT_AWARDS_SCHEMA = "PlayerId bigint, ChipsAwarded double, DollarsAwarded double"
STORED_AWARDS_SCHEMA = """
    PlayerId bigint, ChipsAwarded decimal(38,5), DollarsAwarded decimal(38,2), max_total_win decimal(38,5)"""


def compute_awards_from_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    in_file_order: bool = False,
    payout: Payout = STANDARD_PAYOUT,
) -> int:
    """Compute daily awards from a headerless CSV of spins and overwrite ``output_path`` with the result as CSV.

    Spins are processed in timestamp order, or in file order if ``in_file_order`` is set. Malformed lines are skipped
    and written to ``quarantine_path`` if given. Returns the number of malformed lines.
    """
    find_best_runs = awards.best_runs_in_file if in_file_order else awards.best_runs
    with scratch_scope(spark):
        spins, bad_lines = split_valid_invalid(
            parse_spin_export(files.read_lines(spark, input_path)), "line_no.file"
        )
        actions = [
            bad_lines.count,
            lambda: write_awards(
                awards.compute_awards(find_best_runs(spins), payout),
                output_path,
                [input_path],
            ),
        ]
        if quarantine_path:
            actions.append(
                lambda: files.replace_output(
                    bad_lines, quarantine_path, "bad-lines", inputs=[input_path]
                )
            )
        bad_line_count, *_ = run_concurrently(spark, *actions)
    if bad_line_count:
        log.warning("Left out %d unreadable lines of %s", bad_line_count, input_path)
    return bad_line_count


def compute_awards_from_table(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    payout: Payout = STANDARD_PAYOUT,
) -> None:
    """Compute awards from the loaded spin table and overwrite ``output_path`` with the result as CSV.

    Each player with a bet gets an award rounded to the cent. ``max_total_win`` is their best closed session, if any.
    """
    spins = read_stored(spark, SPINS, table_path)
    closed_sessions = select_columns(
        awards.find_best_closed_sessions(spins), PlayerId="id", max_total_win="best"
    )
    report = awards.compute_rounded_awards(
        awards.find_best_sessions(spins), payout
    ).join(closed_sessions, "PlayerId", "left")
    write_awards(report, output_path, [table_path])


def write_awards(
    awards_df: DataFrame, path: str, input_paths: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with CSV part files, each with a header, globally sorted by player in file name order."""
    files.replace_output(
        awards_df.orderBy("PlayerId"), path, "awards", "csv", input_paths, header=True
    )


def create_best_sessions_view(
    spins: DataFrame, view_name: str = "best_sessions"
) -> DataFrame:
    """Create or replace a temporary view of each player's best session for ad-hoc SQL."""
    awards.find_best_sessions(spins).createOrReplaceTempView(view_name)
    return spins.sparkSession.table(view_name)


def get_best_win_table(
    spark: SparkSession, path: str, num_buckets: int | None = None
) -> MaxValueTable:
    return MaxValueTable(spark, path, "id bigint, play_win decimal(38,5)", num_buckets)


def merge_daily_best_wins(table: MaxValueTable, spins: DataFrame) -> None:
    """Upsert each player's best session per daily file of ``spins``, keeping the maximum win.

    Only new players and increased wins are written. Merges are idempotent and order-independent.
    """
    table.merge(
        select_columns(
            awards.find_best_sessions(spins, keys=("id", "datafile_date")),
            "id",
            play_win="best",
        )
    )
