"""Streaming queries over game data: spin file ingestion, awards, and cohort metrics.

Each query stores all of its data, including its checkpoint, under one ``output`` directory and resumes from there on
restart. None uses a watermark, because late rows must always be counted.

The queries can be chained: the award and cohort streams read the output of :func:`start_ingest` through
:func:`get_ingested_source`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinbook.frames import with_columns, select_columns
from spinbook.functions.money import STANDARD_PAYOUT, Payout
from spinbook.functions.times import microseconds_between
from spinbook.operators import awards, cohorts
from spinbook.operators.sessions import aggregate_spin_steps
from spinbook.sources import landing
from spinbook.sources.datasets import Dataset
from spinbook.sources.json_records import flatten_with_file_date
from spinbook.sources.keyed_table import KeyedTable, Version
from spinbook.sources.manifest import register_files, write_and_register_once
from spinbook.sources.sifting import split_valid_invalid
from spinbook.streaming import batches
from spinbook.streaming.batches import FLUSH_INTERVAL
from spinbook.streaming.landed import LandedFiles, open_source
from spinbook.streaming.player_steps import BlockChangeStep, SummaryMergeStep
from spinbook.workspace import materialize, run_concurrently

AWARD_INPUT_COLUMNS = ("id", "event_time", "play_bet", "play_win")

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def start_ingest(
    spark: SparkSession,
    dataset: Dataset,
    output: str,
    batch_files: int | None = None,
    flush_interval: float | None = FLUSH_INTERVAL,
    batch_bytes: int | None = None,
    growing: bool = False,
) -> StreamingQuery:
    """Append the dataset's records to ``<output>/table`` as its files land, with exactly-once semantics.

    Unlike in the daily load, invalid lines go to ``<output>/quarantine`` without failing the whole file. With
    ``growing``, source files may still be appended to. Each written batch is registered in the table's manifest.
    """
    table_path = f"{output}/table"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        converted_df, invalid_df = split_valid_invalid(
            batch_df, "datafile_date", "file_name"
        )
        valid_df = converted_df.select(
            "datafile_date", "processed_time", *dataset.columns
        )
        run_concurrently(
            spark,
            lambda: batches.append_batch(
                valid_df, table_path, batch_id, partitionBy="datafile_date"
            ),
            lambda: batches.append_batch(invalid_df, f"{output}/quarantine", batch_id),
        )

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        batch_name = batches.get_batch_path(table_path, version.number).removeprefix(
            f"{table_path}/"
        )
        write_and_register_once(
            spark, table_path, batch_name, lambda: write_batch(batch_df, version.number)
        )

    source = LandedFiles(
        spark,
        dataset.folder,
        batch_files=batch_files,
        batch_bytes=batch_bytes,
        growing=growing,
    )
    lines = select_columns(
        source.stream(output, flush_interval),
        "raw_line",
        file_name=landing.entry_of("file", dataset),
    )
    register_files(spark, table_path)
    records = flatten_with_file_date(lines, dataset).where("datafile_date IS NOT NULL")
    timestamped_df = with_columns(records, processed_time="localtimestamp()")
    return batches.start(
        timestamped_df, process_batch, output, flush_interval, is_paced=True
    )


def get_ingested_source(
    spark: SparkSession, dataset: Dataset, output: str, batch_bytes: int | None = None
) -> LandedFiles:
    """Return a streaming source that reads each record :func:`start_ingest` writes under ``output`` exactly once."""
    schema = ", ".join(
        f"`{field.column}` {field.data_type}" for field in dataset.fields
    )
    return LandedFiles(spark, f"{output}/table", schema, batch_bytes=batch_bytes)


def get_award_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = "PlayerId bigint, ChipsAwarded decimal(38,5), DollarsAwarded decimal(38,2)"
    return KeyedTable(spark, f"{output}/awards", schema, ["PlayerId"])


def start_awards(
    source: DataFrame | LandedFiles,
    output: str,
    flush_interval: float | None = FLUSH_INTERVAL,
    payout: Payout = STANDARD_PAYOUT,
) -> StreamingQuery:
    """Keep :func:`get_award_table` in sync with :func:`spinbook.operators.awards.find_best_sessions` over all spins.

    A late paid spin can split any earlier session, so all spin steps are retained in state. However, a micro-batch
    reads only the pages of the 15-minute windows it affects, plus one summary per window for the rest of those
    players' histories.
    """
    spins, is_paced = open_source(source, output, flush_interval)
    spark = spins.sparkSession
    shards = batches.get_shard_labels(spark, output)
    steps = aggregate_spin_steps(
        with_columns(
            spins, event_time=f"coalesce(event_time, {_MIN_TIMESTAMP_SQL})"
        ).where("play_bet IS NOT NULL")
    )
    # Wins are encoded as fixed-point integers. Multiple paid spins in one step have an empty session between them.
    step_summaries = select_columns(
        steps,
        "id",
        block="chunk",
        place=3 * microseconds_between(F.expr(_MIN_TIMESTAMP_SQL), F.col("event_time"))
        - F.col("kind"),
        value="""CASE WHEN kind = 0 THEN concat('[', CAST(free_win * 100000 AS DECIMAL(32,0)), ']')
                      WHEN spins > 1 THEN '[null, 0, 0]' ELSE '[null, 0]' END""",
    )
    window_summaries = SummaryMergeStep().apply(step_summaries, shards)
    player_summaries = SummaryMergeStep().apply(
        select_columns(window_summaries, "id", "value", block="0", place="block"),
        shards,
    )
    best_wins = select_columns(
        player_summaries,
        "id",
        best="array_max(from_json(value, 'array<decimal(32,0)>')) * 0.00001",
    )
    awards_df = awards.compute_rounded_awards(best_wins, payout)
    return batches.start_upserts(
        awards_df, get_award_table(spark, output), output, flush_interval, is_paced
    )


def get_cohort_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = """install_day date, installs bigint, retained bigint, retention_d3 decimal(5,2),
                revenue_d7 decimal(38,6), arpi_d7 double"""
    return KeyedTable(spark, f"{output}/report", schema, ["install_day"])


def start_cohort_metrics(
    source: DataFrame | LandedFiles,
    output: str,
    flush_interval: float | None = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Keep :func:`get_cohort_table` in sync with :func:`spinbook.operators.cohorts.install_weighted_report`.

    The report covers all logins received so far. Each micro-batch updates the daily activity of the players it
    contains, retracts their previous cohort contributions, and adds the new ones.
    """
    logins, is_paced = open_source(source, output, flush_interval)
    spark = logins.sparkSession
    report_table = get_cohort_table(spark, output)

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        changes_df = materialize(batch_df, "calendars")
        before, after = (
            changes_df.where(f"{column} != ''").select(
                F.inline(F.array(F.from_json(column, cohorts.PLAYER_ACTIVITY_SCHEMA)))
            )
            for column in ("before", "after")
        )
        report_table.upsert(
            _update_cohort_report(report_table.read(version.number), before, after),
            version,
        )

    activity = cohorts.build_player_activity(logins.where("id IS NOT NULL")).where(
        "day IS NOT NULL"
    )
    entries = select_columns(
        activity, "id", block="0", place="unix_date(day)", value="to_json(struct(*))"
    )
    activity_changes = BlockChangeStep().apply(
        entries, batches.get_shard_labels(spark, output)
    )
    return batches.start(
        activity_changes, process_batch, output, flush_interval, is_paced
    )


def _update_cohort_report(
    report: DataFrame, activity_before: DataFrame, activity_after: DataFrame
) -> DataFrame:
    old_df, new_df = (
        cohorts.compute_cohort_contributions(cohorts.compute_install_outcomes(df))
        for df in (activity_before, activity_after)
    )
    retractions = select_columns(
        old_df,
        "install_day",
        installs="-installs",
        retained="-retained",
        revenue="-revenue",
    )
    affected_cohorts = select_columns(
        activity_after.where("install_rows > 0"), install_day="day"
    ).distinct()
    current_totals = select_columns(
        report.join(affected_cohorts, "install_day"),
        "install_day",
        "installs",
        "retained",
        revenue="revenue_d7",
    )
    return cohorts.aggregate_cohort_report(
        current_totals.unionByName(retractions).unionByName(new_df)
    )
