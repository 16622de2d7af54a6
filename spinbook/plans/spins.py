"""Queries on spins, free-spin sessions and awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinbook.frames import with_columns, select_columns
from spinbook.jobs import awards as award_jobs
from spinbook.jobs.logins import write_player_days
from spinbook.operators import activity, awards, identity, sessions
from spinbook.sources.csv_records import parse_spin_export
from spinbook.sources.tables import read_table
from spinbook.workspace import materialize, scratch_path

FIRST_MERGED_DAY = "20240201"


def read_spins_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the spin CSV export into typed columns, with an error code for each malformed line."""
    return parse_spin_export(read_table(spark, data_dir, "spin_csv")).drop("raw_line")


def awards_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily CSV-to-CSV awards job, paying every player for their best free-spin run in event-time order."""
    return _compute_export_awards(spark, data_dir, in_file_order=False)


def awards_input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the awards job on spins in file order, paying only players who had a free spin."""
    return _compute_export_awards(spark, data_dir, in_file_order=True)


def awards_skip_null_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute awards rounded to cents from stored spins with non-null bets, and register the ``best_sessions`` view."""
    return awards.compute_rounded_awards(
        award_jobs.create_best_sessions_view(_read_spins(spark, data_dir))
    )


def awards_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's highest total win from a winning free spin up to the next paid spin."""
    return awards.find_best_closed_sessions(
        _read_spins(spark, data_dir)
    ).withColumnRenamed("best", "max_total_win")


def awards_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose best session total differs across the three session rules for stored spins."""
    return awards.compare_session_rules(_read_spins(spark, data_dir))


def awards_upsert_keep_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the best daily sessions through January 2024, upsert later ones, and report each player's merge action."""
    spins = _read_spins(spark, data_dir)
    table = award_jobs.get_best_win_table(spark, scratch_path(spark, "best-wins"))
    award_jobs.merge_daily_best_wins(
        table, spins.where(f"datafile_date < '{FIRST_MERGED_DAY}'")
    )
    previous_wins = materialize(
        select_columns(table.read(), "id", previous_win="play_win"), "previous-wins"
    )
    award_jobs.merge_daily_best_wins(
        table, spins.where(f"datafile_date >= '{FIRST_MERGED_DAY}'")
    )
    action_expr = "CASE WHEN previous_win IS NULL THEN 'inserted' WHEN play_win > previous_win THEN 'raised' ELSE 'kept' END"
    return with_columns(
        table.read().join(previous_wins, "id", "left"), action=action_expr
    )


def award_cost_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dollars awarded to each install cohort with its revenue."""
    return awards.compute_cost_by_cohort(
        _read_spins(spark, data_dir), read_table(spark, data_dir, "player_logins")
    )


def players_without_free_spins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players in the spin or login table who never had a free spin."""
    return awards.find_players_without_awards(
        _read_spins(spark, data_dir), read_table(spark, data_dir, "player_logins")
    )


def spin_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each spin with its per-player sequence number and the number of its run of consecutive equal bets."""
    return sessions.label_runs(_read_spins(spark, data_dir))


def running_free_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spin with the running total of free-spin winnings since the player's last paid spin."""
    return sessions.running_free_wins(_read_spins(spark, data_dir))


def free_spin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free-spin session with its spin count, total winnings and triggering bet."""
    return sessions.build_numbered_free_sessions(_read_spins(spark, data_dir))


def play_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's spins to measure play time, splitting on inactivity gaps of more than 30 minutes."""
    return sessions.sessionize_spins(_read_spins(spark, data_dir))


def player_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the player-day fact table of logins, revenue, spins, bets and wins."""
    path = scratch_path(spark, "player-days")
    write_player_days(
        read_table(spark, data_dir, "player_logins"), _read_spins(spark, data_dir), path
    )
    return spark.read.parquet(path)


def next_paid_spin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winning free spin with the time of the next paid spin and the total won until then."""
    return sessions.with_next_paid(_read_spins(spark, data_dir))


def top_free_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players per day, ranked by the winnings of their best free-spin session."""
    return awards.rank_daily_leaders(
        sessions.build_free_sessions(_read_spins(spark, data_dir))
    )


def payout_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bets, wins and free-spin payouts by platform and operating system."""
    return activity.aggregate_device_payouts(_read_spins(spark, data_dir))


def approx_win_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of wins for each bet size."""
    return activity.estimate_win_quantiles(_read_spins(spark, data_dir))


def heavy_spinners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts and devices with a disproportionate share of all spins."""
    return activity.find_heavy_hitters(_read_spins(spark, data_dir))


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared device and social IDs, to review awards per person."""
    return identity.cluster_accounts(_read_spins(spark, data_dir))


def _read_spins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spin_events")


def _compute_export_awards(
    spark: SparkSession, data_dir: str, in_file_order: bool
) -> DataFrame:
    scratch_dir = scratch_path(spark, "awards")
    read_table(spark, data_dir, "spin_csv").orderBy("line_no").select(
        "raw_line"
    ).write.text(f"{scratch_dir}/spins")
    award_jobs.compute_awards_from_csv(
        spark,
        f"{scratch_dir}/spins",
        f"{scratch_dir}/awards",
        f"{scratch_dir}/quarantine",
        in_file_order,
    )
    return spark.read.schema(award_jobs.EXPORT_AWARDS_SCHEMA).csv(
        f"{scratch_dir}/awards", header=True
    )
