"""Queries on retention, revenue and player activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spinbook.operators import activity, cohorts, models
from spinbook.sources.tables import read_table
from spinbook.workspace import materialize


def cohort_retention_arpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-3 retention and day-7 revenue per install for each install day, weighted by login rows."""
    return cohorts.row_weighted_report(_read_logins(spark, data_dir)).orderBy(
        "install_date"
    )


def install_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each install with its day-3 login count and its revenue over days 0 to 7."""
    outcomes = cohorts.compute_install_outcomes(
        cohorts.build_player_activity(_read_logins(spark, data_dir))
    )
    return outcomes.withColumnsRenamed(
        {"return_logins": "day3_logins", "spent": "spent_by_d7"}
    )


def cohort_player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-3 retention and day-7 revenue per install for each install day, counting every install once."""
    return cohorts.install_weighted_report(_read_logins(spark, data_dir))


def cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's retention and cumulative revenue from day 0 to day 30."""
    return cohorts.compute_cohort_curves(_read_logins(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active, new and paying players, revenue and rolling 7-day active players for each day."""
    return activity.count_daily_active_players(_read_logins(spark, data_dir))


def login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's streaks of consecutive login days and the gaps between them."""
    return activity.find_login_streaks(_read_logins(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active players over rolling 1-, 7- and 30-day windows from materialized daily sketches."""
    sketches = activity.build_daily_sketches(
        _read_logins(spark, data_dir), read_table(spark, data_dir, "spin_events")
    )
    return activity.estimate_rolling_active_players(
        materialize(sketches, "daily-sketches")
    )


def predict_day3_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's probability of returning on day 3, training on installs before February 2024."""
    return models.day3_return(_read_logins(spark, data_dir), test_from=date(2024, 2, 1))


def predict_day30_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's revenue through day 30, training on installs before 15 January 2024."""
    return models.day30_revenue(
        _read_logins(spark, data_dir), test_from=date(2024, 1, 15)
    )


def _read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_logins")
