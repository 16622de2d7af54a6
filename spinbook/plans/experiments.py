"""Queries on the A/B experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinbook.operators import bootstrap, experiments, models
from spinbook.sources import experiment_csv
from spinbook.sources.tables import read_table
from spinbook.workspace import scratch_path


def read_experiment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the experiment as CSV, read it back with schema inference, and profile each column."""
    return experiment_csv.profile_columns(
        experiment_csv.read_with_inferred_schema(
            spark, _export_players(spark, data_dir), multi_line=True
        )
    )


def ab_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in a deterministic order."""
    return experiments.preview_rows(_read_players(spark, data_dir))


def ab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player counts and the sums and means of the three metrics, by group and by group and game."""
    return experiments.summarize_groups(_read_players(spark, data_dir))


def ab_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`ab_summary` from the experiment's CSV export, resolving columns by header name."""
    return experiments.summarize_groups(
        experiment_csv.read_experiment(
            spark, _export_players(spark, data_dir), multi_line=True
        )
    )


def ab_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each metric."""
    return experiments.describe_metrics(_read_players(spark, data_dir))


def ab_assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every player appears once and is assigned to only one group."""
    return experiments.check_assignments(_read_players(spark, data_dir))


def ab_metric_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid, zero and positive values of each metric in each group."""
    return experiments.profile_metric_quality(_read_players(spark, data_dir))


def ab_abnormal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers more than three standard deviations from their metric's mean."""
    return experiments.find_outliers(_read_players(spark, data_dir))


def ab_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of group B over group A for each metric, overall and per game, with standard errors."""
    return experiments.compute_lift(_read_players(spark, data_dir))


def ab_mix_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the groups after controlling for preferred game."""
    return experiments.compute_mix_adjusted_lift(_read_players(spark, data_dir))


def ab_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the group differences, which also suit skewed metrics."""
    return bootstrap.bootstrap_difference_intervals(_read_players(spark, data_dir))


def ab_game_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of preferred games between the groups."""
    return experiments.compute_game_mix(_read_players(spark, data_dir))


def ab_player_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's retention, revenue per install and cost in awarded chips."""
    logins, spins = (
        read_table(spark, data_dir, name) for name in ("player_logins", "spin_events")
    )
    return experiments.compute_player_outcomes(
        _read_players(spark, data_dir), logins, spins
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the experiment's players into five segments by spins, wager and spend."""
    return models.player_segments(_read_players(spark, data_dir))


def _read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_players")


def _export_players(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "experiment")
    experiment_csv.write_experiment(_read_players(spark, data_dir), path)
    return path
