"""Batch jobs that maintain tables derived from logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinbook.frames import with_columns, over, select_columns, aggregate_by
from spinbook.operators import activity, cohorts
from spinbook.sources import files
from spinbook.sources.keyed_table import KeyedTable
from spinbook.workspace import materialize


def get_login_day_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = """id bigint, login_day date, install_date timestamp_ntz, revenue decimal(20,6),
                datafile_date string, source string"""
    return KeyedTable(spark, path, schema, ["id", "login_day"])


def merge_logins(table: KeyedTable, logins: DataFrame, from_files: bool) -> None:
    """Upsert logins, keeping the row with the latest file date for each player and login day.

    Ties are broken by source (rows read ``from_files`` take precedence over previously stored ones), then highest
    revenue, then latest install date. This is a total order, so merges are idempotent and order-independent.
    """
    candidates = select_columns(
        logins.where("id IS NOT NULL AND login_date IS NOT NULL"),
        "id",
        "install_date",
        "revenue",
        "datafile_date",
        login_day="CAST(login_date AS DATE)",
        source="'file'" if from_files else "'stored'",
        is_new="true",
    )
    if table.next_version() > 0:
        incoming_df = materialize(candidates, "login-offers")
        existing_df = table.read(matching=incoming_df.select(*table.keys).distinct())
        candidates = incoming_df.unionByName(with_columns(existing_df, is_new="false"))
    precedence = "datafile_date DESC, source = 'file' DESC, revenue DESC, install_date DESC, is_new"
    table.upsert(
        with_columns(
            candidates, rank=f"row_number() {over(table.keys, precedence)}"
        ).where("rank = 1 AND is_new")
    )


def get_cohort_report_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        "install_date date, retention_D3 decimal(5,2), ARPI_D7 double",
        ["install_date"],
    )


def refresh_cohort_report(report_table: KeyedTable, logins: DataFrame) -> None:
    """Insert new cohorts, update changed ones and delete those no longer in the source.

    A replaced file can affect a cohort of any age, so all cohorts are recomputed; only the changes are written.
    """
    recomputed_df = with_columns(cohorts.row_weighted_report(logins), is_fresh="true")
    diff_df = aggregate_by(
        recomputed_df.unionByName(with_columns(report_table.read(), is_fresh="false")),
        report_table.keys,
        retention_D3="max_by(retention_D3, is_fresh)",
        ARPI_D7="max_by(ARPI_D7, is_fresh)",
        vanished="NOT bool_or(is_fresh)",
        unchanged="count(*) = 2 AND min(retention_D3) = max(retention_D3) AND min(ARPI_D7) = max(ARPI_D7)",
    )
    report_table.upsert(diff_df.where("NOT unchanged"), delete_where="vanished")


def write_player_days(logins: DataFrame, spins: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path`` using :func:`spinbook.operators.activity.aggregate_player_days`."""
    files.replace_output(
        activity.aggregate_player_days(logins, spins), path, "player-days"
    )
