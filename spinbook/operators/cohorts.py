"""Retention and revenue per install for daily install cohorts.

All reports build on :func:`build_player_activity`, which pre-aggregates logins to one row per player and day before
the shuffle. An account then has at most one row per calendar day, however often it logs in, so a range window
over its days can replace a self-join on the logins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import (
    CUMULATIVE_FRAME,
    with_columns,
    over,
    scalar_aggregate,
    select_columns,
    aggregate_by,
    explode_variants,
)
from spinbook.functions.numbers import rounded_percent

RETENTION_DAY = 3
REVENUE_DAYS = 7
CURVE_DAYS = 30

PLAYER_ACTIVITY_SCHEMA = (
    "id bigint, day date, logins bigint, revenue decimal(38,6), install_rows bigint"
)


def build_player_activity(logins: DataFrame) -> DataFrame:
    """Aggregate ``logins``, ``revenue`` and ``install_rows`` (rows with that install date) per ``id`` and ``day``.

    Rows with a missing id or date are grouped under a null key.
    """
    activity = explode_variants(
        logins,
        ["id"],
        {
            "day": "CAST(login_date AS DATE)",
            "logins": "1",
            "revenue": "revenue",
            "install_rows": "0",
        },
        {
            "day": "CAST(install_date AS DATE)",
            "logins": "0",
            "revenue": "NULL",
            "install_rows": "1",
        },
    )
    return merge_player_activity(activity)


def merge_player_activity(activity: DataFrame) -> DataFrame:
    """Sum activity rows by player and day."""
    return aggregate_by(
        activity,
        ["id", "day"],
        logins="sum(logins)",
        revenue="sum(revenue)",
        install_rows="sum(install_rows)",
    )


def compute_install_outcomes(
    activity: DataFrame,
    retention_day: int = RETENTION_DAY,
    revenue_days: int = REVENUE_DAYS,
) -> DataFrame:
    """Return retention and revenue outcomes, with one row per player and install day.

    ``login_rows`` counts the rows with that install date, ``return_logins`` counts the player's logins on exactly
    ``retention_day``, and ``spent`` is their revenue from day 0 through ``revenue_days``, or null if none is recorded.
    """
    return _compute_outcomes_with_null_keys(
        activity, retention_day, revenue_days
    ).where("id IS NOT NULL AND install_day IS NOT NULL")


def row_weighted_report(
    logins: DataFrame,
    retention_day: int = RETENTION_DAY,
    revenue_days: int = REVENUE_DAYS,
) -> DataFrame:
    """Compute retention and average revenue per install (ARPI) by install day, weighted by login rows.

    Each login row counts once per login by its player on the retention day, or once if there are none, so
    frequent players have more weight. Rows with a null install date form a separate cohort.
    """
    outcomes = _compute_outcomes_with_null_keys(
        build_player_activity(logins), retention_day, revenue_days
    )
    weighted = with_columns(
        outcomes,
        weight="CAST(login_rows AS DECIMAL(18,0)) * greatest(return_logins, 1)",
    )
    totals = aggregate_by(
        weighted,
        ["install_day"],
        weight="sum(weight)",
        returned="sum(if(return_logins > 0, weight, 0))",
        spent="sum(weight * coalesce(spent, 0))",
    )
    metrics = {
        f"retention_D{retention_day}": rounded_percent(
            F.col("returned"), F.col("weight")
        ),
        f"ARPI_D{revenue_days}": "double(spent) / double(weight)",
    }
    return select_columns(totals, install_date="install_day", **metrics)


def install_weighted_report(
    logins: DataFrame,
    retention_day: int = RETENTION_DAY,
    revenue_days: int = REVENUE_DAYS,
) -> DataFrame:
    """Compute retention and revenue per install by install day, weighting all installs equally."""
    outcomes = compute_install_outcomes(
        build_player_activity(logins), retention_day, revenue_days
    )
    return aggregate_cohort_report(
        compute_cohort_contributions(outcomes), retention_day, revenue_days
    )


def compute_cohort_contributions(outcomes: DataFrame) -> DataFrame:
    """Return each install's contribution to its cohort's ``installs``, ``retained`` and ``revenue``."""
    return select_columns(
        outcomes,
        "install_day",
        installs="1L",
        retained="bigint(return_logins > 0)",
        revenue="coalesce(spent, 0)",
    )


def aggregate_cohort_report(
    contributions: DataFrame,
    retention_day: int = RETENTION_DAY,
    revenue_days: int = REVENUE_DAYS,
) -> DataFrame:
    """Sum :func:`compute_cohort_contributions` rows, or previous totals plus deltas, and compute the rates."""
    totals = aggregate_by(
        contributions,
        ["install_day"],
        installs="sum(installs)",
        retained="sum(retained)",
        revenue="sum(revenue)",
    )
    metrics = {
        f"retention_d{retention_day}": rounded_percent(
            F.col("retained"), F.col("installs")
        ),
        f"revenue_d{revenue_days}": "revenue",
        f"arpi_d{revenue_days}": "double(revenue) / installs",
    }
    return select_columns(totals, "install_day", "installs", "retained", **metrics)


def compute_cohort_curves(
    logins: DataFrame, max_age_days: int = CURVE_DAYS
) -> DataFrame:
    """Compute retention and cumulative revenue by cohort age up to ``max_age_days``, stopping at the last login date."""
    activity = build_player_activity(logins.where("id IS NOT NULL")).where(
        "day IS NOT NULL"
    )
    lookback_window = _day_range_window(f"{max_age_days} PRECEDING", "CURRENT ROW")
    cohort_activity = with_columns(
        activity,
        install_days=f"collect_list(if(install_rows > 0, day, NULL)) {lookback_window}",
    )
    cohort_activity = with_columns(
        cohort_activity.selectExpr("*", "explode(install_days) AS install_day"),
        age="datediff(day, install_day)",
    )
    totals_by_age = aggregate_by(
        cohort_activity,
        ["install_day", "age"],
        players="count(*)",
        active="count_if(logins > 0)",
        revenue="sum(revenue)",
    )
    cohorts = aggregate_by(
        totals_by_age,
        ["install_day"],
        installs="max(players) FILTER (WHERE age = 0)",
        by_age="map_from_entries(collect_list(struct(age, struct(active, revenue))))",
    )
    curves = with_columns(
        cohorts.selectExpr("*", f"explode(sequence(0, {max_age_days})) AS age"),
        active="coalesce(try_element_at(by_age, age).active, 0)",
        revenue_to_date=f"sum(coalesce(try_element_at(by_age, age).revenue, 0)) {over(['install_day'], 'age', CUMULATIVE_FRAME)}",
    )
    observed_curves = curves.where(
        F.date_add("install_day", "age")
        <= scalar_aggregate(logins, "CAST(max(login_date) AS DATE)")
    )
    return select_columns(
        observed_curves,
        "install_day",
        "age",
        "installs",
        "active",
        retention="100D * active / installs",
        revenue_to_date="revenue_to_date",
        arpi="double(revenue_to_date) / installs",
    )


def _compute_outcomes_with_null_keys(
    activity: DataFrame, retention_day: int, revenue_days: int
) -> DataFrame:
    """Like :func:`compute_install_outcomes`, but keep rows with a null id or install day, which match no logins."""
    retention_window = _day_range_window(
        f"{retention_day} FOLLOWING", f"{retention_day} FOLLOWING"
    )
    revenue_window = _day_range_window("CURRENT ROW", f"{revenue_days} FOLLOWING")
    keys_not_null = "id IS NOT NULL AND day IS NOT NULL"
    outcomes = select_columns(
        activity,
        "id",
        install_day="day",
        login_rows="install_rows",
        return_logins=f"if({keys_not_null}, coalesce(sum(logins) {retention_window}, 0), 0)",
        spent=f"if({keys_not_null}, sum(revenue) {revenue_window}, NULL)",
    )
    return outcomes.where("login_rows > 0")


def _day_range_window(frame_start: str, frame_end: str) -> str:
    return over(
        ["id"], "unix_date(day)", f"RANGE BETWEEN {frame_start} AND {frame_end}"
    )
