"""Player activity metrics: active players, login streaks and device usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import (
    CUMULATIVE_FRAME,
    with_columns,
    over,
    scalar_aggregate,
    select_columns,
    aggregate_by,
)
from spinbook.operators.sessions import SPIN_TOTALS

DAYS_PER_WEEK = 7
# 2^14 registers give a sketch of at most 16 KiB with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Below this, a win with five decimal places has at most 15 digits and round-trips through a double exactly.
MAX_EXACT_DOUBLE = 10**10


def aggregate_login_days(logins: DataFrame) -> DataFrame:
    """Return one row per player and login day, with ``revenue`` and an ``is_new`` flag for the install day."""
    valid_logins = with_columns(
        logins.where("id IS NOT NULL AND login_date IS NOT NULL"),
        login_day="CAST(login_date AS DATE)",
    )
    return aggregate_by(
        valid_logins,
        ["id", "login_day"],
        revenue="coalesce(sum(revenue), 0)",
        is_new="bool_or(CAST(install_date AS DATE) <=> login_day)",
    )


def aggregate_player_days(logins: DataFrame, spins: DataFrame) -> DataFrame:
    """Return login totals, spin totals and cumulative revenue per player and ``activity_day`` with a login or spin."""
    keys = ["id", "activity_day"]

    def aggregate_daily(
        df: DataFrame, time_column: str, aggregations: dict[str, str]
    ) -> DataFrame:
        return aggregate_by(
            with_columns(df, activity_day=f"CAST({time_column} AS DATE)").dropna(
                subset=keys
            ),
            keys,
            **aggregations,
        )

    login_totals = {"logins": "count(*)", "revenue": "sum(revenue)"}
    activity = aggregate_daily(logins, "login_date", login_totals).unionByName(
        aggregate_daily(spins, "event_time", SPIN_TOTALS), True
    )
    aggregations = {
        name: f"coalesce(sum({name}), 0)" for name in (*login_totals, *SPIN_TOTALS)
    }
    player_days = aggregate_by(activity.repartition("id"), keys, **aggregations)
    return with_columns(
        player_days,
        revenue_to_date=f"sum(revenue) {over(['id'], 'activity_day', CUMULATIVE_FRAME)}",
    )


def count_daily_active_players(logins: DataFrame) -> DataFrame:
    """Return daily active, new and paying player counts, revenue, and the exact rolling 7-day active player count.

    Each login day is expanded over the following days, until the player's next login or the end of the 7-day window.
    A player then appears at most once per day, so the rolling metric needs only a count rather than a distinct count.
    """
    days_to_next = f"datediff(lead(login_day) {over(['id'], 'login_day')}, login_day)"
    login_days = with_columns(
        aggregate_login_days(logins), reach=f"least({days_to_next}, {DAYS_PER_WEEK})"
    )
    exploded = login_days.selectExpr("*", "explode(sequence(0, reach - 1)) AS age")
    totals = aggregate_by(
        with_columns(exploded, login_day="date_add(login_day, age)"),
        ["login_day"],
        active_players="count_if(age = 0)",
        new_players="count_if(age = 0 AND is_new)",
        payers="count_if(age = 0 AND revenue > 0)",
        revenue="sum(revenue) FILTER (WHERE age = 0)",
        active_7d="count(*)",
    )
    return select_columns(
        totals.where("active_players > 0"),
        "login_day",
        "active_players",
        "new_players",
        "payers",
        "revenue",
        revenue_per_active="double(revenue) / active_players",
        active_7d="active_7d",
    )


def find_login_streaks(logins: DataFrame) -> DataFrame:
    """Return each player's streaks of consecutive login days, with the number of inactive days until the next one."""
    login_days = with_columns(
        aggregate_login_days(logins),
        streak=f"unix_date(login_day) - row_number() {over(['id'], 'login_day')}",
    )
    streaks = aggregate_by(
        login_days,
        ["id", "streak"],
        first_day="min(login_day)",
        last_day="max(login_day)",
        days="int(count(*))",
        revenue="sum(revenue)",
    )
    next_start = f"lead(first_day) {over(['id'], 'first_day')}"
    return with_columns(
        streaks, days_away=f"datediff({next_start}, last_day) - 1"
    ).drop("streak")


def build_daily_sketches(logins: DataFrame, spins: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` per ``activity_day`` of the players with a login or spin that day."""
    activity = select_columns(
        logins, "id", activity_day="CAST(login_date AS DATE)"
    ).unionByName(select_columns(spins, "id", activity_day="CAST(event_time AS DATE)"))
    return aggregate_by(
        activity.dropna(), ["activity_day"], sketch=f"hll_sketch_agg(id, {SKETCH_BITS})"
    )


def estimate_rolling_active_players(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate active players in rolling windows ending on each active day, from :func:`build_daily_sketches` alone."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
    )
    estimates = {
        f"active_{days}d": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
        for days in window_days
    }
    daily_estimates = aggregate_by(
        with_columns(exploded, activity_day="date_add(activity_day, age)"),
        ["activity_day"],
        age="min(age)",
        **estimates,
    )
    return daily_estimates.where("age = 0").drop("age")


def aggregate_device_payouts(spins: DataFrame) -> DataFrame:
    """Aggregate spins, players, bets and wins by day, device platform and operating system."""
    totals = aggregate_by(
        with_columns(spins, play_day="CAST(event_time AS DATE)"),
        ["play_day", "device_platform", "device_id_type_os"],
        spins="count(*)",
        free_spins="count_if(play_bet = 0)",
        players="count(DISTINCT id)",
        total_bet="CAST(coalesce(sum(CAST(play_bet AS DECIMAL(19,0))), 0) AS DECIMAL(38,5))",
        total_win="CAST(coalesce(sum(play_win), 0) AS DECIMAL(38,5))",
        free_win="CAST(coalesce(sum(if(play_bet = 0, play_win, NULL)), 0) AS DECIMAL(38,5))",
    )
    return with_columns(
        totals,
        payout_ratio="if(total_bet > 0, double(total_win) / double(total_bet), NULL)",
    )


def estimate_win_quantiles(
    spins: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the positive wins per bet size using mergeable quantile sketches.

    Every estimate is an observed win. The sketches store doubles, so the few wins that exceed double precision are
    recovered with a join; the scan for them skips almost every Parquet row group.
    """
    wins = spins.where("play_bet IS NOT NULL AND play_win > 0")
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    estimates = aggregate_by(
        wins,
        ["play_bet"],
        n="count(*)",
        max_win="max(play_win)",
        estimates=f"approx_percentile(double(play_win), array({fractions}), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "play_bet", "n", "max_win", "posexplode(estimates) AS (place, estimate)"
    )
    large_wins = aggregate_by(
        with_columns(
            wins.where(f"play_win >= {MAX_EXACT_DOUBLE}.00000"),
            estimate="double(play_win)",
        ),
        ["play_bet", "estimate"],
        exact="max(play_win)",
    )
    win_expr = "coalesce(exact, try_cast(estimate AS DECIMAL(20,5)))"
    return aggregate_by(
        estimates.join(large_wins, ["play_bet", "estimate"], "left"),
        ["play_bet", "n"],
        **{
            f"p{percentile}": f"max({win_expr}) FILTER (WHERE place = {index})"
            for index, percentile in enumerate(percentiles)
        },
        max_win="max(max_win)",
    )


def find_heavy_hitters(spins: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the players and devices with at least ``min_share`` of the spins for their identifier type.

    Counts are exact. Each task pre-aggregates its own rows, so more frequent keys cost less per row.
    """
    identifiers = spins.selectExpr(
        "stack(2, 'player', string(id), 'device', device_id) AS (kind, identifier)"
    )
    counts = aggregate_by(
        identifiers.where("identifier != ''"),
        ["kind", "identifier"],
        estimated_spins="count(*)",
    )
    totals = scalar_aggregate(
        spins, "map('player', count(id), 'device', count_if(device_id != ''))"
    )
    with_totals = with_columns(counts, total_spins=totals[F.col("kind")])
    return with_totals.where(
        F.col("estimated_spins") >= F.col("total_spins") * min_share
    )
