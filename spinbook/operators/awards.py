"""Free-spin awards: each player is paid a multiple of their best session's winnings.

Four definitions of "best session" are in use, and they handle edge cases differently:

==================================  ==========================  =====================  ======================
Rule                                Null bet                    Open session           No free spins
==================================  ==========================  =====================  ======================
:func:`best_runs`                   ends the session            included               returns 0
:func:`find_best_sessions`          is skipped                  included               returns 0
:func:`find_best_closed_sessions`   adds its win                excluded               no row
:func:`best_runs_in_file`           ends the session            included               no row
==================================  ==========================  =====================  ======================

Each returns ``id`` and ``best``, which :func:`compute_awards` or :func:`compute_rounded_awards` converts to an award.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import with_columns, over, select_columns, aggregate_by
from spinbook.functions.money import STANDARD_PAYOUT, Payout
from spinbook.operators.chunked import (
    CHUNKS_PER_TASK,
    Ordering,
    get_max_segment_total,
    collapse_runs,
    assign_balanced_chunks,
    repartition_chunks,
    summarize_chunk_segments,
)
from spinbook.operators.sessions import (
    STEP_ORDER,
    WINNING_FREE_SPIN,
    get_max_win_to_next_paid,
    aggregate_spin_steps,
)


def best_runs(exported_spins: DataFrame) -> DataFrame:
    """Return each player's best run of consecutive free spins, ordered by ``event_time`` (nulls last), ``line_no``.

    ``event_time`` may be any sortable type, including string, so rows are chunked by size rather than time interval.
    """
    spins = select_columns(
        exported_spins.where("id IS NOT NULL"),
        "id",
        "event_time",
        "line_no",
        opens="NOT play_bet <=> 0",
        amount="if(play_bet = 0, coalesce(play_win, 0), NULL)",
    )
    chunked = assign_balanced_chunks(
        spins, "id", F.asc_nulls_last("event_time"), "line_no"
    )
    chunk_summaries = summarize_chunk_segments(chunked, Ordering(("id",), "place"))
    return with_columns(
        get_max_segment_total(chunk_summaries, ["id"]), best="coalesce(best, 0)"
    )


def best_runs_in_file(exported_spins: DataFrame) -> DataFrame:
    """Return each player's best run of free spins on consecutive file lines. Another player's line ends a run."""
    lines = select_columns(
        exported_spins,
        "line_no",
        owner="if(play_bet = 0, id, NULL)",
        win="coalesce(play_win, 0)",
    )
    runs = collapse_runs(
        assign_balanced_chunks(lines, "line_no"),
        Ordering((), "place"),
        starts=lambda window: f"NOT owner <=> lag(owner) {window}",
        measures={"owner": "max(owner)", "win": "sum(win)"},
        keep="owner IS NOT NULL",
        sections=[64 * CHUNKS_PER_TASK],
    )
    return aggregate_by(runs.withColumnRenamed("owner", "id"), ["id"], best="max(win)")


def find_best_sessions(spins: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the highest session total of free-spin wins per ``keys``, where each paid spin starts a session."""
    return get_max_segment_total(
        summarize_session_chunks(
            aggregate_spin_steps(spins.where("play_bet IS NOT NULL"), keys), keys
        ),
        keys,
    )


def summarize_session_chunks(
    steps: DataFrame, keys: Sequence[str] = ("id",), empty_session: str = "0"
) -> DataFrame:
    """Summarize each chunk of steps for :func:`find_best_sessions`. Each summary is independent of other chunks.

    Every non-free step starts a session. ``empty_session`` is the SQL value of a session without free spins.
    """
    # Multiple paid spins in one step imply an empty session between them. Duplicate the step to preserve it.
    exploded = steps.selectExpr(
        "*", "explode(if(kind != 0 AND spins > 1, array(1, 2), array(1))) AS turn"
    )
    flagged_steps = with_columns(
        exploded, opens="NOT kind <=> 0", amount=f"coalesce(free_win, {empty_session})"
    )
    return summarize_chunk_segments(flagged_steps, Ordering(tuple(keys), STEP_ORDER))


def find_best_closed_sessions(spins: DataFrame) -> DataFrame:
    """Return each player's highest total from a winning free spin up to the next paid spin, or null if none follows.

    Winning free spins with a null player id have no next spin and produce a single all-null row.
    """
    null_player_rows = select_columns(
        spins.where(f"id IS NULL AND {WINNING_FREE_SPIN}"), "id", best="NULL"
    )
    return get_max_win_to_next_paid(spins).unionByName(null_player_rows.distinct())


def compute_awards(
    best_sessions: DataFrame, payout: Payout = STANDARD_PAYOUT
) -> DataFrame:
    """Compute awards in chips and unrounded dollars, as doubles."""
    chips = payout.chips(F.col("best"))
    return select_columns(
        best_sessions,
        PlayerId="id",
        ChipsAwarded=chips.cast("double"),
        DollarsAwarded=payout.dollars(chips),
    )


def compute_rounded_awards(
    best_sessions: DataFrame, payout: Payout = STANDARD_PAYOUT
) -> DataFrame:
    """Compute awards in chips and dollars rounded to the cent, as exact decimals."""
    chips = payout.chips(F.col("best"))
    return select_columns(
        best_sessions,
        PlayerId="id",
        ChipsAwarded=chips,
        DollarsAwarded=payout.rounded_dollars(chips),
    )


def compare_session_rules(
    spins: DataFrame, payout: Payout = STANDARD_PAYOUT
) -> DataFrame:
    """Return the players whose best session differs between rules, with the largest difference in chips awarded."""
    steps = repartition_chunks(
        aggregate_spin_steps(spins), spins.count(), "id", "chunk"
    )
    steps_by_rule = steps.selectExpr(
        "*",
        "explode(if(kind IS NULL, array(false), array(false, true))) AS skips_nulls",
    )
    keys = ["id", "skips_nulls"]
    comparison = aggregate_by(
        get_max_segment_total(
            summarize_session_chunks(
                steps_by_rule, keys, empty_session="if(skips_nulls, 0, NULL)"
            ),
            keys,
        ),
        ["id"],
        best_run="coalesce(max(best) FILTER (WHERE NOT skips_nulls), 0)",
        best_skip_nulls="max(best) FILTER (WHERE skips_nulls)",
    ).join(
        select_columns(get_max_win_to_next_paid(spins), "id", best_closed="best"),
        "id",
        "left",
    )
    rule_totals = "best_run, coalesce(best_skip_nulls, 0), coalesce(best_closed, 0)"
    spread = F.expr(f"greatest({rule_totals}) - least({rule_totals})")
    return with_columns(comparison, chips_at_stake=payout.chips(spread)).where(
        spread > 0
    )


def compute_award_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` awards with each player's ``chips_change``. Missing awards on either side default to 0."""
    return select_columns(
        after.join(
            select_columns(before, "PlayerId", chips_before="ChipsAwarded"),
            "PlayerId",
            "full",
        ),
        "PlayerId",
        ChipsAwarded="coalesce(ChipsAwarded, 0)",
        DollarsAwarded="coalesce(DollarsAwarded, 0)",
        chips_change="coalesce(ChipsAwarded, 0) - coalesce(chips_before, 0)",
    )


def rank_daily_leaders(
    sessions: DataFrame, top_n: int = 5, payout: Payout = STANDARD_PAYOUT
) -> DataFrame:
    """Return each day's ``top_n`` players by their best free-spin session started that day. Ties go to the lower id."""
    dated_sessions = with_columns(sessions, play_day="CAST(start_time AS DATE)")
    session_rank = (
        f"row_number() {over(['play_day', 'id'], 'total_win DESC, start_time')}"
    )
    best_sessions = with_columns(dated_sessions, own_rank=session_rank).where(
        "own_rank = 1"
    )
    ranked = with_columns(
        best_sessions, place=f"row_number() {over(['play_day'], 'total_win DESC, id')}"
    )
    return select_columns(
        ranked.where(f"place <= {top_n}"),
        "play_day",
        "place",
        "id",
        "start_time",
        "spins",
        "total_win",
        chips_awarded=payout.chips(F.col("total_win")),
    )


def find_players_without_awards(spins: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the players in either table who have no free spins, with their activity metrics."""
    activity = select_columns(
        spins, "id", "event_time", "play_bet", is_spin="true"
    ).unionByName(
        select_columns(logins, "id", is_spin="false"), allowMissingColumns=True
    )
    players = aggregate_by(
        activity.where("id IS NOT NULL"),
        ["id"],
        spins="count_if(is_spin)",
        last_spin_time="max(event_time)",
        login_rows="count_if(NOT is_spin)",
        free_spins="count_if(play_bet = 0)",
    )
    return players.where("free_spins = 0").drop("free_spins")


def compute_cost_by_cohort(
    spins: DataFrame, logins: DataFrame, payout: Payout = STANDARD_PAYOUT
) -> DataFrame:
    """Compute award cost and revenue per install cohort, using each player's earliest install date."""
    awards = select_columns(
        compute_rounded_awards(find_best_sessions(spins), payout),
        id="PlayerId",
        dollars="DollarsAwarded",
    )
    facts = (
        logins.select("id", "install_date", "revenue")
        .unionByName(
            spins.where("play_bet IS NULL").select("id"), allowMissingColumns=True
        )
        .unionByName(awards, allowMissingColumns=True)
    )
    players = aggregate_by(
        facts.where("id IS NOT NULL"),
        ["id"],
        install_day="CAST(min(install_date) AS DATE)",
        dollars="coalesce(max(dollars), 0)",
        revenue="coalesce(sum(revenue), 0)",
    )
    cohorts = aggregate_by(
        players,
        ["install_day"],
        players="count(*)",
        awarded_players="count_if(dollars > 0)",
        dollars_awarded="sum(dollars)",
        revenue="sum(revenue)",
    )
    return with_columns(
        cohorts,
        cost_share="if(revenue > 0, double(dollars_awarded) / double(revenue), NULL)",
    )
