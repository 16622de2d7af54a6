"""Descriptive statistics and group comparisons for A/B experiments.

The input has one row per player: ``player_id``, ``ab_group``, ``preferred_game`` and the metrics. Labels are
matched exactly and rows are not deduplicated; use :func:`check_assignments` and :func:`profile_metric_quality` to
validate the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.frames import (
    UNBOUNDED_FRAME,
    with_columns,
    over,
    scalar_aggregate,
    select_columns,
    aggregate_by,
)
from spinbook.functions.numbers import is_finite
from spinbook.operators import awards, cohorts
from spinbook.operators.quantiles import exact_quantiles

METRICS = ("spins", "mean_wager", "spend")
CONTROL, TREATMENT = "A", "B"
# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96

_ARM_FILTERS = {"a": f"ab_group = '{CONTROL}'", "b": f"ab_group = '{TREATMENT}'"}


def filter_experiment_arms(players: DataFrame) -> DataFrame:
    return players.where(F.col("ab_group").isin(CONTROL, TREATMENT))


def unpivot_metrics(players: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot to one row per input row and ``metric``, with ``value`` cast to double."""
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    return players.selectExpr(
        "*", f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    )


def unpivot_finite_metrics(
    players: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    return unpivot_metrics(players, metrics).where(is_finite(F.col("value")))


def preview_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns so the result is independent of storage order."""
    sort_cols = [F.asc_nulls_last(name) for name in df.columns]
    window = over([], ", ".join(f"`{name}` NULLS LAST" for name in df.columns))
    return (
        df.orderBy(*sort_cols)
        .limit(num_rows)
        .selectExpr(f"row_number() {window} AS position", "*")
    )


def summarize_groups(players: DataFrame) -> DataFrame:
    """Compute row counts, player counts, sums and means by group and by (group, game). NaN is treated as missing."""
    metric_exprs = {
        "spins": "spins",
        "wager": "nanvl(mean_wager, NULL)",
        "spend": "nanvl(spend, NULL)",
    }
    aggregates = [
        "if(grouping(preferred_game) = 1, 'group', 'group_game') AS level",
        "count(*) AS row_count",
        "count(DISTINCT player_id) AS players",
        *(
            f"coalesce(sum({expr}), 0) AS {name}_sum"
            for name, expr in metric_exprs.items()
        ),
        *(f"avg({expr}) AS {name}_mean" for name, expr in metric_exprs.items()),
    ]
    group_cols = ["ab_group", "preferred_game"]
    grouped = players.where("ab_group IS NOT NULL").groupingSets(
        [group_cols[:1], group_cols], *group_cols
    )
    totals = grouped.agg(*map(F.expr, aggregates)).where(
        "level = 'group' OR preferred_game IS NOT NULL"
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def describe_metrics(players: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each metric's finite values."""
    quartiles = exact_quantiles(
        unpivot_finite_metrics(players, metrics),
        "metric",
        {"q25": 0.25, "q50": 0.5, "q75": 0.75},
    )
    stats = _compute_moments(players, metrics).join(quartiles, "metric", "left")
    return stats.select(
        "metric", "n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value"
    )


def find_outliers(
    players: DataFrame, metrics: Sequence[str] = METRICS, z_threshold: float = 3
) -> DataFrame:
    """Return values more than ``z_threshold`` standard deviations from their metric's mean."""
    nonconstant_metrics = _compute_moments(players, metrics).where(
        "min_value < max_value"
    )
    stats_by_metric = scalar_aggregate(
        nonconstant_metrics,
        "map_from_entries(collect_list(struct(metric, struct(mean, std))))",
    )
    values_with_stats = with_columns(
        unpivot_finite_metrics(players, metrics),
        scale=F.try_element_at(stats_by_metric, "metric"),
    )
    z_score = "try_divide(value - scale.mean, scale.std)"
    scored = select_columns(
        values_with_stats,
        "player_id",
        "ab_group",
        "metric",
        metric_value="value",
        z_score=z_score,
    )
    return scored.where(F.abs("z_score") > z_threshold)


def profile_metric_quality(
    players: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Count missing (null or NaN), invalid (negative or infinite), zero and positive values per group and metric."""
    return aggregate_by(
        unpivot_metrics(players, metrics),
        ["ab_group", "metric"],
        row_count="count(*)",
        missing="count_if(value IS NULL OR isnan(value))",
        invalid="count_if(value < 0 OR value = double('inf'))",
        zeros="count_if(value = 0)",
        positive="count_if(value > 0 AND value < double('inf'))",
    )


def check_assignments(players: DataFrame) -> DataFrame:
    """Check for null ids, duplicate players and players assigned to multiple groups, overall and per group."""
    assignments = aggregate_by(players, ["player_id", "ab_group"], copies="count(*)")
    player_window = over(["player_id"], "ab_group", UNBOUNDED_FRAME)
    assignments = with_columns(
        assignments,
        crosses=f"player_id IS NOT NULL AND count(ab_group) {player_window} > 1",
        all_copies=f"sum(copies) {player_window}",
        is_first=f"row_number() {over(['player_id'], 'ab_group')} = 1",
    )
    count_exprs = {
        "row_count": "coalesce(sum(copies), 0)",
        "null_ids": "coalesce(sum(copies) FILTER (WHERE player_id IS NULL), 0)",
        "players": "count(player_id)",
        "repeated_players": "count(player_id) FILTER (WHERE copies > 1)",
        "crossover_players": "count_if(crosses)",
    }
    distinct_players = with_columns(assignments.where("is_first"), copies="all_copies")
    overall = aggregate_by(
        distinct_players, [], scope="'all'", ab_group="string(NULL)", **count_exprs
    )
    summary = overall.unionByName(
        aggregate_by(assignments, ["ab_group"], scope="'group'", **count_exprs)
    )
    return with_columns(
        summary, is_clean="players = row_count AND crossover_players = 0"
    )


def compute_lift(players: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Compute each metric's lift (treatment minus control) and unpooled standard error, overall and per game."""
    assigned = filter_experiment_arms(players)
    overall = with_columns(
        _compute_arm_moments(assigned, [], metrics),
        scope="'all'",
        preferred_game="string(NULL)",
    )
    per_game = _compute_arm_moments(
        assigned.where("preferred_game IS NOT NULL"), ["preferred_game"], metrics
    )
    lift = select_columns(
        overall.unionByName(with_columns(per_game, scope="'game'")),
        "scope",
        "preferred_game",
        "metric",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        difference="mean_b - mean_a",
        std_error="sqrt(variance_a / nullif(n_a, 0) + variance_b / nullif(n_b, 0))",
    )
    return with_columns(lift, significant=f"abs(difference) > {CRITICAL_Z} * std_error")


def compute_mix_adjusted_lift(
    players: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Estimate the treatment effect by OLS with game fixed effects, and report it alongside the raw difference.

    The estimate has a closed form: the mean of the per-game differences, weighted by n_a n_b / (n_a + n_b). A
    single aggregation therefore gives the coefficient and its standard error for any number of games.
    """
    game_stats = with_columns(
        _compute_arm_moments(
            filter_experiment_arms(players).where("preferred_game IS NOT NULL"),
            ["preferred_game"],
            metrics,
        ),
        weight="try_divide(double(n_a) * n_b, n_a + n_b)",
        gap="mean_b - mean_a",
    )
    fit = aggregate_by(
        game_stats,
        ["metric"],
        n="sum(n_a + n_b)",
        freedom="sum(n_a + n_b) - count_if(n_a + n_b > 0) - 1",
        raw_difference="try_divide(sum(n_b * mean_b), sum(n_b)) - try_divide(sum(n_a * mean_a), sum(n_a))",
        adjusted_difference="try_divide(sum(weight * gap), sum(weight))",
        weight="sum(weight)",
        gap_squares="sum(weight * gap * gap)",
        within_squares="sum(coalesce(variance_a * (n_a - 1), 0) + coalesce(variance_b * (n_b - 1), 0))",
    )
    residual_sum_squares = "within_squares + greatest(gap_squares - weight * pow(adjusted_difference, 2), 0)"
    return select_columns(
        fill_missing_metrics(fit, metrics).fillna(0, "n"),
        "metric",
        "n",
        "raw_difference",
        "adjusted_difference",
        std_error=f"if(weight > 0 AND freedom > 0, sqrt(({residual_sum_squares}) / freedom / weight), NULL)",
    )


def compute_game_mix(players: DataFrame) -> DataFrame:
    """Build the group by preferred game contingency table, with Pearson residuals and a chi-square independence test."""
    assigned = filter_experiment_arms(players).where("preferred_game IS NOT NULL")
    game_counts = aggregate_by(
        assigned,
        ["preferred_game"],
        **{arm: f"count_if({predicate})" for arm, predicate in _ARM_FILTERS.items()},
    )
    cells = with_columns(
        game_counts,
        total=scalar_aggregate(game_counts, "named_struct('a', sum(a), 'b', sum(b))"),
    ).selectExpr(
        "*",
        f"stack(2, '{CONTROL}', a, total.a, '{TREATMENT}', b, total.b) AS (ab_group, observed, in_group)",
    )
    cells = select_columns(
        cells.where("in_group > 0"),
        "ab_group",
        "preferred_game",
        "observed",
        share="observed / in_group",
        expected="double(in_group) * (a + b) / (total.a + total.b)",
    )
    cells = with_columns(cells, residual="(observed - expected) / sqrt(expected)")
    return with_columns(
        cells, chi_square=scalar_aggregate(cells, "sum(residual * residual)")
    )


def compute_player_outcomes(
    players: DataFrame, logins: DataFrame, spins: DataFrame
) -> DataFrame:
    """Compute day-3 retention, day-7 revenue per install and chips awarded for each group.

    Players assigned to multiple groups are excluded, and only each player's first install is used.
    """
    assignments = aggregate_by(
        select_columns(players, "ab_group", id="player_id").dropna(),
        ["id"],
        ab_group="min(ab_group)",
        other="max(ab_group)",
    )
    first_installs = aggregate_by(
        cohorts.compute_install_outcomes(cohorts.build_player_activity(logins)),
        ["id"],
        return_logins="min_by(return_logins, install_day)",
        spent="min_by(spent, install_day)",
    )
    chips = select_columns(
        awards.compute_rounded_awards(awards.find_best_sessions(spins)),
        id="PlayerId",
        chips="ChipsAwarded",
    )
    return aggregate_by(
        assignments.where("ab_group = other")
        .join(first_installs, "id", "left")
        .join(chips, "id", "left"),
        ["ab_group"],
        players="count(*)",
        installed="count(return_logins)",
        retained="count_if(return_logins > 0)",
        retention_d3="try_divide(100D * count_if(return_logins > 0), count(return_logins))",
        arpi_d7="try_divide(double(coalesce(sum(spent), 0)), count(return_logins))",
        chips_awarded="coalesce(sum(chips), 0)",
    )


def fill_missing_metrics(results: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each metric missing from ``results``."""
    metric_names = results.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(metrics))).alias("metric")
    )
    return metric_names.join(results, "metric", "left")


def _compute_moments(players: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return _aggregate_per_metric(
        players,
        [],
        metrics,
        n="count({})",
        mean="avg({})",
        std="stddev({})",
        min_value="min({})",
        max_value="max({})",
    )


def _compute_arm_moments(
    players: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    aggregates = {
        f"{name}_{arm}": f"{agg_func}({{}}) FILTER (WHERE {predicate})"
        for name, agg_func in (
            ("n", "count"),
            ("mean", "avg"),
            ("variance", "var_samp"),
        )
        for arm, predicate in _ARM_FILTERS.items()
    }
    return _aggregate_per_metric(players, keys, metrics, **aggregates)


def _aggregate_per_metric(
    players: DataFrame, keys: Sequence[str], metrics: Sequence[str], **templates: str
) -> DataFrame:
    """Aggregate finite values in one pass, returning a row per key and metric even if it has no finite values."""
    finite_values = with_columns(
        players,
        **{
            m: f"if(abs(double({m})) < double('inf'), double({m}), NULL)"
            for m in metrics
        },
    )
    struct_exprs = (
        f"struct('{metric}' AS metric, "
        + ", ".join(
            f"{template.format(metric)} AS {name}"
            for name, template in templates.items()
        )
        + ")"
        for metric in metrics
    )
    return aggregate_by(
        finite_values, keys, metrics=f"array({', '.join(struct_exprs)})"
    ).select(*keys, F.inline("metrics"))
