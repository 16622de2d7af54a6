"""DuckDB SQL equivalents of the queries in :mod:`spinbook.plans.experiments`."""

from spinbook.plans.cohorts_sql import INSTALL_FACTS
from spinbook.plans.spins_sql import AWARDS_IN_CENTS

_METRIC_CTES = """
    metrics AS (SELECT unnest(['spins', 'mean_wager', 'spend']) AS metric),
    all_values AS (
        SELECT player_id, ab_group, preferred_game, unnest(['spins', 'mean_wager', 'spend']) AS metric,
               unnest([spins::DOUBLE, mean_wager, spend]) AS x
        FROM ab_players
    ),
    finite AS (SELECT * FROM all_values WHERE isfinite(x))"""

EXPORT_COLUMN_PROFILE = """
WITH headings AS (
    SELECT unnest(['PlayerId', 'Group', 'PreferredGame', 'Spins', 'MeanWager', 'Spend']) AS column_name,
           unnest([1, 2, 3, 4, 5, 6]) AS position
),
fields AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS place,
           nullif(unnest([player_id::VARCHAR, ab_group, preferred_game, spins::VARCHAR, mean_wager::VARCHAR,
                          spend::VARCHAR]), '') AS field
    FROM ab_players
)
SELECT column_name, position,
       CASE WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'integer'
            WHEN count(field) > 0 AND count(try_cast(field AS DOUBLE)) = count(field) THEN 'float'
            ELSE 'text' END AS kind,
       count(place) AS row_count, count(place) - count(field) AS empty_count
FROM headings LEFT JOIN fields ON place = position GROUP BY 1, 2
"""

PREVIEW = """
SELECT (row_number() OVER (ORDER BY player_id, ab_group, preferred_game, spins, mean_wager, spend))::INT AS position, *
FROM ab_players QUALIFY position <= 5
"""

SUMMARY = """
WITH levels AS (
    SELECT 'group' AS level, * REPLACE (NULL AS preferred_game) FROM ab_players
    UNION ALL SELECT 'group_game', * FROM ab_players WHERE preferred_game IS NOT NULL
)
SELECT level, ab_group, preferred_game, count(*) AS row_count, count(DISTINCT player_id) AS players,
       coalesce(sum(spins), 0)::BIGINT AS spins_sum,
       coalesce(sum(mean_wager) FILTER (NOT isnan(mean_wager)), 0) AS wager_sum,
       coalesce(sum(spend) FILTER (NOT isnan(spend)), 0) AS spend_sum, avg(spins) AS spins_mean,
       avg(mean_wager) FILTER (NOT isnan(mean_wager)) AS wager_mean, avg(spend) FILTER (NOT isnan(spend)) AS spend_mean
FROM levels WHERE ab_group IS NOT NULL GROUP BY 1, 2, 3
"""

METRIC_STATS = f"""
WITH {_METRIC_CTES}
SELECT metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM metrics LEFT JOIN finite USING (metric) GROUP BY metric
"""

ASSIGNMENT_CHECK = """
WITH crossing AS (
    SELECT player_id FROM ab_players WHERE player_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT ab_group) > 1
),
scoped AS (
    SELECT 'group' AS scope, ab_group, player_id, count(*) AS n FROM ab_players GROUP BY ALL
    UNION ALL SELECT 'all', NULL, player_id, count(*) FROM ab_players GROUP BY ALL
    UNION ALL SELECT 'all', NULL, NULL, 0
)
SELECT scope, ab_group, sum(n)::BIGINT AS row_count, sum(if(player_id IS NULL, n, 0))::BIGINT AS null_ids,
       count(player_id) AS players, count(player_id) FILTER (n > 1) AS repeated_players,
       count(crossing.player_id) AS crossover_players, players = row_count AND crossover_players = 0 AS is_clean
FROM scoped LEFT JOIN crossing USING (player_id) GROUP BY scope, ab_group
"""

METRIC_QUALITY = f"""
WITH {_METRIC_CTES}
SELECT ab_group, metric, count(*) AS row_count, count(*) FILTER (x IS NULL OR isnan(x)) AS missing,
       count(*) FILTER (x < 0 OR isinf(x)) AS invalid, count(*) FILTER (x = 0) AS zeros,
       count(*) FILTER (x > 0 AND isfinite(x)) AS positive
FROM all_values GROUP BY ALL
"""

OUTLIERS = f"""
WITH {_METRIC_CTES}
SELECT player_id, ab_group, metric, x AS metric_value, (x - avg(x) OVER w) / nullif(stddev_samp(x) OVER w, 0) AS z_score
FROM finite WINDOW w AS (PARTITION BY metric) QUALIFY abs(z_score) > 3
"""

LIFT = f"""
WITH {_METRIC_CTES},
arms AS (
    SELECT preferred_game, metric, if(ab_group = 'A' AND isfinite(x), x, NULL) AS a,
           if(ab_group = 'B' AND isfinite(x), x, NULL) AS b
    FROM all_values WHERE ab_group IN ('A', 'B')
),
scoped AS (
    SELECT 'game' AS scope, * FROM arms WHERE preferred_game IS NOT NULL
    UNION ALL SELECT 'all', NULL, metric, a, b FROM metrics LEFT JOIN arms USING (metric)
)
SELECT scope, preferred_game, metric, count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
       mean_b - mean_a AS difference, sqrt(var_samp(a) / n_a + var_samp(b) / n_b) AS std_error,
       abs(difference) > 1.96 * std_error AS significant
FROM scoped GROUP BY 1, 2, 3
"""

MIX_ADJUSTED_LIFT = f"""
WITH {_METRIC_CTES},
centred AS (
    SELECT *, x - avg(x) OVER w AS y, (ab_group = 'B')::INT - avg((ab_group = 'B')::INT) OVER w AS t
    FROM finite WHERE ab_group IN ('A', 'B') AND preferred_game IS NOT NULL
    WINDOW w AS (PARTITION BY metric, preferred_game)
),
fitted AS (
    SELECT *, sum(t * y) OVER w / nullif(sum(t * t) OVER w, 0) AS slope FROM centred WINDOW w AS (PARTITION BY metric)
)
SELECT metric, count(x) AS n, avg(x) FILTER (ab_group = 'B') - avg(x) FILTER (ab_group = 'A') AS raw_difference,
       max(slope) AS adjusted_difference,
       sqrt(sum((y - slope * t) ** 2) / nullif(n - count(DISTINCT preferred_game) - 1, 0) / sum(t * t)) AS std_error
FROM metrics LEFT JOIN fitted USING (metric) GROUP BY metric
"""

GAME_MIX = """
WITH used AS (SELECT * FROM ab_players WHERE ab_group IN ('A', 'B') AND preferred_game IS NOT NULL),
cells AS (
    SELECT ab_group, preferred_game, coalesce(n, 0) AS observed, observed / in_group AS share,
           in_group * in_game / in_all AS expected, (observed - expected) / sqrt(expected) AS residual
    FROM (SELECT preferred_game, count(*) AS in_game, unnest(['A', 'B']) AS ab_group FROM used GROUP BY preferred_game)
    JOIN (SELECT ab_group, count(*) AS in_group, sum(count(*)) OVER () AS in_all FROM used GROUP BY ab_group)
        USING (ab_group)
    LEFT JOIN (SELECT ab_group, preferred_game, count(*) AS n FROM used GROUP BY ALL) USING (ab_group, preferred_game)
)
SELECT *, sum(residual * residual) OVER () AS chi_square FROM cells
"""

PLAYER_OUTCOMES = f"""
WITH assigned AS (
    SELECT player_id AS id, min(ab_group) AS ab_group FROM ab_players WHERE player_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT ab_players.ab_group) = 1
),
first_installs AS (SELECT * FROM ({INSTALL_FACTS}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY install_day) = 1)
SELECT ab_group, count(*) AS players, count(install_day) AS installed, count(*) FILTER (day3_logins > 0) AS retained,
       100::DOUBLE * retained / nullif(installed, 0) AS retention_d3,
       coalesce(sum(spent_by_d7), 0)::DOUBLE / nullif(installed, 0) AS arpi_d7,
       coalesce(sum(ChipsAwarded), 0) AS chips_awarded
FROM assigned LEFT JOIN first_installs USING (id) LEFT JOIN ({AWARDS_IN_CENTS}) ON PlayerId = id GROUP BY ab_group
"""
