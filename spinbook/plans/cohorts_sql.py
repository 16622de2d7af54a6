"""DuckDB reference queries for :mod:`spinbook.plans.cohorts`, using plain self-joins."""


def row_weighted_report_sql(logins: str) -> str:
    return f"""
    WITH l AS (SELECT id, login_date::DATE AS day, install_date::DATE AS d, revenue FROM {logins}),
    weighed AS (
        SELECT d, (SELECT count(*) FROM l m WHERE m.id = l.id AND m.day = l.d + 3) AS k,
               (SELECT coalesce(sum(revenue), 0) FROM l m WHERE m.id = l.id AND m.day BETWEEN l.d AND l.d + 7) AS s
        FROM l
    ),
    totals AS (SELECT d, sum(k) AS k, sum(greatest(k, 1)) AS w, sum(greatest(k, 1) * s) AS s FROM weighed GROUP BY d)
    SELECT d AS install_date, ((20000 * k + w) // (2 * w) / 100)::DECIMAL(5,2) AS retention_D3, s::DOUBLE / w AS ARPI_D7
    FROM totals ORDER BY d
    """


_LOGIN_CTES = """
    logins AS (
        SELECT id, login_date::DATE AS day, install_date::DATE AS install_day, revenue
        FROM player_logins WHERE id IS NOT NULL
    ),
    installs AS (
        SELECT id, install_day, count(*) AS login_rows FROM logins WHERE install_day IS NOT NULL GROUP BY ALL
    )"""

ROW_WEIGHTED_REPORT = row_weighted_report_sql("player_logins")

INSTALL_FACTS = f"""
WITH {_LOGIN_CTES}
SELECT i.id, i.install_day, login_rows, count(*) FILTER (day = i.install_day + 3) AS day3_logins,
       sum(revenue) FILTER (day BETWEEN i.install_day AND i.install_day + 7) AS spent_by_d7
FROM installs i JOIN logins USING (id) GROUP BY ALL
"""

INSTALL_WEIGHTED_REPORT = f"""
WITH totals AS (
    SELECT install_day, count(*) AS installs, count(*) FILTER (day3_logins > 0) AS retained,
           coalesce(sum(spent_by_d7), 0) AS revenue_d7
    FROM ({INSTALL_FACTS}) GROUP BY ALL
)
SELECT install_day, installs, retained,
       ((20000 * retained + installs) // (2 * installs) / 100)::DECIMAL(5,2) AS retention_d3,
       revenue_d7, revenue_d7::DOUBLE / installs AS arpi_d7
FROM totals
"""

COHORT_CURVES = f"""
WITH {_LOGIN_CTES},
ages AS (SELECT id, install_day, unnest(range(31))::INT AS age FROM installs),
totals AS (
    SELECT a.install_day, age, count(DISTINCT a.id) AS installs,
           count(DISTINCT a.id) FILTER (day = a.install_day + age) AS active, coalesce(sum(revenue), 0) AS revenue
    FROM ages a LEFT JOIN logins l ON l.id = a.id AND day BETWEEN a.install_day AND a.install_day + age
    WHERE a.install_day + age <= (SELECT max(login_date)::DATE FROM player_logins) GROUP BY ALL
)
SELECT install_day, age, installs, active, 100::DOUBLE * active / installs AS retention,
       revenue AS revenue_to_date, revenue::DOUBLE / installs AS arpi
FROM totals
"""

DAILY_ACTIVITY = f"""
WITH {_LOGIN_CTES},
players AS (
    SELECT id, day, coalesce(sum(revenue), 0) AS spent, bool_or(day = install_day) AS is_new
    FROM logins WHERE day IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT day AS login_day, count(*) AS active_players, count(*) FILTER (is_new) AS new_players,
           count(*) FILTER (spent > 0) AS payers, sum(spent) AS revenue
    FROM players GROUP BY day
)
SELECT *, revenue::DOUBLE / active_players AS revenue_per_active,
       (SELECT count(DISTINCT id) FROM players WHERE day BETWEEN login_day - 6 AND login_day) AS active_7d
FROM days
"""

LOGIN_STREAKS = f"""
WITH {_LOGIN_CTES},
days AS (SELECT id, day, coalesce(sum(revenue), 0) AS spent FROM logins WHERE day IS NOT NULL GROUP BY ALL),
spaced AS (
    SELECT *, day - lag(day) OVER w AS since, lead(day) OVER w - day AS ahead
    FROM days WINDOW w AS (PARTITION BY id ORDER BY day)
),
numbered AS (SELECT *, count(*) FILTER (since > 1) OVER (PARTITION BY id ORDER BY day) AS streak FROM spaced)
SELECT id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, sum(spent) AS revenue,
       (max(ahead) FILTER (ahead > 1) - 1)::INT AS days_away
FROM numbered GROUP BY id, streak
"""

EXACT_ACTIVE_PLAYERS = """
WITH seen AS (
    SELECT * FROM (SELECT id, login_date::DATE AS day FROM player_logins
                   UNION SELECT id, event_time::DATE FROM spin_events)
    WHERE id IS NOT NULL AND day IS NOT NULL
)
SELECT activity_day, count(DISTINCT id) FILTER (day = activity_day) AS active_1d,
       count(DISTINCT id) FILTER (day > activity_day - 7) AS active_7d, count(DISTINCT id) AS active_30d
FROM (SELECT DISTINCT day AS activity_day FROM seen) JOIN seen ON day BETWEEN activity_day - 29 AND activity_day
GROUP BY ALL
"""
