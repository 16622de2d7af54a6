"""DuckDB SQL equivalents of the queries in :mod:`spinbook.plans.spins`, using per-player windows and range joins."""


def best_sessions_sql(spins_table: str, group_keys: str = "id") -> str:
    return f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (play_bet <> 0) OVER (
            PARTITION BY {group_keys} ORDER BY event_time, play_bet DESC ROWS UNBOUNDED PRECEDING) AS session
        FROM {spins_table} WHERE id IS NOT NULL AND play_bet IS NOT NULL
    ),
    sessions AS (
        SELECT {group_keys}, coalesce(sum(play_win) FILTER (play_bet = 0), 0) AS worth FROM numbered GROUP BY {group_keys}, session
    )
    SELECT {group_keys}, max(worth) AS best FROM sessions GROUP BY ALL
    """


def awards_in_cents_sql(spins_table: str) -> str:
    return f"""
    SELECT id AS PlayerId, 3 * best AS ChipsAwarded,
           ((sign(best) * ((floor(abs(3 * best))::HUGEINT + 50000) // 100000))::DECIMAL(30,0) * 0.01)::DECIMAL(38,2)
               AS DollarsAwarded
    FROM ({best_sessions_sql(spins_table)})
    """


SPIN_EXPORT = r"""
WITH fields AS (
    SELECT line_no, string_split(raw_line, ',') AS f FROM spin_csv WHERE trim(raw_line, ' ') <> ''
),
typed AS (
    SELECT line_no, f, if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id,
           if(regexp_full_match(f[3], '-?[0-9]+'), try_cast(f[3] AS BIGINT), NULL) AS bet,
           if(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[4] AS DECIMAL(20,5)), NULL) AS win
    FROM fields
),
checked AS (
    SELECT *, CASE WHEN len(f) <> 4 THEN 'field_count'
                   WHEN f[1] <> '' AND id IS NULL OR f[3] <> '' AND bet IS NULL OR f[4] <> '' AND win IS NULL
                   THEN 'bad_number' END AS error
    FROM typed
)
SELECT line_no, if(error IS NULL, id, NULL) AS id, if(error IS NULL, nullif(f[2], ''), NULL) AS event_time,
       if(error IS NULL, bet, NULL) AS play_bet, if(error IS NULL, win, NULL) AS play_win, error
FROM checked
"""

AWARDS_BY_RUNS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (play_bet IS DISTINCT FROM 0) OVER (
        PARTITION BY id ORDER BY event_time NULLS LAST, line_no) AS run
    FROM ({SPIN_EXPORT}) WHERE id IS NOT NULL
),
runs AS (SELECT id, sum(coalesce(play_win, 0)) FILTER (play_bet = 0) AS total FROM numbered GROUP BY id, run)
SELECT id AS PlayerId, (3 * coalesce(max(total), 0))::DOUBLE AS ChipsAwarded, ChipsAwarded / 10000000 AS DollarsAwarded
FROM runs GROUP BY id
"""

AWARDS_IN_FILE_ORDER = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY line_no)
              - row_number() OVER (PARTITION BY id, play_bet ORDER BY line_no) AS run
    FROM ({SPIN_EXPORT}) WHERE error IS NULL
),
runs AS (
    SELECT id, sum(coalesce(play_win, 0)) AS total FROM numbered WHERE id IS NOT NULL AND play_bet = 0 GROUP BY id, run
)
SELECT id AS PlayerId, (3 * max(total))::DOUBLE AS ChipsAwarded, ChipsAwarded / 10000000 AS DollarsAwarded
FROM runs GROUP BY id
"""

AWARDS_IN_CENTS = awards_in_cents_sql("spin_events")

NEXT_PAID_SPIN = """
WITH anchors AS (SELECT id, event_time, play_win FROM spin_events WHERE play_bet = 0 AND play_win <> 0),
ends AS (
    SELECT a.id, a.event_time, min(p.event_time) AS next_paid_time
    FROM anchors a JOIN spin_events p ON p.id = a.id AND p.event_time > a.event_time AND p.play_bet > 0 GROUP BY ALL
),
spans AS (
    SELECT e.id, e.event_time, next_paid_time, count(*) AS spins, sum(s.play_win) AS total_win
    FROM ends e JOIN spin_events s ON s.id = e.id AND s.event_time >= e.event_time AND s.event_time < next_paid_time
    GROUP BY ALL
)
SELECT * FROM anchors LEFT JOIN spans USING (id, event_time)
"""

BEST_CLOSED_SESSIONS = (
    f"SELECT id, max(total_win) AS max_total_win FROM ({NEXT_PAID_SPIN}) GROUP BY id"
)

FREE_SPIN_SESSIONS = """
WITH placed AS (
    SELECT *, lag(play_bet) OVER w AS previous_bet, lead(id) OVER w IS NULL AS is_last,
           count(*) FILTER (play_bet IS DISTINCT FROM 0) OVER (w ROWS UNBOUNDED PRECEDING) AS run
    FROM spin_events WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY event_time, play_bet DESC NULLS LAST)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY run) AS session_no, min(event_time) AS start_time,
       max(event_time) AS end_time, count(*) AS spins, coalesce(sum(play_win), 0) AS total_win,
       max(nullif(previous_bet, 0)) AS trigger_bet, bool_or(is_last) AS is_open
FROM placed WHERE play_bet = 0 GROUP BY id, run
"""

RULE_DISAGREEMENTS = f"""
WITH bests AS (
    SELECT id, coalesce(r.best, 0) AS best_run, s.best AS best_skip_nulls, max_total_win AS best_closed,
           [best_run, coalesce(best_skip_nulls, 0), coalesce(best_closed, 0)] AS worths
    FROM (SELECT DISTINCT id FROM spin_events WHERE id IS NOT NULL)
    LEFT JOIN (SELECT id, max(total_win) AS best FROM ({FREE_SPIN_SESSIONS}) GROUP BY id) r USING (id)
    LEFT JOIN ({best_sessions_sql("spin_events")}) s USING (id)
    LEFT JOIN ({BEST_CLOSED_SESSIONS}) USING (id)
)
SELECT * EXCLUDE worths, 3 * (list_max(worths) - list_min(worths)) AS chips_at_stake FROM bests WHERE chips_at_stake > 0
"""

MERGED_BEST_WINS = f"""
SELECT id, max(best) AS play_win, max(best) FILTER (datafile_date < '20240201') AS previous_win,
       CASE WHEN previous_win IS NULL THEN 'inserted' WHEN play_win > previous_win THEN 'raised'
            ELSE 'kept' END AS action
FROM ({best_sessions_sql("spin_events", "id, datafile_date")}) GROUP BY id
"""

AWARD_COST_BY_COHORT = f"""
WITH logins AS (SELECT id, min(install_date)::DATE AS install_day, sum(revenue) AS spent FROM player_logins GROUP BY id)
SELECT install_day, count(*) AS players, count(*) FILTER (DollarsAwarded > 0) AS awarded_players,
       coalesce(sum(DollarsAwarded), 0) AS dollars_awarded, coalesce(sum(spent), 0) AS revenue,
       if(revenue > 0, dollars_awarded::DOUBLE / revenue::DOUBLE, NULL) AS cost_share
FROM (SELECT id FROM player_logins UNION SELECT id FROM spin_events)
LEFT JOIN logins USING (id) LEFT JOIN ({AWARDS_IN_CENTS}) ON PlayerId = id
WHERE id IS NOT NULL GROUP BY install_day
"""

PLAYERS_WITHOUT_FREE_SPINS = """
SELECT id, (SELECT count(*) FROM spin_events s WHERE s.id = p.id) AS spins,
       (SELECT max(event_time) FROM spin_events s WHERE s.id = p.id) AS last_spin_time,
       (SELECT count(*) FROM player_logins l WHERE l.id = p.id) AS login_rows
FROM (SELECT id FROM player_logins UNION SELECT id FROM spin_events
      EXCEPT SELECT id FROM spin_events WHERE play_bet = 0) p
WHERE id IS NOT NULL
"""

_SPIN_WINDOW = (
    "PARTITION BY id ORDER BY event_time, play_bet DESC NULLS LAST, play_win NULLS LAST"
)

SPIN_RUN_LABELS = f"""
WITH placed AS (
    SELECT id, row_number() OVER w AS position, event_time, play_bet, play_win,
           coalesce(play_bet <> lag(play_bet) OVER w, true) AS starts_run
    FROM spin_events WHERE id IS NOT NULL WINDOW w AS ({_SPIN_WINDOW})
)
SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY id ORDER BY position) AS run_no FROM placed
"""

RUNNING_FREE_WIN = f"""
WITH placed AS (
    SELECT id, row_number() OVER ({_SPIN_WINDOW}) AS position, event_time, play_bet, play_win
    FROM spin_events WHERE id IS NOT NULL AND play_bet IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (play_bet <> 0) OVER (PARTITION BY id ORDER BY position) AS paid FROM placed)
SELECT * EXCLUDE paid,
       coalesce(sum(play_win) FILTER (play_bet = 0) OVER (PARTITION BY id, paid ORDER BY position), 0) AS running_win
FROM numbered
"""

TOP_FREE_SESSIONS = f"""
WITH richest AS (
    SELECT *, start_time::DATE AS play_day FROM ({FREE_SPIN_SESSIONS})
    QUALIFY row_number() OVER (PARTITION BY play_day, id ORDER BY total_win DESC, session_no) = 1
)
SELECT play_day, (row_number() OVER (PARTITION BY play_day ORDER BY total_win DESC, id))::INT AS place,
       id, start_time, spins, total_win, 3 * total_win AS chips_awarded
FROM richest QUALIFY place <= 5
"""

PAYOUT_BY_DEVICE = """
SELECT event_time::DATE AS play_day, device_platform, device_id_type_os, count(*) AS spins,
       count(*) FILTER (play_bet = 0) AS free_spins, count(DISTINCT id) AS players,
       coalesce(sum(play_bet), 0)::DECIMAL(38,5) AS total_bet, coalesce(sum(play_win), 0) AS total_win,
       coalesce(sum(play_win) FILTER (play_bet = 0), 0) AS free_win,
       if(total_bet > 0, total_win::DOUBLE / total_bet::DOUBLE, NULL) AS payout_ratio
FROM spin_events GROUP BY 1, 2, 3
"""

HEAVY_SPINNERS = """
WITH counts AS (
    SELECT kind, identifier, count(*) AS estimated_spins
    FROM (SELECT 'player' AS kind, id::VARCHAR AS identifier FROM spin_events
          UNION ALL SELECT 'device', device_id FROM spin_events)
    WHERE identifier <> '' GROUP BY ALL
)
SELECT *, (sum(estimated_spins) OVER (PARTITION BY kind))::BIGINT AS total_spins
FROM counts QUALIFY estimated_spins >= 0.0015 * total_spins
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE held AS (
    SELECT id, 'device ' || device_id AS value FROM spin_events WHERE device_id <> ''
    UNION SELECT id, 'social ' || altid_socid FROM spin_events WHERE altid_socid <> ''
),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM held x JOIN held y USING (value) WHERE x.id <> y.id),
reach(id, origin) AS (
    SELECT DISTINCT id, id FROM spin_events WHERE id IS NOT NULL
    UNION SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
),
labelled AS (SELECT id, min(origin) AS cluster_id FROM reach GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
"""

PLAY_SESSIONS = """
WITH paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM spin_events WHERE id IS NOT NULL
),
numbered AS (SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY event_time) AS sitting_no FROM paused)
SELECT id, sitting_no, min(event_time) AS start_time, max(event_time) AS end_time,
       epoch_us(end_time) - epoch_us(start_time) AS duration_us, count(*) AS spins,
       count(*) FILTER (play_bet = 0) AS free_spins, coalesce(sum(play_bet), 0)::DECIMAL(38,5) AS total_bet,
       coalesce(sum(play_win), 0) AS total_win
FROM numbered GROUP BY id, sitting_no
"""

PLAYER_DAYS = """
WITH facts AS (
    SELECT id, login_date::DATE AS activity_day, revenue, false AS is_spin FROM player_logins
    UNION ALL BY NAME SELECT id, event_time::DATE AS activity_day, play_bet, play_win, true AS is_spin FROM spin_events
)
SELECT id, activity_day, count(*) FILTER (NOT is_spin) AS logins, coalesce(sum(revenue), 0) AS revenue,
       count(*) FILTER (is_spin) AS spins, count(*) FILTER (play_bet = 0) AS free_spins,
       coalesce(sum(play_bet), 0)::DECIMAL(38,5) AS total_bet, coalesce(sum(play_win), 0) AS total_win,
       (SELECT coalesce(sum(revenue), 0) FROM player_logins l WHERE l.id = f.id AND login_date::DATE <= activity_day)
           AS revenue_to_date
FROM facts f WHERE id IS NOT NULL AND activity_day IS NOT NULL GROUP BY id, activity_day
"""
