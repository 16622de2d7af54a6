"""DuckDB SQL equivalents of the :mod:`spinbook.plans.streams` queries that have no batch counterpart."""

from spinbook.plans.books_sql import BOOK_CTES, QUOTES, quotes_sql
from spinbook.plans.loading_sql import SPIN_RECORDS

_FEED_FIRST_HALF = "(FROM l3_feed WHERE 2 * arrival_no <= (SELECT min(arrival_no) + max(arrival_no) FROM l3_feed))"

QUOTES_BY_RUN = f"""
SELECT q.*, if(early.time IS NULL, 2, 1) AS run_no
FROM ({QUOTES}) q LEFT JOIN ({quotes_sql(_FEED_FIRST_HALF)}) early USING (book_id, seq_num)
"""

RELEASED_EVENTS = f"""
WITH {BOOK_CTES}
SELECT book_id, seq_num, arrival_no, max(arrival_no) OVER (PARTITION BY book_id ORDER BY seq_num) AS released_by
FROM firsts WHERE is_released
"""

FEED_STATUS = f"""
WITH {BOOK_CTES},
counts AS (
    SELECT book_id, start_seq, (SELECT count(*) FROM l3_feed f WHERE f.book_id = b.book_id) AS arrived,
           (SELECT count(*) FROM firsts f WHERE f.book_id = b.book_id AND is_released) AS released,
           (SELECT count(*) FROM firsts f WHERE f.book_id = b.book_id AND NOT is_released) AS waiting
    FROM books b
)
SELECT book_id, start_seq + released AS next_seq, released, waiting, arrived - released - waiting AS rejected,
       CASE WHEN arrived = 0 THEN 'silent' WHEN waiting > 0 THEN 'stalled' ELSE 'drained' END AS status
FROM counts
"""

RESTING_ORDERS = f"""
WITH {BOOK_CTES}
SELECT book_id, side, order_id, new_price AS price, new_qty AS qty, seq_num AS last_seq FROM states
QUALIFY row_number() OVER (PARTITION BY book_id, side, order_id ORDER BY seq_num DESC) = 1 AND new_qty <> 0
"""

TRADE_BARS = f"""
WITH {BOOK_CTES}
SELECT book_id, date_trunc('minute', event_time) AS bar_start, count(*) AS trades, sum(qty)::BIGINT AS volume,
       arg_min(price, seq_num) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, seq_num) AS close_price, sum(price * qty) / sum(qty) AS vwap
FROM copies WHERE copy = 1 AND valid AND op = 'TRADE' AND qty > 0 GROUP BY ALL
"""

INGESTED_SPIN_DAYS = f"""
SELECT datafile_date, count(*) - count(error) AS loaded_rows, count(error) AS quarantined,
       count(DISTINCT id) AS players, coalesce(sum(play_win), 0) AS total_win, max(event_time) AS last_event_time
FROM ({SPIN_RECORDS}) WHERE datafile_date IS NOT NULL GROUP BY ALL
"""
