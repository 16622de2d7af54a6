"""DuckDB reference queries for :mod:`spinbook.plans.books`, using whole-book windows and range joins."""

from spinbook.sources.tables import FEED_COLUMNS

_MAX_BIGINT = 2**63 - 1


def events_sql(feed: str) -> str:
    return rf"""
    SELECT arrival_no, book_id, seq_num,
           CASE WHEN add_order_id <> '' THEN 'ADD' WHEN update_order_id <> '' THEN 'UPDATE'
                WHEN delete_order_id <> '' THEN 'DELETE' ELSE 'TRADE' END AS op,
           concat(add_order_id, update_order_id, delete_order_id, trade_order_id) AS order_id,
           concat(add_side, update_side, delete_side, trade_side) AS side,
           coalesce(add_price, 0) + coalesce(update_price, 0) + coalesce(trade_price, 0) AS price,
           coalesce(add_qty, 0) + coalesce(update_qty, 0) + coalesce(trade_qty, 0) AS qty,
           if(regexp_full_match(feed_time, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{1,6}} UTC'),
              try_cast(feed_time[:-5] AS TIMESTAMP), NULL) AS event_time,
           side IN ('BUY', 'SELL') AND event_time IS NOT NULL AND isfinite(price) AS valid
    FROM {feed}
    """


def book_ctes_sql(feed: str, dedup_order: str = "ASC") -> str:
    """Return the common table expressions that derive ``states``, ``levels`` and ``quotes`` from a feed."""
    return f"""
    copies AS (
        SELECT e.*, start_seq,
               row_number() OVER (PARTITION BY book_id, seq_num ORDER BY arrival_no {dedup_order}) AS copy
        FROM ({events_sql(feed)}) e LEFT JOIN books USING (book_id)
    ),
    firsts AS (
        SELECT *, seq_num - start_seq + 1 = row_number() OVER (PARTITION BY book_id ORDER BY seq_num) AS is_released
        FROM copies WHERE copy = 1 AND seq_num >= start_seq
    ),
    anchored AS (
        SELECT *, max(seq_num) FILTER (op <> 'TRADE') OVER (
            PARTITION BY book_id, side, order_id ORDER BY seq_num) AS set_at
        FROM firsts WHERE is_released AND valid
    ),
    applied AS (
        SELECT *, if(op = 'DELETE', NULL, price) AS new_price,
               if(op = 'DELETE', NULL, sum(if(op = 'TRADE', -qty, qty)) OVER since_set)::BIGINT AS new_qty
        FROM anchored
        WINDOW since_set AS (PARTITION BY book_id, set_at ORDER BY seq_num)
        QUALIFY op IN ('ADD', 'UPDATE') OR lag(nullif(op, 'TRADE') IGNORE NULLS) OVER (
            PARTITION BY book_id, side, order_id ORDER BY seq_num) <> 'DELETE'
    ),
    states AS (
        SELECT *, lag(new_price) OVER w AS prev_price, lag(new_qty) OVER w AS prev_qty
        FROM applied WINDOW w AS (PARTITION BY book_id, side, order_id ORDER BY seq_num)
    ),
    deltas AS (
        SELECT book_id, side, price, seq_num, sum(change)::BIGINT AS delta
        FROM (SELECT book_id, side, price, seq_num, if(op = 'TRADE', -qty, qty) AS change
              FROM states WHERE op <> 'DELETE'
              UNION ALL SELECT book_id, side, prev_price, seq_num, -prev_qty FROM states WHERE op <> 'TRADE')
        GROUP BY ALL HAVING delta <> 0
    ),
    levels AS (
        SELECT *, (sum(delta) OVER w)::BIGINT AS size, lead(seq_num) OVER w AS next_seq
        FROM deltas WINDOW w AS (PARTITION BY book_id, side, price ORDER BY seq_num)
    ),
    live AS (SELECT *, coalesce(next_seq, {_MAX_BIGINT}) AS end_seq FROM levels WHERE size <> 0),
    tops AS (
        SELECT e.book_id, e.seq_num, e.event_time,
               max(l.price) FILTER (l.side = 'BUY') AS bid_price, min(l.price) FILTER (l.side = 'SELL') AS ask_price,
               arg_max(size, l.price) FILTER (l.side = 'BUY') AS bid_size,
               arg_min(size, l.price) FILTER (l.side = 'SELL') AS ask_size
        FROM states e JOIN live l ON l.book_id = e.book_id AND l.seq_num <= e.seq_num AND e.seq_num < l.end_seq
        GROUP BY ALL HAVING bid_price IS NOT NULL AND ask_price IS NOT NULL
    ),
    quotes AS (
        SELECT * FROM tops
        QUALIFY (bid_price, ask_price, bid_size, ask_size) IS DISTINCT FROM
                lag((bid_price, ask_price, bid_size, ask_size)) OVER (PARTITION BY book_id ORDER BY seq_num)
    )"""


def quotes_sql(feed: str, dedup_order: str = "ASC") -> str:
    return f"""
    WITH {book_ctes_sql(feed, dedup_order)}
    SELECT book_id, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f UTC') AS time,
           bid_price, ask_price, bid_size, ask_size, seq_num
    FROM quotes
    """


BOOK_CTES = book_ctes_sql("l3_feed")
_ORDER_BY_BEST_PRICE = "ORDER BY if(side = 'BUY', -price, price)"

_NUMBER_PATTERNS = {
    "bigint": "-?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}
_IS_INVALID_NUMBER = " OR ".join(
    f"f[{n}] IS NOT NULL AND (NOT regexp_full_match(f[{n}], '{_NUMBER_PATTERNS[dtype]}') OR try_cast(f[{n}] AS {dtype}) IS NULL)"
    for n, dtype in enumerate(FEED_COLUMNS.values(), 1)
    if dtype in _NUMBER_PATTERNS
)
_TYPED_FIELDS = ", ".join(
    f"if(error IS NULL, try_cast(f[{n}] AS {dtype}), NULL) AS {name}"
    for n, (name, dtype) in enumerate(FEED_COLUMNS.items(), 1)
)

FEED_LINES = f"""
WITH lines AS (SELECT * FROM feed_lines QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line_no) > 1),
fields AS (
    SELECT line_no, book_id,
           [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM lines WHERE trim(raw_line, ' ') <> ''
),
checked AS (
    SELECT *, CASE WHEN len(f) < 16 THEN 'too_short' WHEN f[1] IS NULL OR {_IS_INVALID_NUMBER} THEN 'bad_number' END AS error
    FROM fields
)
SELECT line_no, book_id, {_TYPED_FIELDS}, error FROM checked
"""

NORMALIZED_EVENTS = events_sql("l3_feed")

QUOTES = quotes_sql("l3_feed")

QUOTES_FROM_FEED_LINES = f"""
SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq_num) AS position
FROM ({quotes_sql(f"(SELECT line_no AS arrival_no, * FROM ({FEED_LINES}) WHERE error IS NULL)")})
"""

REJECTED_EVENTS = f"""
WITH {BOOK_CTES}
SELECT arrival_no, book_id, seq_num,
       CASE WHEN start_seq IS NULL THEN 'unlisted_book' WHEN seq_num < start_seq THEN 'before_start'
            WHEN copy > 1 THEN 'repeat' WHEN NOT is_released THEN 'behind_gap'
            WHEN NOT valid THEN 'invalid' ELSE 'unknown_order' END AS reason
FROM copies LEFT JOIN (SELECT arrival_no, is_released FROM firsts) USING (arrival_no)
ANTI JOIN applied USING (arrival_no)
"""

SEQUENCE_ERRORS = f"""
WITH feed AS (
    SELECT f.*, coalesce(start_seq, min(seq_num) OVER (PARTITION BY book_id)) AS start
    FROM l3_feed f LEFT JOIN books USING (book_id)
)
SELECT book_id, 'gap' AS kind,
       coalesce(lag(seq_num) OVER (PARTITION BY book_id ORDER BY seq_num) + 1, start) AS first_seq,
       seq_num - 1 AS last_seq, last_seq - first_seq + 1 AS n, false AS conflicting
FROM feed WHERE seq_num >= start QUALIFY n > 0
UNION ALL
SELECT book_id, 'repeat', seq_num, seq_num, count(*), count(DISTINCT ({", ".join(FEED_COLUMNS)})) > 1
FROM feed GROUP BY book_id, seq_num HAVING count(*) > 1
UNION ALL
SELECT book_id, 'before_start', min(seq_num), max(seq_num), count(*), false
FROM feed WHERE seq_num < start GROUP BY book_id
"""

OUT_OF_ORDER_STATS = f"""
WITH {BOOK_CTES},
timed AS (
    SELECT *, max(seq_num) OVER (PARTITION BY book_id ORDER BY arrival_no) - seq_num AS lateness,
           if(is_released, max(arrival_no) OVER (PARTITION BY book_id ORDER BY seq_num), {_MAX_BIGINT}) AS freed_at
    FROM firsts
),
queues AS (
    SELECT e.book_id, e.seq_num, e.lateness, count(w.seq_num) AS waiting
    FROM timed e
    LEFT JOIN timed w ON w.book_id = e.book_id AND w.arrival_no <= e.arrival_no AND e.arrival_no < w.freed_at
    GROUP BY ALL
)
SELECT book_id, count(*) AS events, count(*) FILTER (lateness > 0) AS late_events, max(lateness) AS max_lateness,
       max(waiting) AS peak_waiting
FROM queues GROUP BY ALL
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(e.{name} <> a.{name}, '{name}', NULL)"
    for name in ("time", "bid_price", "ask_price", "bid_size", "ask_size")
)

RETRANSMISSION_EFFECTS = f"""
SELECT book_id, seq_num,
       CASE WHEN a.time IS NULL THEN 'missing' WHEN e.time IS NULL THEN 'extra' ELSE 'changed' END AS kind,
       nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS differing
FROM ({QUOTES}) e FULL JOIN ({quotes_sql("l3_feed", "DESC")}) a USING (book_id, seq_num)
WHERE kind <> 'changed' OR differing IS NOT NULL
"""

BOOK_INTEGRITY = f"""
WITH {BOOK_CTES},
closing AS (SELECT book_id, side, price, size FROM levels WHERE next_seq IS NULL),
resting AS (
    SELECT book_id, side, new_price AS price, sum(new_qty) AS qty
    FROM (FROM states QUALIFY row_number() OVER (PARTITION BY book_id, side, order_id ORDER BY seq_num DESC) = 1)
    WHERE op <> 'DELETE' GROUP BY ALL
),
compared AS (FROM closing FULL JOIN resting USING (book_id, side, price))
SELECT book_id,
       (SELECT count(*) FROM states s WHERE s.book_id = b.book_id) AS applied,
       (SELECT count(*) FROM states s WHERE s.book_id = b.book_id AND op = 'TRADE' AND price <> prev_price)
           AS off_price_trades,
       (SELECT count(*) FROM states s WHERE s.book_id = b.book_id AND op = 'TRADE' AND new_qty < 0) AS overfills,
       (SELECT count(*) FROM closing c WHERE c.book_id = b.book_id AND size < 0) AS negative_levels,
       (SELECT count(*) FROM compared c WHERE c.book_id = b.book_id AND coalesce(size, 0) <> coalesce(qty, 0))
           AS mismatched_levels
FROM books b
"""

ORDER_STATE_HISTORY = f"""
WITH {BOOK_CTES} SELECT book_id, seq_num, op, side, order_id, prev_price, prev_qty, new_price, new_qty FROM states
"""

ORDER_LIFECYCLES = f"""
WITH {BOOK_CTES},
lives AS (
    SELECT *, max(seq_num) FILTER (prev_qty IS NULL) OVER (
        PARTITION BY book_id, side, order_id ORDER BY seq_num) AS first_seq
    FROM states
)
SELECT book_id, first_seq, side, order_id, max(seq_num) AS last_seq, arg_min(price, seq_num) AS first_price,
       arg_min(qty, seq_num) AS first_qty, count(*) FILTER (op IN ('ADD', 'UPDATE')) - 1 AS amendments,
       count(*) FILTER (op = 'TRADE') AS trades, sum(if(op = 'TRADE', qty, 0))::BIGINT AS traded_qty,
       CASE WHEN arg_max(op = 'TRADE' AND new_qty <= 0, seq_num) FILTER (op <> 'DELETE') THEN 'filled'
            WHEN bool_or(op = 'DELETE') THEN 'cancelled' ELSE 'resting' END AS outcome,
       epoch_us(arg_max(event_time, seq_num)) - epoch_us(arg_min(event_time, seq_num)) AS duration_us
FROM lives GROUP BY 1, 2, 3, 4
"""

LEVEL_HISTORY = f"WITH {BOOK_CTES} SELECT * FROM levels"

BOOK_DEPTH = f"""
WITH {BOOK_CTES}
SELECT book_id, symbol, side, (row_number() OVER w)::INT AS level_no, price, size,
       (sum(size) OVER w)::BIGINT AS cumulative_size
FROM live JOIN books USING (book_id) WHERE next_seq IS NULL WINDOW w AS (PARTITION BY book_id, side {_ORDER_BY_BEST_PRICE})
"""

DEPTH_SNAPSHOTS = f"""
WITH {BOOK_CTES},
moments AS (
    SELECT book_id, seq_num FROM firsts WHERE is_released
    QUALIFY (seq_num - start_seq) % 100 = 99 OR seq_num = max(seq_num) OVER (PARTITION BY book_id)
)
SELECT m.book_id, m.seq_num, side,
       (row_number() OVER (PARTITION BY m.book_id, m.seq_num, side {_ORDER_BY_BEST_PRICE}))::INT AS level_no, price, size
FROM moments m JOIN live l ON l.book_id = m.book_id AND l.seq_num <= m.seq_num AND m.seq_num < l.end_seq
QUALIFY level_no <= 5
"""

QUOTE_BARS = f"""
WITH {BOOK_CTES},
weighed AS (
    SELECT *, (bid_price + ask_price) / 2 AS mid, date_trunc('minute', event_time) AS bar_start,
           least(lead(event_time) OVER (PARTITION BY book_id ORDER BY seq_num), bar_start + INTERVAL 1 MINUTE) AS ends,
           greatest(epoch_us(ends) - epoch_us(event_time), 0) AS weight
    FROM quotes
)
SELECT book_id, bar_start, count(*) AS quotes, arg_min(mid, seq_num) AS open_mid, max(mid) AS high_mid,
       min(mid) AS low_mid, arg_max(mid, seq_num) AS close_mid,
       sum((ask_price - bid_price) * weight) / nullif(sum(weight), 0) AS mean_spread
FROM weighed GROUP BY ALL
"""

TRADES_WITH_QUOTES = f"""
WITH {BOOK_CTES}
SELECT t.book_id, t.seq_num, side, price, qty, q.seq_num AS quote_seq, bid_price, ask_price,
       epoch_us(t.event_time) - epoch_us(q.event_time) AS quote_age_us,
       price = if(side = 'BUY', bid_price, ask_price) AS at_best
FROM states t ASOF LEFT JOIN quotes q ON q.book_id = t.book_id AND q.seq_num < t.seq_num WHERE op = 'TRADE'
"""

CROSSED_EPISODES = f"""
WITH {BOOK_CTES},
numbered AS (
    SELECT *, count(*) FILTER (bid_price < ask_price) OVER w AS episode, lead(event_time) OVER w AS next_time
    FROM quotes WINDOW w AS (PARTITION BY book_id ORDER BY seq_num)
)
SELECT book_id, min(seq_num) AS first_seq, max(seq_num) AS last_seq, count(*) AS quotes,
       max(bid_price - ask_price) AS max_overlap, arg_min(event_time, seq_num) AS start_time,
       last(next_time ORDER BY seq_num) AS end_time
FROM numbered WHERE bid_price >= ask_price GROUP BY book_id, episode
"""

MID_MOVES = f"""
WITH {BOOK_CTES},
moves AS (
    SELECT *, (bid_price + ask_price) / 2 AS mid, lead(mid) OVER (PARTITION BY book_id ORDER BY seq_num) - mid AS move
    FROM quotes
)
SELECT book_id, seq_num, if(event_time < '2024-03-14 12:00:00', 'train', 'test') AS split,
       if(abs(move) > 0.000001, move > 0, NULL) AS moved_up
FROM moves
"""

SORTED_FEED_LINES = f"""
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY seq_num, line_no) AS position, seq_num, raw_line
FROM ({FEED_LINES}) JOIN feed_lines USING (book_id, line_no) WHERE error IS NULL
"""
