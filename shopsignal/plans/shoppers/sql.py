"""DuckDB reference queries for the shopper reports, run against views named after the feeds."""

_DATED_EVENTS = """
SELECT *, epoch_ms(event_time * 1000)::DATE AS event_date
FROM behavior_events WHERE event_time IS NOT NULL
"""

_VALID_ACTIONS = """
SELECT DISTINCT * FROM behavior_events
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
"""

ACTION_ROLLUP = f"""
SELECT CASE grouping(event_date, category_id)
           WHEN 0 THEN 'date_category' WHEN 1 THEN 'date' WHEN 2 THEN 'category' ELSE 'total'
       END AS grain,
       event_date, category_id,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM ({_DATED_EVENTS}) GROUP BY CUBE (event_date, category_id) HAVING count(*) > 0
"""

COHORT_RETENTION = f"""
WITH dated AS ({_DATED_EVENTS}), cohorts AS (
    SELECT user_id, min(event_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(event_date)) AS cohort_users
    FROM dated WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_date, event_date - cohort_date AS day_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM dated JOIN cohorts USING (user_id) GROUP BY 1, 2, 3
"""

EXACT_ROLLING_VIEWERS = f"""
WITH views AS (
    SELECT * FROM ({_DATED_EVENTS})
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL
)
SELECT day.category_id, day.event_date,
       count(*) FILTER (v.event_date = day.event_date) AS views,
       count(DISTINCT user_id) FILTER (v.event_date = day.event_date) AS viewers_1d,
       count(DISTINCT user_id) AS viewers_7d
FROM (SELECT DISTINCT category_id, event_date FROM views) day
JOIN views v ON v.category_id = day.category_id AND day.event_date - v.event_date BETWEEN 0 AND 6
GROUP BY 1, 2
"""

PURCHASE_FUNNEL = f"""
WITH steps AS ({_VALID_ACTIONS})
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
       count(DISTINCT b.user_id) AS buyers
FROM steps v
LEFT JOIN (FROM steps WHERE behavior = 'cart') c ON c.user_id = v.user_id AND c.item_id = v.item_id
    AND (c.event_time, c.seq) > (v.event_time, v.seq) AND c.event_time < v.event_time + 86400
LEFT JOIN (FROM steps WHERE behavior = 'buy') b ON b.user_id = c.user_id AND b.item_id = c.item_id
    AND (b.event_time, b.seq) > (c.event_time, c.seq) AND b.event_time < v.event_time + 86400
WHERE v.behavior = 'pv' GROUP BY v.item_id
"""

NEXT_VIEWED_ITEMS = f"""
WITH neighbours AS (
    SELECT item_id, lead(item_id) OVER visit AS next_item_id,
           lead(event_time) OVER visit - event_time AS gap
    FROM ({_VALID_ACTIONS}) WHERE behavior = 'pv'
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_time, seq)
), counts AS (
    SELECT item_id, next_item_id, count(*) AS moves
    FROM neighbours WHERE next_item_id <> item_id AND gap <= 1800 GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id) AS rnk,
       next_item_id, moves, moves / sum(moves) OVER (PARTITION BY item_id) AS move_share
FROM counts QUALIFY rnk <= 3
"""

CART_OUTCOMES = f"""
WITH steps AS ({_VALID_ACTIONS})
SELECT seq AS cart_seq, user_id, item_id, event_time AS cart_time, EXISTS (
    FROM steps b
    WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
        AND (b.event_time, b.seq) > (c.event_time, c.seq) AND b.event_time < c.event_time + 3600
) AS bought
FROM steps c WHERE behavior = 'cart'
"""

ABANDONED_CARTS = f"SELECT * EXCLUDE (bought) FROM ({CART_OUTCOMES}) WHERE NOT bought"

FAVOURITE_PURCHASES = f"""
WITH steps AS ({_VALID_ACTIONS})
SELECT f.seq AS fav_seq, f.user_id, f.item_id, f.event_time AS fav_time,
       min(b.event_time - f.event_time) AS wait_seconds
FROM steps f JOIN steps b ON b.user_id = f.user_id AND b.item_id = f.item_id
WHERE f.behavior = 'fav' AND b.behavior = 'buy' AND (b.event_time, b.seq) > (f.event_time, f.seq)
GROUP BY ALL
"""

USER_SESSIONS = """
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM behavior_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM gaps
)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""
