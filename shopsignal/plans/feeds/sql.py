"""DuckDB reference queries for the feed jobs, over views named after the feeds."""

PARSED_BEHAVIOR_LINES = r"""
WITH trimmed AS (
    SELECT line, split(line, ',') AS fields,
           [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN fields] AS f
    FROM behavior_lines
), numbers AS (
    SELECT *, [if(regexp_full_match(x, '[+-]?[0-9]+'), TRY_CAST(x AS BIGINT), NULL) FOR x IN f] AS n
    FROM trimmed
)
SELECT line, n[1] AS user_id, n[2] AS item_id, TRY_CAST(n[3] AS INTEGER) AS category_id,
       f[4] AS behavior, n[5] AS event_time,
       CASE WHEN len(f) < 5 THEN 'short'
            WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR event_time IS NULL
                THEN 'bad_number'
            WHEN event_time < 0 OR event_time >= epoch(DATE '2100-01-01') THEN 'bad_time'
       END AS reason
FROM numbers
"""

PARSED_ACCESS_LINES = """
WITH tokens AS (
    SELECT line, split(line, ' ') AS t, try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') AS written
    FROM access_lines
)
SELECT line, t[1] AS ip, t[3] AS user_name, epoch_ms(written) AS event_time_ms, t[5] AS utc_offset,
       t[6] AS http_method, t[7] AS url,
       CASE WHEN coalesce(url, '') = '' THEN 'short'
            WHEN written IS NULL OR year(written) NOT BETWEEN 1970 AND 2099
                OR strftime(written, '%d/%m/%Y:%H:%M:%S') <> t[4] THEN 'bad_time'
       END AS reason
FROM tokens
"""

TYPED_BEHAVIOR_LINES = f"""
SELECT user_id, item_id, category_id, behavior, event_time * 1000 AS event_time_ms
FROM ({PARSED_BEHAVIOR_LINES}) WHERE reason IS NULL
"""

TYPED_ACCESS_LINES = f"""
SELECT ip, user_name, event_time_ms, http_method, url
FROM ({PARSED_ACCESS_LINES}) WHERE reason IS NULL
"""

REJECTED_LINES = f"""
SELECT 'behavior' AS feed, line, reason FROM ({PARSED_BEHAVIOR_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'access', line, reason FROM ({PARSED_ACCESS_LINES}) WHERE reason IS NOT NULL
"""

TYPED_EVENTS = """
SELECT * FROM (
    SELECT 'login' AS feed, seq, user_id AS entity_id, ip, event_type,
           event_time * 1000 AS event_time_ms
    FROM login_events
    UNION ALL
    SELECT 'order', seq, order_id, NULL, event_type, event_time * 1000 FROM order_events
)
WHERE entity_id IS NOT NULL AND event_time_ms IS NOT NULL
"""

DISTINCT_ACTIONS = """
SELECT DISTINCT user_id, item_id, category_id, behavior, event_time
FROM behavior_events WHERE event_time IS NOT NULL
"""

DAILY_FEED_QUALITY = """
WITH records AS (
    SELECT 'behavior_events' AS feed, event_time * 1000 AS time_ms, item_id IS NULL AS lacks_key,
           behavior IN ('pv', 'cart', 'fav', 'buy') AS is_known,
           row_number() OVER (PARTITION BY user_id, item_id, category_id, behavior, event_time) AS n
    FROM behavior_events
    UNION ALL
    SELECT 'access_events', event_time_ms, url IS NULL,
           http_method IN ('GET', 'POST', 'HEAD', 'PUT', 'DELETE', 'PATCH', 'OPTIONS'),
           row_number() OVER (PARTITION BY ip, user_name, event_time_ms, http_method, url)
    FROM access_events
    UNION ALL
    SELECT 'login_events', event_time * 1000, user_id IS NULL, event_type IN ('success', 'fail'),
           row_number() OVER (PARTITION BY user_id, ip, event_type, event_time)
    FROM login_events
    UNION ALL
    SELECT 'order_events', event_time * 1000, order_id IS NULL,
           event_type IN ('create', 'pay', 'other'),
           row_number() OVER (PARTITION BY order_id, event_type, event_time)
    FROM order_events
)
SELECT feed, epoch_ms(time_ms)::DATE AS event_date, count(*) AS total_rows,
       count(*) FILTER (lacks_key) AS null_keys,
       count(*) FILTER (is_known IS NOT TRUE) AS unknown_types,
       count(*) FILTER (n > 1) AS repeated_rows
FROM records GROUP BY ALL
"""

LATE_ROWS_BY_DELAY = """
WITH arrivals AS (
    SELECT 'behavior_events' AS feed, seq, event_time * 1000 AS time_ms FROM behavior_events
    UNION ALL SELECT 'access_events', seq, event_time_ms FROM access_events
    UNION ALL SELECT 'login_events', seq, event_time * 1000 FROM login_events
    UNION ALL SELECT 'order_events', seq, event_time * 1000 FROM order_events
), lags AS (
    SELECT feed, max(time_ms) OVER earlier - time_ms AS lag_ms
    FROM arrivals WHERE time_ms IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feed, delay_seconds, count(*) AS total_rows,
       count(*) FILTER (lag_ms > delay_seconds * 1000) AS late_rows,
       late_rows / total_rows AS late_share
FROM (SELECT *, unnest([0, 5, 60, 300, 3600])::BIGINT AS delay_seconds FROM lags)
GROUP BY feed, delay_seconds
"""
