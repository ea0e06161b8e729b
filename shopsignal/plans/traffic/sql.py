"""DuckDB reference queries for the traffic reports, over views named after the feeds."""

from shopsignal.plans.feeds.sql import PARSED_ACCESS_LINES, TYPED_ACCESS_LINES

_MINUTE_WINDOWS = (
    "(event_time_ms // 5000 + unnest(range(1, 13))) * 5000 AS window_end_ms"
)

_HITS = (
    "SELECT * FROM access_events WHERE url IS NOT NULL AND event_time_ms IS NOT NULL"
)

_WATERMARKED_HITS = f"""
SELECT *, max(event_time_ms) OVER earlier - 60000 AS watermark_ms FROM ({_HITS})
WINDOW earlier AS (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_PAGES = f"""
SELECT *, event_time_ms - lag(event_time_ms) OVER client AS gap_ms,
       lead(url) OVER client AS second_url, lead(url, 2) OVER client AS third_url,
       lead(event_time_ms) OVER client - event_time_ms AS dwell_ms,
       lead(event_time_ms, 2) OVER client - lead(event_time_ms) OVER client AS second_dwell_ms
FROM (SELECT DISTINCT * FROM ({_HITS}) WHERE ip IS NOT NULL AND NOT starts_with(url, '/static/'))
WINDOW client AS (PARTITION BY ip ORDER BY event_time_ms, seq)
"""


def _build_top_five_sql(windowed_hits_sql: str) -> str:
    return f"""
    SELECT window_end_ms,
           row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, url) AS rnk,
           url, count(*) AS cnt
    FROM ({windowed_hits_sql}) GROUP BY window_end_ms, url QUALIFY rnk <= 5
    """


HOT_URLS = _build_top_five_sql(
    f"SELECT url, {_MINUTE_WINDOWS} FROM ({TYPED_ACCESS_LINES})"
)

HOT_URL_REPORTS = f"""
SELECT window_end_ms,
       '时间:' || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S.0') || chr(10) || string_agg(
           'No' || rnk || ': url=' || url || ' 流量=' || cnt || chr(10), '' ORDER BY rnk) AS report
FROM ({HOT_URLS}) GROUP BY window_end_ms
"""

URL_WINDOW_COUNTS = f"""
SELECT url, window_end_ms, count(*) AS cnt
FROM (SELECT url, {_MINUTE_WINDOWS} FROM ({_HITS})) GROUP BY ALL
"""

LATE_HITS = f"""
SELECT seq, url, event_time_ms, watermark_ms, count(DISTINCT window_end_ms) AS windows_missed
FROM (SELECT *, {_MINUTE_WINDOWS} FROM ({_WATERMARKED_HITS}))
WHERE window_end_ms - 1 <= watermark_ms GROUP BY ALL
"""

HOT_URLS_AS_ARRIVED = _build_top_five_sql(f"""
FROM (SELECT *, {_MINUTE_WINDOWS} FROM ({_WATERMARKED_HITS}))
WHERE watermark_ms IS NULL OR window_end_ms - 1 > watermark_ms
""")

URL_RANK_CHANGES = f"""
WITH ranking AS ({_build_top_five_sql(f"SELECT url, {_MINUTE_WINDOWS} FROM ({_HITS})")})
SELECT window_end_ms, url, previous_rnk, rnk,
       CASE WHEN previous_rnk IS NULL THEN 'entered' WHEN rnk IS NULL THEN 'left' ELSE 'moved' END
           AS change_type
FROM ranking
FULL JOIN (SELECT window_end_ms + 5000 AS window_end_ms, url, rnk AS previous_rnk FROM ranking)
    USING (window_end_ms, url)
WHERE previous_rnk IS DISTINCT FROM rnk
"""

PATH_TRAFFIC = f"""
WITH paths AS (
    SELECT *, [s FOR s IN split(regexp_extract(url, '^[^?#]*'), '/') IF s <> ''] AS segments
    FROM ({_HITS}) WHERE starts_with(url, '/')
)
SELECT epoch_ms(event_time_ms)::DATE AS event_date,
       concat('/', array_to_string(segments[1:depth], '/')) AS path_prefix, depth,
       count(*) AS hits, count(DISTINCT ip) AS clients
FROM (SELECT *, unnest(range(len(segments) + 1)) AS depth FROM paths) GROUP BY ALL
"""

CLIENT_RATE_ALERTS = f"""
SELECT ip, window_end_ms, (sum(n) OVER (PARTITION BY ip, window_end_ms))::BIGINT AS cnt,
       url AS top_url, n AS top_url_cnt
FROM (
    SELECT ip, url, window_end_ms, count(*) AS n
    FROM (SELECT *, {_MINUTE_WINDOWS} FROM ({_HITS}) WHERE ip IS NOT NULL) GROUP BY ALL
)
QUALIFY cnt > 30 AND row_number() OVER (PARTITION BY ip, window_end_ms ORDER BY n DESC, url) = 1
"""

TRAFFIC_SPIKES = f"""
WITH minutes AS (
    SELECT url, event_time_ms // 60000 * 60000 AS minute_start_ms, count(*) AS cnt
    FROM ({_HITS}) GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(cnt) OVER hour_before, 0) AS earlier FROM minutes
    WINDOW hour_before AS (
        PARTITION BY url ORDER BY minute_start_ms RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING)
)
SELECT url, minute_start_ms, cnt, earlier / 60 AS baseline
FROM compared WHERE cnt >= 10 AND cnt * 60 >= 5 * earlier
"""

LANDING_PAGE_VISITS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (gap_ms > 1800000) OVER client AS visit FROM ({_PAGES})
    WINDOW client AS (PARTITION BY ip ORDER BY event_time_ms, seq)
), visits AS (
    SELECT first(url ORDER BY event_time_ms, seq) AS landing_url, count(*) AS pages,
           max(event_time_ms) - min(event_time_ms) AS duration_ms
    FROM numbered GROUP BY ip, visit
)
SELECT landing_url, count(*) AS visits, count(*) FILTER (pages = 1) AS bounces,
       sum(pages)::BIGINT AS page_requests, avg(duration_ms) AS mean_duration_ms
FROM visits GROUP BY ALL
"""

TOP_ROUTES = f"""
WITH routes AS (
    SELECT epoch_ms(event_time_ms)::DATE AS event_date, url AS first_url, second_url, third_url,
           count(*) AS cnt
    FROM ({_PAGES}) WHERE dwell_ms <= 1800000 AND second_dwell_ms <= 1800000 GROUP BY ALL
)
SELECT event_date, row_number() OVER by_count AS rnk, first_url, second_url, third_url, cnt
FROM routes
WINDOW by_count AS (PARTITION BY event_date ORDER BY cnt DESC, first_url, second_url, third_url)
QUALIFY rnk <= 20
"""

HITS_BY_LOCAL_AND_UTC_HOUR = f"""
WITH lines AS (
    SELECT event_time_ms, CASE WHEN regexp_full_match(utc_offset, '[+-](0[0-9]|1[0-4])[0-5][0-9]')
        THEN (utc_offset[1] || '1')::INT * (utc_offset[2:3]::INT * 60 + utc_offset[4:5]::INT)
        ELSE 0 END AS offset_minutes
    FROM ({PARSED_ACCESS_LINES}) WHERE reason IS NULL
)
SELECT (floor(time_ms / 3600000) * 3600000)::BIGINT AS hour_start_ms,
       count(*) FILTER (as_written) AS written_hits, count(*) FILTER (NOT as_written) AS true_hits
FROM (
    SELECT event_time_ms AS time_ms, true AS as_written FROM lines
    UNION ALL SELECT event_time_ms - offset_minutes * 60000, false FROM lines
)
GROUP BY ALL
"""

PAGE_TRANSITIONS = f"""
SELECT url AS source, second_url AS target, count(*) AS weight
FROM ({_PAGES}) WHERE dwell_ms <= 1800000 AND url <> second_url GROUP BY ALL
"""

CLICK_DEPTHS = f"""
WITH RECURSIVE pages AS (SELECT DISTINCT url FROM ({_PAGES})), moves AS ({PAGE_TRANSITIONS}),
reached (url, depth) USING KEY (url) AS (
    SELECT url, 0::BIGINT FROM pages WHERE url = '/'
    UNION ALL
    SELECT DISTINCT target, depth + 1 FROM reached JOIN moves ON source = url
    WHERE target NOT IN (SELECT url FROM recurring.reached)
)
SELECT url, depth FROM pages LEFT JOIN reached USING (url)
"""

PAGE_DWELLS = f"SELECT url, dwell_ms FROM ({_PAGES}) WHERE dwell_ms <= 1800000"

EXACT_HOURLY_URL_HITS = f"""
SELECT *, (sum(cnt) OVER (PARTITION BY hour_start_ms))::BIGINT AS hour_hits
FROM (
    SELECT event_time_ms // 3600000 * 3600000 AS hour_start_ms, url, count(*) AS cnt
    FROM ({_HITS}) GROUP BY ALL
)
"""

EXACT_VISITORS = """
SELECT window_end_ms, count(*) AS hits, count(DISTINCT ip) AS clients
FROM (
    SELECT ip, (event_time_ms // 300000 + unnest(range(1, 13))) * 300000 AS window_end_ms
    FROM access_events WHERE event_time_ms IS NOT NULL
)
GROUP BY ALL
"""
