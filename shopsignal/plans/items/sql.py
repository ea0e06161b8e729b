"""DuckDB reference queries for the item reports, run against views named after the feeds."""

from shopsignal.plans.feeds.sql import PARSED_BEHAVIOR_LINES

_HOUR_WINDOWS = "(event_time // 300 + unnest(range(1, 13))) * 300000 AS window_end_ms"

_VIEWS = """
SELECT * FROM behavior_events
WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
"""


def _build_top_three_sql(windowed_views: str) -> str:
    return f"""
    SELECT window_end_ms,
           row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, item_id) AS rnk,
           item_id, count(*) AS cnt
    FROM ({windowed_views}) GROUP BY window_end_ms, item_id QUALIFY rnk <= 3
    """


PAGE_VIEWS = f"""
SELECT seq, user_id, item_id, category_id, event_time * 1000 AS event_time_ms FROM ({_VIEWS})
"""

HOT_ITEMS = _build_top_three_sql(f"""
SELECT item_id, {_HOUR_WINDOWS} FROM ({PARSED_BEHAVIOR_LINES})
WHERE reason IS NULL AND behavior = 'pv'
""")

HOT_ITEM_REPORTS = f"""
SELECT window_end_ms, 'transStream' AS label,
       '时间：' || window_end_ms || chr(10) || string_agg(
           rnk || ':商品ID=' || item_id || '浏览量=' || cnt || chr(10), '' ORDER BY rnk) AS report
FROM ({HOT_ITEMS}) GROUP BY window_end_ms
"""

HOT_ITEMS_DEDUPLICATED = _build_top_three_sql(
    f"SELECT item_id, {_HOUR_WINDOWS} FROM (SELECT DISTINCT * FROM ({_VIEWS}))"
)

ITEM_WINDOW_COUNTS = f"""
SELECT item_id, window_end_ms, count(*) AS cnt
FROM (SELECT item_id, {_HOUR_WINDOWS} FROM ({_VIEWS})) GROUP BY ALL
"""

HOT_ITEMS_PER_CATEGORY = f"""
SELECT window_end_ms, category_id, row_number() OVER by_views AS rnk, item_id, cnt
FROM (
    SELECT (event_time // 3600 + 1) * 3600000 AS window_end_ms, category_id, item_id,
           count(*) AS cnt
    FROM ({_VIEWS}) WHERE category_id IS NOT NULL GROUP BY ALL
)
WINDOW by_views AS (PARTITION BY window_end_ms, category_id ORDER BY cnt DESC, item_id)
QUALIFY rnk <= 3
"""

HOT_ITEMS_BY_VIEWERS = f"""
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY viewers DESC, item_id) AS rnk,
       item_id, viewers, views
FROM (
    SELECT window_end_ms, item_id, count(DISTINCT user_id) AS viewers, count(*) AS views
    FROM (SELECT *, {_HOUR_WINDOWS} FROM ({_VIEWS}) WHERE user_id IS NOT NULL) GROUP BY ALL
)
QUALIFY rnk <= 3
"""

TRENDING_ITEMS = f"""
WITH counts AS ({ITEM_WINDOW_COUNTS}), gains AS (
    SELECT now.*, coalesce(past.cnt, 0) AS previous_cnt, now.cnt - previous_cnt AS gain
    FROM counts now LEFT JOIN counts past
        ON past.item_id = now.item_id AND past.window_end_ms = now.window_end_ms - 3600000
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id) AS rnk,
       item_id, cnt, previous_cnt, gain
FROM gains WHERE gain > 0 QUALIFY rnk <= 3
"""

HOT_ITEM_STREAKS = f"""
WITH ranking AS ({_build_top_three_sql(f"SELECT item_id, {_HOUR_WINDOWS} FROM ({_VIEWS})")}), marked AS (
    SELECT *, lag(window_end_ms) OVER stay IS DISTINCT FROM window_end_ms - 300000 AS enters
    FROM ranking WINDOW stay AS (PARTITION BY item_id ORDER BY window_end_ms)
)
SELECT item_id, min(window_end_ms) AS first_window_end_ms, max(window_end_ms) AS last_window_end_ms,
       count(*) AS window_count, min(rnk) AS best_rnk, max(cnt) AS peak_cnt
FROM (
    SELECT *, count(*) FILTER (enters) OVER (PARTITION BY item_id ORDER BY window_end_ms) AS streak
    FROM marked
)
GROUP BY item_id, streak
"""

HOT_ITEM_CONVERSION = f"""
WITH counts AS (
    SELECT window_end_ms, item_id,
           count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
           count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
    FROM (SELECT *, {_HOUR_WINDOWS} FROM behavior_events)
    WHERE item_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rnk,
       item_id, views, carts, favs, buys,
       views / sum(views) OVER (PARTITION BY window_end_ms) AS view_share,
       buys / views AS buys_per_view
FROM counts WHERE views > 0 QUALIFY rnk <= 3
"""

LIVE_RANKING_CORRECTIONS = f"""
WITH clocked AS (
    SELECT *, max(event_time) OVER earlier AS clock FROM behavior_events
    WINDOW earlier AS (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), windowed AS (
    SELECT item_id, clock, {_HOUR_WINDOWS} FROM clocked
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_end_ms, rnk, live.item_id AS live_item_id, live.cnt AS live_cnt,
       whole.item_id AS final_item_id, whole.cnt AS final_cnt
FROM ({_build_top_three_sql("FROM windowed")}) whole
LEFT JOIN ({_build_top_three_sql("FROM windowed WHERE clock IS NULL OR clock * 1000 < window_end_ms")}) live
    USING (window_end_ms, rnk)
WHERE live.item_id IS DISTINCT FROM whole.item_id OR live.cnt IS DISTINCT FROM whole.cnt
"""

CATEGORY_VERSIONS = """
WITH marked AS (
    SELECT *, category_id IS DISTINCT FROM
        lag(category_id) OVER (PARTITION BY item_id ORDER BY event_time, seq) AS starts
    FROM (SELECT DISTINCT * FROM behavior_events)
    WHERE item_id IS NOT NULL AND category_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count_if(starts) OVER so_far::BIGINT AS number FROM marked
    WINDOW so_far AS (PARTITION BY item_id ORDER BY event_time, seq))
SELECT item_id, number AS version, category_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY item_id ORDER BY number) AS valid_to,
       count(*) AS event_count
FROM numbered GROUP BY item_id, number, category_id
"""

BASKET_RULES = """
WITH RECURSIVE bought AS (
    SELECT DISTINCT [user_id, event_time // 86400] AS basket, item_id FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
        AND event_time IS NOT NULL),
everything AS (SELECT count(DISTINCT basket) AS total FROM bought),
contained AS (
    SELECT DISTINCT basket, []::BIGINT[] AS items FROM bought
    UNION ALL
    SELECT basket, items || [item_id] FROM contained JOIN bought USING (basket), everything
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= greatest(2, total / 10000)),
frequent AS (SELECT items, count(*) AS baskets FROM contained GROUP BY items),
members AS (SELECT *, unnest(items) AS item_id FROM frequent WHERE len(items) > 1)
SELECT array_to_string(given.items, ',') AS given_items, item_id, members.baskets,
       members.baskets / given.baskets AS confidence, confidence / (single.baskets / total) AS lift
FROM members
JOIN frequent given ON given.items = [other FOR other IN members.items IF other <> item_id]
JOIN frequent single ON single.items = [item_id], everything
"""
