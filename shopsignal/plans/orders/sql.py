"""DuckDB reference queries for the order reports, run against views named after the feeds."""

_VALID_EVENTS = (
    "SELECT * FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL"
)


def _build_first_payments_sql(events_sql: str) -> str:
    return f"""
    SELECT c.seq AS create_seq, c.order_id, c.event_time AS create_time,
           min(p.event_time) AS pay_time, first(p.seq ORDER BY p.event_time, p.seq) AS pay_seq
    FROM ({events_sql}) c LEFT JOIN (FROM ({events_sql}) WHERE event_type = 'pay') p
        ON p.order_id = c.order_id AND (p.event_time, p.seq) > (c.event_time, c.seq)
    WHERE c.event_type = 'create' GROUP BY ALL
    """


FIRST_PAYMENTS = (
    f"SELECT * EXCLUDE (pay_seq) FROM ({_build_first_payments_sql(_VALID_EVENTS)})"
)

ORDER_OUTCOMES = f"""
SELECT create_seq, order_id, create_time, if(paid, pay_time, NULL) AS pay_time,
       if(paid, 'order payed successfully', 'order time out') AS result_msg,
       if(paid, 'payed', 'timeout') AS label
FROM (SELECT *, pay_time - create_time < 900 AS paid FROM ({FIRST_PAYMENTS}))
"""

ORDER_STATES = f"""
SELECT order_id, min(event_time) FILTER (event_type = 'create') AS first_create_time,
       min(event_time) FILTER (event_type = 'pay') AS first_pay_time,
       last(event_type ORDER BY event_time, seq) AS last_event_type,
       max(event_time) AS last_event_time, count(*) AS event_count
FROM ({_VALID_EVENTS}) GROUP BY order_id
"""

FALSE_TIMEOUTS = f"""
WITH lagged AS (
    SELECT *, coalesce(max(event_time) OVER earlier - event_time, 0) AS behind FROM ({_VALID_EVENTS})
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT create_seq, whole.order_id, whole.create_time, whole.pay_time, behind AS pay_lag_seconds
FROM ({_build_first_payments_sql("FROM lagged")}) whole
JOIN ({_build_first_payments_sql("FROM lagged WHERE behind <= 0")}) live USING (create_seq)
JOIN lagged ON lagged.seq = whole.pay_seq
WHERE whole.pay_time - whole.create_time < 900
    AND coalesce(live.pay_time - live.create_time >= 900, true)
"""

ORDER_ISSUES = f"""
WITH totals AS (
    SELECT order_id,
           count(DISTINCT event_time) FILTER (event_type = 'create') AS creates,
           count(DISTINCT event_time) FILTER (event_type = 'pay') AS pays,
           min(event_time) FILTER (event_type = 'create') AS created,
           min(event_time) FILTER (event_type = 'pay') AS paid
    FROM ({_VALID_EVENTS}) GROUP BY order_id
)
SELECT order_id, 'pay_without_create' AS issue, creates, pays FROM totals
WHERE pays > 0 AND creates = 0
UNION ALL SELECT order_id, 'pay_before_create', creates, pays FROM totals WHERE paid < created
UNION ALL SELECT order_id, 'pay_after_timeout', creates, pays FROM totals
WHERE paid >= created + 900
UNION ALL SELECT order_id, 'repeated_create', creates, pays FROM totals WHERE creates > 1
UNION ALL SELECT order_id, 'repeated_pay', creates, pays FROM totals WHERE pays > 1
"""

PAYMENT_LATENCY = f"""
WITH hours AS (
    SELECT create_time // 3600 * 3600 AS hour_start, count(*) AS paid_count,
           avg(pay_time - create_time) AS mean_seconds,
           list_sort(list(pay_time - create_time)) AS waits
    FROM ({FIRST_PAYMENTS}) WHERE pay_time - create_time < 900 GROUP BY 1
)
SELECT hour_start, paid_count, mean_seconds,
       waits[(paid_count * 50 + 99) // 100] AS p50_seconds,
       waits[(paid_count * 90 + 99) // 100] AS p90_seconds,
       waits[(paid_count * 99 + 99) // 100] AS p99_seconds
FROM hours
"""

TIMEOUT_RATES = f"""
SELECT window_end_ms, count(*) AS creates, count(*) FILTER (label = 'timeout') AS timeouts,
       timeouts / creates AS timeout_rate
FROM (
    SELECT label, (create_time // 300 + unnest(range(1, 13))) * 300000 AS window_end_ms
    FROM ({ORDER_OUTCOMES})
)
GROUP BY window_end_ms
"""

PAYMENT_OUTAGES = f"""
WITH periods AS (
    SELECT create_time // 1800 * 1800 AS period_start, count(DISTINCT order_id) AS orders,
           orders - count(DISTINCT order_id) FILTER (label = 'payed') AS timeouts
    FROM ({ORDER_OUTCOMES}) GROUP BY 1
), bad AS (
    SELECT * FROM (SELECT *, sum(timeouts) OVER () / sum(orders) OVER () AS p FROM periods)
    WHERE timeouts / orders >= 0.6 AND timeouts > orders * p + 3 * sqrt(orders * p * (1 - p))
), first_periods AS (
    SELECT period_start AS start_time FROM bad
    WHERE period_start - 1800 NOT IN (SELECT period_start FROM bad)
)
SELECT start_time, max(period_start) + 1800 AS end_time, sum(orders)::BIGINT AS orders,
       sum(timeouts)::BIGINT AS timeouts
FROM bad ASOF JOIN first_periods ON period_start >= start_time GROUP BY start_time
"""

OPEN_ORDER_BACKLOG = f"""
SELECT mark_time, count(*) AS open_creates, count(DISTINCT order_id) AS open_orders,
       mark_time - min(create_time) AS oldest_wait_seconds
FROM (SELECT *, (create_time // 300 + unnest(range(4))) * 300 AS mark_time FROM ({FIRST_PAYMENTS}))
WHERE mark_time >= create_time AND mark_time < least(pay_time, create_time + 900)
GROUP BY mark_time
"""

OUTCOMES_BY_DEADLINE = f"""
SELECT epoch_ms(create_time * 1000)::DATE AS event_date, deadline_seconds,
       count(*) FILTER (pay_time - create_time < deadline_seconds) AS paid_count,
       count(*) - paid_count AS timeouts
FROM (
    SELECT *, unnest([60, 300, 600, 900, 1800, 3600])::BIGINT AS deadline_seconds
    FROM ({FIRST_PAYMENTS})
)
GROUP BY 1, 2
"""
