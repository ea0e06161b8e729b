"""DuckDB reference queries for the combined detector jobs, over views named after the feeds."""

from shopsignal.plans.items.sql import HOT_ITEM_REPORTS
from shopsignal.plans.logins.sql import PATTERN_WARNINGS, USER_WARNINGS
from shopsignal.plans.orders.sql import FIRST_PAYMENTS, ORDER_OUTCOMES
from shopsignal.plans.traffic.sql import HOT_URL_REPORTS

ALERT_LINES = f"""
SELECT label, label || '> Warning(' || coalesce(user_id::VARCHAR, 'null') || ','
    || first_fail_time || ',' || last_fail_time || ',' || warning_msg || ')' AS line
FROM (({USER_WARNINGS}) UNION ALL ({PATTERN_WARNINGS}))
UNION ALL
SELECT label, label || '> OrderResult(' || order_id || ',' || result_msg || ')'
FROM ({ORDER_OUTCOMES})
"""

PRINTED_RESULTS = f"""
SELECT 'stream_hot_items' AS job, label || '> ' || report AS printed FROM ({HOT_ITEM_REPORTS})
UNION ALL
SELECT 'stream_hot_urls', report FROM ({HOT_URL_REPORTS})
UNION ALL
SELECT CASE label WHEN 'loginFail' THEN 'stream_login_fail'
                  WHEN 'Login Fail WithCep' THEN 'stream_login_fail_pattern'
                  ELSE 'stream_order_timeout' END, line
FROM ({ALERT_LINES})
"""

PENDING_EVENTS = f"""
SELECT 'login' AS detector, seq, user_id AS entity_id, event_time
FROM login_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY user_id) AND event_type = 'fail'
UNION ALL
SELECT 'order', create_seq, order_id, create_time FROM ({FIRST_PAYMENTS})
WHERE pay_time IS NULL
    AND create_time + 900 > (SELECT max(event_time) FROM order_events WHERE order_id IS NOT NULL)
"""
