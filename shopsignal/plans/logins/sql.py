"""DuckDB reference queries for the login reports, run against views named after the feeds."""

_ATTEMPTS = (
    "SELECT * FROM login_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
)

_FAILURES = f"{_ATTEMPTS} AND event_type = 'fail'"


def _build_prior_attempt_sql(attempts_sql: str, window_spec: str) -> str:
    return f"""
    SELECT *, coalesce(event_type = 'fail' AND prior.event_type = 'fail'
                       AND event_time < prior.event_time + 2, false) AS warns
    FROM (SELECT attempt.*, lag(attempt) OVER ({window_spec}) AS prior FROM ({attempts_sql}) attempt)
    """


_BY_USER_ARRIVAL = _build_prior_attempt_sql(
    _ATTEMPTS, "PARTITION BY user_id ORDER BY seq"
)
_BY_USER_TIME = _build_prior_attempt_sql(
    _ATTEMPTS, "PARTITION BY user_id ORDER BY event_time, seq"
)
_BY_TIME = _build_prior_attempt_sql(
    "FROM login_events WHERE event_time IS NOT NULL", "ORDER BY event_time, seq"
)

USER_WARNINGS = f"""
SELECT seq AS last_seq, user_id, prior.event_time AS first_fail_time, event_time AS last_fail_time,
       'login fail' AS warning_msg, 'loginFail' AS label
FROM ({_BY_USER_ARRIVAL}) WHERE warns
"""

PATTERN_WARNINGS = f"""
SELECT seq AS last_seq, prior.user_id AS user_id, prior.event_time AS first_fail_time,
       event_time AS last_fail_time, 'login fail warning' AS warning_msg,
       'Login Fail WithCep' AS label
FROM ({_BY_TIME}) WHERE warns
"""

RAPID_FAILURE_PAIRS = f"""
SELECT seq AS last_seq, prior.seq AS first_seq, user_id, prior.ip AS first_ip, ip AS last_ip,
       prior.event_time AS first_fail_time, event_time AS last_fail_time
FROM ({_BY_USER_TIME}) WHERE warns
"""

CORRECTED_FAILURES = f"""
SELECT prior.seq AS fail_seq, user_id, prior.event_time AS fail_time, event_time AS success_time,
       ip = prior.ip AS same_ip
FROM ({_BY_USER_TIME})
WHERE prior.event_type = 'fail' AND event_type = 'success' AND event_time < prior.event_time + 60
"""

FAILURE_BURSTS = f"""
WITH failures AS ({_FAILURES})
SELECT f.user_id, min(event_time) AS first_fail_time, max(event_time) AS last_fail_time,
       count(*) AS fail_count, 'login fail in 2 seconds for' || count(*) || ' items.' AS warning_msg
FROM failures f ASOF JOIN (SELECT DISTINCT user_id, event_time + 2 AS deadline FROM failures) d
    ON d.user_id = f.user_id AND f.event_time <= d.deadline
GROUP BY f.user_id, deadline HAVING count(*) >= 2
"""

FAILURE_INCIDENTS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT warns) OVER account AS run,
           lead(event_type) OVER account AS next_type
    FROM ({_BY_USER_TIME}) WINDOW account AS (PARTITION BY user_id ORDER BY event_time, seq)
)
SELECT first(seq ORDER BY event_time, seq) AS first_seq, user_id,
       min(event_time) AS first_fail_time, max(event_time) AS last_fail_time,
       count(*) AS fail_count, count(DISTINCT ip) AS ip_count,
       last(next_type ORDER BY event_time, seq) AS next_event_type
FROM numbered GROUP BY user_id, run HAVING count(*) >= 2
"""

DETECTOR_COMPARISON = f"""
WITH flags AS (
    SELECT feed.event_time, feed.warns AS by_pattern, coalesce(account.warns, false) AS by_user
    FROM ({_BY_TIME}) feed LEFT JOIN ({_BY_USER_ARRIVAL}) account USING (seq)
    WHERE feed.event_type = 'fail'
)
SELECT epoch_ms(event_time * 1000)::DATE AS event_date,
       count(*) FILTER (by_user AND by_pattern) AS flagged_by_both,
       count(*) FILTER (by_user AND NOT by_pattern) AS user_only,
       count(*) FILTER (NOT by_user AND by_pattern) AS pattern_only,
       count(*) FILTER (NOT by_user AND NOT by_pattern) AS unflagged
FROM flags GROUP BY ALL
"""

TOP_ATTACKED_ACCOUNTS = f"""
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, user_id) AS rnk,
       user_id, count(*) AS warning_count
FROM (
    SELECT user_id, (last_fail_time // 300 + unnest(range(1, 13))) * 300000 AS window_end_ms
    FROM ({RAPID_FAILURE_PAIRS})
)
GROUP BY window_end_ms, user_id QUALIFY rnk <= 5
"""

SPRAYING_ADDRESSES = f"""
SELECT ip, window_end_ms, count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
       count(*) FILTER (event_type = 'fail') AS fail_count,
       count(*) FILTER (event_type = 'success') AS success_count
FROM (
    SELECT *, (event_time // 60 + unnest(range(1, 11))) * 60000 AS window_end_ms
    FROM ({_ATTEMPTS}) WHERE ip IS NOT NULL
)
GROUP BY ip, window_end_ms HAVING failed_users >= 10
"""

SUSPECTED_TAKEOVERS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER earlier AS run,
           row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY event_time, seq) AS nth
    FROM ({_ATTEMPTS})
    WINDOW earlier AS (PARTITION BY user_id ORDER BY event_time, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT s.seq AS success_seq, s.user_id, s.ip, s.event_time AS success_time, count(*) AS fail_count,
       min(f.event_time) AS first_fail_time, CASE WHEN s.ip IS NOT NULL THEN s.nth = 1 END AS new_ip
FROM numbered s JOIN numbered f ON f.user_id = s.user_id AND f.run = s.run
WHERE s.event_type = 'success' AND f.event_type = 'fail' AND s.event_time - f.event_time < 300
GROUP BY ALL HAVING count(*) >= 3
"""

HELD_BUYS = f"""
SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.event_time AS buy_time, count(*) AS fail_count,
       max(f.event_time) AS last_fail_time
FROM (SELECT DISTINCT * FROM behavior_events WHERE behavior = 'buy') b
JOIN ({_FAILURES}) f ON f.user_id = b.user_id AND b.event_time - f.event_time BETWEEN 0 AND 899
GROUP BY ALL HAVING count(*) >= 2
"""

REQUESTS_AROUND_WARNINGS = f"""
SELECT last_seq, user_id, last_ip AS ip, last_fail_time, count(DISTINCT r.seq) AS request_count,
       count(DISTINCT r.url) AS url_count
FROM ({RAPID_FAILURE_PAIRS})
LEFT JOIN access_events r
    ON r.ip = last_ip AND abs(r.event_time_ms - last_fail_time * 1000) <= 60000
GROUP BY last_seq, user_id, last_ip, last_fail_time
"""

ACCOUNT_RINGS = """
WITH RECURSIVE tried AS (
    SELECT DISTINCT user_id, ip FROM login_events
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip IS NOT NULL
), members (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM tried
    UNION ALL
    SELECT t.user_id, min(offer.ring_id)
    FROM (
        SELECT ip, min(ring_id) AS ring_id FROM members JOIN tried USING (user_id) GROUP BY ip
    ) offer
    JOIN tried t USING (ip) JOIN recurring.members known ON known.user_id = t.user_id
    WHERE offer.ring_id < known.ring_id GROUP BY t.user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips
    FROM members JOIN tried USING (user_id) GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_ips FROM members JOIN rings USING (ring_id)
WHERE ring_users >= 2
"""

ACCOUNT_LOCKOUTS = f"""
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT seq, user_id, event_time, prior.event_time AS first_time FROM ({_BY_USER_TIME})
    WHERE warns),
locks(lock_seq, user_id, lock_time) AS (
    SELECT arg_min(seq, [event_time, seq]), user_id, min(event_time) FROM pairs GROUP BY user_id
    UNION ALL
    SELECT arg_min(seq, [event_time, seq]), user_id, min(event_time)
    FROM locks JOIN pairs USING (user_id) WHERE first_time >= lock_time + 900 GROUP BY user_id)
SELECT lock_seq, locks.user_id, lock_time, lock_time + 900 AS unlock_time,
       count(seq) AS blocked_rows, count(seq) FILTER (event_type = 'fail') AS blocked_failures,
       count(seq) FILTER (event_type = 'success') AS blocked_successes
FROM locks LEFT JOIN login_events later ON later.user_id = locks.user_id
    AND [event_time, seq] > [lock_time, lock_seq] AND event_time < lock_time + 900
GROUP BY ALL
"""
