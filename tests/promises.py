"""Property checks that validate approximate and ML reports against exact computations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsignal.plans.orders import sql as orders
from shopsignal.plans.shoppers import sql as shoppers
from shopsignal.plans.traffic import sql as traffic
from tests.helpers import to_row_multiset, collect_rows, run_sql

INTERACTIONS = """
SELECT user_id, item_id, event_time // 86400 = max(event_time // 86400) OVER () AS held_out
FROM behavior_events
WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
    AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_time IS NOT NULL
"""


def area_under_roc(labels, scores) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    negatives = sorted(score for label, score in zip(labels, scores) if not label)
    positives = [score for label, score in zip(labels, scores) if label]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def exact_pagerank(edges, damping=0.85) -> dict:
    """Solve for the PageRank stationary distribution using the dense transition matrix."""
    index = {
        node: i
        for i, node in enumerate({endpoint for edge in edges for endpoint in edge[:2]})
    }
    if not index:
        return {}
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), (1 - damping) / len(index))
    return dict(
        zip(
            index,
            np.linalg.solve(np.eye(len(index)) - damping * transitions.T, teleport),
        )
    )


def _is_close_count(estimate, exact) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def _are_probabilities(result, column) -> bool:
    return all(0 <= value <= 1 for value in result[column].to_pylist())


def heavy_urls_are_found(result, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(run_sql(data_dir, traffic.EXACT_HOURLY_URL_HITS))
    }
    reported = {row[:2]: row[2:] for row in collect_rows(result)}
    assert len(reported) == result.num_rows
    assert {
        key for key, (hits, total) in exact.items() if hits * 50 >= total
    } <= reported.keys()
    for key, (estimate, hour_hits) in reported.items():
        hits, total = exact[key]
        assert hour_hits == total
        assert abs(estimate - hits) <= total / 100 <= hits


def viewer_estimates_are_close(result, data_dir):
    exact = collect_rows(run_sql(data_dir, shoppers.EXACT_ROLLING_VIEWERS))
    for actual, expected in zip(
        sorted(collect_rows(result)), sorted(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert all(map(_is_close_count, actual[3:], expected[3:]))


def visitor_estimates_are_close(result, data_dir):
    exact = collect_rows(run_sql(data_dir, traffic.EXACT_VISITORS))
    for actual, expected in zip(
        sorted(collect_rows(result)), sorted(exact), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert _is_close_count(actual[2], expected[2])


def dwell_quantiles_have_the_right_ranks(result, data_dir):
    dwell_times = defaultdict(list)
    for url, dwell_time in sorted(collect_rows(run_sql(data_dir, traffic.PAGE_DWELLS))):
        dwell_times[url].append(dwell_time)
    assert sorted(result["url"].to_pylist()) == list(dwell_times)
    for url, count, *estimates in collect_rows(result):
        assert count == len(dwell_times[url])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(dwell_times[url], estimate)
            upper_rank = bisect_right(dwell_times[url], estimate)
            assert lower_rank < upper_rank
            assert lower_rank / count - 0.005 <= quantile <= upper_rank / count + 0.005


def page_scores_solve_the_walk(result, data_dir):
    exact = exact_pagerank(collect_rows(run_sql(data_dir, traffic.PAGE_TRANSITIONS)))
    assert result.num_rows == len(exact)
    assert dict(collect_rows(result)) == pytest.approx(exact, rel=1e-6)


def recommendations_are_ten_unseen_items(result, data_dir):
    seen_by_user = defaultdict(set)
    recommendations = defaultdict(list)
    for user, item, held_out in collect_rows(run_sql(data_dir, INTERACTIONS)):
        if not held_out:
            seen_by_user[user].add(item)
    for user, rank, item, score in sorted(collect_rows(result)):
        recommendations[user].append((-score, item))
        assert rank == len(recommendations[user])
    assert recommendations.keys() <= seen_by_user.keys()
    known_items = set().union(*seen_by_user.values())
    for user, seen_items in seen_by_user.items():
        unseen_items = known_items - seen_items
        recommended_items = {item for _, item in recommendations[user]}
        assert recommended_items <= unseen_items
        assert (
            len(recommendations[user])
            == len(recommended_items)
            == min(10, len(unseen_items))
        )
        assert recommendations[user] == sorted(recommendations[user])


def every_last_cart_is_predicted(result, data_dir):
    expected_sql = f"""
    SELECT cart_seq, user_id, item_id, bought FROM ({shoppers.CART_OUTCOMES})
    WHERE cart_time // 86400 = (
        SELECT max(event_time) // 86400 FROM behavior_events
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
    """
    assert to_row_multiset(result.drop_columns("probability")) == to_row_multiset(
        run_sql(data_dir, expected_sql)
    )
    assert _are_probabilities(result, "probability")


def every_last_waiting_order_is_predicted(result, data_dir):
    expected_sql = f"""
    SELECT create_seq, order_id, label = 'timeout' FROM ({orders.ORDER_OUTCOMES})
    WHERE coalesce(pay_time - create_time >= 60, true) AND create_time // 86400 = (
        SELECT max(event_time) // 86400 FROM order_events WHERE order_id IS NOT NULL)
    """
    assert to_row_multiset(result.drop_columns("probability")) == to_row_multiset(
        run_sql(data_dir, expected_sql)
    )
    assert _are_probabilities(result, "probability")


def every_account_has_a_risk(result, data_dir):
    expected_sql = """
    WITH verdicts AS (
        SELECT user_id, compromised, max(review_time) OVER () // 86400 AS last_day,
               if(review_time // 86400 >= last_day - 1, 'held_out', 'train') AS use
        FROM account_reviews WHERE COLUMNS(*) IS NOT NULL
        WINDOW newest_first AS (PARTITION BY user_id ORDER BY review_time DESC, review_id DESC)
        QUALIFY row_number() OVER newest_first = 1
    )
    SELECT DISTINCT user_id, coalesce(use, 'unreviewed'), compromised
    FROM login_events LEFT JOIN verdicts USING (user_id) WHERE user_id IS NOT NULL
    """
    assert to_row_multiset(result.drop_columns("risk")) == to_row_multiset(
        run_sql(data_dir, expected_sql)
    )
    assert _are_probabilities(result, "risk")


def forecast_beats_the_day_before(result, data_dir):
    hourly_views_sql = """
    SELECT category_id, event_time // 3600 * 3600, count(*) FROM behavior_events
    WHERE behavior = 'pv' AND category_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """
    views = Counter(
        {row[:2]: row[2] for row in collect_rows(run_sql(data_dir, hourly_views_sql))}
    )
    last_day_start = max((hour for _, hour in views), default=0) // 86_400 * 86_400
    categories = {category for category, hour in views if hour < last_day_start}
    hours = range(last_day_start, last_day_start + 86_400, 3_600)
    rows = collect_rows(result)
    actual_views = ((c, hour, views[c, hour]) for c in categories for hour in hours)
    assert to_row_multiset(row[:3] for row in rows) == to_row_multiset(actual_views)
    assert all(0 <= forecast < float("inf") for *_, forecast in rows)
    if sum(row[2] for row in rows) >= 1_000:
        forecast_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
        assert forecast_error < sum(
            abs(actual - views[c, hour - 86_400]) for c, hour, actual, _ in rows
        )


def segments_group_close_mixes(result, data_dir):
    behavior_ratios_sql = """
    SELECT user_id, avg((behavior = 'pv')::INT), avg((behavior = 'cart')::INT),
           avg((behavior = 'fav')::INT), avg((behavior = 'buy')::INT)
    FROM behavior_events WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND user_id IS NOT NULL
    GROUP BY user_id
    """
    assert to_row_multiset(result.drop_columns("segment")) == to_row_multiset(
        run_sql(data_dir, behavior_ratios_sql)
    )
    rows = collect_rows(result)
    distinct_points = {row[1:5] for row in rows}
    assert len({row[1:] for row in rows}) == len(distinct_points)
    assert {row[5] for row in rows} <= {0, 1, 2, 3}
    if len(distinct_points) >= 100:
        points = np.array([row[1:5] for row in rows])
        segments = np.array([row[5] for row in rows])
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.97
        assert ((points - centroids[segments]) ** 2).sum() <= points.var(
            axis=0
        ).sum() * len(rows) / 2


def every_client_is_scored(result, data_dir):
    expected_sql = """
    SELECT ip, count(DISTINCT seq) FROM access_events
    WHERE ip IS NOT NULL AND url IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY ip
    """
    assert to_row_multiset(result.select(["ip", "hits"])) == to_row_multiset(
        run_sql(data_dir, expected_sql)
    )
    assert all(0 <= score < float("inf") for score in result["robot_score"].to_pylist())


def filtered_ranking_counts_no_more_than_all_hits(result, data_dir):
    all_hits = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(data_dir, traffic.URL_WINDOW_COUNTS))
    }
    assert all(
        0 < count <= all_hits[url, window_end]
        for window_end, _, url, count in collect_rows(result)
    )
    assert (result.num_rows > 0) == bool(all_hits)


PROPERTY_CHECKS = {
    "page_importance": page_scores_solve_the_walk,
    "approx_hot_urls": heavy_urls_are_found,
    "approx_rolling_viewers": viewer_estimates_are_close,
    "stream_approx_visitors": visitor_estimates_are_close,
    "approx_dwell_quantiles": dwell_quantiles_have_the_right_ranks,
    "item_recommendations": recommendations_are_ten_unseen_items,
    "cart_conversion_model": every_last_cart_is_predicted,
    "order_timeout_model": every_last_waiting_order_is_predicted,
    "account_risk_model": every_account_has_a_risk,
    "category_view_forecast": forecast_beats_the_day_before,
    "shopper_segments": segments_group_close_mixes,
    "robot_client_scores": every_client_is_scored,
    "hot_urls_without_robots": filtered_ranking_counts_no_more_than_all_hits,
}
