"""Test model accuracy on holdout data and check for leakage of future data."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsignal.plans.models.account_risk import (
    account_risk_model,
    predict_account_risk,
)
from shopsignal.plans.models.cart_conversion import (
    cart_conversion_model,
    predict_conversions,
)
from shopsignal.plans.models.order_timeouts import order_timeout_model, predict_timeouts
from shopsignal.plans.models.recommendations import TasteModel, item_recommendations
from shopsignal.plans.models.robots import (
    hot_urls_without_robots,
    robot_client_scores,
    score_clients,
    exclude_robots,
)
from shopsignal.plans.models.segments import segment_shoppers
from shopsignal.plans.models.training import get_last_date_start
from shopsignal.plans.traffic.sql import URL_WINDOW_COUNTS
from shopsignal.sources.feeds import (
    ACCESS_EVENTS,
    ACCOUNT_REVIEWS,
    BEHAVIOR_EVENTS,
    CLIENT_REVIEWS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from tests.helpers import to_row_multiset, create_df, collect_rows, run_sql, write_feeds
from tests.promises import INTERACTIONS, area_under_roc
from tests.shorthand import actions, hits


@pytest.fixture
def large_dir(samples):
    return str(samples / "sf0.1")


def compute_holdout_auc(predictions_df, label_col, score_col):
    return area_under_roc(
        *zip(*collect_rows(predictions_df.select(label_col, score_col)))
    )


def test_cart_conversion_model_meets_min_auc(spark, large_dir):
    assert (
        compute_holdout_auc(
            cart_conversion_model(spark, large_dir), "bought", "probability"
        )
        >= 0.65
    )


def test_order_timeout_model_meets_min_auc(spark, large_dir):
    assert (
        compute_holdout_auc(
            order_timeout_model(spark, large_dir), "timed_out", "probability"
        )
        >= 0.6
    )


@pytest.mark.parametrize(
    ("predict", "feed", "outcome", "least_area"),
    [
        (predict_conversions, BEHAVIOR_EVENTS, "bought", 0.65),
        (predict_timeouts, ORDER_EVENTS, "timed_out", 0.6),
    ],
)
def test_models_meet_min_auc_with_earlier_cutoff(
    spark, large_dir, tmp_path, record_property, predict, feed, outcome, least_area
):
    events_df = feed.load(spark, large_dir)
    earlier_df = events_df.filter(
        F.col("event_time") < get_last_date_start(events_df, "event_time") - 3 * 86_400
    )
    auc = compute_holdout_auc(
        predict(earlier_df, str(tmp_path / "model"), True), outcome, "probability"
    )
    record_property("area_under_roc", auc)
    assert auc >= least_area


def test_account_risk_model_meets_min_auc(spark, large_dir):
    holdout_df = account_risk_model(spark, large_dir).filter(
        "review_group = 'held_out'"
    )
    assert compute_holdout_auc(holdout_df, "compromised", "risk") >= 0.8


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    seen, holdout_pairs = defaultdict(set), set()
    for user, item, is_holdout in collect_rows(run_sql(sample_dir, INTERACTIONS)):
        if is_holdout:
            holdout_pairs.add((user, item))
        else:
            seen[user].add(item)
    item_counts = Counter(item for items in seen.values() for item in items)
    popular = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    baseline = {
        (u, item)
        for u in seen
        for item in [i for i in popular if i not in seen[u]][:10]
    }
    personalized = set(
        collect_rows(
            item_recommendations(spark, sample_dir).select("user_id", "item_id")
        )
    )
    assert len(personalized & holdout_pairs) > len(baseline & holdout_pairs)


def test_recommendations_match_brute_force_scoring(spark, tmp_path, tiny_slices):
    pairs = {
        (user, (user * n * n + n) % 40) for user in range(12) for n in range(user * 3)
    }
    rows = [(0, user, item, item % 3 or None, "pv", 0) for user, item in pairs]
    TasteModel.train(create_df(spark, BEHAVIOR_EVENTS.schema, rows), str(tmp_path))

    item_counts = Counter(item for _, item in pairs)
    category_counts = Counter(item % 3 for _, item in pairs)
    preferences = Counter((user, item % 3) for user, item in pairs)

    def get_top_items(user, interaction_count):
        def score(item):
            affinity = preferences[user, item % 3] * (
                item_counts[item] / category_counts[item % 3]
            )
            return (affinity + 5 * (item_counts[item] / len(pairs))) / (
                interaction_count + 5
            )

        unseen = sorted(
            (-score(item), item) for item in item_counts if (user, item) not in pairs
        )
        return [
            (user, i + 1, item, -neg_score)
            for i, (neg_score, item) in enumerate(unseen[:4])
        ]

    user_counts = Counter(user for user, _ in pairs)
    expected = [row for entry in user_counts.items() for row in get_top_items(*entry)]
    assert to_row_multiset(
        TasteModel.load(spark, str(tmp_path)).recommend(top=4)
    ) == to_row_multiset(expected)


@pytest.mark.parametrize(
    ("predict", "feed", "key", "wait_seconds"),
    [
        (predict_conversions, BEHAVIOR_EVENTS, "cart_seq", 1),
        (predict_timeouts, ORDER_EVENTS, "create_seq", 60),
    ],
)
def test_predictions_ignore_future_rows_and_match_saved_model(
    spark, sample_dir, tmp_path, predict, feed, key, wait_seconds
):
    def get_probs(df, model_name, train):
        predictions_df = predict(df, str(tmp_path / model_name), train)
        return dict(collect_rows(predictions_df.select(key, "probability")))

    events_df = feed.load(spark, sample_dir)
    noon = get_last_date_start(events_df, "event_time") + 43_200
    early_df = events_df.filter(F.col("event_time") <= noon - wait_seconds)
    early_seqs = {row.seq for row in early_df.collect()}
    expected = {
        seq: p
        for seq, p in get_probs(events_df, "all", True).items()
        if seq in early_seqs
    }
    assert expected

    morning_df = events_df.filter(F.col("event_time") < noon)
    for actual in (
        get_probs(morning_df, "morning", True),
        get_probs(morning_df, "all", False),
    ):
        assert {seq: actual[seq] for seq in expected} == pytest.approx(expected)


def test_holdout_labels_do_not_affect_risk_scores(spark, sample_dir, tmp_path):
    logins = LOGIN_EVENTS.load(spark, sample_dir)
    reviews = ACCOUNT_REVIEWS.load(spark, sample_dir)
    before = predict_account_risk(logins, reviews, str(tmp_path / "before")).collect()
    is_holdout = F.col("user_id").isin(
        [r.user_id for r in before if r.review_group == "held_out"]
    )
    flipped_df = reviews.withColumn("compromised", F.col("compromised") != is_holdout)
    after_df = predict_account_risk(logins, flipped_df, str(tmp_path / "after"))
    expected_risks = {row.user_id: row.risk for row in before}
    assert dict(collect_rows(after_df.select("user_id", "risk"))) == pytest.approx(
        expected_risks
    )


@pytest.mark.parametrize("history", ["1v0 2v0", "1v0 2v0 3v0 3b0"])
def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(spark, history):
    rows = collect_rows(
        segment_shoppers(create_df(spark, BEHAVIOR_EVENTS.schema, actions(history)))
    )
    assert len({row[5] for row in rows}) == len({row[1:5] for row in rows})


def test_flags_robots_but_not_humans_or_shared_gateway(spark):
    # Synthetic clients: humans, including those behind the gateway, fetch pages and their assets.
    def make_visit(ip, start_minute, page_count):
        times = [(start_minute * 60 + page * 25) * 1000 for page in range(page_count)]
        return hits("/page", *times, ip=ip) + hits("/static/a.css", *times[::2], ip=ip)

    humans = [
        row for n in range(150) for row in make_visit(f"person-{n}", n * 9, 1 + n % 12)
    ]
    visits = {f"user-{n}": make_visit("gateway", n * 20, 8) for n in range(60)}
    gateway = [
        (*row[:2], name, *row[3:]) for name, rows in visits.items() for row in rows
    ]
    crawler = hits("/item", *range(0, 20_000_000, 20_000), ip="crawler")
    flooder = hits("/offer", *range(0, 60_000, 300), ip="flooder")
    requests_df = create_df(
        spark, ACCESS_EVENTS.schema, humans + gateway + crawler + flooder
    )

    scores_df = score_clients(requests_df)
    assert {row.ip for row in scores_df.filter("is_robot").collect()} == {
        "crawler",
        "flooder",
    }
    assert to_row_multiset(
        exclude_robots(requests_df, scores_df).select(requests_df.columns)
    ) == to_row_multiset(humans + gateway)


def test_robot_scores_meet_min_auc_on_review_labels(spark, large_dir, record_property):
    reviews_df = CLIENT_REVIEWS.load(spark, large_dir).filter("robot IS NOT NULL")
    labeled_df = robot_client_scores(spark, large_dir).join(reviews_df, "ip")
    auc = compute_holdout_auc(labeled_df, "robot", "robot_score")
    record_property("area_under_roc", auc)
    assert auc >= 0.8


def test_hot_urls_without_robots_match_sql_ranking_of_remaining_clients(
    spark, sample_dir, tmp_path
):
    ranking_sql = f"""
    SELECT window_end_ms,
           row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url) AS n, url, cnt
    FROM ({URL_WINDOW_COUNTS}) QUALIFY n <= 5
    """
    robots = {
        row.ip
        for row in robot_client_scores(spark, sample_dir).filter("is_robot").collect()
    }
    human_rows = [
        row
        for row in collect_rows(ACCESS_EVENTS.load(spark, sample_dir))
        if row[1] not in robots
    ]
    expected = to_row_multiset(
        run_sql(write_feeds(tmp_path, {ACCESS_EVENTS: human_rows}), ranking_sql)
    )
    assert expected != to_row_multiset(run_sql(sample_dir, ranking_sql))
    assert to_row_multiset(hot_urls_without_robots(spark, sample_dir)) == expected
