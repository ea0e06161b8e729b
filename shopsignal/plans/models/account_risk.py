"""Predict account takeover risk from login history, using support team reviews as labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import DAY
from shopsignal.operators.joins import skew_aware_lookup_join
from shopsignal.plans.logins.attempts import is_failure, is_success
from shopsignal.plans.logins.triage import detect_suspected_takeovers
from shopsignal.plans.models.training import (
    get_last_date_start,
    train_classifier,
    with_probability,
)
from shopsignal.sources.feeds import ACCOUNT_REVIEWS, LOGIN_EVENTS
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path, materialize, create_scratch_dir

_HOLDOUT_DAYS = 2


def get_account_labels(reviews: DataFrame) -> DataFrame:
    """Return each account's label from its latest review with no null fields.

    ``review_group`` is ``held_out`` if that review falls on the last two dates, otherwise ``train``.
    """
    valid_reviews = reviews.filter(all_not_null(*reviews.columns))
    holdout_start = (
        get_last_date_start(valid_reviews, "review_time") - (_HOLDOUT_DAYS - 1) * DAY
    )
    split = F.when(F.max("review_time") >= holdout_start, "held_out").otherwise("train")
    latest_label = F.max_by("compromised", F.struct("review_time", "review_id"))
    return valid_reviews.groupBy("user_id").agg(
        split.alias("review_group"), latest_label.alias("compromised")
    )


def aggregate_login_history(logins: DataFrame) -> DataFrame:
    """Aggregate attempt counts, source IP risk metrics and suspected takeovers per account."""
    user_ip_counts = materialize(
        logins.filter(all_not_null("user_id"))
        .groupBy("user_id", "ip")
        .agg(F.count_if(is_failure()), F.count_if(is_success()))
        .toDF("user_id", "ip", "failures", "successes"),
        "logins-by-address",
    )
    has_ip_success = all_not_null("ip") & (F.col("successes") > 0)
    ip_stats = user_ip_counts.groupBy("ip").agg(
        F.count_if((F.col("failures") > 0) & ~has_ip_success).alias("accounts_denied"),
        (F.sum("failures") / (F.sum("failures") + F.sum("successes") + 2)).alias(
            "failure_share"
        ),
    )
    account_stats = (
        skew_aware_lookup_join(user_ip_counts, ip_stats, ["ip"])
        .groupBy("user_id")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("successes").alias("successes"),
            F.count_if(has_ip_success).alias("entry_addresses"),
            F.max(F.when(has_ip_success, F.col("accounts_denied"))).alias(
                "worst_entry_denials"
            ),
            F.max(F.when(has_ip_success, F.col("failure_share"))).alias(
                "worst_entry_failure_share"
            ),
        )
    )
    max_new_ip_failures = F.max(F.when(F.col("new_ip"), F.col("fail_count")))
    takeover_stats = (
        detect_suspected_takeovers(logins)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("forced_entries"),
            max_new_ip_failures.alias("guesses_from_new_address"),
        )
    )
    return account_stats.join(takeover_stats, "user_id", "left")


def predict_account_risk(
    logins: DataFrame, reviews: DataFrame, model_path: str, train: bool = True
) -> DataFrame:
    """Return the predicted ``risk`` and label, if any, for every account with a login attempt.

    If ``train`` is true, first fit the model on the training split and save it.
    Otherwise, use the saved model.
    """
    accounts = aggregate_login_history(logins).join(
        get_account_labels(reviews), "user_id", "left"
    )
    accounts = materialize(
        accounts.fillna("unreviewed", "review_group"), "account-histories"
    )
    if train:
        training_set = accounts.filter(F.col("review_group") == "train")
        train_classifier(training_set, _build_features(), "compromised", model_path)
    scored = with_probability(accounts, _build_features(), model_path, "risk")
    return scored.select("user_id", "review_group", "compromised", "risk")


def score_accounts(
    spark: SparkSession,
    login_path: str,
    review_path: str,
    model_path: str,
    output_path: str,
    *,
    train: bool = True,
) -> None:
    """Write each account's predicted takeover probability to ``predictions``."""
    logins = LOGIN_EVENTS.read(spark, login_path)
    reviews = ACCOUNT_REVIEWS.read(spark, review_path)
    predictions = predict_account_risk(logins, reviews, model_path, train)
    overwrite_table(predictions, join_path(output_path, "predictions"))


def account_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each account's probability of being labelled compromised by support."""
    logins = LOGIN_EVENTS.load(spark, data_dir)
    reviews = ACCOUNT_REVIEWS.load(spark, data_dir)
    return predict_account_risk(
        logins, reviews, create_scratch_dir(spark, "account-model")
    )


def _build_features() -> list[Column]:
    count_columns = (
        "failures",
        "successes",
        "entry_addresses",
        "worst_entry_denials",
        "forced_entries",
        "guesses_from_new_address",
    )
    failure_rate = F.col("worst_entry_failure_share")
    return [
        *map(F.log1p, count_columns),
        all_not_null("guesses_from_new_address"),
        failure_rate,
        failure_rate**4,
    ]
