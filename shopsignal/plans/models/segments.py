"""Segment shoppers by their proportions of view, cart, favourite and buy actions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.plans.shoppers.actions import (
    ACTIONS,
    BUY,
    CART,
    FAVOURITE,
    VIEW,
    is_action,
)
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.storage import materialize

_SHARES = {
    "view_share": VIEW,
    "cart_share": CART,
    "fav_share": FAVOURITE,
    "buy_share": BUY,
}


def action_mix(events: DataFrame) -> DataFrame:
    """Compute the share of each action type per user. Duplicate records are counted."""
    shares = (
        (F.count_if(is_action(action)) / F.count("*")).alias(n)
        for n, action in _SHARES.items()
    )
    return (
        events.filter(is_action(*ACTIONS) & all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*shares)
    )


def segment_shoppers(
    events: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Assign each user a ``segment`` by running k-means on their action mix.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    shoppers = materialize(action_mix(events), "action-mix")
    if shoppers.isEmpty():
        return shoppers.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*_SHARES)).alias("features")

    # Many users have the same mix, so cluster each distinct mix once, weighted by user count.
    distinct_mixes = materialize(shoppers.groupBy(*_SHARES).count(), "distinct-mixes")
    training_set = distinct_mixes.select(features, "count")
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        solver="row",
    )
    models = (k_means.setSeed(seed).fit(training_set) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(shoppers.select("*", features)).drop("features")


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into four behavioral segments, such as browsers and buyers."""
    return segment_shoppers(BEHAVIOR_EVENTS.load(spark, data_dir))
