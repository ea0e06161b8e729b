"""Personalized item recommendations based on each user's category preferences.

The next item is modeled in two stages: sample a category from the user's preferences, then an item
by its popularity in that category. Preferences are smoothed with a global prior, whose influence
shrinks as the user's history grows. Interactions are deduplicated by user and item.

Items within a category rank the same for every user. A user's top N unseen items are therefore
within the first (seen items + N) positions of their categories' popularity lists or the global
list. Scoring only those candidates gives the exact top N at a cost linear in the history size,
without a cross join of users and items.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.operators.ranking import RANK, top_n
from shopsignal.operators.timeline import Timeline, sum_before
from shopsignal.plans.models.training import get_last_date_start
from shopsignal.plans.shoppers.actions import ACTIONS, is_action
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path, materialize, create_scratch_dir

# Weight of the global prior, as a pseudo-count of items in the user's history.
_PRIOR_ITEMS = 5.0

# Popularity lists are keyed by category ID. These sentinels are outside that column's 32-bit range.
_NO_CATEGORY = 2**32
_GLOBAL_CATEGORY = 2**32 + 1

_POSITIONS_PER_PAGE = 64


@dataclass(frozen=True)
class TasteModel:
    """A trained category preference model, stored as three tables.

    Attributes:
        lists: each item's position (``place``) and popularity share, by category and globally.
        tastes: each user's count of seen items, per list and in total.
        seen: the distinct user-item pairs in the training data.
    """

    lists: DataFrame
    tastes: DataFrame
    seen: DataFrame

    @classmethod
    def train(cls, interactions: DataFrame, path: str) -> "TasteModel":
        """Train on the output of :func:`filter_valid_interactions` and save to ``path``."""
        spark = interactions.sparkSession
        overwrite_table(
            interactions.select("user_id", "item_id").distinct(),
            join_path(path, "seen"),
        )
        seen = spark.read.parquet(join_path(path, "seen"))
        item_stats = materialize(
            _compute_item_stats(interactions, seen), "item-popularity"
        )
        overwrite_table(
            _build_popularity_lists(item_stats, seen.count()), join_path(path, "lists")
        )
        overwrite_table(
            _compute_user_preferences(seen, item_stats), join_path(path, "tastes")
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        """Load the model that :meth:`train` saved at ``path``."""
        return cls(
            *(
                spark.read.parquet(join_path(path, name))
                for name in ("lists", "tastes", "seen")
            )
        )

    def recommend(self, top: int = 10) -> DataFrame:
        """Return each user's ``top`` unseen items by ``score``, the next-item probability."""
        category_weight = F.when(
            F.col("list") != _GLOBAL_CATEGORY, F.col("seen_in_list")
        ).otherwise(0)
        raw_score = category_weight * F.col("category_share") + _PRIOR_ITEMS * F.col(
            "shop_share"
        )
        score = raw_score / (F.col("seen_in_all") + _PRIOR_ITEMS)
        candidates = (
            _explode_positions(
                self.tastes, last_place=F.col("seen_in_list") + (top - 1)
            )
            .join(self.lists, ["list", "place"])
            .select("user_id", "item_id", score.alias("score"))
        )
        unseen = (
            union_by_name(candidates, self.seen)
            .groupBy("user_id", "item_id")
            .agg(
                F.max("score").alias("score"),
                F.bool_and(all_not_null("score")).alias("is_unseen"),
            )
            .filter("is_unseen")
        )
        ranking = top_n(unseen, ["user_id"], [F.desc("score"), "item_id"], top)
        return ranking.select("user_id", RANK, "item_id", "score")


def filter_valid_interactions(events: DataFrame) -> DataFrame:
    """Keep view, cart, favourite and buy events with a non-null user, item and event time."""
    return events.filter(
        is_action(*ACTIONS) & all_not_null("user_id", "item_id", "event_time")
    )


def recommend_items(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    *,
    top: int = 10,
    train: bool = True,
) -> None:
    """Optionally train on all dates, then write each user's top items to ``recommendations``."""
    if train:
        TasteModel.train(
            filter_valid_interactions(BEHAVIOR_EVENTS.read(spark, input_path)),
            model_path,
        )
    recommendations = TasteModel.load(spark, model_path).recommend(top)
    overwrite_table(recommendations, join_path(output_path, "recommendations"))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, training on all dates except the last."""
    interactions = filter_valid_interactions(BEHAVIOR_EVENTS.load(spark, data_dir))
    history = interactions.filter(
        F.col("event_time") < get_last_date_start(interactions, "event_time")
    )
    return TasteModel.train(
        history, create_scratch_dir(spark, "taste-model")
    ).recommend()


def _explode_positions(preferences: DataFrame, last_place: Column) -> DataFrame:
    """Explode positions 0 to ``last_place``, rebalancing by page to avoid skew from crawlers."""
    page_start = F.col("page_start")
    page_end = F.least(last_place, page_start + (_POSITIONS_PER_PAGE - 1))
    page_starts = F.sequence(F.lit(0), last_place, F.lit(_POSITIONS_PER_PAGE))
    pages = preferences.withColumn("page_start", F.explode(page_starts)).hint(
        "rebalance"
    )
    return pages.withColumn("place", F.explode(F.sequence(page_start, page_end)))


def _compute_item_stats(interactions: DataFrame, seen: DataFrame) -> DataFrame:
    """Return each item's count of distinct ``users`` and its latest non-null ``category``."""
    recency_key = F.when(
        all_not_null("category_id"), F.struct("last_time", "category_id")
    )
    category = F.coalesce(F.max_by("category_id", recency_key), F.lit(_NO_CATEGORY))
    categories = (
        interactions.groupBy("item_id", "category_id")
        .agg(F.max("event_time").alias("last_time"))
        .groupBy("item_id")
        .agg(category.alias("category"))
    )
    return (
        seen.groupBy("item_id")
        .agg(F.count("*").alias("users"))
        .join(categories, "item_id")
    )


def _build_popularity_lists(item_stats: DataFrame, user_item_count: int) -> DataFrame:
    category_totals = item_stats.groupBy("category").agg(
        F.sum("users").alias("category_users")
    )
    entries = skew_aware_lookup_join(item_stats, category_totals, ["category"]).select(
        F.explode(F.array("category", F.lit(_GLOBAL_CATEGORY))).alias("list"),
        "item_id",
        (-F.col("users")).alias("unpopularity"),
        (F.col("users") / F.col("category_users")).alias("category_share"),
        (F.col("users") / user_item_count).alias("shop_share"),
    )
    ordered = Timeline.of(
        materialize(entries, "item-lists"), ["list"], ["unpopularity", "item_id"]
    )
    return ordered.scan(place=sum_before(F.lit(1))).rows.drop("unpopularity")


def _compute_user_preferences(seen: DataFrame, item_stats: DataFrame) -> DataFrame:
    entries = seen.join(item_stats, "item_id").select(
        "user_id", F.explode(F.array("category", F.lit(_GLOBAL_CATEGORY))).alias("list")
    )
    list_counts = entries.groupBy("user_id", "list").agg(
        F.count("*").alias("seen_in_list")
    )
    user_totals = seen.groupBy("user_id").agg(F.count("*").alias("seen_in_all"))
    return skew_aware_lookup_join(list_counts, user_totals, ["user_id"])
