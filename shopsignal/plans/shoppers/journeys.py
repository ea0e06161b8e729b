"""Shopper journeys: view-to-cart-to-purchase funnels and item-to-item transitions.

Events with the same ``seq`` are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import DAY, HOUR, MINUTE
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.ranking import top_n_by_count
from shopsignal.operators.sequences import EVENT_ORDER, match_followed_by
from shopsignal.operators.timeline import Timeline, following, previous
from shopsignal.plans.shoppers.actions import BUY, CART, FAVOURITE, VIEW, is_action
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.sources.sinks import read_table
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.patterns import Pattern, WatermarkStep, add_pattern_query
from shopsignal.streaming.replay import ReplaySource, replay

CART_DEADLINE_SECONDS = HOUR
ABANDONED_CART_SCHEMA = (
    "cart_seq bigint, user_id bigint, item_id bigint, cart_time bigint"
)

_USER_ITEM_KEYS = ["user_id", "item_id"]


def compute_item_funnel(events: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Count the users who reach each funnel stage per item: view, add to cart, then purchase.

    All stages must occur less than ``within_seconds`` after a view. Only the last view before and
    the first purchase after each cart event are checked, since they give the shortest interval.
    """
    funnel_events = (
        Timeline.of(
            _select_valid_actions(events, VIEW, CART, BUY), _USER_ITEM_KEYS, EVENT_ORDER
        )
        .scan_distinct(
            view=previous("event_time", where=is_action(VIEW)),
            buy=following("event_time", where=is_action(BUY)),
        )
        .rows
    )
    deadline = F.col("view.event_time") + within_seconds
    stage_conditions = {
        "viewers": is_action(VIEW),
        "carters": is_action(CART) & (F.col("event_time") < deadline),
        "buyers": is_action(CART) & (F.col("buy.event_time") < deadline),
    }
    return (
        funnel_events.groupBy(_USER_ITEM_KEYS)
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in stage_conditions.items()
            )
        )
        .filter("viewers")
        .groupBy("item_id")
        .agg(*(F.count_if(name).alias(name) for name in stage_conditions))
    )


def rank_next_items(
    events: DataFrame, max_gap_seconds: int = 30 * MINUTE, top: int = 3
) -> DataFrame:
    """For each item, rank the other items that users most often view immediately after it."""
    views = (
        Timeline.of(
            _select_valid_actions(events, VIEW).drop("behavior"),
            ["user_id"],
            EVENT_ORDER,
        )
        .scan_distinct(next=following("item_id", "event_time"))
        .rows
    )
    is_transition = (F.col("next.item_id") != F.col("item_id")) & (
        F.col("next.event_time") - F.col("event_time") <= max_gap_seconds
    )
    transition_counts = (
        views.filter(is_transition)
        .groupBy("item_id", F.col("next.item_id").alias("next_item_id"))
        .agg(F.count("*").alias("moves"))
    )
    item_totals = transition_counts.groupBy("item_id").agg(
        F.sum("moves").alias("all_moves")
    )
    return (
        top_n_by_count(
            transition_counts, ["item_id"], "next_item_id", top, count="moves"
        )
        .join(item_totals, "item_id")
        .withColumn("move_share", F.col("moves") / F.col("all_moves"))
        .drop("all_moves")
    )


def compute_cart_outcomes(
    events: DataFrame,
    deadline_seconds: int = CART_DEADLINE_SECONDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each cart event with its ``buy_time``, null if not purchased before the deadline.

    Columns listed in ``carry`` are passed through to the output.
    """
    carts = match_followed_by(
        _select_valid_actions(events, CART, BUY, carry=carry),
        _USER_ITEM_KEYS,
        is_action(CART),
        is_action(BUY),
        deadline_seconds,
        has_copies=True,
    )
    return carts.select(
        F.col("seq").alias("cart_seq"),
        *_USER_ITEM_KEYS,
        F.col("event_time").alias("cart_time"),
        F.col("follow_time").alias("buy_time"),
        *carry,
    )


def find_abandoned_carts(
    events: DataFrame, deadline_seconds: int = CART_DEADLINE_SECONDS
) -> DataFrame:
    """Return cart events where the user did not purchase the item before the deadline."""
    return (
        compute_cart_outcomes(events, deadline_seconds)
        .filter(F.isnull("buy_time"))
        .drop("buy_time")
    )


def find_purchased_favourites(events: DataFrame) -> DataFrame:
    """Return favourites the user later purchased (no deadline), with the time to purchase."""
    favourites = match_followed_by(
        _select_valid_actions(events, FAVOURITE, BUY),
        _USER_ITEM_KEYS,
        is_action(FAVOURITE),
        is_action(BUY),
        has_copies=True,
    )
    return favourites.filter(all_not_null("follow_time")).select(
        F.col("seq").alias("fav_seq"),
        *_USER_ITEM_KEYS,
        F.col("event_time").alias("fav_time"),
        (F.col("follow_time") - F.col("event_time")).alias("wait_seconds"),
    )


def live_abandoned_carts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    deadline_seconds: int = CART_DEADLINE_SECONDS,
    delay_seconds: int = 0,
) -> LiveJob:
    """Emit each cart event in the shopper stream once its deadline passes without a purchase."""
    job = LiveJob(spark, checkpoint_path)
    pattern = Pattern(
        lambda step: _resolve_carts(step, deadline_seconds), is_action(CART, BUY)
    )
    events = BEHAVIOR_EVENTS.read_stream(spark, input_path)
    add_pattern_query(job, [events], pattern, output_path, delay_seconds=delay_seconds)
    return job


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's funnel, showing drop-off from view to cart and from cart to purchase."""
    return compute_item_funnel(BEHAVIOR_EVENTS.load(spark, data_dir))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top three next-viewed items within a session, for "see also" links."""
    return rank_next_items(BEHAVIOR_EVENTS.load(spark, data_dir))


def favourite_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each favourite that converted to a purchase, with the time to purchase."""
    return find_purchased_favourites(BEHAVIOR_EVENTS.load(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical cart events with no purchase within an hour."""
    return find_abandoned_carts(BEHAVIOR_EVENTS.load(spark, data_dir))


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events through the streaming job and return carts with no purchase within an hour."""
    replay_source = ReplaySource(BEHAVIOR_EVENTS.load(spark, data_dir), "event_time")
    return read_table(
        spark, replay(live_abandoned_carts, replay_source), ABANDONED_CART_SCHEMA
    )


def _resolve_carts(
    step: WatermarkStep, deadline_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the abandoned carts and the pending rows to keep in state.

    State holds only unpurchased carts that have not expired and events ahead of the watermark.
    """
    is_ready = step.has_passed("event_time")
    unpurchased = step.cached(
        find_abandoned_carts(step.events.filter(is_ready), deadline_seconds)
    )
    is_expired = step.has_passed(F.col("cart_time") + (deadline_seconds - 1))
    open_carts = unpurchased.filter(~is_expired).toDF(
        "seq", *_USER_ITEM_KEYS, "event_time"
    )
    pending = union_by_name(
        open_carts.withColumn("behavior", F.lit(CART)), step.events.filter(~is_ready)
    )
    return unpurchased.filter(is_expired), pending


def _select_valid_actions(
    events: DataFrame, *action_types: str, carry: Sequence[str] = ()
) -> DataFrame:
    valid_events = events.filter(
        is_action(*action_types) & all_not_null(*_USER_ITEM_KEYS, "event_time")
    )
    return valid_events.select(
        "seq", *_USER_ITEM_KEYS, "behavior", "event_time", *carry
    )
