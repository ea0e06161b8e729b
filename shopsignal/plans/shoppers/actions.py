"""Shopper action types. Matching is exact: ``PV`` or a whitespace-padded ``pv`` is not a view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import to_millis

# Values of the feed's behavior column.
VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"
ACTIONS = (VIEW, CART, FAVOURITE, BUY)

# Maps each report column to the action type it counts.
ACTION_COUNTS = {"views": VIEW, "carts": CART, "favs": FAVOURITE, "buys": BUY}


def is_action(*action_types: str) -> Column:
    """Return a predicate that is true when ``behavior`` is one of ``action_types``."""
    return F.col("behavior").isin(*action_types)


def action_counts() -> dict[str, Column]:
    """Return a count aggregate for each action type, keyed by output column name."""
    return {
        name: F.count_if(is_action(action)) for name, action in ACTION_COUNTS.items()
    }


def filter_item_actions(events: DataFrame) -> DataFrame:
    """Keep events with non-null ``item_id`` and ``event_time``, and add ``event_time_ms``."""
    valid_events = events.filter(all_not_null("item_id", "event_time"))
    return valid_events.withColumn("event_time_ms", to_millis("event_time"))


def filter_item_views(events: DataFrame) -> DataFrame:
    """Return only the view events from :func:`filter_item_actions`."""
    return filter_item_actions(events).filter(is_action(VIEW))
