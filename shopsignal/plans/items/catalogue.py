"""Item category history and market basket analysis, derived from the shopper feed."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import utc_date
from shopsignal.operators.sequences import EVENT_ORDER
from shopsignal.operators.timeline import Timeline, following, previous, sum_before
from shopsignal.plans.shoppers.actions import BUY, is_action
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.storage import Workspace, materialize


def build_category_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each item's category, with versions numbered from 1.

    Each run of consecutive records with the same category is one version, valid until the next one
    starts. The latest version is open-ended. Duplicate records count once. Versions are assigned
    in a sliced scan, so a hot item is never processed by a single task.
    """
    columns = ["item_id", "category_id", *EVENT_ORDER]
    category = F.col("category_id")
    new_version_flag = F.col("starts")
    records = (
        Timeline.of(
            events.filter(all_not_null(*columns)).select(columns),
            ["item_id"],
            EVENT_ORDER,
        )
        .for_chained_scans()
        .scan_distinct(
            before=previous(category), after=following(category, "event_time")
        )
        .with_columns(
            starts=(~category.eqNullSafe(F.col("before.category_id"))).cast("bigint")
        )
        .scan(earlier_versions=sum_before(new_version_flag))
        .rows
    )
    replaced_at = F.when(
        F.col("after.category_id") != category, F.col("after.event_time")
    )
    version = (F.col("earlier_versions") + new_version_flag).alias("version")
    return records.groupBy("item_id", version, category).agg(
        F.min("event_time").alias("valid_from"),
        F.max(replaced_at).alias("valid_to"),
        F.count("*").alias("event_count"),
    )


def mine_association_rules(
    events: DataFrame, min_baskets: int = 2, one_in: int = 10_000
) -> DataFrame:
    """Mine association rules from baskets, the sets of items that one user buys on one date.

    An itemset is frequent if it appears in at least ``min_baskets`` baskets and has a support of at
    least ``1 / one_in``. Each item in a frequent itemset yields a rule, with that item as the
    consequent and the others as the antecedent. Mining uses parallel FP-growth, whose tasks hold
    prefix trees of frequent items rather than baskets.
    """
    purchases = events.filter(
        is_action(BUY) & all_not_null("user_id", "item_id", "event_time")
    )
    baskets = purchases.groupBy("user_id", utc_date("event_time").alias("event_date"))
    with Workspace(events.sparkSession, "baskets") as workspace:
        baskets = workspace.table(
            baskets.agg(F.collect_set("item_id").alias("items")).select("items")
        )
        num_baskets = max(baskets.count(), 1)
        min_freq = max(min_baskets, -(-num_baskets // one_in))

        # Subtract 0.5 so that rounding cannot raise the minimum support count.
        itemsets = (
            FPGrowth(minSupport=min(1.0, (min_freq - 0.5) / num_baskets))
            .fit(baskets)
            .freqItemsets
        )
        frequent_itemsets = itemsets.filter(F.col("freq") >= min_freq).withColumn(
            "items", F.sort_array("items")
        )
        frequent_itemsets = materialize(frequent_itemsets, "frequent-items")

    item_counts = frequent_itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS item_id", "freq AS of_item"
    )
    rules = (
        frequent_itemsets.filter("size(items) > 1")
        .withColumn("item_id", F.explode("items"))
        .selectExpr(
            "array_remove(items, item_id) AS given", "item_id", "freq AS baskets"
        )
        .join(frequent_itemsets.toDF("given", "of_given"), "given")
    )
    confidence = F.col("baskets") / F.col("of_given")
    return rules.join(item_counts, "item_id").select(
        F.array_join(F.col("given").cast("array<string>"), ",").alias("given_items"),
        "item_id",
        "baskets",
        confidence.alias("confidence"),
        (confidence / (F.col("of_item") / num_baskets)).alias("lift"),
    )


def item_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's categories and their validity periods, derived from the shopper feed."""
    return build_category_history(BEHAVIOR_EVENTS.load(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules, with confidence and lift, for items bought together on one day."""
    return mine_association_rules(BEHAVIOR_EVENTS.load(spark, data_dir))
