"""Site navigation graph, with an edge for every observed page transition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators.graphs.distances import compute_shortest_distances
from shopsignal.operators.graphs.pagerank import pagerank
from shopsignal.plans.traffic.visits import page_steps
from shopsignal.sources.feeds import ACCESS_EVENTS
from shopsignal.storage import materialize

HOME_PAGE = "/"


def compute_pagerank(requests: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank ``score`` over page transitions, excluding self-loops."""
    edges = _count_page_transitions(requests).filter(F.col("source") != F.col("target"))
    return pagerank(edges, damping).withColumnRenamed("node", "url")


def compute_click_depths(requests: DataFrame, home_url: str = HOME_PAGE) -> DataFrame:
    """Compute each requested page's minimum click depth from ``home_url``; null if unreachable."""
    transitions = materialize(_count_page_transitions(requests), "page-steps")
    pages = transitions.select(F.col("source").alias("node")).distinct()
    edges = transitions.filter(F.col("source") != F.col("target"))
    distances = compute_shortest_distances(
        pages.filter(F.col("node") == home_url), edges
    )
    return pages.join(distances, "node", "left").toDF("url", "depth")


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank on the navigation graph, rather than by raw hit count."""
    return compute_pagerank(ACCESS_EVENTS.load(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's click depth from the home page, based on observed transitions."""
    return compute_click_depths(ACCESS_EVENTS.load(spark, data_dir))


def _count_page_transitions(requests: DataFrame) -> DataFrame:
    """Count transitions per source and target page. The target is null at the end of a visit."""
    transitions = page_steps(requests).withColumnsRenamed(
        {"url": "source", "next_url": "target"}
    )
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
