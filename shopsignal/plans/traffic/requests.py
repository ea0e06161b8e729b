"""Shared definitions of hits, page requests and visits for the traffic reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import MINUTE
from shopsignal.operators.timeline import Timeline

# Web servers can log requests out of order by up to this many seconds.
WATERMARK_DELAY_SECONDS = 60

# Inactivity timeout: a longer gap between a client's page requests starts a new visit.
VISIT_GAP_MS = 30 * MINUTE * 1000

ASSET_PREFIX = "/static/"


def filter_valid_hits(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null URL and event time. Duplicates are retained."""
    return requests.filter(all_not_null("url", "event_time_ms"))


def is_asset() -> Column:
    """Check whether a request is for a static asset (style sheet, script or image)."""
    return F.col("url").startswith(ASSET_PREFIX)


def build_page_timeline(requests: DataFrame) -> Timeline:
    """Build a timeline of each client's page requests in event-time order, retaining duplicates."""
    pages = filter_valid_hits(requests).filter(all_not_null("ip") & ~is_asset())
    pages = pages.select("ip", "event_time_ms", "seq", "url")
    return Timeline.of(pages, ["ip"], ["event_time_ms", "seq"])


def in_same_visit(earlier_time_ms: str, later_time_ms: str) -> Column:
    """Check whether a client's consecutive pages share a visit; false if either time is null."""
    return F.coalesce(
        F.col(later_time_ms) - F.col(earlier_time_ms) <= VISIT_GAP_MS, F.lit(False)
    )
