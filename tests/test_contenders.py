"""Tests for pruning long-tail keys before top-N ranking."""

import random
from collections import Counter, defaultdict

import pytest

from shopsignal.operators.contenders import DEFAULT_GROUP_BYTES, filter_top_n_candidates
from shopsignal.operators.windows import MINUTE_BY_FIVE_SECONDS, SlidingWindows
from shopsignal.plans import leaderboards
from shopsignal.plans.traffic.hot import stream_hot_urls
from shopsignal.plans.traffic.sql import HOT_URL_REPORTS
from shopsignal.sources.feeds import ACCESS_LINES
from tests.helpers import to_row_multiset, create_df, collect_rows, run_sql, write_feeds

SCHEMA = "key string, time_ms bigint, cnt bigint"


def generate_long_tail_hits(seconds: range, num_hits: int) -> list[tuple[str, int]]:
    """Generate synthetic hits: a few steady pages, short spikes, and many single-hit pages."""
    rng, hits = random.Random(num_hits), []
    for i in range(num_hits):
        second = rng.choice(seconds)
        pages = [f"/steady/{rng.randrange(20)}", f"/fad/{second // 20}", f"/rare/{i}"]
        hits.append((rng.choices(pages, [30, 5, 65])[0], second))
    return hits


def places(count_rows, windows: SlidingWindows, n: int) -> dict[int, list]:
    size_ms = windows.size_seconds * 1000
    slide_ms = windows.slide_seconds * 1000
    negated_counts = defaultdict(Counter)
    for key, time_ms, count in count_rows:
        for window_id in range(
            (time_ms - size_ms) // slide_ms + 1, time_ms // slide_ms + 1
        ):
            negated_counts[window_id][key] -= count
    return {
        window_id: sorted(zip(counts.values(), counts))[:n]
        for window_id, counts in negated_counts.items()
    }


@pytest.mark.parametrize("group_bytes", [DEFAULT_GROUP_BYTES, 200_000])
@pytest.mark.parametrize("size, slide", [(60, 5), (50, 7), (30, 30), (600, 2)])
def test_pruning_preserves_top_n_ranking(spark, size, slide, group_bytes):
    windows = SlidingWindows(size, slide)
    hits = generate_long_tail_hits(
        range(-700, 1_500), 12_000
    ) + generate_long_tail_hits(range(1_500, 9_000), 200)
    count_rows = [(page, second * 1000, 1 + second % 3) for page, second in hits]
    counts_df = create_df(spark, SCHEMA, count_rows)
    candidates = collect_rows(
        filter_top_n_candidates(counts_df, "key", "time_ms", windows, 2, group_bytes)
    )
    assert not to_row_multiset(candidates) - to_row_multiset(count_rows)
    assert places(candidates, windows, 2) == places(count_rows, windows, 2)


def test_pruning_keeps_all_tied_keys(spark):
    count_rows = [(f"/{i}", 100_000, 1) for i in range(3_000)]
    candidates_df = filter_top_n_candidates(
        create_df(spark, SCHEMA, count_rows),
        "key",
        "time_ms",
        MINUTE_BY_FIVE_SECONDS,
        2,
    )
    assert to_row_multiset(candidates_df) == to_row_multiset(count_rows)


def test_hot_urls_prunes_long_tail_before_ranking(spark, tmp_path, monkeypatch):
    # Synthetic access log lines.
    lines = [
        (
            seq,
            f"10.0.0.1 - - 01/01/1970:00:{second // 60:02}:{second % 60:02} +0000 GET {page}",
        )
        for seq, (page, second) in enumerate(
            generate_long_tail_hits(range(100, 1_200), 20_000)
        )
    ]
    data_dir = write_feeds(tmp_path, {ACCESS_LINES: lines})
    ranked_row_counts = []
    count_levels = leaderboards.count_levels

    def count_levels_spy(df, *args):
        ranked_row_counts.append(df.count())
        return count_levels(df, *args)

    monkeypatch.setattr(leaderboards, "count_levels", count_levels_spy)
    assert to_row_multiset(stream_hot_urls(spark, data_dir)) == to_row_multiset(
        run_sql(data_dir, HOT_URL_REPORTS)
    )
    assert sum(ranked_row_counts) < len(lines) / 3
