"""Generate small test feeds that cover the edge cases found in real data.

All rows are synthetic, including the IP addresses and the deliberately corrupted lines. Each feed
is skewed, with a third of its rows on one hot key, and many rows share a timestamp. Time gaps fall
exactly on, and either side of, every timeout boundary. The data includes nulls, duplicates,
late-arriving rows, and timestamps at both ends of the supported range.
"""

import random
from datetime import UTC, datetime

from shopsignal.sources.feeds import (
    ACCESS_EVENTS,
    ACCESS_LINES,
    ACCOUNT_REVIEWS,
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    Feed,
)

MIDNIGHT = 1_709_164_800
_STARTS = (
    0,
    MIDNIGHT - 3,
    MIDNIGHT - 3,
    MIDNIGHT + 1_800,
    MIDNIGHT + 86_397,
    4_102_441_195,
)
_GAPS = (0, 0, 0, 58, 298, 898, 1_798, 3_598)

_USERS = (None, -5, 0, 2**63 - 1, *range(1, 14))
_ADDRESSES = (None, "", "2001:db8::1", *(f"192.0.2.{host}" for host in range(1, 6)))
_URLS = (
    None,
    "",
    "//a//b/",
    "/a",
    "/A",
    "/a?x=/1",
    "/a#b/c",
    "/?",
    "a/b",
    "/static/x.js",
    "/é",
)
_URLS += (
    "/e\u0301",
    "/\uffee",
    "/\U0001f600",
    "/a/b/c",
    "/a b",
    "/50%s{}",
    "http://shop.example/",
)

CORRUPT_BEHAVIOR_LINES = {
    "": "short",
    "1,2,3,pv": "short",
    "1;2;3;pv;5": "short",
    ",,,,": "bad_number",
    "1,2,3,pv,": "bad_number",
    "user_id,item_id,category_id,behavior,timestamp": "bad_number",
    "1,1.5,3,pv,5": "bad_number",
    "1,1e3,3,pv,5": "bad_number",
    "1,2,3000000000,pv,5": "bad_number",
    "9223372036854775808,2,3,pv,5": "bad_number",
    '"1","2","3","pv","5"': "bad_number",
    "1,\xa02,3,pv,5": "bad_number",
    "1,2\x7f,3,pv,5": "bad_number",
    "1,2,3,pv,5\u0085": "bad_number",
    "1,２,3,pv,5": "bad_number",
    "\ufeff1,2,3,pv,5": "bad_number",
    "1,+-2,3,pv,5": "bad_number",
    "1,2 2,3,pv,5": "bad_number",
    "1,2,NULL,pv,-5": "bad_number",
    "1,2,3,pv,-1": "bad_time",
    "1,2,3,pv,4102444800": "bad_time",
    "1,2,3,pv,9223372036854775807": "bad_time",
}

CORRUPT_ACCESS_LINES = {
    "": "short",
    "# log rotated": "short",
    "ip - - 17/05/2015:10:05:03 +0000 GET": "short",
    "ip - - 17/05/2015:10:05:03 +0000 GET  /a": "short",
    "ip\t-\t-\t17/05/2015:10:05:03\t+0000\tGET\t/a": "short",
    "ip -  - 17/05/2015:10:05:03 +0000 GET /a": "bad_time",
    'ip - - [17/May/2015:10:05:03 +0000] "GET /a': "bad_time",
    "ip - - 7/5/2015:10:05:03 +0000 GET /a": "bad_time",
    "ip - - 29/02/2023:10:05:03 +0000 GET /a": "bad_time",
    "ip - - 00/01/2024:10:05:03 +0000 GET /a": "bad_time",
    "ip - - 01/13/2024:10:05:03 +0000 GET /a": "bad_time",
    "ip - - 17/05/2015:24:00:00 +0000 GET /a": "bad_time",
    "ip - - 17/05/2015:10:05:60 +0000 GET /a": "bad_time",
    "ip - - 17/05/2015:10:05:03.5 +0000 GET /a": "bad_time",
    "ip - - 31/12/1969:23:59:59 +0000 GET /a": "bad_time",
    "ip - - 01/01/2100:00:00:00 +0000 GET /a": "bad_time",
}


def generate_edge_case_feeds(
    seed: int = 0, num_rows: int = 500
) -> dict[Feed, list[tuple]]:
    rng = random.Random(seed)

    def sample_skewed(hot_value, candidates):
        return hot_value if rng.random() < 1 / 3 else rng.choice(candidates)

    def sample_event_time():
        return sample_skewed(
            MIDNIGHT, [rng.choice(_STARTS) + rng.choice(_GAPS) + rng.randrange(7)]
        )

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    def make_behavior_event():
        behavior = sample_skewed(
            "pv", ("pv", "cart", "cart", "buy", "buy", "fav", "PV", "pv ", "", None)
        )
        item_id = sample_skewed(7, (None, -1, 2, 3, 4, 7))
        category_id = rng.choice((None, 1, 2))
        return (
            sample_skewed(1, _USERS),
            item_id,
            category_id,
            behavior,
            maybe_null(sample_event_time()),
        )

    def make_access_event():
        time_ms = maybe_null(sample_event_time() * 1000 + rng.choice((0, 0, 1, 999)))
        username = rng.choice(("-", "ann", None))
        method = rng.choice(("GET", "POST", "get", None))
        return (
            sample_skewed("192.0.2.1", _ADDRESSES),
            username,
            time_ms,
            method,
            sample_skewed("/", _URLS),
        )

    def make_login_event():
        event_type = rng.choice(
            ("fail",) * 10 + ("success", "success", "success", "FAIL", None)
        )
        return (
            sample_skewed(1, _USERS),
            sample_skewed("192.0.2.1", _ADDRESSES),
            event_type,
            maybe_null(sample_event_time()),
        )

    def make_order_event():
        event_type = rng.choice(("create",) * 5 + ("pay", "pay", "other", "Pay", None))
        return (
            sample_skewed(777, (None, *range(25))),
            event_type,
            maybe_null(sample_event_time()),
        )

    def make_behavior_line():
        fields = (
            rng.randrange(5),
            sample_skewed(7, range(-2, 5)),
            1,
            sample_skewed("buy", ["pv"]),
            sample_event_time(),
        )
        paddings = ("{}", "{}", " {}\t", "\x01{}\x1f")
        return (",".join(rng.choice(paddings).format(field) for field in fields),)

    def make_access_line():
        timestamp = datetime.fromtimestamp(sample_event_time(), UTC).strftime(
            "%d/%m/%Y:%H:%M:%S"
        )
        utc_offset = rng.choice(
            ("+0000", "-0330", "+1459", "+1500", "+0060", "UTC", "")
        )
        return (
            f"192.0.2.1 - - {timestamp} {utc_offset} GET {sample_skewed('/', _URLS)}",
        )

    def make_account_review():
        compromised = rng.choice((True, False, None))
        review_time = MIDNIGHT + rng.randrange(6) * 86_400
        return rng.choice(_USERS), compromised, maybe_null(review_time)

    def build_event_feed(make_row, time_index, duplicate_seqs=False):
        rows = [make_row() for _ in range(num_rows)]
        rows += rng.sample(rows, num_rows // 20)
        rows.sort(key=lambda row: row[time_index] or 0)
        arrival_order = sorted(
            range(len(rows)), key=lambda i: i + rng.choice((0, 0, 0, 3, 20, 90))
        )
        events = [
            (position * 1_000 - 50_000, *rows[i])
            for position, i in enumerate(arrival_order)
        ]
        if duplicate_seqs:
            events += rng.sample(events, num_rows // 10) + [rng.choice(events)] * (
                num_rows // 5
            )
        return rng.sample(events, len(events))

    def build_line_feed(make_row, corrupt_lines):
        rows = [make_row() for _ in range(num_rows)] + [
            (line,) for line in corrupt_lines
        ] * 2
        return [(seq, *row) for seq, row in enumerate(rng.sample(rows, len(rows)))]

    return {
        BEHAVIOR_EVENTS: build_event_feed(make_behavior_event, 4, duplicate_seqs=True),
        ACCESS_EVENTS: build_event_feed(make_access_event, 2, duplicate_seqs=True),
        LOGIN_EVENTS: build_event_feed(make_login_event, 3),
        ORDER_EVENTS: build_event_feed(make_order_event, 2),
        BEHAVIOR_LINES: build_line_feed(make_behavior_line, CORRUPT_BEHAVIOR_LINES),
        ACCESS_LINES: build_line_feed(make_access_line, CORRUPT_ACCESS_LINES),
        ACCOUNT_REVIEWS: [
            (review_id, *make_account_review()) for review_id in range(20)
        ],
    }
