"""Build synthetic events from a compact DSL: ``1f40`` is a failed login by user 1 at second 40."""

import itertools
import re

_arrival_counter = itertools.count()


def _events(spec: str, event_types: dict[str, str]):
    for entity_id, type_code, event_time in re.findall(r"(\d+)([a-z])(\d+)", spec):
        yield next(_arrival_counter), int(entity_id), event_types[type_code], int(
            event_time
        )


def parse_logins(spec: str) -> list[tuple]:
    event_types = {"f": "fail", "s": "success"}
    return [
        (seq, user, "192.0.2.1", event_type, time)
        for seq, user, event_type, time in _events(spec, event_types)
    ]


def orders(spec: str) -> list[tuple]:
    return list(_events(spec, {"c": "create", "p": "pay", "o": "other"}))


def actions(spec: str, item: int = 7) -> list[tuple]:
    event_types = {"v": "pv", "c": "cart", "b": "buy"}
    return [
        (seq, user, item, 1, event_type, time)
        for seq, user, event_type, time in _events(spec, event_types)
    ]


def hits(url: str, *times_ms: int, ip: str = "192.0.2.1") -> list[tuple]:
    return [
        (next(_arrival_counter), ip, "-", time_ms, "GET", url) for time_ms in times_ms
    ]
