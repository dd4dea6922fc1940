"""Funnels and sessions against plain loops over made-up events."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from casebook.plans.marketing import funnel, sessions
from casebook.streaming import jobs as streams
from casebook.streaming.sources import stream_table
from tests.conftest import frame, rows

START = dt.datetime(2024, 1, 1)


def event(user, minutes, kind):
    at = None if minutes is None else START + dt.timedelta(minutes=minutes)
    return (None, at, user, kind, None, None)


def made_up_events(seed, n=250):
    rng = random.Random(seed)
    pick = lambda: event(rng.choice([1, 2, 3, 4, None]), rng.choice([None, *range(900)]), rng.choice(["a", "b", "c", "A", None, "purchase"]))
    found = [pick() for _ in range(n)]
    return found + found[:20]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_funnel_matches_every_combination(spark, seed):
    events, within = made_up_events(seed, 60), dt.timedelta(minutes=90)
    users = [set(), set(), set(), set()]
    steps = ["a", "b", "a", "c"]
    for user in (1, 2, 3, 4):
        own = {kind: sorted({e[1] for e in events if e[2] == user and e[1] and e[3] == kind}) for kind in "abc"}
        for n in range(1, 5):
            for times in itertools.product(*(own[kind] for kind in steps[:n])):
                if all(a < b for a, b in zip(times, times[1:])) and times[-1] - times[0] <= within:
                    users[n - 1].add(user)
                    break
    got = sorted(rows(funnel(frame(spark, "events", events), steps, within)))
    assert [r[:3] for r in got] == [(n, kind, len(found)) for n, (kind, found) in enumerate(zip(steps, users), 1)]


def test_funnel_needs_later_events_and_keeps_empty_steps(spark):
    events = [event(1, 0, "a"), event(1, 0, "b"), event(2, 0, "a"), event(2, 60, "b"), event(3, 0, "a"), event(3, 61, "b")]
    got = rows(funnel(frame(spark, "events", events), ["a", "b", "c", "d"], dt.timedelta(hours=1)))
    assert got == [(1, "a", 3, None), (2, "b", 1, pytest.approx(100 / 3)), (3, "c", 0, 0.0), (4, "d", 0, None)]
    assert [r[2] for r in rows(funnel(frame(spark, "events", []), ["a", "b"]))] == [0, 0]


def plain_sessions(events, gap=dt.timedelta(minutes=30)):
    found = []
    for e in sorted((e for e in events if e[1] and e[2]), key=lambda e: (e[2], e[1])):
        if not found or found[-1][0] != e[2] or e[1] - found[-1][2] >= gap:
            found.append([e[2], e[1], e[1], 0, 0])
        found[-1][2:] = [e[1], found[-1][3] + 1, found[-1][4] + (e[3] == "purchase")]
    return [tuple(s) for s in found]


def test_stream_and_table_give_the_same_sessions(spark, scratch):
    events = made_up_events(4) + [event(9, 0, "a"), event(9, 30, "a"), event(9, 59, "a")]
    parts = [events[i::4] for i in range(4)]  # every file holds events of the whole time
    for i, part in enumerate(parts):
        frame(spark, "events", part).coalesce(1).write.mode("append").parquet(f"{scratch}/in/events.parquet")
        streamed = streams.event_sessions(spark, stream_table(spark, f"{scratch}/in", "events", 1), f"{scratch}/stream")
        assert sorted(rows(streamed)) == plain_sessions(sum(parts[: i + 1], []))
    assert sorted(rows(sessions(frame(spark, "events", events)))) == plain_sessions(events)
