"""Node paths, long-run shares and demand shifts against plain versions that try everything."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction
from math import log

import numpy as np
import pytest

from casebook import jobs
from casebook.operators.segments import segment_starts
from casebook.plans import moves, trends
from tests.conftest import d, data_dir, frame, rows

START = dt.date(2020, 1, 1)
OPEN = dt.date(9999, 12, 31)


def made_up_stays(seed, customers=30):
    rng = random.Random(seed)
    stays = []
    for customer in range(customers):
        for _ in range(rng.randint(1, 6)):
            start = START + dt.timedelta(days=rng.randint(0, 8))
            end = rng.choice([start, start + dt.timedelta(days=2), OPEN, None])
            stays.append((customer, rng.choice([1, 2, None]), rng.choice([1, 1, 2, 3, 4, None]), start, end))
    stays += stays[:15]
    rng.shuffle(stays)
    return stays


def sequences(stays):
    """Each customer's nodes: distinct stays by start, end (none last), node and region (none last)."""
    last = lambda value: (value is None, value or 0)
    end = lambda value: (value is None, value or OPEN)
    found = defaultdict(list)
    for stay in sorted({s for s in stays if s[2] is not None}, key=lambda s: (s[3], end(s[4]), s[2], last(s[1]))):
        found[stay[0]].append(stay[2])
    return found


@pytest.mark.parametrize(("seed", "share"), [(1, 0.1), (2, 0.2), (3, 1.0)])
def test_frequent_paths_match_all_subsequences(spark, seed, share):
    stays = made_up_stays(seed)
    counts = Counter()
    histories = sequences(stays)
    for nodes in histories.values():
        counts.update({path for size in range(1, len(nodes) + 1) for path in itertools.combinations(nodes, size)})
    least = Fraction(str(share)) * len(histories)
    expected = sorted((list(path), len(path), n) for path, n in counts.items() if n >= least)
    assert sorted(rows(moves.frequent_node_paths(frame(spark, "node_stays", stays), share))) == expected


def test_no_stays(spark):
    stays = frame(spark, "node_stays", [])
    assert rows(moves.frequent_node_paths(stays)) == []
    assert rows(moves.long_run_nodes(stays)) == []


def average_share(histories):
    """Mean share per node over many steps, after the start has worn off."""
    pairs = [pair for nodes in histories.values() for pair in zip(nodes, nodes[1:])]
    names = sorted(set(itertools.chain(*pairs)))
    steps = np.zeros((len(names), len(names)))
    for a, b in pairs:
        steps[names.index(a), names.index(b)] += 1
    for number, row in enumerate(steps):
        row[number] += not row.any()
    steps /= steps.sum(axis=1, keepdims=True)
    shares, total = np.full(len(names), 1 / len(names)), 0
    shares = shares @ np.linalg.matrix_power(steps, 50_400)
    for _ in range(840):  # a multiple of every circle's length up to 8
        total = total + shares
        shares = shares @ steps
    return [(name, pytest.approx(share, abs=1e-7)) for name, share in zip(names, total / 840)]


def walk(customer, nodes):
    return [(customer, 1, node, START + dt.timedelta(days=day), START + dt.timedelta(days=day + 1)) for day, node in enumerate(nodes)]


@pytest.mark.parametrize(
    "stays",
    [
        made_up_stays(4),
        walk(1, [1, 2, 1, 2, 1]),  # back and forth for ever
        walk(1, [1, 2, 3, 1]) + walk(2, [4, 1]) + walk(3, [5, 6]) + walk(4, [7]),  # a circle, a way in, an end, no move
        walk(1, [1, 2] * 300 + [3, 4] * 200 + [1]),  # two groups with little exchange
    ],
)
def test_long_run_shares_match_repeated_steps(spark, stays):
    got = sorted(rows(moves.long_run_nodes(frame(spark, "node_stays", stays))))
    assert got == average_share(sequences(stays))
    assert sum(share for _, share in got) == pytest.approx(1)


def best_cut(values, penalty, least):
    """Tries every way to cut ``values``, in exact fractions but for the penalty."""

    def ways(start):
        yield [start]
        for cut in range(start + least, len(values) - least + 1):
            yield from ([start, *rest] for rest in ways(cut))

    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        spread = sum(sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part)) for part in parts)
        return round(float(spread) + penalty * (len(starts) - 1), 6), len(starts), starts

    return min(map(cost, ways(0)))[2]


@pytest.mark.parametrize("seed", range(12))
def test_segments_match_every_cut(seed):
    rng = random.Random(seed)
    values = [rng.choice([0, 3, 9]) + 20 * (day // rng.choice([5, 6, 7]) % 2) for day in range(rng.randint(1, 22))]
    for least, penalty in ((3, 0.0), (3, 40.0), (4, 150.0), (7, 60.0)):
        assert list(segment_starts(np.array(values), penalty, least)) == best_cut(values, penalty, least)


def test_equal_cuts_take_the_earliest():
    values = np.array([0, 0, 5, 5, 5, 0, 0])  # either end may be cut off for the same cost
    assert list(segment_starts(values, 10.0, 2)) == best_cut(list(values), 10.0, 2)
    assert list(segment_starts(np.full(40, 7), 0.0, 7)) == [0]


def sale(product, day, price):
    return ("t", product, 1, price, 0, True, dt.datetime.combine(START + dt.timedelta(days=day), dt.time(12)), None)


@pytest.mark.parametrize("factor", [1, 7])
def test_demand_shifts_match_every_cut(spark, factor):
    series = {
        "a": [factor * (100 + day % 3 + 80 * (day >= 20)) for day in range(40)],
        "b": [5 * factor] + [0] * 9,  # too short for two levels
        "c": [18 * factor] + [0] * 39,
    }
    sold = [sale(product, 40 - len(prices) + day, price) for product, prices in series.items() for day, price in enumerate(prices) if price]
    expected = []
    for product, prices in series.items():
        variance = sum((b - a) ** 2 for a, b in zip(prices, prices[1:])) / (len(prices) - 1) / 2
        starts = best_cut(prices, 2 * log(len(prices)) * variance, 7)
        for a, b in zip(starts, [*starts[1:], len(prices)]):
            first, last = (START + dt.timedelta(days=40 - len(prices) + day) for day in (a, b - 1))
            expected.append((product, first, last, pytest.approx(sum(prices[a:b]) / (b - a))))
    assert sorted(rows(trends.demand_shifts(frame(spark, "basket_lines", sold)))) == expected
    assert [row[:3] for row in expected[:2]] == [("a", START, d("2020-01-20")), ("a", d("2020-01-21"), d("2020-02-09"))]


def test_demand_shifts_cover_each_day_once(spark):
    found = defaultdict(list)
    for product, first, last, _ in sorted(rows(jobs.retail_demand_shifts(spark, data_dir("sf0.001")))):
        assert not found[product] or first == found[product][-1] + dt.timedelta(days=1)
        found[product].append(last)
    assert len({days[-1] for days in found.values()}) == 1
