"""Hand-sized inputs with results worked out by hand.

They cover the semantics that are easy to misread: summed return visits,
the open-ended marker, leap days, same-day stays, NULLs, exact 5% growth,
quiet months, negative balances, truncated discounts, ties, unmatched and
repeated lines.
"""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.plans import allocation, products, transactions
from tests.conftest import d, frame, rows

OPEN = dt.date(9999, 12, 31)


@pytest.fixture(scope="module")
def stays(spark):
    return frame(spark, "node_stays", [
        (1, 1, 1, d("2020-01-01"), d("2020-01-11")),
        (1, 1, 2, d("2020-01-12"), d("2020-01-15")),
        (1, 1, 1, d("2020-01-16"), d("2020-01-27")),
        (1, 1, 3, d("2020-01-28"), OPEN),
        (2, 1, 1, d("2020-02-20"), d("2020-03-01")),
        (3, 2, 2, d("2020-01-05"), d("2020-01-05")),
        (3, 2, None, d("2020-01-06"), None),
    ])


@pytest.fixture(scope="module")
def entries(spark):
    raw = [
        (1, "2020-01-05", "deposit", 80), (1, "2020-01-05", "deposit", 40),
        (1, "2020-01-20", "purchase", 20), (1, "2020-02-29", "deposit", 5),
        (1, "2020-04-01", "deposit", 95), (2, "2020-01-10", "withdrawal", 100),
        (2, "2020-02-10", "deposit", 100), (2, "2020-03-01", "deposit", 30),
        (2, "2020-03-02", "deposit", 30), (2, "2020-03-03", "purchase", 5),
        (2, "2020-03-04", "withdrawal", 5),
    ]
    loaded = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
    return frame(spark, "ledger_entries", [(c, d(t), k, a, loaded) for c, t, k, a in raw])


@pytest.fixture(scope="module")
def catalog(spark):
    return frame(spark, "product_catalog", [
        ("p1", 10, "Tee", None, None, None, "Mens", "Shirt", None),
        ("p2", 20, "Polo", None, None, None, "Mens", "Shirt", None),
        ("p3", 5, "Ankle", None, None, None, "Mens", "Socks", None),
        ("p4", 30, "Denim", None, None, None, "Womens", "Jeans", None),
        ("p5", 40, "Parka", None, None, None, "Womens", "Jacket", None),
    ])


@pytest.fixture(scope="module")
def lines(spark):
    raw = [
        ("t1", "p1", 1, 10, 15, True), ("t1", "p2", 2, 20, 15, True), ("t1", "p3", 1, 5, 15, True),
        ("t2", "p4", 1, 30, 0, False), ("t2", "p2", 1, 20, 0, False), ("t2", "p1", 2, 10, 0, False),
        ("t3", "p1", 1, 10, 10, True), ("t3", "p2", 1, 20, 10, True), ("t3", "p3", 1, 5, 10, True),
        ("t3", "p3", 1, 5, 10, True), ("t4", "p9", 1, 35, 50, False),
    ]
    ts = dt.datetime(2022, 1, 1, 10, 0)
    loaded = dt.datetime(2022, 1, 1, 10, 1, tzinfo=dt.timezone.utc)
    return frame(spark, "basket_lines", [(*r, ts, loaded) for r in raw])


def test_allocation(stays):
    assert rows(allocation.unique_nodes(stays)) == [(3,)]
    assert sorted(rows(allocation.nodes_per_region(stays))) == [(1, 5), (2, 1)]
    assert sorted(rows(allocation.customers_per_region(stays))) == [(1, 2), (2, 1)]
    assert rows(allocation.avg_reallocation_days(stays)) == [(9,)]
    got = sorted(rows(allocation.reallocation_percentiles(stays)))
    assert [g[0] for g in got] == [1, 2]
    assert got[0][1:] == pytest.approx((10.0, 16.6, 19.9))
    assert got[1][1:] == pytest.approx((0.0, 0.0, 0.0))


def test_current_allocation_and_transitions(stays):
    assert rows(allocation.current_allocation(stays)) == [(1, 1, 3, d("2020-01-28"))]
    moves = dict(((a, b), n) for a, b, n in rows(allocation.node_transitions(stays)))
    assert moves == {(1, 2): 1, (2, 1): 1, (1, 3): 1}


def test_transactions(lines):
    assert rows(transactions.sales_totals(lines)) == [(13, 200, 29.75)]
    assert rows(transactions.unique_transactions(lines)) == [(4,)]
    assert rows(transactions.avg_basket_size(lines)) == [(3,)]
    assert rows(transactions.revenue_quartiles(lines)) == [(38.75, 47.5, 58.75)]
    assert rows(transactions.avg_discount(lines)) == [(6.75,)]
    assert sorted(rows(transactions.member_split(lines))) == [(False, 2, 50.0), (True, 2, 50.0)]
    assert sorted(rows(transactions.member_avg_revenue(lines))) == [(False, 52.5), (True, 47.5)]


def test_products(lines, catalog):
    assert rows(products.top_products(lines, catalog)) == [("Polo", 80), ("Tee", 40), ("Denim", 30)]
    assert sorted(rows(products.level_totals(lines, catalog, "segment_name"))) == [
        ("Jeans", 1, 30, 0), ("Shirt", 8, 120, 11), ("Socks", 3, 15, 2)
    ]
    assert sorted(rows(products.level_best_seller(lines, catalog, "segment_name"))) == [
        ("Jeans", "Denim"), ("Shirt", "Polo"), ("Shirt", "Tee"), ("Socks", "Ankle")
    ]
    assert sorted(rows(products.level_totals(lines, catalog, "category_name"))) == [
        ("Mens", 11, 135, 12), ("Womens", 1, 30, 0)
    ]
    assert sorted(rows(products.level_best_seller(lines, catalog, "category_name"))) == [
        ("Mens", "Polo"), ("Mens", "Tee"), ("Womens", "Denim")
    ]
    assert rows(products.segment_revenue_share(lines, catalog)) == [
        ("Shirt", 120, 60.0), ("Jeans", 30, 15.0), ("Socks", 15, 7.5)
    ]
    assert rows(products.segment_share_of_category(lines, catalog)) in (
        [("Mens", "Shirt", 120, 88.9), ("Mens", "Socks", 15, 11.1), ("Womens", "Jeans", 30, 100.0)],
        [("Mens", "Socks", 15, 11.1), ("Mens", "Shirt", 120, 88.9), ("Womens", "Jeans", 30, 100.0)],
    )
    assert sorted(rows(products.category_revenue_share(lines, catalog))) == [
        ("Mens", 135, 67.5), ("Womens", 30, 15.0)
    ]
    assert sorted(rows(products.product_penetration(lines, catalog))) == [
        ("Ankle", 75.0), ("Denim", 25.0), ("Polo", 75.0), ("Tee", 75.0)
    ]
    assert sorted(rows(products.top_combinations(lines, catalog))) == [
        ("Tee, Polo, Ankle",), ("Tee, Polo, Denim",)
    ]


def test_distinct_penetration_counts_a_basket_once(lines, catalog):
    got = dict((n, (b, p)) for n, b, p in rows(products.distinct_penetration(lines, catalog)))
    assert got["Ankle"] == (2, 50.0)


def test_rollup_levels_add_up(lines, catalog):
    got = rows(products.revenue_rollup(lines, catalog))
    by_level = {}
    for level, *_rest, revenue in got:
        by_level[level] = by_level.get(level, 0) + revenue
    assert by_level == {"product": 165, "segment": 165, "category": 165, "total": 165}


def test_node_utilisation_agrees_with_each_day_as_of(spark):
    open_end = dt.date(9999, 12, 31)
    stays = frame(spark, "node_stays", [
        (1, 1, 1, d("2020-01-01"), d("2020-01-05")),
        (1, 1, 1, d("2020-01-03"), d("2020-01-08")),   # overlaps the stay before: counted once
        (1, 1, 1, d("2020-01-03"), d("2020-01-08")),   # repeated row
        (1, 1, 1, d("2020-01-09"), d("2020-01-09")),   # adjacent island
        (2, 1, 1, d("2020-01-04"), open_end),
        (3, 1, 2, d("2020-01-02"), None),              # a null end covers nothing
        (4, 1, 2, d("2020-01-06"), d("2020-01-05")),   # ends before it starts
        (5, None, 3, d("2020-01-07"), d("2020-01-10")),
        (None, 1, 1, d("2020-01-02"), d("2020-01-04")),
    ])
    got = {}
    for region, node, day, n in rows(allocation.node_utilisation(stays)):
        got.setdefault(day, set()).add((region, node, n))
    assert min(got) == d("2020-01-01") and max(got) == d("2020-01-10")
    assert got[d("2020-01-04")] == {(1, 1, 2)}
    day = d("2020-01-01")
    while day <= d("2020-01-10"):
        assert got.get(day, set()) == set(rows(allocation.allocation_as_of(stays, day)))
        day += dt.timedelta(days=1)


def test_node_deposit_volume_matches_brute_force_with_a_hot_customer(spark):
    import random

    rng = random.Random(3)
    base = dt.date(2020, 1, 1)
    day = lambda: base + dt.timedelta(days=rng.randint(0, 40))
    stay_rows, entries = [], []
    # customer 1 holds most stays (many overlapping) and most deposits
    for c, n_stays, n_entries in [(1, 150, 400)] + [(c, rng.randint(0, 4), rng.randint(0, 8)) for c in range(2, 25)]:
        for _ in range(n_stays):
            start = day()
            end = rng.choice([OPEN, None, start - dt.timedelta(days=1), start + dt.timedelta(days=rng.randint(0, 12))])
            stay_rows.append((c, rng.choice([1, 2, None]), rng.randint(1, 3), start, end))
        for _ in range(n_entries):
            kind = rng.choice(["deposit", "deposit", "purchase", "Deposit"])
            entries.append((c, day(), kind, rng.choice([5, 10, None]), dt.datetime(2020, 3, 1)))
    stays = frame(spark, "node_stays", stay_rows)
    ledger_rows = frame(spark, "ledger_entries", entries)
    expected: dict = {}
    for c, t, kind, amount, _ in entries:
        if kind != "deposit" or amount is None:
            continue
        for sc, region, node, start, end in stay_rows:
            if sc == c and end is not None and start <= t <= end:
                n, a = expected.get((region, node), (0, 0))
                expected[(region, node)] = (n + 1, a + amount)
    got = {(r, n): (k, a) for r, n, k, a in rows(allocation.node_deposit_volume(stays, ledger_rows))}
    assert got == expected
