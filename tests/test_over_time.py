"""Jobs on customers and sales over time, compared with plain day-by-day calculations."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from casebook.plans import customers, trends
from tests.conftest import d, frame, rows

DAY = dt.timedelta(days=1)


def days_between(first, last):
    return [first + i * DAY for i in range((last - first).days + 1)]


def month_of(day):
    return day.replace(day=1)


def random_ledger(seed, n=60, span=400):
    pick = random.Random(seed)
    kinds = ["deposit", "deposit", "purchase", "withdrawal", None]
    return [
        (pick.randrange(6), d("2020-01-20") + pick.randrange(span) * DAY, pick.choice(kinds), pick.choice([None, 5, 70, 301]), None)
        for _ in range(n)
    ]


@pytest.mark.parametrize("seed, n", [(1, 60), (2, 12), (3, 200)])
def test_data_allocation(spark, seed, n):
    entries = random_ledger(seed, n)
    first, last = month_of(min(e[1] for e in entries)), max(e[1] for e in entries)
    last = month_of(month_of(last) + 32 * DAY) - DAY
    totals = {day: [0, 0.0] for day in days_between(first, last)}
    for customer in {e[0] for e in entries}:
        balance, history = None, []
        for day in totals:
            for who, date, kind, amount, _ in entries:
                if who == customer and date == day:
                    net = 0 if kind is None else None if amount is None else amount if kind == "deposit" else -amount
                    balance = balance if net is None else (balance or 0) + net
            history.append(balance)
            known = [b for b in history[-30:] if b is not None]
            totals[day][0] += max(0, balance or 0)
            totals[day][1] += max(0, sum(known) / len(known)) if known else 0
    expected, closing = [], 0
    for month in sorted({month_of(day) for day in totals}):
        held = [totals[day] for day in totals if month_of(day) == month]
        end = month_of(month + 32 * DAY) - DAY
        expected.append((end, closing, pytest.approx(max(a for _, a in held)), max(r for r, _ in held)))
        closing = totals[end][0]
    assert sorted(rows(customers.data_allocation(frame(spark, "ledger_entries", entries)))) == expected


def test_customer_base_growth(spark):
    entries = [
        (who, d(day), "deposit", 1, None)
        for who, day in [(1, "2020-01-31"), (1, "2020-02-01"), (1, "2020-02-01"), (2, "2020-01-05"), (2, "2020-05-09"), (3, "2020-02-02")]
    ]
    assert sorted(rows(customers.customer_base_growth(frame(spark, "ledger_entries", entries)))) == [
        (d("2020-01-01"), 2, 2, 0, 0, 0),
        (d("2020-02-01"), 2, 1, 1, 0, 1),
        (d("2020-03-01"), 0, 0, 0, 0, 2),
        (d("2020-04-01"), 0, 0, 0, 0, 0),
        (d("2020-05-01"), 1, 0, 0, 1, 0),
    ]


def test_allocation_conflicts(spark):
    pick = random.Random(4)
    start = lambda: d("2020-01-01") + pick.randrange(60) * DAY
    stays = [(pick.randrange(8), 1, pick.choice([1, None]), s := start(), s + pick.randrange(-2, 12) * DAY) for _ in range(40)]
    stays += [*stays[:5], (1, 1, 1, d("2020-01-01"), None)]
    expected = []
    for customer in range(8):
        valid = {s for s in stays if s[0] == customer and s[4] is not None and s[4] >= s[3]}
        if not valid:
            continue
        held = Counter(day for s in valid for day in days_between(s[3], s[4]))
        run = None
        for day in days_between(min(held), max(held) + DAY):
            issue = None if day > max(held) or held[day] == 1 else "overlap" if held[day] else "gap"
            if run and run[0] != issue:
                expected.append((customer, run[0], run[1], day - DAY, (day - run[1]).days))
                run = None
            if issue and not run:
                run = (issue, day)
    assert sorted(rows(customers.allocation_conflicts(frame(spark, "node_stays", stays)))) == sorted(expected)
    open_stays = [(1, 1, 1, d("2020-01-01"), d("9999-12-31")), (1, 1, 2, d("2020-01-03"), d("9999-12-31"))]
    [found] = rows(customers.allocation_conflicts(frame(spark, "node_stays", open_stays)))
    assert found[1:4] == ("overlap", d("2020-01-03"), d("9999-12-31"))


def line(product, when, qty=1, price=10, discount=0):
    return ("t", product, qty, price, discount, True, when and dt.datetime.fromisoformat(when), None)


def product(name, category, style=None):
    return (name, 10, name, 1, 1, style, category, "s", "y")


def test_financial_report(spark):
    lines = [
        line("a", "2020-01-31 23:59", 2, 10, 5), line("b", "2020-01-01", 1, 30, None), line("a", "2020-02-01", 4, 10),
        line("a", "2020-04-01"), line("unknown", "2020-01-02"), line("c", "2020-02-02", 3), line("a", None),
    ]
    catalog = [product("a", "Men"), product("b", "Men"), product("c", None)]
    report = trends.financial_report(frame(spark, "basket_lines", lines), frame(spark, "product_catalog", catalog))
    assert sorted(rows(report), key=repr) == sorted(
        [
            (d("2020-01-01"), "Men", 3, 50, 1.0, 49.0, None),
            (d("2020-02-01"), "Men", 4, 40, 0.0, 40.0, -18.4),
            (d("2020-04-01"), "Men", 1, 10, 0.0, 10.0, None),
            (d("2020-01-01"), None, 1, 10, 0.0, 10.0, None),
            (d("2020-02-01"), None, 3, 30, 0.0, 30.0, 200.0),
            (None, "Men", 1, 10, 0.0, 10.0, None),
        ],
        key=repr,
    )


def test_sales_trend(spark):
    sold = {("a", 0): 50, ("a", 3): 20, ("a", 11): 70, ("b", 9): 40}
    lines = [line(p, str(d("2020-01-01") + day * DAY), 1, price) for (p, day), price in sold.items()] + [line("a", None)]
    expected = []
    for name, first in (("a", 0), ("b", 9)):
        smooth, seen = None, []
        for day in range(first, 12):
            amount = sold.get((name, day), 0)
            seen = [amount, *seen][:7]
            smooth = amount if smooth is None else 0.25 * amount + 0.75 * smooth
            weights = range(7, 7 - len(seen), -1)
            weighted = sum(w * x for w, x in zip(weights, seen)) / sum(weights)
            expected.append((name, d("2020-01-01") + day * DAY, amount, *map(pytest.approx, (sum(seen) / len(seen), weighted, smooth))))
    assert sorted(rows(trends.sales_trend(frame(spark, "basket_lines", lines)))) == expected


def test_hierarchy_sales(spark):
    tree = [(1, None, "Men", "x"), (2, 1, "Shirt", "x"), (3, 2, "Blue", "x"), (4, 99, "Other", "x")]
    loop = [(5, 6, "E", "x"), (6, 5, "F", "x"), (7, 6, "G", "x")]
    catalog = [product("a", "m", 3), product("b", "m", 2), product("c", "m", 7), product("e", "m", None)]
    lines = [line("a", None, 2), line("b", None, 1), line("b", None, 1), line("c", None), line("e", None), line("unknown", None)]
    tables = [frame(spark, *t) for t in (("product_tree", tree + loop), ("product_catalog", catalog), ("basket_lines", lines))]
    assert sorted(rows(trends.hierarchy_sales(*tables))) == [
        (1, 1, "Men", 4, 40), (2, 2, "Men > Shirt", 4, 40), (3, 3, "Men > Shirt > Blue", 2, 20), (4, 1, "Other", 0, 0)
    ]
    assert rows(trends.hierarchy_sales(frame(spark, "product_tree", []), *tables[1:])) == []


def test_data_allocation_deals_customers_to_more_tasks_as_the_ledger_grows(spark, monkeypatch):
    monkeypatch.setattr(customers, "TASK_ENTRIES", 10)
    entries = [(i, d("2020-01-05"), "deposit", 5, None) for i in range(60)]
    plan = customers.data_allocation(frame(spark, "ledger_entries", entries))._jdf.queryExecution().toString()
    assert re.search(r"RepartitionByExpression \[customer_id#\d+L?\], 7\b", plan)
