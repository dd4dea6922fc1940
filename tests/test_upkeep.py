"""Stored summaries, histories and sketches: corrected, repeated, partial and stopped deliveries."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from casebook.operators import merge, upkeep
from casebook.operators.merge import OPEN_END, StayHistory
from casebook.operators.sketches import DailyDistinct
from casebook.operators.upkeep import kept_daily_sales
from casebook.plans import survival, transactions
from tests.conftest import d, frame, rows

UTC = dt.timezone.utc


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def line(txn, sold, loaded, qty=1, price=10, member=True):
    start = None if sold is None else dt.datetime(2022, 1, sold, 12)
    return (txn, "p", qty, price, 0, member, start, dt.datetime(2022, 1, loaded, 3, tzinfo=UTC))


def test_a_corrected_load_day_rewrites_only_the_sales_days_it_changes(spark, scratch):
    sales = kept_daily_sales(spark, scratch)
    first = [line("a", 1, 1), line("a", 1, 1), line("b", 2, 2), line("c", 2, 3), line(None, None, 3), line("e", 3, 3)]
    sales.deliver(frame(spark, "basket_lines", first))
    before = files(f"{scratch}/summary")
    # as many lines as before: c's quantity is corrected, e turns out to be from another day
    third = [line("c", 2, 3, qty=4), line(None, None, 3), line("e", 4, 3)]
    again = frame(spark, "basket_lines", third)
    assert sales.deliver(again) == ["2022-01-02", "2022-01-03", "2022-01-04"]
    valid = frame(spark, "basket_lines", first[:3] + third)
    assert sorted(rows(sales.read()), key=repr) == sorted(rows(transactions.daily_sales(valid)), key=repr)
    kept = before & files(f"{scratch}/summary")
    assert {path.split("part=")[1].split("/")[0] for path in kept} == {"2022-01-01", "none"}
    assert sales.deliver(again) == []


@pytest.mark.parametrize("stopped_at", ["facts", "summary"])
def test_a_stopped_delivery_is_finished_by_the_next(spark, scratch, monkeypatch, stopped_at):
    sales = kept_daily_sales(spark, scratch)
    sales.deliver(frame(spark, "basket_lines", [line("a", 1, 1), line("b", 2, 1)]))
    corrected = frame(spark, "basket_lines", [line("a", 1, 1, qty=3)])
    real = upkeep.replace_parts

    def stop(df, path, part):
        if path.endswith(stopped_at):
            raise RuntimeError("stopped")
        real(df, path, part)

    monkeypatch.setattr(upkeep, "replace_parts", stop)
    with pytest.raises(RuntimeError):
        sales.deliver(corrected)
    monkeypatch.setattr(upkeep, "replace_parts", real)
    sales.deliver(corrected)
    assert sorted(rows(sales.read())) == sorted(rows(transactions.daily_sales(corrected)))


def test_a_merge_of_stays_leaves_other_buckets_alone_and_survives_a_stop(spark, scratch, monkeypatch):
    stays = [(customer, 1, 1, d("2020-01-01"), OPEN_END) for customer in range(40)]
    history = StayHistory(spark, scratch)
    history.start(frame(spark, "node_stays", stays))
    before = files(f"{scratch}/history")
    batch = frame(spark, "node_stays", [(7, 1, 2, d("2020-02-01"), OPEN_END)])
    real = merge.replace_parts
    monkeypatch.setattr(merge, "replace_parts", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        history.merge(batch)
    monkeypatch.setattr(merge, "replace_parts", real)
    expected = sorted(stays[:7] + stays[8:] + [(7, 1, 1, d("2020-01-01"), d("2020-01-31")), (7, 1, 2, d("2020-02-01"), OPEN_END)])
    history = StayHistory(spark, scratch)
    assert sorted(rows(history.read())) == expected
    assert len(before - files(f"{scratch}/history")) == 1
    assert sorted(rows(history.merge(batch))) == expected


def test_sketches_answer_any_range_and_late_rows_change_one_day(spark, scratch):
    seen = lambda day, ids: [(i, d(day)) for i in ids]
    table = lambda values: spark.createDataFrame(values, "customer_id long, day date")
    sketches = DailyDistinct(spark, scratch)
    start = table(seen("2020-01-01", range(2000)) + seen("2020-01-04", range(1000, 3000)) + [(None, d("2020-01-04")), (5, None)])
    for _ in range(2):
        sketches.add(start, "day", "customer_id")
        got = {str(r[0]): r[1:] for r in rows(sketches.trailing([1, 4]))}
        assert got.keys() == {"2020-01-01", "2020-01-02", "2020-01-03", "2020-01-04"}
        for day, exact in {"2020-01-01": (2000, 2000), "2020-01-02": (0, 2000), "2020-01-04": (2000, 3000)}.items():
            assert got[day] == pytest.approx(exact, rel=0.03)
    before = files(scratch)
    sketches.add(table(seen("2020-01-04", range(3000, 3500))), "day", "customer_id")
    assert {path.split("day=")[1][:10] for path in before - files(scratch)} == {"2020-01-04"}
    assert sketches.trailing([1]).where("day = '2020-01-04'").first().last_1 == pytest.approx(2500, rel=0.03)


def test_survival_counts_open_stays_while_they_were_watched(spark):
    stays = [
        (1, 1, 1, d("2020-01-01"), d("2020-01-03")),
        (2, 1, 1, d("2020-01-01"), d("2020-01-05")),
        (3, 1, 1, d("2020-01-07"), OPEN_END),  # watched for 4 days, until 2020-01-11
        (4, 1, 1, d("2020-01-01"), d("2020-01-11")),
        (5, 1, 1, d("2020-01-05"), d("2020-01-01")),
        (6, 1, 1, d("2020-01-01"), None),
        (7, None, 1, d("2020-01-01"), d("2020-01-01")),
    ]
    got = sorted(rows(survival.stay_survival(frame(spark, "node_stays", stays))), key=repr)
    assert got == [(1, 10, 1, 1, 0.0), (1, 2, 4, 1, 0.75), (1, 4, 3, 1, pytest.approx(0.5)), (None, 0, 1, 1, 0.0)]
    assert rows(survival.stay_survival(frame(spark, "node_stays", []))) == []
