"""Loads, sinks, models, streams and merges: outputs, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from casebook import jobs
from casebook.operators.checks import check_not_null, check_unique
from casebook.operators.merge import StayHistory, merge_stays
from casebook.plans import models, transactions
from casebook.sources import loaders
from casebook.sources.sinks import export_csv
from casebook.streaming import jobs as streams
from casebook.streaming.sources import stream_table
from tests.conftest import d, data_dir, frame, rows

UTC = dt.timezone.utc


def test_ledger_load_splits_every_row(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('odd')}/ledger_entries.parquet")
    path = f"{scratch}/ledger"
    valid = loaders.load_ledger_entries(raw, path)
    bad = loaders.quarantined(spark, path, raw.schema)
    n_valid = valid.count()
    assert n_valid + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert valid.where(~F.col("txn_type").isin("deposit", "purchase", "withdrawal")).count() == 0
    again = loaders.load_ledger_entries(raw, path)
    assert again.count() == n_valid


def test_catalog_load_rejects_every_copy_of_a_repeated_id(spark, scratch):
    cat = frame(spark, "product_catalog", [
        ("a", 1, "x", None, None, None, None, None, None),
        ("a", 2, "y", None, None, None, None, None, None),
        ("b", 3, "z", None, None, None, None, "Seg ", None),
        ("c", -1, "w", None, None, None, None, None, None),
    ])
    path = f"{scratch}/catalog"
    valid = loaders.load_product_catalog(cat, path)
    assert rows(valid.select("product_id", "segment_name")) == [("b", "Seg ")]
    reasons = dict(rows(loaders.quarantined(spark, path, cat.schema).select("product_id", "reason").where("product_id = 'c'")))
    assert "negative price" in reasons["c"]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up product names exercising commas, quotes, line breaks, blanks and accents
    cat = frame(spark, "product_catalog", [
        ("a", 1, 'Tee, "Classic"', 1, 2, 3, "Mens", " Shirt ", "Crème brûlée"),
        ("b", 2, "two\nlines", None, None, None, "", None, "x" * 250),
    ])
    back = export_csv(cat, f"{scratch}/csv")
    assert sorted(rows(back)) == sorted(rows(cat))
    text = "".join(open(os.path.join(f"{scratch}/csv", f), encoding="utf-8").read()
                   for f in sorted(os.listdir(f"{scratch}/csv")) if f.endswith(".csv"))
    assert '"Tee, ""Classic"""' in text


def test_column_tests(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "id int")
    assert rows(check_unique(df, "id")) == [("1", 2)]
    assert check_not_null(df, "id").count() == 2
    empty = spark.createDataFrame([("",)], "t string")
    assert check_not_null(empty, "t").count() == 0


def test_staging_cap_and_model_build(spark, scratch):
    root = data_dir("sf0.001")
    assert models.stg_sales(spark, root).count() == 100
    full = models.stg_sales(spark, root, is_test_run=False).count()
    assert full == spark.read.parquet(f"{root}/basket_lines.parquet").count()
    built = {m.model: (m.kind, m.row_count) for m in models.build_models(spark, root, f"{scratch}/union")}
    assert built == {
        "stg_sales": ("view", 100), "stg_product_details": ("view", 37),
        "model_union_table": ("table", 2), "model_filtered_view": ("view", 1),
    }
    tests = {(m, t): n for m, _c, t, n in models.test_models(models.build_models(spark, root, f"{scratch}/union"))}
    assert tests[("model_union_table", "not_null")] == 1
    assert tests[("model_filtered_view", "unique")] == 0


def _split_into_files(spark, table, folder, parts):
    """Write a table as ``parts`` files in arrival (loaded_at) order, one folder per file."""
    df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    bounds = df.select(F.percentile_approx(F.unix_micros("loaded_at"), [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("loaded_at") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("loaded_at") <= edges[i + 1])
        path = f"{folder}/part{i}"
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return df, paths


def _arrive(paths, upto, dest):
    os.makedirs(dest, exist_ok=True)
    for i, src in enumerate(paths[:upto]):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                target = os.path.join(dest, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(src, name), target)


def test_line_streams_after_restart(spark, scratch):
    full, paths = _split_into_files(spark, "basket_lines", f"{scratch}/parts", 3)
    root = f"{scratch}/root"
    _arrive(paths, 1, f"{root}/basket_lines.parquet")
    streams.dedup_lines(spark, stream_table(spark, root, "basket_lines", 1), f"{scratch}/dedup")
    streams.hourly_revenue(spark, stream_table(spark, root, "basket_lines", 1), f"{scratch}/hourly")
    _arrive(paths, 3, f"{root}/basket_lines.parquet")
    dedup = streams.dedup_lines(spark, stream_table(spark, root, "basket_lines", 1), f"{scratch}/dedup")
    assert dedup.count() == full.distinct().count()
    assert dedup.exceptAll(full.distinct()).count() == 0
    hourly = streams.hourly_revenue(spark, stream_table(spark, root, "basket_lines", 1), f"{scratch}/hourly")
    batch = streams.hourly_totals(
        full.where(F.col("start_txn_time").isNotNull())
        .withColumn("window_start", F.date_trunc("hour", "start_txn_time"))
        .where(F.unix_micros("loaded_at") <= F.unix_micros(F.to_utc_timestamp(F.col("window_start").cast("timestamp"), "UTC")) + 3_600_000_000 + 4 * 86_400_000_000)
        .groupBy("window_start", "txn_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty") * F.col("price")).alias("revenue"))
    )
    assert sorted(rows(hourly.select("window_start", "transactions", "lines", "revenue"))) == sorted(
        rows(batch.select("window_start", "transactions", "lines", "revenue"))
    )


def _line(txn, start, loaded, qty=1):
    return (txn, "p1", qty, 10, 0, True, start, loaded)


def _append(df, root, table):
    df.coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def test_line_streams_lose_nothing_when_files_arrive_out_of_order(spark, scratch):
    # made-up lines: one starts two months ahead, and one file arrives ten days behind the newest line
    root, day = f"{scratch}/root", dt.datetime(2022, 1, 20, 12)
    late = day - dt.timedelta(days=10)
    runs = [
        [_line("a", day, day.replace(tzinfo=UTC)), _line("b", day + dt.timedelta(days=60), day.replace(tzinfo=UTC))],
        [_line("c", late, late.replace(tzinfo=UTC)), _line("a", day, day.replace(tzinfo=UTC))],
        [_line("d", day, day.replace(tzinfo=UTC), 2), _line("c", late, late.replace(tzinfo=UTC))],
    ]
    for lines in runs:
        _append(frame(spark, "basket_lines", lines), root, "basket_lines")
        distinct = streams.dedup_lines(spark, stream_table(spark, root, "basket_lines", 1), f"{scratch}/dedup")
        hourly = streams.hourly_revenue(spark, stream_table(spark, root, "basket_lines", 1), f"{scratch}/hourly")
    assert sorted(r["txn_id"] for r in distinct.collect()) == ["a", "b", "c", "d"]
    assert sorted(rows(hourly.select("window_start", "transactions", "lines", "revenue"))) == [
        (late, 1, 2, 20), (day, 2, 3, 40), (day + dt.timedelta(days=60), 1, 1, 10),
    ]


def test_results_of_two_extracts_stay_apart(spark, scratch):
    for name, price in (("one", 1), ("two", 2)):
        catalog = frame(spark, "product_catalog", [("a", price, "x", None, None, None, None, None, None)])
        _append(catalog, f"{scratch}/{name}", "product_catalog")
    first, second = (jobs.load_product_catalog(spark, f"{scratch}/{name}") for name in ("one", "two"))
    assert [rows(t.select("price")) for t in (first, second)] == [[(1,)], [(2,)]]


def test_reasons_name_only_real_causes(spark, scratch):
    entries = frame(spark, "ledger_entries", [(1, d("2020-01-05"), None, None, dt.datetime(2020, 1, 6, tzinfo=UTC))])
    loaders.load_ledger_entries(entries, f"{scratch}/ledger")
    reasons = loaders.quarantined(spark, f"{scratch}/ledger", entries.schema).select("reason")
    assert rows(reasons) == [("txn_type is null; txn_amount is null",)]


def test_report_counts_a_null_result_as_a_row(spark, scratch):
    from casebook.plans.reports import save_analyses

    one_null = lambda: spark.createDataFrame([(None,)], "rate double")
    assert rows(save_analyses(spark, {"rate": one_null}, f"{scratch}/report")) == [("rate", 1)]


def test_quartiles_of_no_lines_are_one_row(spark):
    empty = frame(spark, "basket_lines", [])
    assert rows(transactions.revenue_quartiles(empty)) == [(None, None, None)]
    assert rows(transactions.approx_revenue_quartiles(empty)) == [(None, None, None)]


def test_stay_merge_closes_open_stays_and_is_idempotent(spark, scratch):
    open_end = dt.date(9999, 12, 31)
    history = frame(spark, "node_stays", [
        (1, 1, 1, d("2020-01-01"), d("2020-01-31")),
        (1, 1, 2, d("2020-02-01"), open_end),
        (2, 3, 4, d("2020-02-10"), open_end),
    ])
    batch = frame(spark, "node_stays", [
        (1, 1, 3, d("2020-03-05"), d("2020-03-20")),
        (1, 2, 5, d("2020-03-21"), open_end),
    ])
    store = StayHistory(spark, f"{scratch}/history")
    store.start(history)
    merged = sorted(rows(store.merge(batch)))
    assert merged == [
        (1, 1, 1, d("2020-01-01"), d("2020-01-31")),
        (1, 1, 2, d("2020-02-01"), d("2020-03-04")),
        (1, 1, 3, d("2020-03-05"), d("2020-03-20")),
        (1, 2, 5, d("2020-03-21"), open_end),
        (2, 3, 4, d("2020-02-10"), open_end),
    ]
    assert sorted(rows(store.merge(batch))) == merged
    assert sorted(rows(merge_stays(store.read(), batch))) == merged


def test_stay_merge_matches_brute_force(spark):
    rng = random.Random(13)
    open_end = dt.date(9999, 12, 31)
    base = dt.date(2020, 1, 1)

    def stay():
        start = base + dt.timedelta(days=rng.randint(0, 60))
        end = open_end if rng.random() < 0.4 else start + dt.timedelta(days=rng.randint(0, 9))
        return (rng.randint(1, 6), rng.randint(1, 3), rng.randint(1, 4), start, end)

    history = [stay() for _ in range(120)]
    history += history[:10]
    # repeats inside the batch are distinct rows here, so each has one place in the order
    batch = list(dict.fromkeys(stay() for _ in range(60))) + history[20:25]
    got = sorted(rows(merge_stays(frame(spark, "node_stays", history), frame(spark, "node_stays", batch))))

    key = lambda r: (r[0], r[3], r[2], r[1])  # customer, start, node, region
    known = {key(r) for r in history}
    new = [r for r in batch if key(r) not in known]
    tagged = [(r, False) for r in history] + [(r, True) for r in new]
    expected = []
    for r, is_new in tagged:
        later = [
            s[3] for s, s_new in tagged
            if s_new and s[0] == r[0] and (s[3], s_new, s[2], s[1], s[4]) > (r[3], is_new, r[2], r[1], r[4])
        ]
        end = r[4]
        if end == open_end and later:
            end = min(later) - dt.timedelta(days=1)
        expected.append((r[0], r[1], r[2], r[3], end))
    assert got == sorted(expected)


def test_stay_merge_orders_nulls_and_same_day_stays_like_the_brute_force(spark):
    rng = random.Random(29)
    open_end = dt.date(9999, 12, 31)
    base = dt.date(2020, 1, 1)

    def stay():
        start = base + dt.timedelta(days=rng.randint(0, 8))
        end = rng.choice([open_end, open_end, None, start + dt.timedelta(days=rng.randint(0, 5))])
        return (rng.randint(1, 4), rng.choice([1, 2, None]), rng.choice([1, 2, 3, None]), start, end)

    history = [stay() for _ in range(80)]
    # repeats inside the batch are distinct rows here, so each has one place in the order
    batch = list(dict.fromkeys(stay() for _ in range(50))) + history[:6]
    got = sorted(
        rows(merge_stays(frame(spark, "node_stays", history), frame(spark, "node_stays", batch))),
        key=repr,
    )

    def nulls_first(v):
        return (0, 0) if v is None else (1, v)

    key = lambda r: (r[0], r[3], r[2], r[1])  # customer, start, node, region
    known = {key(r) for r in history}
    new = [r for r in batch if key(r) not in known]
    tagged = [(r, False) for r in history] + [(r, True) for r in new]
    place = lambda r, is_new: (r[3], is_new, nulls_first(r[2]), nulls_first(r[1]), nulls_first(r[4]))
    expected = []
    for r, is_new in tagged:
        later = [s[3] for s, s_new in tagged if s_new and s[0] == r[0] and place(s, s_new) > place(r, is_new)]
        end = r[4]
        if end == open_end and later:
            end = min(later) - dt.timedelta(days=1)
        expected.append((r[0], r[1], r[2], r[3], end))
    assert got == sorted(expected, key=repr)
