"""Operators checked against brute force on small inputs built here."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.functions.numeric import round_ratio
from casebook.operators.cooccurrence import pair_counts_of, triple_counts_of
from casebook.operators import itemsets
from casebook.operators.itemsets import frequent_itemsets_of
from casebook.operators.percentiles import approx_percentiles, exact_percentiles
from casebook.operators.profile import profile
from casebook.plans import allocation, baskets, products
from casebook.sources import loaders
from casebook.sources.schemas import SCHEMAS
from tests.conftest import d, data_dir, frame, rows


def test_round_ratio_is_half_away_from_zero(spark):
    cases = [(n, dd, k) for n in range(-205, 206, 7) for dd in (-200, -8, -3, 3, 8, 200) for k in (0, 1, 2)]
    df = spark.createDataFrame(cases, "n long, d long, k int")
    got = {}
    for k in (0, 1, 2):
        for n, dd, v in df.where(F.col("k") == k).select("n", "d", round_ratio("n", "d", k)).collect():
            got[(n, dd, k)] = v
    for n, dd, k in cases:
        q = (Decimal(n) / Decimal(dd)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)
        assert got[(n, dd, k)] == (int(q) if k == 0 else float(q))
    zero = spark.range(1).select(round_ratio(F.lit(5), F.lit(0), 1)).first()[0]
    assert zero is None


def _interp(values, p):
    v = sorted(values)
    r = p * (len(v) - 1)
    lo = int(np.floor(r))
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (r - lo) * (v[hi] - v[lo])


def test_exact_percentiles_match_sorting(spark):
    rng = random.Random(3)
    data = [(g, rng.choice([rng.randint(-5, 5), rng.randint(0, 1000)])) for g in ("a", "b", None) for _ in range(rng.randint(1, 60))]
    data += [("a", None)]
    df = spark.createDataFrame(data, "g string, v long")
    ps = (0.0, 0.25, 0.5, 0.8, 0.95, 1.0)
    got = {r[0]: r[1:] for r in rows(exact_percentiles(df, ["g"], "v", ps, [f"p{i}" for i in range(len(ps))]))}
    for g in ("a", "b", None):
        vals = [v for gg, v in data if gg == g and v is not None]
        assert got[g] == pytest.approx(tuple(_interp(vals, p) for p in ps))


def test_approx_percentiles_respect_rank_bounds(spark):
    rng = random.Random(5)
    vals = [rng.randint(0, 50) for _ in range(5000)]
    df = spark.createDataFrame([(0, v) for v in vals], "g int, v long")
    ps = (0.5, 0.8, 0.95)
    got = rows(approx_percentiles(df, ["g"], "v", ps, ["a", "b", "c"]))[0][1:]
    n = len(vals)
    for p, v in zip(ps, got):
        assert sum(x < v for x in vals) <= p * n + 0.01 * n
        assert sum(x <= v for x in vals) >= p * n - 0.01 * n


def test_frequent_products_on_a_long_tail(spark):
    rng = random.Random(11)
    # one value on a third of the rows, a few mid-size ones and a long tail
    values = ["hot"] * 3000 + [f"mid{i}" for i in range(6) for _ in range(500)] + [f"t{rng.randint(0, 3000)}" for _ in range(3000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "prod_id string").repartition(7)
    est = dict(rows(products.approx_top_products(df, share=0.02)))
    exact = Counter(values)
    n = len(values)
    assert est.keys() == {item for item, count in exact.items() if count >= 0.02 * n}
    for item, e in est.items():
        assert abs(e - exact[item]) <= 0.001 * n
    assert rows(products.approx_top_products(df.limit(0))) == []


def test_approx_distinct_within_three_percent(spark):
    stays = spark.read.parquet(f"{data_dir('sf0.01')}/node_stays.parquet")
    exact = dict(rows(allocation.customers_per_region(stays)))
    est = dict(rows(allocation.approx_customers_per_region(stays)))
    for region, count in exact.items():
        assert abs(est[region] - count) <= 0.03 * count


@pytest.fixture(scope="module")
def small_baskets(spark):
    rng = random.Random(9)
    ids = [f"p{i:02d}" for i in range(12)]
    catalog = frame(spark, "product_catalog", [(p, 1, f"name {p}", None, None, None, None, None, None) for p in ids])
    out = []
    for t in range(400):
        for _ in range(rng.randint(1, 6)):
            out.append((f"t{t}", rng.choice(ids + ["unknown"]), rng.choice([0, 1, 1, 2]), 5, 0, True, None, None))
    out.append((None, "p01", 1, 5, 0, True, None, None))
    out.append(("t0", "p01", 1, 5, 0, True, None, None))
    lines = frame(spark, "basket_lines", out)
    sets: dict[str, set] = {}
    for t, p, q, *_ in out:
        if t is not None and q >= 1 and p in ids:
            sets.setdefault(t, set()).add(p)
    all_txn = {t for t, *_ in out if t is not None}
    return lines, catalog, sets, all_txn


def test_pair_and_triple_counts_match_enumeration(spark, small_baskets):
    lines, catalog, sets, _ = small_baskets
    items = baskets.basket_items(lines)
    pairs = {(a, b): c for a, b, c in rows(pair_counts_of(items, catalog, "product_id"))}
    exp_pairs = Counter()
    exp_triples = Counter()
    for s in sets.values():
        for p in s:
            exp_pairs[(p, p)] += 1
        for a, b in itertools.combinations(sorted(s), 2):
            exp_pairs[(a, b)] += 1
        for tri in itertools.combinations(sorted(s), 3):
            exp_triples[tri] += 1
    assert pairs == dict(exp_pairs)
    triples = {(a, b, c): k for a, b, c, k in rows(triple_counts_of(items, catalog, "product_id"))}
    assert triples == dict(exp_triples)


def _enumerated_counts(sets):
    pairs, triples = Counter(), Counter()
    for s in sets:
        for p in s:
            pairs[(p, p)] += 1
        pairs.update(itertools.combinations(sorted(s), 2))
        triples.update(itertools.combinations(sorted(s), 3))
    return dict(pairs), dict(triples)


@pytest.mark.parametrize("pair_tile, triple_tile", [(5, 4), (64, 3), (12, 12)])
def test_block_counts_match_enumeration(spark, small_baskets, pair_tile, triple_tile):
    lines, catalog, sets, _ = small_baskets
    items = baskets.basket_items(lines)
    exp_pairs, exp_triples = _enumerated_counts(sets.values())
    pairs = {(a, b): c for a, b, c in rows(pair_counts_of(items, catalog, "product_id", tile=pair_tile))}
    assert pairs == exp_pairs
    triples = {(a, b, c): k for a, b, c, k in rows(triple_counts_of(items, catalog, "product_id", tile=triple_tile))}
    assert triples == exp_triples


def test_block_counts_with_a_hot_basket(spark):
    rng = random.Random(5)
    ids = [f"q{i:02d}" for i in range(23)]
    catalog = spark.createDataFrame([(p,) for p in ids], "product_id string")
    pairs = []
    sets = {}
    # one basket holds every product many times over, and more lines than all others together
    for _ in range(40):
        pairs += [("hot", p) for p in ids]
    sets["hot"] = set(ids)
    for t in range(150):
        basket = rng.sample(ids, rng.randint(0, 5))
        pairs += [(f"t{t}", p) for p in basket] + [(f"t{t}", None), (f"t{t}", "unlisted")]
        sets[f"t{t}"] = set(basket)
    df = spark.createDataFrame(pairs, "txn_id string, item string")
    exp_pairs, exp_triples = _enumerated_counts(sets.values())
    assert {(a, b): c for a, b, c in rows(pair_counts_of(df, catalog, "product_id", tile=4))} == exp_pairs
    got = {(a, b, c): k for a, b, c, k in rows(triple_counts_of(df, catalog, "product_id", tile=5))}
    assert got == exp_triples


def test_pair_report_and_top_triples(spark, small_baskets):
    lines, catalog, sets, _ = small_baskets
    report = {(a, b): (n, na, nb) for a, b, n, na, nb in rows(baskets.product_pair_counts(lines, catalog))}
    own = Counter(p for s in sets.values() for p in s)
    for (a, b), (n, na, nb) in report.items():
        assert a < b
        assert n == sum(1 for s in sets.values() if {a, b} <= s)
        assert (na, nb) == (own[a], own[b])
    tri = Counter(t for s in sets.values() for t in itertools.combinations(sorted(s), 3))
    best = max(tri.values())
    expected = sorted((f"name {a}", f"name {b}", f"name {c}", best) for (a, b, c), k in tri.items() if k == best)
    assert sorted(rows(baskets.top_triples_any_basket(lines, catalog))) == expected


def test_frequent_itemsets_match_enumeration(spark, small_baskets):
    lines, catalog, sets, all_txn = small_baskets
    min_support = 0.05
    got = {tuple(items): (size, n) for items, size, n in rows(baskets.frequent_itemsets(lines, catalog, min_support))}
    threshold = min_support * len(all_txn)
    expected = {}
    universe = sorted({p for s in sets.values() for p in s})
    for k in range(1, 6):
        for combo in itertools.combinations(universe, k):
            count = sum(1 for s in sets.values() if set(combo) <= s)
            if count >= threshold:
                expected[combo] = (k, count)
    assert got == expected


def test_association_rules_match_enumeration(spark, small_baskets):
    lines, catalog, sets, all_txn = small_baskets
    n = len(all_txn)
    support = {}
    universe = sorted({p for s in sets.values() for p in s})
    for k in range(1, 6):
        for combo in itertools.combinations(universe, k):
            count = sum(1 for s in sets.values() if set(combo) <= s)
            if count >= 0.05 * n:
                support[combo] = count
    expected = {}
    for combo, count in support.items():
        for y in combo if len(combo) > 1 else ():
            rest = tuple(p for p in combo if p != y)
            conf = count / support[rest]
            expected[(rest, y)] = (count, conf, conf / (support[(y,)] / n))
    got = {
        (tuple(a), c): (k, conf, lift)
        for a, c, k, conf, lift in rows(baskets.association_rules(lines, catalog, 0.05))
    }
    assert got.keys() == expected.keys()
    for key, (k, conf, lift) in got.items():
        assert k == expected[key][0]
        assert conf == pytest.approx(expected[key][1]) and lift == pytest.approx(expected[key][2])
    strong = rows(baskets.association_rules(lines, catalog, 0.05, min_confidence=0.3))
    assert {(tuple(a), c) for a, c, *_ in strong} == {key for key, v in expected.items() if v[1] >= 0.3}


def test_approx_top_products_bounds(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/basket_lines.parquet")
    exact = dict(rows(lines.groupBy("prod_id").count()))
    n = sum(exact.values())
    got = dict(rows(products.approx_top_products(lines)))
    for pid, count in exact.items():
        if count >= 0.05 * n:
            assert pid in got
        if count < 0.04 * n:
            assert pid not in got
    for pid, e in got.items():
        assert abs(e - exact[pid]) <= 0.01 * n


def test_next_value_counts_across_partitions(spark):
    from casebook.operators.sequences import next_value_counts

    rng = random.Random(17)
    data = []
    # one key with most of the rows, so the range partitioning cuts it many times
    data += [(1, i, rng.choice([1, 2, 3, None])) for i in range(600)]
    data += [(k, i, rng.choice([1, 2, 3])) for k in range(2, 40) for i in range(rng.randint(0, 6))]
    data += [(None, i, rng.choice([4, 5])) for i in range(7)]
    df = spark.createDataFrame(data, "k long, t long, v long")
    got = dict(((a, b), n) for a, b, n in rows(next_value_counts(df, "k", [F.col("t").asc()], "v")))
    expected = Counter()
    by_key: dict = {}
    for k, t, v in sorted(data, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        by_key.setdefault(k, []).append(v)
    for values in by_key.values():
        for a, b in zip(values, values[1:]):
            if a is not None and b is not None:
                expected[(a, b)] += 1
    assert got == dict(expected)
    parts = df.repartitionByRange(8, F.col("k").asc_nulls_first(), F.col("t").asc())
    assert parts.where(F.col("k") == 1).select(F.spark_partition_id()).distinct().count() > 1


def test_itemset_support_is_exact(spark):
    baskets_of = [(f"t{i:03d}", "a" if i < 7 else None) for i in range(100)]
    df = spark.createDataFrame(baskets_of, "txn_id string, item string")
    known = spark.createDataFrame([("a",), ("b",)], "id string")
    assert rows(frequent_itemsets_of(df, known, "id", 0.07)) == [(["a"], 1, 7)]
    assert rows(frequent_itemsets_of(df, known, "id", 0.071)) == []
    assert rows(frequent_itemsets_of(df.limit(0), known, "id", 0.07)) == []


def _entry(kind, amount=5, customer=1):
    return (customer, d("2020-01-01"), kind, amount, None)


def test_ledger_repair_adds_entries_once(spark, scratch):
    misspelt = [" Deposit", "PURCHASE\t", " withdrawal \n", " Deposit"]
    hopeless = [_entry("de posit"), _entry(None), _entry("refund"), _entry("Deposit", None), _entry("Deposit", -1)]
    given = [_entry("deposit"), *map(_entry, misspelt), *hopeless]
    path = f"{scratch}/ledger"
    assert loaders.load_ledger_entries(frame(spark, "ledger_entries", given), path).count() == 1
    held = sorted(rows(loaders.quarantined(spark, path, SCHEMAS["ledger_entries"])), key=repr)
    for _ in range(2):
        repaired = loaders.repair_ledger_entries(spark, path)
        assert sorted((r.txn_type, r.original_type) for r in repaired.collect()) == sorted(
            (kind.strip().lower(), kind) for kind in misspelt
        )
        assert loaders.loaded(spark, path, SCHEMAS["ledger_entries"]).count() == 5
        rest = sorted(rows(loaders.quarantined(spark, path, SCHEMAS["ledger_entries"])), key=repr)
        assert rest == [r for r in held if r[:5] in hopeless]


def test_ledger_repair_can_empty_the_quarantine(spark, scratch):
    for given in ([_entry("Deposit")], [_entry("deposit")], []):
        path = f"{scratch}/ledger{len(given)}{given[0][2] if given else None}"
        loaders.load_ledger_entries(frame(spark, "ledger_entries", given), path)
        for _ in range(2):
            assert loaders.repair_ledger_entries(spark, path).count() == (given == [_entry("Deposit")])
            assert loaders.loaded(spark, path, SCHEMAS["ledger_entries"]).count() == len(given)
            assert loaders.quarantined(spark, path, SCHEMAS["ledger_entries"]).count() == 0


def test_profile_of_an_empty_table(spark):
    got = rows(profile(frame(spark, "bank_regions", []), "regions"))
    assert sorted(got) == [("regions", c, 0, 0, 0, None, None, None, None) for c in ("region_id", "region_name")]


def test_profile_orders_values_by_type(spark):
    table = spark.createDataFrame([(10, "b"), (9, "B"), (9, "b"), (10, None), (None, "B")], "`a.b` long, c string")
    assert sorted(rows(profile(table, "t"))) == [("t", "a.b", 5, 1, 2, "9", "10", "9", 2), ("t", "c", 5, 1, 2, "B", "b", "B", 2)]


def test_equal_baskets_are_mined_as_one(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(itemsets, "stored", lambda df, name: kept.append((name, df.count())) or df)
    known = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    df = spark.createDataFrame([(str(t), item) for t in range(40) for item in ("abc" if t % 2 else "ab")], "txn_id string, item string")
    got = {tuple(items): n for items, _, n in rows(frequent_itemsets_of(df, known, "id", 0.5))}
    assert got == {("a",): 40, ("b",): 40, ("c",): 20, ("a", "b"): 40, ("a", "c"): 20, ("b", "c"): 20, ("a", "b", "c"): 20}
    assert kept[0] == ("baskets", 2)


def test_association_rules_mine_equal_baskets_as_one(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(itemsets, "stored", lambda df, name: kept.append((name, df.count())) or df)
    catalog = frame(spark, "product_catalog", [(p, 1, p, None, None, None, "c", "s", p) for p in "ab"])
    lines = frame(spark, "basket_lines", [(str(t), p, 1, 5, 0, True, None, None) for t in range(40) for p in ("ab" if t % 4 else "a")])
    got = {(tuple(a), c): (n, confidence, lift) for a, c, n, confidence, lift in rows(baskets.association_rules(lines, catalog))}
    assert got == {(("a",), "b"): (30, 0.75, 1.0), (("b",), "a"): (30, 1.0, 1.0)}
    assert kept[0] == ("baskets", 2)


@pytest.mark.parametrize("most_bits", [0, 512])
def test_different_baskets_of_many_items(spark, monkeypatch, most_bits):
    monkeypatch.setattr(itemsets, "MOST_BITS", most_bits)
    ids = [f"i{n:03}" for n in range(130)]
    known = spark.createDataFrame([(i,) for i in [*ids, ids[0], None]], "id string")
    held = {"a": ids, "b": ids[62:66], "c": ids[62:66], "d": [None, "other"], "e": [ids[127], ids[127], ids[0], None]}
    df = spark.createDataFrame([(t, i) for t, own in held.items() for i in own], "txn_id string, item string")
    got = {tuple(rest): n for rest, n in rows(itemsets.different_baskets(df, known, "id"))}
    assert got == {tuple(ids): 1, tuple(ids[62:66]): 2, (): 1, (ids[0], ids[127]): 1}


def test_baskets_of_a_small_catalogue_are_not_sorted(spark, monkeypatch, small_baskets):
    plans = []
    monkeypatch.setattr(itemsets, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    itemsets.different_baskets(baskets.basket_items(small_baskets[0]), small_baskets[1], "product_id")
    assert "partial_bit_or" in plans[0]
