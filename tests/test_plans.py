"""Physical plans: pushdown, pruning, no Python in the hot path, no nested loops.

And invariants that must hold however the input is partitioned.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook import jobs
from casebook.plans import products, transactions
from casebook.sources import tables
from tests.conftest import data_dir, frame, rows

ROOT = data_dir("sf0.01")


def _plan(df) -> str:
    """The plan as it ran, with what adaptive execution changed."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "bank_closing_balance", "bank_balance_growth_rate", "bank_reallocation_percentiles",
        "bank_node_deposit_volume", "bank_customer_profile", "bank_balance_moving_average",
        "retail_revenue_quartiles", "retail_top_combinations", "retail_segment_share_of_category",
        "retail_product_penetration", "retail_member_split", "retail_revenue_rollup",
    ],
)
def test_hot_path_plans_stay_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, ROOT)
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.bank_avg_deposits(spark, ROOT)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(txn_type), EqualTo(txn_type,deposit)]" in text
    assert "ReadSchema: struct<customer_id:bigint,txn_type:string,txn_amount:bigint>" in text


def test_catalog_join_is_broadcast(spark):
    df = jobs.retail_segment_totals(spark, ROOT)
    assert "BroadcastHashJoin" in _plan(df)


def test_level_revenues_add_up_to_joined_total(spark):
    lines = spark.read.parquet(f"{ROOT}/basket_lines.parquet")
    catalog = spark.read.parquet(f"{ROOT}/product_catalog.parquet")
    joined = products.joined_lines(lines, catalog).agg(F.sum(F.col("qty") * F.col("price"))).first()[0]
    for level in ("segment_name", "category_name"):
        total = products.level_totals(lines, catalog, level).agg(F.sum("total_revenue")).first()[0]
        assert total == joined


def _window_keys(plan: str) -> list[str]:
    """The partition-by lists of every Window operator in a plan string."""
    import re

    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)


@pytest.mark.parametrize("name", ["bank_node_transitions", "bank_node_deposit_volume", "bank_node_utilisation"])
def test_stay_analyses_have_no_window_over_a_customers_stays(spark, name):
    df = getattr(jobs, name)(spark, ROOT)
    plan = _plan(df)
    assert "RangeJoin" not in plan and "BroadcastNestedLoopJoin" not in plan
    for keys in _window_keys(plan):
        # a window keyed by customer alone would hold all of one customer's stays
        assert not keys.strip().startswith("customer_id") or "," in keys, f"{name}: window over [{keys}]"


def test_global_percentiles_rank_inside_value_buckets(spark):
    df = jobs.retail_revenue_quartiles(spark, ROOT)
    keyed = [k for k in _window_keys(_plan(df)) if k.strip()]
    assert any(k.strip().startswith("_b") for k in keyed)


@pytest.mark.parametrize("name", ["bank_node_transitions", "bank_node_utilisation", "bank_node_deposit_volume"])
def test_stay_analyses_do_not_depend_on_the_partition_count(spark, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "37"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(rows(getattr(jobs, name)(spark, data_dir("odd"))), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
    assert results[0]


def test_transaction_facts_shuffle_the_lines_once(spark):
    facts = transactions.transaction_facts(frame(spark, "basket_lines", []))
    assert facts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_tasks_read_small_pieces_of_the_extracts(spark):
    spark.conf.set(tables.FILE_SPLIT, "128m")
    tables.read_table(spark, data_dir("sf0.001"), "basket_lines")
    assert spark.conf.get(tables.FILE_SPLIT) == str(tables.SPLIT_BYTES)
    spark.conf.set(tables.FILE_SPLIT, "1m")
    tables.read_table(spark, data_dir("sf0.001"), "basket_lines")
    assert spark.conf.get(tables.FILE_SPLIT) == "1m"


@pytest.mark.parametrize("name", ["raw_tables_profile", "bank_balance_versions", "retail_transaction_facts", "bank_frequent_node_paths"])
def test_tasks_take_small_pieces_of_shuffled_rows(spark, name):
    spark.conf.set(tables.SHUFFLE_SPLIT, "64m")
    getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert spark.conf.get(tables.SHUFFLE_SPLIT) == str(tables.SHUFFLE_BYTES)


def test_a_task_reads_one_row_group_of_basket_lines(spark):
    # a row group of 700,000 lines takes 6 MB
    spark.conf.set(tables.FILE_SPLIT, "128m")
    tables.read_table(spark, data_dir("sf0.001"), "basket_lines")
    assert int(spark.conf.get(tables.FILE_SPLIT)) <= 6 * 2**20


def test_shuffles_are_cut_into_more_pieces_for_larger_tables(spark):
    table = tables.read_table(spark, data_dir("sf0.01"), "ledger_entries")
    before = spark.conf.get(tables.SHUFFLE_PIECES, None)
    try:
        tables.cut_shuffles(table, piece=2000)
        pieces = int(spark.conf.get(tables.SHUFFLE_PIECES))
        assert pieces > 100
        tables.cut_shuffles(table)
        assert int(spark.conf.get(tables.SHUFFLE_PIECES)) == pieces
    finally:
        spark.conf.unset(tables.SHUFFLE_PIECES) if before is None else spark.conf.set(tables.SHUFFLE_PIECES, before)
