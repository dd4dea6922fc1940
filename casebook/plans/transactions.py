"""Retail transaction analyses over ``basket_lines``.

A transaction is the set of lines sharing ``txn_id``.  Revenue is always
``qty * price`` before discount.  Per-transaction aggregates are partial
aggregates, so a transaction holding a huge share of lines is collapsed
map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.numeric import percent, ratio_sql, round_ratio
from casebook.functions.retail import discount_cents, revenue, truncated_discount
from casebook.operators.percentiles import approx_percentiles, exact_percentiles

QUARTILES = (0.25, 0.5, 0.75)


def sales_totals(lines: DataFrame) -> DataFrame:
    """Units, revenue and exact discount amount over every line."""
    return lines.agg(
        F.sum("qty").alias("total_qty_sold"),
        F.sum(revenue()).alias("total_revenue"),
        (F.sum(discount_cents()).cast("double") / F.lit(100.0)).alias("total_discount"),
    )


def unique_transactions(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("txn_id").alias("number_unique_transaction"))


def distinct_transactions(lines: DataFrame):
    """Scalar subquery: distinct non-null txn_id over all lines."""
    return lines.agg(F.count_distinct("txn_id")).scalar()


def avg_basket_size(lines: DataFrame) -> DataFrame:
    """Mean lines per transaction (lines, not distinct products), rounded."""
    sizes = lines.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(round_ratio(F.sum("n"), F.count("n")).alias("avg_unique_products"))


def transaction_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("txn_id").agg(F.sum(revenue()).alias("revenue"))


def revenue_quartiles(lines: DataFrame) -> DataFrame:
    """Interpolated quartiles of revenue per transaction (null ids form one transaction)."""
    names = ("percentile_25", "percentile_50", "percentile_75")
    found = exact_percentiles(
        transaction_revenue(lines).withColumn("_all", F.lit(0)), ["_all"], "revenue", QUARTILES, names
    )
    return _one_row(found, names)


def _one_row(found: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The only row of ``found``, or a row of nulls if there is none."""
    return found.agg(*[F.max(name).alias(name) for name in names])


def approx_revenue_quartiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    out = approx_percentiles(
        transaction_revenue(lines).withColumn("_all", F.lit(0)),
        ["_all"], "revenue", QUARTILES, ("q25", "q50", "q75"), accuracy,
    )
    return _one_row(out.select(*[F.col(c).cast("long").alias(c) for c in ("q25", "q50", "q75")]), ("q25", "q50", "q75"))


def avg_discount(lines: DataFrame) -> DataFrame:
    """Mean per-transaction discount, each line truncated to whole units first."""
    per_txn = lines.groupBy("txn_id").agg(F.sum(truncated_discount()).alias("d"))
    return per_txn.agg(
        round_ratio(F.sum("d"), F.count("d"), 2).alias("avg_discount_per_transaction")
    )


def member_split(lines: DataFrame) -> DataFrame:
    """Distinct transactions per member value and their share of all transactions."""
    total = distinct_transactions(lines)
    per = lines.groupBy("member").agg(F.count_distinct("txn_id").alias("number_transaction"))
    return per.select(
        "member", "number_transaction",
        percent(F.col("number_transaction"), total).alias("percent_transaction"),
    )


def member_avg_revenue(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("member", "txn_id").agg(F.sum(revenue()).alias("r"))
    return per.groupBy("member").agg(round_ratio(F.sum("r"), F.count("r"), 2).alias("avg_revenue"))


def distinct_products() -> Column:
    """Different products of a transaction.

    The set of a basket's products is small.  ``count_distinct`` would shuffle
    every line twice, with all other sums beside it.
    """
    return F.size(F.collect_set("prod_id")).cast("long")


def transaction_facts(lines: DataFrame) -> DataFrame:
    """One summary row per non-null txn_id."""
    return (
        lines.where(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            distinct_products().alias("products"),
            F.sum("qty").alias("total_qty"),
            F.sum(revenue()).alias("revenue"),
            (F.sum(discount_cents()).cast("double") / F.lit(100.0)).alias("discount_amount"),
            F.min("member").alias("_mn"),
            F.max("member").alias("_mx"),
            F.min("start_txn_time").alias("start_txn_time"),
        )
        .select(
            "txn_id", "lines", "products", "total_qty", "revenue", "discount_amount",
            F.when(F.col("_mn") == F.col("_mx"), F.col("_mn")).alias("member"),
            "start_txn_time",
        )
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Trading per shop-local calendar day of the basket start."""
    baskets = lines.groupBy(F.to_date("start_txn_time").alias("sales_date"), "txn_id").agg(
        F.bool_or("member").alias("member"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("total_qty"),
        F.sum(revenue()).alias("revenue"),
    )
    return daily_totals(baskets, "sales_date")


def daily_totals(baskets: DataFrame, *by: str) -> DataFrame:
    """Totals of baskets, given as one row each with ``member``, ``lines``, ``total_qty`` and ``revenue``."""
    return baskets.groupBy(*by).agg(
        F.count("txn_id").alias("transactions"),
        F.count(F.when(F.col("member"), F.col("txn_id"))).alias("member_transactions"),
        F.sum("lines").alias("lines"),
        F.sum("total_qty").alias("total_qty"),
        F.sum("revenue").alias("revenue"),
    )


# DuckDB oracle SQL.

SALES_TOTALS_SQL = """
SELECT CAST(sum(qty) AS BIGINT) AS total_qty_sold, CAST(sum(qty * price) AS BIGINT) AS total_revenue,
       CAST(sum(discount * qty * price) AS DOUBLE) / 100 AS total_discount
FROM basket_lines
"""

UNIQUE_TRANSACTIONS_SQL = """
SELECT CAST(count(DISTINCT txn_id) AS BIGINT) AS number_unique_transaction FROM basket_lines
"""

AVG_BASKET_SIZE_SQL = f"""
WITH t AS (SELECT txn_id, count(*) AS n FROM basket_lines GROUP BY txn_id)
SELECT {ratio_sql('sum(n)', 'count(n)')} AS avg_unique_products FROM t
"""

REVENUE_QUARTILES_SQL = """
WITH t AS (SELECT txn_id, sum(qty * price) AS r FROM basket_lines GROUP BY txn_id)
SELECT quantile_cont(r, 0.25) AS percentile_25, quantile_cont(r, 0.5) AS percentile_50,
       quantile_cont(r, 0.75) AS percentile_75
FROM t
"""

AVG_DISCOUNT_SQL = f"""
WITH t AS (SELECT txn_id, sum((discount * qty * price) // 100) AS d FROM basket_lines GROUP BY txn_id)
SELECT {ratio_sql('sum(d)', 'count(d)', 2)} AS avg_discount_per_transaction FROM t
"""

MEMBER_SPLIT_SQL = """
SELECT member, CAST(count(DISTINCT txn_id) AS BIGINT) AS number_transaction,
       CAST(100 * count(DISTINCT txn_id) AS DOUBLE)
         / (SELECT count(DISTINCT txn_id) FROM basket_lines) AS percent_transaction
FROM basket_lines GROUP BY member
"""

MEMBER_AVG_REVENUE_SQL = f"""
WITH t AS (SELECT member, txn_id, sum(qty * price) AS r FROM basket_lines GROUP BY 1, 2)
SELECT member, {ratio_sql('sum(r)', 'count(r)', 2)} AS avg_revenue FROM t GROUP BY member
"""

TRANSACTION_FACTS_SQL = """
SELECT txn_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT prod_id) AS BIGINT) AS products,
       CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(qty * price) AS BIGINT) AS revenue,
       CAST(sum(discount * qty * price) AS DOUBLE) / 100 AS discount_amount,
       CASE WHEN bool_and(member) = bool_or(member) THEN bool_and(member) END AS member,
       min(start_txn_time) AS start_txn_time
FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY txn_id
"""

DAILY_SALES_SQL = """
SELECT CAST(start_txn_time AS DATE) AS sales_date,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS transactions,
       CAST(count(DISTINCT CASE WHEN member THEN txn_id END) AS BIGINT) AS member_transactions,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(qty * price) AS BIGINT) AS revenue
FROM basket_lines GROUP BY 1
"""
