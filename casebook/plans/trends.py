"""Retail sales over time and over the product hierarchy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.numeric import round_ratio
from casebook.functions.retail import discount_cents, revenue
from casebook.operators.segments import segment_starts
from casebook.sources.sinks import stored

TREND_DAYS = 7
SMOOTHING = 0.25
# A level of demand lasts at least this many days.
LEVEL_DAYS = 7


def financial_report(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units, revenue, discounts and net revenue per month and category, with the change from the month before.

    Lines are summed by month and product before they meet the catalogue.
    Lines without a start time form the null month; unknown products and
    products without a category form the null category.
    """
    per_product = lines.groupBy(F.trunc(F.to_date("start_txn_time"), "month").alias("sales_month"), "prod_id").agg(
        F.sum("qty").alias("qty"), F.sum(revenue()).alias("revenue"), F.sum(discount_cents()).alias("cents")
    )
    categories = catalog.select(F.col("product_id").alias("prod_id"), "category_name")
    months = (
        per_product.join(categories, "prod_id", "left")
        .groupBy("sales_month", "category_name")
        .agg(F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
        .withColumn("net", F.col("revenue") * 100 - F.col("cents"))
    )
    order = Window.partitionBy("category_name").orderBy("sales_month")
    follows = F.lag("sales_month").over(order) == F.add_months("sales_month", -1)
    before = F.when(follows, F.lag("net").over(order))
    return months.withColumn("before", before).select(
        "sales_month",
        "category_name",
        F.col("qty").alias("total_quantity"),
        "revenue",
        (F.col("cents") / F.lit(100.0)).alias("discount_amount"),
        (F.col("net") / F.lit(100.0)).alias("net_revenue"),
        round_ratio((F.col("net") - F.col("before")) * 100, F.col("before"), 1).alias("percent_change"),
    )


def _daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per product and day with lines, with the last day of any product beside it."""
    dated = lines.where(F.col("start_txn_time").isNotNull()).select(
        "prod_id", F.unix_date(F.to_date("start_txn_time")).alias("day"), revenue().alias("revenue")
    )
    last = dated.agg(F.max("day")).scalar()
    return dated.groupBy("prod_id", "day").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")).withColumn("last", last)


def _series(sales: pd.DataFrame) -> tuple[int, np.ndarray]:
    """A product's first day, and its revenue on each day from then to the last, 0 where it has no lines."""
    first = int(sales["day"].min())
    amounts = np.zeros(int(sales["last"].iloc[0]) - first + 1, np.int64)
    amounts[sales["day"].to_numpy() - first] = sales["revenue"]
    return first, amounts


def sales_trend(lines: DataFrame, days: int = TREND_DAYS, smoothing: float = SMOOTHING) -> DataFrame:
    """Daily revenue of every product with simple, weighted and exponential moving averages.

    Runs from a product's first day with lines to the last day of any product.
    A task gets one product's daily sums at a time: no more rows than days.
    """
    def averages(sales: pd.DataFrame) -> pd.DataFrame:
        first, amounts = _series(sales)

        def weighted(weights: np.ndarray) -> np.ndarray:
            used = np.convolve(np.ones(len(amounts)), weights)[: len(amounts)]
            return np.convolve(amounts, weights)[: len(amounts)] / used

        return pd.DataFrame(
            {
                "prod_id": sales["prod_id"].iloc[0],
                "day": np.arange(first, first + len(amounts)),
                "revenue": amounts,
                "simple_avg": weighted(np.ones(days)),
                "weighted_avg": weighted(np.arange(days, 0, -1)),
                "exponential_avg": pd.Series(amounts).ewm(alpha=smoothing, adjust=False).mean(),
            }
        )

    schema = "prod_id string, day int, revenue long, simple_avg double, weighted_avg double, exponential_avg double"
    return _daily_revenue(lines).groupBy("prod_id").applyInPandas(averages, schema).select(
        "prod_id", F.date_from_unix_date("day").alias("sales_date"), "revenue", "simple_avg", "weighted_avg", "exponential_avg"
    )


def demand_shifts(lines: DataFrame, least_days: int = LEVEL_DAYS) -> DataFrame:
    """Stretches of days on which a product's daily revenue keeps one level.

    The daily series is that of ``sales_trend``.  A new level has to explain more
    than chance would: each cut costs 2 ln(days) times the day-to-day variance.
    Returns prod_id, first_day, last_day and mean_revenue per stretch.  A task gets
    one product's daily sums at a time: no more rows than days.
    """

    def levels(sales: pd.DataFrame) -> pd.DataFrame:
        first, amounts = _series(sales)
        noise = np.mean(np.diff(amounts).astype(float) ** 2) / 2 if len(amounts) > 1 else 0.0
        starts = segment_starts(amounts, 2 * np.log(len(amounts)) * noise, least_days)
        ends = np.append(starts[1:], len(amounts))
        return pd.DataFrame(
            {
                "prod_id": sales["prod_id"].iloc[0],
                "first": first + starts,
                "last": first + ends - 1,
                "mean_revenue": np.add.reduceat(amounts, starts) / (ends - starts),
            }
        )

    found = _daily_revenue(lines).groupBy("prod_id").applyInPandas(levels, "prod_id string, first int, last int, mean_revenue double")
    days = (F.date_from_unix_date(end).alias(f"{end}_day") for end in ("first", "last"))
    return found.select("prod_id", *days, "mean_revenue")


def hierarchy_sales(tree: DataFrame, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and revenue of every node of the product hierarchy, those of all nodes below it included.

    The hierarchy is walked from its roots, one join per level, so nodes on or
    below a loop of parents are never reached and have no row.
    """
    nodes = stored(tree.select("id", "parent_id", "level_text"), "tree")
    parents = nodes.select(F.col("id").alias("parent_id"))
    level = nodes.join(parents, "parent_id", "left_anti").select(
        "id", F.col("level_text").alias("path"), F.array("id").alias("line")
    )
    reached = None
    while True:
        level = stored(level, "tree-level")
        if level.isEmpty():
            break
        reached = level if reached is None else reached.union(level)
        above = level.withColumnsRenamed({"id": "parent_id"})
        level = nodes.join(above, "parent_id").select(
            "id", F.concat("path", F.lit(" > "), "level_text").alias("path"), F.concat("line", F.array("id")).alias("line")
        )
    reached = level if reached is None else reached
    sold = lines.groupBy(F.col("prod_id").alias("product_id")).agg(F.sum("qty").alias("qty"), F.sum(revenue()).alias("revenue"))
    own = sold.join(catalog.select("product_id", "style_id"), "product_id").groupBy("style_id").agg(
        F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue")
    )
    totals = (
        reached.select(F.col("id").alias("style_id"), F.explode("line").alias("id"))
        .join(own, "style_id")
        .groupBy("id")
        .agg(F.sum("qty").alias("qty"), F.sum("revenue").alias("revenue"))
    )
    return reached.join(totals, "id", "left").select(
        "id",
        F.size("line").cast("long").alias("depth"),
        "path",
        F.coalesce("qty", F.lit(0)).alias("total_quantity"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
    )
