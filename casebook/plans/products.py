"""Retail product analyses: basket lines joined to the product catalogue.

The catalogue is a dimension: while its files are small, Spark broadcasts it,
so the line table is not shuffled for the join and a product on a large share
of lines causes no skewed partition.  Every ranking and share is computed on
aggregates, after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.numeric import ratio_sql, round_ratio
from casebook.functions.retail import discount_cents, revenue

# Number of products in the top-products report.
TOP_PRODUCTS = 3
# Lines per qualifying transaction in the top-combinations report.
COMBINATION_LINES = 3
# Products that the frequent-product summary follows at a time; its counts are
# off by less than 4 / TRACKED_PRODUCTS of all lines.
TRACKED_PRODUCTS = 10_000


def joined_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of catalogued products, with the product's names attached."""
    dim = catalog.select("product_id", "product_name", "segment_name", "category_name")
    return lines.join(dim, F.col("prod_id") == F.col("product_id"), "inner")


def top_products(lines: DataFrame, catalog: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` product names with the highest revenue; ties by name (binary order)."""
    per = joined_lines(lines, catalog).groupBy("product_name").agg(F.sum(revenue()).alias("revenue"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc()).limit(k)


def level_totals(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Units, revenue and discount per ``level`` (segment_name or category_name)."""
    return joined_lines(lines, catalog).groupBy(level).agg(
        F.sum("qty").alias("total_quantity"),
        F.sum(revenue()).alias("total_revenue"),
        round_ratio(F.sum(discount_cents()), F.lit(100)).alias("total_discount"),
    )


def level_best_seller(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Product names with the highest units in each ``level`` group, all ties kept."""
    units = joined_lines(lines, catalog).groupBy(level, "product_name").agg(F.sum("qty").alias("u"))
    best = units.withColumn("_top", F.max("u").over(Window.partitionBy(level)))
    return best.where(F.col("u") == F.col("_top")).select(
        level, F.col("product_name").alias("top_selling_product")
    )


def total_revenue(lines: DataFrame):
    """Scalar subquery: revenue over every line, joined or not."""
    return lines.agg(F.sum(revenue())).scalar()


def level_revenue_share(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Revenue per ``level`` as a share of all line revenue, one decimal."""
    per = joined_lines(lines, catalog).groupBy(level).agg(F.sum(revenue()).alias("revenue"))
    return per.select(
        level, "revenue",
        round_ratio(F.col("revenue") * 100, total_revenue(lines), 1).alias("percent_revenue"),
    )


def segment_revenue_share(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return level_revenue_share(lines, catalog, "segment_name").orderBy(F.col("revenue").desc())


def category_revenue_share(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    return level_revenue_share(lines, catalog, "category_name")


def segment_share_of_category(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Segment revenue as a share of its category's joined revenue, by category."""
    per = (
        joined_lines(lines, catalog)
        .where(F.col("category_name").isNotNull())
        .groupBy("category_name", "segment_name")
        .agg(F.sum(revenue()).alias("revenue"))
    )
    cat = F.sum("revenue").over(Window.partitionBy("category_name"))
    return per.select(
        "category_name", "segment_name", "revenue",
        round_ratio(F.col("revenue") * 100, cat, 1).alias("percent_revenue_by_category"),
    ).orderBy("category_name")


def product_share_of_segment(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product revenue as a share of its segment's joined revenue."""
    per = joined_lines(lines, catalog).groupBy("segment_name", "product_name").agg(
        F.sum(revenue()).alias("revenue")
    )
    seg = F.sum("revenue").over(Window.partitionBy("segment_name"))
    return per.select(
        "segment_name", "product_name", "revenue",
        round_ratio(F.col("revenue") * 100, seg, 1).alias("percent_of_segment"),
    )


def product_penetration(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines per product name (with a txn_id) as a share of distinct transactions."""
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    per = joined_lines(lines, catalog).groupBy("product_name").agg(F.count("txn_id").alias("n"))
    return per.select(
        "product_name", round_ratio(F.col("n") * 100, total, 2).alias("transaction_penetration")
    )


def distinct_penetration(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of transactions buying at least one unit of each product name."""
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    per = (
        joined_lines(lines, catalog)
        .where(F.col("txn_id").isNotNull() & (F.col("qty") >= 1))
        .groupBy("product_name")
        .agg(F.count_distinct("txn_id").alias("baskets"))
    )
    return per.select(
        "product_name", "baskets", round_ratio(F.col("baskets") * 100, total, 2).alias("penetration")
    )


def approx_product_penetration(lines: DataFrame, catalog: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Penetration from HyperLogLog++ distinct counts, in bounded memory per product."""
    total = lines.agg(F.approx_count_distinct("txn_id", rsd)).scalar()
    per = joined_lines(lines, catalog).groupBy("product_name").agg(
        F.approx_count_distinct("txn_id", rsd).alias("n")
    )
    return per.select(
        "product_name",
        (F.col("n").cast("double") * 100 / total.cast("double")).alias("penetration_estimate"),
    )


def top_combinations(lines: DataFrame, catalog: DataFrame, size: int = COMBINATION_LINES) -> DataFrame:
    """Most frequent product-name list among transactions of exactly ``size`` lines.

    Lines are first counted per transaction and product, so one huge
    transaction shrinks to its products before it is gathered.  Equal baskets
    are counted by product id; only these few lists get names.  A product
    stands once per line, in ascending prod_id order.
    """
    counts = lines.where(F.col("txn_id").isNotNull()).groupBy("txn_id", "prod_id").agg(
        F.count(F.lit(1)).cast("int").alias("n")
    )
    baskets = (
        counts.groupBy("txn_id")
        .agg(F.sum("n").alias("lines"), F.array_sort(F.collect_list(F.struct("prod_id", "n"))).alias("products"))
        .where(F.col("lines") == size)
        .groupBy("products")
        .count()
    )
    names = catalog.groupBy("product_id").agg(F.array_sort(F.collect_list("product_name")).alias("names"))
    named = baskets.select("*", F.explode("products").alias("p")).join(names, F.col("p.prod_id") == F.col("product_id"))
    repeated = F.flatten(F.transform("names", lambda name: F.array_repeat(name, F.col("p.n"))))
    listed = named.groupBy("products").agg(
        F.first("count").alias("count"), F.array_sort(F.collect_list(F.struct("p.prod_id", repeated.alias("names")))).alias("listed")
    )
    combo = F.array_join(F.flatten(F.transform("listed", lambda p: p["names"])), ", ")
    freq = listed.groupBy(combo.alias("combo_name")).agg(F.sum("count").alias("n"))
    best = freq.agg(F.max("n")).scalar()
    return freq.where(F.col("n") == best).select("combo_name")


def revenue_rollup(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units and revenue per product, segment, category and in total (``ROLLUP``).

    Lines are summed per product id first, so the rollup copies products, not lines.
    """
    sold = lines.groupBy("prod_id").agg(F.sum("qty").alias("qty"), F.sum(revenue()).alias("revenue"))
    rolled = (
        joined_lines(sold, catalog)
        .rollup("category_name", "segment_name", "product_name")
        .agg(
            F.grouping_id().alias("_g"),
            F.sum("qty").alias("total_quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )
    level = (
        F.when(F.col("_g") == 0, "product")
        .when(F.col("_g") == 1, "segment")
        .when(F.col("_g") == 3, "category")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "category_name", "segment_name", "product_name",
        "total_quantity", "revenue",
    )


def price_audit(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines sold at a price other than the catalogue's, per product and charged price."""
    dim = catalog.select("product_id", "product_name", F.col("price").alias("catalog_price"))
    joined = lines.join(dim, F.col("prod_id") == F.col("product_id"), "inner")
    off = joined.where(F.col("price") != F.col("catalog_price"))
    return off.groupBy("prod_id", F.col("price").alias("charged_price")).agg(
        F.first("product_name").alias("product_name"),
        F.first("catalog_price").alias("catalog_price"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("txn_id").alias("transactions"),
    ).select("prod_id", "product_name", "catalog_price", "charged_price", "lines", "transactions")


def member_segment_matrix(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue per segment split by member, non-member and unknown membership."""
    rev = revenue()
    per = joined_lines(lines, catalog).groupBy("segment_name").agg(
        F.coalesce(F.sum(F.when(F.col("member"), rev)), F.lit(0)).alias("member_revenue"),
        F.coalesce(F.sum(F.when(~F.col("member"), rev)), F.lit(0)).alias("non_member_revenue"),
        F.coalesce(F.sum(F.when(F.col("member").isNull(), rev)), F.lit(0)).alias("unknown_revenue"),
    )
    return per.withColumn(
        "member_share",
        round_ratio(
            F.col("member_revenue") * 100,
            F.col("member_revenue") + F.col("non_member_revenue"),
            1,
        ),
    )


# DuckDB oracle SQL.

_JOINED = "basket_lines l JOIN product_catalog p ON l.prod_id = p.product_id"

TOP_PRODUCTS_SQL = f"""
SELECT product_name, CAST(sum(qty * l.price) AS BIGINT) AS revenue FROM {_JOINED}
GROUP BY product_name ORDER BY revenue DESC NULLS LAST, product_name LIMIT 3
"""


def _level_totals_sql(level: str) -> str:
    return f"""
SELECT {level}, CAST(sum(qty) AS BIGINT) AS total_quantity,
       CAST(sum(qty * l.price) AS BIGINT) AS total_revenue,
       {ratio_sql('sum(discount * qty * l.price)', '100')} AS total_discount
FROM {_JOINED} GROUP BY {level}
"""


def _best_seller_sql(level: str) -> str:
    return f"""
WITH u AS (SELECT {level}, product_name, sum(qty) AS u FROM {_JOINED} GROUP BY 1, 2),
r AS (SELECT *, max(u) OVER (PARTITION BY {level}) AS top FROM u)
SELECT {level}, product_name AS top_selling_product FROM r WHERE u = top
"""


def _share_sql(level: str, order: str = "") -> str:
    return f"""
WITH s AS (SELECT {level}, sum(qty * l.price) AS revenue FROM {_JOINED} GROUP BY 1),
t AS (SELECT sum(qty * price) AS total FROM basket_lines)
SELECT {level}, CAST(revenue AS BIGINT) AS revenue,
       {ratio_sql('revenue * 100', 'total', 1)} AS percent_revenue
FROM s, t {order}
"""


SEGMENT_TOTALS_SQL = _level_totals_sql("segment_name")
CATEGORY_TOTALS_SQL = _level_totals_sql("category_name")
SEGMENT_BEST_SELLER_SQL = _best_seller_sql("segment_name")
CATEGORY_BEST_SELLER_SQL = _best_seller_sql("category_name")
SEGMENT_REVENUE_SHARE_SQL = _share_sql("segment_name", "ORDER BY revenue DESC")
CATEGORY_REVENUE_SHARE_SQL = _share_sql("category_name")

SEGMENT_SHARE_OF_CATEGORY_SQL = f"""
WITH s AS (SELECT category_name, segment_name, sum(qty * l.price) AS revenue
           FROM {_JOINED} WHERE category_name IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(revenue) OVER (PARTITION BY category_name) AS cat FROM s)
SELECT category_name, segment_name, CAST(revenue AS BIGINT) AS revenue,
       {ratio_sql('revenue * 100', 'cat', 1)} AS percent_revenue_by_category
FROM c ORDER BY category_name
"""

PRODUCT_SHARE_OF_SEGMENT_SQL = f"""
WITH s AS (SELECT segment_name, product_name, sum(qty * l.price) AS revenue
           FROM {_JOINED} GROUP BY 1, 2),
c AS (SELECT *, sum(revenue) OVER (PARTITION BY segment_name) AS seg FROM s)
SELECT segment_name, product_name, CAST(revenue AS BIGINT) AS revenue,
       {ratio_sql('revenue * 100', 'seg', 1)} AS percent_of_segment
FROM c
"""

PRODUCT_PENETRATION_SQL = f"""
WITH s AS (SELECT product_name, count(txn_id) AS n FROM {_JOINED} GROUP BY 1),
t AS (SELECT count(DISTINCT txn_id) AS total FROM basket_lines)
SELECT product_name, {ratio_sql('n * 100', 'total', 2)} AS transaction_penetration FROM s, t
"""

DISTINCT_PENETRATION_SQL = f"""
WITH s AS (SELECT product_name, count(DISTINCT txn_id) AS baskets FROM {_JOINED}
           WHERE txn_id IS NOT NULL AND qty >= 1 GROUP BY 1),
t AS (SELECT count(DISTINCT txn_id) AS total FROM basket_lines)
SELECT product_name, CAST(baskets AS BIGINT) AS baskets,
       {ratio_sql('baskets * 100', 'total', 2)} AS penetration FROM s, t
"""

TOP_COMBINATIONS_SQL = f"""
WITH q AS (SELECT txn_id FROM basket_lines WHERE txn_id IS NOT NULL GROUP BY 1 HAVING count(*) = 3),
c AS (SELECT l.txn_id, string_agg(product_name, ', ' ORDER BY prod_id, product_name) AS combo_name
      FROM {_JOINED} WHERE l.txn_id IN (SELECT txn_id FROM q) GROUP BY 1),
f AS (SELECT combo_name, count(*) AS n FROM c GROUP BY 1)
SELECT combo_name FROM f WHERE n = (SELECT max(n) FROM f)
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE grouping(category_name, segment_name, product_name)
         WHEN 0 THEN 'product' WHEN 1 THEN 'segment' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category_name, segment_name, product_name,
       CAST(sum(qty) AS BIGINT) AS total_quantity, CAST(sum(qty * l.price) AS BIGINT) AS revenue
FROM {_JOINED} GROUP BY ROLLUP (category_name, segment_name, product_name)
"""

PRICE_AUDIT_SQL = f"""
SELECT prod_id, any_value(product_name) AS product_name, any_value(p.price) AS catalog_price,
       l.price AS charged_price, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT txn_id) AS BIGINT) AS transactions
FROM {_JOINED} WHERE l.price <> p.price GROUP BY prod_id, l.price
"""

MEMBER_SEGMENT_MATRIX_SQL = f"""
WITH s AS (
  SELECT segment_name,
         coalesce(sum(CASE WHEN member THEN qty * l.price END), 0) AS m,
         coalesce(sum(CASE WHEN NOT member THEN qty * l.price END), 0) AS nm,
         coalesce(sum(CASE WHEN member IS NULL THEN qty * l.price END), 0) AS u
  FROM {_JOINED} GROUP BY 1)
SELECT segment_name, CAST(m AS BIGINT) AS member_revenue, CAST(nm AS BIGINT) AS non_member_revenue,
       CAST(u AS BIGINT) AS unknown_revenue, {ratio_sql('m * 100', 'm + nm', 1)} AS member_share
FROM s
"""


def approx_top_products(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """Product ids on at least ``share`` of all lines, with line-count estimates, in one pass and bounded memory."""
    most = int(2 / share)
    top = F.call_function("approx_top_k", F.col("prod_id"), F.lit(most), F.lit(TRACKED_PRODUCTS))
    found = lines.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= share * F.col("n")).select(
        F.col("t.item").alias("prod_id"), F.col("t.count").cast("double").alias("lines_estimate")
    )
