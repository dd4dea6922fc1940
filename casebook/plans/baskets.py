"""Market-basket analyses: product pairs, triples and frequent itemsets.

A transaction is the set of distinct catalogued products on its lines with
``qty >= 1``.  Pairs and triples are counted with per-task incidence-matrix
products (``casebook.operators.cooccurrence``); frequent itemsets of any size
by growing frequent ones (``casebook.operators.itemsets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.cooccurrence import TRIPLE_TILE, pair_counts_of, triple_counts_of
from casebook.operators import itemsets
from casebook.sources.sinks import stored

# Default minimum support of the frequent-itemset report, as a share of transactions.
MIN_SUPPORT = 0.01


def basket_items(lines: DataFrame) -> DataFrame:
    """(txn_id, item) per line of a non-null transaction; item is null on lines with qty < 1."""
    return lines.where(F.col("txn_id").isNotNull()).select(
        "txn_id", F.when(F.col("qty") >= 1, F.col("prod_id")).alias("item")
    )


def product_pair_counts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Transactions holding both products of each co-bought pair, with each one's own count.

    Own counts are the diagonal of the pair matrix.  They label both sides
    through two windows over the summed counts (one row per pair at most, so
    a window partition holds at most one row per catalogue product), which
    reads the baskets once instead of once per side.
    """
    counts = pair_counts_of(basket_items(lines), catalog, "product_id")
    diagonal = F.when(F.col("product_a") == F.col("product_b"), F.col("baskets"))
    labelled = counts.select(
        "product_a", "product_b", "baskets",
        F.max(diagonal).over(Window.partitionBy("product_a")).alias("baskets_a"),
        F.max(diagonal).over(Window.partitionBy("product_b")).alias("baskets_b"),
    )
    return labelled.where(F.col("product_a") < F.col("product_b"))


def top_triples_any_basket(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """The product triples found together in the most transactions, ties kept.

    A catalogue that fits into one block is counted in threes at once.  Beyond
    that, fewer products keep the number of blocks down (``_in_top_triples``).
    """
    items = basket_items(lines).where(F.col("item").isNotNull())
    counted = catalog
    if catalog.select("product_id").distinct().count() > TRIPLE_TILE:
        items = stored(items.distinct(), "baskets")
        counted = _in_top_triples(items, catalog)
    counts = stored(triple_counts_of(items, counted, "product_id"), "triples")
    best = counts.agg(F.max("baskets")).scalar()
    top = counts.where(F.col("baskets") == best)
    names = catalog.select("product_id", "product_name")
    for pos in (1, 2, 3):
        top = top.join(
            names.select(F.col("product_id").alias(f"product_{pos}"), F.col("product_name").alias(f"name_{pos}")),
            f"product_{pos}",
        )
    return top.select(
        F.col("name_1").alias("product_1"), F.col("name_2").alias("product_2"),
        F.col("name_3").alias("product_3"), "baskets",
    )


def _in_top_triples(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products that the most frequent triples can hold.

    No triple is more frequent than its pairs.  So the best triple around the
    most frequent pair sets a bar that one of a product's pairs has to reach.
    """
    pairs = stored(
        pair_counts_of(items, catalog, "product_id").where(F.col("product_a") < F.col("product_b")), "pairs"
    )
    bar = F.coalesce(_best_third(items, catalog, pairs).scalar(), F.lit(1))
    return pairs.where(F.col("baskets") >= bar).select(F.explode(F.array("product_a", "product_b")).alias("product_id"))


def _best_third(items: DataFrame, catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """One value: the most transactions that hold the most frequent pair and one certain further product."""
    top = pairs.orderBy(F.desc("baskets"), "product_a", "product_b").limit(1)
    pair = top.select(F.explode(F.array("product_a", "product_b")).alias("item"))
    both = items.join(pair, "item", "left_semi").groupBy("txn_id").agg(F.count_distinct("item").alias("n")).where("n = 2")
    thirds = (
        items.join(catalog.select(F.col("product_id").alias("item")), "item", "left_semi")
        .join(pair, "item", "left_anti")
        .join(both, "txn_id", "left_semi")
    )
    return thirds.distinct().groupBy("item").count().agg(F.max("count"))


def frequent_itemsets(lines: DataFrame, catalog: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every product set found in at least ``min_support`` of all transactions.

    A transaction is the set of distinct catalogued products on its lines
    with qty >= 1; every non-null txn_id counts in the total, including those
    whose set is empty.
    """
    return itemsets.frequent_itemsets_of(basket_items(lines), catalog, "product_id", min_support)


def association_rules(
    lines: DataFrame, catalog: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = 0.0
) -> DataFrame:
    """Rules ``antecedent -> consequent`` between products, from the frequent itemsets.

    Every frequent set of two or more products gives one rule per member:
    that member as the consequent, the rest as the antecedent.  ``baskets``
    counts transactions holding the whole set; confidence is that count over
    the antecedent's, lift the confidence over the consequent's share of all
    transactions.  Antecedent and consequent are frequent themselves (every
    subset of a frequent set is), so both joins find their partner.  The
    itemsets are the size of the answer, never of the lines.
    """
    different = itemsets.different_baskets(basket_items(lines), catalog, "product_id")
    total = F.lit(different.agg(F.sum("n")).first()[0] or 0)
    sets = stored(itemsets.itemsets_within(different, min_support), "itemsets")
    rules = sets.where(F.col("size") >= 2).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_except("items", F.array("consequent")))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("antecedent_baskets"))
    consequents = sets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("baskets").alias("consequent_baskets")
    )
    joined = rules.join(antecedents, "antecedent").join(consequents, "consequent")
    confidence = F.col("baskets") / F.col("antecedent_baskets")
    out = joined.select(
        "antecedent", "consequent", "baskets",
        confidence.alias("confidence"),
        (confidence * total / F.col("consequent_baskets")).alias("lift"),
    )
    return out.where(F.col("confidence") >= min_confidence)


# DuckDB oracle SQL.

_SETS_SQL = """
SELECT DISTINCT txn_id, prod_id FROM basket_lines l
WHERE txn_id IS NOT NULL AND qty >= 1 AND prod_id IN (SELECT product_id FROM product_catalog)
"""

PRODUCT_PAIR_COUNTS_SQL = f"""
WITH s AS ({_SETS_SQL}),
own AS (SELECT prod_id, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT x.prod_id AS product_a, y.prod_id AS product_b, count(*) AS baskets
      FROM s x JOIN s y ON x.txn_id = y.txn_id AND x.prod_id < y.prod_id GROUP BY 1, 2)
SELECT product_a, product_b, CAST(baskets AS BIGINT) AS baskets,
       CAST(a.n AS BIGINT) AS baskets_a, CAST(b.n AS BIGINT) AS baskets_b
FROM p JOIN own a ON a.prod_id = p.product_a JOIN own b ON b.prod_id = p.product_b
"""

TOP_TRIPLES_ANY_BASKET_SQL = f"""
WITH s AS ({_SETS_SQL}),
t AS (SELECT x.prod_id AS a, y.prod_id AS b, z.prod_id AS c, count(*) AS n
      FROM s x JOIN s y ON x.txn_id = y.txn_id AND x.prod_id < y.prod_id
               JOIN s z ON z.txn_id = x.txn_id AND y.prod_id < z.prod_id GROUP BY 1, 2, 3)
SELECT pa.product_name AS product_1, pb.product_name AS product_2, pc.product_name AS product_3,
       CAST(n AS BIGINT) AS baskets
FROM t JOIN product_catalog pa ON pa.product_id = a JOIN product_catalog pb ON pb.product_id = b
JOIN product_catalog pc ON pc.product_id = c
WHERE n = (SELECT max(n) FROM t)
"""
