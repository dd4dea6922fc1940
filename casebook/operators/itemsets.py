"""Exact frequent itemsets, grown item by item over baskets that are counted together."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.sources.sinks import stored

# Items up to which a basket is held as bits, in groups of 64.
MOST_BITS = 512


def least_support(total: int, share: float) -> tuple[int, float]:
    """The least count that is ``share`` of ``total``, and the support that makes Spark use it.

    The count is worked out in exact decimal arithmetic: 7 of 100 do have a
    support of 0.07.  Spark rounds support times total up, so half a row less
    gives this count whatever the rounding error.
    """
    least = max(1, math.ceil(Decimal(str(share)) * total))
    return least, min(1.0, (least - 0.5) / max(total, 1))


def different_baskets(baskets: DataFrame, items: DataFrame, id_col: str) -> DataFrame:
    """Every different set of items from the dimension ``items``, as (rest, n) with the number of its baskets.

    ``baskets`` holds (txn_id, item) rows, one or more per basket; an item
    that is null or not in the dimension adds nothing to the set, but every
    txn_id counts.  ``rest`` is in binary order.

    While the dimension is small, a set is a number with a bit per item.  Spark adds
    those up without sorting all rows, which it does to gather the items themselves.
    """
    known = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast(baskets.schema["item"].dataType).alias("item")).distinct()
    size = known.count()
    if size > MOST_BITS:
        listed = F.when(F.col("listed"), F.col("item"))
        found = baskets.join(known.withColumn("listed", F.lit(True)), "item", "left")
        sets = found.groupBy("txn_id").agg(F.array_sort(F.collect_set(listed)).alias("rest"))
        return stored(sets.groupBy("rest").agg(F.count("*").alias("n")), "baskets")
    ids = known.agg(F.array_sort(F.collect_set("item")).alias("ids"))
    coded = baskets.join(ids.select(F.posexplode("ids").alias("at", "item")), "item", "left")
    words = [f"word_{i}" for i in range(size // 64 + 1)]
    bit = F.expr("shiftleft(1L, at % 64)")
    joined = [F.coalesce(F.bit_or(F.when(F.expr(f"at div 64 = {i}"), bit)), F.lit(0).cast("long")).alias(w) for i, w in enumerate(words)]
    counts = coded.groupBy("txn_id").agg(*joined).groupBy(*words).agg(F.count("*").alias("n"))
    held = F.expr(f"filter(ids, (item, i) -> getbit(array({', '.join(words)})[int(i div 64)], i % 64) = 1)")
    return stored(counts.crossJoin(F.broadcast(ids)).select(held.alias("rest"), "n"), "baskets")


def frequent_itemsets_of(baskets: DataFrame, items: DataFrame, id_col: str, min_support: float) -> DataFrame:
    """Itemsets over the dimension ``items`` found in at least ``min_support`` of the baskets."""
    return itemsets_within(different_baskets(baskets, items, id_col), min_support)


def itemsets_within(sets: DataFrame, min_support: float) -> DataFrame:
    """Itemsets found in at least ``min_support`` of the baskets, which ``different_baskets`` has counted.

    Returns (items, size, baskets) with items in binary order.

    Sets grow by one item a round, in that order.  A row stands for all baskets
    that hold the set ``items`` and the same later items (``rest``) that can
    still join it, so the work follows the different baskets, not their number.
    """
    least, _ = least_support(sets.agg(F.sum("n")).first()[0] or 0, min_support)
    rows = sets.select(F.array().cast(sets.schema["rest"].dataType).alias("items"), "rest", "n")
    found = []
    while not found or not rows.isEmpty():
        counts = rows.select("items", F.explode("rest").alias("item"), "n").groupBy("items", "item").agg(F.sum("n").alias("baskets"))
        frequent = stored(counts.where(F.col("baskets") >= least), "itemsets")
        found.append(frequent.select(F.array_append("items", F.col("item")).alias("items"), "baskets"))
        joining = frequent.groupBy("items").agg(F.collect_set("item").alias("joining"))
        left = rows.join(joining, "items").select("items", F.array_intersect("rest", "joining").alias("rest"), "n")
        longer = left.select("items", "rest", "n", F.posexplode("rest").alias("at", "item")).select(
            F.array_append("items", F.col("item")).alias("items"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n"
        )
        rows = stored(longer.where(F.size("rest") > 0).groupBy("items", "rest").agg(F.sum("n").alias("n")), "baskets")
    return reduce(DataFrame.union, found).select("items", F.size("items").alias("size"), "baskets")
