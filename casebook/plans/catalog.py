"""Product dimension maintenance: rebuild from the hierarchy, compare price lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Level names of the product hierarchy, from the root down.
CATEGORY, SEGMENT, STYLE = "Category", "Segment", "Style"


def rebuild_catalog(tree: DataFrame, prices: DataFrame) -> DataFrame:
    """Catalogue rows from price rows whose id is a Style under a Segment under a Category.

    The hierarchy is three levels deep, so the walk is three equi-joins of the
    price list against one level of the tree each.
    """
    node = tree.select("id", "parent_id", "level_text", "level_name")
    style = node.where(F.col("level_name") == STYLE).select(
        F.col("id").alias("style_id"), F.col("parent_id").alias("_seg"), F.col("level_text").alias("style_name")
    )
    segment = node.where(F.col("level_name") == SEGMENT).select(
        F.col("id").alias("segment_id"), F.col("parent_id").alias("_cat"), F.col("level_text").alias("segment_name")
    )
    category = node.where(F.col("level_name") == CATEGORY).select(
        F.col("id").alias("category_id"), F.col("level_text").alias("category_name")
    )
    out = (
        prices.join(style, prices["id"] == style["style_id"])
        .join(segment, F.col("_seg") == F.col("segment_id"))
        .join(category, F.col("_cat") == F.col("category_id"))
    )
    name = F.concat(F.col("style_name"), F.lit(" "), F.col("segment_name"), F.lit(" - "), F.col("category_name"))
    return out.select(
        "product_id", "price", name.alias("product_name"), "category_id", "segment_id", "style_id",
        "category_name", "segment_name", "style_name",
    )


def price_drift(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Products whose catalogue price differs from the price list, or that lack one side."""
    c = catalog.select(F.col("product_id").alias("c_id"), F.col("price").alias("catalog_price"))
    p = prices.select(F.col("product_id").alias("p_id"), F.col("price").alias("list_price"))
    both = c.join(p, F.col("c_id") == F.col("p_id"), "full_outer")
    status = (
        F.when(F.col("p_id").isNull(), "missing_from_prices")
        .when(F.col("c_id").isNull(), "missing_from_catalog")
        .when(~F.col("catalog_price").eqNullSafe(F.col("list_price")), "price_differs")
    )
    return both.select(
        F.coalesce("c_id", "p_id").alias("product_id"), "catalog_price", "list_price", status.alias("status")
    ).where(F.col("status").isNotNull())


REBUILD_CATALOG_SQL = """
SELECT sp.product_id, sp.price,
       st.level_text || ' ' || sg.level_text || ' - ' || ct.level_text AS product_name,
       ct.id AS category_id, sg.id AS segment_id, st.id AS style_id,
       ct.level_text AS category_name, sg.level_text AS segment_name, st.level_text AS style_name
FROM style_prices sp
JOIN product_tree st ON st.id = sp.id AND st.level_name = 'Style'
JOIN product_tree sg ON sg.id = st.parent_id AND sg.level_name = 'Segment'
JOIN product_tree ct ON ct.id = sg.parent_id AND ct.level_name = 'Category'
"""

PRICE_DRIFT_SQL = """
SELECT coalesce(c.product_id, p.product_id) AS product_id, c.price AS catalog_price, p.price AS list_price,
       CASE WHEN p.product_id IS NULL THEN 'missing_from_prices'
            WHEN c.product_id IS NULL THEN 'missing_from_catalog'
            ELSE 'price_differs' END AS status
FROM product_catalog c FULL OUTER JOIN style_prices p ON c.product_id = p.product_id
WHERE p.product_id IS NULL OR c.product_id IS NULL OR c.price IS DISTINCT FROM p.price
"""
